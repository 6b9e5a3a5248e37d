"""Rejected raw values, the catalog kept load by load, and drift between old and new rows."""

import math
import random

import numpy as np
import pytest
from marketlens.operators.rejects import rejected_values
from marketlens.plans.catalog import processed_catalog

FIELDS = ["rating", "rating_count", "installs", "price", "category", "last_updated"]


def test_only_values_that_break_a_rule_are_rejected(spark):
    usable = {
        "rating": ["4.5", "1", "5.0", "0", "0.0", " NaN ", None, "", "unknown"],
        "rating_count": ["0", "12 ", "Unknown"],
        "installs": ["1,000+", "10M+", "free", "1.5k", "500", " 1B "],
        "price": ["$4.99", "free ", "0", "€5", "£1.99"],
        "category": ["GAME", "é1", " "],
        "last_updated": ["March 5, 2024", "2024-03-05", "NAN"],
    }
    broken = {
        "rating": ["19", "5.1", "0.5", "-1", ".5", "4,5", "four"],
        "rating_count": ["3.1M", "-4", "1,000"],
        "installs": ["Everyone", "10 M", "+", "1t"],
        "price": ["$1,299.00", "Everyone", "$$4", "4.99$"],
        "category": ["1.9", "-"],
        "last_updated": ["March 2024", "2024-02-30"],
    }
    rows, expected = [], set()
    for field in FIELDS:
        for text in [*usable[field], *broken[field]]:
            rows.append((len(rows), *(text if name == field else None for name in FIELDS)))
            if text in broken[field]:
                expected.add((len(rows) - 1, field, text))
    found = rejected_values(spark.createDataFrame(rows, "_row_id long, " + ", ".join(f"{name} string" for name in FIELDS)))
    assert {tuple(row) for row in found.collect()} == expected
