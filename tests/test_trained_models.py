"""Forests, boosted trees, their importances, the leakage screen, and page records in the catalog."""

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from marketlens.operators.ml import models as MD
from marketlens.plans import catalog, modeling


@pytest.fixture(scope="module")
def steps_of_one_feature(spark):
    """Made-up rows whose label depends on the first of three features only, in steps."""
    draw = random.Random(4)
    rows = [(i, [draw.random() for _ in range(3)]) for i in range(600)]
    table = spark.createDataFrame([(i, Vectors.dense(x), float(int(3 * x[0]))) for i, x in rows], ["_row_id", "features", "label"])
    return MD.fit_input(table.where("_row_id < 400")), table.where("_row_id >= 400")


def test_importances_are_ranked_shares(spark, small_dir):
    rows = modeling.feature_importance(spark, small_dir).orderBy("rank").collect()
    values = [row.importance for row in rows]
    assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1))
    assert values == sorted(values, reverse=True) and min(values) >= 0 and sum(values) == pytest.approx(1)
    assert not {"installs", "is_popular", "has_inapp"} & {row.feature for row in rows}


def test_leakage_screen_matches_numpy(spark, sf_dir):
    found = {row.column_name: row for row in modeling.leakage_screen(spark, sf_dir).collect()}
    listings = catalog.processed_catalog(spark, sf_dir).select("popularity_class", *found).toPandas()
    code = listings["popularity_class"].map(modeling.POPULARITY_CODES).astype(float)
    for name, row in found.items():
        known = listings[name].notna()
        values = listings[name][known].astype(float).to_numpy()
        assert row.distinct_count == len(set(values))
        if len(values):
            assert [row.min, row.max, row.mean, row.std] == pytest.approx([values.min(), values.max(), values.mean(), values.std()])
        if len(set(values)) > 1:
            corr = np.corrcoef(values, code[known])[0, 1]
            assert row.target_corr == pytest.approx(corr, abs=1e-9) and row.flagged == (abs(corr) > 0.9)
        else:
            assert row.target_corr is None and not row.flagged
