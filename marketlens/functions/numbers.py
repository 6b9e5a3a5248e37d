"""Numeric helpers: safe division and compact number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.columns import as_column, try_cast

# Compact-number suffixes and their scales, largest first.
COMPACT_SCALES = [(1e9, "B"), (1e6, "M"), (1e3, "K")]


def safe_ratio(numerator, denominator, default: float = 0.0) -> Column:
    """a / b as a double, or ``default`` when b is 0 or either side is missing or not a number."""
    a = try_cast(as_column(numerator), "double")
    b = try_cast(as_column(denominator), "double")
    bad = a.isNull() | b.isNull() | F.isnan(a) | F.isnan(b) | (b == 0)
    return F.when(bad, F.lit(default)).otherwise(a / b)


def _fixed(x: Column, precision: int) -> Column:
    # Half-up rounding on the decimal form, then fixed decimals without grouping.
    return F.when(x.isNotNull(), F.format_string(f"%.{precision}f", F.round(x, precision)))


def compact_number(c, precision: int = 2) -> Column:
    """Format a number with a B, M or K suffix chosen by its absolute value."""
    x = as_column(c).cast("double")
    expr = None
    for scale, suffix in COMPACT_SCALES:
        text = F.concat(_fixed(x / F.lit(scale), precision), F.lit(suffix))
        cond = F.abs(x) >= scale
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr.otherwise(_fixed(x, precision))
