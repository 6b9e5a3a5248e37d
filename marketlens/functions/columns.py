"""Small shared helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, digits: int) -> Column:
    """Round a double half away from zero at its decimal digits.

    Spark's ``round`` works on the decimal form of the value, so 0.125 gives
    0.13; this is the rounding every report in the library uses.
    """
    return F.round(as_column(c), digits)


def flag(c) -> Column:
    """A predicate that is false, never NULL, on missing input."""
    return F.coalesce(as_column(c), F.lit(False))


def try_cast(c, data_type: str) -> Column:
    """Cast that gives NULL instead of failing on a value of the wrong shape."""
    return as_column(c).try_cast(data_type)
