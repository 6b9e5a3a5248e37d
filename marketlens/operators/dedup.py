"""Keep the first row of each key.

The smallest order of each key is found from two columns, combined map-side: a key
holding a third of all rows sends one partial row per input partition. The rows with
these orders are then picked out of the table, so only columns that a query uses are
read, and no wide row takes part in an aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str | list[str], order: str) -> DataFrame:
    """The row of each ``key`` with the smallest ``order``, which must differ for all rows.

    Rows whose key is NULL form one group, as the export's membership test does.
    """
    keys = [key] if isinstance(key, str) else list(key)
    first = df.groupBy(*keys).agg(F.min(order).alias(order)).select(order)
    return df.join(first, order, "left_semi").select(*df.columns)
