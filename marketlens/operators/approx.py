"""Approximate statistics with stated error bounds, for columns too large for exact answers.

``percentile_approx`` keeps a quantile summary whose rank error is at most
1 / accuracy of the row count; ``approx_count_distinct`` is HyperLogLog++
with the given relative standard deviation. Both merge map-side, so memory
per task is fixed whatever the data size or skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.stats import profiled_fields


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float],
                     rank_error: float = 0.001) -> DataFrame:
    """(probability, value): a value of the column whose rank is within ``rank_error`` * n of p * n."""
    accuracy = int(2 / rank_error)
    row = df.agg(F.percentile_approx(F.col(column).cast("double"), probabilities, accuracy).alias("q"))
    return row.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]), "q")).alias("z")) \
        .select(F.col("z.0").alias("probability"), F.col("z.q").alias("value"))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(column_name, approx_distinct) for every string column."""
    cols = [f.name for f in profiled_fields(df) if isinstance(f.dataType, T.StringType)]
    row = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(c) for c in cols])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("approx_distinct")) for c in cols]))
        .alias("r")).select("r.*")


def approx_group_quartiles(df: DataFrame, group: str, value: str, rank_error: float = 0.01) -> DataFrame:
    """(group, n, q1, median, q3) per group, each within ``rank_error`` * n in rank."""
    accuracy = int(2 / rank_error)
    q = F.percentile_approx(F.col(value).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (df.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
            .select(group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))
