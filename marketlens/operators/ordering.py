"""Row-order operators: dense ordinals, chunks, top-k, head and tail, seeded samples.

A dense ordinal over the whole table is built without a single-partition
window: rows are range-partitioned and sorted by the order column, the
partition is materialized with ``checkpoint`` so partition numbers are stable,
each partition's row count (one small row per partition) gives its offset, and
the offsets are broadcast back. Only the per-partition counts, bounded by the
partition count, ever meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.hashing import seeded_md5
from marketlens.session import work_root
from marketlens.sources.sinks import store_parquet


def dense_ordinal(df: DataFrame, order, out: str = "_ordinal",
                  num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based position by ascending ``order`` (one column name or several).

    The order must be a total order (no ties) for the result to be unique.
    """
    spark = df.sparkSession
    work_root(spark)
    cols = [order] if isinstance(order, str) else list(order)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(c) for c in cols]).sortWithinPartitions(*cols)
              .checkpoint(eager=True))
    tagged = (ranged.withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_pos")).cast("bigint"))
            .drop("_part", "_pos", "_offset"))


def ordinal_within(df: DataFrame, group: str, order: str, out: str = "_position") -> DataFrame:
    """0-based position of each row within its group by ascending ``order``.

    Built from one global ordinal over (group, order) minus each group's first
    ordinal (one row per group, broadcast only under the size limit), so a
    group holding a third of all rows is still spread over many tasks instead
    of one window partition.
    """
    ranked = dense_ordinal(df, [group, order], "_global")
    starts = ranked.groupBy(group).agg(F.min("_global").alias("_start"))
    return (ranked.join(starts, group)
            .withColumn(out, F.col("_global") - F.col("_start")).drop("_global", "_start"))


def chunk_ids(df: DataFrame, chunk_size: int = 1000, order: str = "_row_id") -> DataFrame:
    """Consecutive chunks of at most ``chunk_size`` rows in row order."""
    if chunk_size < 1:
        raise ValueError("chunk_size must be positive")
    with_ord = dense_ordinal(df, order)
    return (with_ord.withColumn("chunk_id", F.floor(F.col("_ordinal") / chunk_size).cast("bigint"))
            .drop("_ordinal"))


def export_chunks(spark: SparkSession, chunked: DataFrame) -> DataFrame:
    """Write each chunk as its own output folder (``chunk_id=<n>``) and read them back."""
    stored = store_parquet(spark, chunked, "catalog_chunks", partition_by=["chunk_id"])
    return stored.withColumn("chunk_id", F.col("chunk_id").cast("bigint"))


def top_k(df: DataFrame, k: int, order_cols: list, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, numbered 1..k.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps k rows.
    """
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order_cols)))


def head_tail(df: DataFrame, n: int = 10, order: str = "_row_id",
              columns: list[str] | None = None) -> DataFrame:
    cols = columns or df.columns
    head = (top_k(df, n, [F.col(order).asc()], "position")
            .select(F.lit("head").alias("end"), "position", *cols))
    tail = (top_k(df, n, [F.col(order).desc()], "position")
            .select(F.lit("tail").alias("end"), "position", *cols))
    return head.unionByName(tail)


def seeded_sample(df: DataFrame, n: int = 10_000, seed: int = 42, key: str = "_row_id") -> DataFrame:
    """Exactly min(n, rows) rows, chosen by the smallest seeded MD5 of the key.

    Rows are first counted by the digest's first four digits. Those digits up to
    which there are n rows bound the choice, so that hardly more than n rows
    are sorted, however many tasks read the table.
    """
    digest = seeded_md5(key, seed)
    counts = df.groupBy(F.substring(digest, 1, 4).alias("_start")).agg(F.count(F.lit(1)).alias("_n"))
    so_far = counts.select("_start", F.sum("_n").over(Window.orderBy("_start")).alias("_rows"))
    last = so_far.select(F.min(F.when(F.col("_rows") >= n, F.col("_start")))).scalar()
    return df.where(F.substring(digest, 1, 4) <= F.coalesce(last, F.lit("ffff"))).orderBy(digest).limit(n)
