"""Deterministic train, valid and test splits by a seeded hash of the id.

A row's split depends only on its id and the seed, never on row order or
partitioning, so repeated ids always land together and reruns agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.hashing import unit_hash
from marketlens.sources.sinks import store_parquet

SPLITS = ["train", "valid", "test"]


def check_ratios(train: float, valid: float, test: float) -> None:
    if abs(train + valid + test - 1.0) > 1e-6:
        raise ValueError(f"split ratios must sum to 1, got {train} + {valid} + {test}")


def assign_split(df: DataFrame, id_column: str = "app_id", train: float = 0.7,
                 valid: float = 0.15, test: float = 0.15, seed: int = 42,
                 out: str = "split") -> DataFrame:
    check_ratios(train, valid, test)
    u = unit_hash(id_column, seed)
    label = (F.when(u < train, "train").when(u < train + valid, "valid").otherwise("test"))
    return df.withColumn(out, label)


@dataclass
class SplitResult:
    assignments: DataFrame
    train: DataFrame
    valid: DataFrame
    test: DataFrame
    audit: DataFrame


def split_and_store(spark: SparkSession, processed: DataFrame, **kwargs) -> SplitResult:
    """Assign splits, store all processed columns partitioned by split, audit."""
    assigned = assign_split(processed, **kwargs)
    stored = store_parquet(spark, assigned, "catalog_splits", partition_by=["split"], publish=True)
    parts = {s: stored.where(F.col("split") == s) for s in SPLITS}
    audit = split_audit(stored)
    return SplitResult(stored, parts["train"], parts["valid"], parts["test"], audit)


def split_audit(assigned: DataFrame, id_column: str = "app_id", split: str = "split") -> DataFrame:
    """Size and share per split, and the distinct ids shared by each pair of splits.

    Overlaps come from one aggregation by id (NULL ids form one id) with
    map-side combining, then one global aggregate; no pairwise join.
    """
    spark = assigned.sparkSession
    sizes = assigned.groupBy(split).count()
    frame = spark.createDataFrame([(s,) for s in SPLITS], f"{split} string")
    total = assigned.select(F.count(F.lit(1))).scalar()
    size_rows = (frame.join(sizes, split, "left")
                 .select(F.lit("size").alias("kind"), F.col(split).alias("split_a"),
                         F.lit(None).cast("string").alias("split_b"),
                         F.coalesce("count", F.lit(0)).cast("bigint").alias("rows"),
                         (F.coalesce("count", F.lit(0)) / total).alias("share")))
    per_id = assigned.groupBy(id_column).agg(
        *[F.max((F.col(split) == s).cast("int")).alias(f"_in_{s}") for s in SPLITS])
    pairs = [("train", "valid"), ("train", "test"), ("valid", "test")]
    counts = per_id.agg(*[F.sum(F.col(f"_in_{a}") * F.col(f"_in_{b}")).alias(f"{a}_{b}")
                          for a, b in pairs])
    overlap_rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit("overlap").alias("kind"), F.lit(a).alias("split_a"), F.lit(b).alias("split_b"),
                 F.coalesce(F.col(f"{a}_{b}"), F.lit(0)).cast("bigint").alias("rows"),
                 F.lit(None).cast("double").alias("share"))
        for a, b in pairs])).alias("r")).select("r.*")
    return size_rows.unionByName(overlap_rows)


def members_of(df: DataFrame, assigned: DataFrame, which: str = "test",
               id_column: str = "app_id", split: str = "split") -> DataFrame:
    """Rows of ``df`` whose id belongs to the given split (NULL matches NULL).

    A semi-join on the id; Spark plans the null-safe equality as an equi-join.
    """
    ids = assigned.where(F.col(split) == which).select(F.col(id_column).alias("_member_id")).distinct()
    return df.join(ids, df[id_column].eqNullSafe(ids["_member_id"]), "left_semi")
