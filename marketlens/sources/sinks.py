"""Writers for stored tables and exports.

Each write goes to a fresh versioned folder under the session's shared work
area, and the stored table is read back so later steps start from the file,
not from a long lineage.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import new_output_dir, table_dir, work_root


def store_parquet(spark: SparkSession, df: DataFrame, name: str, path: str | None = None,
                  partition_by: list[str] | None = None, publish: bool = False) -> DataFrame:
    """Write ``df`` as Snappy Parquet and return the table read back from storage.

    With ``publish``, the new version replaces the one that ``current_table`` reads.
    """
    path = path or new_output_dir(spark, name)
    writer = df.write.mode("errorifexists").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if publish:
        record = spark.createDataFrame([(time.time_ns(), path)], "published bigint, path string")
        record.coalesce(1).write.mode("append").parquet(table_dir(spark, name) + "/current")
    return spark.read.parquet(path)


@contextmanager
def passing_table(spark: SparkSession, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` stored in a new folder for as long as the ``with`` block runs, which must use it up."""
    path = new_output_dir(spark, name)
    try:
        yield store_parquet(spark, df, name, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def current_table(spark: SparkSession, name: str) -> DataFrame:
    """The version of a stored table that was published last."""
    record = spark.read.parquet(table_dir(spark, name) + "/current").orderBy(F.desc("published"), F.desc("path")).first()
    return spark.read.parquet(record.path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved as a reliable checkpoint in the shared work area.

    For an intermediate result that several branches of one plan read: each
    branch starts from the saved files instead of recomputing the input, and a
    lost executor's share is read back, not rebuilt from the source.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_path(df: DataFrame) -> str:
    """The folder a table read by ``store_parquet`` came from."""
    files = df.inputFiles()
    if not files:
        raise ValueError("table has no input files")
    first = files[0]
    return first[: first.rstrip("/").rfind("/")]


def write_csv(df: DataFrame, path: str) -> str:
    """CSV with a header, fields quoted where needed, values not trimmed."""
    (df.write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path
