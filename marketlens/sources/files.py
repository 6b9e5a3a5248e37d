"""Manifests of stored tables: every data file with its size and digest.

Files are read by Spark's binary-file source, so digests are computed in
parallel on the executors; each task holds one file (data files stay well
under the 2 GB limit of a binary value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.hashing import SUPPORTED_DIGESTS, digest


def file_manifest(spark: SparkSession, folder: str, algorithm: str = "md5") -> DataFrame:
    """(path, length, <algorithm>) for every data file under ``folder``.

    Paths are relative to the folder with '/' separators; files whose names
    start with '_' or '.' are skipped. A missing folder or an unknown
    algorithm fails the job.
    """
    if algorithm not in SUPPORTED_DIGESTS:
        raise ValueError(f"unsupported hash algorithm: {algorithm!r}; use one of {SUPPORTED_DIGESTS}")
    root = spark.read.format("binaryFile").load(folder).select("path").limit(0)
    root.collect()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    name = F.element_at(F.split("path", "/"), -1)
    prefix = folder.rstrip("/").split("://")[-1].rstrip("/") + "/"
    relative = F.substring_index(F.col("path"), prefix, -1)
    return (files.where(~name.startswith("_") & ~name.startswith("."))
            .select(relative.alias("path"), F.col("length").cast("bigint"),
                    digest(F.col("content"), algorithm).alias(algorithm)))
