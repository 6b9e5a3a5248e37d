"""Spark session and storage-location helpers.

Every job that stores a table writes it under the session's shared work area,
taken from ``spark.checkpoint.dir``. On a cluster that setting names a shared
file system (HDFS, object store); a job never invents a machine-local folder
there. Only a local-mode session without the setting gets a fresh temporary
folder, which is what tests and laptop runs use.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

APP_FOLDER = "marketlens"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "marketlens", driver_memory: str = "16g") -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces small shuffle partitions at run time;
    its skew-join split handles hot keys that survive partial aggregation.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder and the
    setting is filled in; a cluster session without it is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="marketlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def table_dir(spark: SparkSession, name: str) -> str:
    """The folder that holds all versions of a stored table."""
    return f"{work_root(spark)}/{APP_FOLDER}/{name}"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one stored table of one run.

    Stored tables are immutable versions: a rerun writes a new version instead
    of deleting the old one, so a job stopped half-way never leaves a mixed
    table behind and never removes data it did not make.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{table_dir(spark, name)}/v{stamp}-{uuid.uuid4().hex[:12]}"
