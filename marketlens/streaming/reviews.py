"""Streaming review jobs: continuous scoring and running per-app label counts.

Reviews arrive as files. A stateful ``dropDuplicates`` on ``review_id``
(without a watermark: copies may arrive any time later, and late reviews are
never dropped) lets each review through once; each micro-batch is then a
static DataFrame scored by the same ``analyze_text`` as the batch jobs.

Each micro-batch is appended to a table. A batch that is repeated after a stop adds
the same rows again, and readers count rows with the same key once. So a stop at any
point neither loses nor repeats a review.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import sentiment as SE
from marketlens.sources.tables import REVIEWS_SCHEMA

SCORE_COLUMNS = ["review_id", "app_name", "posted_at", *SE.ANALYSIS_COLUMNS]


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reviews read as a stream from the files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(REVIEWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Each review_id once, however far apart its copies arrive (state kept in the checkpoint)."""
    return stream.dropDuplicates(["review_id"])


def written_rows(spark: SparkSession, table: str, schema: str, key: list[str]) -> DataFrame:
    """The rows of ``table``, one for each ``key``; none if no batch has been written yet."""
    try:
        return spark.read.schema(schema).parquet(table).dropDuplicates(key)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _scored(batch: DataFrame, lexicon: DataFrame, language_words: DataFrame) -> DataFrame:
    """A micro-batch with its scores, which take one pass over it."""
    return SE.analyze_text(batch, ["review_id", "app_name", "posted_at"], "review_text", lexicon, language_words)


def score_reviews(stream: DataFrame, table: str, checkpoint: str, lexicon: DataFrame,
                  language_words: DataFrame, available_now: bool = True):
    """Start the scoring stream; scored rows are appended to ``table``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _scored(batch, lexicon, language_words).select(*SCORE_COLUMNS).write.mode("append").parquet(table)

    writer = first_arrivals(stream).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


SCORES_SCHEMA = ("review_id bigint, app_name string, posted_at timestamp, language string, compound double, "
                 "positive double, neutral double, negative double, subjectivity double, "
                 "sentiment_label string, confidence double")


def scored_reviews(spark: SparkSession, table: str) -> DataFrame:
    return written_rows(spark, table, SCORES_SCHEMA, ["review_id"]).select(*SCORE_COLUMNS)


def count_labels(stream: DataFrame, table: str, checkpoint: str, lexicon: DataFrame,
                 language_words: DataFrame, available_now: bool = True, fold_every: int = 20):
    """Start the running-count stream: each batch appends what it adds to the count of each app and label.

    Every ``fold_every`` batches the counts are folded, so a read never sums more batches than that.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        added = _scored(batch, lexicon, language_words).groupBy("app_name", "sentiment_label").agg(
            F.count(F.lit(1)).alias("reviews"), F.max("posted_at").alias("last_posted_at"))
        commit_batch(added, table, batch_id)
        if batch_id % fold_every == fold_every - 1:
            fold_counts(batch.sparkSession, table, batch_id)

    writer = first_arrivals(stream).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


COUNTS_SCHEMA = "batch bigint, app_name string, sentiment_label string, reviews bigint, last_posted_at timestamp"


FOLDS_SCHEMA = "batch bigint, path string"


def commit_batch(added: DataFrame, table: str, batch_id: int) -> None:
    """Append what a batch adds to the counts."""
    added.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table)


def fold_counts(spark: SparkSession, table: str, batch_id: int) -> None:
    """Store the counts up to ``batch_id``, the last batch, as the table that readers start from."""
    path = f"{table}_folded/{batch_id}-{uuid.uuid4().hex}"
    current_counts(spark, table).write.parquet(path)
    spark.createDataFrame([(batch_id, path)], FOLDS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}_folds")


def current_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts after the last batch: those folded last and what later batches added."""
    added = written_rows(spark, table, COUNTS_SCHEMA, ["batch", "app_name", "sentiment_label"])
    last = written_rows(spark, f"{table}_folds", FOLDS_SCHEMA, ["batch", "path"]).orderBy(F.desc("batch"), "path").first()
    if last:
        folded = spark.read.parquet(last.path).withColumn("batch", F.lit(last.batch))
        added = added.where(F.col("batch") > last.batch).unionByName(folded)
    return added.groupBy("app_name", "sentiment_label").agg(
        F.sum("reviews").cast("bigint").alias("reviews"), F.max("last_posted_at").alias("last_posted_at"))
