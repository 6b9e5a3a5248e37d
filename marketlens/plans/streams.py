"""Streaming jobs over the exported tables, run until every available file is processed.

Each run gets a fresh checkpoint and output folder under the shared work
area; the library functions in ``marketlens.streaming`` take explicit folders
so a long-running deployment can keep one checkpoint across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import new_output_dir
from marketlens.sources import tables
from marketlens.streaming import listings as SL
from marketlens.streaming import reviews as SR


def table_glob(data_dir: str, name: str) -> str:
    """A glob naming the table's file(s); file stream sources need a folder or a glob."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def streaming_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_output_dir(spark, "review_score_stream")
    stream = SR.review_stream(spark, table_glob(data_dir, "app_reviews"))
    query = SR.score_reviews(stream, f"{base}/table", f"{base}/checkpoint",
                             tables.lexicon(spark, data_dir), tables.language_words(spark, data_dir))
    query.awaitTermination()
    return SR.scored_reviews(spark, f"{base}/table")


def streaming_app_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_output_dir(spark, "review_count_stream")
    stream = SR.review_stream(spark, table_glob(data_dir, "app_reviews"))
    query = SR.count_labels(stream, f"{base}/table", f"{base}/checkpoint",
                            tables.lexicon(spark, data_dir), tables.language_words(spark, data_dir))
    query.awaitTermination()
    return SR.current_counts(spark, f"{base}/table")


def streaming_listing_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_output_dir(spark, "listing_clean_stream")
    stream = SL.listing_stream(spark, table_glob(data_dir, "app_listings"))
    query = SL.clean_listings(stream, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/table").select(*SL.STREAM_COLUMNS)
