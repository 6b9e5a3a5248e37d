"""Streaming listing cleaning: the row-local cleaners applied to listings as they arrive.

The cleaners are pure projections, so they run inside the streaming plan and
the file sink's own log gives exactly-once output across restarts.
Popularity flags and deduplication need the whole table and stay in the
batch cleaning job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.cleaning import parse_row_local
from marketlens.sources.catalog import unify
from marketlens.sources.tables import LISTINGS_SCHEMA

STREAM_COLUMNS = ["_row_id", "app_id", "installs", "price", "permissions", "category", "content_rating",
                  "description_length", "description_word_count", "has_inapp", "is_game",
                  "is_family_friendly", "is_highly_rated", "size_mb", "is_large_app", "permission_count",
                  "has_sensitive_permissions", "popularity_class"]


def listing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LISTINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def cleaned_listings(stream: DataFrame) -> DataFrame:
    return parse_row_local(unify(stream)).select(*STREAM_COLUMNS)


def clean_listings(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    writer = (cleaned_listings(stream).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
