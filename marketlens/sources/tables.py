"""Declared schemas and readers for the exported marketplace tables.

Tables are read under these schemas rather than inferred, so a change in the
export shows up as an error instead of as silently different types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTINGS_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType(), False),
    T.StructField("app_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("rating_count", T.StringType()),
    T.StructField("installs", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("content_rating", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("permissions", T.StringType()),
    T.StructField("last_updated", T.StringType()),
    T.StructField("android_version_min", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("reviews", T.ArrayType(T.StringType())),
    T.StructField("ingested_at", T.TimestampType(), False),
])

REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType(), False),
    T.StructField("app_name", T.StringType(), False),
    T.StructField("review_text", T.StringType()),
    T.StructField("posted_at", T.TimestampType(), False),
    T.StructField("ingested_at", T.TimestampType(), False),
])

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("html", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
])

# Export files of the store as it wrote them, one whole CSV file in each row.
LISTING_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("content", T.StringType(), False),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("term", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("valence", T.DoubleType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()),
])

LANGUAGE_WORDS_SCHEMA = T.StructType([
    T.StructField("lang", T.StringType(), False),
    T.StructField("word", T.StringType(), False),
    T.StructField("weight", T.DoubleType(), False),
])

LEMMA_SCHEMA = T.StructType([
    T.StructField("form", T.StringType(), False),
    T.StructField("lemma", T.StringType(), False),
])

STOP_WORDS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType(), False),
    T.StructField("list", T.StringType(), False),
])

SCHEMAS = {
    "app_listings": LISTINGS_SCHEMA,
    "app_listings_csv": LISTING_FILES_SCHEMA,
    "app_reviews": REVIEWS_SCHEMA,
    "listing_pages": PAGES_SCHEMA,
    "sentiment_lexicon": LEXICON_SCHEMA,
    "language_words": LANGUAGE_WORDS_SCHEMA,
    "lemma_forms": LEMMA_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one exported table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_listings")


def listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_listings_csv")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_reviews")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon")


def language_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "language_words")


def lemma_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lemma_forms")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")
