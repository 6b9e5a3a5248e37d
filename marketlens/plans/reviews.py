"""Review jobs: text cleaning, language, sentiment scores and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import utc_date
from marketlens.operators import review_history as H
from marketlens.operators import reviews as R
from marketlens.operators import sentiment as SE
from marketlens.operators.forecast import popularity_forecast as forecast
from marketlens.plans.catalog import processed_catalog
from marketlens.session import new_output_dir
from marketlens.sources import tables
from marketlens.sources.sinks import cut_lineage, store_parquet, write_csv


def _reviews(spark, data_dir):
    return R.unique_reviews(tables.reviews(spark, data_dir))


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reviews(spark, data_dir).select("review_id", SE.clean_review_text("review_text").alias("clean_text"))


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = tables.reviews(spark, data_dir).select("review_id", SE.clean_review_text("review_text").alias("clean_text"))
    return R.unique_reviews(SE.detect_language(cleaned, ["review_id"], "clean_text", tables.language_words(spark, data_dir)))


def valence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = SE.lexicon_scores(tables.reviews(spark, data_dir), ["review_id"], "review_text", tables.lexicon(spark, data_dir))
    return R.unique_reviews(scores.select("review_id", *SE.valence_columns()))


def polarity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = SE.lexicon_scores(tables.reviews(spark, data_dir), ["review_id"], "review_text", tables.lexicon(spark, data_dir))
    return R.unique_reviews(scores.select("review_id", *SE.polarity_columns(), F.col("p_subjectivity").alias("subjectivity")))


def analyze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unique_reviews(SE.analyze_text(tables.reviews(spark, data_dir), ["review_id"], "review_text",
                                            tables.lexicon(spark, data_dir), tables.language_words(spark, data_dir)))


def flat_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.flat_review_scores(tables.reviews(spark, data_dir), tables.lexicon(spark, data_dir))


def flat_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-app sentiment of the flat review export (apps with at least five kept reviews).

    Stored beside it: the scores, the count and distribution of labels, and the
    best and worst apps. All are made from the stored scores, so reviews are
    scored once.
    """
    scores = store_parquet(spark, flat_review_scores(spark, data_dir), "flat_review_scores")
    store_parquet(spark, R.sentiment_distribution(scores), "sentiment_distribution")
    summary = store_parquet(spark, R.app_sentiment_summary(scores), "flat_review_sentiment")
    store_parquet(spark, R.sentiment_extremes(summary), "sentiment_extremes")
    return summary


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sentiment_distribution(flat_review_scores(spark, data_dir))


def sentiment_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = store_parquet(spark, flat_review_scores(spark, data_dir), "flat_review_scores")
    return R.sentiment_examples(scores, tables.reviews(spark, data_dir))


def sentiment_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = R.app_sentiment_summary(flat_review_scores(spark, data_dir))
    return R.sentiment_extremes(cut_lineage(summary))


def category_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_sentiment_summary(flat_review_scores(spark, data_dir), processed_catalog(spark, data_dir))


def nested_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored nested reviews of the processed catalog (with the listing row id)."""
    return R.nested_review_sentiment(processed_catalog(spark, data_dir), tables.lexicon(spark, data_dir),
                                     tables.language_words(spark, data_dir))


def nested_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every nested review, store the scores and their summary by app, and write a CSV export with a header.

    The export is a folder of CSV part files written by every task in
    parallel, each with the header line; read with ``header`` it is the same
    table. The review table grows with the catalog, so it is never funnelled
    through one task to make a single file.
    """
    stored = store_parquet(spark, nested_review_scores(spark, data_dir), "nested_review_scores")
    public = stored.select("app_id", "position", "review_text", *SE.ANALYSIS_COLUMNS)
    write_csv(public, new_output_dir(spark, "nested_review_scores_csv"))
    store_parquet(spark, R.app_sentiment_rollup(stored), "app_sentiment_rollup")
    return public


def app_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.app_sentiment_rollup(nested_review_scores(spark, data_dir))


def dated_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored flat reviews with the time they were posted."""
    return R.flat_review_scores(tables.reviews(spark, data_dir), tables.lexicon(spark, data_dir), ("posted_at",))


def app_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review sentiment and update history of every processed listing, stored as input for models."""
    as_of = tables.listings(spark, data_dir).agg(utc_date(F.max("ingested_at")))
    features = H.app_review_features(dated_review_scores(spark, data_dir), processed_catalog(spark, data_dir), as_of)
    return store_parquet(spark, features, "app_review_features", publish=True)


def app_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's review sentiment by month, with a three-month average and the change since the last reviewed month."""
    return H.app_sentiment_trend(dated_review_scores(spark, data_dir))


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words most over-represented in each app's negative reviews."""
    scores = store_parquet(spark, flat_review_scores(spark, data_dir), "flat_review_scores")
    return H.complaint_terms(scores, tables.reviews(spark, data_dir))


def popularity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reviews each app will get in each of the next three months."""
    return forecast(_reviews(spark, data_dir))
