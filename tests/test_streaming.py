"""Streaming jobs: the final result equals the batch result, whatever the batching and restarts."""

import os

from pyspark.sql import functions as F

from marketlens.operators import sentiment as SE
from marketlens.sources import tables
from marketlens.streaming import listings as SL
from marketlens.streaming import reviews as SR


def _arrivals(spark, small_dir, folder):
    """The review table cut into three arrival files; the third repeats rows of the first."""
    reviews = tables.reviews(spark, small_dir)
    part = F.pmod(F.col("review_id"), F.lit(2))
    reviews.where(part == 0).coalesce(1).write.parquet(os.path.join(folder, "a"))
    reviews.where(part == 1).coalesce(1).write.parquet(os.path.join(folder, "b"))
    reviews.where(part == 0).limit(25).coalesce(1).write.parquet(os.path.join(folder, "c"))
    return reviews


def _expected(spark, small_dir, reviews):
    scored = SE.analyze_text(reviews.dropDuplicates(["review_id"]), ["review_id"], "review_text",
                             tables.lexicon(spark, small_dir), tables.language_words(spark, small_dir))
    return (reviews.dropDuplicates(["review_id"]).select("review_id", "app_name", "posted_at")
            .join(scored, "review_id").select(*SR.SCORE_COLUMNS))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_scores_survive_restart_and_repeats(spark, small_dir, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    reviews = _arrivals(spark, small_dir, str(tmp_path / "files"))
    lexicon, words = tables.lexicon(spark, small_dir), tables.language_words(spark, small_dir)
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")

    # First run sees two of the three files, then stops.
    for name in ["a", "b"]:
        os.rename(tmp_path / "files" / name, source / name)
    query = SR.score_reviews(SR.review_stream(spark, f"{source}/*/*.parquet", 1), table, checkpoint, lexicon, words)
    query.awaitTermination()
    first = SR.scored_reviews(spark, table).count()

    # The restart with the same checkpoint gets only the file of repeated rows.
    os.rename(tmp_path / "files" / "c", source / "c")
    query = SR.score_reviews(SR.review_stream(spark, f"{source}/*/*.parquet", 1), table, checkpoint, lexicon, words)
    query.awaitTermination()

    got = SR.scored_reviews(spark, table)
    assert got.count() == first
    assert got.select("review_id").distinct().count() == got.count()
    assert _rows(got) == _rows(_expected(spark, small_dir, reviews))


def test_repeated_batches_count_once(spark, tmp_path):
    """A batch written before a stop, but not yet recorded in the checkpoint, is written again."""
    schema = "batch bigint, app_name string, sentiment_label string, reviews bigint, last_posted_at timestamp"
    table = str(tmp_path / "counts")
    assert SR.current_counts(spark, table).count() == 0 and SR.scored_reviews(spark, table).count() == 0
    first = spark.createDataFrame([(0, "a", "positive", 2, None), (0, "a", "negative", 1, None)], schema)
    for rows in (first, first, spark.createDataFrame([(1, "a", "positive", 2, None)], schema)):
        rows.write.mode("append").parquet(table)
    assert _rows(SR.current_counts(spark, table)) == [("a", "negative", 1, None), ("a", "positive", 4, None)]


def test_running_counts_equal_batch_counts(spark, small_dir, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    reviews = _arrivals(spark, small_dir, str(source))
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    query = SR.count_labels(SR.review_stream(spark, f"{source}/*/*.parquet", 1), table, checkpoint,
                            tables.lexicon(spark, small_dir), tables.language_words(spark, small_dir))
    query.awaitTermination()
    expected = (_expected(spark, small_dir, reviews).groupBy("app_name", "sentiment_label")
                .agg(F.count(F.lit(1)).cast("bigint").alias("reviews"),
                     F.max("posted_at").alias("last_posted_at")))
    assert _rows(SR.current_counts(spark, table)) == _rows(expected)


def test_listing_stream_cleans_like_batch(spark, small_dir, tmp_path):
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    source = f"{small_dir}/app_listings.parquet*"
    query = SL.clean_listings(SL.listing_stream(spark, source, 1), table, checkpoint)
    query.awaitTermination()
    got = spark.read.parquet(table).select(*SL.STREAM_COLUMNS)
    batch = SL.cleaned_listings(tables.listings(spark, small_dir)).select(*SL.STREAM_COLUMNS)
    assert _rows(got) == _rows(batch)
