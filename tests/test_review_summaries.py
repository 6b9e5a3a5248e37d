"""Summaries of scored reviews, and running counts. All reviews are made up for the tests."""

import pytest

from marketlens.operators import reviews as R
from marketlens.streaming import reviews as SR


def scores(spark, rows):
    """(review_id, app_name, compound) with the label that the score gives."""
    table = spark.createDataFrame(rows, "review_id bigint, app_name string, compound double")
    return table.selectExpr("*", "0.5D as positive", "0.25D as neutral", "0.25D as negative",
                            "case when compound >= 0.05 then 'positive' when compound <= -0.05 then 'negative' else 'neutral' end as sentiment_label")


@pytest.fixture(scope="module")
def scored(spark):
    return scores(spark, [(i, "Good", 0.8) for i in range(6)] + [(10 + i, "good", -0.4) for i in range(5)] + [(20 + i, "Few", 0.0) for i in range(4)])


def test_only_longer_reviews_count_and_copies_once(spark):
    lexicon = spark.createDataFrame([("great", "word", 3.0, 0.8, 0.7)], "term string, kind string, valence double, polarity double, subjectivity double")
    rows = [(1, "A", "great stuff"), (1, "A", "great stuff"), (2, "A", "ten chars!"), (3, None, "nothing to say"), (4, "A", None)]
    found = R.flat_review_scores(spark.createDataFrame(rows, "review_id bigint, app_name string, review_text string"), lexicon)
    assert {(row.review_id, row.app_name, row.sentiment_label) for row in found.collect()} == {(1, "A", "positive"), (3, None, "neutral")}
    assert found.count() == 2


def test_apps_need_five_reviews_and_names_are_exact(scored):
    found = {row.app_name: tuple(row)[1:] for row in R.app_sentiment_summary(scored).collect()}
    assert found == {"Good": (6, 0.8, 1.0), "good": (5, -0.4, 0.0)}


def test_label_distribution(scored):
    found = {row.label: (row["count"], row.pct, row.mean_compound) for row in R.sentiment_distribution(scored).collect()}
    assert found == {"positive": (6, 40, pytest.approx(0.8)), "negative": (5, pytest.approx(100 / 3), pytest.approx(-0.4)),
                     "neutral": (4, pytest.approx(400 / 15), 0), "all": (15, 100, pytest.approx(2.8 / 15))}
    assert R.sentiment_distribution(scored.limit(0)).count() == 0


def test_examples_are_the_first_of_each_label(spark, scored):
    texts = spark.createDataFrame([(i, "x" * 150) for i in [*range(25), 0]], "review_id bigint, review_text string")
    found = sorted((row.sentiment_label, row.position, row.review_id, len(row.excerpt)) for row in R.sentiment_examples(scored, texts).collect())
    assert found == [("negative", 1, 10, 100), ("negative", 2, 11, 100), ("neutral", 1, 20, 100), ("neutral", 2, 21, 100),
                     ("positive", 1, 0, 100), ("positive", 2, 1, 100)]


def test_extremes_break_ties_by_name(spark):
    summary = spark.createDataFrame([("b", 5, 0.5, 1.0), ("a", 5, 0.5, 1.0), ("c", 5, -0.5, 0.0)],
                                    "app_name string, review_count bigint, avg_sentiment_score double, positive_ratio double")
    found = [(row.end, row["rank"], row.app_name) for row in R.sentiment_extremes(summary, 2).collect()]
    assert sorted(found) == [("bottom", 1, "c"), ("bottom", 2, "a"), ("top", 1, "a"), ("top", 2, "b")]


def test_categories_take_the_first_listing_of_a_name(spark, scored):
    listings = spark.createDataFrame([(2, "Good", "TOOLS", 1.0), (1, "Good", "GAME", 4.0), (3, "good", "GAME", 0.0)],
                                     "_row_id bigint, name string, category string, rating double")
    found = {row.category: tuple(row)[1:] for row in R.category_sentiment_summary(scored, listings).collect()}
    assert found == {"GAME": (11, 2, pytest.approx(2.8 / 11), pytest.approx(6 / 11), 4.0), "UNMATCHED": (4, 0, 0.0, 0.0, None)}


def test_app_rollup_counts_languages_and_labels(spark):
    rows = [(1, "a", "en", "positive", 0.9), (1, "a", "en", "negative", -0.3), (1, "a", "de", "positive", 0.3), (2, None, "en", "neutral", 0.0)]
    table = spark.createDataFrame(rows, "_row_id bigint, app_id string, language string, sentiment_label string, compound double")
    found = {row.app_id: row for row in R.app_sentiment_rollup(table.selectExpr("*", "1D as positive", "0D as neutral", "0D as negative")).collect()}
    assert found["a"].language_dist == {"en": 2, "de": 1} and found["a"].sentiment_dist == {"positive": 2, "negative": 1}
    assert (found["a"].review_count, found["a"].avg_compound, found["a"].overall_sentiment) == (3, pytest.approx(0.3), "positive")
    assert found[None].overall_sentiment == "neutral"


def test_folded_counts_equal_their_increments(spark, tmp_path):
    table = str(tmp_path / "counts")
    increment = spark.sql("select 'a' app_name, 'positive' sentiment_label, 2L reviews, timestamp'2024-01-01' last_posted_at")
    for batch in range(4):
        SR.commit_batch(increment, table, batch)
        assert SR.current_counts(spark, table).first().reviews == 2 * (batch + 1)
        if batch in (1, 2):
            SR.fold_counts(spark, table, batch)
            SR.fold_counts(spark, table, batch)  # a repeated batch folds again
            SR.commit_batch(increment, table, batch)
        assert SR.current_counts(spark, table).first().reviews == 2 * (batch + 1)
