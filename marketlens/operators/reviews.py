"""Review-level jobs built on the sentiment operators: scoring, summaries and examples.

Per-app summaries aggregate map-side before any shuffle, so an app that
collects a tenth of all reviews sends one partial row per task. Joins to the
catalog happen after that aggregation, on one row per app name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import round_half_up
from marketlens.operators import sentiment as SE
from marketlens.operators.dedup import first_per_key
from marketlens.operators.ordering import top_k

LABELS = ["positive", "neutral", "negative"]


def unique_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id; rows sharing a review_id are verbatim copies."""
    return reviews.dropDuplicates(["review_id"])


def flat_review_scores(reviews: DataFrame, lexicon: DataFrame, also: tuple[str, ...] = (), min_chars: int = 10) -> DataFrame:
    """Valence scores of every review longer than ``min_chars`` raw characters (spaces counted), with a label.

    ``also`` names columns to pass on. Copies of a review have equal scores, so they are
    dropped after scoring, when no text has to be shuffled.
    """
    keys = ["review_id", "app_name", *also]
    scores = SE.lexicon_scores(reviews.where(F.length("review_text") > min_chars), keys, "review_text", lexicon)
    return unique_reviews(scores.select(*keys, *SE.valence_columns())).withColumn("sentiment_label", SE.sentiment_label("compound"))


def app_sentiment_summary(scores: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Per app name with at least ``min_reviews`` kept reviews: count, mean score, positive share."""
    per_app = scores.groupBy("app_name").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("compound").alias("_avg"),
        F.avg((F.col("sentiment_label") == "positive").cast("double")).alias("_pos"))
    return per_app.where(F.col("review_count") >= min_reviews).select(
        "app_name", F.col("review_count").cast("bigint"),
        round_half_up("_avg", 3).alias("avg_sentiment_score"),
        round_half_up("_pos", 3).alias("positive_ratio"))


def sentiment_distribution(scores: DataFrame) -> DataFrame:
    """Count, share and mean scores per label, plus an 'all' row; no rows for no reviews."""
    rows = scores.rollup("sentiment_label").agg(
        F.count(F.lit(1)).alias("count"), *[F.avg(c).alias(f"mean_{c}") for c in SE.SCORE_COLUMNS])
    total = F.max("count").over(Window.partitionBy())  # over one row per label
    return rows.select(F.coalesce("sentiment_label", F.lit("all")).alias("label"), "count",
                       (100.0 * F.col("count") / total).alias("pct"), *[f"mean_{c}" for c in SE.SCORE_COLUMNS])


def sentiment_examples(scores: DataFrame, reviews: DataFrame, per_label: int = 2,
                       chars: int = 100) -> DataFrame:
    """The first ``per_label`` reviews (by review_id) of each label, text cut to ``chars``.

    One distributed top-k per label: a label holds about a third of all
    reviews, so it is never gathered into one window partition. Texts are
    looked up for the chosen few only.
    """
    chosen = reduce(DataFrame.unionByName, [
        top_k(scores.where(F.col("sentiment_label") == label), per_label, [F.asc("review_id")], "position")
        for label in LABELS])
    # ``per_label`` rows for each label.
    found = unique_reviews(reviews.select("review_id", "review_text").join(F.broadcast(chosen), "review_id"))
    return found.select("sentiment_label", F.col("position").cast("int"), "review_id",
                        F.substring("review_text", 1, chars).alias("excerpt"), "compound")


def sentiment_extremes(summary: DataFrame, k: int = 10) -> DataFrame:
    cols = ["app_name", "avg_sentiment_score", "review_count", "positive_ratio"]
    top = top_k(summary, k, [F.desc("avg_sentiment_score"), F.asc("app_name")])
    bottom = top_k(summary, k, [F.asc("avg_sentiment_score"), F.asc("app_name")])
    return (top.select(F.lit("top").alias("end"), F.col("rank").cast("int"), *cols)
            .unionByName(bottom.select(F.lit("bottom").alias("end"), F.col("rank").cast("int"), *cols)))


def category_sentiment_summary(scores: DataFrame, processed: DataFrame) -> DataFrame:
    """Review sentiment per category, matching reviews to listings by exact name.

    Reviews are first reduced to one row per app name (map-side combined, so
    hot apps cost nothing extra); only then are names matched to the first
    listing carrying them and rolled up by category.
    """
    per_name = scores.groupBy("app_name").agg(
        F.count(F.lit(1)).alias("_reviews"), F.sum("compound").alias("_sum"),
        F.count_if(F.col("sentiment_label") == "positive").alias("_positive"))
    listing = first_per_key(processed.where(F.col("name").isNotNull())
                            .select(F.col("name").alias("app_name"), "_row_id", "category", "rating"),
                            "app_name", "_row_id")
    matched = per_name.join(listing, "app_name", "left")
    cat = F.coalesce(F.when(F.col("_row_id").isNotNull(), F.col("category")), F.lit("UNMATCHED"))
    return matched.groupBy(cat.alias("category")).agg(
        F.sum("_reviews").cast("bigint").alias("reviews"),
        F.count("_row_id").cast("bigint").alias("apps"),
        (F.sum("_sum") / F.sum("_reviews")).alias("mean_compound"),
        (F.sum("_positive") / F.sum("_reviews")).alias("positive_share"),
        F.avg(F.when(F.col("rating") > 0, F.col("rating"))).alias("mean_listing_rating"))


def nested_reviews(processed: DataFrame, min_chars: int = 5) -> DataFrame:
    """One row per nested review item whose stripped text is longer than ``min_chars``."""
    items = processed.select("_row_id", "app_id", F.posexplode("reviews").alias("position", "_item"))
    stripped = F.regexp_replace("_item", r"(?U)^\s+|\s+$", "")
    return items.where(F.col("_item").isNotNull() & (F.length(stripped) > min_chars)) \
        .withColumn("position", F.col("position").cast("int"))


def nested_review_sentiment(processed: DataFrame, lexicon: DataFrame, language_words: DataFrame) -> DataFrame:
    items = nested_reviews(processed).withColumn("review_text", F.substring("_item", 1, 200))
    return SE.analyze_text(items, ["_row_id", "app_id", "position", "review_text"], "_item", lexicon, language_words)


def app_sentiment_rollup(scored: DataFrame) -> DataFrame:
    """Per app: review count, mean scores, language and label distributions, overall label.

    Grouped by the listing row (one per app_id in the processed catalog, a
    missing app_id included). Reviews are first counted by app, language and
    label, so the scores are read once and an app's list of counts holds at
    most three entries per language.
    """
    keys, values = ["_row_id", "app_id"], ["language", "sentiment_label"]
    cells = scored.groupBy(*keys, *values).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in SE.SCORE_COLUMNS])
    apps = cells.groupBy(*keys).agg(
        F.sum("_n").alias("review_count"),
        *[(F.sum(c) / F.sum("_n")).alias(f"avg_{c}") for c in SE.SCORE_COLUMNS],
        F.collect_list(F.struct(*values, "_n")).alias("_cells"))

    def counts(value):
        def entry(v):
            own = F.filter("_cells", lambda cell: cell[value] == v)
            return F.struct(v, F.aggregate(own, F.lit(0).cast("bigint"), lambda total, cell: total + cell["_n"]))
        return F.map_from_entries(F.transform(F.array_distinct(F.col(f"_cells.{value}")), entry))

    return apps.select("app_id", "review_count", *[f"avg_{c}" for c in SE.SCORE_COLUMNS],
                      counts("language").alias("language_dist"), counts("sentiment_label").alias("sentiment_dist"),
                      SE.sentiment_label(F.col("avg_compound")).alias("overall_sentiment"))
