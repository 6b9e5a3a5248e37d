"""Exploration jobs over the processed catalog: summaries, distributions and chart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import stats as ST
from marketlens.operators.ordering import head_tail, seeded_sample
from marketlens.plans.catalog import PROCESSED_CATALOG_CTE, processed_catalog


def category_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the ten largest categories are rated best."""
    return ST.category_rating_stats(processed_catalog(spark, data_dir), 10)


def top_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ST.top_category_rows(processed_catalog(spark, data_dir), 15)
    return rows.select("_row_id", "category", "rating")


def validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.validity_counts(processed_catalog(spark, data_dir))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.summary_statistics(processed_catalog(spark, data_dir))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.value_distribution(processed_catalog(spark, data_dir),
                                 ["content_rating", "popularity_class"])


def flag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.flag_shares(processed_catalog(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.dataset_summary(processed_catalog(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.describe_numeric(processed_catalog(spark, data_dir))


def install_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.install_statistics(processed_catalog(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-bin install histograms over all listings and over installed ones."""
    p = processed_catalog(spark, data_dir).select("installs")
    return (ST.histogram(p, "installs", 50, "all")
            .unionByName(ST.histogram(p.where(F.col("installs") > 0), "installs", 50, "positive")))


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating box statistics by category and by content rating over the top-category rows."""
    p = processed_catalog(spark, data_dir)
    rows = ST.top_category_rows(p, 15)
    by_cat = ST.box_stats(rows, "category", "rating").select(
        F.lit("category").alias("group_by"), F.col("category").alias("group_value"), "*").drop("category")
    by_cr = ST.box_stats(rows, "content_rating", "rating").select(
        F.lit("content_rating").alias("group_by"), F.col("content_rating").alias("group_value"),
        "*").drop("content_rating")
    return by_cat.unionByName(by_cr)


def paid_price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    p = processed_catalog(spark, data_dir)
    paid = p.where((F.col("rating") > 0) & (F.col("installs") > 0) & (F.col("price") > 0))
    return ST.box_stats(paid, "category", "price")


def permission_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.permission_stats(processed_catalog(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.top_categories(processed_catalog(spark, data_dir), 10)


def top_installed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.top_installed(processed_catalog(spark, data_dir), 10)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = processed_catalog(spark, data_dir)
    return seeded_sample(p.select("_row_id", "app_id"), 10_000, 42)


def head_tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = processed_catalog(spark, data_dir)
    return head_tail(p, 10, "_row_id", ["_row_id", "app_id", "name"])


# Reference SQL (DuckDB dialect) stating what the jobs above return.
_P = PROCESSED_CATALOG_CTE

CATEGORY_RATING_STATS_SQL = _P + """
, per_cat AS (
    SELECT category, count(*) AS n, avg(rating) AS m, stddev_samp(rating) AS s
    FROM processed WHERE rating > 0 AND rating <= 5 GROUP BY category
    ORDER BY n DESC, category LIMIT 10
), rounded AS (
    SELECT category, round(CAST(m AS DECIMAL(38, 10)), 2)::DOUBLE AS mean_rating,
           round(CAST(s AS DECIMAL(38, 10)), 2)::DOUBLE AS std_rating, CAST(n AS BIGINT) AS rating_count
    FROM per_cat
)
SELECT category, mean_rating, std_rating, rating_count,
       CAST(row_number() OVER (ORDER BY mean_rating DESC, category) AS INTEGER) AS rank
FROM rounded"""

TOP_CATEGORY_ROWS_SQL = _P + """
, valid AS (SELECT * FROM processed WHERE rating > 0 AND rating <= 5),
top AS (SELECT category FROM valid GROUP BY category ORDER BY count(*) DESC, category LIMIT 15)
SELECT _row_id, category, rating FROM valid WHERE category IN (SELECT category FROM top)"""

VALIDITY_COUNTS_SQL = _P + """
SELECT * FROM (
    SELECT 'rated' AS filter, CAST(count(*) FILTER (WHERE rating > 0) AS BIGINT) AS rows FROM processed
    UNION ALL SELECT 'valid_rating', count(*) FILTER (WHERE rating > 0 AND rating <= 5) FROM processed
    UNION ALL SELECT 'strict_rating', count(*) FILTER (WHERE rating >= 1 AND rating <= 5) FROM processed
    UNION ALL SELECT 'installed', count(*) FILTER (WHERE installs > 0) FROM processed
    UNION ALL SELECT 'paid', count(*) FILTER (WHERE price > 0) FROM processed
    UNION ALL SELECT 'has_target', count(*) FILTER (WHERE popularity_class IS NOT NULL) FROM processed)"""

SUMMARY_STATISTICS_SQL = _P + """
, top AS (SELECT category, count(*) AS c FROM processed WHERE category IS NOT NULL
          GROUP BY category ORDER BY c DESC, category LIMIT 1)
SELECT CAST(count(*) AS BIGINT) AS total_apps,
       CAST(count(DISTINCT category) AS BIGINT) AS unique_categories,
       100.0 * avg(CASE WHEN price = 0 THEN 1.0 ELSE 0.0 END) AS free_apps_pct,
       avg(rating) FILTER (WHERE rating > 0) AS avg_rating,
       stddev_samp(rating) FILTER (WHERE rating > 0) AS rating_std,
       100.0 * avg(CASE WHEN rating >= 4 THEN 1.0 ELSE 0.0 END) FILTER (WHERE rating > 0) AS highly_rated_pct,
       CAST(median(installs) FILTER (WHERE installs > 0) AS DOUBLE) AS median_installs,
       CAST(count(*) FILTER (WHERE installs >= 1000000) AS BIGINT) AS apps_over_1m_installs,
       (SELECT category FROM top) AS top_category,
       (SELECT CAST(c AS BIGINT) FROM top) AS top_category_count
FROM processed"""

VALUE_DISTRIBUTION_SQL = _P + """
, long AS (SELECT 'content_rating' AS column_name, content_rating AS value FROM processed
           UNION ALL SELECT 'popularity_class', popularity_class FROM processed),
counts AS (SELECT column_name, value, count(*) AS c FROM long WHERE value IS NOT NULL
           GROUP BY column_name, value)
SELECT column_name, value, CAST(c AS BIGINT) AS count,
       c / sum(c) OVER (PARTITION BY column_name) AS share FROM counts"""

FLAG_SHARES_SQL = _P + """
, flags AS (UNPIVOT (SELECT desc_has_best, desc_has_top, desc_has_premium, desc_has_pro, desc_has_free,
    desc_has_easy, desc_has_simple, desc_has_fast, desc_has_secure, desc_has_offline, desc_has_online,
    desc_has_new, desc_has_updated, has_inapp, is_game, is_family_friendly, is_popular, is_highly_rated,
    is_large_app, has_sensitive_permissions FROM processed)
    ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, CAST(count(*) FILTER (WHERE v) AS BIGINT) AS true_count,
       100.0 * count(*) FILTER (WHERE v) / count(*) AS true_pct
FROM flags GROUP BY column_name"""

INSTALL_STATISTICS_SQL = _P + """
SELECT CAST(median(installs) AS DOUBLE) AS median_installs, avg(installs) AS mean_installs,
       CAST(quantile_cont(installs, 0.99) AS DOUBLE) AS p99_installs,
       CAST(count(*) FILTER (WHERE installs >= 1000000) AS BIGINT) AS over_1m,
       CAST(count(*) FILTER (WHERE installs >= 100000000) AS BIGINT) AS over_100m
FROM processed"""

HISTOGRAM_SQL = _P + """
, variants AS (SELECT 'all' AS variant, installs::DOUBLE AS x FROM processed
               UNION ALL SELECT 'positive', installs::DOUBLE FROM processed WHERE installs > 0),
bounds AS (SELECT variant, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50.0 AS w
           FROM variants GROUP BY variant),
binned AS (SELECT v.variant, CASE WHEN b.w = 0 THEN 1 ELSE least(CAST(floor((x - lo) / w) AS INTEGER) + 1, 50) END AS bin
           FROM variants v JOIN bounds b USING (variant)),
counts AS (SELECT variant, bin, count(*) AS c FROM binned GROUP BY variant, bin),
frame AS (SELECT b.variant, CAST(g.i AS INTEGER) AS bin, b.lo, b.hi, b.w
          FROM bounds b, range(1, 51) g(i))
SELECT f.variant, f.bin, f.lo + (f.bin - 1) * f.w AS lower,
       CASE WHEN f.bin = 50 THEN f.hi ELSE f.lo + f.bin * f.w END AS upper,
       CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM frame f LEFT JOIN counts c ON c.variant = f.variant AND c.bin = f.bin"""

PERMISSION_STATS_SQL = _P + """
SELECT permission_count,
       round(CAST(avg(rating) AS DECIMAL(38, 10)), 3)::DOUBLE AS rating_mean,
       round(CAST(stddev_samp(rating) AS DECIMAL(38, 10)), 3)::DOUBLE AS rating_std,
       CAST(count(*) AS BIGINT) AS rating_count,
       round(CAST(avg(installs) AS DECIMAL(38, 10)), 3)::DOUBLE AS installs_mean,
       round(CAST(avg(price) AS DECIMAL(38, 10)), 3)::DOUBLE AS price_mean
FROM processed WHERE rating > 0 GROUP BY permission_count"""

TOP_CATEGORIES_SQL = _P + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank, category,
       CAST(count(*) AS BIGINT) AS count
FROM processed GROUP BY category ORDER BY count(*) DESC, category LIMIT 10"""

TOP_INSTALLED_SQL = _P + """
SELECT CAST(row_number() OVER (ORDER BY installs DESC, _row_id) AS INTEGER) AS rank, _row_id, name,
       category, installs, rating
FROM processed ORDER BY installs DESC, _row_id LIMIT 10"""

SAMPLE_ROWS_SQL = _P + """
SELECT _row_id, app_id FROM processed ORDER BY md5(CAST(_row_id AS VARCHAR) || '_42') LIMIT 10000"""

HEAD_TAIL_SQL = _P + """
SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY _row_id) AS INTEGER) AS position, _row_id, app_id, name
FROM processed QUALIFY position <= 10
UNION ALL
SELECT 'tail', CAST(row_number() OVER (ORDER BY _row_id DESC) AS INTEGER), _row_id, app_id, name
FROM processed QUALIFY row_number() OVER (ORDER BY _row_id DESC) <= 10"""

BOX_STATS_TEMPLATE = """
, q AS (SELECT {group} AS g, count(*) AS n, quantile_cont({value}, 0.25) AS q1,
               quantile_cont({value}, 0.5) AS median, quantile_cont({value}, 0.75) AS q3
        FROM {rows} WHERE {value} IS NOT NULL GROUP BY {group}),
w AS (SELECT r.{group} AS g,
             min(r.{value}) FILTER (WHERE r.{value} >= q.q1 - 1.5 * (q.q3 - q.q1) AND r.{value} <= q.q3 + 1.5 * (q.q3 - q.q1)) AS lw,
             max(r.{value}) FILTER (WHERE r.{value} >= q.q1 - 1.5 * (q.q3 - q.q1) AND r.{value} <= q.q3 + 1.5 * (q.q3 - q.q1)) AS uw,
             count(*) FILTER (WHERE r.{value} < q.q1 - 1.5 * (q.q3 - q.q1) OR r.{value} > q.q3 + 1.5 * (q.q3 - q.q1)) AS o
      FROM {rows} r JOIN q ON q.g = r.{group} WHERE r.{value} IS NOT NULL GROUP BY r.{group})
"""

PAID_PRICE_BOX_STATS_SQL = _P + """
, paid AS (SELECT * FROM processed WHERE rating > 0 AND installs > 0 AND price > 0)
""" + BOX_STATS_TEMPLATE.format(group="category", value="price", rows="paid") + """
SELECT q.g AS category, CAST(n AS BIGINT) AS n, q1, median, q3, CAST(lw AS DOUBLE) AS lower_whisker,
       CAST(uw AS DOUBLE) AS upper_whisker, CAST(o AS BIGINT) AS outliers FROM q JOIN w USING (g)"""
