"""Profile jobs over the processed catalog: correlations, associations, missingness,
interactions, the automated column profile, approximate statistics and the EDA report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import approx as AP
from marketlens.operators import profile as PR
from marketlens.operators import stats as ST
from marketlens.plans.catalog import processed_catalog
from marketlens.sources.sinks import cut_lineage, store_parquet

# Numeric columns of the processed catalog used by rank correlations and interactions.
PROFILE_NUMERIC = ["rating", "rating_count", "installs", "price", "description_length",
                   "description_word_count", "size_mb", "permission_count"]
PROFILE_CATEGORICAL = ["category", "content_rating", "popularity_class", "android_version_min"]


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.rank_correlations(processed_catalog(spark, data_dir), PROFILE_NUMERIC)


def categorical_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.categorical_associations(processed_catalog(spark, data_dir), PROFILE_CATEGORICAL)


def mixed_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.mixed_associations(processed_catalog(spark, data_dir), PROFILE_NUMERIC, PROFILE_CATEGORICAL)


def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.missingness_patterns(processed_catalog(spark, data_dir))


def null_indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.null_indicator_correlations(processed_catalog(spark, data_dir))


def interaction_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.interaction_grid(processed_catalog(spark, data_dir), PROFILE_NUMERIC,
                               ["rating", "installs", "popularity_class"])


def permission_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.permission_correlations(processed_catalog(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.correlation_matrix(processed_catalog(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile reads its input three times, so the cleaned catalog is computed once."""
    return PR.column_profile(cut_lineage(processed_catalog(spark, data_dir)))


def approx_install_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_quantiles(processed_catalog(spark, data_dir), "installs", [0.25, 0.5, 0.75, 0.8, 0.99], 0.001)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_distinct_counts(processed_catalog(spark, data_dir), 0.01)


def approx_category_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = ST.valid_rated(processed_catalog(spark, data_dir))
    return AP.approx_group_quartiles(rated, "category", "rating", 0.01)


def _long(section: str, df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Any table as (section, key, metric, value) rows; values as text."""
    key = F.concat_ws("|", *[F.coalesce(F.col(f"`{k}`").cast("string"), F.lit("")) for k in key_cols]) \
        if key_cols else F.lit("")
    metrics = [c for c in df.columns if c not in key_cols]
    return df.select(F.lit(section).alias("section"), key.alias("key"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").cast("string").alias("value")) for m in metrics]))
        .alias("m")).select("section", "key", "m.metric", "m.value")


def catalog_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, chart tables and summary statistics of the processed catalog as one long table.

    The processed catalog is stored once and every section reads the stored
    copy, so cleaning runs once for the whole report.
    """
    return eda_report(store_parquet(spark, processed_catalog(spark, data_dir), "eda_input"))


def eda_report(p: DataFrame) -> DataFrame:
    """The report sections over a stored processed catalog, as (section, key, metric, value)."""
    installs = p.select("installs")
    sections = [
        ("summary", ST.summary_statistics(p), []),
        ("dataset_summary", ST.dataset_summary(p), ["column_name"]),
        ("describe", ST.describe_numeric(p), ["column_name"]),
        ("profile", PR.column_profile(p).withColumn("alerts", F.array_join("alerts", ",")), ["column_name"]),
        ("value_distribution", ST.value_distribution(p, ["content_rating", "popularity_class"]),
         ["column_name", "value"]),
        ("flag_shares", ST.flag_shares(p), ["column_name"]),
        ("histogram", ST.histogram(installs, "installs", 50, "all")
         .unionByName(ST.histogram(installs.where(F.col("installs") > 0), "installs", 50, "positive")),
         ["variant", "bin"]),
        ("rating_by_category", ST.box_stats(ST.top_category_rows(p, 15), "category", "rating"), ["category"]),
        ("rating_by_content_rating", ST.box_stats(ST.top_category_rows(p, 15), "content_rating", "rating"),
         ["content_rating"]),
        ("permission_stats", ST.permission_stats(p), ["permission_count"]),
        ("permission_correlations", PR.permission_correlations(p), ["column_a", "column_b"]),
        ("correlations", PR.correlation_matrix(p), ["column_a", "column_b"]),
        ("rank_correlations", PR.rank_correlations(p, PROFILE_NUMERIC), ["column_a", "column_b"]),
        ("categorical_associations", PR.categorical_associations(p, PROFILE_CATEGORICAL), ["column_a", "column_b"]),
        ("mixed_associations", PR.mixed_associations(p, PROFILE_NUMERIC, PROFILE_CATEGORICAL),
         ["numeric_column", "categorical_column"]),
        ("interactions", PR.interaction_grid(p, PROFILE_NUMERIC, ["rating", "installs", "popularity_class"]),
         ["x_column", "y_column", "x_bin", "y_bin"]),
        ("missingness", PR.missingness_patterns(p).withColumn("null_columns", F.array_join("null_columns", ",")),
         ["null_columns"]),
        ("top_categories", ST.top_categories(p, 10), ["rank"]),
        ("top_installed", ST.top_installed(p, 10), ["rank"]),
        ("paid_price_by_category", ST.box_stats(
            p.where((F.col("rating") > 0) & (F.col("installs") > 0) & (F.col("price") > 0)), "category", "price"),
         ["category"]),
    ]
    out = None
    for name, df, keys in sections:
        part = _long(name, df, keys)
        out = part if out is None else out.unionByName(part)
    return out
