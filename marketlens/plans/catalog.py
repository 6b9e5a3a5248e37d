"""Catalog jobs: ingest, clean, the per-column parsers, deduplication and splits.

Each job takes a Spark session and the folder holding the exported tables and
returns a DataFrame; jobs that store a table return the stored copy.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import parsing as P
from marketlens.functions.hashing import digest_columns
from marketlens.functions.numbers import compact_number, safe_ratio
from marketlens.operators import features as FE
from marketlens.operators import changes as CH
from marketlens.operators import split as S
from marketlens.operators.cleaning import clean_and_engineer, parse_row_local
from marketlens.operators.dedup import first_per_key
from marketlens.operators.ordering import chunk_ids, export_chunks
from marketlens.operators.refresh import refresh_catalog
from marketlens.operators.rejects import rejected_values
from marketlens.session import new_output_dir
from marketlens.sources import pages as PG
from marketlens.sources import tables
from marketlens.sources.catalog import ingest_catalog, unify, validation_report
from marketlens.sources.csv_export import read_stored_exports
from marketlens.sources.files import file_manifest
from marketlens.sources.sinks import store_parquet, stored_path


def unified_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified catalog as a lazy plan over the export (not stored)."""
    return unify(tables.listings(spark, data_dir))


def processed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed catalog as a lazy plan (not stored)."""
    return clean_and_engineer(unified_catalog(spark, data_dir))


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the export and store the unified 14-column catalog with its row order."""
    return ingest_catalog(spark, data_dir)


def catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and derive features, keep one row per app_id, store as Parquet, read back."""
    return store_parquet(spark, processed_catalog(spark, data_dir), "catalog_processed", publish=True)


def installs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    u = unified_catalog(spark, data_dir)
    return u.select("_row_id", P.installs_count("installs").alias("installs"))


def price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    u = unified_catalog(spark, data_dir)
    return u.select("_row_id", P.price_value("price").alias("price"))


def permissions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    u = unified_catalog(spark, data_dir)
    return u.select("_row_id", P.permission_list("permissions").alias("permissions"))


def description_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    u = unified_catalog(spark, data_dir)
    return u.select("_row_id",
                    P.description_length("description").alias("description_length"),
                    P.description_word_count("description").alias("description_word_count"))


def keyword_flags_table(spark: SparkSession, data_dir: str) -> DataFrame:
    u = unified_catalog(spark, data_dir)
    flags = FE.keyword_flag_columns("description")
    return u.select("_row_id", *[c.alias(n) for n, c in flags.items()])


def normalized_categoricals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    u = unified_catalog(spark, data_dir)
    return u.select("_row_id", P.normalized_category("category").alias("category"),
                    P.filled_content_rating("content_rating").alias("content_rating"))


def rule_flags_table(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_row_local(unified_catalog(spark, data_dir))
    return parsed.select("_row_id", "has_inapp", "is_game", "is_family_friendly", "is_highly_rated")


def popular_flag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    df = installs_table(spark, data_dir)
    return FE.add_popular_flag(df)


def size_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    u = unified_catalog(spark, data_dir)
    return (u.select("_row_id", P.size_number("size").alias("size_mb"))
            .withColumn("is_large_app", FE.size_flag("size_mb")))


def permission_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    perms = permissions_table(spark, data_dir)
    cols = FE.permission_feature_columns("permissions")
    return perms.select("_row_id", *[c.alias(n) for n, c in cols.items()])


def popularity_class_table(spark: SparkSession, data_dir: str) -> DataFrame:
    df = installs_table(spark, data_dir)
    return df.withColumn("popularity_class", FE.popularity_class("installs"))


def custom_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    processed = processed_catalog(spark, data_dir)
    cols = FE.custom_feature_columns()
    return processed.select("_row_id", *[c.alias(n) for n, c in cols.items()])


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    u = unified_catalog(spark, data_dir).select("_row_id", "app_id")
    return first_per_key(u, "app_id", "_row_id")


def hash_columns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    u = unified_catalog(spark, data_dir)
    return u.select("_row_id", *digest_columns("app_id", ["md5", "sha1", "sha256"]))


def safe_ratio_table(spark: SparkSession, data_dir: str) -> DataFrame:
    p = processed_catalog(spark, data_dir)
    return p.select("_row_id",
                    safe_ratio("rating_count", "installs").alias("reviews_per_install"),
                    safe_ratio("price", "size_mb").alias("price_per_mb"))


def compact_numbers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    p = processed_catalog(spark, data_dir)
    return p.select("_row_id", "installs", compact_number("installs", 2).alias("installs_text"))


def validate_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation_report(spark, tables.table_path(data_dir, "app_listings"))


def catalog_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash split of the processed catalog; the three splits are stored and audited."""
    processed = processed_catalog(spark, data_dir)
    result = S.split_and_store(spark, processed)
    shared = result.audit.where("kind = 'overlap' and rows > 0").collect()
    if shared:
        raise ValueError(f"splits share apps: {shared}")
    return result.assignments.select("_row_id", "app_id", "split")


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    processed = processed_catalog(spark, data_dir)
    return S.split_audit(S.assign_split(processed))


def split_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    processed = processed_catalog(spark, data_dir)
    splits = S.assign_split(processed.select("_row_id", "app_id"))
    return S.members_of(processed, splits, "test").select("_row_id", "app_id")


def chunked_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-ordered chunks of the processed catalog, each exported as its own output."""
    processed = processed_catalog(spark, data_dir)
    chunked = chunk_ids(processed, 1000)
    stored = export_chunks(spark, chunked)
    return stored.select("_row_id", "chunk_id")


def catalog_refresh(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Folds the listings into a stored catalog, month by month, and reports what each month changed.

    ``state`` is the folder of a catalog kept so far; only months that it doesn't hold
    are applied. Without one, a new catalog is begun.
    """
    return refresh_catalog(spark, tables.listings(spark, data_dir), state or new_output_dir(spark, "catalog_refresh"))


def listing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantines raw listing values that cleaning can't use; their number by field is stored beside them."""
    rejects = store_parquet(spark, rejected_values(unified_catalog(spark, data_dir)), "listing_rejects")
    store_parquet(spark, rejects.groupBy("field").agg(F.count("*").alias("rejected")), "listing_reject_counts")
    return rejects


def catalog_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified catalog read from the store's CSV export files, which a table holds."""
    return read_stored_exports(tables.listing_files(spark, data_dir))


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares the newest CSV export with the catalog by app name and stores what changed."""
    export = parse_row_local(catalog_csv_ingest(spark, data_dir))
    changes = CH.export_changes(processed_catalog(spark, data_dir), export)
    return store_parquet(spark, changes, "export_changes")


# Reference SQL (DuckDB dialect, tables as views under their own names) that
# states independently what the jobs above return; tests compare the two.
PROCESSED_CATALOG_CTE = (Path(__file__).with_name("catalog_reference.sql")).read_text()

PROCESSED_CATALOG_SQL = PROCESSED_CATALOG_CTE + "SELECT * FROM processed"

INSTALLS_SQL = PROCESSED_CATALOG_CTE + "SELECT _row_id, installs_n AS installs FROM numbers"

PRICE_SQL = PROCESSED_CATALOG_CTE + "SELECT _row_id, price_n AS price FROM numbers"

PERMISSIONS_SQL = PROCESSED_CATALOG_CTE + "SELECT _row_id, permissions_l AS permissions FROM numbers"

DESCRIPTION_METRICS_SQL = PROCESSED_CATALOG_CTE + (
    "SELECT _row_id, description_length, description_word_count FROM featured")

KEYWORD_FLAGS_SQL = PROCESSED_CATALOG_CTE + (
    "SELECT _row_id, desc_has_best, desc_has_top, desc_has_premium, desc_has_pro, desc_has_free, "
    "desc_has_easy, desc_has_simple, desc_has_fast, desc_has_secure, desc_has_offline, "
    "desc_has_online, desc_has_new, desc_has_updated FROM featured")

NORMALIZED_CATEGORICALS_SQL = PROCESSED_CATALOG_CTE + (
    "SELECT _row_id, category, content_rating FROM featured")

RULE_FLAGS_SQL = PROCESSED_CATALOG_CTE + (
    "SELECT _row_id, has_inapp, is_game, is_family_friendly, is_highly_rated FROM featured")

POPULAR_FLAG_SQL = PROCESSED_CATALOG_CTE + "SELECT _row_id, installs, is_popular FROM featured"

SIZE_FEATURES_SQL = PROCESSED_CATALOG_CTE + "SELECT _row_id, size_mb, is_large_app FROM featured"

PERMISSION_FEATURES_SQL = PROCESSED_CATALOG_CTE + (
    "SELECT _row_id, permission_count, has_sensitive_permissions FROM featured")

POPULARITY_CLASS_SQL = PROCESSED_CATALOG_CTE + (
    "SELECT _row_id, installs, popularity_class FROM featured")

CUSTOM_FEATURES_SQL = PROCESSED_CATALOG_CTE + (
    "SELECT _row_id, (price > 10 AND rating > 4) AS is_premium, "
    "CASE WHEN installs = 0 THEN 0.0 ELSE rating_count / installs END AS engagement_score "
    "FROM processed")

DEDUP_LISTINGS_SQL = (
    "SELECT listing_id AS _row_id, app_id FROM app_listings "
    "QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY listing_id) = 1")

HASH_COLUMNS_SQL = (
    "SELECT listing_id AS _row_id, md5(app_id) AS md5, sha1(app_id) AS sha1, "
    "sha256(app_id) AS sha256 FROM app_listings")

SAFE_RATIO_SQL = PROCESSED_CATALOG_CTE + (
    "SELECT _row_id, "
    "CASE WHEN installs = 0 THEN 0.0 ELSE rating_count / installs END AS reviews_per_install, "
    "CASE WHEN size_mb IS NULL OR size_mb = 0 OR isnan(size_mb) THEN 0.0 ELSE price / size_mb END "
    "AS price_per_mb FROM processed")

SPLIT_ASSIGNMENT_CTE = PROCESSED_CATALOG_CTE.rstrip().rstrip(")") + (
    "), split_u AS (SELECT *, CAST(('0x' || substr(md5(coalesce(app_id, 'nan') || '_42'), 1, 8)) "
    "AS UBIGINT) / 4294967296.0 AS _u FROM processed), "
    "assigned AS (SELECT *, CASE WHEN _u < 0.7 THEN 'train' WHEN _u < 0.85 THEN 'valid' "
    "ELSE 'test' END AS split FROM split_u) ")

CATALOG_SPLIT_SQL = SPLIT_ASSIGNMENT_CTE + "SELECT _row_id, app_id, split FROM assigned"

SPLIT_MEMBERSHIP_SQL = SPLIT_ASSIGNMENT_CTE + (
    "SELECT _row_id, app_id FROM processed p WHERE EXISTS (SELECT 1 FROM assigned a "
    "WHERE a.split = 'test' AND a.app_id IS NOT DISTINCT FROM p.app_id)")

SPLIT_AUDIT_SQL = SPLIT_ASSIGNMENT_CTE + (
    ", names AS (SELECT * FROM (VALUES ('train'), ('valid'), ('test')) t(split)), "
    "ids AS (SELECT app_id, max(split = 'train')::INT AS t, max(split = 'valid')::INT AS v, "
    "max(split = 'test')::INT AS s FROM assigned GROUP BY app_id) "
    "SELECT 'size' AS kind, n.split AS split_a, NULL::VARCHAR AS split_b, "
    "CAST(count(a._row_id) AS BIGINT) AS rows, count(a._row_id) / (SELECT count(*) FROM assigned) "
    "AS share FROM names n LEFT JOIN assigned a ON a.split = n.split GROUP BY n.split "
    "UNION ALL SELECT 'overlap', 'train', 'valid', CAST(coalesce(sum(t * v), 0) AS BIGINT), NULL FROM ids "
    "UNION ALL SELECT 'overlap', 'train', 'test', CAST(coalesce(sum(t * s), 0) AS BIGINT), NULL FROM ids "
    "UNION ALL SELECT 'overlap', 'valid', 'test', CAST(coalesce(sum(v * s), 0) AS BIGINT), NULL FROM ids")

CHUNKED_EXPORT_SQL = PROCESSED_CATALOG_CTE + (
    "SELECT _row_id, CAST((row_number() OVER (ORDER BY _row_id) - 1) // 1000 AS BIGINT) "
    "AS chunk_id FROM processed")

VALIDATE_TABLE_SQL = (
    "SELECT * FROM (VALUES ('table_present', true), ('enough_rows', (SELECT count(*) >= 1 "
    "FROM app_listings)), ('required_columns', true), ('not_empty', (SELECT count(*) > 0 "
    "FROM app_listings))) t(\"check\", passed)")


def url_app_id_table(spark: SparkSession, data_dir: str) -> DataFrame:
    p = tables.pages(spark, data_dir)
    return p.select("page_id", "url", PG.url_app_id("url").alias("app_id"))


def page_records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.page_records(tables.pages(spark, data_dir))


def page_catalog_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records made from stored pages, appended to the unified catalog and stored."""
    appended = PG.append_page_records(unified_catalog(spark, data_dir),
                                      PG.page_records(tables.pages(spark, data_dir)))
    return store_parquet(spark, appended, "catalog_with_pages")


def file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest (path, length, md5) of the files of the stored processed catalog."""
    stored = catalog_clean(spark, data_dir)
    return file_manifest(spark, stored_path(stored), "md5")


URL_APP_ID_SQL = (
    "SELECT page_id, url, CASE WHEN url IS NOT NULL AND contains(url, 'id=') THEN "
    "split_part(split_part(substr(url, strpos(url, 'id=') + 3), 'id=', 1), '&', 1) ELSE 'unknown' END "
    "AS app_id FROM listing_pages")
