"""Catalog ingest: validate the raw listing export and store the unified catalog.

The unified catalog keeps every raw field as text plus ``_row_id``, the
listing's position in the export, which later jobs use wherever row order
matters (first re-listing wins, head and tail, chunking).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources import tables
from marketlens.sources.sinks import store_parquet

# The unified catalog's fields, in order, after the row id.
UNIFIED_COLUMNS = ["app_id", "name", "category", "rating", "rating_count", "installs", "price",
                   "content_rating", "size", "permissions", "last_updated",
                   "android_version_min", "description", "reviews"]

VALIDATION_CHECKS = ["table_present", "enough_rows", "required_columns", "not_empty"]


class TableValidationError(ValueError):
    """Raised by the strict validation when a check fails."""


def _open(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def validation_results(spark: SparkSession, path: str, required=None,
                       min_rows: int = 1) -> list[tuple[str, bool | None]]:
    """Run the checks in order; after the first failure the rest are not run (None).

    Row checks read at most ``min_rows`` rows, never the whole table.
    """
    required = UNIFIED_COLUMNS if required is None else list(required)
    df = _open(spark, path)
    results: list[tuple[str, bool | None]] = []

    def run(check, fn):
        if results and results[-1][1] is not True:
            results.append((check, None))
        else:
            results.append((check, bool(fn())))

    run("table_present", lambda: df is not None)
    run("enough_rows", lambda: df.limit(min_rows).count() >= min_rows)
    run("required_columns", lambda: all(c in df.columns for c in required))
    run("not_empty", lambda: not df.isEmpty())
    return results


def validate_table(spark: SparkSession, path: str, required=None, min_rows: int = 1) -> None:
    """Strict form: raise naming the first failed check."""
    for check, passed in validation_results(spark, path, required, min_rows):
        if passed is False:
            raise TableValidationError(f"table check failed: {check} ({path})")


def validation_report(spark: SparkSession, path: str, required=None, min_rows: int = 1) -> DataFrame:
    rows = validation_results(spark, path, required, min_rows)
    return spark.createDataFrame(rows, "check string, passed boolean")


def unify(listings: DataFrame) -> DataFrame:
    """Raw listings to the unified catalog: row id plus the 14 fields, untouched."""
    return listings.select(F.col("listing_id").alias("_row_id"), *UNIFIED_COLUMNS)


def ingest_catalog(spark: SparkSession, data_dir: str, store: bool = True,
                   min_rows: int = 1) -> DataFrame:
    """Validate the listing export, then return (and by default store) the unified catalog.

    Validation happens before anything is written and fails the job. The
    stored table is a new version, so a rerun never duplicates rows.
    """
    path = tables.table_path(data_dir, "app_listings")
    validate_table(spark, path, UNIFIED_COLUMNS, min_rows)
    unified = unify(tables.listings(spark, data_dir))
    if not store:
        return unified
    return store_parquet(spark, unified, "catalog_unified", publish=True)
