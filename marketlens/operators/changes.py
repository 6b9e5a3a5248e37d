"""What a new store export changes in the catalog: apps that came, went or have other values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import trimmed_lower
from marketlens.operators.dedup import first_per_key

COMPARED_FIELDS = ["category", "rating", "rating_count", "installs", "price", "content_rating"]


def export_changes(catalog: DataFrame, export: DataFrame, fields: list[str] = COMPARED_FIELDS) -> DataFrame:
    """One row for each app name on either side: added, removed, changed or same.

    Exports carry no app ids, so apps are matched by name, without regard to case or
    white space around it; rows without a name are left out. Where a name repeats, the
    row with the smallest ``_row_id`` speaks for it, so the join meets each name once.
    Two missing values are equal. ``changed_fields`` keeps the order of ``fields``.
    """
    def side(rows: DataFrame, id_name: str, values: str) -> DataFrame:
        named = rows.select(trimmed_lower("name").alias("app_key"), "_row_id", F.struct(*fields).alias(values))
        return first_per_key(named.where("app_key != ''"), "app_key", "_row_id").withColumnRenamed("_row_id", id_name)

    both = side(catalog, "catalog_row_id", "old").join(side(export, "export_row_id", "new"), "app_key", "full")
    differing = F.filter(F.array(*[
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name) for name in fields]), F.isnotnull)
    matched = F.col("catalog_row_id").isNotNull() & F.col("export_row_id").isNotNull()
    changed = F.when(matched, differing).otherwise(F.array().cast("array<string>"))
    status = (F.when(F.col("catalog_row_id").isNull(), "added").when(F.col("export_row_id").isNull(), "removed")
              .when(F.size("changed_fields") > 0, "changed").otherwise("same"))
    return (both.withColumn("changed_fields", changed)
            .select("app_key", status.alias("status"), "catalog_row_id", "export_row_id", "changed_fields"))
