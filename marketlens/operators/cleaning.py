"""The cleaning pipeline: unified catalog (text) to the processed 39-column table.

One lazy plan: every parser and flag is a projection fused into the scan's
code-generated stage; the popularity threshold is one global aggregate used as
a scalar subquery; deduplication is one shuffle on ``app_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import parsing as P
from marketlens.operators import features as FE
from marketlens.operators.dedup import first_per_key

PROCESSED_COLUMNS = [
    "_row_id", "app_id", "name", "category", "rating", "rating_count", "installs", "price",
    "content_rating", "size", "permissions", "last_updated", "android_version_min",
    "description", "reviews", "description_length", "description_word_count",
    *[f"desc_has_{k}" for k in FE.DESCRIPTION_KEYWORDS],
    "has_inapp", "is_game", "is_family_friendly", "is_popular", "is_highly_rated",
    "size_mb", "is_large_app", "permission_count", "has_sensitive_permissions",
    "popularity_class",
]


def parse_row_local(unified: DataFrame) -> DataFrame:
    """Every row-local parser and flag, in one projection (streams accepted).

    Rule flags read the raw category and content rating, because the
    reference order sets them before normalization.
    """
    parsed = unified.select(
        "_row_id", "app_id", "name",
        F.col("category").alias("_raw_category"),
        P.number_or_zero("rating").alias("rating"),
        P.count_or_zero("rating_count").alias("rating_count"),
        P.installs_count("installs").alias("installs"),
        P.price_value("price").alias("price"),
        F.col("content_rating").alias("_raw_content_rating"),
        "size",
        P.permission_list("permissions").alias("permissions"),
        "last_updated", "android_version_min", "description", "reviews",
    )
    features = {
        "description_length": P.description_length("description"),
        "description_word_count": P.description_word_count("description"),
        **FE.keyword_flag_columns("description"),
        **FE.rule_flag_columns(category="_raw_category", content_rating="_raw_content_rating"),
        "size_mb": P.size_number("size"),
    }
    out = parsed.withColumns(features)
    out = out.withColumns({
        "is_large_app": FE.size_flag("size_mb"),
        **FE.permission_feature_columns("permissions"),
        "popularity_class": FE.popularity_class("installs"),
        "category": P.normalized_category("_raw_category"),
        "content_rating": P.filled_content_rating("_raw_content_rating"),
    })
    return out.drop("_raw_category", "_raw_content_rating")


def clean_and_engineer(unified: DataFrame) -> DataFrame:
    """Unified catalog to the processed table, one row per ``app_id``.

    The popularity threshold is taken over all rows before deduplication,
    and the first exported row of each ``app_id`` survives.
    """
    parsed = FE.add_popular_flag(parse_row_local(unified))
    deduped = first_per_key(parsed, "app_id", "_row_id")
    return deduped.select(*PROCESSED_COLUMNS)
