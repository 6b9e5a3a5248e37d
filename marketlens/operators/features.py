"""Derived listing features: keyword flags, rule flags, classes and the popularity flag.

Everything here but ``add_popular_flag`` is row-local and runs on streams too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import as_column, flag

# Marketing keywords searched for, as substrings, in descriptions.
DESCRIPTION_KEYWORDS = ["best", "top", "premium", "pro", "free", "easy", "simple",
                        "fast", "secure", "offline", "online", "new", "updated"]

# Raw category codes counted as games (compared before normalization).
GAME_CATEGORIES = ["GAME", "ARCADE", "PUZZLE", "STRATEGY", "SIMULATION"]

# Content ratings counted as family friendly.
FAMILY_RATINGS = ["Everyone", "Everyone 10+"]

# Permissions counted as sensitive.
SENSITIVE_PERMISSIONS = ["CAMERA", "LOCATION", "MICROPHONE", "CONTACTS", "SMS"]

# Popularity class upper bounds (inclusive) on installs.
LOW_MAX_INSTALLS = 100_000
MEDIUM_MAX_INSTALLS = 1_000_000

INAPP_MIN_INSTALLS = 10_000
HIGH_RATING = 4.0
HIGH_RATING_MIN_COUNT = 100
LARGE_APP_MB = 100.0


def keyword_flag_columns(description="description") -> dict[str, Column]:
    """One ``desc_has_<keyword>`` flag per keyword: case-insensitive substring test."""
    lowered = F.lower(as_column(description))
    return {f"desc_has_{k}": flag(lowered.contains(k)) for k in DESCRIPTION_KEYWORDS}


def rule_flag_columns(price="price", installs="installs", category="category",
                      content_rating="content_rating", rating="rating",
                      rating_count="rating_count") -> dict[str, Column]:
    """In-app, game, family-friendly and highly-rated flags from parsed numbers and raw text."""
    return {
        "has_inapp": flag((as_column(price) == 0) & (as_column(installs) > INAPP_MIN_INSTALLS)),
        "is_game": flag(as_column(category).isin(GAME_CATEGORIES)),
        "is_family_friendly": flag(as_column(content_rating).isin(FAMILY_RATINGS)),
        "is_highly_rated": flag((as_column(rating) >= HIGH_RATING)
                                & (as_column(rating_count) >= HIGH_RATING_MIN_COUNT)),
    }


def size_flag(size_mb="size_mb") -> Column:
    return flag(as_column(size_mb) > LARGE_APP_MB)


def permission_feature_columns(permissions="permissions") -> dict[str, Column]:
    perms = F.coalesce(as_column(permissions), F.array().cast("array<string>"))
    sensitive = F.array(*[F.lit(p) for p in SENSITIVE_PERMISSIONS])
    return {
        "permission_count": F.size(perms).cast("bigint"),
        "has_sensitive_permissions": flag(F.arrays_overlap(perms, sensitive)),
    }


def popularity_class(installs="installs") -> Column:
    x = as_column(installs)
    return (F.when(x <= LOW_MAX_INSTALLS, "Low")
            .when(x <= MEDIUM_MAX_INSTALLS, "Medium")
            .otherwise("High"))


def add_popular_flag(df: DataFrame, installs: str = "installs", quantile: float = 0.8,
                     out: str = "is_popular") -> DataFrame:
    """Flag rows whose installs reach the table's exact, interpolated quantile.

    The threshold is one global aggregate used as a scalar subquery: Spark
    computes it once and every partition compares against it, with no join.
    The exact percentile keeps one counter per distinct value, and install
    tiers have few distinct values.
    """
    threshold = df.select(F.percentile(F.col(installs), F.lit(quantile))).scalar()
    return df.withColumn(out, flag(F.col(installs) >= threshold))


def custom_feature_columns(price="price", rating="rating", rating_count="rating_count",
                           installs="installs") -> dict[str, Column]:
    """The documented extension example: a premium flag and an engagement score."""
    from marketlens.functions.numbers import safe_ratio
    return {
        "is_premium": flag((as_column(price) > 10) & (as_column(rating) > 4)),
        "engagement_score": safe_ratio(as_column(rating_count), as_column(installs)),
    }
