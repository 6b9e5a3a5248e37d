"""Each job against an independently written SQL statement of its result."""

import pytest

from marketlens.plans import catalog as C
from marketlens.plans import exploration as X
from tests.support import assert_same_rows

CASES = {
    "installs": (C.installs_table, C.INSTALLS_SQL),
    "price": (C.price_table, C.PRICE_SQL),
    "permissions": (C.permissions_table, C.PERMISSIONS_SQL),
    "description_metrics": (C.description_metrics_table, C.DESCRIPTION_METRICS_SQL),
    "keyword_flags": (C.keyword_flags_table, C.KEYWORD_FLAGS_SQL),
    "normalized_categoricals": (C.normalized_categoricals_table, C.NORMALIZED_CATEGORICALS_SQL),
    "rule_flags": (C.rule_flags_table, C.RULE_FLAGS_SQL),
    "popular_flag": (C.popular_flag_table, C.POPULAR_FLAG_SQL),
    "size_features": (C.size_features_table, C.SIZE_FEATURES_SQL),
    "permission_features": (C.permission_features_table, C.PERMISSION_FEATURES_SQL),
    "popularity_class": (C.popularity_class_table, C.POPULARITY_CLASS_SQL),
    "custom_features": (C.custom_features_table, C.CUSTOM_FEATURES_SQL),
    "dedup": (C.dedup_listings, C.DEDUP_LISTINGS_SQL),
    "hash_columns": (C.hash_columns_table, C.HASH_COLUMNS_SQL),
    "safe_ratio": (C.safe_ratio_table, C.SAFE_RATIO_SQL),
    "processed": (C.processed_catalog, C.PROCESSED_CATALOG_SQL),
    "catalog_clean": (C.catalog_clean, C.PROCESSED_CATALOG_SQL),
    "url_app_id": (C.url_app_id_table, C.URL_APP_ID_SQL),
    "split": (lambda s, d: C.catalog_split(s, d), C.CATALOG_SPLIT_SQL),
    "split_membership": (C.split_membership, C.SPLIT_MEMBERSHIP_SQL),
    "split_audit": (C.split_audit, C.SPLIT_AUDIT_SQL),
    "chunked_export": (C.chunked_export, C.CHUNKED_EXPORT_SQL),
    "validate_table": (C.validate_table_report, C.VALIDATE_TABLE_SQL),
    "category_rating_stats": (X.category_rating_stats, X.CATEGORY_RATING_STATS_SQL),
    "top_category_rows": (X.top_category_rows, X.TOP_CATEGORY_ROWS_SQL),
    "validity_counts": (X.validity_counts, X.VALIDITY_COUNTS_SQL),
    "summary_statistics": (X.summary_statistics, X.SUMMARY_STATISTICS_SQL),
    "value_distribution": (X.value_distribution, X.VALUE_DISTRIBUTION_SQL),
    "flag_shares": (X.flag_shares, X.FLAG_SHARES_SQL),
    "install_statistics": (X.install_statistics, X.INSTALL_STATISTICS_SQL),
    "histogram": (X.histogram, X.HISTOGRAM_SQL),
    "permission_stats": (X.permission_stats, X.PERMISSION_STATS_SQL),
    "top_categories": (X.top_categories, X.TOP_CATEGORIES_SQL),
    "top_installed": (X.top_installed, X.TOP_INSTALLED_SQL),
    "sample_rows": (X.sample_rows, X.SAMPLE_ROWS_SQL),
    "head_tail": (X.head_tail_rows, X.HEAD_TAIL_SQL),
    "paid_price_box_stats": (X.paid_price_box_stats, X.PAID_PRICE_BOX_STATS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), data_dir, sql)
