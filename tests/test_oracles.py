"""Each query with a DuckDB statement gives the same rows as that statement."""

from __future__ import annotations

import pytest

from kestrel.plans import clustering, datasets, jobs, namespace, retail, streams, text, transaction_table, warehouse
from tests.compare import assert_same

CASES = [
    (retail.scan_transactions, retail.SCAN_TRANSACTIONS_SQL),
    (retail.valid_transactions, retail.VALID_TRANSACTIONS_SQL),
    (retail.txn_line_totals, retail.TXN_LINE_TOTALS_SQL),
    (retail.customer_line_totals, retail.CUSTOMER_LINE_TOTALS_SQL),
    (retail.category_sales, retail.CATEGORY_SALES_SQL),
    (retail.customer_avg_spending, retail.CUSTOMER_AVG_SPENDING_SQL),
    (retail.category_txn_count, retail.CATEGORY_TXN_COUNT_SQL),
    (retail.customer_totals, retail.CUSTOMER_TOTALS_SQL),
    (retail.categories_ranked, retail.CATEGORIES_RANKED_SQL),
    (retail.top_category, retail.TOP_CATEGORY_SQL),
    (retail.customers_ranked, retail.CUSTOMERS_RANKED_SQL),
    (retail.check_txn_fields, retail.CHECK_TXN_FIELDS_SQL),
    (retail.resent_transactions, retail.RESENT_TRANSACTIONS_SQL),
    (retail.monthly_category_sales, retail.MONTHLY_CATEGORY_SALES_SQL),
    (namespace.owner_usage, namespace.OWNER_USAGE_SQL),
    (namespace.files_by_month, namespace.FILES_BY_MONTH_SQL),
    (clustering.kmeans_cluster_quality, clustering.KMEANS_CLUSTER_QUALITY_SQL),
    (retail.category_sales_once, retail.CATEGORY_SALES_ONCE_SQL),
    (retail.category_top_products, retail.CATEGORY_TOP_PRODUCTS_SQL),
    (retail.category_pairs, retail.CATEGORY_PAIRS_SQL),
    (retail.customer_cohorts, retail.CUSTOMER_COHORTS_SQL),
    (transaction_table.retail_load_job, retail.CLEAN_TRANSACTIONS_SQL),
    (text.tokens, text.TOKENS_SQL),
    (text.word_pairs, text.WORD_PAIRS_SQL),
    (clustering.match_nearest_points, clustering.MATCH_NEAREST_POINTS_SQL),
    (warehouse.category_cleanup_job, retail.CATEGORY_CLEANUP_SQL),
    (namespace.free_space_job, namespace.FREE_SPACE_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.word_count_sorted, text.WORD_COUNT_SORTED_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (text.word_count_totals, text.WORD_COUNT_TOTALS_SQL),
    (text.word_count_per_file, text.WORD_COUNT_PER_FILE_SQL),
    (text.frequent_words_approx, text.FREQUENT_WORDS_SQL),
    (text.key_value_store, text.KEY_VALUE_STORE_SQL),
    (text.read_job_output, text.WORD_COUNT_SQL),
    (clustering.scan_points_comma, clustering.SCAN_POINTS_COMMA_SQL),
    (clustering.scan_points_space, clustering.SCAN_POINTS_SPACE_SQL),
    (clustering.scan_scores_space, clustering.SCAN_SCORES_SPACE_SQL),
    (clustering.scan_scores_csv, clustering.SCAN_SCORES_CSV_SQL),
    (clustering.skip_header_lines, clustering.SKIP_HEADER_LINES_SQL),
    (clustering.check_point_lines, clustering.CHECK_POINT_LINES_SQL),
    (clustering.check_score_lines, clustering.CHECK_SCORE_LINES_SQL),
    (clustering.nearest_centroid, clustering.NEAREST_CENTROID_SQL),
    (clustering.cluster_members, clustering.CLUSTER_MEMBERS_SQL),
    (clustering.centroid_update, clustering.CENTROID_UPDATE_SQL),
    (clustering.kmeans_centroid_sets, clustering.KMEANS_CENTROID_SETS_SQL),
    (clustering.kmeans_iterate, clustering.KMEANS_ITERATE_SQL),
    (clustering.kmeans_iterate_scores_3d, clustering.KMEANS_ITERATE_SCORES_3D_SQL),
    (clustering.kmeans_iterate_trace, clustering.KMEANS_ITERATE_TRACE_SQL),
    (clustering.cluster_members_2d, clustering.CLUSTER_MEMBERS_2D_SQL),
    (namespace.file_inventory, namespace.FILE_INVENTORY_SQL),
    (namespace.file_glob, namespace.FILE_GLOB_SQL),
    (namespace.directory_sizes, namespace.DIRECTORY_SIZES_SQL),
    (namespace.retention_candidates, namespace.RETENTION_CANDIDATES_SQL),
    (namespace.retention_reclaim, namespace.RETENTION_RECLAIM_SQL),
    (namespace.bulk_delete_selection, namespace.BULK_DELETE_SELECTION_SQL),
    (namespace.glob_usage, namespace.GLOB_USAGE_SQL),
    (namespace.manifest_check, namespace.MANIFEST_CHECK_SQL),
    (datasets.overwrite_lines, datasets.LINE_COPIES_SQL),
    (datasets.append_lines, datasets.APPEND_LINES_SQL),
    (datasets.copy_dataset, datasets.LINE_COPIES_SQL),
    (datasets.write_append_read, datasets.LINE_COPIES_SQL),
    (jobs.word_count_job, text.WORD_COUNT_SQL),
    (jobs.retail_reports_job, retail.CATEGORY_SALES_SQL),
    (jobs.delimited_store, retail.DELIMITED_STORE_SQL),
    (jobs.dump_tuples, retail.DUMP_TUPLES_SQL),
    (jobs.kmeans_points_comma, clustering.KMEANS_POINTS_COMMA_SQL),
    (jobs.kmeans_points_space, clustering.KMEANS_POINTS_SPACE_SQL),
    (jobs.kmeans_scores_2d, clustering.KMEANS_SCORES_2D_SQL),
    (jobs.kmeans_scores_3d, clustering.KMEANS_SCORES_3D_SQL),
    (streams.word_count_stream, text.WORD_COUNT_SQL),
    (streams.category_sales_stream, retail.CATEGORY_SALES_SQL),
    (streams.customer_totals_stream, retail.CUSTOMER_TOTALS_SQL),
    (streams.nearest_centroid_stream, clustering.NEAREST_CENTROID_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_at_sf001(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_on_odd_tables(spark, odd, query, sql):
    assert_same(query(spark, odd), sql, odd)


def test_storage_usage_bytes(spark, sf001):
    assert_same(namespace.storage_usage(spark, sf001).drop("size_h"), namespace.STORAGE_USAGE_BYTES_SQL, sf001)


def test_existing_directories(spark, odd):
    from kestrel.operators import namespace as N

    listing = spark.read.parquet(f"{odd}/fs_entries.parquet")
    assert_same(N.directories(listing), f"SELECT path FROM {namespace._DIRS}", odd)
