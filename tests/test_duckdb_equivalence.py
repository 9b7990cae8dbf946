"""Queries over the input tables compared with DuckDB SQL that states the same result."""

import pytest

from strata.operators import cleaning, entities, fetch_log, geo, history, quality, summary, survival
from strata.plans import exports, history_jobs, jobs
from strata.streaming import ingest
from strata.sources import listing
from tests.conftest import duckdb_rows, normalized, same_rows

CASES = [
    (summary.run_count_by_type_location, summary.COUNT_BY_TYPE_LOCATION_SQL),
    (summary.run_order_by_count_desc, summary.ORDER_BY_COUNT_DESC_SQL),
    (summary.run_layer_row_counts, summary.LAYER_ROW_COUNTS_SQL),
    (summary.run_state_rollup, summary.STATE_ROLLUP_SQL),
    (summary.run_state_share_of_total, summary.STATE_SHARE_OF_TOTAL_SQL),
    (summary.run_top_cities_per_state, summary.TOP_CITIES_PER_STATE_SQL),
    (summary.run_type_mix_by_country, summary.TYPE_MIX_BY_COUNTRY_SQL),
    (summary.run_gold_snapshot_diff, summary.GOLD_SNAPSHOT_DIFF_SQL),
    (summary.run_state_growth, summary.STATE_GROWTH_SQL),
    (quality.run_address_completeness, quality.ADDRESS_COMPLETENESS_SQL),
    (quality.run_phone_format_check, quality.PHONE_FORMAT_CHECK_SQL),
    (quality.run_type_spelling_variants, quality.TYPE_SPELLING_VARIANTS_SQL),
    (quality.run_late_record_report, quality.LATE_RECORD_REPORT_SQL),
    (geo.run_city_centroids, geo.CITY_CENTROIDS_SQL),
    (geo.run_geo_grid_density, geo.GEO_GRID_DENSITY_SQL),
    (listing.run_binary_scan, listing.BINARY_SCAN_SQL),
    (quality.run_coordinate_quality_report, quality.COORDINATE_QUALITY_REPORT_SQL),
    (quality.run_country_state_conflicts, quality.COUNTRY_STATE_CONFLICTS_SQL),
    (quality.run_long_value_report, quality.LONG_VALUE_REPORT_SQL),
    (fetch_log.run_fetch_error_summary, fetch_log.FETCH_ERROR_SUMMARY_SQL),
    (fetch_log.run_page_record_counts, fetch_log.PAGE_RECORD_COUNTS_SQL),
    (history.run_latest_entries_dedup, history.LATEST_ENTRIES_DEDUP_SQL),
    (fetch_log.run_fetch_latency_percentiles, fetch_log.FETCH_LATENCY_PERCENTILES_SQL),
    (fetch_log.run_page_fetch_retry, fetch_log.PAGE_FETCH_RETRY_SQL),
    (fetch_log.run_run_health_report, fetch_log.RUN_HEALTH_REPORT_SQL),
    (history.run_daily_change_counts, history.DAILY_CHANGE_COUNTS_SQL),
    (history.run_entity_history_scd2, history.ENTITY_HISTORY_SCD2_SQL),
    (history.run_type_transition_matrix, history.TYPE_TRANSITION_MATRIX_SQL),
    (quality.run_duplicate_id_report, quality.DUPLICATE_ID_REPORT_SQL),
    (geo.run_coordinate_imputation, geo.COORDINATE_IMPUTATION_SQL),
    (entities.run_website_domain_counts, entities.WEBSITE_DOMAIN_COUNTS_SQL),
    (entities.run_multi_state_chains, entities.MULTI_STATE_CHAINS_SQL),
    (jobs.run_silver_job, jobs.SILVER_JOB_SQL),
    (jobs.run_gold_job, jobs.GOLD_JOB_SQL),
    (jobs.run_location_filter, jobs.LOCATION_FILTER_SQL),
    (exports.run_bronze_json_sink, exports.BRONZE_JSON_SINK_SQL),
    (exports.run_silver_partitioned_sink, exports.SILVER_PARTITIONED_SINK_SQL),
    (exports.run_gold_parquet_sink, exports.GOLD_PARQUET_SINK_SQL),
    (exports.run_csv_export_roundtrip, exports.CSV_EXPORT_ROUNDTRIP_SQL),
    (exports.run_layer_write, exports.LAYER_WRITE_SQL),
    (history_jobs.run_incremental_silver_refresh, history_jobs.INCREMENTAL_SILVER_REFRESH_SQL),
    (history_jobs.run_history_backfill, history_jobs.HISTORY_BACKFILL_SQL),
    (history_jobs.run_coordinate_quarantine, history_jobs.COORDINATE_QUARANTINE_SQL),
    (history_jobs.run_silver_partition_stats, history_jobs.SILVER_PARTITION_STATS_SQL),
    (ingest.run_streaming_gold_counts, ingest.STREAMING_GOLD_COUNTS_SQL),
    (ingest.run_streaming_entry_dedup, ingest.STREAMING_ENTRY_DEDUP_SQL),
    (ingest.run_streaming_hourly_fetch_counts, ingest.STREAMING_HOURLY_FETCH_COUNTS_SQL),
    (geo.run_nearby_pairs, geo.NEARBY_PAIRS_SQL),
    (cleaning.run_cast_coordinates, cleaning.CAST_COORDINATES_SQL),
    (quality.run_page_overlap_report, quality.PAGE_OVERLAP_REPORT_SQL),
    (history.run_run_coverage, history.RUN_COVERAGE_SQL),
    (entities.run_chain_growth_by_host, entities.CHAIN_GROWTH_BY_HOST_SQL),
    (history.run_state_closure_rate, history.STATE_CLOSURE_RATE_SQL),
    (listing.run_layer_file_inventory, listing.LAYER_FILE_INVENTORY_SQL),
    (history.run_type_churn_by_state, history.TYPE_CHURN_BY_STATE_SQL),
    (entities.run_phone_shared_across_states, entities.PHONE_SHARED_ACROSS_STATES_SQL),
    (survival.run_listing_survival, survival.LISTING_SURVIVAL_SQL),
]
CASES = [c for c in CASES if c[0] is not None]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, tables, query, sql):
    got = query(spark, tables).collect()
    want = duckdb_rows(tables, sql)
    assert same_rows(got, want), (normalized(got)[:5], normalized(want)[:5])


# The small copy of the tables with NULLs, repeated rows and repeated keys. Left out: queries
# whose representative row may tie on (fetched_at, page, position) with different content
# there; the library breaks such ties by content, the SQL picks any of the tied rows.
TIED_CHOICE = {"run_daily_change_counts", "run_entity_history_scd2", "run_type_transition_matrix"}
ODD_CASES = [c for c in CASES if c[0].__name__ not in {"run_cast_coordinates"} | TIED_CHOICE]


@pytest.mark.parametrize("query,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, data_root, query, sql):
    import os

    odd = os.path.join(data_root, "odd")
    got = query(spark, odd).collect()
    want = duckdb_rows(odd, sql)
    assert same_rows(got, want), (normalized(got)[:5], normalized(want)[:5])


def test_fill_partition_key_matches_sql(spark, tables):
    from strata.operators import cleaning

    got = cleaning.run_fill_partition_key(spark, tables).collect()
    assert normalized(got) == normalized(duckdb_rows(tables, quality.FILL_PARTITION_KEY_SQL))
