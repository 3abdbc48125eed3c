"""Every job that has an SQL statement of its result equals it, on the delivered
tables and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from cabstack.plans import checks, csv_jobs, json_jobs, loads, planning, retrieval_jobs, trip_reports
from tests.compare import assert_same, duck

PAIRS = [
    (trip_reports.count_short_trips, trip_reports.COUNT_SHORT_TRIPS_SQL),
    (trip_reports.profile_trips, trip_reports.PROFILE_TRIPS_SQL),
    (trip_reports.count_zero_fare_trips, trip_reports.COUNT_ZERO_FARE_TRIPS_SQL),
    (trip_reports.count_vendor_trips, trip_reports.COUNT_VENDOR_TRIPS_SQL),
    (trip_reports.count_distinct_pickup_zones, trip_reports.COUNT_DISTINCT_PICKUP_ZONES_SQL),
    (trip_reports.distinct_vendors_in_days, trip_reports.DISTINCT_VENDORS_IN_DAYS_SQL),
    (trip_reports.daily_trip_counts, trip_reports.DAILY_TRIP_COUNTS_SQL),
    (trip_reports.busiest_days, trip_reports.BUSIEST_DAYS_SQL),
    (trip_reports.daily_zone_stats, trip_reports.DAILY_ZONE_STATS_SQL),
    (trip_reports.daily_max_distance, trip_reports.DAILY_MAX_DISTANCE_SQL),
    (trip_reports.longest_trips, trip_reports.LONGEST_TRIPS_SQL),
    (trip_reports.trips_in_period, trip_reports.TRIPS_IN_PERIOD_SQL),
    (trip_reports.trips_in_day_range, trip_reports.TRIPS_IN_DAY_RANGE_SQL),
    (trip_reports.null_location_trips, trip_reports.NULL_LOCATION_TRIPS_SQL),
    (trip_reports.orphan_location_trips, trip_reports.ORPHAN_LOCATION_TRIPS_SQL),
    (trip_reports.read_service_month, trip_reports.READ_SERVICE_MONTH_SQL),
    (trip_reports.zone_labels, trip_reports.ZONE_LABELS_SQL),
    (trip_reports.trips_with_pickup_zone, trip_reports.TRIPS_WITH_PICKUP_ZONE_SQL),
    (trip_reports.trips_all_zone_columns, trip_reports.TRIPS_ALL_ZONE_COLUMNS_SQL),
    (trip_reports.trips_with_zone_labels, trip_reports.TRIPS_WITH_ZONE_LABELS_SQL),
    (trip_reports.trips_with_zone_labels_left, trip_reports.TRIPS_WITH_ZONE_LABELS_LEFT_SQL),
    (trip_reports.trips_with_zone_labels_right, trip_reports.TRIPS_WITH_ZONE_LABELS_RIGHT_SQL),
    (trip_reports.top_revenue_zones, trip_reports.TOP_REVENUE_ZONES_SQL),
    (trip_reports.daily_top_revenue_zones, trip_reports.DAILY_TOP_REVENUE_ZONES_SQL),
    (trip_reports.top_tips_from_zone, trip_reports.TOP_TIPS_FROM_ZONE_SQL),
    (trip_reports.largest_tips_per_zone, trip_reports.LARGEST_TIPS_PER_ZONE_SQL),
    (trip_reports.daily_trips_both_services, trip_reports.DAILY_TRIPS_BOTH_SERVICES_SQL),
    (trip_reports.monthly_zone_revenue, trip_reports.MONTHLY_ZONE_REVENUE_SQL),
    (trip_reports.zone_pair_flows, trip_reports.ZONE_PAIR_FLOWS_SQL),
    (trip_reports.write_month_output, trip_reports.WRITE_MONTH_OUTPUT_SQL),
    (checks.file_quality_report, checks.FILE_QUALITY_REPORT_SQL),
    (checks.out_of_month_trips, checks.OUT_OF_MONTH_TRIPS_SQL),
    (checks.duplicate_trip_rows, checks.DUPLICATE_TRIP_ROWS_SQL),
    (checks.source_file_months, checks.SOURCE_FILE_MONTHS_SQL),
    (loads.trip_row_keys_staged, loads.TRIP_ROW_KEYS_STAGED_SQL),
    (loads.trip_row_keys_warehouse, loads.TRIP_ROW_KEYS_WAREHOUSE_SQL),
    (loads.merge_new_trips, loads.MERGE_NEW_TRIPS_SQL),
    (loads.audit_monthly_files, loads.AUDIT_MONTHLY_FILES_SQL),
    (loads.partition_row_counts, loads.PARTITION_ROW_COUNTS_SQL),
    (loads.store_zone_lookup, loads.STORE_ZONE_LOOKUP_SQL),
    (trip_reports.sql_over_frames, trip_reports.SQL_OVER_FRAMES_SQL),
    (trip_reports.zone_hourly_demand, trip_reports.ZONE_HOURLY_DEMAND_SQL),
    (trip_reports.payment_type_mix, trip_reports.PAYMENT_TYPE_MIX_SQL),
    (trip_reports.tip_rate_by_borough, trip_reports.TIP_RATE_BY_BOROUGH_SQL),
    (json_jobs.explode_product_records, json_jobs.EXPLODE_PRODUCT_RECORDS_SQL),
    (json_jobs.kept_product_columns, json_jobs.KEPT_PRODUCT_COLUMNS_SQL),
    (json_jobs.product_brand_prices, json_jobs.PRODUCT_BRAND_PRICES_SQL),
    (json_jobs.registry_pull_counts, json_jobs.REGISTRY_PULL_COUNTS_SQL),
    (checks.describe_trip_table, checks.DESCRIBE_TRIP_TABLE_SQL),
    (retrieval_jobs.retrieve_release_notes, retrieval_jobs.RETRIEVE_RELEASE_NOTES_SQL),
    (retrieval_jobs.build_chat_prompts, retrieval_jobs.BUILD_CHAT_PROMPTS_SQL),
    (retrieval_jobs.index_release_notes, retrieval_jobs.INDEX_RELEASE_NOTES_SQL),
    (csv_jobs.check_trip_csv_strict, csv_jobs.CHECK_TRIP_CSV_STRICT_SQL),
    (csv_jobs.quarantine_bad_csv_lines, csv_jobs.QUARANTINE_BAD_CSV_LINES_SQL),
    (csv_jobs.parse_trip_csv_by_name, csv_jobs.PARSE_TRIP_CSV_BY_NAME_SQL),
    (loads.land_missing_months, loads.LAND_MISSING_MONTHS_SQL),
    (loads.load_csv_replace, loads.LOAD_CSV_REPLACE_SQL),
    (loads.load_month_staged, loads.LOAD_MONTH_STAGED_SQL),
    (loads.load_month_warehouse, loads.LOAD_MONTH_WAREHOUSE_SQL),
    (csv_jobs.parse_trip_csv_tolerant, csv_jobs.PARSE_TRIP_CSV_TOLERANT_SQL),
    (loads.backfill_months, loads.BACKFILL_MONTHS_SQL),
    (planning.build_trip_facts, planning.BUILD_TRIP_FACTS_SQL),
    (planning.daily_volume_check, planning.DAILY_VOLUME_CHECK_SQL),
    (planning.zone_travel_times, planning.ZONE_TRAVEL_TIMES_SQL),
    (planning.peak_trips_under_way, planning.PEAK_TRIPS_UNDER_WAY_SQL),
    (json_jobs.current_product_catalog, json_jobs.CURRENT_PRODUCT_CATALOG_SQL),
]

IDS = [p[0].__name__ for p in PAIRS]


@pytest.mark.parametrize("job,sql", PAIRS, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", PAIRS, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_layouts_match_sql(spark, sf001, scratch):
    assert_same(loads.build_trip_layouts(spark, sf001, scratch), duck(sf001), loads.BUILD_TRIP_LAYOUTS_SQL)
