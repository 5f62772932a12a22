"""Every query with reference SQL returns the same rows as that SQL.

Runs on the smallest scale and on the odd tables (NULL keys, repeated rows
and repeated keys), comparing rows as multisets with float tolerance.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from pingwatch.plans import all_checks, ingest, jobs, profiles, quality, storage
from pingwatch.plans import reference_sql as R

CASES = [
    (jobs.zero_speed_profile_job, R.ZERO_SPEED_BY_LINE_SQL),
    (jobs.zero_speed_report_job, R.ZERO_SPEED_SUMMARY_SQL),
    (jobs.null_speed_profile_job, R.NULL_SPEED_BY_LINE_SQL),
    (jobs.null_speed_report_job, R.NULL_SPEED_SUMMARY_SQL),
    (jobs.duplicate_rate_job, R.DUPLICATE_RATE_SQL),
    (jobs.speed_domain_job, R.SPEED_DOMAIN_SQL),
    (jobs.avg_interval_job, R.AVG_INTERVAL_BY_BUS_SQL),
    (jobs.gap_rate_job, R.GAP_METRICS_BY_BUS_SQL),
    (quality.null_speed_class_by_line, R.NULL_SPEED_CLASS_BY_LINE_SQL),
    (quality.valid_speed_pings, R.VALID_SPEED_PINGS_SQL),
    (quality.high_speed_pings, R.HIGH_SPEED_PINGS_SQL),
    (quality.ping_intervals, R.PING_INTERVALS_SQL),
    (quality.avg_interval_overall, R.AVG_INTERVAL_OVERALL_SQL),
    (quality.gap_threshold_by_bus, R.GAP_THRESHOLD_BY_BUS_SQL),
    (quality.gap_flags, R.GAP_FLAGS_SQL),
    (quality.gap_metrics_global, R.GAP_METRICS_GLOBAL_SQL),
    (quality.lines_over_zero_threshold, R.LINES_OVER_ZERO_THRESHOLD_SQL),
    (quality.line_quality_scorecard, R.LINE_QUALITY_SCORECARD_SQL),
    (quality.bus_quality_scorecard, R.BUS_QUALITY_SCORECARD_SQL),
    (quality.daily_line_quality, R.DAILY_LINE_QUALITY_SQL),
    (quality.quality_by_city_agency, R.QUALITY_BY_CITY_AGENCY_SQL),
    (quality.completeness_by_column, R.COMPLETENESS_BY_COLUMN_SQL),
    (quality.duplicate_key_groups, R.DUPLICATE_KEY_GROUPS_SQL),
    (quality.gap_metrics_after_dedup, R.GAP_METRICS_AFTER_DEDUP_SQL),
    (quality.gap_threshold_sweep, R.GAP_THRESHOLD_SWEEP_SQL),
    (quality.speed_band_counts, R.SPEED_BAND_COUNTS_SQL),
    (quality.late_arrival_profile, R.LATE_ARRIVAL_PROFILE_SQL),
    (quality.top_gap_buses, R.TOP_GAP_BUSES_SQL),
    (quality.longest_gaps, R.LONGEST_GAPS_SQL),
    (quality.gap_segments_by_bus, R.GAP_SEGMENTS_BY_BUS_SQL),
    (quality.interval_histogram, R.INTERVAL_HISTOGRAM_SQL),
    (quality.gap_metrics_by_line, R.GAP_METRICS_BY_LINE_SQL),
    (quality.bus_activity_span, R.BUS_ACTIVITY_SPAN_SQL),
    (quality.daily_gap_metrics, R.DAILY_GAP_METRICS_SQL),
    (quality.hourly_interval_profile, R.HOURLY_INTERVAL_PROFILE_SQL),
    (quality.silent_at_end_buses, R.SILENT_AT_END_BUSES_SQL),
    (quality.map_columns_to_roles, R.MAP_COLUMNS_TO_ROLES_SQL),
    (all_checks.all_checks_run, R.ALL_CHECKS_SQL),
    (profiles.daily_line_profile_upsert, R.DAILY_LINE_PROFILE_SQL),
    (ingest.read_feed_csv, R.READ_FEED_CSV_SQL),
    (ingest.csv_feed_malformed_lines, R.CSV_FEED_MALFORMED_LINES_SQL),
    (ingest.csv_feed_ingest_job, R.CSV_FEED_INGEST_SQL),
    (quality.cross_feed_quality_summary, R.CROSS_FEED_QUALITY_SQL),
    (quality.position_quality_by_line, R.POSITION_QUALITY_BY_LINE_SQL),
    (quality.line_direction_balance, R.LINE_DIRECTION_BALANCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, scale, query, sql):
    data_dir = str(data_root / scale)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


STORED = [
    (storage.stored_null_profile, R.NULL_SPEED_BY_LINE_SQL),
    (storage.stored_zero_profile, R.ZERO_SPEED_BY_LINE_SQL),
    (storage.overwritten_interval_metrics, R.AVG_INTERVAL_TEXT_SQL),
    (storage.new_gap_metrics, R.GAP_METRICS_BY_BUS_SQL),
]


@pytest.mark.parametrize("query,sql", STORED, ids=[c[0].__name__ for c in STORED])
def test_stored_results_match_reference_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duck(odd_dir), sql)
