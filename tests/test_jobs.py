"""Jobs that write: reruns, resumption and write modes."""

from __future__ import annotations

import os
import uuid

import pytest

from compare import assert_same_rows, duck
from pingwatch.plans import all_checks, jobs, profiles
from pingwatch.plans import reference_sql as R
from pingwatch.plans.feeds import pings
from pingwatch.sources.sinks import profile_schema, read_profile, write_profile


def scratch(spark, name: str) -> str:
    return f"{spark.conf.get('pingwatch.output.dir')}/tests/{name}-{uuid.uuid4().hex}"


def test_profile_upsert_batches_are_idempotent(spark, odd_dir):
    table = scratch(spark, "profile")
    feed = pings(spark, odd_dir)
    first = profiles.run_upserts(spark, feed, table)
    assert_same_rows(first, duck(odd_dir), R.DAILY_LINE_PROFILE_SQL)
    rows = profiles.arrivals(feed)
    days = profiles.arrival_dates(rows)
    profiles.merge_batch(spark, rows, days[len(days) // 2], table)
    profiles.merge_batch(spark, rows, days[-1], table)
    assert_same_rows(profiles.stored_profile(spark, table), duck(odd_dir), R.DAILY_LINE_PROFILE_SQL)


def test_all_checks_rerun_leaves_finished_outputs(spark, small_dir):
    out = scratch(spark, "checks")
    first = all_checks.all_checks_run(spark, small_dir, out)
    assert first.count() == 23
    report = [f for f in os.listdir(f"{out}/zero/report") if f.startswith("part-")][0]
    stamp = os.stat(f"{out}/zero/report/{report}").st_mtime_ns
    again = all_checks.all_checks_run(spark, small_dir, out)
    assert os.stat(f"{out}/zero/report/{report}").st_mtime_ns == stamp
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, first.collect()), key=str)
    assert_same_rows(again, duck(small_dir), R.ALL_CHECKS_SQL)


def test_gap_rate_job_refuses_existing_output(spark, small_dir):
    out = scratch(spark, "gap_rate")
    jobs.gap_rate_job(spark, small_dir, out).count()
    with pytest.raises(Exception):
        jobs.gap_rate_job(spark, small_dir, out)
    fleet = spark.read.option("header", True).csv(f"{out}/fleet")
    assert fleet.columns == ["total_intervals", "total_gaps", "total_gap_seconds", "gap_rate"]
    assert len(spark.read.text(f"{out}/per_bus").inputFiles()) == 1


def test_avg_interval_job_writes_both_outputs(spark, small_dir):
    out = scratch(spark, "avg_interval")
    per_bus = jobs.avg_interval_job(spark, small_dir, out)
    assert per_bus.columns == ["bus_id", "avg_seconds", "avg_interval"]
    overall = spark.read.option("header", True).csv(f"{out}/overall").collect()
    expected = duck(small_dir).execute(f"SELECT overall_avg FROM ({R.AVG_INTERVAL_OVERALL_SQL})").fetchall()[0][0]
    assert overall[0].overall_avg == expected
    stored = spark.read.option("header", True).csv(f"{out}/per_bus")
    assert stored.columns == ["bus_id", "avg_interval"] and stored.count() == per_bus.count()


def test_profile_upsert_counts_reports_that_come_later_the_same_day(spark, odd_dir):
    table = scratch(spark, "profile")
    feed = pings(spark, odd_dir)
    profiles.run_upserts(spark, feed.where("pmod(xxhash64(bus_id, updated_at), 2) = 0"), table)
    assert_same_rows(profiles.run_upserts(spark, feed, table), duck(odd_dir), R.DAILY_LINE_PROFILE_SQL)


def test_all_checks_notice_new_files(spark, small_dir):
    data, out = scratch(spark, "growing"), scratch(spark, "checks")
    for table in ("feed_schema", "role_maps"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{data}/{table}.parquet")
    reports = spark.read.parquet(f"{small_dir}/pings.parquet").limit(10)
    for total in (10, 20):
        reports.write.mode("append").parquet(f"{data}/pings.parquet")
        figures = all_checks.all_checks_run(spark, data, out)
        assert figures.where("metric = 'total_rows'").first().value == total


def test_line_codes_survive_stored_profiles(spark):
    codes = ["a\nb", "a\r\nb", 'say "x"', " padded ", "", None, "a,b", "back\\slash", "#1"]
    profile = spark.createDataFrame([(c, 1, 2.5) for c in codes], profile_schema("zero"))
    path = scratch(spark, "codes")
    write_profile(profile, path)
    assert sorted(read_profile(spark, path, "zero").collect(), key=str) == sorted(profile.collect(), key=str)
