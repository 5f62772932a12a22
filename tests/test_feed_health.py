"""Trips, cleaning, city areas and drift against plain SQL, with forced splitting of large groups."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck, spark_rows
from pingwatch.operators import areas, attributes, cleaning, large_groups, movement, trips
from pingwatch.plans import feed_health, storage
from pingwatch.plans import reference_sql as R
from pingwatch.plans.feeds import pings, raw_pings

CASES = [
    (feed_health.vehicle_trips, R.VEHICLE_TRIPS_SQL),
    (feed_health.position_in_city_bounds, R.POSITIONS_OUTSIDE_USUAL_AREA_SQL),
    (feed_health.clean_feed_job, R.CLEAN_FEED_SQL),
    (feed_health.line_quality_drift_job, R.LINE_QUALITY_DRIFT_SQL),
    (feed_health.report_coverage_job, R.REPORT_COVERAGE_SQL),
    (feed_health.attribute_consistency_job, R.ATTRIBUTE_CONSISTENCY_SQL),
    (feed_health.code_spelling_repairs, R.CODE_SPELLING_REPAIRS_SQL),
    (feed_health.speed_movement_check_job, R.SPEED_MOVEMENT_SQL),
    (feed_health.positions_by_minute_job, R.POSITIONS_BY_MINUTE_SQL),
    (feed_health.shared_silence_job, R.SHARED_SILENCES_SQL),
    (storage.stored_profile_summary_job, R.STORED_PROFILE_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, scale, query, sql):
    data_dir = str(data_root / scale)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("seconds", [60, 10**9])
def test_trips_do_not_depend_on_how_histories_are_cut(spark, odd_dir, seconds):
    assert_same_rows(trips.vehicle_trips(pings(spark, odd_dir), bucket_seconds=seconds), duck(odd_dir), R.VEHICLE_TRIPS_SQL)


@pytest.mark.parametrize("step", [0.5, 1e3])
def test_city_ranges_do_not_depend_on_the_step(spark, odd_dir, step):
    found = areas.positions_outside_usual_area(raw_pings(spark, odd_dir), step=step)
    assert_same_rows(found, duck(odd_dir), R.POSITIONS_OUTSIDE_USUAL_AREA_SQL)


def test_held_back_reports_carry_their_reason(spark, odd_dir, tmp_path):
    feed_health.clean_feed_job(spark, odd_dir, str(tmp_path))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), duck(odd_dir), R.HELD_BACK_REPORTS_SQL)


def test_clean_and_held_back_reports_are_the_feed_and_cleaning_again_changes_nothing(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(large_groups, "BROADCAST_ROWS", 0)
    feed = raw_pings(spark, odd_dir)
    again = feed.union(feed).union(feed)
    split = cleaning.split_feed(again)

    def rows(df):
        return Counter(map(str, spark_rows(df)[1]))

    assert rows(split.clean) + rows(split.held_back.drop("reason")) == rows(again)
    assert rows(split.clean) == rows(cleaning.split_feed(feed).clean)
    assert cleaning.split_feed(split.clean).held_back.isEmpty()


def test_drift_alerts_are_stored(spark, small_dir, tmp_path):
    figures = feed_health.line_quality_drift_job(spark, small_dir, str(tmp_path))
    alerts = spark.read.parquet(f"{tmp_path}/alerts")
    assert alerts.count() == figures.where("has_drifted = 1").count()
    assert alerts.where("greatest(null_z, zero_z) <= 3").isEmpty()


def test_empty_feed(spark, small_dir):
    none = raw_pings(spark, small_dir).limit(0)
    assert cleaning.split_feed(none).clean.isEmpty()
    assert areas.positions_outside_usual_area(none).isEmpty()
    assert trips.vehicle_trips(pings(spark, small_dir).limit(0)).isEmpty()


def test_running_total_over_buckets(spark):
    rng = random.Random(5)
    rows = [("a" if rng.random() < 0.7 else "b", i // 7, i, rng.randint(0, 9)) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, bucket long, at long, amount long")
    sums, expected = Counter(), {}
    for g, _, at, amount in rows:
        sums[g] += amount
        expected[at] = sums[g]
    got = large_groups.running_total(df, ["g"], "bucket", ["at"], "amount", "total", "whole").collect()
    assert {r["at"]: r["total"] for r in got} == expected
    assert all(r["whole"] == sums[r["g"]] for r in got)


def test_spellings_fold_unicode_space_and_case(spark):
    # made-up codes; the longer list of one spelling decides, then the bytes
    ids = ["a1"] * 3 + ["A1"] * 2 + ["\u2003a1\u00a0"] + ["B", "b"] + ["  ", "", None] + ["c"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    found = {(r.spelling, r.main_spelling, r.spelling_rows, r.main_rows) for r in attributes.spelling_repairs(df, ["id"]).collect()}
    assert found == {("A1", "a1", 2, 3), ("\u2003a1\u00a0", "a1", 1, 3), ("b", "B", 1, 1)}


def test_every_conflicting_value_is_listed(spark, odd_dir, tmp_path):
    figures = feed_health.attribute_consistency_job(spark, odd_dir, str(tmp_path))
    conflicts = spark.read.parquet(f"{tmp_path}/conflicts")
    listed = {(r.entity_column, r.attribute_column): r.n for r in conflicts.groupBy("entity_column", "attribute_column").agg(
        F.countDistinct("entity").alias("n")).collect()}
    assert listed == {(r.entity_column, r.attribute_column): r.conflicting_entities for r in figures.collect() if r.conflicting_entities}


@pytest.mark.parametrize("seconds", [60, 10**9])
def test_movement_does_not_depend_on_how_histories_are_cut_or_on_copies(spark, odd_dir, seconds):
    feed = pings(spark, odd_dir)
    moves = movement.vehicle_moves(feed.union(feed), bucket_seconds=seconds)
    assert_same_rows(movement.speed_movement_by_bus(moves), duck(odd_dir), R.SPEED_MOVEMENT_SQL)
    assert_same_rows(movement.positions_by_minute(feed.union(feed), bucket_seconds=seconds), duck(odd_dir), R.POSITIONS_BY_MINUTE_SQL)


def test_contradictory_moves_and_reports_that_disagree(spark):
    # made-up reports: 0.01 degrees of latitude are 1.1 km
    nan, none = float("nan"), None
    rows = [
        ("a", 0, 1.0, 1.0, 0.0), ("a", 60, 1.01, 1.0, 0.0), ("a", 120, 1.01, 1.0, 5.0), ("a", 180, 1.01, 1.0, nan),
        ("a", 200, 2.0, 1.0, none), ("a", 501, 2.0, 1.0, none),
        # two speeds at one time: neither counts
        ("b", 0, 1.0, 1.0, 9.0), ("b", 30, 1.0, 1.0, none), ("b", 30, 1.0, 1.0, 9.0), ("b", 60, 1.0, 1.0, 9.0),
        ("c", 0, 0.0, 0.0, 1.0), ("c", 9, nan, 1.0, 1.0), ("c", 10, 91.0, 1.0, 1.0), (none, 10, 1.0, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "bus_id string, s long, lat double, lon double, bus_speed double")
    moves = movement.vehicle_moves(df.withColumn("updated_at", F.timestamp_seconds("s"))).select(
        "bus_id", F.unix_seconds("from_time").alias("s"), "kinds")
    assert {(r.bus_id, r.s): r.kinds for r in moves.collect()} == {
        ("a", 0): ["zero_but_moved"], ("a", 60): [], ("a", 120): ["speed_but_still"], ("a", 180): ["impossible_moves"],
        ("b", 0): ["speed_but_still"],
    }


def test_contradictory_moves_are_stored(spark, small_dir, tmp_path):
    figures = feed_health.speed_movement_check_job(spark, small_dir, str(tmp_path))
    listed = spark.read.parquet(f"{tmp_path}/contradictions")
    total = figures.agg(F.sum(F.round(F.col("percent_contradictory") * F.col("moves") / 100))).first()[0]
    assert listed.count() == total > 0


def test_positions_are_partitioned_by_date(spark, small_dir, tmp_path):
    for _ in range(2):
        positions = feed_health.positions_by_minute_job(spark, small_dir, str(tmp_path / "p"))
    by_date = spark.read.parquet(str(tmp_path / "p"))
    assert by_date.where("date(minute) <> date").isEmpty() and by_date.count() == positions.count()
