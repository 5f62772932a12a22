"""Interval core: skew splitting, weights, edge cases and brute-force checks."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pingwatch.operators import gaps, silences, temporal
from pingwatch.operators.approx import approx_fleet_interval_quantiles, approx_interval_quantiles_by_bus
from pingwatch.operators.intervals import expand_intervals, timed_keys, weighted_intervals
from pingwatch.plans.feeds import pings

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Time edge cases: bus -> offsets in seconds after BASE (None is a missing time).
EDGE_TIMES = {
    "G11": [0, 30, 60, 90, 120, 150, 180, 210, 240, 270, 300, 900],
    "G10": [0, 30, 60, 90, 120, 150, 180, 210, 240, 270, 870],
    "FLAT": [0, 30, 60, 90],
    "LONG": [0, 360000],
    "SUB": [0.9, 1.1],
    "DUP": [0, 0, 60],
    "NOTIME": [None, 0, 20],
    "ONE": [0],
    None: [0, 10],
}


def edge_frame(spark, shuffle_seed=7):
    rows = [
        (bus, None if off is None else BASE + dt.timedelta(seconds=off))
        for bus, offs in EDGE_TIMES.items()
        for off in offs
    ]
    random.Random(shuffle_seed).shuffle(rows)
    return spark.createDataFrame(rows, "bus_id string, updated_at timestamp")


def brute_intervals(rows):
    """Reference: sort each bus's timed rows, subtract whole epoch seconds."""
    by_bus = defaultdict(list)
    for bus, t in rows:
        if t is not None:
            by_bus[bus].append(t)
    out = []
    for bus, times in by_bus.items():
        times.sort()
        for prev, cur in zip(times, times[1:]):
            out.append((bus, cur, prev, math.floor(cur.timestamp()) - math.floor(prev.timestamp())))
    return out


def test_edge_case_metrics(spark):
    iv = weighted_intervals(edge_frame(spark))
    means = {r.bus_id: r.avg_interval for r in temporal.avg_interval_by_bus(iv).collect()}
    assert means["G11"] == "00:01:21"
    assert means["G10"] == "00:01:27"
    assert means["FLAT"] == "00:00:30"
    assert means["LONG"] == "100:00:00"
    assert means["SUB"] == "00:00:01"
    assert means["DUP"] == "00:00:30"
    assert means["NOTIME"] == "00:00:20"
    assert means[None] == "00:00:10"
    assert "ONE" not in means

    per_bus = {r.bus_id: (r.total_intervals, r.total_gaps, r.total_gap_seconds) for r in gaps.gap_metrics_by_bus(iv).collect()}
    assert per_bus["G11"] == (11, 1, 600)
    assert per_bus["G10"] == (10, 0, 0)
    assert per_bus["FLAT"] == (3, 0, 0)
    assert per_bus["LONG"] == (1, 0, 0)
    assert None not in per_bus

    fleet = gaps.gap_metrics_global(gaps.gap_metrics_by_bus(iv)).collect()[0]
    assert (fleet.total_intervals, fleet.total_gaps, fleet.total_gap_seconds) == (29, 1, 600)
    assert fleet.gap_rate == pytest.approx(1 / 29)

    overall = temporal.avg_interval_overall(iv).collect()[0]
    assert overall.overall_avg == "03:21:05"

    thresholds = {r.bus_id: r.gap_threshold for r in gaps.gap_thresholds(iv).collect()}
    assert thresholds["G11"] == pytest.approx(597.40, abs=0.01)
    assert thresholds["G10"] == pytest.approx(627.75, abs=0.01)
    assert thresholds["LONG"] is None


def test_empty_input(spark):
    empty = spark.createDataFrame([], "bus_id string, updated_at timestamp")
    iv = weighted_intervals(empty)
    assert expand_intervals(iv).count() == 0
    fleet = gaps.gap_metrics_global(gaps.gap_metrics_by_bus(iv)).collect()[0]
    assert tuple(fleet) == (0, None, None, None)
    assert tuple(temporal.avg_interval_overall(iv).collect()[0]) == (None, None)


@pytest.mark.parametrize("bucket_seconds", [3600, 60, 7, 10**9])
def test_split_buses_match_brute_force(spark, small_dir, bucket_seconds):
    feed = pings(spark, small_dir)
    rows = [(r.bus_id, r.updated_at) for r in feed.select("bus_id", "updated_at").collect()]
    expected = Counter(
        (b, int(c.timestamp() * 1e6), int(p.timestamp() * 1e6), d) for b, c, p, d in brute_intervals(rows)
    )
    got = expand_intervals(weighted_intervals(feed, bucket_seconds=bucket_seconds))
    got = Counter(
        (r.bus_id, r.u, r.p, r.time_diff)
        for r in got.select(
            "bus_id", F.unix_micros("updated_at").alias("u"), F.unix_micros("prev_time").alias("p"), "time_diff"
        ).collect()
    )
    assert got == expected


def test_split_buses_keep_gap_figures(spark, odd_dir):
    feed = pings(spark, odd_dir)
    plain = gaps.gap_metrics_by_bus(weighted_intervals(feed)).collect()
    split = gaps.gap_metrics_by_bus(weighted_intervals(feed, bucket_seconds=90)).collect()
    assert sorted(map(tuple, plain), key=str) == sorted(map(tuple, split), key=str)
    segments = silences.gap_segments(weighted_intervals(feed, bucket_seconds=90)).collect()
    plain_segments = silences.gap_segments(weighted_intervals(feed)).collect()
    assert sorted(map(tuple, segments), key=str) == sorted(map(tuple, plain_segments), key=str)


def brute_iterative(values, k=3.0, max_rounds=100):
    gaps_count, thr = 0, None
    for _ in range(max_rounds):
        s = [v for v in values if thr is None or v <= thr]
        if len(s) < 2:
            break
        mean = sum(s) / len(s)
        sd = math.sqrt(sum((v - mean) ** 2 for v in s) / (len(s) - 1))
        new_thr = mean + k * sd
        new_gaps = sum(1 for v in values if v > new_thr)
        changed = new_gaps != gaps_count
        thr, gaps_count = new_thr, new_gaps
        if not changed:
            break
    secs = sum(v for v in values if thr is not None and v > thr)
    return thr, gaps_count, secs


def test_iterative_threshold_matches_brute_force(spark, small_dir):
    feed = pings(spark, small_dir)
    rows = [(r.bus_id, r.updated_at) for r in feed.select("bus_id", "updated_at").collect()]
    per_bus = defaultdict(list)
    for b, _, _, d in brute_intervals(rows):
        if b is not None:
            per_bus[b].append(d)
    got = {r.bus_id: r for r in silences.iterative_gap_threshold(weighted_intervals(feed)).collect()}
    assert set(got) == set(per_bus)
    plain = {r.bus_id: r.total_gaps for r in gaps.gap_metrics_by_bus(weighted_intervals(feed)).collect()}
    for bus, values in per_bus.items():
        thr, n_gaps, secs = brute_iterative(values)
        r = got[bus]
        assert r.total_intervals == len(values)
        assert r.total_gaps == n_gaps and r.total_gap_seconds == secs
        assert (r.robust_threshold is None) == (thr is None)
        if thr is not None:
            assert r.robust_threshold == pytest.approx(thr, rel=1e-9)
        assert r.total_gaps >= plain[bus]


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and any(abs(r - target) <= 0.01 * n for r in ranks)


def test_approximate_interval_quantiles_are_within_rank_error(spark, odd_dir):
    feed = pings(spark, odd_dir)
    rows = [(r.bus_id, r.updated_at) for r in feed.select("bus_id", "updated_at").collect()]
    ivs = brute_intervals(rows)
    iv = weighted_intervals(feed)
    fleet = {r.level: r.interval_seconds for r in approx_fleet_interval_quantiles(iv).collect()}
    all_values = [d for _, _, _, d in ivs]
    for level, got in fleet.items():
        assert _rank_ok(all_values, level, got)
    per_bus = defaultdict(list)
    for b, _, _, d in ivs:
        if b is not None:
            per_bus[b].append(d)
    for r in approx_interval_quantiles_by_bus(iv).collect():
        values = per_bus[r.bus_id]
        assert r.total_intervals == len(values)
        for level, got in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            assert _rank_ok(values, level, got)
        assert r.p50_seconds <= r.p90_seconds <= r.p99_seconds


def test_fleet_metrics_equal_rolled_up_bus_metrics(spark, odd_dir):
    iv = weighted_intervals(pings(spark, odd_dir))
    direct = gaps.fleet_gap_metrics(iv).collect()[0]
    rolled = gaps.gap_metrics_global(gaps.gap_metrics_by_bus(iv)).collect()[0]
    assert tuple(direct) == tuple(rolled)


def test_buckets_bound_busy_buses_despite_a_wrong_clock(spark):
    # Made-up reports: one vehicle every 10 s for 300 reports and once in 1970, one quiet vehicle with 4.
    rows = [("HOT", BASE + dt.timedelta(seconds=10 * i)) for i in range(300)]
    rows += [("HOT", dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))]
    rows += [("COLD", BASE + dt.timedelta(seconds=60 * i)) for i in range(4)]
    df = spark.createDataFrame(rows, "bus_id string, updated_at timestamp")
    keys = weighted_intervals(df, bucket_seconds=200).keys
    sizes = {(r.bus_id, r.bucket): r["count"] for r in keys.groupBy("bus_id", "bucket").count().collect()}
    hot = [n for (bus, _), n in sizes.items() if bus == "HOT"]
    assert sum(hot) == 301 and max(hot) == 20 and len(hot) == 16


@pytest.mark.parametrize(
    "query",
    [
        expand_intervals,
        temporal.avg_interval_by_bus,
        gaps.gap_thresholds,
        gaps.gap_metrics_by_bus,
        gaps.fleet_gap_metrics,
        gaps.flagged_intervals,
        silences.gap_segments,
    ],
)
def test_interval_queries_scan_the_feed_once(spark, small_dir, query):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = query(weighted_intervals(pings(spark, small_dir)))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet") == 1


def test_reports_centuries_apart_do_not_overflow(spark):
    times = ["1900-01-01 00:00:00", "2026-03-02 00:00:00", "2026-03-02 00:01:00", "2026-03-02 00:02:00"]
    feed = spark.createDataFrame([("b", t) for t in times], "bus_id string, t string").selectExpr("bus_id", "timestamp(t) AS updated_at")
    (row,) = gaps.gap_metrics_by_bus(weighted_intervals(feed)).collect()
    assert row.total_intervals == 3


def test_iterative_threshold_runs_to_its_end(spark):
    lengths = [60] * 250 + [round(100 * 1.07**k) for k in range(260)]
    rows = spark.createDataFrame([("b", d, 1) for d in lengths], "bus_id string, time_diff long, weight long")
    (row,) = silences.iterative_gap_threshold(SimpleNamespace(rows=rows)).collect()
    kept = [d for d in lengths if d <= row.robust_threshold]
    assert row.total_gaps == len(lengths) - len(kept)
    again = statistics.mean(kept) + 3 * statistics.stdev(kept)
    assert sum(d > again for d in lengths) == row.total_gaps


def test_unique_times_are_not_grouped_again(spark):
    """Times known to be distinct give the same intervals without another grouping."""
    pings = spark.range(50).select(F.lit("V1").alias("bus_id"), F.timestamp_seconds(F.col("id") * F.col("id")).alias("updated_at"))
    assert "Aggregate" not in timed_keys(pings, unique=True)._jdf.queryExecution().optimizedPlan().toString()
    columns = ["bus_id", "updated_at", "time_diff", "weight"]
    once, grouped = (weighted_intervals(pings, unique=u).rows.select(columns) for u in (True, False))
    assert once.count() == 49 and once.exceptAll(grouped).count() == 0
