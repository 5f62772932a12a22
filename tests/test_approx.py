"""Approximate figures are exact where the sketches are, and within tolerance elsewhere."""

from __future__ import annotations

import math
from collections import defaultdict

from pingwatch.operators import approx
from pingwatch.plans import quality
from pingwatch.plans.feeds import pings


def test_sketch_counts_are_exact_below_sketch_size(spark, odd_dir):
    exact = quality.duplicate_rate(spark, odd_dir).collect()[0]
    approx = quality.approx_duplicate_rate(spark, odd_dir).collect()[0]
    assert approx.total_rows == exact.total_rows
    assert approx.distinct_rows_estimate == exact.distinct_rows
    assert approx.percent_duplicates == exact.percent_duplicates
    feed = pings(spark, odd_dir)
    vehicles = defaultdict(set)
    rows = defaultdict(int)
    for r in feed.select("line_code", "bus_id").collect():
        rows[r.line_code] += 1
        if r.bus_id is not None:
            vehicles[r.line_code].add(r.bus_id)
    got = {r.line_code: (r.total_rows, r.vehicles_estimate) for r in quality.approx_distinct_buses_by_line(spark, odd_dir).collect()}
    assert got == {line: (rows[line], len(vehicles[line])) for line in rows}


def test_speed_quantiles_within_rank_tolerance(spark, odd_dir):
    feed = pings(spark, odd_dir)
    speeds = defaultdict(list)
    for r in feed.select("line_code", "bus_speed").collect():
        v = r.bus_speed
        if v is not None and not math.isnan(v) and v >= 0:
            speeds[r.line_code].append(v)
    for r in quality.approx_speed_quantiles_by_line(spark, odd_dir).collect():
        values = sorted(speeds[r.line_code])
        n = len(values)
        assert r.valid_speeds == n
        for q, got in ((0.5, r.p50_speed), (0.95, r.p95_speed)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(k - target) <= 0.01 * n for k in ranks)
        assert r.p50_speed <= r.p95_speed
    assert set(speeds) == {r.line_code for r in quality.approx_speed_quantiles_by_line(spark, odd_dir).collect()}


def test_an_empty_vehicle_code_counts_as_a_vehicle(spark):
    feed = spark.createDataFrame([("1", "a"), ("1", ""), ("1", None), ("1", "b")], "line_code string, bus_id string")
    assert approx.approx_distinct_buses_by_line(feed).first().vehicles_estimate == 3
