"""Properties over generated feeds, and plan shape checks.

Generated feeds are small and messy on purpose: few vehicles and lines so
keys repeat, NULL ids, lines, speeds and times, sub-second offsets and
exact copies.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pingwatch.operators import accuracy, completeness, consistency, gaps, temporal
from pingwatch.operators.intervals import expand_intervals, weighted_intervals
from pingwatch.plans import ingest, quality

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "bus_id string, line_code string, bus_speed double, updated_at timestamp"

pings = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C", None]),
        st.sampled_from(["L1", "L2", " L1", None]),
        st.one_of(st.none(), st.sampled_from([0.0, -1.0, 110.0, 140.0, 141.0, float("nan")]),
                  st.floats(0, 300, allow_nan=False)),
        st.one_of(st.none(), st.integers(0, 40).map(lambda k: k * 15.5)),
    ),
    min_size=0,
    max_size=40,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows, partitions=3):
    data = [(b, l, s, None if off is None else BASE + dt.timedelta(seconds=off)) for b, l, s, off in rows]
    return spark.createDataFrame(data, SCHEMA).repartition(partitions)


def brute_intervals(rows):
    times = defaultdict(list)
    for b, _, _, off in rows:
        if off is not None:
            times[b].append(off)
    out = []
    for b, ts in times.items():
        ts.sort()
        out += [(b, math.floor(c) - math.floor(p)) for p, c in zip(ts, ts[1:])]
    return out


@SETTINGS
@given(pings)
def test_interval_figures_match_brute_force(spark, rows):
    df = frame(spark, rows)
    expected = Counter(brute_intervals(rows))
    got = Counter((r.bus_id, r.time_diff) for r in expand_intervals(weighted_intervals(df, bucket_seconds=2)).collect())
    assert got == expected
    per_bus = defaultdict(list)
    for b, d in brute_intervals(rows):
        per_bus[b].append(d)
    fleet = gaps.gap_metrics_global(gaps.gap_metrics_by_bus(weighted_intervals(df))).collect()[0]
    n_gaps, n_total = 0, 0
    for b, ds in per_bus.items():
        if b is None:
            continue
        n_total += len(ds)
        if len(ds) >= 2:
            mean = sum(ds) / len(ds)
            sd = math.sqrt(sum((d - mean) ** 2 for d in ds) / (len(ds) - 1))
            n_gaps += sum(1 for d in ds if d > mean + 3 * sd + 1e-9)
    assert fleet.total_intervals == n_total
    assert (fleet.total_gaps or 0) == n_gaps


@SETTINGS
@given(pings)
def test_summaries_are_consistent(spark, rows):
    df = frame(spark, rows)
    classes = completeness.null_speed_summary(
        completeness.null_speed_class_by_line(completeness.null_speed_by_line(df))
    ).collect()[0]
    assert classes.all_null_lines + classes.no_null_lines + classes.partly_null_lines == classes.total_lines
    domain = consistency.speed_domain_summary(consistency.valid_speed_pings(df)).collect()[0]
    assert domain.above_140 <= domain.above_110 <= domain.total_valid
    deduped = completeness.dedup_pings(df)
    assert completeness.duplicate_rate(deduped).collect()[0].percent_duplicates == 0.0
    rate = completeness.duplicate_rate(df).collect()[0]
    assert rate.total_rows == len(rows) and rate.distinct_rows == deduped.count()
    zero = accuracy.zero_speed_summary(accuracy.zero_speed_by_line(df)).collect()[0]
    assert zero.lines_over_threshold <= max(len({r[1] for r in rows}), 0)


@SETTINGS
@given(pings)
def test_results_ignore_row_order_and_partitioning(spark, rows):
    one = frame(spark, rows, partitions=1)
    many = frame(spark, list(reversed(rows)), partitions=5)
    for op in (
        lambda d: accuracy.zero_speed_by_line(d),
        lambda d: completeness.null_speed_by_line(d),
        lambda d: gaps.gap_metrics_by_bus(weighted_intervals(d)),
        lambda d: temporal.avg_interval_by_bus(weighted_intervals(d)),
    ):
        a = sorted(map(tuple, op(one).collect()), key=str)
        b = sorted(map(tuple, op(many).collect()), key=str)
        assert a == b


@SETTINGS
@given(pings)
def test_intervals_add_up_to_each_bus_span(spark, rows):
    df = frame(spark, rows)
    sums = {r.bus_id: r.s for r in expand_intervals(weighted_intervals(df)).groupBy("bus_id").agg(F.sum("time_diff").alias("s")).collect()}
    spans = {r.bus_id: r.span_seconds for r in temporal.bus_activity_span(df).collect()}
    for bus, total in sums.items():
        if bus is not None:
            assert spans[bus] == total


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_queries_run_no_python(spark, small_dir):
    queries = [getattr(quality, name) for name in (
        "zero_speed_by_line", "duplicate_rate", "gap_metrics_by_bus", "ping_intervals", "bus_quality_scorecard",
    )] + [ingest.read_feed_csv]
    for query in queries:
        plan = _final_plan(query(spark, small_dir))
        assert not re.search(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas", plan), query.__name__


def test_single_pass_queries_scan_once(spark, small_dir):
    for name in ("zero_speed_by_line", "null_speed_summary", "duplicate_rate", "speed_domain_summary",
                 "line_quality_scorecard", "completeness_by_column", "quality_by_city_agency"):
        df = getattr(quality, name)(spark, small_dir)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert len(re.findall(r"FileScan parquet", plan)) == 1, name


def test_interval_scan_reads_two_columns(spark, small_dir):
    plan = quality.ping_intervals(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<id:string,atualizado_em:timestamp>"}
    assert "PushedFilters: [IsNotNull(atualizado_em)]" in plan


def test_ordered_dedup_keeps_the_first_copy(spark):
    # Made-up copies of two keys, received at different times.
    rows = [
        ("A", "2024-01-01 00:00:00", "2024-01-01 00:00:09", 5.0),
        ("A", "2024-01-01 00:00:00", "2024-01-01 00:00:03", 7.0),
        ("A", "2024-01-01 00:00:00", "2024-01-01 00:00:05", 9.0),
        (None, "2024-01-01 00:00:00", "2024-01-01 00:00:02", 1.0),
        (None, "2024-01-01 00:00:00", "2024-01-01 00:00:01", 2.0),
    ]
    df = spark.createDataFrame(rows, "bus_id string, updated_at string, received string, bus_speed double").select(
        "bus_id", F.col("updated_at").cast("timestamp").alias("updated_at"),
        F.col("received").cast("timestamp").alias("received"), "bus_speed")
    out = {r.bus_id: r.bus_speed for r in completeness.dedup_pings(df, order_by=["received"]).collect()}
    assert out == {"A": 7.0, None: 2.0}
    assert completeness.dedup_pings(df, order_by=["received"]).columns == df.columns
