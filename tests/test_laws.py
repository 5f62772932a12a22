"""Relations that must hold between queries, checked on the odd tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from pingwatch.plans import quality


def _one(df):
    return df.collect()[0]


def test_segments_follow_gaps(spark, odd_dir):
    segments = quality.gap_segments_by_bus(spark, odd_dir).groupBy("bus_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("reports").alias("reports"), F.min("segment_no").alias("first"),
        F.max("segment_no").alias("last"),
    )
    gaps = {r.bus_id: r.total_gaps for r in quality.gap_metrics_by_bus(spark, odd_dir).collect()}
    spans = {r.bus_id: r.timed_reports for r in quality.bus_activity_span(spark, odd_dir).collect()}
    rows = segments.collect()
    assert {r.bus_id for r in rows} == {b for b, n in spans.items() if n > 0}
    for r in rows:
        assert r.n == gaps.get(r.bus_id, 0) + 1
        assert (r.first, r.last) == (1, r.n)
        assert r.reports == spans[r.bus_id]


def test_daily_and_swept_totals_match_the_fleet(spark, odd_dir):
    fleet = _one(quality.gap_metrics_global(spark, odd_dir))
    daily = _one(quality.daily_gap_metrics(spark, odd_dir).agg(
        F.sum("total_intervals").alias("i"), F.sum("total_gaps").alias("g"), F.sum("total_gap_seconds").alias("s")))
    assert (daily.i, daily.g, daily.s) == (fleet.total_intervals, fleet.total_gaps, fleet.total_gap_seconds)
    sweep = sorted(quality.gap_threshold_sweep(spark, odd_dir).collect(), key=lambda r: r.k)
    at3 = [r for r in sweep if r.k == 3.0][0]
    assert (at3.total_intervals, at3.total_gaps, at3.total_gap_seconds) == (
        fleet.total_intervals, fleet.total_gaps, fleet.total_gap_seconds)
    assert all(a.total_gaps >= b.total_gaps for a, b in zip(sweep, sweep[1:]))
    by_line = _one(quality.gap_metrics_by_line(spark, odd_dir).agg(
        F.sum("total_intervals").alias("i"), F.sum("total_gaps").alias("g")))
    assert (by_line.i, by_line.g) == (fleet.total_intervals, fleet.total_gaps)


def test_counts_agree_across_queries(spark, odd_dir):
    rate = _one(quality.duplicate_rate(spark, odd_dir))
    groups = _one(quality.duplicate_key_groups(spark, odd_dir).agg(F.sum(F.col("copies") - 1).alias("surplus")))
    assert groups.surplus == rate.total_rows - rate.distinct_rows
    assert quality.dedup_pings(spark, odd_dir).count() == rate.distinct_rows
    domain = _one(quality.speed_domain_summary(spark, odd_dir))
    assert quality.high_speed_pings(spark, odd_dir).count() == domain.above_140
    assert _one(quality.speed_band_counts(spark, odd_dir).agg(F.sum("speeds").alias("s"))).s == domain.total_valid
    assert quality.valid_speed_pings(spark, odd_dir).count() == domain.total_valid
    zero = _one(quality.zero_speed_summary(spark, odd_dir))
    assert quality.lines_over_zero_threshold(spark, odd_dir).count() == zero.lines_over_threshold
    intervals = quality.ping_intervals(spark, odd_dir).count()
    assert _one(quality.interval_histogram(spark, odd_dir).agg(F.sum("intervals").alias("s"))).s == intervals
    assert _one(quality.hourly_interval_profile(spark, odd_dir).agg(F.sum("intervals").alias("s"))).s == intervals
    iterative = {r.bus_id: r.total_gaps for r in quality.iterative_gap_threshold(spark, odd_dir).collect()}
    for r in quality.gap_metrics_by_bus(spark, odd_dir).collect():
        assert iterative[r.bus_id] >= r.total_gaps


def test_dedup_keeps_whole_input_rows_one_per_key(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/pings.parquet")
    out = quality.dedup_pings(spark, odd_dir)
    assert out.columns == raw.columns
    # Every output row equals some input row in all columns (NULL equal to NULL).
    same = None
    for c in raw.columns:
        cond = out[c].eqNullSafe(raw[c])
        same = cond if same is None else same & cond
    assert out.join(raw, same, "left_anti").count() == 0
    keys = out.groupBy("id", "atualizado_em").count()
    assert keys.where("count > 1").count() == 0
    assert keys.count() == raw.select("id", "atualizado_em").distinct().count()
