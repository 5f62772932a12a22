"""What streams store between batches, and that reading it stays cheap; all reports are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pingwatch.streaming import jobs
from pingwatch.streaming.intervals import tracked_intervals


@pytest.fixture
def run_twice(spark, tmp_path):
    """Run a job after each of two landings of ``(bus, minute)`` reports."""

    def run(job, *landings):
        for number, reports in enumerate(landings):
            rows = spark.createDataFrame(reports, "id string, minute long")
            time = F.timestamp_seconds(F.lit(1_700_006_400) + F.col("minute") * 60)
            feed = rows.select("id", F.lit("022").alias("codigo_linha"), F.lit(9.0).alias("velocidade"),
                               time.alias("atualizado_em"), time.alias("recebido_em"))
            feed.write.parquet(f"{tmp_path}/landing/{number}")
            result = job(spark, f"{tmp_path}/landing/*", feed.schema, f"{tmp_path}/out", f"{tmp_path}/state", None)
        return result

    return run


def test_late_reports_split_intervals_between_stored_bucket_ends(spark, tmp_path, run_twice):
    intervals = run_twice(jobs.run_ping_intervals, [("a", 0), ("a", 10), ("a", 200)], [("a", 100), ("a", 5)])
    assert sorted(r.time_diff // 60 for r in intervals.collect()) == [5, 5, 90, 100]
    ends = spark.read.parquet(f"{tmp_path}/out/ends").groupBy("batch_id").count().collect()
    assert {tuple(r) for r in ends} == {(0, 2), (1, 2)}


def test_gap_metrics_read_one_row_per_bus_and_length(spark, tmp_path, run_twice):
    result = run_twice(jobs.run_gap_metrics_by_bus, [("a", m) for m in range(0, 40, 2)], [("a", 1), ("b", 5), ("b", 5), ("b", 8)])
    assert {tuple(r) for r in result.select("bus_id", "total_intervals", "total_gaps").collect()} == {("a", 20, 0), ("b", 2, 0)}
    rows = tracked_intervals(spark, f"{tmp_path}/out").rows.select("bus_id", "time_diff", "weight").collect()
    assert sorted(tuple(r) for r in rows) == [("a", 60, 2), ("a", 120, 18), ("b", 0, 1), ("b", 180, 1)]


def test_alerts_are_read_without_a_shuffle(capsys, run_twice):
    alerts = run_twice(jobs.run_silence_alerts, [("a", 0), ("a", 100), ("b", 0)], [("a", 40), ("b", 31)])
    assert {tuple(r) for r in alerts.select("bus_id", "silent_seconds").collect()} == {("a", 2400), ("a", 3600), ("b", 1860)}
    capsys.readouterr()
    alerts.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_scorecard_stores_one_row_of_counts_per_vehicle(spark, tmp_path, run_twice):
    result = run_twice(jobs.run_bus_scorecard, [("a", 0), ("a", 1), ("b", 3)], [("a", 1), ("c", 5)])
    cards = {tuple(r) for r in result.select("bus_id", "total_rows", "duplicate_rows").collect()}
    assert cards == {("a", 3, 1), ("b", 1, 0), ("c", 1, 0)}
    counts = spark.read.parquet(f"{tmp_path}/out/counts").where("batch_id = 1")
    assert {tuple(r) for r in counts.select("bus_id", "total_rows").collect()} == {("a", 3), ("b", 1), ("c", 1)}
