"""However many files have landed, a job without a file limit takes them in one batch."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pingwatch.streaming import jobs

RUNS = [
    jobs.run_avg_interval_by_bus,
    jobs.run_bus_scorecard,
    jobs.run_gap_metrics_by_bus,
    jobs.run_silence_alerts,
    jobs.run_ping_intervals,
    jobs.run_duplicate_rate,
    jobs.run_speed_domain,
    jobs.run_zero_speed_by_line,
    jobs.run_dedup_sink,
    jobs.run_null_speed_by_line,
    jobs.run_line_quality_windows,
]


@pytest.mark.parametrize("run", RUNS, ids=[r.__name__ for r in RUNS])
def test_one_batch_takes_every_landed_file(spark, tmp_path, run):
    second = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 30)
    feed = spark.range(60).select(
        (F.col("id") % 3).cast("string").alias("id"), F.lit("022").alias("codigo_linha"), F.lit(0.0).alias("velocidade"),
        second.alias("atualizado_em"), second.alias("recebido_em"),
    )
    feed.repartition(20).write.parquet(f"{tmp_path}/landing")
    assert run(spark, f"{tmp_path}/landing", feed.schema, f"{tmp_path}/out", f"{tmp_path}/state", None).columns
    commits = [f for f in Path(tmp_path, "state").rglob("commits/*") if f.name.isdigit()]
    assert {f.name for f in commits} == {"0"}
