"""Figures kept current over several batches, late reports included, equal those of one batch."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from pingwatch.plans import reference_sql as R
from pingwatch.plans.feeds import raw_pings
from pingwatch.streaming import jobs


@pytest.fixture(scope="module")
def landed(spark, odd_dir, tmp_path_factory):
    """The feed as files in arrival order, every third row held over to a later file."""
    folder = tmp_path_factory.mktemp("landing")
    feed = raw_pings(spark, odd_dir)
    late = "xxhash64(id, atualizado_em) % 3 = 0"
    for number, part in enumerate([feed.where(f"NOT coalesce({late}, false)"), feed.where(f"coalesce({late}, false)")]):
        part.coalesce(1).write.parquet(f"{folder}/{number}")
    return f"{folder}/*", feed.schema


CASES = [
    (jobs.run_avg_interval_by_bus, R.AVG_INTERVAL_BY_BUS_SQL),
    (jobs.run_gap_metrics_by_bus, R.GAP_METRICS_BY_BUS_SQL),
    (jobs.run_bus_scorecard, R.BUS_QUALITY_SCORECARD_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch(spark, odd_dir, landed, tmp_path, run, sql):
    landing, schema = landed
    assert_same_rows(run(spark, landing, schema, f"{tmp_path}/out", f"{tmp_path}/state"), duck(odd_dir), sql)
