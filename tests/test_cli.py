"""The command-line entry point runs checks over CSV files with a schema file and a role map."""

from __future__ import annotations

import pytest

from pingwatch import cli
from pingwatch.sources.sinks import ProfileKindError

from test_sources import FEED_A_SCHEMA, SAMPLE_CSV


def test_cli_runs_checks_on_csv_with_renamed_columns(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "feed.csv").write_text(SAMPLE_CSV.replace("codigo_linha", "cl").replace("sentido", "sl"))
    (tmp_path / "schema.txt").write_text(
        "\n".join(s.replace("codigo_linha", "cl").replace("sentido", "sl") for s in FEED_A_SCHEMA) + "\n\n"
    )
    common = ["--csv", str(tmp_path / "in" / "*.csv"), "--schema", str(tmp_path / "schema.txt"),
              "--role", "line_code=cl", "--role", "line_direction=sl"]
    assert cli.main(["duplicates", *common, "--output", str(tmp_path / "dup")]) == 0
    report = [r.value for r in spark.read.text(str(tmp_path / "dup" / "report")).collect()]
    assert report == ["Rows: 4", "Distinct vehicle and time keys: 3", "Share of repeated reports (%): 25.0"]
    assert cli.main(["avg-interval", *common, "--output", str(tmp_path / "avg")]) == 0
    per_bus = {r.bus_id: r.avg_interval for r in spark.read.option("header", True).csv(str(tmp_path / "avg" / "per_bus")).collect()}
    assert per_bus == {"A": "18:48:50", "B": "00:00:00"}
    overall = spark.read.option("header", True).csv(str(tmp_path / "avg" / "overall")).collect()
    assert overall[0].overall_avg == "09:24:25"
    assert cli.main(["gap-rate", *common, "--output", str(tmp_path / "gaps")]) == 0
    fleet = spark.read.option("header", True).csv(str(tmp_path / "gaps" / "fleet")).collect()[0]
    assert (fleet.total_intervals, fleet.total_gaps, fleet.total_gap_seconds) == ("2", "0", "0")


def test_cli_reads_parquet_feeds(spark, small_dir, tmp_path):
    out = tmp_path / "zero"
    assert cli.main(["zero-report", "--parquet", f"{small_dir}/pings.parquet", "--output", str(out)]) == 0
    lines = [r.value for r in spark.read.text(str(out / "report")).collect()]
    assert len(lines) == 3 and lines[1].startswith("Lines over the threshold: ")
    assert cli.main(["null-profile", "--parquet", f"{small_dir}/pings.parquet", "--output", str(tmp_path / "null")]) == 0
    profile = spark.read.option("header", True).csv(str(tmp_path / "null" / "profile"))
    assert profile.columns == ["line_code", "has_null_speed", "percent_null_speed"]


@pytest.mark.parametrize("kind, other", [("zero", "null"), ("null", "zero")])
def test_cli_summarises_a_stored_profile(spark, small_dir, tmp_path, kind, other):
    feed = ["--parquet", f"{small_dir}/pings.parquet"]
    cli.main([f"{kind}-profile", *feed, "--output", str(tmp_path / "stored")])
    cli.main([f"{kind}-report", *feed, "--output", str(tmp_path / "direct")])
    profile = ["--profile", str(tmp_path / "stored" / "profile")]
    cli.main([f"{kind}-report", *profile, "--output", str(tmp_path / "later")])
    direct, later = (spark.read.text(str(tmp_path / name / "report")).collect() for name in ("direct", "later"))
    assert later == direct
    with pytest.raises(ProfileKindError):
        cli.main([f"{other}-report", *profile, "--output", str(tmp_path / "wrong")])
    with pytest.raises(SystemExit):
        cli.main(["duplicates", *profile, "--output", str(tmp_path / "wrong")])


def test_cli_summarises_stored_profiles_of_either_kind(spark, small_dir, tmp_path):
    feed = ["--parquet", f"{small_dir}/pings.parquet"]
    for kind in ("zero", "null"):
        cli.main([f"{kind}-profile", *feed, "--output", str(tmp_path / kind)])
    paths = [str(tmp_path / kind / "profile") for kind in ("zero", "null")]
    found = []
    for order in (paths, paths[::-1]):
        assert cli.main(["profile-summary", "--profile", *order, "--output", str(tmp_path / "out")]) == 0
        found.append(sorted(map(str, spark.read.option("header", True).csv(str(tmp_path / "out" / "summary")).collect())))
    assert found[0] == found[1] and len(found[0]) == 10
    spark.range(3).write.option("header", True).csv(str(tmp_path / "other"))
    with pytest.raises(ProfileKindError):
        cli.main(["profile-summary", "--profile", str(tmp_path / "other"), "--output", str(tmp_path / "out")])
    with pytest.raises(SystemExit):
        cli.main(["profile-summary", *feed, "--output", str(tmp_path / "out")])
