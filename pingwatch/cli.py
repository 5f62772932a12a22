"""Command-line entry point: run one quality check over a feed and store its outputs.

Submit with Spark, pointing at the feed's files, its declared schema and the
columns that play each role::

    spark-submit pingwatch/cli.py gap-rate \\
        --csv 'landing/*.csv' --schema conf/schema.txt \\
        --role bus_id=id --role updated_at=atualizado_em \\
        --output /reports/gap-rate

``--parquet PATH`` reads a columnar feed instead (its own schema is used;
``--schema`` then only casts and orders the columns). The zero and missing
speed reports can also summarise a profile stored earlier, ``--profile
PATH``, without reading the feed again; ``profile-summary`` takes one or
more such profiles of either kind. Every check writes its outputs under ``--output`` and, with ``--show N``, prints the first rows of
its result.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pingwatch.operators import accuracy, completeness, consistency, gaps, temporal
from pingwatch.operators.intervals import weighted_intervals
from pingwatch.plans.storage import summarised_profiles
from pingwatch.sources.feed import apply_declared_schema, map_columns, read_feed
from pingwatch.sources.schema import read_schema_file
from pingwatch.sources.sinks import read_profile, write_metrics, write_profile, write_report

DEFAULT_ROLES = {
    "bus_id": "id",
    "line_code": "codigo_linha",
    "bus_speed": "velocidade",
    "updated_at": "atualizado_em",
    "line_direction": "sentido",
}


def _zero_profile(feed: DataFrame, output: str) -> DataFrame:
    profile = accuracy.zero_speed_by_line(feed)
    write_profile(profile, f"{output}/profile")
    return profile


def _zero_summary(profile: DataFrame, output: str) -> DataFrame:
    summary = accuracy.zero_speed_summary(profile)
    write_report(summary, "zero", f"{output}/report")
    return summary


def _zero_report(feed: DataFrame, output: str) -> DataFrame:
    return _zero_summary(accuracy.zero_speed_by_line(feed), output)


def _null_profile(feed: DataFrame, output: str) -> DataFrame:
    profile = completeness.null_speed_by_line(feed)
    write_profile(profile, f"{output}/profile")
    return profile


def _null_summary(profile: DataFrame, output: str) -> DataFrame:
    summary = completeness.null_speed_summary(completeness.null_speed_class_by_line(profile))
    write_report(summary, "null", f"{output}/report")
    return summary


def _null_report(feed: DataFrame, output: str) -> DataFrame:
    return _null_summary(completeness.null_speed_by_line(feed), output)


def _duplicates(feed: DataFrame, output: str) -> DataFrame:
    summary = completeness.duplicate_rate(feed)
    write_report(summary, "duplicates", f"{output}/report")
    return summary


def _speed_domain(feed: DataFrame, output: str) -> DataFrame:
    summary = consistency.speed_domain_summary(consistency.valid_speed_pings(feed))
    write_report(summary, "domain", f"{output}/report")
    return summary


def _avg_interval(feed: DataFrame, output: str) -> DataFrame:
    intervals = weighted_intervals(feed)
    per_bus = temporal.avg_interval_by_bus(intervals)
    write_metrics(per_bus.select("bus_id", "avg_interval"), f"{output}/per_bus")
    write_metrics(temporal.avg_interval_overall(intervals).select("overall_avg"), f"{output}/overall")
    return per_bus


def _gap_rate(feed: DataFrame, output: str) -> DataFrame:
    per_bus = gaps.gap_metrics_by_bus(weighted_intervals(feed))
    write_metrics(per_bus, f"{output}/per_bus", mode="errorifexists")
    write_metrics(gaps.fleet_gap_metrics(weighted_intervals(feed)), f"{output}/fleet", mode="errorifexists")
    return per_bus


# The checks this command runs, by name.
CHECKS: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "zero-profile": _zero_profile,
    "zero-report": _zero_report,
    "null-profile": _null_profile,
    "null-report": _null_report,
    "duplicates": _duplicates,
    "speed-domain": _speed_domain,
    "avg-interval": _avg_interval,
    "gap-rate": _gap_rate,
}


# The reports that can start from a stored profile: its kind and its summary.
PROFILE_REPORTS: dict[str, tuple[str, Callable[[DataFrame, str], DataFrame]]] = {
    "zero-report": ("zero", _zero_summary),
    "null-report": ("null", _null_summary),
}


# Summarises stored profiles of any kind and reads no feed.
PROFILE_SUMMARY = "profile-summary"


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="pingwatch", description="Run one quality check over a ping feed.")
    parser.add_argument("check", choices=sorted([*CHECKS, PROFILE_SUMMARY]))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", help="headed CSV files (path or glob), bound by position to --schema")
    source.add_argument("--parquet", help="Parquet files of the feed")
    source.add_argument("--profile", nargs="+", metavar="PATH",
                        help="profile stored by zero-profile or null-profile, for the matching report or profile-summary")
    parser.add_argument("--schema", help="declared schema file, one name:Type per line (required with --csv)")
    parser.add_argument("--role", action="append", default=[], metavar="ROLE=COLUMN",
                        help="column playing a role; defaults follow the shipped schema")
    parser.add_argument("--output", required=True, help="folder for the check's outputs")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    if args.csv and not args.schema:
        parser.error("--schema is required with --csv")
    if args.profile and args.check not in (*PROFILE_REPORTS, PROFILE_SUMMARY):
        parser.error(f"--profile only goes with {', '.join([*PROFILE_REPORTS, PROFILE_SUMMARY])}")
    if args.check == PROFILE_SUMMARY and not args.profile:
        parser.error(f"{PROFILE_SUMMARY} needs --profile")
    if args.check in PROFILE_REPORTS and args.profile and len(args.profile) > 1:
        parser.error(f"{args.check} takes one profile")
    return args


def load_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The feed named on the command line, with its columns renamed to roles."""
    if args.csv:
        feed = read_feed(spark, args.csv, read_schema_file(spark, args.schema))
    else:
        feed = spark.read.parquet(args.parquet)
        if args.schema:
            feed = apply_declared_schema(feed, read_schema_file(spark, args.schema))
    roles = dict(DEFAULT_ROLES)
    for item in args.role:
        role, _, column = item.partition("=")
        roles[role.strip()] = column.strip()
    return map_columns(feed, roles)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"pingwatch {args.check}").getOrCreate()
    output = args.output.rstrip("/")
    if args.check == PROFILE_SUMMARY:
        result = summarised_profiles(spark, args.profile)
        write_metrics(result, f"{output}/summary")
    elif args.profile:
        kind, summarise = PROFILE_REPORTS[args.check]
        result = summarise(read_profile(spark, args.profile[0], kind), output)
    else:
        result = CHECKS[args.check](load_feed(spark, args), output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
