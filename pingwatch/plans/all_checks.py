"""All four quality dimensions on one feed in one submission, resumable.

Each check computes its summary once, writes its report or metrics output from
that, and then its headline figures (``check_name, metric, value``) as a small
Parquet table. The figures table is written last, so its commit marker means
the check is complete. It carries the version of the feed it was computed from:
a rerun after a stop skips every check complete for this version, leaving its
outputs untouched, while a feed with new files is checked anew. The result is read back from the stored
figures, so every number returned is a number that was written.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pingwatch.operators import accuracy, completeness, consistency, gaps, temporal
from pingwatch.operators.intervals import weighted_intervals
from pingwatch.plans.feeds import pings
from pingwatch.plans.jobs import stored
from pingwatch.session import path_exists, stable_output
from pingwatch.sources.sinks import REPORT_LAYOUTS, write_metrics, write_report

FIGURES_SCHEMA = StructType(
    [
        StructField("check_name", StringType(), False),
        StructField("metric", StringType(), False),
        StructField("value", DoubleType(), True),
    ]
)


def figures(summary: DataFrame, check: str, metrics: list[str]) -> DataFrame:
    """Unpivot a one-row summary into ``check_name, metric, value`` rows."""
    stacked = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    )
    return summary.select(F.inline(stacked)).select(F.lit(check).alias("check_name"), "metric", "value")


def _zero(feed: DataFrame) -> DataFrame:
    return accuracy.zero_speed_summary(accuracy.zero_speed_by_line(feed))


def _null(feed: DataFrame) -> DataFrame:
    return completeness.null_speed_summary(completeness.null_speed_class_by_line(completeness.null_speed_by_line(feed)))


def _domain(feed: DataFrame) -> DataFrame:
    return consistency.speed_domain_summary(consistency.valid_speed_pings(feed))


def _interval(feed: DataFrame) -> DataFrame:
    return temporal.avg_interval_overall(weighted_intervals(feed))


def _gaps(feed: DataFrame) -> DataFrame:
    return gaps.fleet_gap_metrics(weighted_intervals(feed))


# One-row summary of each check; those with a report layout are written as text, the others as metrics.
CHECKS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "zero": _zero,
    "null": _null,
    "duplicates": completeness.duplicate_rate,
    "domain": _domain,
    "interval": _interval,
    "gaps": _gaps,
}


def _run_check(feed: DataFrame, name: str, output: str, version: str) -> None:
    out = f"{output}/{name}"
    summary = stored(CHECKS[name](feed), f"{out}/summary")
    if name in REPORT_LAYOUTS:
        write_report(summary, name, f"{out}/report")
    else:
        write_metrics(summary, f"{out}/metrics", mode="overwrite")
    metrics = [f.name for f in summary.schema if f.dataType != StringType()]
    figures(summary, name, metrics).coalesce(1).write.mode("overwrite").parquet(f"{out}/figures-{version}")


def run_all_checks(
    spark: SparkSession, feed: DataFrame, output: str, version: str, parallel: int = len(CHECKS)
) -> DataFrame:
    """Run every check not yet complete for this ``version`` of ``feed`` (mapped to roles), then return all figures.

    The checks are independent Spark jobs; up to ``parallel`` of them are
    submitted at once from driver threads, so their stages share the cluster.
    """
    paths = {name: f"{output}/{name}/figures-{version}" for name in CHECKS}
    missing = [name for name in CHECKS if not path_exists(spark, f"{paths[name]}/_SUCCESS")]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for done in [pool.submit(_run_check, feed, name, output, version) for name in missing]:
            done.result()
    return spark.read.schema(FIGURES_SCHEMA).parquet(*paths.values())


def feed_version(files: DataFrame) -> str:
    """A short name that changes when files of ``files`` are added, removed or rewritten."""
    listed = files.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    (row,) = listed.agg(F.hex(F.bit_xor(F.xxhash64("*"))).alias("version")).collect()
    return row.version or "empty"


def all_checks_run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every headline figure of the four dimensions for operator A's feed, 23 rows."""
    output = output or stable_output(spark, "all_checks", data_dir)
    version = feed_version(spark.read.parquet(f"{data_dir}/pings.parquet"))
    return run_all_checks(spark, pings(spark, data_dir), output, version)
