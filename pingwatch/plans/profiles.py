"""A stored per-line, per-day speed profile kept current as reports arrive.

Reports arrive in batches by the UTC date they reached the collector
(``recebido_em``), late reports for earlier days included. The stored table
keeps each batch's counts per ``(line, report date)``, partitioned by arrival
date; reading it adds up the batches.

Merging a batch reads only that batch's rows and replaces its own partition.
So merging it again changes nothing, and merging it after more reports of that
day came in counts them all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from pingwatch.functions.columns import pct, utc_date
from pingwatch.plans.feeds import pings
from pingwatch.session import path_exists, stable_output

STORED_SCHEMA = StructType(
    [
        StructField("line_code", StringType(), True),
        StructField("total_rows", LongType(), True),
        StructField("zero_rows", LongType(), True),
        StructField("null_rows", LongType(), True),
        StructField("report_date", DateType(), True),
        StructField("arrival_date", DateType(), True),
    ]
)


def arrivals(feed: DataFrame, received: str = "recebido_em") -> DataFrame:
    """Timed reports with their report date and arrival time and date (all UTC)."""
    return feed.where(F.col("updated_at").isNotNull()).select(
        "line_code",
        "bus_speed",
        utc_date("updated_at").alias("report_date"),
        F.col(received).alias("received"),
        utc_date(received).alias("arrival_date"),
    )


def _day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def batch_counts(rows: DataFrame, arrival_date: dt.date) -> DataFrame:
    """Counts of one arrival batch per ``(line, report date)``.

    The batch is selected by a range on the arrival timestamp itself, which
    reaches the Parquet scan, so storage ordered by arrival skips the other
    days' row groups.
    """
    v = F.col("bus_speed")
    start = _day_start(arrival_date)
    end = start + dt.timedelta(days=1)
    return (
        rows.where((F.col("received") >= F.lit(start)) & (F.col("received") < F.lit(end)))
        .groupBy("line_code", "report_date")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(v == F.lit(0.0)).alias("zero_rows"),
            F.count_if(v.isNull()).alias("null_rows"),
        )
    )


def _stored(spark: SparkSession, table: str) -> DataFrame:
    if path_exists(spark, table):
        return spark.read.schema(STORED_SCHEMA).parquet(table)
    return spark.createDataFrame([], STORED_SCHEMA)


def merge_batch(spark: SparkSession, rows: DataFrame, arrival_date: dt.date, table: str) -> None:
    """Store the counts of one arrival batch in place of what its date held before."""
    (
        batch_counts(rows, arrival_date)
        .withColumn("arrival_date", F.lit(arrival_date))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("arrival_date")
        .parquet(table)
    )


def arrival_dates(rows: DataFrame) -> list[dt.date]:
    """The distinct arrival dates, in order (one small value per day)."""
    return [r.arrival_date for r in rows.select("arrival_date").distinct().orderBy("arrival_date").collect()]


def stored_profile(spark: SparkSession, table: str) -> DataFrame:
    """Counts over all stored batches with their shares, per line and report date."""
    counts = ["total_rows", "zero_rows", "null_rows"]
    summed = _stored(spark, table).groupBy("line_code", "report_date").agg(*[F.sum(c).alias(c) for c in counts])
    return summed.select(
        "line_code",
        "report_date",
        "total_rows",
        "zero_rows",
        "null_rows",
        pct("zero_rows", "total_rows").alias("percent_zero"),
        pct("null_rows", "total_rows").alias("percent_null"),
    )


def run_upserts(spark: SparkSession, feed: DataFrame, table: str) -> DataFrame:
    """Merge every arrival-date batch in order, then return the stored profile."""
    rows = arrivals(feed)
    for day in arrival_dates(rows):
        merge_batch(spark, rows, day, table)
    return stored_profile(spark, table)


def daily_line_profile_upsert(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per-line, per-day zero and missing speed profile of operator A, merged batch by batch."""
    output = output or stable_output(spark, "daily_line_profile_batches", data_dir)
    return run_upserts(spark, pings(spark, data_dir), output)
