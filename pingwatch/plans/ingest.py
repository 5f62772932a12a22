"""Operator B's raw CSV feed: typed reads, quarantine and partitioned loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from pingwatch.functions.columns import utc_date
from pingwatch.plans.feeds import CSV_FEED, declared_schema, role_map
from pingwatch.session import stable_output
from pingwatch.sources.csv_lines import malformed_lines, read_feed_lines
from pingwatch.sources.feed import map_columns, read_table


def read_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator B's lines as one typed table bound by position to its declared schema."""
    return read_feed_lines(read_table(spark, data_dir, "feed_lines"), declared_schema(spark, data_dir, CSV_FEED))


def mapped_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator B's typed rows with columns renamed to roles by its role map."""
    return map_columns(read_feed_csv(spark, data_dir), role_map(spark, data_dir, CSV_FEED))


def with_report_date(df: DataFrame) -> DataFrame:
    """Adds ``report_date``: the UTC date of ``updated_at`` (NULL without a time)."""
    return df.withColumn("report_date", utc_date("updated_at"))


def write_partitioned_feed(df: DataFrame, path: str) -> None:
    """Write a typed feed as Parquet partitioned by ``report_date``, replacing earlier output."""
    df.write.mode("overwrite").partitionBy("report_date").parquet(path)


def read_partitioned_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a feed written by :func:`write_partitioned_feed` with its full schema."""
    return spark.read.schema(schema).parquet(path)


def csv_feed_ingest_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load operator B's files with declared schema and role map into a date-partitioned table.

    Writes the table (replacing earlier output) and returns it as stored.
    """
    output = output or stable_output(spark, "csv_feed_ingest", data_dir)
    typed = with_report_date(mapped_csv_feed(spark, data_dir))
    write_partitioned_feed(typed, output)
    schema = StructType(
        [f for f in typed.schema.fields if f.name != "report_date"] + [StructField("report_date", DateType(), True)]
    )
    return read_partitioned_feed(spark, output, schema).select(*typed.columns)


def csv_feed_malformed_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Quarantine data lines with a wrong field count or an unparsable typed field.

    The quarantined lines are written to their own Parquet output (replacing
    earlier output) and returned as stored; the typed load
    (:func:`read_feed_csv`) still keeps every data line.
    """
    output = output or stable_output(spark, "csv_feed_quarantine", data_dir)
    bad = malformed_lines(read_table(spark, data_dir, "feed_lines"), declared_schema(spark, data_dir, CSV_FEED))
    bad.write.mode("overwrite").parquet(output)
    return spark.read.schema(bad.schema).parquet(output)
