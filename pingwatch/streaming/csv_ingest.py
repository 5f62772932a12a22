"""Ingesting operator B's CSV files as they land, file by file, into an append-only table.

The file stream source lists the landing folder, takes files oldest first, as
many per micro-batch as make up ``bytes_per_trigger`` (so that many small
files don't cost a batch each), and records in its
checkpoint which files it has taken; the Parquet file sink commits each batch exactly once.
Together they give "only files not yet loaded, each loaded once", across
stops and restarts.

Each file is read whole (the ``binaryFile`` source gives one row per
file), split into numbered lines and parsed exactly like the batch reader (:mod:`pingwatch.sources.csv_lines`), so the
table holds the same typed rows, with ``file_name`` (relative to the landing
folder) and ``line_no``. A file is bounded in size, so holding one file's
text in one row is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from pingwatch.sources.csv_lines import read_feed_lines

# Text taken per micro-batch, spread over the batch's tasks.
BYTES_PER_TRIGGER = 1 << 30

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modificationTime", TimestampType(), False),
        StructField("length", LongType(), False),
        StructField("content", BinaryType(), True),
    ]
)


def _normal(path_col):
    return F.regexp_replace(path_col, "^[A-Za-z][A-Za-z0-9+.-]*:/*", "/")


def csv_file_lines(spark: SparkSession, landing: str, pattern: str = "*",
                   bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """A stream of ``file_name, line_no, line`` from whole CSV files landing under ``landing``."""
    root = "/" + landing.split(":", 1)[-1].lstrip("/").rstrip("/") + "/"
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .load(landing)
        .select(_normal(F.col("path")).alias("_path"), F.decode("content", "UTF-8").alias("value"))
    )
    parts = files.select(
        F.expr(f"substring(_path, {len(root) + 1})").alias("file_name"),
        F.posexplode(F.split("value", "\n", -1)).alias("_pos", "line"),
        F.size(F.split("value", "\n", -1)).alias("_n"),
    )
    # A final line feed ends the last line; it does not start an empty one.
    return parts.where(~((F.col("_pos") == F.col("_n") - 1) & (F.col("line") == F.lit("")))).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )


def start_csv_ingest(spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
                     pattern: str = "*.csv", bytes_per_trigger: int = BYTES_PER_TRIGGER,
                     available_now: bool = True) -> StreamingQuery:
    """Append the typed rows of every newly landed file to the Parquet table at ``table``."""
    typed = read_feed_lines(csv_file_lines(spark, landing, pattern, bytes_per_trigger), schema)
    writer = (
        typed.writeStream.outputMode("append").format("parquet").option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_csv_ingest(spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
                   pattern: str = "*.csv", bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Load every file landed so far that is not loaded yet, then return the whole table."""
    query = start_csv_ingest(spark, landing, schema, table, checkpoint, pattern, bytes_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    out_schema = read_feed_lines(spark.createDataFrame([], "file_name string, line_no int, line string"), schema).schema
    return spark.read.schema(out_schema).parquet(table)
