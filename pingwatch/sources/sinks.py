"""Stored profiles, metric files and text reports.

All writers are Spark writers, so they run on the executors and can target
any shared file system. CSV output keeps leading and trailing spaces (line
codes compare exactly) and writes NULL as an empty field and the empty string
as ``""``, so a profile reloads with the values it was written with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

# The stored per-line profiles, by kind: (flag column, percentage column).
PROFILE_KINDS = {
    "zero": ("has_zero_speed", "percent_zero_speed"),
    "null": ("has_null_speed", "percent_null_speed"),
}

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# On read, an unquoted empty field stands for NULL and a quoted one ("") for
# the empty string. Spark maps a field equal to ``nullValue`` to NULL after
# parsing, so the reader's ``nullValue`` is a marker no written value can
# take, which the parser substitutes for unquoted empty fields only.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\u0001", "emptyValue": "", "multiLine": "true"}


class ProfileKindError(ValueError):
    """A stored profile is not of the requested kind."""


def profile_schema(kind: str) -> StructType:
    flag, percent = PROFILE_KINDS[kind]
    return StructType(
        [
            StructField("line_code", StringType(), True),
            StructField(flag, IntegerType(), True),
            StructField(percent, DoubleType(), True),
        ]
    )


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write headed CSV. ``single_file`` first gathers the (small) result into one partition."""
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def write_profile(df: DataFrame, path: str) -> None:
    """Store a per-line profile as headed, multi-part CSV, replacing earlier output."""
    write_csv(df, path, mode="overwrite")


def _stored_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**_CSV_READ_OPTIONS).option("inferSchema", "false").csv(path).columns


def profile_kind(spark: SparkSession, path: str) -> str:
    """Which kind of profile is stored at ``path``, told by its header; :class:`ProfileKindError` if none."""
    header = _stored_header(spark, path)
    for kind in PROFILE_KINDS:
        if header == profile_schema(kind).fieldNames():
            return kind
    raise ProfileKindError(f"{path} holds columns {header}, which is no profile")


def read_profile(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Reload a stored profile of ``kind`` (``zero`` or ``null``) with its declared types.

    The header is checked first: a profile of the other kind, which has the
    same column types, raises :class:`ProfileKindError` instead of being read
    by position.
    """
    schema = profile_schema(kind)
    header = _stored_header(spark, path)
    if header != schema.fieldNames():
        raise ProfileKindError(f"{path} holds columns {header}, not a {kind!r} profile {schema.fieldNames()}")
    return spark.read.options(**_CSV_READ_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)


def write_metrics(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a small metrics table as one headed CSV part file.

    ``mode="overwrite"`` replaces earlier output; ``mode="errorifexists"``
    fails when the path exists.
    """
    write_csv(df, path, mode=mode, single_file=True)


def read_metrics(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.options(**_CSV_READ_OPTIONS).schema(schema).csv(path)


# Report layouts: (label, column, format); format is "raw", "2dp" or "count".
REPORT_LAYOUTS: dict[str, Sequence[tuple[str, str, str]]] = {
    "zero": (
        ("Mean share of zero speeds over lines with a zero (%)", "avg_percent_zero", "raw"),
        ("Lines over the threshold", "lines_over_threshold", "raw"),
        ("Share of lines over the threshold (%)", "percent_lines_over_threshold", "raw"),
    ),
    "null": (
        ("Lines", "total_lines", "raw"),
        ("Lines with every speed missing", "all_null_lines", "raw"),
        ("Share of lines with every speed missing (%)", "percent_all_null", "2dp"),
        ("Lines with no speed missing", "no_null_lines", "raw"),
        ("Share of lines with no speed missing (%)", "percent_no_null", "2dp"),
        ("Lines with some speeds missing", "partly_null_lines", "raw"),
        ("Share of lines with some speeds missing (%)", "percent_partly_null", "2dp"),
    ),
    "duplicates": (
        ("Rows", "total_rows", "raw"),
        ("Distinct vehicle and time keys", "distinct_rows", "raw"),
        ("Share of repeated reports (%)", "percent_duplicates", "raw"),
    ),
    "domain": (
        ("Valid speeds", "total_valid", "count"),
        ("Speeds above 110 km/h", "above_110", "count"),
        ("Share above 110 km/h (%)", "percent_above_110", "2dp"),
        ("Speeds above 140 km/h", "above_140", "count"),
        ("Share above 140 km/h (%)", "percent_above_140", "2dp"),
    ),
}


def _formatted(column: str, fmt: str):
    c = F.col(column)
    if fmt == "2dp":
        text = F.format_number(c, 2)
    elif fmt == "count":
        text = F.format_number(c, 0)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("n/a"))


def report_lines(summary: DataFrame, kind: str) -> DataFrame:
    """The text report of a one-row summary, one ``value`` row per line, in layout order."""
    layout = REPORT_LAYOUTS[kind]
    lines = F.array(
        *[
            F.struct(F.lit(i).alias("n"), F.concat(F.lit(f"{label}: "), _formatted(col, fmt)).alias("value"))
            for i, (label, col, fmt) in enumerate(layout)
        ]
    )
    return summary.select(F.inline(lines)).orderBy("n").select("value")


def write_report(summary: DataFrame, kind: str, path: str, mode: str = "overwrite") -> None:
    """Write the text report of a one-row summary as one text file, replacing earlier output."""
    report_lines(summary, kind).coalesce(1).write.mode(mode).text(path)
