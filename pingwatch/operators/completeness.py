"""Completeness: missing speeds per line, repeated reports, missing values per column.

Record identity is ``(bus_id, updated_at)``, compared exactly (microseconds,
strings as written) with NULL equal to NULL in either part. Grouping keys in
Spark already treat NULLs as equal, so a ``groupBy`` on the key counts
distinct keys correctly; ``count(distinct a, b)`` would skip NULL keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from pingwatch.functions.columns import pct

RECORD_KEY = ("bus_id", "updated_at")


def null_speed_counts(df: DataFrame, by: str = "line_code", value: str = "bus_speed") -> DataFrame:
    """Per line: ``line_code, total_rows, null_rows``."""
    return df.groupBy(F.col(by).alias("line_code")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(value).isNull()).alias("null_rows"),
    )


def null_speed_by_line(df: DataFrame, by: str = "line_code", value: str = "bus_speed") -> DataFrame:
    """Per line: ``line_code, has_null_speed`` (0/1) and ``percent_null_speed``.

    NaN, zero and negative speeds are present, not missing.
    """
    c = null_speed_counts(df, by, value)
    return c.select(
        "line_code",
        (F.col("null_rows") > 0).cast("int").alias("has_null_speed"),
        pct("null_rows", "total_rows").alias("percent_null_speed"),
    )


def null_category(percent) -> F.Column:
    """``all_null`` at exactly 100 %, ``no_null`` at exactly 0 %, otherwise ``partly_null``."""
    p = F.col(percent) if isinstance(percent, str) else percent
    return (
        F.when(p == F.lit(100.0), F.lit("all_null"))
        .when(p == F.lit(0.0), F.lit("no_null"))
        .otherwise(F.lit("partly_null"))
    )


NULL_CATEGORIES = ("all_null", "no_null", "partly_null")


def null_speed_class_by_line(profile: DataFrame) -> DataFrame:
    """The null-speed profile plus ``category``."""
    return profile.withColumn("category", null_category("percent_null_speed"))


def null_speed_summary(classes: DataFrame) -> DataFrame:
    """One row: ``total_lines`` and, per category, ``<c>_lines`` and ``percent_<c>``.

    An absent category reports 0 lines and 0.0 %; on no lines all are zero.
    """
    agg = classes.agg(
        F.count(F.lit(1)).alias("total_lines"),
        *[F.count_if(F.col("category") == F.lit(c)).alias(f"{c}_lines") for c in NULL_CATEGORIES],
    )
    cols = [F.col("total_lines")]
    for c in NULL_CATEGORIES:
        cols += [F.col(f"{c}_lines"), pct(f"{c}_lines", "total_lines").alias(f"percent_{c}")]
    return agg.select(*cols)


def dedup_pings(df: DataFrame, keys: Sequence[str] = RECORD_KEY, order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key, whole and unchanged.

    Without ``order_by`` any copy may survive (``dropDuplicates``, planned as
    a partially aggregated hash/sort aggregate). With ``order_by`` (column
    names, ascending, NULL first) the first copy in that order survives; it is
    chosen with ``min_by``, which also combines map-side, so a key copied
    millions of times never gathers its copies in one task.
    """
    if order_by is None:
        return df.dropDuplicates(list(keys))
    others = [c for c in df.columns if c not in keys]
    first = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.struct(*[F.col(f"`{c}`") for c in order_by])).alias("_row")
    )
    return first.select(*[F.col(f"`{c}`") if c in keys else F.col(f"_row.`{c}`").alias(c) for c in df.columns])


def key_counts(df: DataFrame, keys: Sequence[str] = RECORD_KEY) -> DataFrame:
    """``*keys, copies`` for every distinct key (NULL equal to NULL)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_rate(df: DataFrame, keys: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One row: ``total_rows, distinct_rows, percent_duplicates``; surplus copies only.

    One pass over the input: the keyed counts are summed for the total.
    An empty input gives ``(0, 0, 0.0)``.
    """
    agg = key_counts(df, keys).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return agg.select(
        "total_rows",
        "distinct_rows",
        pct(F.col("total_rows") - F.col("distinct_rows"), "total_rows").alias("percent_duplicates"),
    )


def duplicate_key_groups(df: DataFrame, keys: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Every key seen more than once: ``*keys, copies, versions``.

    ``versions`` is the number of distinct whole rows among the copies, NULL
    equal to NULL and NaN equal to NaN (Spark's grouping semantics). It is
    computed by grouping on the whole row first, so no key's copies are ever
    gathered into one list.
    """
    others = [c for c in df.columns if c not in keys]
    whole = df.groupBy(*keys, *others).agg(F.count(F.lit(1)).alias("_n"))
    return (
        whole.groupBy(*keys)
        .agg(F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def completeness_by_column(df: DataFrame) -> DataFrame:
    """Per column: ``column_name, null_rows, percent_null`` in one pass.

    Only NULL counts as missing: empty strings, NaN and zeros are values.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)],
    )
    stacked = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_rows"))
            for i, c in enumerate(df.columns)
        ]
    )
    return agg.select("_total", F.inline(stacked)).select(
        "column_name", "null_rows", pct("null_rows", "_total").alias("percent_null")
    )


def _key_text(df: DataFrame, name: str) -> F.Column:
    """Injective text form of a key part; NULL maps to a marker no value can produce."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, TimestampType):
        c = F.unix_micros(c)
    return F.when(c.isNull(), F.lit("\u0000")).otherwise(F.concat(F.lit("v"), c.cast("string")))


def approx_duplicate_rate(df: DataFrame, keys: Sequence[str] = RECORD_KEY, lg_entries: int = 16) -> DataFrame:
    """Duplicate rate from a Theta-sketch estimate of the distinct keys.

    No shuffle of the rows: every task folds its keys into a fixed-size,
    mergeable sketch. NULL key parts are encoded so that NULL equals NULL.
    With ``lg_entries`` 16 the estimate is exact up to 65,536 distinct keys
    and has a relative standard error near 0.4 % beyond, far inside 2 %.
    """
    key = F.concat_ws("\u0001", *[_key_text(df, k) for k in keys])
    agg = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(key, lg_entries)), F.lit(0))
        .cast("long")
        .alias("distinct_rows_estimate"),
    )
    return agg.select(
        "total_rows",
        "distinct_rows_estimate",
        pct(F.col("total_rows") - F.col("distinct_rows_estimate"), "total_rows").alias("percent_duplicates"),
    )


def line_direction_balance(df: DataFrame, by: str = "line_code", direction: str = "line_direction") -> DataFrame:
    """Per line: reports per direction of travel (0, 1, other, missing) and how unbalanced 0 and 1 are.

    ``imbalance`` is ``|d0 - d1| / (d0 + d1)``: 0 when both directions report
    equally, 1 when one of them never reports; NULL without reports in either.
    """
    d = F.col(direction)
    agg = df.groupBy(F.col(by).alias("line_code")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(d == F.lit(0)).alias("direction_0_rows"),
        F.count_if(d == F.lit(1)).alias("direction_1_rows"),
        F.count_if(d.isNotNull() & ~d.isin(0, 1)).alias("other_direction_rows"),
        F.count_if(d.isNull()).alias("null_direction_rows"),
    )
    both = F.col("direction_0_rows") + F.col("direction_1_rows")
    return agg.select(
        "line_code",
        "total_rows",
        "direction_0_rows",
        "direction_1_rows",
        "other_direction_rows",
        "null_direction_rows",
        pct("direction_0_rows", "total_rows").alias("percent_direction_0"),
        pct("direction_1_rows", "total_rows").alias("percent_direction_1"),
        F.try_divide(F.abs(F.col("direction_0_rows") - F.col("direction_1_rows")).cast("double"), both).alias("imbalance"),
    )
