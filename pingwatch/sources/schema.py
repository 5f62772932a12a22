"""Declared feed schemas and role maps.

A feed declares its columns as ``name:Type`` lines (one per column, in file
order). Type names are trimmed and case-insensitive; the five declared types
map to Spark types below. Every field is nullable. A role map says which of a
feed's columns plays each canonical role (``bus_id``, ``line_code``,
``bus_speed``, ``updated_at``, ``line_direction``).

Schema and role tables are small, fixed-size configuration, so they are read
to the driver to build a ``StructType`` or a dict; the data itself never is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The declared type names a feed schema may use, lower-cased, and their Spark types.
DECLARED_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "integer": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
}

# Canonical roles a feed's columns can be mapped to.
ROLES = ("bus_id", "line_code", "bus_speed", "updated_at", "line_direction")


class SchemaError(ValueError):
    """A declared schema line cannot be used."""


def parse_schema_lines(lines: Iterable[str]) -> StructType:
    """Build a ``StructType`` from ``name:Type`` lines.

    Blank lines are skipped. A line without exactly one colon, with an empty
    name, or with an unknown type raises :class:`SchemaError` naming the line.
    """
    fields: list[StructField] = []
    for number, raw in enumerate(lines, start=1):
        if raw is None or not raw.strip():
            continue
        parts = raw.split(":")
        if len(parts) != 2:
            raise SchemaError(f"schema line {number} is not 'name:Type': {raw!r}")
        name, type_name = parts[0].strip(), parts[1].strip().lower()
        if not name:
            raise SchemaError(f"schema line {number} has no column name: {raw!r}")
        if type_name not in DECLARED_TYPES:
            raise SchemaError(f"schema line {number} has unknown type {parts[1].strip()!r}: {raw!r}")
        fields.append(StructField(name, DECLARED_TYPES[type_name], True))
    if not fields:
        raise SchemaError("schema declares no columns")
    names = [f.name for f in fields]
    duplicates = sorted({n for n in names if names.count(n) > 1})
    if duplicates:
        raise SchemaError(f"schema declares columns more than once: {duplicates}")
    return StructType(fields)


def read_schema_file(spark, path: str) -> StructType:
    """Parse a ``name:Type`` schema text file (any Hadoop-readable path)."""
    lines = [r.value for r in spark.read.text(path).collect()]
    return parse_schema_lines(lines)


def schema_from_table(feed_schema: DataFrame, feed: str) -> StructType:
    """Parse the declared schema of ``feed`` from a ``(feed, line_no, spec)`` table."""
    rows = (
        feed_schema.where(F.col("feed") == feed)
        .orderBy("line_no")
        .select("spec")
        .collect()
    )
    if not rows:
        raise SchemaError(f"no schema lines for feed {feed!r}")
    return parse_schema_lines(r.spec for r in rows)


def roles_from_table(role_maps: DataFrame, feed: str) -> dict[str, str]:
    """Role map of ``feed`` from a ``(feed, role, column_name)`` table, as ``{role: column}``."""
    rows = role_maps.where(F.col("feed") == feed).select("role", "column_name").collect()
    mapping: dict[str, str] = {}
    for r in rows:
        if r.role in mapping and mapping[r.role] != r.column_name:
            raise SchemaError(f"feed {feed!r} maps role {r.role!r} twice")
        mapping[r.role] = r.column_name
    return mapping
