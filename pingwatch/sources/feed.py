"""Reading ping feeds and renaming their columns to roles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pingwatch.sources.schema import SchemaError, parse_schema_lines, read_schema_file


def read_feed(spark: SparkSession, path: str | list[str], schema: StructType | str | list[str]) -> DataFrame:
    """Read headed CSV files (a path, glob or list) as one typed table.

    Columns bind to ``schema`` by position; header names are ignored. Parsing
    is permissive: an empty or unparsable field becomes NULL and the row stays.
    ``schema`` is a ``StructType``, the path of a ``name:Type`` file, or the
    lines of one.
    """
    if isinstance(schema, str):
        schema = read_schema_file(spark, schema)
    elif not isinstance(schema, StructType):
        schema = parse_schema_lines(schema)
    return (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .schema(schema)
        .csv(path)
    )


_TABLE_SCHEMAS: dict[str, StructType] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``.

    The schema found in the files' footers is remembered per path, so
    repeated reads of a table skip schema discovery.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if path not in _TABLE_SCHEMAS:
        _TABLE_SCHEMAS[path] = spark.read.parquet(path).schema
    return spark.read.schema(_TABLE_SCHEMAS[path]).parquet(path)


def apply_declared_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Give a columnar feed its declared schema.

    Columns bind by name when every declared name is present, otherwise by
    position (as CSV does). Each column is cast to its declared type; for a
    feed already stored with those types the casts are no-ops.
    """
    names = [f.name for f in schema.fields]
    current = df.schema
    if [(f.name, f.dataType) for f in current.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    if all(n in df.columns for n in names):
        sources = [F.col(f"`{n}`") for n in names]
    else:
        if len(df.columns) < len(names):
            raise SchemaError(
                f"feed has {len(df.columns)} columns but the schema declares {len(names)}"
            )
        sources = [F.col(f"`{c}`") for c in df.columns[: len(names)]]
    return df.select(
        *[src.cast(f.dataType).alias(f.name) for src, f in zip(sources, schema.fields)]
    )


def map_columns(df: DataFrame, roles: Mapping[str, str]) -> DataFrame:
    """Rename a feed's columns to canonical roles, all at once.

    ``roles`` maps role to source column. Other columns pass through with
    their names, types and values; a source column absent from ``df`` is
    skipped. Two output columns with the same name raise ``SchemaError``.
    """
    rename = {}
    columns = df.columns
    for role, column in roles.items():
        if column in columns:
            if column in rename and rename[column] != role:
                raise SchemaError(f"column {column!r} is mapped to two roles")
            rename[column] = role
    out_names = [rename.get(c, c) for c in columns]
    duplicates = sorted({n for n in out_names if out_names.count(n) > 1})
    if duplicates:
        raise SchemaError(f"renaming would give duplicate columns: {duplicates}")
    return df.toDF(*out_names)
