"""Loading the two operators' feeds from a data folder.

A data folder holds ``pings`` (operator A's typed feed), ``feed_lines``
(operator B's raw CSV text), ``feed_schema`` (each feed's declared columns)
and ``role_maps`` (which column plays each role) as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pingwatch.sources.feed import apply_declared_schema, map_columns, read_table
from pingwatch.sources.schema import roles_from_table, schema_from_table

PINGS_FEED = "a"
CSV_FEED = "b"


_DECLARED: dict[tuple[int, str, str], tuple[StructType, dict[str, str]]] = {}


def _declared(spark: SparkSession, data_dir: str, feed: str) -> tuple[StructType, dict[str, str]]:
    """Schema and role map of ``feed``: small configuration tables, read once per session and folder."""
    key = (id(spark), data_dir, feed)
    if key not in _DECLARED:
        schema = schema_from_table(read_table(spark, data_dir, "feed_schema"), feed)
        roles = roles_from_table(read_table(spark, data_dir, "role_maps"), feed)
        _DECLARED[key] = (schema, roles)
    return _DECLARED[key]


def declared_schema(spark: SparkSession, data_dir: str, feed: str) -> StructType:
    """The declared schema of ``feed``."""
    return _declared(spark, data_dir, feed)[0]


def role_map(spark: SparkSession, data_dir: str, feed: str) -> dict[str, str]:
    """``{role: column}`` of ``feed``."""
    return dict(_declared(spark, data_dir, feed)[1])


def raw_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator A's feed with its declared schema and original column names."""
    return apply_declared_schema(read_table(spark, data_dir, "pings"), declared_schema(spark, data_dir, PINGS_FEED))


def pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator A's feed with its declared schema, columns renamed to roles by its role map."""
    return map_columns(raw_pings(spark, data_dir), role_map(spark, data_dir, PINGS_FEED))
