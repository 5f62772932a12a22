"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

TABLES = ("pings", "feed_lines", "feed_schema", "role_maps")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables as views named after them."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            c = F.unix_micros(c) if isinstance(f.dataType, TimestampType) else F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, DateType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.columns, [tuple(r) for r in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    described = con.execute(f"DESCRIBE SELECT * FROM ({sql})").fetchall()
    exprs = []
    for name, typ, *_ in described:
        q = f'"{name}"'
        if typ.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif typ == "DATE":
            exprs.append(f"CAST({q} AS VARCHAR) AS {q}")
        else:
            exprs.append(q)
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return [d[0] for d in described], [tuple(r) for r in rows]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if v is None:
        return ("null",)
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)):
        return ("f", round(float(v), 6))
    return ("v", v)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    s_sorted = sorted(s_rows, key=lambda r: tuple(_norm(v) for v in r))
    d_sorted = sorted(d_rows, key=lambda r: tuple(_norm(v) for v in r))
    for a, b in zip(s_sorted, d_sorted):
        assert all(_close(x, y) for x, y in zip(a, b)), f"rows differ:\n spark {a}\n sql   {b}"
