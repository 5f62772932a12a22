"""Schemas, role maps, CSV reads, raw-line parsing and the file sinks."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re
import uuid

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pingwatch.operators import accuracy, completeness
from pingwatch.plans.feeds import declared_schema
from pingwatch.sources.csv_lines import malformed_lines, read_feed_lines
from pingwatch.sources.feed import map_columns, read_feed, read_table
from pingwatch.sources.schema import SchemaError, parse_schema_lines
from pingwatch.sources.sinks import (
    ProfileKindError,
    read_profile,
    report_lines,
    write_metrics,
    write_profile,
    write_report,
)
from pingwatch.streaming.csv_ingest import run_csv_ingest

FEED_A_SCHEMA = [
    "id:String", "cidade:String", "codigo_cidade:Integer", "adaptado:Boolean", "agencia:String",
    "codigo_linha:String", "url_linha:String", "tarifa:Double", "lat:Double", "lon:Double",
    "velocidade:Double", "eletrico:Boolean", "tipo:String", "sentido:Integer", "atualizado_em:Timestamp",
]

# A sample-shaped feed, made up for the test: two vehicles on one line, a zero,
# a missing speed, two copies of one key with different speeds, reverse time order.
SAMPLE_CSV = """id,cidade,codigo_cidade,adaptado,agencia,codigo_linha,url_linha,tarifa,lat,lon,velocidade,eletrico,tipo,sentido,atualizado_em
A,Cidade,4106902,1,,1,,,-25.43,-49.27,0,False,1,,2023-06-13T02:59:12.222726+00:00
A,Cidade,4106902,1,,1,,,-25.44,-49.28,,False,1,,2023-06-12T08:10:22.157801+00:00
B,Cidade,4106902,1,,1,,,-25.45,-49.29,111,False,10,,2023-06-12T08:10:45.156113+00:00
B,Cidade,4106902,1,,1,,,-25.45,-49.29,141,False,10,,2023-06-12T08:10:45.156113+00:00
"""


def scratch(spark, name: str) -> str:
    return f"{spark.conf.get('pingwatch.output.dir')}/tests/{name}-{uuid.uuid4().hex}"


def test_schema_lines_are_trimmed_and_case_insensitive():
    s = parse_schema_lines([" id : String ", "n:INTEGER", "", "x:double", "  "])
    assert [(f.name, f.dataType.simpleString()) for f in s.fields] == [("id", "string"), ("n", "int"), ("x", "double")]
    assert all(f.nullable for f in s.fields)


@pytest.mark.parametrize("bad", [["a:b:String"], ["a:Long"], [":String"], ["noColon"]])
def test_bad_schema_line_is_named(bad):
    with pytest.raises(SchemaError, match="line 1"):
        parse_schema_lines(bad)


def test_declared_schemas_from_table(spark, small_dir):
    a = declared_schema(spark, small_dir, "a")
    b = declared_schema(spark, small_dir, "b")
    assert len(a.fields) == 16 and a.fields[-1].name == "recebido_em"
    assert b.fieldNames() == ["veh_code", "route_no", "route_dir", "speed_kmh", "gps_lat", "gps_lon", "accessible", "event_time"]


def test_map_columns_renames_at_once_and_skips_absent(spark):
    df = spark.createDataFrame([("x", "y", 1)], "a string, b string, c int")
    out = map_columns(df, {"b": "a", "a": "b", "line_direction": "missing"})
    assert out.columns == ["b", "a", "c"]
    assert out.collect() == [Row(b="x", a="y", c=1)]
    with pytest.raises(SchemaError):
        map_columns(df, {"c": "a"})


def test_csv_feed_with_other_column_names(spark, tmp_path):
    path = tmp_path / "feed.csv"
    text = SAMPLE_CSV.replace("codigo_linha", "cl").replace("sentido", "sl")
    path.write_text(text)
    schema = [s.replace("codigo_linha", "cl").replace("sentido", "sl") for s in FEED_A_SCHEMA]
    df = read_feed(spark, str(path), schema)
    mapped = map_columns(
        df, {"bus_id": "id", "line_code": "cl", "bus_speed": "velocidade", "updated_at": "atualizado_em", "line_direction": "sl"}
    )
    assert "line_direction" in mapped.columns and "line_code" in mapped.columns
    # The boolean written 1 reads as NULL; rows are kept.
    assert mapped.where(F.col("adaptado").isNull()).count() == 4
    zero = accuracy.zero_speed_by_line(mapped).collect()
    assert [tuple(r) for r in zero] == [("1", 1, 25.0)]
    nulls = completeness.null_speed_by_line(mapped).collect()
    assert [tuple(r) for r in nulls] == [("1", 1, 25.0)]
    assert tuple(completeness.duplicate_rate(mapped).collect()[0]) == (4, 3, 25.0)


def test_profile_round_trip_and_kind_check(spark):
    df = spark.createDataFrame(
        [(" 022 ", 1, 12.5), ("", 0, 0.0), (None, 1, 100.0)],
        "line_code string, has_zero_speed int, percent_zero_speed double",
    )
    path = scratch(spark, "profile")
    write_profile(df, path)
    back = read_profile(spark, path, "zero")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    with pytest.raises(ProfileKindError):
        read_profile(spark, path, "null")


def test_metrics_modes(spark):
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    path = scratch(spark, "metrics")
    write_metrics(df, path, mode="errorifexists")
    with pytest.raises(Exception):
        write_metrics(df, path, mode="errorifexists")
    write_metrics(df, path, mode="overwrite")
    parts = [p for p in spark.read.text(path).inputFiles()]
    assert len(parts) == 1


def test_report_is_written_in_layout_order(spark):
    summary = spark.createDataFrame([(17, 4, 4 / 17 * 100, 2, 2 / 17 * 100)],
                                    "total_valid long, above_110 long, percent_above_110 double, above_140 long, percent_above_140 double")
    lines = [r.value for r in report_lines(summary, "domain").collect()]
    assert lines[0] == "Valid speeds: 17"
    assert lines[2] == "Share above 110 km/h (%): 23.53"
    path = scratch(spark, "report")
    write_report(summary, "domain", path)
    assert [r.value for r in spark.read.text(path).collect()] == lines


# ---- raw CSV lines ---------------------------------------------------------

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$")
NUM = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def py_value(text, kind):
    """Plain-Python statement of the field rules, for comparison."""
    if text is None or text == "":
        return None
    if kind == "string":
        return text
    if kind == "int":
        return int(text) if re.fullmatch(r"[+-]?\d+", text) and -(2**31) <= int(text) < 2**31 else None
    if kind == "double":
        if text == "NaN":
            return float("nan")
        return float(text) if NUM.fullmatch(text) else None
    if kind == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    if kind == "timestamp":
        if not ISO.fullmatch(text):
            return None
        iso = text.replace(" ", "T")
        if not re.search(r"(Z|[+-]\d{2}(:?\d{2})?)$", iso):
            iso += "+00:00"
        iso = iso.replace("Z", "+00:00")
        m = re.match(r"(.*T\d{2}:\d{2}:\d{2})(\.\d+)?(.*)$", iso)
        frac = (m.group(2) or "")[:7].ljust(7, "0") if m.group(2) else ""
        offset = m.group(3)
        if re.fullmatch(r"[+-]\d{2}", offset):
            offset += ":00"
        elif re.fullmatch(r"[+-]\d{4}", offset):
            offset = offset[:3] + ":" + offset[3:]
        try:
            return dt.datetime.fromisoformat(m.group(1) + frac + offset)
        except ValueError:
            return None
    raise AssertionError(kind)


def py_parse(lines, schema):
    header = ",".join(schema.fieldNames())
    out = []
    for file_name, line_no, line in lines:
        text = line[1:] if line.startswith("﻿") else line
        text = text[:-1] if text.endswith("\r") else text
        if line_no == 1 or not text.strip() or text == header:
            continue
        fields = next(csv.reader(io.StringIO(text)), [""]) if text else [""]
        values = []
        for i, f in enumerate(schema.fields):
            raw = fields[i] if i < len(fields) else None
            values.append(py_value(raw, f.dataType.simpleString()))
        out.append((*values, file_name, line_no, len(fields)))
    return out


# Raw lines made up for the test, covering every documented oddity.
ODD_LINES = [
    ("f1.csv", 1, "﻿veh_code,route_no,route_dir,speed_kmh,gps_lat,gps_lon,accessible,event_time"),
    ("f1.csv", 2, "VL01-001,501,0,12.5,-17.5,-48.2,true,2026-03-02T10:00:00.123456+00:00\r"),
    ("f1.csv", 3, 'VL01-001 ,501,1,"12,5",-17.5,-48.2,FALSE,2026-03-02 07:00:00-03:00'),
    ("f1.csv", 4, ""),
    ("f1.csv", 5, "veh_code,route_no,route_dir,speed_kmh,gps_lat,gps_lon,accessible,event_time"),
    ("f1.csv", 6, "VL01-002,502,1,NaN,,-48.2,1,2026-03-02T10:00:01Z"),
    ("f1.csv", 7, "VL01-002,502,x,n/d,-17.5,-48.2,S,02/03/2026 10:00"),
    ("f1.csv", 8, "VL01-002,502,1,-1,-17.5"),
    ("f1.csv", 9, "VL01-002,502,1,30,-17.5,-48.2,0,2026-03-02 10:00:02,extra"),
    ("f1.csv", 10, "VL01-003,503,0,1e2,-17.5,-48.2,True,2026-03-02T10:00:03"),
    ("f2.csv", 1, "veh_code,route_no,route_dir,speed_kmh,gps_lat,gps_lon,accessible,event_time\r"),
    ("f2.csv", 2, "VL01-003,503,0,7,-17.5,-48.2,false,2026-02-30T10:00:03Z\r"),
    ("f2.csv", 3, "   "),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.timestamp() == b.timestamp()
    return a == b


def test_raw_lines_match_plain_python(spark):
    schema = parse_schema_lines(
        ["veh_code:string", "route_no:STRING", " route_dir : integer ", " speed_kmh : Double ",
         "gps_lat:Double", "gps_lon:Double", "accessible:Boolean", "event_time:timestamp", ""]
    )
    lines = spark.createDataFrame(ODD_LINES, "file_name string, line_no int, line string")
    got = sorted(
        (tuple(r) for r in read_feed_lines(lines, schema).withColumn(
            "event_time", F.col("event_time")).collect()),
        key=lambda r: (r[-2], r[-1]),
    )
    expected = [r[:-1] for r in py_parse(ODD_LINES, schema)]
    assert len(got) == len(expected) == 8
    for g, e in zip(got, expected):
        g = tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in g)
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)

    bad = {(r.file_name, r.line_no): r.reason for r in malformed_lines(lines, schema).collect()}
    assert bad == {
        ("f1.csv", 3): "speed_kmh",
        ("f1.csv", 6): "accessible",
        ("f1.csv", 7): "route_dir,speed_kmh,accessible,event_time",
        ("f1.csv", 8): "field_count",
        ("f1.csv", 9): "field_count",
        ("f2.csv", 2): "event_time",
    }


def test_feed_lines_table_matches_plain_python(spark, odd_dir):
    lines_df = read_table(spark, odd_dir, "feed_lines")
    schema = declared_schema(spark, odd_dir, "b")
    lines = [tuple(r) for r in lines_df.select("file_name", "line_no", "line").collect()]
    expected = {(r[-3], r[-2]): r[:-3] for r in py_parse(lines, schema)}
    got = {(r.file_name, r.line_no): tuple(r)[:-2] for r in read_feed_lines(lines_df, schema).collect()}
    assert set(got) == set(expected)
    for key, e in expected.items():
        g = tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in got[key])
        assert all(_same(x, y) for x, y in zip(g, e)), (key, g, e)


def test_many_small_csv_files_share_a_batch(spark, tmp_path):
    """Thirty files, one line each, land and are loaded in one batch; the same call again loads nothing twice."""
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(30):
        (landing / f"{i:02}.csv").write_text(f"veh_code;speed\nV{i};{i}\n")
    schema = parse_schema_lines(["veh_code:String", "speed:Double"])
    for _ in range(2):
        table = run_csv_ingest(spark, str(landing), schema, f"{tmp_path}/table", f"{tmp_path}/state")
    assert table.select("file_name").distinct().count() == 30 == table.count()
    assert [f.name for f in (tmp_path / "state" / "commits").iterdir() if f.name.isdigit()] == ["0"]
