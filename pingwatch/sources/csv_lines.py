"""Typed reading of raw CSV text delivered line by line.

Operator B delivers CSV files whose lines are stored one per row as
``(file_name, line_no, line)``. Parsing happens entirely in Spark
expressions, line by line, so it scales with the number of lines and needs no
file-level grouping:

* a leading U+FEFF (byte-order mark) and a trailing carriage return are
  dropped first;
* a line is data unless it is a file's line 1, blank, or equal to the header
  (the declared column names joined by commas);
* fields are split at commas outside double quotes; a quoted field loses its
  quotes (a doubled quote inside stands for one quote);
* fields bind to the declared columns by position: missing ones are NULL,
  extra ones are ignored, and an empty field is NULL;
* Integer and Double fields must be wholly a number (``NaN`` is NaN; ``12,5``
  or ``n/d`` are NULL), Boolean fields are ``true`` or ``false`` in any case,
  and Timestamp fields are ISO-8601 date and time with optional fraction and
  offset (UTC when there is none). Anything else becomes NULL and the row is
  kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, IntegerType, StringType, StructType, TimestampType

# Split at commas that are followed by an even number of double quotes.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# ISO-8601 date and time: optional fraction, optional offset (Z, +hh:mm, +hhmm or +hh).
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
OFFSET_TEXT = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def split_fields(text: Column) -> Column:
    """Array of raw fields (quotes kept) of a CSV line.

    Lines without a double quote take the plain single-character split; only
    lines with quotes need the quote-aware pattern.
    """
    return F.when(F.instr(text, '"') > 0, F.split(text, FIELD_SPLIT, -1)).otherwise(F.split(text, ",", -1))


def unquote(field: Column) -> Column:
    """Field text without surrounding double quotes (a doubled quote inside is one quote); empty becomes NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.when(
        quoted, F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(field)
    return F.when(inner != F.lit(""), inner)


def typed_value(text: Column, data_type: DataType) -> Column:
    """Strictly parsed value of a field's text, NULL when it does not parse."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegerType):
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
    if isinstance(data_type, DoubleType):
        return F.when(text == F.lit("NaN"), F.lit(float("nan"))).when(
            text.rlike(DOUBLE_TEXT), text.try_cast("double")
        )
    if isinstance(data_type, BooleanType):
        low = F.lower(text)
        return F.when(low == F.lit("true"), F.lit(True)).when(low == F.lit("false"), F.lit(False))
    if isinstance(data_type, TimestampType):
        zone = F.when(text.rlike(OFFSET_TEXT), F.lit("")).otherwise(F.lit("Z"))
        return F.when(text.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(F.concat(F.replace(text, F.lit(" "), F.lit("T")), zone)))
    raise TypeError(f"unsupported declared type {data_type}")


def parses(text: Column, data_type: DataType) -> Column:
    """Whether a non-NULL field text parses as ``data_type`` (the rules of :func:`typed_value`)."""
    if isinstance(data_type, StringType):
        return F.lit(True)
    if isinstance(data_type, IntegerType):
        return text.rlike(INTEGER_TEXT) & text.try_cast("int").isNotNull()
    if isinstance(data_type, DoubleType):
        return (text == F.lit("NaN")) | text.rlike(DOUBLE_TEXT)
    if isinstance(data_type, BooleanType):
        return F.lower(text).isin("true", "false")
    if isinstance(data_type, TimestampType):
        return text.rlike(TIMESTAMP_TEXT) & typed_value(text, data_type).isNotNull()
    raise TypeError(f"unsupported declared type {data_type}")


def data_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Data lines only, with the cleaned text in ``_text`` and the raw fields in ``_fields``."""
    header = ",".join(schema.fieldNames())
    text = clean_line(F.col("line"))
    return (
        lines.withColumn("_text", text)
        .where((F.col("line_no") != 1) & (F.trim(F.col("_text")) != F.lit("")) & (F.col("_text") != F.lit(header)))
        .withColumn("_fields", split_fields(F.col("_text")))
    )


def field_texts(lines: DataFrame, schema: StructType) -> DataFrame:
    """Data lines with each declared field's unquoted text in ``_t0``, ``_t1``, ... and the field count."""
    parsed = data_lines(lines, schema)
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        F.size("_fields").alias("_count"),
        *[unquote(F.get(F.col("_fields"), i)).alias(f"_t{i}") for i in range(len(schema.fields))],
    )


def _parser(data_type: DataType):
    """One-argument parsing function for ``transform``."""
    return lambda text: typed_value(text, data_type)


def _typed_fields(texts: DataFrame, schema: StructType) -> dict[int, Column]:
    """Typed value of every declared field, keyed by position.

    Fields of one type are parsed together by one ``transform`` over an array
    of their texts, so each parsing rule appears once in the plan however
    many fields use it; this keeps generated code small when the parse is
    fused with the steps that consume it.
    """
    out: dict[int, Column] = {}
    groups: dict[str, list[int]] = {}
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, StringType):
            out[i] = F.col(f"_t{i}")
        else:
            groups.setdefault(f.dataType.simpleString(), []).append(i)
    for positions in groups.values():
        data_type = schema.fields[positions[0]].dataType
        parsed = F.transform(F.array(*[F.col(f"_t{i}") for i in positions]), _parser(data_type))
        for k, i in enumerate(positions):
            out[i] = parsed[k]
    return out


def read_feed_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """One typed row per data line, repeats kept, with ``file_name`` and ``line_no``.

    Field texts are extracted in one projection and typed in the next, so each
    field is split out and unquoted once.
    """
    texts = field_texts(lines, schema)
    typed = _typed_fields(texts, schema)
    row = F.struct(*[typed[i].alias(f.name) for i, f in enumerate(schema.fields)], "file_name", "line_no")
    # The typed row leaves through a one-element generator: filters that later
    # steps place on typed columns cannot be pushed below it, so each line is
    # parsed once however many consumers filter on its values.
    return texts.select(F.inline(F.array(row)))


def malformed_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Data lines with the wrong number of fields or a non-empty field that does not parse.

    ``reason`` is ``field_count``, or else the names of the unparsable typed
    columns in schema order joined by ``,``. Output: ``file_name, line_no,
    line, reason``; well-formed lines give no row. Only validity is checked;
    no typed values are built.
    """
    texts = field_texts(lines, schema)
    bad = [
        F.when(F.col(f"_t{i}").isNotNull() & ~parses(F.col(f"_t{i}"), f.dataType), F.lit(f.name))
        for i, f in enumerate(schema.fields)
        if not isinstance(f.dataType, StringType)
    ]
    reason = F.when(F.col("_count") != F.lit(len(schema.fields)), F.lit("field_count")).otherwise(
        F.concat_ws(",", *bad) if bad else F.lit("")
    )
    # Keep flagged lines by exploding a zero-or-one element array rather than
    # filtering: a filter would be pushed below the projection and repeat
    # the whole parse, while the generator keeps one evaluation per line.
    flagged = F.filter(F.array(reason), lambda r: r != F.lit(""))
    return texts.select("file_name", "line_no", "line", F.explode(flagged).alias("reason"))
