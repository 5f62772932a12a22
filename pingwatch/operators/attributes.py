"""Attributes that contradict themselves between reports, and codes written in several ways."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingwatch.functions.columns import pct

#: Entity and attribute: every report of an entity should carry the same attribute value.
DEPENDENCIES = (
    ("id", "codigo_cidade"),
    ("id", "agencia"),
    ("id", "adaptado"),
    ("id", "eletrico"),
    ("id", "tipo"),
    ("codigo_linha", "tarifa"),
    ("codigo_cidade", "cidade"),
)
CODES = ("id", "codigo_linha", "cidade", "agencia")
PAIR = ("entity_column", "attribute_column")


def _text(column: str) -> Column:
    """A value as text; different values of a type have different texts, and NaN equals NaN."""
    return F.col(column).cast("string")


def attribute_values(feed: DataFrame, dependencies: Sequence[tuple[str, str]] = DEPENDENCIES) -> DataFrame:
    """``entity_column, attribute_column, entity, value, rows`` for every value an entity occurs with.

    The feed is read once: its reports are first counted by all the columns
    together, and those few combinations are then dealt to the pairs.
    """
    columns = sorted({c for pair in dependencies for c in pair})
    combined = feed.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    pairs = F.array(
        *(
            F.struct(F.lit(e).alias(PAIR[0]), F.lit(a).alias(PAIR[1]), _text(e).alias("entity"), _text(a).alias("value"))
            for e, a in dependencies
        )
    )
    dealt = combined.select("rows", F.inline(pairs)).dropna()
    return dealt.groupBy(*PAIR, "entity", "value").agg(F.sum("rows").alias("rows"))


def conflicting_values(values: DataFrame) -> DataFrame:
    """The rows of :func:`attribute_values` whose entity has two or more different values."""
    entity = [*PAIR, "entity"]
    return values.join(values.groupBy(*entity).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"), entity, "left_semi")


def attribute_consistency(values: DataFrame, dependencies: Sequence[tuple[str, str]] = DEPENDENCIES) -> DataFrame:
    """One row per dependency: entities, those that contradict themselves, and reports not carrying the usual value."""
    entities = values.groupBy(*PAIR, "entity").agg(
        F.count(F.lit(1)).alias("values"), F.sum("rows").alias("rows"), F.max("rows").alias("most")
    )
    figures = entities.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("entities"),
        F.count_if(F.col("values") > 1).alias("conflicting_entities"),
        F.sum(F.col("rows") - F.col("most")).alias("minority_rows"),
    )
    checks = values.sparkSession.createDataFrame(list(dependencies), list(PAIR))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("entities", "conflicting_entities", "minority_rows")]
    return (
        checks.join(figures, list(PAIR), "left")
        .select(*PAIR, *counts)
        .select(*PAIR, "entities", "conflicting_entities", pct("conflicting_entities", "entities").alias("percent_conflicting"), "minority_rows")
    )


def spelling_repairs(feed: DataFrame, columns: Sequence[str] = CODES) -> DataFrame:
    """``column_name, spelling, main_spelling, spelling_rows, main_rows`` for every spelling that is not the main one.

    Two values spell one code if they are equal without white space at both
    ends and in lower case; blank values are left out. The main spelling has
    most rows, then comes first by bytes.
    """
    named = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns))
    combined = feed.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    written = combined.select("rows", F.inline(named)).dropna().groupBy("column_name", "spelling").agg(F.sum("rows").alias("spelling_rows"))
    ends = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"
    coded = written.withColumn("code", F.lower(F.regexp_replace("spelling", ends, ""))).where("code <> ''")

    by_rows = Window.partitionBy("column_name", "code").orderBy(F.desc("spelling_rows"), "spelling")
    main = coded.select(
        "column_name",
        "spelling",
        F.first("spelling").over(by_rows).alias("main_spelling"),
        "spelling_rows",
        F.first("spelling_rows").over(by_rows).alias("main_rows"),
    )
    return main.where(F.col("spelling") != F.col("main_spelling"))
