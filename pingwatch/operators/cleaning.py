"""Splitting a feed into sound reports, one per vehicle and time, and those held back.

A report is held back for the first reason that applies: it names no vehicle,
has no time, has no speed, a negative one or one that is too high, or another
sound report of the same vehicle and time supersedes it. The latest received
supersedes the others; equally late ones compare column by column in table
order, NULL smallest and NaN greatest, so the outcome never depends on row
order. Of identical rows one stays.

Only reports whose key occurs more than once, and a few others that a compact
filter of those keys lets through, are compared and shuffled at all. They are
first grouped by all their columns, which spreads a key that holds a third of
the feed and folds its identical copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingwatch.operators.intervals import expand_weights
from pingwatch.operators.large_groups import with_possible_members
from pingwatch.session import ensure_checkpointing

KEY = ("id", "atualizado_em")
HIGHEST_SPEED = 140.0


@dataclass(frozen=True)
class SplitFeed:
    """``clean`` has the feed's columns; ``held_back`` also has the ``reason``. Together they are the feed."""

    clean: DataFrame
    held_back: DataFrame


def unsound(highest_speed: float = HIGHEST_SPEED) -> Column:
    """Why a report is unsound by itself; NULL if it is sound. A NaN speed is too high."""
    speed = F.col("velocidade")
    return (
        F.when(F.col("id").isNull(), "no_vehicle")
        .when(F.col("atualizado_em").isNull(), "no_time")
        .when(speed.isNull(), "no_speed")
        .when(speed < 0, "negative_speed")
        .when(speed > F.lit(float(highest_speed)), "high_speed")
    )


def split_feed(feed: DataFrame, highest_speed: float = HIGHEST_SPEED, received: str = "recebido_em") -> SplitFeed:
    """The feed's sound reports, one per ``id`` and ``atualizado_em``, and all others with their reason."""
    ensure_checkpointing(feed.sparkSession)
    columns, key = feed.columns, list(KEY)
    judged = feed.withColumn("reason", unsound(highest_speed))
    sound = judged.where(F.col("reason").isNull()).drop("reason")

    repeated = sound.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").checkpoint()
    marked = with_possible_members(sound, repeated, key, "_compared")
    single = marked.where(~F.col("_compared")).select(*columns)
    versions = marked.where("_compared").groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    latest = versions.groupBy(*key).agg(F.max(F.struct(F.col(received).alias("_received"), *columns)).alias("_row"))
    survivors = latest.select("_row.*").select(*columns)

    # the versions of a key less its survivor, counted by whole rows
    less = versions.union(survivors.withColumn("_copies", F.lit(-1).cast("long")))
    surplus = less.groupBy(*columns).agg(F.sum("_copies").alias("_copies")).where("_copies > 0")
    repeats = expand_weights(surplus, "_copies").select(*columns, F.lit("repeat").alias("reason"))
    return SplitFeed(single.union(survivors), judged.where(F.col("reason").isNotNull()).union(repeats))
