"""Distributed helpers for links between rows: components, checked broadcasts, pairs inside large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most 8-byte ids that are broadcast: about 50 MB as a hash table. Longer lists are joined by shuffle.
BROADCAST_IDS = 1_000_000
#: Links that one task of the component search takes; short lists thus leave few shuffle files.
TASK_LINKS = 200_000


def checked(rows: DataFrame) -> DataFrame:
    """Checkpointed narrow ``rows``, marked for broadcast if they are within ``BROADCAST_IDS``.

    Wide rows joined with them are then not shuffled; longer lists are joined by shuffle.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_IDS else rows


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (smallest id reachable) of every id in the links ``a``, ``b``.

    Alternates two steps until the links stop changing: every id hands its larger
    neighbours, then its smaller ones, over to the smallest id it knows. What
    remains is one star per component around its smallest id. The number of
    rounds grows with the logarithm of the longest path; hot ids only meet
    partial aggregation and splittable joins.
    """

    def hand_over(rows: DataFrame) -> DataFrame:
        """Links ``a`` > ``b`` between each neighbour of ``id`` and the smallest one."""
        least = rows.groupBy("id").agg(F.min("other").alias("least"))
        return rows.join(least, "id")

    def seen(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, seen(stars)
    tasks = now[0] // TASK_LINKS + 1
    stars = stars.coalesce(tasks)
    while now != before:
        both = stars.selectExpr("a AS id", "b AS other").union(stars.selectExpr("b AS id", "a AS other"))
        large = hand_over(both).where("other > id").select(F.col("other").alias("a"), F.least("id", "least").alias("b")).distinct().coalesce(tasks)
        down = hand_over(large.selectExpr("a AS id", "b AS other"))
        small = down.select(F.explode(F.array("id", "other")).alias("a"), F.col("least").alias("b")).where("a <> b")
        stars = small.distinct().coalesce(tasks).checkpoint()
        before, now = now, seen(stars)
    roots = stars.select(F.col("b").alias("id")).distinct()
    return stars.selectExpr("a AS id", "b AS component_id").union(roots.select("id", F.col("id").alias("component_id")))


def blocked(rows: DataFrame, size: str, block_rows: int, spread: str) -> DataFrame:
    """Deal the rows of each group over cells so that every two rows of the group meet in some cell.

    ``size`` names the column with the group's row count. A group within
    ``block_rows`` is one cell, ``(0, 0)``. A larger one is cut into blocks by
    the hash of ``spread``; each pair of blocks is a cell, and a row goes to all
    cells of its block. Adds ``block``, ``cell_a`` and ``cell_b``.
    """
    n = F.ceil(F.col(size) / block_rows).cast("int")
    return (
        rows.withColumn("block", F.pmod(F.xxhash64(spread), n).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n - 1)))
        .withColumn("cell_a", F.least("block", "other"))
        .withColumn("cell_b", F.greatest("block", "other"))
        .drop("other")
    )
