"""Running totals and joins for groups that may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most rows of a narrow table that are broadcast: tens of MB as a hash table.
BROADCAST_ROWS = 500_000

#: A key filter is broadcast as blocks of 64-bit words: 4 KB each, 128 MB at most.
BLOCK_WORDS = 512
MOST_BLOCKS = 32_768
#: Bits of the filter per member; about one other key in as many passes it.
BITS_PER_MEMBER = 32


def running_total(
    rows: DataFrame, groups: Sequence[str], bucket: str, order: Sequence[str], amount: str, total: str, whole: str = "_whole"
) -> DataFrame:
    """``rows`` plus ``total``, the sum of ``amount`` over its group's rows up to and including this one, and
    ``whole``, the sum over all of the group's rows.

    Rows run by ``bucket``, then by ``order``. Each ``(group, bucket)`` is
    summed on its own and then raised by the sum of the group's earlier
    buckets, so a task sorts one bucket and never a whole group. Group columns
    and buckets are not NULL.
    """
    inside = Window.partitionBy(*groups, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(*groups, bucket).agg(F.sum(amount).alias("_own"))
    offsets = buckets.select(
        *groups,
        bucket,
        F.coalesce(F.sum("_own").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_own").over(Window.partitionBy(*groups)).alias(whole),
    )
    summed = rows.withColumn(total, F.sum(amount).over(inside)).join(offsets, [*groups, bucket])
    return summed.withColumn(total, F.col(total) + F.col("_before")).drop("_before")


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Checkpointed or stored narrow rows, marked for broadcast if they are within ``BROADCAST_ROWS``."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def with_possible_members(rows: DataFrame, members: DataFrame, keys: Sequence[str], found: str) -> DataFrame:
    """``rows`` plus ``found``: true for every row whose ``keys`` are in ``members``, and for a few others.

    ``members`` is stored and has one row per key. Only one bit per hashed key
    is broadcast, so ``rows`` are not shuffled however many members there are.
    """
    bits = BLOCK_WORDS * 64
    blocks = min(MOST_BLOCKS, members.count() * BITS_PER_MEMBER // bits + 1)
    block = F.pmod(F.xxhash64(*keys), F.lit(blocks).cast("long"))
    bit = F.pmod(F.hash(*keys), F.lit(bits))
    hashed = members.select(block.alias("_block"), bit.alias("_bit"))
    words = hashed.groupBy("_block", F.floor(F.col("_bit") / 64).cast("int").alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, _bit % 64)")).alias("_bits")
    )
    filled = words.groupBy("_block").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_filled"))
    every = F.transform(F.sequence(F.lit(0), F.lit(BLOCK_WORDS - 1)), lambda i: F.coalesce(F.col("_filled")[i], F.lit(0).cast("long")))
    table = F.broadcast(filled.select("_block", every.alias("_words")))
    word = F.get("_words", F.floor(bit / 64).cast("int"))
    joined = rows.withColumn("_block", block).join(table, "_block", "left")
    return joined.select(*rows.columns, F.coalesce(F.getbit(word, bit % 64) == 1, F.lit(False)).alias(found))
