"""Mix documents so that every source's share of the words comes near a target weight.

A document of a source is taken ``target / source size`` times. The whole part
of that is certain; the fraction is settled by pivotal rounding: two documents
pair up and one randomly hands its probability to the other until one of them
is 0 or 1. Buckets of documents of similar size settle in parallel, and what
each leaves over moves up a reduction tree over ever wider size classes to one
last document per source. The number of words taken thus varies far less than
with independent draws. What still misses a target, above all in sources of few
documents, is settled by single documents: in each pass, every source takes or
leaves one copy of the document whose size comes nearest to its gap.

Defined results: the draw depends on ids, texts and ``seed`` only, so reruns agree; NULL texts have size 0; NULL is a source of its
own, ranked last; rows that share an id, or have none, are drawn separately;
empty input gives an empty mix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingwatch.llm.graphs import checked
from pingwatch.session import ensure_checkpointing

WEIGHTS = (5.0, 2.0, 1.0)
#: Share of all words that the mix takes, and how often a document is taken at most.
SHARE = 1.5
MOST_COPIES = 2
BUCKET_ROWS = 64
#: A source within this share of its target needs no more passes; how many passes there are at most.
CLOSE_SHARE = 0.002
MOST_PASSES = 8


def words(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words for rows of ``source`` and ``size``.

    Sources in code-point order weigh ``WEIGHTS`` in turn. Targets are
    proportional to weights, but stop at ``MOST_COPIES`` times the source's
    size; the level at which the others then share the rest is the largest that
    any number of stopped sources gives.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, WEIGHTS))
    most = MOST_COPIES * F.col("source_size")
    everything = Window.partitionBy()
    stopped_first = Window.orderBy(F.col("most") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)

    def before(column: str) -> Column:
        return F.coalesce(F.sum(column).over(stopped_first), F.lit(0.0))

    level = (SHARE * F.sum("source_size").over(everything) - before("most")) / (F.sum("weight").over(everything) - before("weight"))
    return (
        sources.withColumn("rank", rank)
        .withColumns({"weight": F.get(weights, F.col("rank") % len(WEIGHTS)), "most": most.cast("double")})
        .withColumn("level", level)
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _uniform(*parts: Column | int) -> Column:
    """A number from 0 up to 1 that depends on the given values only."""
    return F.shiftrightunsigned(F.xxhash64(*(F.lit(p) if isinstance(p, int) else p for p in parts)), 11) / float(1 << 53)


def _settle(items: Column, seed: int) -> Column:
    """Pivotal rounding along an array of (key, id, size, row, p): what is left over, and the rows taken."""

    def meet(left: Column, new: Column) -> Column:
        both = left["p"] + new["p"]
        draw = _uniform(left["id"], new["id"], seed)
        full = both >= 1
        # one is settled, at 1 if both hold a whole copy and else at 0; the other stays with the rest
        new_stays = F.when(full, draw * (2 - both) < 1 - new["p"]).otherwise(draw * both < new["p"])

        def stays(field: str) -> Column:
            return F.when(new_stays, new[field]).otherwise(left[field])

        taken = F.when(new_stays, left["row"]).otherwise(new["row"])
        return F.struct(
            stays("id").alias("id"), stays("size").alias("size"), stays("row").alias("row"),
            (both - full.cast("int")).alias("p"),
            F.when(full, F.concat(left["taken"], F.array(taken))).otherwise(left["taken"]).alias("taken"),
        )

    nobody = F.struct(
        F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("size"), F.lit(-1).cast("long").alias("row"),
        F.lit(0.0).alias("p"), F.array().cast("array<long>").alias("taken"),
    )
    return F.aggregate(items, nobody, meet)


def round_copies(rows: DataFrame, seed: int = 0) -> DataFrame:
    """The ``row`` numbers drawn from ``row``, ``id``, ``source``, ``size`` and probability ``p``."""
    left, taken, level = rows.where("p > 0"), [], 0
    while True:
        width = 8 >> 2 * level
        kind = F.floor(F.log2(F.col("size") + 1.0) * width / 2) if width else F.lit(0).cast("long")
        classed = left.withColumn("kind", kind)
        counts = classed.groupBy("source", "kind").agg(F.ceil(F.count(F.lit(1)) / BUCKET_ROWS).alias("buckets")).checkpoint()
        last = not width and (counts.agg(F.max("buckets")).first()[0] or 1) == 1
        sized = classed.alias("c").join(
            checked(counts).alias("k"), F.col("c.source").eqNullSafe(F.col("k.source")) & (F.col("c.kind") == F.col("k.kind"))
        )
        key = F.xxhash64(F.lit(seed + level), F.col("c.id"))
        items = F.sort_array(F.collect_list(F.struct(key.alias("key"), "c.id", "c.size", "c.row", "c.p")))
        settled = (
            sized.groupBy("c.source", "c.kind", F.pmod(key, F.col("k.buckets")).alias("bucket"))
            .agg(_settle(items, seed).alias("s")).select("source", "s.*").checkpoint()
        )
        taken.append(settled.select(F.explode("taken").alias("row")))
        left = settled.where("p > 0").drop("taken")
        if last:
            taken.append(left.where(_uniform(F.col("id"), seed, -1) < F.col("p")).select("row"))
            return reduce(DataFrame.union, taken)
        level += 1


def close_gaps(rows: DataFrame) -> DataFrame:
    """``row`` and ``change`` (in copies) of the documents that bring their sources nearer to the target.

    ``rows`` holds ``row``, ``name``, ``source``, ``size``, ``target`` and the ``copies`` drawn. Each pass
    changes one document per source, by a size under twice the gap, so every gap shrinks.
    """
    taken = rows.groupBy("source").agg(F.max("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    gaps = taken.select(F.col("source").alias("of"), "target", (F.col("target") - F.col("taken")).alias("gap")).checkpoint()
    changes = rows.select("row", F.lit(0).alias("change")).limit(0)
    for _ in range(MOST_PASSES):
        wide = gaps.where(F.abs("gap") > CLOSE_SHARE * F.col("target")).select("of", "gap")
        left = F.abs(F.abs("gap") - F.col("size"))
        movable = F.when(F.col("gap") > 0, F.col("copies") < MOST_COPIES).otherwise(F.col("copies") > 0)
        fits = (F.col("size") > 0) & (left < F.abs("gap")) & movable
        # a document changes once at most
        free = rows.join(checked(changes), "row", "left_anti").join(checked(wide), F.col("source").eqNullSafe(F.col("of")))
        best = free.where(fits).groupBy("source").agg(F.min(F.struct(left.alias("left"), "name", "row", "size", F.signum("gap").cast("int").alias("change"))).alias("b"))
        chosen = best.select("source", "b.row", "b.change", (F.col("b.size") * F.col("b.change")).alias("words")).checkpoint()
        if chosen.isEmpty():
            break
        changes = changes.union(chosen.select("row", "change"))
        moved = gaps.join(checked(chosen.select("source", "words")), F.col("source").eqNullSafe(F.col("of")), "left")
        gaps = moved.select("of", "target", (F.col("gap") - F.coalesce("words", F.lit(0))).alias("gap")).checkpoint()
    return changes


def _mix_rows(docs: DataFrame, seed: int) -> DataFrame:
    """The columns of ``mix`` and ``row``, for documents that also have a ``row`` number."""
    name = F.xxhash64("id", "text")
    sizes = docs.select("row", "id", name.alias("name"), "source", words(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sizes).withColumnRenamed("source", "of").checkpoint()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = sizes.join(checked(targets), F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", rate).drop("of")
    drawn = round_copies(planned.select("row", F.col("name").alias("id"), "source", "size", (F.col("rate") - F.floor("rate")).alias("p")), seed)
    copies = (F.floor("rate") + F.coalesce("drawn", F.lit(0))).alias("copies")
    rounded = planned.join(drawn.withColumn("drawn", F.lit(1)), "row", "left").select(
        "row", "id", "name", "source", "size", "source_size", "target", copies
    ).checkpoint()
    changes = close_gaps(rounded).checkpoint()
    settled = (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies")
    return rounded.join(checked(changes), "row", "left").select("row", "id", "size", "source_size", "target", settled)


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``id``, ``size``, ``source_size``, ``target`` and ``copies`` for the documents ``id``, ``source``, ``text``."""
    ensure_checkpointing(docs.sparkSession)
    return _mix_rows(docs.withColumn("row", F.monotonically_increasing_id()), seed).drop("row")


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs``, each repeated as often as the mix takes it."""
    ensure_checkpointing(docs.sparkSession)
    # stored, so that the numbers stay the same when tasks run again
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).checkpoint()
    drawn = _mix_rows(numbered.select("row", F.col("doc.doc_id").alias("id"), "doc.source", "doc.text"), seed)
    copies = drawn.where("copies > 0").select("row", "copies").checkpoint()
    repeated = numbered.join(checked(copies), "row")
    return repeated.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "source", "text")
    taken = (F.col("copies") * F.col("size")).cast("long")
    return mix(docs).select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))
