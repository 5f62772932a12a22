"""Near-duplicate embeddings through a pivot-permutation index.

A bounded sample of the vectors serves as reference points, the pivots. Every
distinct vector is described by its nearest pivots in order and posted in their
inverted lists, per label. Two vectors that share enough pivots are compared
exactly, in the list of the first pivot they share, so no pair is compared
twice. Long lists are cut into blocks that meet pairwise. Each list yields one
row per member: how many vectors it links with and one link into its group.

The number of pivots grows with the square root of the number of vectors up to
``MOST_PIVOTS``; beyond that lists grow, and so does the number of blocks.

Defined results: vectors that are NULL, zero, empty or hold NULL or non-finite
components, and vectors without a label, link with nothing and are kept; equal
vectors of a label link with each other; only vectors of one length are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingwatch.llm.graphs import blocked, components
from pingwatch.session import ensure_checkpointing

MOST_PIVOTS = 4096
#: Nearest pivots that describe a vector, and how many of them a near pair must share.
NEAREST = 6
SHARED = 2
#: Pivots are at most this similar.
PIVOT_COSINE = 0.8
BLOCK_ROWS = 1000


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision, from lists of one length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spread_out(candidates: np.ndarray) -> np.ndarray:
    """The candidates in order, without those close to an earlier one.

    Several pivots inside one dense group would be ordered by chance there.
    """
    near = candidates @ candidates.T > PIVOT_COSINE
    keep = np.ones(len(candidates), bool)
    for k in range(len(candidates)):
        if keep[k]:
            keep[k + 1 :] &= ~near[k, k + 1 :]
    return candidates[keep]


def _post(pivots):
    """Emit each vector once per nearest pivot of its length, with the ordered pivots."""

    def post(batches):
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                near = np.argsort(-(_matrix(own["vector"]) @ pivots.value[int(size)].T), axis=1)[:, :NEAREST].astype(np.int32)
                rows = np.repeat(np.arange(own.num_rows), near.shape[1])
                order = pa.array(list(near[rows]), pa.list_(pa.int32()))
                own = own.take(pa.array(rows))
                yield pa.record_batch([pa.array(near.ravel()), order, *own.columns], ["pivot", "order", *own.schema.names])

    return post


def _compare(min_cosine: float):
    def compare(cell: pa.Table) -> pa.Table:
        vectors, ids, weights = _matrix(cell["vector"]), cell["id"].to_numpy(), cell["copies"].to_numpy()
        blocks, pivot = cell["block"].to_numpy(), cell["pivot"][0].as_py()
        order = np.stack(cell["order"].combine_chunks().to_numpy(zero_copy_only=False))
        known, columns = np.unique(order, return_inverse=True)
        has = np.zeros((len(ids), len(known)), np.float32)
        has[np.arange(len(ids))[:, None], columns.reshape(order.shape)] = 1
        earlier = has[:, known < pivot]
        linked = (vectors @ vectors.T >= min_cosine) & (has @ has.T >= min(SHARED, order.shape[1])) & (earlier @ earlier.T == 0)
        np.fill_diagonal(linked, False)
        if cell["cell_a"][0].as_py() != cell["cell_b"][0].as_py():
            linked &= blocks[:, None] != blocks
        group, before = ids, None
        while before is None or (group != before).any():
            before = group
            group = np.minimum(group, np.where(linked, group, np.iinfo(np.int64).max).min(axis=1))
        some = linked.any(axis=1)
        return pa.table({"a": ids[some], "b": group[some], "n": (linked @ weights)[some]})

    return compare


def near_vectors(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` for the rows ``id``, ``vector``, ``label``."""
    spark = vectors.sparkSession
    ensure_checkpointing(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = vectors.select(
        "id", "label", "vector", F.when(usable, F.xxhash64("vector")).alias("h1"), F.when(usable, F.xxhash64(F.lit(1), "vector")).alias("h2")
    )
    classes = rows.where("h1 IS NOT NULL").groupBy("label", "h1", "h2").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")).checkpoint()
    nodes = (
        rows.join(classes, ["label", "h1", "h2"]).where("id = node").dropDuplicates(["id"])
        .select("id", "label", F.size("vector").alias("size"), "copies", "vector").checkpoint()
    )
    pivots = {}
    for size, n in nodes.groupBy("size").count().collect():
        wanted = min(MOST_PIVOTS, max(NEAREST, round(4 * n**0.5)))
        chosen = nodes.where(F.col("size") == size).orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector")
        pivots[size] = _spread_out(_matrix(chosen.toArrow()["vector"]))
    kinds = {f.name: f.dataType.simpleString() for f in nodes.schema}
    schema = "pivot int, order array<int>, " + ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    posted = nodes.mapInArrow(_post(spark.sparkContext.broadcast(pivots)), schema).checkpoint()
    lists = ["label", "size", "pivot"]
    sizes = posted.groupBy(lists).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    cells = blocked(posted.join(sizes, lists), "members", BLOCK_ROWS, "id")
    found = cells.groupBy(*lists, "cell_a", "cell_b").applyInArrow(_compare(min_cosine), "a long, b long, n long").checkpoint()

    homes = components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "node")
    placed = classes.join(links, "node", "left").join(homes.withColumnRenamed("id", "node"), "node", "left").select(
        "label", "h1", "h2",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"),
    )
    return rows.drop("vector").join(placed, ["label", "h1", "h2"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and whether it is the one kept, for every vector of the embeddings."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    found = near_vectors(vectors)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("component_id").eqNullSafe(F.col("id")).alias("kept"))
