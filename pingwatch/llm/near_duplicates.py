"""Near-duplicate documents by word shingles: a MinHash signature-coordinate inverted join.

Each distinct shingle set gets a signature of ``COORDINATES`` minimum hashes and
is posted under its coordinate-value pairs. Two sets that agree on at least
``MATCHES`` coordinates must share a posting among the rarest
``COORDINATES - MATCHES + 1`` of each (the prefix), so the long posting lists of
passages that many documents share are skipped. Documents in a list are first
held against the list's two end documents, which connects groups of copies with
few comparisons; only lists that still span several components then compare
their members with each other, in blocks, skipping those already joined. Every
link is confirmed on the full shingle sets, and connected components follow from
the links.

Defined results: documents without words link with nothing and are kept;
documents with equal shingle sets are one node; a NULL id is kept and linked
with nothing; rows that repeat an id are judged alike. Two sets at a similarity
of exactly 0.8 are missed with a probability of about 1 in 20,000.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pingwatch.llm.graphs import blocked, checked, components
from pingwatch.llm.words import Texts, WORD_BREAK, mix, repeated, slices, window_hashes
from pingwatch.session import ensure_checkpointing

COORDINATES = 48
MATCHES = 27
BLOCK_ROWS = 1000

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(t: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every distinct shingle, by document; a shorter text is one shingle."""
    starts, ends = t.spans(WORD_BREAK[t.data])
    owners, words = t.owners(starts), t.hashes(starts, ends)
    first, hashes = window_hashes(words, owners, size)
    docs, all_hashes = [owners[first]], [hashes]
    counts = np.bincount(owners, minlength=len(t.bounds) - 1)
    for short in range(1, size):
        of_short = counts[owners] == short
        first, hashes = window_hashes(words[of_short], owners[of_short], short)
        docs.append(owners[of_short][first])
        all_hashes.append(hashes ^ np.uint64(short))
    docs, hashes = np.concatenate(docs), np.concatenate(all_hashes)
    order = np.argsort(docs, kind="stable")
    docs, hashes = docs[order], hashes[order]
    _, later = repeated(hashes, docs)
    return docs[~later], hashes[~later]


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), pa.array(values, pa.int64()))


def signature(text: Column, shingle_words: int) -> Column:
    """Struct of ``n_shingles``, a 128-bit fingerprint ``f1``, ``f2`` of the shingle set, and its ``posts``."""

    def describe(texts: pa.Array) -> pa.Array:
        sizes, f1, f2, posts, lengths = [], [], [], [], []
        for _, _, t in slices(texts, lower=True):
            docs, hashes = _shingles(t, shingle_words)
            n = np.bincount(docs, minlength=len(t.bounds) - 1)
            some = np.flatnonzero(n)
            at = np.concatenate(([0], np.cumsum(n[some])))[:-1].astype(np.int64)
            table = np.empty((len(some), COORDINATES), np.int64)
            prints = np.zeros((2, len(n)), np.uint64)
            if len(some):
                for k, factor in enumerate(_FACTORS):
                    low = np.minimum.reduceat((hashes * factor) >> np.uint64(32), at)
                    table[:, k] = low.astype(np.int64) + (k << 32)
                prints[0, some] = np.add.reduceat(mix(hashes), at)
                prints[1, some] = np.add.reduceat(mix(hashes ^ _FACTORS[0]), at)
            sizes.append(n)
            f1.append(prints[0].view(np.int64))
            f2.append(prints[1].view(np.int64))
            posts.append(table.ravel())
            lengths.append(np.where(n > 0, COORDINATES, 0))
        if not sizes:
            sizes = f1 = f2 = posts = lengths = [np.empty(0, np.int64)]
        columns = [pa.array(np.concatenate(c), pa.int64()) for c in (sizes, f1, f2)]
        return pa.StructArray.from_arrays([*columns, _lists(np.concatenate(posts), np.concatenate(lengths))], ["n_shingles", "f1", "f2", "posts"])

    return arrow_udf(describe, "n_shingles long, f1 long, f2 long, posts array<long>")(text)


def shingle_set(text: Column, shingle_words: int) -> Column:
    """The distinct shingles of a text, hashed to 64 bits."""

    def sets(texts: pa.Array) -> pa.Array:
        hashes, lengths = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for _, _, t in slices(texts, lower=True):
            docs, own = _shingles(t, shingle_words)
            hashes.append(own.view(np.int64))
            lengths.append(np.bincount(docs, minlength=len(t.bounds) - 1))
        return _lists(np.concatenate(hashes), np.concatenate(lengths))

    return arrow_udf(sets, "array<long>")(text)


def _sets(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """``id`` and ``set`` of shingles of the documents whose id is listed."""
    chosen = docs.join(checked(ids.distinct().checkpoint()), "id", "left_semi")
    return chosen.dropDuplicates(["id"]).select("id", shingle_set(F.col("text"), shingle_words).alias("set")).checkpoint()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs whose full shingle sets are similar enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b"
    )
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b").checkpoint()


def _cell_links(percent: int):
    """Links that join different components among the members of one cell, confirmed on their full sets.

    Members already joined are not compared again, so a cell yields fewer links than it has members.
    Two members are only compared in the list of the first coordinate that both prefixes share.
    """

    def links(cell: pa.Table) -> pa.Table:
        posts = cell["posts"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES).astype(np.uint32)
        sets = cell["set"].combine_chunks()
        at, hashes = sets.offsets.to_numpy().astype(np.int64), sets.values.to_numpy()
        ids, blocks = cell["id"].to_numpy(), cell["block"].to_numpy()
        homes = cell["home"].to_numpy().copy()
        a, b = cell["cell_a"][0].as_py(), cell["cell_b"][0].as_py()
        bits = (cell["prefix"].to_numpy()[:, None] >> np.arange(COORDINATES)) & 1 > 0
        coordinate = cell["post"][0].as_py() >> 32
        right = np.flatnonzero(blocks == b)
        right_posts, right_bits = posts[right], bits[right]
        low, high = [], []
        for i in np.flatnonzero(blocks == a):
            equal = right_posts == posts[i]
            here = (equal & right_bits & bits[i]).argmax(axis=1) == coordinate
            others = right[here & (equal.sum(axis=1) >= MATCHES) & (homes[right] != homes[i])]
            if not len(others):
                continue
            own = np.sort(hashes[at[i] : at[i + 1]])
            theirs = np.concatenate([hashes[at[k] : at[k + 1]] for k in others])
            sizes = at[others + 1] - at[others]
            found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            shared = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)
            similar = others[100 * shared >= percent * (len(own) + sizes - shared)]
            joined, first = np.unique(homes[similar], return_index=True)
            low.append(np.full(len(first), ids[i]))
            high.append(ids[similar[first]])
            homes[np.isin(homes, joined)] = homes[i]
        a, b = (np.concatenate([np.empty(0, np.int64), *x]) for x in (low, high))
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` for the documents ``id``, ``text``.

    Documents are linked when 100 times the intersection of their sets of
    ``shingle_words``-word shingles is at least ``percent`` times the union.
    """
    ensure_checkpointing(docs.sparkSession)
    described = docs.select("id", signature(F.col("text"), shingle_words).alias("s")).select("id", "s.*").checkpoint()
    filled = described.where("n_shingles > 0 AND id IS NOT NULL")
    classes = filled.groupBy("f1", "f2", "n_shingles").agg(F.min("id").alias("node")).checkpoint()
    nodes = filled.join(classes.select(F.col("node").alias("id")), "id", "left_semi").select("id", "posts").dropDuplicates(["id"])

    posted = nodes.select("id", F.explode("posts").alias("post"))
    shared = posted.groupBy("post").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    common = posted.join(shared, "post").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "post"))).alias("common"))
    prefix = F.slice("common", 1, F.greatest(F.lit(0), F.size("common") - (MATCHES - 1)))
    lists = common.select("id", F.explode(prefix).alias("p")).select("id", "p.post").checkpoint()
    ends = lists.groupBy("post").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = lists.join(ends, "post").checkpoint()

    to_ends = (
        members.select("id", F.explode(F.array("low", "high")).alias("end"))
        .where("id <> end")
        .select(F.least("id", "end").alias("a"), F.greatest("id", "end").alias("b"))
        .distinct()
    )
    signed = to_ends.join(nodes.select(F.col("id").alias("a"), F.col("posts").alias("posts_a")), "a").join(
        nodes.select(F.col("id").alias("b"), F.col("posts").alias("posts_b")), "b"
    )
    likely = signed.where(F.size(F.array_intersect("posts_a", "posts_b")) >= MATCHES).select("a", "b").checkpoint()
    sets = _sets(docs, likely.select(F.col("a").alias("id")).union(likely.select("b")), shingle_words)
    links = _confirmed(likely, sets, percent)
    homes = components(links)

    placed = members.join(homes, "id", "left").select("post", "id", "n", F.coalesce("component_id", "id").alias("home"))
    open_lists = placed.groupBy("post").agg(F.min("home").alias("h1"), F.max("home").alias("h2")).where("h1 <> h2").select("post")
    unsettled = placed.join(open_lists, "post", "left_semi").checkpoint()
    sets = _sets(docs, unsettled.select("id"), shingle_words)
    bit = F.expr("shiftleft(1L, int(shiftright(post, 32)))")
    prefixes = unsettled.groupBy("id").agg(F.bit_or(bit).alias("prefix"))
    cells = blocked(unsettled, "n", BLOCK_ROWS, "id").join(nodes.join(prefixes, "id").join(sets, "id"), "id")
    more = cells.groupBy("post", "cell_a", "cell_b").applyInArrow(_cell_links(percent), "a long, b long").distinct().checkpoint()
    if not more.isEmpty():
        homes = components(links.union(more))
    return (
        described.select("id", "n_shingles", "f1", "f2")
        .join(classes, ["f1", "f2", "n_shingles"], "left")
        .join(homes.withColumnRenamed("id", "node"), "node", "left")
        .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "node", "id")).alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``, missing ids last.

    Documents are told apart by id and text, so a document loaded twice counts as
    a group, and different texts under one id, or without one, are judged apart.
    """
    identity = F.xxhash64("doc_id", "text").alias("id")
    found = near_duplicates(docs.select(identity, "text"), shingle_words, percent).where("n_shingles > 0")
    members = found.groupBy("id", "component_id").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    groups = members.groupBy("component_id").agg(F.sum("copies").alias("n")).where("n > 1").select("component_id").checkpoint()
    grouped = members.join(checked(groups), "component_id").checkpoint()
    rank = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("id"))
    firsts = docs.select("doc_id", identity).join(checked(grouped), "id").groupBy("component_id").agg(F.min(rank)["id"].alias("first"))
    judged = grouped.join(firsts, "component_id").select("id", (F.col("id") == F.col("first")).alias("stays"), "copies").checkpoint()

    rows = docs.select(F.struct("*").alias("doc"), identity)
    single = rows.join(checked(judged.where("NOT stays OR copies > 1").select("id").checkpoint()), "id", "left_anti")
    repeated = rows.join(checked(judged.where("stays AND copies > 1").select("id").checkpoint()), "id", "left_semi")
    return single.union(repeated.dropDuplicates(["id"]).select(*single.columns)).select("doc.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count, near-duplicate group and whether it is the one kept, for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    found = near_duplicates(docs, shingle_words=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("component_id").eqNullSafe(F.col("id")).alias("kept"))
