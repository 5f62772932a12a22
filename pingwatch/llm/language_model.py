"""Score documents with a word-bigram model whose counts live in a log-frequency Bloom filter.

Counts are quantised to ``LEVELS``; an n-gram is put into the filter once per
level up to its own, and probes search for the last level that holds it. The
filter is cut into regions that tasks build independently from the shuffled
counts, and is broadcast to the workers. It grows with the corpus; a part never
exceeds ``PART_BYTES``. A larger filter is dealt over several parts by word, and
the documents are scored once per part: numerators need only the counts of a
word and the pairs it ends, denominators only those of the context, so the
parts' scores add up to the same result.

The probability of word w after v is (c(vw) + a p(w)) / (c(v) + a), with the
smoothed unigram share p(w).

Defined results: NULL text is an empty text, which still has its end token; an
empty training corpus scores every text from the smoothing alone; rows that
repeat an id are taken for copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pingwatch.llm.words import Texts, WORD_BREAK, mix, slices
from pingwatch.session import ensure_checkpointing

#: Smallest count of each level.
LEVELS = np.unique(np.ceil(1.25 ** np.arange(140)).astype(np.int64))
PROBES = 5
BITS_PER_TOKEN = 8
REGION_BITS = 1 << 19
PART_BYTES = 128 << 20
#: N-gram counts that a task gathers before it adds up repeated ones and hands them to the shuffle.
MERGE_ROWS = 3_000_000
#: Most words whose exact counts are broadcast; rarer words are looked up by a join.
BROADCAST_WORDS = 1_000_000
PRIOR = 500.0

_END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_LEVEL_KEYS = mix(np.arange(1, len(LEVELS) + 1, dtype=np.uint64))


def _tokens(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end token after each document, and the document of each token."""
    starts, ends = t.spans(WORD_BREAK[t.data])
    owners = t.owners(starts)
    n = len(t.bounds) - 1
    tokens = np.full(len(starts) + n, _END)
    tokens[np.arange(len(starts)) + owners] = t.hashes(starts, ends)
    return tokens, np.repeat(np.arange(n), np.bincount(owners, minlength=n) + 1)


def _contexts(tokens: np.ndarray) -> np.ndarray:
    return np.concatenate(([_END], tokens[:-1]))


def _pairs(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(mix(contexts + _PAIR) * _PAIR + tokens)


class _Layout:
    """Where an n-gram lives: part and region follow from its last word and its own hash."""

    def __init__(self, train_tokens: int):
        regions = max(1, -(-train_tokens * BITS_PER_TOKEN // REGION_BITS))
        self.parts = -(-regions * REGION_BITS // (8 * PART_BYTES))
        self.regions = -(-regions // self.parts)

    def part(self, words: np.ndarray) -> np.ndarray:
        return (mix(words ^ _PAIR) % np.uint64(self.parts)).astype(np.int64)

    def region(self, grams: np.ndarray) -> np.ndarray:
        return ((grams & np.uint64(0xFFFFFFFF)) % np.uint64(self.regions)).astype(np.int64)


def _in_region(grams: np.ndarray) -> np.ndarray:
    """What tells n-grams of one region apart: the hash's upper half, so that shuffled rows stay narrow."""
    return (grams >> np.uint64(32)).astype(np.uint32)


def _bit_places(grams: np.ndarray, key: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """First bit of one level's probes in a region, and the odd distance from each probe to the next."""
    spread = mix(grams + key)
    return (spread & np.uint64(0xFFFFFFFF)).astype(np.int64), (spread >> np.uint64(32)).astype(np.int64) | 1


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all texts; summed per batch before the shuffle."""

    def count(batches):
        for batch in batches:
            for _, _, t in slices(batch["text"], lower=True):
                words, n = np.unique(_tokens(t)[0], return_counts=True)
                yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_filter(docs: DataFrame, layout: _Layout) -> DataFrame:
    """``part``, ``region`` and ``bits`` of the filter over all words and pairs of the texts."""

    def count_slice(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens, _ = _tokens(t)
        grams, first, n = np.unique(np.concatenate((tokens, _pairs(_contexts(tokens), tokens))), return_index=True, return_counts=True)
        last = tokens[first % len(tokens)]
        return grams, layout.part(last) * layout.regions + layout.region(grams), n

    def merged(counted: list) -> pa.RecordBatch:
        grams, cells, n = map(np.concatenate, zip(*counted))
        counted.clear()
        order = np.argsort(grams)
        grams = grams[order]
        starts = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
        n = np.add.reduceat(n[order], starts)
        return pa.record_batch([pa.array(cells[order[starts]]), pa.array(_in_region(grams[starts]).view(np.int32)), pa.array(n)], ["cell", "gram", "n"])

    def count(batches):
        counted, rows = [], 0
        for batch in batches:
            for _, _, t in slices(batch["text"], lower=True):
                counted.append(count_slice(t))
                rows += len(counted[-1][0])
                if rows >= MERGE_ROWS:
                    yield merged(counted)
                    rows = 0
        if counted:
            yield merged(counted)

    def fill(cell: pa.Table) -> pa.Table:
        grams = cell["gram"].to_numpy().view(np.uint32).astype(np.uint64)
        level = np.searchsorted(LEVELS, cell["n"].to_numpy(), "right")
        bits = np.zeros(REGION_BITS, bool)
        for j in range(int(level.max())):
            of_level = grams[level > j]
            first, step = _bit_places(of_level, _LEVEL_KEYS[j])
            for probe in range(PROBES):
                bits[(first + probe * step) & (REGION_BITS - 1)] = True
        return pa.table({"cell": cell["cell"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    grams = docs.select("text").mapInArrow(count, "cell long, gram int, n long").repartition("cell")
    return grams.groupBy("cell", "gram").agg(F.sum("n").alias("n")).groupBy("cell").applyInArrow(fill, "cell long, bits binary")


def _probe(bits: np.ndarray, regions: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Quantised counts; 0 where the first level is missing.

    An n-gram is in all levels up to its own, so levels are probed in doubling
    steps until one is missing and then by halves; one false hit can at most
    double a level. N-grams are taken region by region, so that the bits read
    stay in the processor's cache.
    """
    order = np.argsort(regions, kind="stable")
    offsets, grams = regions[order] * (REGION_BITS // 8), _in_region(grams[order]).astype(np.uint64)

    def holds(some: np.ndarray, level) -> np.ndarray:
        at, step = _bit_places(grams[some], _LEVEL_KEYS[level - 1])
        start, left = offsets[some], np.arange(len(some))
        for _ in range(PROBES):
            bit = at & (REGION_BITS - 1)
            hit = (bits[start + (bit >> 3)] >> (bit & 7).astype(np.uint8)) & 1 > 0
            left, start, at, step = left[hit], start[hit], at[hit] + step[hit], step[hit]
        held = np.zeros(len(some), bool)
        held[left] = True
        return held

    low, high = np.zeros(len(grams), np.int64), np.full(len(grams), len(LEVELS) + 1)
    active, level = np.arange(len(grams)), 1
    while len(active) and level <= len(LEVELS):
        held = holds(active, level)
        high[active[~held]] = level
        active = active[held]
        low[active] = level
        level *= 2
    while len(active := np.flatnonzero(high - low > 1)):
        level = (low[active] + high[active]) // 2
        held = holds(active, level)
        low[active[held]] = level[held]
        high[active[~held]] = level[~held]
    found = np.empty_like(low)
    found[order] = low
    middle = np.concatenate(([0.0], np.sqrt(LEVELS * np.maximum(LEVELS, np.append(LEVELS[1:], LEVELS[-1]) - 1.0))))
    return middle[found]


def _model_score(part: int, layout: _Layout, bits, total: int, distinct: int):
    """Function of tokens: each one's share of the log10 probability that this part of the filter knows."""

    def score(tokens: np.ndarray) -> np.ndarray:
        contexts, table = _contexts(tokens), bits.value
        pairs, first, back = np.unique(_pairs(contexts, tokens), return_index=True, return_inverse=True)
        words, word_back = np.unique(tokens, return_inverse=True)
        known = np.where(layout.part(words) == part, _probe(table, layout.region(words), words), 0.0)
        mine = layout.part(tokens[first]) == part
        together = np.zeros(len(pairs))
        together[mine] = _probe(table, layout.region(pairs[mine]), pairs[mine])
        share = (known[word_back][first] + 0.5) / (total + 0.5 * (distinct + 1))
        above = np.where(mine, np.log10(together + PRIOR * share), 0.0)[back]
        below = np.where(layout.part(words) == part, np.log10(known + PRIOR), 0.0)
        of_context = np.concatenate((below[np.searchsorted(words, [_END])], below[word_back][:-1]))
        return above - of_context

    return score


def _scores(text: Column, score, head, total: int, distinct: int, tail: bool) -> Column:
    """Struct of token figures per text; ``rare`` holds words to look up elsewhere when there is a ``tail``."""

    def of(texts: pa.Array) -> pa.Array:
        columns, rare, lengths = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        smooth = total + 0.5 * (distinct + 1)
        for _, _, t in slices(texts, lower=True):
            tokens, owners = _tokens(t)
            n = len(t.bounds) - 1
            keys, counts = head.value
            words, back = np.unique(tokens, return_inverse=True)
            at = np.minimum(np.searchsorted(keys, words), max(0, len(keys) - 1))
            count = np.where(keys[at] == words, counts[at], 0) if len(keys) else np.zeros(len(words), np.int64)
            here = (count > 0)[back] | (not tail)
            base = np.log10((count + 0.5) / smooth)[back]
            columns.append((
                np.bincount(owners, minlength=n),
                np.bincount(owners[(count > 0)[back]], minlength=n),
                np.bincount(owners[here], base[here], minlength=n),
                np.bincount(owners, score(tokens), minlength=n),
            ))
            rare.append(tokens[~here].view(np.int64))
            lengths.append(np.bincount(owners[~here], minlength=n))
        parts = [np.concatenate(c) for c in zip(*columns)] if columns else [np.empty(0, t) for t in ("i8", "i8", "f8", "f8")]
        offsets = pa.array(np.concatenate(([0], np.cumsum(np.concatenate(lengths)))), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(rare)))
        return pa.StructArray.from_arrays([*map(pa.array, parts), lists], ["n_tokens", "n_known", "base", "score", "rare"])

    return arrow_udf(of, "n_tokens long, n_known long, base double, score double, rare array<long>")(text)


def _part_score(text: Column, score) -> Column:
    def of(texts: pa.Array) -> pa.Array:
        sums = [np.empty(0)]
        for _, _, t in slices(texts, lower=True):
            tokens, owners = _tokens(t)
            sums.append(np.bincount(owners, score(tokens), minlength=len(t.bounds) - 1))
        return pa.array(np.concatenate(sums))

    return arrow_udf(of, "double")(text)


def _frequent(words: DataFrame, distinct: int) -> tuple[int, DataFrame]:
    """The least power of two, and the words counted at least so often, that fit into a broadcast."""
    least = 1
    while distinct > BROADCAST_WORDS:
        least *= 2
        distinct = words.where(F.col("n") >= least).count()
    return least, words.where(F.col("n") >= least)


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score the texts of ``docs`` (``id``, ``text``) by the counts of ``training`` (``text``).

    Returns ``id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    (exact smoothed unigram log10 probability) and ``score`` (the model's).
    """
    spark = docs.sparkSession
    ensure_checkpointing(spark)
    words = word_counts(training).checkpoint()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least, frequent = _frequent(words, distinct)
    head = frequent.toArrow()
    keys, counts = head["word"].to_numpy().view(np.uint64), head["n"].to_numpy()
    order = np.argsort(keys)
    head = spark.sparkContext.broadcast((keys[order], counts[order]))

    layout = _Layout(total)
    cells = build_filter(training, layout).checkpoint()
    scored = None
    for part in range(layout.parts):
        own = cells.where(F.floor(F.col("cell") / layout.regions) == part).toArrow()
        table = np.zeros(layout.regions * REGION_BITS // 8, np.uint8)
        for cell, region in zip(own["cell"].to_pylist(), own["bits"]):
            at = cell % layout.regions * (REGION_BITS // 8)
            table[at : at + REGION_BITS // 8] = np.frombuffer(region.as_buffer(), np.uint8)
        bits = spark.sparkContext.broadcast(table)
        del own, table
        score = _model_score(part, layout, bits, total, distinct)
        if scored is None:
            rows = docs.select("id", _scores(F.col("text"), score, head, total, distinct, least > 1).alias("s"))
            scored = rows.select("id", "s.*").withColumn("row", F.monotonically_increasing_id()).checkpoint()
        else:
            more = docs.select("id", _part_score(F.col("text"), score).alias("more")).groupBy("id").agg(F.max("more").alias("more"))
            scored = scored.join(more, scored["id"].eqNullSafe(more["id"]), "left").drop(more["id"])
            scored = scored.withColumn("score", F.col("score") + F.col("more")).drop("more").checkpoint()
        bits.destroy()
    if least > 1:
        log = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(total + 0.5 * (distinct + 1)))
        rare = (
            scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
            .join(words, "word", "left").groupBy("row")
            .agg(F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("more_known"), F.sum(F.col("times") * log).alias("more_base"))
        )
        scored = scored.join(rare, "row", "left").withColumns({
            "n_known": F.col("n_known") + F.coalesce("more_known", F.lit(0)),
            "base": F.col("base") + F.coalesce("more_base", F.lit(0.0)),
        })
    return scored.select("id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    held_out = F.coalesce(F.crc32(F.col("id").cast("string")) % 5 == 1, F.lit(False))
    scored = score_documents(docs, docs.where(~held_out))
    return scored.withColumn("held_out", held_out).select(
        F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
