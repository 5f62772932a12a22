"""Identify the language of texts, mixed ones included, word by word with a linear-chain CRF.

Every word gets a weight per language from its byte trigrams, its first and last
letters and the word itself; learned transition weights favour staying in a
language. Forward-backward gives each word's probabilities, and a document's
language is the one with the largest share over all its words. The model is
fitted on a bounded number of labelled documents of every language, whose
passages are strung together so that it sees switches; every prediction reads
the whole text.

Defined results: a text that is NULL or has no letter is ``und`` with score 0,
as is every text when no document is labelled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pingwatch.llm.words import Texts, WORD_BREAK, mix, slices

#: Labelled documents the model is fitted on, chosen by a hash of their id in equal numbers per language,
#: and how many each language may have however many languages there are.
SAMPLE_DOCUMENTS = 3000
LEAST_PER_LANGUAGE = 20
BUCKETS = 1 << 16
#: Words whose probabilities are held in memory at once, unless one document has more.
CHAIN_WORDS = 1_500_000


def _features(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all letters, where each word's begin, three buckets per word, each word's document."""
    breaks = WORD_BREAK[t.data]
    starts, ends = t.spans(breaks)
    here = t.data.astype(np.uint32)
    before, after = np.roll(here, 1), np.roll(here, -1)
    before[starts] = 0
    after[ends - 1] = 0
    codes = before << 16 | here << 8 | after
    trigrams = ((codes * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int32)
    first = codes[starts].astype(np.uint64) << np.uint64(24) | codes[np.minimum(starts + 1, ends - 1)]
    last = codes[ends - 1].astype(np.uint64) << np.uint64(24) | codes[np.maximum(ends - 2, starts)]
    words = np.stack([mix(first), mix(last + np.uint64(1 << 60)), t.hashes(starts, ends)])
    return (
        trigrams[~breaks],
        np.concatenate(([0], np.cumsum(ends - starts)))[:-1].astype(np.int64),
        (words % np.uint64(BUCKETS)).astype(np.int32),
        t.owners(starts),
    )


def _weigh(weights: np.ndarray, trigrams: np.ndarray, at: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each word's sum of weights per language."""
    if not len(at):
        return np.zeros((0, weights.shape[-1]), np.float32)
    total = np.add.reduceat(weights[0].take(trigrams, axis=0), at, axis=0)
    for k in range(3):
        total += weights[k + 1].take(words[k], axis=0)
    return total


def chain_probabilities(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Forward-backward over consecutive chains of words: each word's probability per label.

    All chains advance together, one word a step, longest first.
    """
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions)
    order = np.argsort(-lengths, kind="stable")
    begin, longest_first = (np.cumsum(lengths) - lengths)[order], lengths[order]
    most = int(longest_first[0]) if len(lengths) else 0
    active = np.searchsorted(-longest_first, -np.arange(most), "left")
    forward = np.empty_like(emit)
    state = None
    for i in range(most):
        at = begin[: active[i]] + i
        state = emit[at] if state is None else (state[: active[i]] @ step) * emit[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    back = np.ones((len(lengths), emit.shape[1]), emit.dtype)
    for i in range(most - 1, -1, -1):
        at = begin[: active[i]] + i
        own = back[: active[i]]
        forward[at] *= own
        own = (own * emit[at]) @ step.T
        back[: active[i]] = own / own.sum(axis=1, keepdims=True)
    return forward / forward.sum(axis=1, keepdims=True)


def fit(texts: pa.Array, labels: np.ndarray, n_labels: int, steps: int = 400, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights (kind, bucket, label) and transitions from labelled texts.

    Every step strings 200 passages of up to 12 words from random documents
    into chains and follows the gradient of their likelihood.
    """
    random = np.random.default_rng(seed)
    parts = [(a, _features(t)) for a, _, t in slices(texts, lower=True)]
    trigrams = np.concatenate([f[0] for _, f in parts])
    shift = np.cumsum([0, *(len(f[0]) for _, f in parts)])
    at = np.concatenate([f[1] + s for (_, f), s in zip(parts, shift)] + [[len(trigrams)]])
    words = np.concatenate([f[2] for _, f in parts], axis=1)
    docs = np.concatenate([f[3] + a for a, f in parts])
    weights, transitions = np.zeros((4, BUCKETS, n_labels), np.float32), np.zeros((n_labels, n_labels), np.float32)
    squares, step_squares = np.full_like(weights, 1e-3), np.full_like(transitions, 1e-3)
    if not len(docs):
        return weights, transitions
    for _ in range(steps):
        heads = random.integers(0, len(docs), 200)
        picked = (heads[:, None] + np.arange(12)).clip(max=len(docs) - 1)
        chosen = picked[docs[picked] == docs[heads][:, None]]
        lengths = np.add.reduceat((docs[picked] == docs[heads][:, None]).sum(axis=1), np.arange(0, 200, 4))
        sizes = at[chosen + 1] - at[chosen]
        offsets = np.cumsum(sizes) - sizes
        letters = trigrams[np.repeat(at[chosen] - offsets, sizes) + np.arange(sizes.sum())]
        scores = _weigh(weights, letters, offsets, words[:, chosen])
        truth = labels[docs[chosen]]
        probable = chain_probabilities(scores, lengths, transitions)
        error = -probable
        error[np.arange(len(truth)), truth] += 1
        inner = np.ones(len(truth), bool)
        inner[np.cumsum(lengths) - lengths] = False
        later = np.flatnonzero(inner)
        moves = np.zeros_like(transitions)
        np.add.at(moves, (truth[later - 1], truth[later]), 1)
        moves -= probable[later - 1].T @ probable[later]
        step_squares += (moves / 50) ** 2
        transitions += 0.1 * (moves / 50) / np.sqrt(step_squares)
        for kind, (buckets, rows) in enumerate([(letters, np.repeat(np.arange(len(truth)), sizes)), *((w, slice(None)) for w in words[:, chosen])]):
            for label in range(n_labels):
                slope = np.bincount(buckets, error[rows, label], minlength=BUCKETS) / 50
                squares[kind, :, label] += slope**2
                weights[kind, :, label] += 0.05 * slope / np.sqrt(squares[kind, :, label])
    return weights, transitions


def _predict(text: Column, model, languages: list[str]) -> Column:
    def shares(texts: pa.Array) -> pa.Array:
        weights, transitions = model.value
        best, share = np.zeros(len(texts), np.int64), np.zeros(len(texts))

        def settle(first: int, last: int, scores: list, lengths: list) -> None:
            sizes = np.concatenate(lengths)
            probable = chain_probabilities(np.concatenate(scores), sizes, transitions)
            owners = np.repeat(np.arange(last - first), sizes)
            totals = np.stack([np.bincount(owners, probable[:, k], minlength=last - first) for k in range(len(languages))])
            best[first:last] = totals.argmax(axis=0)
            share[first:last] = totals.max(axis=0) / np.maximum(sizes, 1)

        first, scores, lengths = 0, [], []
        for a, b, t in slices(texts, lower=True):
            trigrams, at, words, owners = _features(t)
            scores.append(_weigh(weights, trigrams, at, words))
            lengths.append(np.bincount(owners, minlength=b - a))
            if b == len(texts) or sum(map(len, scores)) >= CHAIN_WORDS:
                settle(first, b, scores, lengths)
                first, scores, lengths = b, [], []
        names = pa.array(languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(np.clip(share, 0, 1))], ["lang", "score"])

    return arrow_udf(shares, "lang string, score double")(text)


def _sample(labelled: DataFrame) -> DataFrame:
    """``lang`` and ``text`` of the documents to learn from, some of every language."""
    ids = labelled.select("lang", "id").distinct()
    languages = labelled.select("lang").distinct().count()
    most = max(LEAST_PER_LANGUAGE, SAMPLE_DOCUMENTS // max(1, languages))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = ids.withColumn("rank", rank).where(F.col("rank") <= most).select(F.col("lang").alias("of"), F.col("id").alias("chosen"))
    same = (F.col("lang") == F.col("of")) & F.col("id").eqNullSafe(F.col("chosen"))
    return labelled.join(F.broadcast(chosen), same, "left_semi").dropDuplicates(["lang", "id"]).select("lang", "text")


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` (``id``, ``text``) with ``lang_pred`` and ``score``, learned from ``labelled`` (``id``, ``text``, ``lang``)."""
    spark = docs.sparkSession
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sample = _sample(usable).toArrow()
    if not sample.num_rows:
        return docs.select("id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    names = sample["lang"].to_pylist()
    languages = sorted(set(names))
    labels = np.searchsorted(languages, names)
    model = spark.sparkContext.broadcast(fit(sample["text"].combine_chunks(), labels, len(languages)))
    worded = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select("id", worded.alias("worded"), _predict(F.col("text"), model, languages).alias("p"))
    return found.select(
        "id", F.when(F.col("worded"), F.col("p.lang")).otherwise("und").alias("lang_pred"), F.when(F.col("worded"), F.col("p.score")).otherwise(0.0).alias("score")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("id").cast("string")) % 5 == 0, F.lit(True))
    found = identify(docs.select("id", "text"), docs.where(~held_out))
    return found.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "lang_pred", "score")
