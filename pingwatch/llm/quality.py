"""Reject documents whose text statistics are outliers for their language and source.

Each document is described by a few transformed statistics of its words. For
every (language, source) group a minimum-covariance-determinant estimate gives
the centre and spread of the usual documents: from each of several starts it
repeatedly refits mean and covariance on the share of documents nearest to the
current centre, so that junk does not widen the spread that should expose it,
and the fit whose covariance has the smallest determinant stays.
Documents too far away in Mahalanobis distance are rejected. All documents take
part in every fit; only sums, per group, are shuffled.

Defined results: a NULL text counts as empty; NULL language or source is a
group of its own; repeated rows are judged alike; an empty table gives an empty
result. Small groups lean on the corpus-wide estimate in proportion to their size.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pingwatch.llm.graphs import checked
from pingwatch.llm.words import WORD_BREAK, repeated, slices, window_hashes
from pingwatch.session import ensure_checkpointing

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")

_SYMBOL, _CAPITAL, _MARK = (np.isin(np.arange(256), list(chars)) for chars in (b"#*$%&|<>", bytes(range(65, 91)), b"!?.,;:"))


def _counts(texts: pa.Array) -> pa.Array:
    parts = []
    for _, _, t in slices(texts):
        breaks = WORD_BREAK[t.data]
        starts, ends = t.spans(breaks)
        owners = t.owners(starts)
        n = len(t.bounds) - 1
        first, windows = window_hashes(t.hashes(starts, ends), owners, 5)
        often, _ = repeated(windows, owners[first])
        covered = np.zeros(len(starts) + 5, bool)
        for k in range(5):
            covered[first[often] + k] = True
        line_starts, line_ends = t.spans(t.data == 10)
        worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends = line_starts[worded], line_ends[worded]
        lines = t.owners(line_starts)
        _, later = repeated(t.hashes(line_starts, line_ends), lines)
        parts.append((
            np.bincount(owners, minlength=n),
            t.per_document(~breaks & ((t.data & 0xC0) != 0x80)),
            t.per_document(_SYMBOL[t.data]),
            np.bincount(lines[later], minlength=n),
            np.bincount(owners[covered[: len(starts)]], minlength=n),
            t.per_document(_CAPITAL[t.data]),
            t.per_document(_MARK[t.data]),
        ))
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))


def text_counts(text: Column) -> Column:
    """Struct of ``COUNTS``: words, their characters, symbols, repeated lines, words in repeated
    five-word windows, capital letters and punctuation marks of a text."""
    return arrow_udf(_counts, ", ".join(f"{c} long" for c in COUNTS))(text)


def features(counts: Column) -> Column:
    """Variance-stabilised statistics; rates lean on a usual value so that short texts are no outliers."""

    def rate(name: str, of: str, usual: float, weight: float) -> Column:
        return F.asin(F.sqrt(F.least(F.lit(1.0), (counts[name] + usual * weight) / (counts[of] + weight))))

    return F.array(
        F.log((counts["word_chars"] + 5.0 * 50) / (counts["n_words"] + 50.0)),
        rate("n_symbols", "word_chars", 0.001, 500),
        rate("n_capitals", "word_chars", 0.02, 500),
        rate("n_marks", "word_chars", 0.03, 500),
        rate("n_repeat_words", "n_words", 0.01, 100),
    )


DIMENSIONS = 5
#: Variance that no statistic goes below; keeps features that hardly vary from dividing by zero.
LEAST_VARIANCE = 4e-4


def _chi_square(z: float) -> float:
    """Wilson-Hilferty value of the chi-square distribution at a normal quantile."""
    d = 2 / (9 * DIMENSIONS)
    return DIMENSIONS * (1 - d + z * d**0.5) ** 3


def _squared_distance(x: Column, centre: Column, precision: Column) -> Column:
    gaps = [x[i] - centre[i] for i in range(DIMENSIONS)]
    return reduce(
        Column.__add__,
        (gaps[i] * gaps[j] * precision[i * DIMENSIONS + j] for i in range(DIMENSIONS) for j in range(DIMENSIONS)),
    )


def _moments() -> list[Column]:
    pairs = [(i, j) for i in range(DIMENSIONS) for j in range(i + 1)]
    x = F.col("x")
    return [
        F.count(F.lit(1)).alias("n"),
        F.array(*(F.sum(x[i]) for i in range(DIMENSIONS))).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("products"),
    ]


def _estimate(frames, pools: dict[int, tuple], lean: float):
    """Centre, inverse covariance and its determinant for each group and start, leaning on the whole corpus."""
    low = np.tril_indices(DIMENSIONS)

    def spread(n, sums, products):
        mean = np.asarray(sums) / n
        second = np.zeros((DIMENSIONS, DIMENSIONS))
        second[low] = np.asarray(products) / n
        second = np.maximum(second, second.T) if n == 0 else second + np.tril(second, -1).T
        return mean, second - np.outer(mean, mean)

    usual = {start: spread(*pool) for start, pool in pools.items()}
    for frame in frames:
        centres, precisions, sizes = [], [], []
        for start, n, sums, products in zip(frame["start"], frame["n"], frame["sums"], frame["products"]):
            pool_mean, pool_cov = usual[start]
            mean, cov = spread(n, sums, products)
            share = n / (n + lean)
            gap = mean - pool_mean
            cov = share * cov + (1 - share) * pool_cov + share * (1 - share) * np.outer(gap, gap)
            centres.append(share * mean + (1 - share) * pool_mean)
            cov += LEAST_VARIANCE * np.eye(DIMENSIONS)
            precisions.append(np.linalg.inv(cov).ravel())
            sizes.append(np.linalg.slogdet(cov)[1])
        groups = {c: frame[c] for c in ("lang", "source", "start")}
        yield pd.DataFrame({**groups, "centre": centres, "precision": precisions, "size": sizes})


def _with_models(rows: DataFrame, models: DataFrame, *more: str) -> DataFrame:
    keys = ("lang", "source", *more)
    same = [F.col(c).eqNullSafe(F.col(f"model_{c}")) for c in keys]
    m = models.withColumnsRenamed({c: f"model_{c}" for c in keys})
    return rows.join(m, reduce(Column.__and__, same), "left").drop(*(f"model_{c}" for c in keys))


def _starts(rows: DataFrame) -> DataFrame:
    """First models per group: around the medians with equal spreads and with those of the quartiles, and around the mean."""
    each = range(DIMENSIONS)
    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75]) for i in each]
    found = rows.groupBy("lang", "source").agg(F.array(*quartiles).alias("q"), F.array(*(F.avg(F.col("x")[i]) for i in each)).alias("mean"))
    flat = F.array(*(F.lit(float(i == j)) for i in each for j in each))
    spread = [1 / ((F.col("q")[i][2] - F.col("q")[i][0]) ** 2 + LEAST_VARIANCE) for i in each]
    scaled = F.array(*(spread[i] if i == j else F.lit(0.0) for i in each for j in each))
    medians = F.array(*(F.col("q")[i][1] for i in each))
    models = ((medians, flat), (medians, scaled), (F.col("mean"), flat))
    starts = [F.struct(F.lit(i).alias("start"), centre.alias("centre"), precision.alias("precision")) for i, (centre, precision) in enumerate(models)]
    return found.select("lang", "source", F.inline(F.array(*starts)))


def fit(rows: DataFrame, support: float = 0.75, steps: int = 4, lean: float = 200.0) -> DataFrame:
    """Centre, precision and scale of the usual documents per ``lang`` and ``source``.

    ``rows`` holds ``lang``, ``source`` and the statistic vector ``x``. From every
    start, each of ``steps`` refits on the ``support`` share of a group's documents
    that lie nearest to its centre; ``lean`` is how many documents the corpus-wide
    estimate counts as in every group.
    """
    groups = ["lang", "source", "start"]
    models = _starts(rows).withColumn("size", F.lit(0.0)).checkpoint()
    schema = "lang string, source string, start int, centre array<double>, precision array<double>, size double"
    for _ in range(steps):
        near = _with_models(rows, models).withColumn(
            "d2", _squared_distance(F.col("x"), F.col("centre"), F.col("precision"))
        ).select(*groups, "x", "d2")
        cut = near.groupBy(groups).agg(F.percentile_approx("d2", support).alias("cut"))
        sums = _with_models(near, cut, "start").where("d2 <= cut").groupBy(groups).agg(*_moments()).checkpoint()
        pools = sums.groupBy("start").agg(
            F.sum("n"),
            F.array(*(F.sum(F.col("sums")[i]) for i in range(DIMENSIONS))),
            F.array(*(F.sum(F.col("products")[i]) for i in range(DIMENSIONS * (DIMENSIONS + 1) // 2))),
        ).collect()
        pools = {pool[0]: tuple(pool)[1:] for pool in pools}
        models = sums.mapInPandas(lambda frames, pools=pools: _estimate(frames, pools, lean), schema)
    best = models.groupBy("lang", "source").agg(F.min_by(F.struct("centre", "precision"), F.struct("size", "start")).alias("m"))
    models = best.select("lang", "source", "m.*").checkpoint()
    distances = _with_models(rows, models).select(
        "lang", "source", _squared_distance(F.col("x"), F.col("centre"), F.col("precision")).alias("d2")
    )
    scale = distances.groupBy("lang", "source").agg((F.percentile_approx("d2", 0.5) / _chi_square(0)).alias("scale"))
    return _with_models(models, scale).checkpoint()


def described(docs: DataFrame, *kept: str) -> DataFrame:
    """Each document's ``kept`` columns as a struct ``row``, its ``lang``, ``source`` and ``counts``."""
    return docs.select(F.struct(*(docs[c] for c in kept)).alias("row"), docs["lang"], docs["source"], text_counts(docs["text"]).alias("counts"))


def judge(documents: DataFrame, z: float = 10.0) -> DataFrame:
    """The ``row`` and ``counts`` of :func:`described` documents with their squared ``distance`` and whether each is an ``outlier``.

    ``z`` is the cut in normal standard deviations of the distance; it is far
    out because the statistics of clean prose have longer tails than a normal
    distribution.
    """
    ensure_checkpointing(documents.sparkSession)
    measured = documents.withColumn("x", features(F.col("counts")))
    models = fit(measured.select("lang", "source", "x").checkpoint())
    distance = _squared_distance(F.col("x"), F.col("centre"), F.col("precision")) / F.greatest(F.lit(1.0), F.col("scale"))
    return _with_models(measured, checked(models)).select(
        "row", "counts", distance.alias("distance"), (distance > _chi_square(z)).alias("outlier")
    )


def base_failed(counts: Column) -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated five-word windows."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def keep_usual_documents(docs: DataFrame, z: float = 10.0) -> DataFrame:
    """The documents, unchanged, that pass the base rules and are no outliers."""
    return judge(described(docs, *docs.columns), z).where(~base_failed(F.col("counts")) & ~F.col("outlier")).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the verdict for every document."""
    ensure_checkpointing(spark)
    judged = judge(described(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id").checkpoint())
    failed = base_failed(F.col("counts"))
    return judged.select(
        "row.doc_id",
        *(F.col("counts")[c].alias(c) for c in COUNTS[:5]),
        failed.alias("base_failed"),
        (~failed & ~F.col("outlier")).alias("kept"),
        "distance",
    )
