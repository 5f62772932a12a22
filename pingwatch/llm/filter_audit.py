"""How text filters interact: what each removes in every order, per part of the corpus.

The filters: ``A`` rejects texts under 50 words, ``B`` those with under 65
distinct words in 100, ``C`` those with over 5 capital letters (A-Z) in 100
characters, ``D`` those with any of ``#$%&*|``, and ``E`` texts that equal one
with a smaller id anywhere in the corpus.

Spark reduces the corpus to counts of documents per part and failure mask, at
most 32 masks a part. Each part's counts then become a decision diagram: every
level tests one filter, every node knows the documents that reach it, and equal
nodes are shared. Swapping two adjacent levels rewrites only those levels, and
such swaps lead through all 120 orders. In each order, the path on which
all filters pass holds the figures of its steps.

Defined results: a NULL text is empty; a NULL source is the part ``''``; a
document without an id equals no earlier one; of rows that repeat the smallest
id of a text none fails ``E``; a document labelled twice counts as labelled
by the larger value; an empty corpus has no parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pingwatch.llm.words import WORD_BREAK, repeated, slices
from pingwatch.session import ensure_checkpointing

FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 50, 65, 5
_SYMBOL, _CAPITAL = (np.isin(np.arange(256), list(chars)) for chars in (b"#$%&*|", bytes(range(65, 91))))
#: What is counted of the documents at a node: all, those labelled good, those labelled toxic.
COUNTS = ("documents", "good", "toxic")
STEP_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> Column:
    """Bit mask of the filters ``A`` to ``D`` that a text fails; ``A`` is bit 0."""

    def masks(texts: pa.Array) -> pa.Array:
        parts = [np.empty(0, np.int64)]
        for _, _, t in slices(texts):
            starts, ends = t.spans(WORD_BREAK[t.data])
            owners, n = t.owners(starts), len(t.bounds) - 1
            _, later = repeated(t.hashes(starts, ends), owners)
            words, distinct = np.bincount(owners, minlength=n), np.bincount(owners[~later], minlength=n)
            fails = (
                words < LEAST_WORDS,
                100 * distinct < LEAST_DISTINCT_PERCENT * words,
                100 * t.per_document(_CAPITAL[t.data]) > MOST_CAPITALS_PERCENT * t.per_document((t.data & 0xC0) != 0x80),
                t.per_document(_SYMBOL[t.data]) > 0,
            )
            parts.append(sum(f.astype(np.int64) << bit for bit, f in enumerate(fails)))
        return pa.array(np.concatenate(parts), pa.int32())

    return arrow_udf(masks, "int")(text)


class FailureDiagram:
    """Documents counted by the filters they fail, as a decision diagram over ``order``."""

    def __init__(self, order: str, counts: dict[int, tuple[int, ...]]):
        self.order = list(order)
        self._children: list[tuple[int, int] | None] = []
        self._totals: list[tuple[int, ...]] = []
        self._shared: dict = {}
        leaves = [self._leaf(counts.get(mask, (0,) * len(COUNTS))) for mask in range(1 << len(order))]
        # the last filter's bit is the highest, so halves of the leaves meet level by level
        nodes = [leaves[int(f"{i:0{len(order)}b}"[::-1], 2)] for i in range(len(leaves))]
        while len(nodes) > 1:
            nodes = [self._node(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        self.root = nodes[0]

    def _add(self, key, children, total) -> int:
        if key not in self._shared:
            self._shared[key] = len(self._totals)
            self._children.append(children)
            self._totals.append(total)
        return self._shared[key]

    def _leaf(self, counts: tuple[int, ...]) -> int:
        return self._add(("leaf", counts), None, counts)

    def _node(self, passes: int, fails: int) -> int:
        total = tuple(a + b for a, b in zip(self._totals[passes], self._totals[fails]))
        return self._add((passes, fails), (passes, fails), total)

    def swap(self, level: int) -> None:
        """Exchange the filters tested at ``level`` and the next one."""

        def rewritten(node: int, depth: int) -> int:
            passes, fails = self._children[node]
            if depth < level:
                return self._node(rewritten(passes, depth + 1), rewritten(fails, depth + 1))
            (pp, pf), (fp, ff) = self._children[passes], self._children[fails]
            return self._node(self._node(pp, fp), self._node(pf, ff))

        self.root = rewritten(self.root, 0)
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...], int]]:
        """Along the all-pass path: the filter, the counts it keeps and removes, and the documents that fail it alone."""
        node = self.root
        for name in self.order:
            passes, fails = self._children[node]
            alone = fails
            while self._children[alone]:
                alone = self._children[alone][0]
            yield name, self._totals[passes], self._totals[fails], self._totals[alone][0]
            node = passes


def adjacent_swaps(n: int) -> Iterator[int]:
    """Levels to swap, one after the other, to pass through all orders of ``n`` filters once."""
    if n < 2:
        return
    inner, down = adjacent_swaps(n - 1), True
    while True:
        # the last filter moves through all places, then the others take their next order
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        step = next(inner, None)
        if step is None:
            return
        yield step + down
        down = not down


def audit_part(counts: dict[int, tuple[int, ...]], filters: str = FILTERS) -> list[tuple]:
    """Every order's steps: order, step, kept, removed, redundant, unique fails, good and toxic lost, Shapley sum."""
    diagram = FailureDiagram(filters, counts)
    failing = {f: sum(c[0] for mask, c in counts.items() if mask >> bit & 1) for bit, f in enumerate(filters)}
    shapley, rows = dict.fromkeys(filters, 0), []
    for swap in [None, *adjacent_swaps(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(diagram.order)
        for step, (name, kept, removed, alone) in enumerate(diagram.steps(), 1):
            shapley[name] += removed[0]
            rows.append((order, step, kept[0], removed[0], failing[name] - removed[0], alone, removed[1], removed[2]))
    return [(*row, shapley[row[0][row[1] - 1]]) for row in rows]


def _audit(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    counts = {int(r.failures): tuple(int(getattr(r, c)) for c in COUNTS) for r in frame.itertuples()}
    names = [field.split()[0] for field in STEP_SCHEMA.split(", ")]
    return pd.DataFrame([(key[0], *row) for row in audit_part(counts)], columns=names)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failures`` and ``COUNTS`` for ``doc_id``, ``source``, ``text`` and labels ``doc_id``, ``quality``, ``toxic``."""
    ensure_checkpointing(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    described = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text_failures(text).alias("failures"), F.sha2(text, 256).alias("print")
    ).checkpoint()
    # joined on the id as well, so that a text with very many copies stays spread
    first = described.groupBy("print").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    repeats = F.when(F.col("doc_id").isNotNull() & F.col("is_first").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    judged = described.join(first, ["print", "doc_id"], "left").join(known, "doc_id", "left")
    return judged.groupBy("part", F.col("failures").bitwiseOR(repeats).alias("failures")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )


def filter_steps(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter keeps and removes at each step of every order, per part."""
    return failure_counts(docs, labels).groupBy("part").applyInPandas(_audit, STEP_SCHEMA)


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the documents in ``data_dir`` with their labels."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return filter_steps(docs, labels)
