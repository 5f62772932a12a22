"""The manifest against a plain Python Merkle tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pingwatch.llm import manifest as m

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(nodes):
    """The root of a list of digests, and the siblings of each from the bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            if (i ^ 1) < len(nodes):
                path.append(nodes[i ^ 1])
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], paths


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: r[0])
        trees[lang] = own, *grow([leaf(r) for r in own])
    root, lang_paths = grow([trees[lang][1] for lang in langs])
    return {
        r[0]: (leaf(r), subroot, root, sha(*path, *higher))
        for lang, higher in zip(langs, lang_paths)
        for own, subroot, paths in [trees[lang]]
        for r, path in zip(own, paths)
    }


def found(docs):
    proofs = m.manifest(docs)
    rows = proofs.select(
        "doc_id", "leaf", "subroot", "root", m.proof_digest(F.col("siblings")).alias("proof"),
        (m.folded(F.col("leaf"), F.col("siblings")) == F.col("root")).alias("sound"),
        (m.folded(F.sha2("leaf", 256), F.col("siblings")) == F.col("root")).alias("forged"),
    ).collect()
    assert all(r.sound and not r.forged for r in rows)
    return {r.doc_id: tuple(r)[1:5] for r in rows}


@pytest.mark.parametrize("sizes", [[1], [2], [3, 1], [5, 0, 1, 7, 16], [700, 3, 257, 256]])
def test_matches_a_plain_tree(spark, sizes):
    langs = ["en", None, "de", "", "é"]
    rows, number = [], 0
    for lang, size in zip(langs, sizes):
        for _ in range(size):
            number += 1
            text = None if number % 5 == 0 else "café " * (number % 4)
            rows.append((number * 7919 % 100_003, None if number % 3 else "web", lang, None if number % 4 == 0 else number, text))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert found(docs) == expected(rows)


def test_odd_rows(spark):
    assert m.manifest(spark.createDataFrame([], SCHEMA)).isEmpty()
    rows = [(None, None, None, None, None), (1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (1, "b", "en", 2, "y")]
    proofs = m.with_proofs(
        spark.createDataFrame(rows, SCHEMA).withColumn("leaf", m.row_digest(F.col("text"), F.col("source"))).withColumn("root", F.lit("taken"))
    )
    assert proofs.count() == 4
    assert proofs.select("root").distinct().count() == 1
    assert proofs.where(m.folded(F.col("row.leaf"), F.col("siblings")) != F.col("root")).isEmpty()
