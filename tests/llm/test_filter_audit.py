"""The filter audit against applying the filters one after the other, and hashes of long texts."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

import numpy as np

from pingwatch.llm import filter_audit as audit
from pingwatch.llm import words

DOCS, LABELS = "doc_id long, source string, text string", "doc_id long, quality int, toxic int"


def fails(text, earlier):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(tokens) < 50,
        "B": 100 * len(set(tokens)) < 65 * len(tokens),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": earlier,
    }


def expected(docs, labels):
    first = {}
    for i, _, text in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    parts = defaultdict(list)
    for i, source, text in docs:
        parts[source or ""].append((fails(text or "", i is not None and i > first[text or ""]), *labels.get(i, (None, None))))
    out = {}
    for part, rows in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if r[0][f]], [r for r in left if not r[0][f]]
                shapley[f] += len(gone)
                out[part, order, step] = (
                    len(left), len(gone), sum(r[0][f] for r in rows) - len(gone),
                    sum(r[0][f] and sum(r[0].values()) == 1 for r in rows), sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone),
                )
        out |= {k: (*v, shapley[k[1][k[2] - 1]]) for k, v in out.items() if k[0] == part}
    return out


def test_matches_filters_applied_in_turn(spark):
    rng = random.Random(3)
    texts = [None, "", "é" * 60, "word " * 80]
    for _ in range(40):
        vocabulary = rng.choice([8, 90, 400])
        text = " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.choice([5, 49, 50, 51, 120])))
        texts.append(text + rng.choice(["", " #", "\nABCDEFGHIJKLMNOPQRSTUVW"]))
    docs = [(i, rng.choice(["a", "b", "", None]), rng.choice(texts)) for i in range(150)] + [(None, "a", texts[5]), (7, "b", None)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)}
    got = audit.filter_steps(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == expected(docs, labels)


def test_no_documents(spark):
    assert audit.filter_steps(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).isEmpty()


def test_swaps_visit_every_order_once():
    order, seen = list("ABCDE"), {"ABCDE"}
    for level in audit.adjacent_swaps(5):
        order[level], order[level + 1] = order[level + 1], order[level]
        seen.add("".join(order))
    assert len(seen) == 120 and len(list(audit.adjacent_swaps(5))) == 119


def test_words_that_cross_pieces_hash_alike():
    long_word = b"abcdefg" * (3 * words.PIECE_BYTES // 7)
    data = np.frombuffer(b" ".join([b"x" * 1000, long_word, b"yy", long_word, b"yy", b"x" * 1000]), np.uint8)
    text = words.Texts(data, np.array([0, len(data)]))
    h = text.hashes(*text.spans(words.WORD_BREAK[data]))
    assert [h[0], h[1], h[2]] == [h[5], h[3], h[4]] and len(set(h)) == 3
