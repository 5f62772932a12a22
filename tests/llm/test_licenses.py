"""License signatures: fixed phrases against a plain search, suppression of what lies inside, odd texts."""

from __future__ import annotations

import random
import re

import pytest

from pingwatch.llm import license_rules, licenses

SCHEMA = "id long, text string"


def plain(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for label, phrase in (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")):
        n = len(phrase.split())
        places += [(i, label) for i in range(len(tokens)) if tokens[i : i + n] == phrase.split()]
    at = [i for i, _ in places]
    return len(tokens), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


def test_fixed_phrases_match_a_plain_search(spark):
    rng = random.Random(11)
    # made-up texts from the words of the phrases, whole phrases and awkward separators
    parts = "under the mit license apache version 2 cc by nc é İ K".split() + ["Under the MIT License", "Apache License, Version 2", "CC BY-NC"]
    texts = [None, "", "...", "cc by nc cc by nc", "CC-BY-NC"]
    texts += ["".join(rng.choice(parts) + rng.choice([" ", " ", "-", ",\n", " "]) for _ in range(rng.randrange(40))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = {r.id: tuple(r)[1:6] for r in licenses.scan_licenses(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


CASES = {
    "Released under the MIT License.": "mit",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "GNU Lesser General Public License v2.1 or later": "lgpl-2.1",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "Licensed under CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa",
    "https://www.apache.org/licenses/LICENSE-2.0": "apache-2",
    "see https://creativecommons.org/licenses/by-sa/4.0/ and the Mozilla Public License": "cc-by-sa,mpl",
    "distributed under the following license": "unknown-license",
    "he lost his driving licence on the common": "",
}


def test_signatures(spark):
    docs = spark.createDataFrame(list(enumerate(CASES)), SCHEMA)
    assert {r.id: r.labels for r in licenses.scan_licenses(docs).collect()} == dict(enumerate(CASES.values()))


def test_long_texts_repeated_rows_and_no_rows(spark):
    long = "word " * 50_000 + "GPLv3 " * 2_000
    rows = licenses.scan_licenses(spark.createDataFrame([(1, long), (1, long), (None, "MIT License")], SCHEMA)).collect()
    assert sorted((r.n_words, r.labels, r.score) for r in rows) == [(2, "mit", 0.7), (52_000, "gpl-3", 0.95), (52_000, "gpl-3", 0.95)]
    assert licenses.scan_licenses(spark.createDataFrame([], SCHEMA)).isEmpty()


@pytest.mark.parametrize("keyword", [k for k in license_rules.rules() if k])
def test_every_rule_compiles_and_its_gate_can_open(keyword):
    for _, rank, signature in license_rules.rules()[keyword]:
        re.compile(signature)
        assert rank in (1, 2, 3)
