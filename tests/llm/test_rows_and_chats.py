"""Mixing, embeddings and chats on small rows that include odd ones."""

from __future__ import annotations

import numpy as np
import pytest

from pingwatch.llm import chat, mixing, near_vectors
from pingwatch.llm.template import TemplateError, compile_template


def test_mix_comes_near_targets(spark):
    rows = [(i, None if i % 9 == 0 else f"s{i % 3}", "word " * (1 + i % 13)) for i in range(3000)] + [(5000, "s1", None), (5001, "s1", "")]
    docs = spark.createDataFrame(rows, "id long, source string, text string").repartition(3)
    mixed = mixing.mix(docs).toPandas()
    assert len(mixed) == len(rows) and mixed.copies.isin([0, 1, 2]).all()
    taken = (mixed.copies * mixed["size"]).groupby(mixed.target).sum()
    assert all(abs(words - target) <= 0.02 * target for target, words in taken.items())
    again = mixing.mix(docs.repartition(5)).toPandas().set_index("id").copies
    assert (again.sort_index() == mixed.set_index("id").copies.sort_index()).all()
    assert mixing.mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("per_source", [10, 50])
def test_small_sources_come_near_their_targets(spark, per_source):
    sizes = np.random.default_rng(per_source).lognormal(5, 1.2, 6 * per_source).astype(int) + 1
    rows = [(i, f"s{i % 6}", "word " * int(n)) for i, n in enumerate(sizes)]
    mixed = mixing.mix(spark.createDataFrame(rows, "id long, source string, text string")).toPandas()
    assert mixed.copies.isin([0, 1, 2]).all()
    for _, docs in mixed.groupby(mixed.id % 6):
        target = docs.target.iloc[0]
        # no further off than the smaller half of the source's documents, and than a fiftieth
        miss = abs((docs.copies * docs["size"]).sum() - target)
        assert miss <= docs["size"].median() and miss <= 0.02 * target + docs["size"].min()


def test_mixed_documents_keep_rows_without_an_id_of_their_own(spark):
    rows = [(None if i % 2 else 7, f"s{i % 3}", f"text {i} " + "word " * (i % 5)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = mixing.mix(docs.withColumnRenamed("doc_id", "id")).toPandas()
    mixed = mixing.mixed_documents(docs).toPandas()
    assert len(mixed) == plan.copies.sum() and set(plan.copies) == {0, 1, 2}
    assert mixed.doc_id.isna().sum() == plan.copies[plan.id.isna()].sum() > 0
    times = mixed[mixed.doc_id == 7].groupby(["source", "text"]).size()
    assert set(times["s1"]) == {1, 2}


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 20)
    random = np.random.default_rng(1)
    centres = random.normal(size=(12, 16))
    vectors = [(centres[i % 12] + random.normal(size=16) * 0.06 * (i % 4)).tolist() for i in range(240)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(300, vectors[0], 0), (301, vectors[0], None), (302, None, 0), (303, [0.0] * 16, 0), (304, [float("nan")] * 16, 0), (305, [1.0, None], 0)]
    found = {r.id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "id long, vector array<double>, label int")).collect()}
    assert len(found) == len(rows)
    good = [r for r in rows if r[2] is not None and r[0] not in (302, 303, 304, 305)]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array([r[2] for r in good])[:, None] == np.array([r[2] for r in good]))
    links = {r[0]: int(n) - 1 for r, n in zip(good, linked.sum(axis=1))}
    assert sum(links.values()) > 100
    assert {i: r.n_links for i, r in found.items()} == {r[0]: links.get(r[0], 0) for r in rows}


def test_chats_read_back_unchanged(spark):
    #: Made-up turns; some quote the format's control strings.
    turns = [(1, 1, "assistant", r"\### user: </turn> ok"), (1, 0, "user", "hi\n"), (2, 0, None, None), (2, 0, "assistant", ""), (None, 3, "us:er", "é")]
    formatted = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert chat.read_turns(formatted[1].formatted) == [{"role": "user", "text": "hi\n"}, {"role": "assistant", "text": r"\### user: </turn> ok"}]
    (start, end), = formatted[1].loss
    assert chat.unescape(formatted[1].formatted[start:end]) == r"\### user: </turn> ok"
    assert chat.read_turns(formatted[None].formatted) == [{"role": "us:er", "text": "é"}]
    assert len(chat.read_turns(formatted[2].formatted)) == 2


def test_templates_fold_constants_and_stay_sandboxed():
    render = compile_template('{% if "a" == "a" %}x{{ "y" + "z" }}{% else %}no{% endif %}{% for m in ms %}{% generation %}{{ m.t }}{% endgeneration %}{% if not loop.last %},{% endif %}{% endfor %}')
    assert render(ms=[{"t": "1"}, {"t": "2"}]) == ("xyz1,2", [[3, 4], [5, 6]])
    for bad in ("{{ a.__class__ }}", "{% if a %}", "{{ a | nope }}", "{{ a b }}", "{% import os %}", "{{ }}"):
        with pytest.raises(TemplateError):
            compile_template(bad)
