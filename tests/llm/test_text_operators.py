"""Text operators against plain Python versions, on small rows that include odd ones."""

from __future__ import annotations

import collections
import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingwatch.llm import language, language_model, line_duplicates, near_duplicates, personal_data, quality, tokenizer
from pingwatch.llm.graphs import components
from pingwatch.session import ensure_checkpointing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
PROSE = "the quick brown fox jumps over the lazy dog while seven wizards quietly brew some strong black tea in town"

#: Made-up rows: NULL, empty, blank, repeated and long texts, non-Latin letters.
TEXTS = [
    None, "", " \n\t ", "one", "One two", "a b c", PROSE, PROSE, PROSE.upper(), PROSE + " again", "x " * 30 + "end",
    "é ü ß\nline\nline\n\nline", "z" * 5000, "\n".join([PROSE] * 3), "# $ % <b>", " ".join(f"w{i}" for i in range(3000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 2}", 0, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, counts string")


def keyed(docs):
    return docs.select(F.col("doc_id").alias("id"), "text")


def test_text_counts_match_plain_python(docs):
    counts = {r.doc_id: r.c for r in docs.select("doc_id", quality.text_counts(F.col("text")).alias("c")).collect()}
    for i, text in enumerate(TEXTS):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        assert counts[i].n_words == len(words)
        assert counts[i].word_chars == sum(map(len, words))
        assert counts[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert counts[i].n_dup_lines == len(lines) - len(set(lines))
        assert counts[i].n_repeat_words == len(covered)


def test_outliers_are_rejected_and_prose_is_kept(spark):
    words = PROSE.split()
    rows = [(i, " ".join(words[(i * k + k) % len(words)] + str(i % 3) * (k % 2) for k in range(1, 120)) + ".", "en", f"s{i % 2}", 0) for i in range(300)]
    rows += [(1000 + i, " ".join(f"{w}{i}$$$%%%" for w in words * 3), "en", "s0", 0) for i in range(8)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    judged = {r.id: r.outlier for r in quality.judge(quality.described(frame, *frame.columns)).select("row.doc_id", "outlier").withColumnRenamed("doc_id", "id").collect()}
    assert all(judged[1000 + i] for i in range(8))
    assert sum(judged[i] for i in range(300)) == 0


def test_quality_filter_keeps_columns_and_handles_empty_tables(docs):
    assert quality.keep_usual_documents(docs).columns == docs.columns
    assert quality.keep_usual_documents(docs.limit(0)).count() == 0


def test_language_model_matches_exact_unigram_scores(docs, monkeypatch):
    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in enumerate(TEXTS)}
    counts = collections.Counter(w for i, x in tokens.items() if i % 2 for w in x)
    total, distinct = sum(counts.values()), len(counts)
    results = []
    for broadcast_words, part_bytes in ((10**6, 1 << 27), (4, 1 << 16)):
        monkeypatch.setattr(language_model, "BROADCAST_WORDS", broadcast_words)
        monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
        scored = language_model.score_documents(keyed(docs), docs.where("doc_id % 2 = 1").select("text")).collect()
        assert len(scored) == len(TEXTS)
        for r in scored:
            exact = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens[r.id])
            assert r.base_score == pytest.approx(exact)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.id]), sum(counts[w] > 0 for w in tokens[r.id]), total)
            assert r.score < 0
        results.append({r.id: r.score for r in scored})
    assert results[0] == pytest.approx(results[1], rel=0.02)


def shingles(text, size=5):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_filter_probes_return_the_counted_level():
    layout = language_model._Layout(5_000)
    grams = language_model.mix(np.arange(1, 2_001, dtype=np.uint64))
    levels = np.arange(2_000) % 40
    bits = np.zeros((layout.regions, language_model.REGION_BITS), bool)
    regions = layout.region(grams)
    for level in range(40):
        held = levels > level
        first, step = language_model._bit_places(language_model._in_region(grams[held]).astype(np.uint64), language_model._LEVEL_KEYS[level])
        for probe in range(language_model.PROBES):
            bits[regions[held], (first + probe * step) & (language_model.REGION_BITS - 1)] = True
    counts = language_model._probe(np.packbits(bits.ravel(), bitorder="little"), regions, grams)
    least = np.concatenate(([0], language_model.LEVELS))[levels]
    assert (counts >= least).all()
    assert (counts < language_model.LEVELS[levels]).mean() > 0.97


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    base = [f"{PROSE} number {k} " + " ".join(f"t{k}x{j}" for j in range(60)) for k in range(6)]
    texts = TEXTS + [" ".join(w for j, w in enumerate(base[i % 6].split()) if j % 83 != i) for i in range(60)]
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: r for r in near_duplicates.near_duplicates(rows).collect()}
    sets, home = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(home[i], home[j]), min(home[i], home[j])
                home = [new if h == old else h for h in home]
    assert {i: r.component_id for i, r in found.items()} == dict(enumerate(home))
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in enumerate(sets)}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_one_document_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join([*words, "more"]), " ".join(reversed(words))
    rows = [(4, text, "a"), (3, near, "b"), (3, near, "b"), (3, other, "c"), (None, text, "d"), (None, "five words without a copy", "e")]
    rows += [(7, "", "f"), (7, "", "f"), (8, None, "g"), (None, "loaded twice without an id", "h"), (None, "loaded twice without an id", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.component_id for r in kept.collect()) == ["b", "c", "e", "f", "f", "g", "h"]
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most", [2, 4])
def test_banded_distance_matches_the_full_table(spark, most):
    words = ["", "a", "b", "ab", "ba", "abc", "acb", "abcd", "xabcd", "abcdx", "abxcd", "aabbccdd", "aabccdd", "é", "éa"]
    pairs = spark.createDataFrame([(list(a), list(b), n) for a in words for b in words for n in range(most + 1)], "a array<string>, b array<string>, n int")
    for r in pairs.select("*", line_duplicates.within_edits(F.col("a"), F.col("b"), F.col("n"), most).alias("near")).collect():
        assert r.near == (distance(r.a, r.b) <= r.n), (r.a, r.b, r.n)


def groups(nodes, linked):
    """Connected groups of nodes, by brute force."""
    home = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and home[a] != home[b] and linked(a, b):
                old, new = home[b], home[a]
                home = {n: new if h == old else h for n, h in home.items()}
    return home


def test_similar_lines_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(4)
    bases = ["".join(rng.choice(list("abcdeé "), n)).strip() + "z" for n in (14, 16, 25, 31, 40, 44)] + [" ".join(f"w{i}" for i in range(45))]
    lines = set(bases)
    for _ in range(160):
        line = list(str(rng.choice(sorted(lines))))
        for _ in range(rng.integers(1, 4)):
            at = rng.integers(len(line))
            line[at : at + rng.integers(2)] = rng.choice(["", "x", "y"])
        lines.add("".join(line).strip() or "x")
    lines = sorted(lines)

    def characters(a, b):
        return distance(a, b) <= min(2, min(len(a), len(b)) // 15)

    def anyhow(a, b):
        left, right = a.split(" "), b.split(" ")
        return characters(a, b) or distance(left, right) <= min(8, min(len(left), len(right)) // 10)

    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "id long, text string")
    dropped = {r.id for r in line_duplicates.repeated_lines(docs).collect()}
    least, most = groups(lines, characters), groups(lines, anyhow)
    # the first of each group stays, whether groups join on the guaranteed links only or on all
    must_go = {i for i, line in enumerate(lines) if any(least[line] == least[other] for other in lines[:i])}
    may_go = {i for i, line in enumerate(lines) if any(most[line] == most[other] for other in lines[:i])}
    assert must_go <= dropped <= may_go and len(must_go) > 50


def test_many_variants_of_a_long_line_become_one(spark):
    words = [f"word{i}" for i in range(80)]
    rows = [(i, " ".join(words[: i % 80] + [f"other{i}"] + words[i % 80 + 1 :])) for i in range(120)]
    found = line_duplicates.repeated_lines(spark.createDataFrame(rows, "id long, text string"))
    assert found.count() == 119


def test_documents_that_share_an_id_lose_only_their_own_lines(spark):
    rows = [(1, "first line of a text", "x"), (1, "only here\nfirst line of a text", "y"), (None, "only there\nfirst line of a text", "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, dropped string").withColumns({"n_chars": F.lit(0), "id": F.lit(1), "doc": F.lit(2)})
    kept = line_duplicates.without_repeated_lines(frame)
    assert kept.columns == frame.columns
    # NULL comes first, so the document without an id keeps the shared line
    assert {r.dropped: r.text for r in kept.collect()} == {"y": "only here", "z": "only there\nfirst line of a text"}


def test_repeated_lines_keep_the_first(spark):
    line = "the same long license line stands in many documents"
    rows = [(3, f"{line}\nown words of document three, long enough"), (1, f"short\n{line}!\nshort"), (2, line), (4, None), (5, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.lit(0).cast("long"))
    kept = {r.doc_id: r.text for r in line_duplicates.without_repeated_lines(frame).collect()}
    assert kept == {1: f"short\n{line}!", 3: "own words of document three, long enough", 4: None, 5: ""}
    assert line_duplicates.without_repeated_lines(frame.limit(0)).count() == 0


def test_lines_two_edits_apart_are_repeats(spark):
    line = "the same long license line stands in many documents"
    rows = [(1, line), (2, line.replace("license", "licence") + "."), (3, "x" + line[1:-1] + "z!")]
    found = {r.id: r.dropped for r in line_duplicates.repeated_lines(spark.createDataFrame(rows, "id long, text string")).collect()}
    assert found == {2: [0]}


def test_short_lines_repeat_exactly_and_blank_lines_stay(spark):
    rows = [(1, "Rights kept.\n\nOne.\n \nOne."), (2, "Rights kept.\n\nRights kept!\n ")]
    found = {r.id: r.dropped for r in line_duplicates.repeated_lines(spark.createDataFrame(rows, "id long, text string")).collect()}
    assert found == {1: [4], 2: [0]}


def test_personal_data_spans(spark):
    #: Made-up addresses, numbers and keys.
    text = "é mail ann.b@mail.example.com, call +1 (582) 555-1234 or 10.0.0.300 10.0.0.30; card 4111 1111 1111 1111."
    rows = [(1, text), (2, None), (3, ""), (4, "1" * 3000)] + [(10 + i, f'token = "{hashlib.sha1(bytes([i])).hexdigest()}" and version 2.0 of A{i}') for i in range(30)]
    found = {r.id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "id long, text string")).collect()}
    cut = lambda kind: [text[s.start : s.end] for s in found[1][kind]]
    assert cut("email") == ["ann.b@mail.example.com"] and cut("ip") == ["10.0.0.30"]
    assert cut("phone") == ["+1 (582) 555-1234"] and cut("card") == ["4111 1111 1111 1111"]
    assert not any(found[i][kind] for i in (2, 3, 4) for kind in ("email", "ip", "card", "phone", "secret"))
    assert all(len(found[10 + i].secret) == 1 for i in range(30))


def test_secrets_without_or_with_late_digits(spark):
    #: Made-up passwords and keys.
    secrets = ["correcthorsebattery", "aBcDeFgHiJ" * 5 + "7Kx"]
    rows = [(i, f'the token ring of 12345678 users, password = "{secrets[i % 2]}" and a secret gathering') for i in range(20)] + [(20, "password=correcthorsebattery")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "id long, text string")).collect()
    texts = dict(rows)
    assert {r.id: [texts[r.id][s.start : s.end] for s in r.secret] for r in found} == {i: [secrets[i % 2]] for i in range(20)} | {20: [texts[20]]}


def test_tree_encoding_equals_whole_encoding():
    codec = tokenizer.TreeCodec(tokenizer.read_ranks(tokenizer.default_ranks()), leaf_chars=7)
    for text in [*TEXTS, "it's  a\n\n b　c \x1c d's", "   lead and trail   "]:
        ids = codec.encode(text or "")
        assert ids == codec.encoding.encode_ordinary(text or "")
        assert codec.decode(ids).decode() == (text or "")


def test_token_ids_column(docs):
    rows = tokenizer.with_token_ids(docs, tokenizer.default_ranks()).collect()
    assert len(rows) == len(TEXTS) and rows[0].token_ids == []


def test_languages_of_held_out_documents(spark, small_dir):
    found = language.document_languages(spark, small_dir).where("held_out").withColumnRenamed("doc_id", "id")
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "lang")
    right, n = found.join(truth, "id").agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert right >= 0.95 * n


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_DOCUMENTS", 40)
    #: Made-up texts: 600 English ones and three in Greek.
    rows = [(i, PROSE, "en") for i in range(600)] + [(1000 + i, "η γρήγορη καφέ αλεπού πηδάει πάνω από το τεμπέλικο σκυλί " * 2, "el") for i in range(3)]
    labelled = spark.createDataFrame(rows, "id long, text string, lang string")
    asked = spark.createDataFrame([(1, "η αλεπού πηδάει πάνω από το σκυλί"), (2, "the lazy dog jumps over the fox")], "id long, text string")
    assert {r.id: r.lang_pred for r in language.identify(asked, labelled).collect()} == {1: "el", 2: "en"}


def test_languages_without_letters_or_labels(docs):
    found = {r.id: r for r in language.identify(keyed(docs), docs.select(F.col("doc_id").alias("id"), "text", "lang")).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 14)] == ["und", "und", "und", "en"] and found[0].score == 0
    assert {r.lang_pred for r in language.identify(keyed(docs), docs.limit(0).select(F.col("doc_id").alias("id"), "text", "lang")).collect()} == {"und"}


def test_components_of_a_path_and_a_star(spark):
    ensure_checkpointing(spark)
    links = [(i, i + 1) for i in range(20)] + [(99, k) for k in range(50, 70)] + [(5, 5)]
    found = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 50 for i in [*range(50, 70), 99]}
