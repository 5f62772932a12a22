"""Find personal data and secrets in texts by weak supervision, with Spark functions only.

E-mail addresses, IP addresses, payment cards and phone numbers follow exact
rules and are always reported. Secrets such as keys and passwords, names of
persons and street addresses have no exact form: labelers that look at a
candidate's shape, at gazetteers, and at the characters around it vote for or
against each candidate or abstain. For each of these kinds, expectation-maximisation
over the counts of vote patterns estimates how reliable each labeler is. The
resulting probabilities train a naive Bayes classifier on features of the
candidates, and that classifier has the last word.

Defined results: NULL texts have no spans; a text of any length is searched
whole, in linear time; repeated rows get equal results; without candidates only
the exact rules report; a name is only looked for after a title or from a listed
given name on, and not inside a street address.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingwatch.llm import gazetteers as G
from pingwatch.session import ensure_checkpointing

#: Possessive quantifiers and look-behinds change no match; they keep long runs linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for its kind of match; cheap to test first.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

SECRET_WORDS = r"(?i)(password|passwd|pwd|secret|token|api.?key|access.?key|private.?key|auth|credential)"
#: Runs of key-like characters that have a digit, follow a word for secrets or assign to one.
CANDIDATE = (
    r"(?<![A-Za-z0-9_/+=-])(?=[A-Za-z0-9_/+=-]{8})"
    rf"(?:(?=[A-Za-z_/+=-]*+[0-9])|(?<={SECRET_WORDS}\W{{1,5}})|(?=[A-Za-z_/+=-]*{SECRET_WORDS}=))[A-Za-z0-9_/+=-]++"
)
#: Length of the text before a candidate that gives context.
CONTEXT_CHARS = 24

KEY_PREFIXES = r"^(AKIA|ASIA|ghp_|gho_|sk-|sk_live_|xox[abp]-|AIza|eyJ)"



def _any(words: Iterable[str]) -> str:
    """A pattern for any of the words."""
    return "(?:" + "|".join(w.replace(".", r"\.") for w in words) + ")"


_WORD = r"\p{Lu}[\p{L}'’-]{1,30}+"
_OF = r"(?:(?:de la|de los|de las|de|del|du|des) |de l'|d')?"
_TITLE = rf"(?<![\p{{L}}]){_any(G.TITLES)}\.? "
#: The capital comes first, as most places in a text fail there.
NAME = (
    rf"(?=\p{{Lu}})(?<![\p{{L}}'’-])(?:(?<={_TITLE}){_WORD}(?: {_WORD}){{0,2}}"
    rf"|(?={_any(G.GIVEN_NAMES)}[ -]){_WORD}(?: \p{{Lu}}\.)?(?: (?:de|del|la|von|van|der)){{0,2}}(?: {_WORD}){{1,2}})"
)
#: Street and house number in the order of each language, then postal code and town if they follow.
ADDRESS = (
    rf"(?=[0-9\p{{Lu}}])(?:(?<![\p{{L}}0-9.,-])[0-9]{{1,5}}[A-Za-z]?,? (?:(?:{_WORD} ){{1,3}}?{_any(G.STREETS_AFTER)}|{_any(G.STREETS_NUMBER_FIRST)} {_OF}{_WORD}(?: {_WORD}){{0,2}})(?![\p{{L}}])"
    rf"|(?<![\p{{L}}])(?:\p{{Lu}}[\p{{L}}-]{{1,30}}?{_any(G.STREETS_JOINED)}|{_any(G.STREETS_NUMBER_LAST)} {_OF}{_WORD}(?: {_WORD}){{0,2}},?) [0-9]{{1,4}}[a-z]?(?![\p{{L}}0-9]))"
    rf"(?:,? [0-9]{{5}} {_WORD}|, {_WORD}(?: {_WORD})?,?(?: [A-Z]{{2}})? [0-9]{{5}}(?![0-9]))?"
)

LABELERS = 5
EM_ROUNDS = 50


def _spans(text: Column, kind: str) -> Column:
    """Array of start, end (code points) and match of the non-overlapping matches."""
    return _matches(text, PATTERNS[kind], text.contains(NEEDS[kind]) & text.rlike("[0-9]") if kind != "email" else text.contains("@"))


def _matches(text: Column, pattern: str, possible: Column) -> Column:
    searched = F.when(possible, text).otherwise("")
    found = F.regexp_extract_all(searched, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(searched, pattern, -1), F.length)
    none = F.array().cast("array<struct<start: int, end: int, match: string>>")

    def place(done: Column, next_: Column) -> Column:
        start = done["at"] + next_["gap"]
        end = start + F.length(next_["match"])
        span = F.struct(start.alias("start"), end.alias("end"), next_["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda done: done["spans"])


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether doubling every second digit from the right gives a sum divisible by 10."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
    ))
    return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    size = F.length(_digits(match))
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return F.when(size.between(13, 19), _luhn(_digits(match))).otherwise(False)
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def exact_spans(docs: DataFrame) -> DataFrame:
    """``id``, the spans of each exact kind, and the candidates of each kind that is judged, with the text before them."""
    text = F.coalesce("text", F.lit(""))
    searched = {
        "secret": _matches(text, CANDIDATE, text.rlike("[0-9]") | text.rlike(SECRET_WORDS)),
        "name": _matches(text, NAME, text.rlike(r"\p{Lu}")),
        "address": _matches(text, ADDRESS, text.rlike("[0-9]")),
    }
    raw = docs.select("id", text.alias("text"), *(_spans(text, kind).alias(kind) for kind in PATTERNS), *(found.alias(kind) for kind, found in searched.items()))

    def with_context(c: Column) -> Column:
        start = F.greatest(F.lit(0), c["start"] - CONTEXT_CHARS)
        return F.struct(c["start"].alias("start"), c["end"].alias("end"), c["match"].alias("match"), F.substring(F.col("text"), start + 1, c["start"] - start).alias("before"))

    def valid(kind: str) -> Column:
        return F.filter(kind, lambda s: _valid(kind, s["match"])).alias(kind)

    return raw.select("id", *map(valid, PATTERNS), *(F.transform(kind, with_context).alias(kind) for kind in searched))


def _vote(yes: Column, no: Column | None = None) -> Column:
    """1 for the kind, -1 against it, 0 undecided."""
    return F.when(yes, 1).when(no if no is not None else F.lit(False), -1).otherwise(0)


def _secret_votes(match: Column, before: Column) -> Column:
    return F.array(
        _vote(match.rlike("^[0-9a-f]{16,}$|^[A-Z0-9]{16,}$") & match.rlike("[A-Za-z]"), match.rlike("^[0-9/-]+$|^[A-Za-z]+[0-9]{1,4}$")),
        _vote(before.rlike(SECRET_WORDS + r"\W{0,5}$") | match.rlike(SECRET_WORDS + "=")),
        _vote(match.rlike(KEY_PREFIXES)),
        _vote(before.rlike("[=:]\\s*[\"']?$") | match.rlike("[A-Za-z]=.{6}"), before.rlike(r"[.,;]\s$") | (~match.rlike("[0-9=]") & before.rlike(r"\w\s$"))),
        _vote(F.length(match) >= 20, F.length(match) < 12),
    )


def _name_votes(match: Column, before: Column) -> Column:
    titled = before.rlike(rf"{_TITLE}$")
    other = ~titled & (match.rlike(rf" {_any(G.NOT_PERSONS)}$") | match.rlike(r"^(\S+) \1"))
    return F.array(
        # a title and a listed given name rarely stand together, so they share a labeler
        _vote((titled | match.rlike(rf"^{_any(G.GIVEN_NAMES)}[ -]")) & ~other, other),
        _vote(match.rlike(rf"(^| ){_any(G.FAMILY_NAMES)}$"), other),
        _vote(before.rlike(r"(?i)\b(name|contact|dear|by|from|signed|regards|with|patient|customer|employee|kontakt|von|nom|par|nombre|por)\W{1,3}$")),
        _vote((titled | match.rlike(" ")) & ~other, other),
        _vote(titled | match.rlike(r" \p{Lu}\. "), before.rlike(r"(?i)\b(saint|st|the|at|near|der|die|das)\.? $")),
    )


def _address_votes(match: Column, before: Column) -> Column:
    full = [w for w in G.STREETS_AFTER if len(w) > 5]
    return F.array(
        _vote(match.rlike(rf" {_any(full)}\b|(?:straße|strasse|str\.) |^{_any(G.STREETS_NUMBER_LAST)} | {_any(G.STREETS_NUMBER_FIRST)} ")),
        _vote(before.rlike(r"(?i)(address|lives? at|living at|ship to|deliver to|adresse|wohnt in der|habite( au)?|domicilio|dirección|vive en)\W{1,3}$"), before.rlike(r"(?i)\b(page|line|room|chapter|figure|the) $")),
        _vote(match.rlike("[0-9]{5}")),
        _vote(match.rlike(r"^[0-9]{1,3}[A-Za-z]?,? | [0-9]{1,3}[a-z]?(,|$)"), match.rlike(r"\b(19|20)[0-9]{2}\b")),
        _vote(before.rlike(r"(?i)(\b(at|in|to|from|near|der|au|en)|[:,])\s$")),
    )


def estimate_reliability(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Probability that each pattern of votes marks the kind looked for, by expectation-maximisation.

    Labelers are taken as independent given the truth; they start out as mostly right.
    """
    chance, rates = 0.3, [{True: {1: 0.6, 0: 0.35, -1: 0.05}, False: {1: 0.05, 0: 0.55, -1: 0.4}} for _ in range(LABELERS)]
    posterior: dict[tuple[int, ...], float] = {}
    for _ in range(EM_ROUNDS):
        for votes in counts:
            yes = chance * math.prod(r[True][v] for r, v in zip(rates, votes))
            no = (1 - chance) * math.prod(r[False][v] for r, v in zip(rates, votes))
            posterior[votes] = yes / (yes + no)
        total = sum(counts.values())
        mass = sum(n * posterior[v] for v, n in counts.items())
        chance = (mass + 1) / (total + 2)
        for k in range(LABELERS):
            for truth, whole in ((True, mass), (False, total - mass)):
                for value in (1, 0, -1):
                    seen = sum(n * (posterior[v] if truth else 1 - posterior[v]) for v, n in counts.items() if v[k] == value)
                    rates[k][truth][value] = (seen + 1) / (whole + 3)
    return posterior


def _secret_features(match: Column, before: Column) -> Column:
    """A bounded number of discrete features, each tagged with its position."""
    share = F.floor(4 * F.length(_digits(match)) / F.length(match)).cast("string")
    values = [
        F.least(F.lit(12), F.floor(F.length(match) / 4)).cast("string"),
        F.concat(share, match.rlike("[A-Z]").cast("string"), match.rlike("[a-z]").cast("string")),
        F.regexp_replace(F.right(before, F.lit(2)), r"[\p{L}]", "a"),
        before.rlike(SECRET_WORDS).cast("string"),
        F.concat(match.rlike("=").cast("string"), match.rlike(SECRET_WORDS).cast("string"), match.rlike(KEY_PREFIXES).cast("string")),
    ]
    return F.array(*(F.concat(F.lit(f"{k}:"), F.when(F.length(v) <= 12, v).otherwise("")) for k, v in enumerate(values)))


def _vote_features(votes: Callable[[Column, Column], Column]) -> Callable[[Column, Column], Column]:
    """Features of candidates whose form says little more than the labelers: each vote, and the number of words."""

    def features(match: Column, before: Column) -> Column:
        values = F.transform(votes(match, before), lambda v, k: F.concat_ws(":", k.cast("string"), v.cast("string")))
        return F.concat(values, F.array(F.concat(F.lit("words:"), F.least(F.lit(6), F.size(F.split(match, " "))).cast("string"))))

    return features


#: Labelers and features of each kind that has no exact form.
JUDGED = {
    "secret": (_secret_votes, _secret_features),
    "name": (_name_votes, _vote_features(_name_votes)),
    "address": (_address_votes, _vote_features(_address_votes)),
}


def find_likely(candidates: DataFrame, kind: str) -> DataFrame:
    """The rows of ``match`` and ``before`` that the classifier trained on them takes for the kind."""
    votes, features = (of(F.col("match"), F.col("before")) for of in JUDGED[kind])
    seen = candidates.withColumns({"votes": votes, "features": features})
    patterns = {tuple(r["votes"]): r["n"] for r in seen.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not patterns:
        return candidates.limit(0)
    posterior = estimate_reliability(patterns)
    likely = F.create_map(*(F.lit(x) for votes, p in posterior.items() for x in (",".join(map(str, votes)), p)))
    graded = seen.withColumn("p", likely[F.array_join(F.col("votes").cast("array<string>"), ",")])
    table = graded.select(F.explode("features").alias("feature"), "p").groupBy("feature").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    yes, no = (sum(posterior[v] * n for v, n in patterns.items()), sum((1 - posterior[v]) * n for v, n in patterns.items()))
    weights = F.create_map(*(F.lit(x) for r in table for x in (r["feature"], math.log((r["yes"] + 0.5) / (yes + 5)) - math.log((r["no"] + 0.5) / (no + 5)))))
    score = F.aggregate("features", F.lit(math.log((yes + 1) / (no + 1))), lambda total, f: total + weights[f])
    return seen.where(score > 0).select(*candidates.columns)


def _apart(spans: Column, start: Column, end: Column) -> Column:
    return ~F.exists(spans, lambda s: (s["start"] < end) & (s["end"] > start))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``id`` with arrays of start and end per kind, the exact ones and those of ``JUDGED``, for ``id`` and ``text``.

    Judged spans that overlap an exact one are left out, and names within street addresses.
    """
    ensure_checkpointing(docs.sparkSession)

    def ends(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))

    found = exact_spans(docs).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    result = found.select("row", "id", *(ends(kind).alias(kind) for kind in PATTERNS))
    for kind in JUDGED:
        taken = F.concat(*map(ends, [*PATTERNS, *(["address"] if kind == "name" else [])]))
        candidates = found.select("row", taken.alias("taken"), F.explode(kind).alias("c")).where(_apart(F.col("taken"), F.col("c.start"), F.col("c.end")))
        likely = find_likely(candidates.select("row", "c.*"), kind).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(kind))
        none = F.array().cast("array<struct<start: int, end: int>>")
        result = result.join(likely, "row", "left").withColumn(kind, F.coalesce(kind, none))
    return result.drop("row")


def _listed(*kinds: str) -> Column:
    def name(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    return F.array_join(F.concat(*map(name, kinds)), ",")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data and secrets in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return find_personal_data(docs).select(
        F.col("id").alias("doc_id"),
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_listed(*PATTERNS), 256).alias("base_sha256"),
        _listed(*PATTERNS, *JUDGED).alias("spans"),
    )
