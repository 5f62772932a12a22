r"""Licenses that documents name or grant, by ordered signatures; Spark functions only.

A text is cut into words and compared with the signatures of
:mod:`pingwatch.llm.license_rules`. Each signature is only tried on texts
that hold its keyword, which most do not. What the others match becomes intervals of words.
An interval inside another one is dropped if the outer one's rank is as good or
better, so ``the mit license`` counts once and not again as some license; of equal
intervals the first rule's stays. A few fixed phrases always count.

Defined results: a NULL text is empty; documents without a license have empty
labels and score 0; rows that repeat an id are scanned separately; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingwatch.llm.license_rules import rules
from pingwatch.session import ensure_checkpointing

#: Phrases that always count, whatever surrounds them.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))
#: How sure a match of each rank is; rank 0 are the fixed phrases.
CERTAINTY = (1.0, 0.95, 0.7, 0.3)

_MATCH, _REST = "\x01", "\x02"


def words(text: Column) -> Column:
    """A text in lower case, its words separated and surrounded by one space; one space if it has none."""
    spaced = F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.coalesce(spaced, F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _rule_table() -> Column:
    """Keyword and rules (``label``, ``rank``, ``signature``) as a constant array."""
    grouped = {phrase: [(label, 0, phrase)] for label, phrase in PHRASES} | rules()
    return F.array(
        *(
            F.struct(
                F.lit(keyword).alias("keyword"),
                F.array(*(F.struct(F.lit(a).alias("label"), F.lit(b).alias("rank"), F.lit(c).alias("signature")) for a, b, c in own)).alias("rules"),
            )
            for keyword, own in grouped.items()
        )
    )


def _matches(text: Column) -> Column:
    """For every rule that matches, the ``pieces`` between the starts of its matches.

    A piece has its number of ``words`` and, from the second on, the ``length`` of the match it begins with.
    """

    def pieces(rule: Column) -> Column:
        signature = F.concat(F.lit("(?<= )(?:"), rule["signature"], F.lit(")(?= )"))
        marked = F.regexp_replace(text, signature, F.lit(f"{_MATCH}$0{_REST}"))
        return F.transform(
            F.split(marked, _MATCH),
            lambda p: F.struct(_spaces(p).alias("words"), (_spaces(F.substring_index(p, _REST, 1)) + 1).alias("length")),
        )

    open_rules = F.flatten(F.transform(F.filter(_rule_table(), lambda g: F.contains(text, g["keyword"])), lambda g: g["rules"]))
    found = F.transform(open_rules, lambda r: F.struct(r["label"].alias("label"), r["rank"].alias("rank"), pieces(r).alias("pieces")))
    return F.filter(found, lambda m: F.size(m["pieces"]) > 1)


def license_matches(scanned: DataFrame) -> DataFrame:
    """``row``, ``label``, ``rank``, ``start`` and ``end`` (words from 0, exclusive) of the matches that count."""
    by_rule = scanned.select("row", F.posexplode("found").alias("rule", "m")).select("row", "rule", "m.label", "m.rank", F.posexplode("m.pieces").alias("piece", "p"))
    before = Window.partitionBy("row", "rule").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = by_rule.withColumn("start", F.sum("p.words").over(before) - 1).where("piece > 0")
    spans = placed.select("row", "rule", "label", "rank", "start", (F.col("start") + F.col("p.length")).alias("end"))

    # whatever holds an interval comes before it in this order
    outer = Window.partitionBy("row").orderBy("start", F.desc("end"), "rank", "rule").rowsBetween(Window.unboundedPreceding, -1)
    reach = [F.max(F.when(F.col("rank") <= rank, F.col("end"))).over(outer) for rank in range(len(CERTAINTY))]
    judged = spans.withColumn("reach", F.get(F.array(*reach), F.col("rank")))
    return judged.where((F.col("rank") == 0) | F.col("reach").isNull() | (F.col("reach") < F.col("end"))).select("row", "label", "rank", "start", "end")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``id``, word count, the fixed phrases found, all labels and a score for the documents ``id``, ``text``."""
    ensure_checkpointing(docs.sparkSession)
    text = docs.select("id", words(F.col("text")).alias("words"))
    scanned = text.select(
        F.monotonically_increasing_id().alias("row"), "id", (_spaces(F.col("words")) - 1).cast("long").alias("n_words"), _matches(F.col("words")).alias("found")
    ).checkpoint()
    some = F.size("found") > 0
    fixed = F.col("rank") == 0

    def listed(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    figures = [
        F.count_if(fixed).alias("n_base"),
        F.min(F.when(fixed, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(fixed, F.col("start"))).cast("long").alias("last_word"),
        listed(F.when(fixed, F.col("label"))).alias("base_labels"),
        listed(F.col("label")).alias("labels"),
        F.max(F.get(F.array(*map(F.lit, CERTAINTY)), F.col("rank"))).alias("score"),
    ]
    found = license_matches(scanned.where(some)).groupBy("row").agg(*figures)
    with_license = scanned.where(some).select("row", "id", "n_words").join(found, "row").drop("row")
    nothing = {"n_base": F.lit(0).cast("long"), "first_word": F.lit(None).cast("long"), "last_word": F.lit(None).cast("long")}
    nothing |= {"base_labels": F.lit(""), "labels": F.lit(""), "score": F.lit(0.0)}
    return scanned.where(~some).select("id", "n_words").withColumns(nothing).unionByName(with_license)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return scan_licenses(docs).withColumnRenamed("id", "doc_id")
