"""Drop lines that repeat, exactly or nearly, anywhere in the corpus; Spark functions only.

Lines may differ by more the longer they are: by one character edit from
``EDIT_CHARS`` characters on, by two from twice as many, and by one word in
``EDIT_WORDS``, up to ``MOST_WORD_EDITS`` words. Shorter lines must be equal.

Two lines within ``MAX_EDITS`` characters, cut into one more segment than that, share
at least one segment unchanged. Every line is posted under its own segments and
under the substrings that could match a segment of a line as long or slightly
shorter; lines that meet under a key are candidates. A bit-parallel automaton
over the band of diagonals that the edits allow then decides, on characters or on
words. Members of a list first meet four lines of it, which joins up the many
variants of one long line with few comparisons. Only members that stay apart from
the rest of their list are then compared with all of it, by characters.

Of every group of linked lines the earliest, by document id and position, stays.

Defined results: all lines within the character edits are linked, and lines a
few words apart where they meet as above; blank lines separate paragraphs and
always stay; NULL texts have no lines; rows equal in id and text are one document;
rows that only share an id, or have none, are documents of their own; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingwatch.llm.graphs import checked, components
from pingwatch.session import ensure_checkpointing

MAX_EDITS = 2
EDIT_CHARS = 15
EDIT_WORDS = 10
MOST_WORD_EDITS = 8
#: Groups of letters whose counts rule out most candidates: an edit changes two of them by one at most.
LETTERS = ("a", "e", "i", "o", "u", "r", "s", "t", "n", "l", " ", "d", "h", "cm", "gp", "bfvwy", ".,")

_SEGMENTS = MAX_EDITS + 1


def _keys(line: Column, chars: Column) -> list[Column]:
    """Hashes of the line's segments and of the substrings that may equal a segment of another line."""
    keys = []
    for shorter in range(MAX_EDITS + 1):
        length = chars - shorter
        short, longer = F.floor(length / _SEGMENTS).cast("int"), (length % _SEGMENTS).cast("int")
        for i in range(_SEGMENTS):
            extra = F.greatest(F.lit(0), longer - (_SEGMENTS - i))
            size = short + F.when(longer >= _SEGMENTS - i, 1).otherwise(0)
            low, high = max(-i, shorter - (MAX_EDITS - i)), min(i, shorter + MAX_EDITS - i)
            for shift in range(low, high + 1):
                keys.append(F.xxhash64(length, F.lit(i), F.substring(line, short * i + extra + shift + 1, size)))
    return keys


def lines_of(docs: DataFrame) -> DataFrame:
    """``id``, ``at``, ``line``, its ``chars`` and hash ``h`` for all lines that are not blank."""
    lines = docs.select("id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    filled = lines.where(F.btrim("line", F.lit(" \t\r\f\x0b")) != "")
    return filled.select("id", "at", "line", F.length("line").alias("chars"), F.xxhash64("line").alias("h"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def within_edits(a: Column, b: Column, edits: Column, most: int) -> Column:
    """Whether two arrays are at most ``edits`` insertions, deletions and substitutions apart.

    ``edits`` is up to ``most``; no item is a line feed. The band holds, for
    each item of ``b``, the ``most`` items of ``a`` before and after its place.
    Bits of ``up`` and ``down`` say where the distance grows or shrinks by one
    from one row of the band to the next; ``far`` is the distance in its last
    row, then in the last row of the table.
    """
    # bound once, as every item of the band refers to them
    given = F.struct(a.alias("a"), b.alias("b"), edits.alias("edits"))
    return _let(given, lambda v: _within_edits(v["a"], v["b"], v["edits"], most))


def _within_edits(a: Column, b: Column, edits: Column, most: int) -> Column:
    width = 2 * most + 1
    full = (1 << width) - 1
    band = [F.concat(F.array_repeat(F.lit("\n"), most - k), a) for k in range(most)]
    band += [F.slice(a, k + 1, F.greatest(F.lit(0), F.size(a) - k)) for k in range(most + 1)]

    def equal(row: Column, at: Column) -> Column:
        own = row[str(width)]
        bits = sum((F.when(row[str(k)] == own, 1 << k).otherwise(0) for k in range(width)), F.lit(0))
        return F.struct(bits.cast("long").alias("bits"), (F.size(a) - 1 - at + most).alias("last"))

    def step(state: Column, row: Column) -> Column:
        up, down, same = state["up"], state["down"], row["bits"]

        def move(diagonal: Column) -> Column:
            # where the distance stays the same along the diagonal
            grows = down.bitwiseOR(diagonal.bitwiseOR(up).bitwiseXOR(F.lit(full)))
            return _let(F.struct(grows.alias("grows"), diagonal.bitwiseAND(up).alias("shrinks"), F.shiftright(diagonal, 1).alias("next")), advance)

        def advance(v: Column) -> Column:
            def bit(bits: Column) -> Column:
                return F.call_function("shiftright", bits, row["last"]).bitwiseAND(F.lit(1)).cast("int")

            lower = 1 - F.shiftright(v["next"], width - 2).cast("int")
            return F.struct(
                v["shrinks"].bitwiseOR(v["next"].bitwiseOR(v["grows"]).bitwiseXOR(F.lit(full))).alias("up"),
                v["next"].bitwiseAND(v["grows"]).alias("down"),
                (state["far"] + F.when(row["last"] >= width - 1, lower).otherwise(bit(v["grows"]) - bit(v["shrinks"]))).alias("far"),
            )

        carried = (same.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseAND(F.lit(full))
        return _let(carried.bitwiseOR(same).bitwiseOR(down), move)

    start = F.struct(
        F.lit(full - (1 << most) + 1).cast("long").alias("up"), F.lit(0).cast("long").alias("down"), F.least(F.size(a), F.lit(most)).alias("far")
    )
    # concat leaves the field of a plain column without its name
    columns = F.transform(F.slice(F.arrays_zip(*band, F.concat(b)), F.lit(1), F.size(b)), equal)
    far = F.aggregate(columns, start, step)["far"]
    # most near copies differ in place only, which needs no band
    in_place = F.size(F.filter(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), lambda differs: differs))
    return F.when(in_place <= edits, True).when(F.abs(F.size(a) - F.size(b)) > edits, False).otherwise(far <= edits)


def _characters(line: Column) -> Column:
    return F.when(F.length(line) > 0, F.split(line, "")).otherwise(F.array().cast("array<string>"))


def _letter_gap(x: str, y: str) -> Column:
    """By how much the letter counts in two columns differ; an edited character adds two at most."""
    gaps = [F.abs(F.col(x)[k] - F.col(y)[k]) for k in range(len(LETTERS))]
    return sum(gaps[1:], gaps[0])


def alike(a: Column, b: Column, letter_gap: Column) -> Column:
    """Whether two lines are within the edits that the shorter one allows, on characters or on words."""
    words = F.struct(F.split(a, " ").alias("left"), F.split(b, " ").alias("right"))
    return _let(words, lambda w: _alike(a, b, w["left"], w["right"], letter_gap))


def _alike(a: Column, b: Column, left: Column, right: Column, letter_gap: Column) -> Column:
    edits = F.least(F.lit(MAX_EDITS), F.floor(F.least(F.length(a), F.length(b)) / EDIT_CHARS)).cast("int")
    # Words that only one line has: an edited word adds one on each side, an edited character two at most.
    changed = F.greatest(F.size(F.array_except(left, right)), F.size(F.array_except(right, left)))
    by_characters = (changed <= 2 * edits) & (letter_gap <= 2 * edits) & within_edits(_characters(a), _characters(b), edits, MAX_EDITS)
    word_edits = F.least(F.lit(MOST_WORD_EDITS), F.floor(F.least(F.size(left), F.size(right)) / EDIT_WORDS)).cast("int")
    by_words = (changed <= word_edits) & within_edits(left, right, word_edits, MOST_WORD_EDITS)
    # two edited characters change four words at most
    return F.when(word_edits >= 2 * MAX_EDITS, by_words).when(word_edits > 0, by_words | by_characters).otherwise(by_characters)


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of line hashes whose lines are alike."""
    both = pairs.join(texts.select(F.col("h").alias("a"), F.col("line").alias("left"), F.col("letters").alias("some")), "a").join(
        texts.select(F.col("h").alias("b"), F.col("line").alias("right"), F.col("letters").alias("others")), "b"
    )
    return both.where(alike(F.col("left"), F.col("right"), _letter_gap("some", "others"))).select("a", "b").checkpoint()


def _pairs(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def similar_lines(posted: DataFrame, lines: DataFrame) -> DataFrame:
    """``id`` (hash) and ``component_id`` of every line that is alike a different one.

    ``posted`` has the hash ``h`` and ``keys`` of each line, ``lines`` the hash and ``line``.
    """
    keyed = posted.select("h", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("h").alias("low"), F.max("h").alias("high")).where("low <> high").select("key").checkpoint()
    members = keyed.join(checked(shared), "key").distinct().checkpoint()
    letters = F.array(*(F.length("line") - F.length(F.translate("line", group, "")) for group in LETTERS))
    hashes = members.select("h").distinct().checkpoint()
    texts = lines.join(checked(hashes), "h", "left_semi").dropDuplicates(["h"]).select("h", "line", letters.alias("letters")).checkpoint()

    shuffled = F.struct(F.xxhash64("h").alias("order"), "h")
    some = members.groupBy("key").agg(
        F.array(F.min("h"), F.max("h"), F.min(shuffled)["h"], F.max(shuffled)["h"]).alias("some")
    )
    met = members.join(some, "key").select("h", F.explode("some").alias("other")).where("h <> other")
    links = _linked(met.select(*_pairs("h", "other")).distinct(), texts)
    homes = components(links)

    placed = members.join(homes.withColumnRenamed("id", "h"), "h", "left").select("key", "h", F.coalesce("component_id", "h").alias("home"))
    per_home = placed.groupBy("key", "home").agg(F.count(F.lit(1)).alias("n"))
    main = per_home.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "home"))["home"].alias("main"), F.count(F.lit(1)).alias("homes"))
    # lists of up to three members have met in full
    open_lists = placed.join(main.where("n > 3 AND homes > 1").select("key", "main"), "key").join(texts.select("h", "letters"), "h").checkpoint()
    x, y = open_lists.where("home <> main").alias("x"), open_lists.alias("y")
    apart = (F.col("x.home") != F.col("y.home")) & ((F.col("y.home") == F.col("y.main")) | (F.col("x.h") < F.col("y.h")))
    meet = (F.col("x.key") == F.col("y.key")) & apart & (_letter_gap("x.letters", "y.letters") <= 2 * MAX_EDITS)
    more = _linked(x.join(y, meet).select(*_pairs("x.h", "y.h")).distinct(), texts)
    return homes if more.isEmpty() else components(links.union(more))


def _identity() -> Column:
    """What tells documents apart: the id, and the text where ids repeat or are missing."""
    return F.struct("doc_id", F.xxhash64("doc_id", "text").alias("print"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``id`` and ``dropped``, the positions (from 0) of lines that repeat an earlier one, for ``id``, ``text``."""
    ensure_checkpointing(docs.sparkSession)
    lines = lines_of(docs)
    # Short lines keep none of their keys. Spark shares the parts of the keys only where every row needs them.
    all_keys = _keys(F.col("line"), F.col("chars"))
    keys = F.slice(F.array(*all_keys), F.lit(1), F.when(F.col("chars") >= EDIT_CHARS, len(all_keys)).otherwise(0))
    stored = lines.select("id", "at", "h", keys.alias("keys")).checkpoint()
    homes = similar_lines(stored, lines.where(F.col("chars") >= EDIT_CHARS)).select(F.col("id").alias("h"), "component_id").checkpoint()
    classed = stored.select("id", "at", "h").join(checked(homes), "h", "left").select("id", "at", F.coalesce("component_id", "h").alias("class"))
    first = (
        classed.groupBy("class").agg(F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("class", "first").checkpoint()
    )
    later = classed.join(checked(first), "class").where(F.struct("id", "at") != F.col("first"))
    return later.groupBy("id").agg(F.sort_array(F.collect_set("at")).alias("dropped"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, ``n_chars`` brought up to date; documents that lose every line go."""
    rows = docs.select(F.struct("*").alias("doc"), _identity().alias("id"), "text")
    dropped = repeated_lines(rows.select("id", "text")).checkpoint()
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("dropped", at))
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    changed = rows.join(dropped, "id", "left").select("doc", "dropped", text.alias("text")).where(F.col("dropped").isNull() | (F.trim("text") != ""))
    updated = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*(updated.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its number of lines and which of them repeat an earlier line of the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(_identity().alias("id"), "text")
    lines = docs.select("id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    none = F.array().cast("array<int>")
    return lines.join(repeated_lines(docs), "id", "left").select(
        "id.doc_id", F.greatest("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"), F.coalesce("dropped", none).alias("dropped"),
    )
