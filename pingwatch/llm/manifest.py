"""A Merkle manifest of a document table: one digest per language and one for everything, with inclusion proofs.

Every row's digest is a leaf. The leaves of a language, in order of their ids,
are hashed in runs of two until one digest remains, and the languages' digests
likewise. A document's proof is the list of siblings that lead from its leaf to
the root, so a changed document can be told from a sound one without the rest
of the table.

Leaves are numbered by a range sort, which splits a language over as many
tasks as it needs. Windows over blocks of ``2 ** LEVELS`` nodes then build that
many levels at once: at each level the rows that hold its nodes see their
sibling at a fixed distance before or after them, masked by their place in the
run and by the number of nodes, and the first of each run hashes the parent.
The blocks' digests go through the same step until one is left.

Defined results: NULL columns are hashed as ``-``; NULL is a language of its
own and comes first, as do NULL ids; rows that repeat an id follow each other by
digest and each has a leaf; an empty table has no rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingwatch.llm.graphs import checked
from pingwatch.session import ensure_checkpointing

#: Levels built by one pass of windows.
LEVELS = 8
BLOCK = 1 << LEVELS


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, concatenated."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value's byte count and text, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def proof_digest(siblings: Column) -> Column:
    """One digest of all siblings, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``tree``, the rank of their language, ``at``, their place in it, and ``n``, its leaves.

    The table of runs has one row per partition and language in it.
    """
    order = ["lang", "id", "node"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)).checkpoint()
    runs = rows.groupBy("lang", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    of_lang = Window.partitionBy("lang")
    before = F.coalesce(F.sum("size").over(of_lang.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = runs.select(
        F.col("lang").alias("run_lang"), F.col("part").alias("run_part"),
        (F.dense_rank().over(Window.orderBy("lang")) - 1).cast("long").alias("tree"),
        (before - F.col("first")).alias("shift"), F.sum("size").over(of_lang).alias("n"),
    ).checkpoint()
    joined = rows.join(checked(placed), F.col("lang").eqNullSafe(F.col("run_lang")) & (F.col("part") == F.col("run_part")))
    return joined.select("kept", "node", "tree", (F.col("row") + F.col("shift")).alias("at"), "n")


def _built(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``at``, ``n``, ``node``) with the siblings ``s0``, ``s1``, ... of each level that the
    row holds a node of; in the first row of a block, ``up`` is the block's digest."""
    rows = nodes.withColumn("block", F.shiftright("at", LEVELS)).withColumn("up", F.col("node"))
    window = Window.partitionBy("tree", "block").orderBy("at")
    for level in range(LEVELS):
        step = 1 << level
        holds_node, first = F.col("at") % step == 0, F.col("at") % (2 * step) == 0
        grows = F.col("n") > step
        before = F.when(~first, F.lag("up", step).over(window)).otherwise("")
        after = F.when(first & (F.col("at") + step < F.col("n")), F.lead("up", step).over(window)).otherwise("")
        rows = rows.withColumn(f"s{level}", F.when(holds_node & grows, F.struct(before.alias("before"), after.alias("after"))))
        parent = digest(F.col("up"), F.col(f"s{level}.after"))
        rows = rows.withColumn("up", F.when(first & grows, parent).when(first, F.col("up")))
    return rows


def _grown(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """All passes over ``nodes``, whose trees have up to ``largest``, and the one node left of every tree."""
    passes = []
    while True:
        passes.append(_built(nodes))
        tops = passes[-1].where(F.col("at") % BLOCK == 0)
        nodes = tops.select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("up").alias("node")).checkpoint()
        largest = -(-largest // BLOCK)
        if largest <= 1:
            return passes, nodes


def _with_siblings(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes of the first pass with what ``tops`` says of their tree, their siblings put before those of ``tops``."""
    carried = [c for c in tops.columns if c not in ("tree", "at", "siblings")]
    for rows in reversed(passes):
        # the last row at or before this one that holds a node of a level is this row's own ancestor
        so_far = Window.partitionBy("tree", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        own = F.array_compact(F.array(*(F.last(f"s{level}", ignorenulls=True).over(so_far) for level in range(LEVELS))))
        above = tops.select(F.col("tree").alias("t"), F.col("at").alias("b"), *carried, F.col("siblings").alias("higher"))
        given = [c for c in ("kept", "tree", "at") if c in rows.columns]
        joined = rows.select(*given, "block", own.alias("own")).join(above, (F.col("tree") == F.col("t")) & (F.col("block") == F.col("b")))
        tops = joined.select(*given, *carried, F.concat("own", "higher").alias("siblings"))
    return tops


def with_proofs(rows: DataFrame) -> DataFrame:
    """``row``, a struct of the given columns, with ``subroot``, ``root`` and ``siblings``.

    ``rows`` holds ``lang``, ``doc_id``, the row's digest ``leaf`` and any other columns.
    """
    ensure_checkpointing(rows.sparkSession)
    leaves = _numbered(rows.select(F.struct("*").alias("kept"), "lang", F.col("doc_id").alias("id"), F.col("leaf").alias("node")))
    largest, trees = (size or 1 for size in leaves.agg(F.max("n"), F.max("tree") + 1).first())
    passes, subroots = _grown(leaves, largest)

    zero, none = F.lit(0).cast("long"), F.array().cast("array<struct<before: string, after: string>>")
    langs = subroots.select(zero.alias("tree"), F.col("tree").alias("at"), F.lit(trees).cast("long").alias("n"), "node")
    lang_passes, roots = _grown(langs, trees)
    by_lang = _with_siblings(lang_passes, roots.select("tree", "at", F.col("node").alias("root"), none.alias("siblings")))
    heads = by_lang.select(F.col("at").alias("tree"), "root", "siblings").join(subroots.select("tree", "at", F.col("node").alias("subroot")), "tree")
    return _with_siblings(passes, heads.checkpoint()).select(F.col("kept").alias("row"), "subroot", "root", "siblings")


def manifest(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``siblings`` of every document."""
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return with_proofs(docs.select("doc_id", "lang", row_digest(*columns).alias("leaf"))).select("row.doc_id", "row.leaf", "subroot", "root", "siblings")
