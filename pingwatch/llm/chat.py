"""Format conversations as training text with a loss mask, and read them back.

A turn is rendered as ``### role: text</turn>`` and a line feed. Characters that
control strings are made of are escaped inside roles and texts with a backslash,
so a text that quotes a control string cannot end its turn, and every text can
be read back unchanged.

Defined results: turns are ordered by ``turn`` (NULL first), ties by role and
text; NULL roles and texts are empty; rows without a conversation id form one
conversation; repeated rows are repeated turns.
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pingwatch.llm.template import compile_template

TEMPLATE = (
    "{% for message in messages %}### {{ message.role | escape }}: "
    '{% if message.role == "assistant" %}{% generation %}{{ message.text | escape }}{% endgeneration %}'
    "{% else %}{{ message.text | escape }}{% endif %}</turn>\n{% endfor %}"
)

_CONTROL = re.compile(r"[\\#<:]")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.)*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[dict[str, str]]:
    """Roles and texts of a conversation formatted with ``TEMPLATE``."""
    return [{"role": unescape(role), "text": unescape(text)} for role, text in _TURN.findall(formatted)]


@cache
def _renderer(template: str):
    return compile_template(template, {"escape": escape, "trim": str.strip})


def _structs(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.Array:
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], list(kinds))


def format_turns(turns: Column, template: str = TEMPLATE) -> Column:
    """Struct of the ``formatted`` text and its generated spans, ``loss``, for an array of role and text."""

    def render(conversations: pa.Array) -> pa.Array:
        rows = []
        for turns in conversations.to_pylist():
            messages = [{"role": t["role"] or "", "text": t["text"] or ""} for t in turns]
            rows.append(_renderer(template)(messages=messages))
        return _structs(rows, {"formatted": pa.string(), "loss": pa.list_(pa.list_(pa.int32()))})

    return arrow_udf(render, "formatted string, loss array<array<int>>")(turns)


def read_back(chat: Column) -> Column:
    """Struct of the ``turns`` and the unescaped ``learned`` text under the loss mask of a formatted chat."""

    def read(chats: pa.Array) -> pa.Array:
        rows = [
            (read_turns(c["formatted"]), "".join(unescape(c["formatted"][a:b]) for a, b in c["loss"])) for c in chats.to_pylist()
        ]
        return _structs(rows, {"turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})), "learned": pa.string()})

    return arrow_udf(read, "turns array<struct<role: string, text: string>>, learned string")(chat)


def format_conversations(messages: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss`` for every conversation of ``conv_id``, ``turn``, ``role``, ``text``."""
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return messages.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", format_turns(F.col("turns"), template).alias("c")).select("conv_id", "c.*")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Turn counts, lengths and digests of every conversation, read back from its formatted text."""
    chats = format_conversations(messages)
    read = chats.select("conv_id", "formatted", read_back(F.struct("formatted", "loss")).alias("r"))
    lines = F.transform("r.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("r.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("r.learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("r.learned"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
