"""Byte-level BPE token ids of whole texts, and back.

A long text is encoded as a tree: halves on their own, then joined. Only a
window around the seam is encoded again. It grows outwards until both ends lie
between a visible character and a following space or line feed: no match of the
split pattern reaches across such a place, so all tokens outside are final.
Decoding concatenates the halves' bytes.

Defined results: NULL text gives no ids and decodes to nothing; special tokens'
strings are ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: How texts are split before merging; part of the vocabulary's definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1 << 10
WINDOW_CHARS = 64

_FINAL = re.compile(r"\S(?=[ \n])")


class TreeCodec:
    """Encodes and decodes with the merge ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf_chars:
            return self.encoding.encode_ordinary(text[start:end])
        seam = (start + end) // 2
        return self._join(text, start, seam, end, self._encode(text, start, seam), self._encode(text, seam, end))

    def _join(self, text: str, start: int, seam: int, end: int, left: list[int], right: list[int]) -> list[int]:
        reach, low = WINDOW_CHARS, start
        while reach < 2 * (seam - start):
            places = [m.end() for m in _FINAL.finditer(text, max(start, seam - reach), seam)]
            if places:
                low = places[-1]
                break
            reach *= 2
        place = _FINAL.search(text, seam, end)
        high = place.end() if place else end
        again = self.encoding.encode_ordinary
        stale_left = len(left) if low == start else len(again(text[low:seam]))
        stale_right = len(right) if high == end else len(again(text[seam:high]))
        left[len(left) - stale_left :] = again(text[low:high])
        left += right[stale_right:]
        return left

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self.encoding.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge ranks from a file of base64 tokens and ranks."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


@cache
def _codec(ranks: tuple) -> TreeCodec:
    return TreeCodec(dict(ranks))


class Tokenizer:
    """Column functions for one vocabulary; the ranks (under 2 MB) travel to the workers by broadcast."""

    def __init__(self, spark: SparkSession, path: str):
        self.ranks = spark.sparkContext.broadcast(tuple(read_ranks(path).items()))

    def encode(self, text: Column) -> Column:
        """Token ids of a text."""
        ranks = self.ranks

        def encode(texts: pa.Array) -> pa.Array:
            codec = _codec(ranks.value)
            ids = [np.asarray(codec.encode(t.as_py() or ""), np.int32) for t in texts]
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids], dtype=np.int64)))
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

        return arrow_udf(encode, "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for."""
        ranks = self.ranks

        def decode(lists: pa.Array) -> pa.Array:
            codec = _codec(ranks.value)
            return pa.array([codec.decode(x.as_py() or []) for x in lists], pa.binary())

        return arrow_udf(decode, "binary")(ids)


def with_token_ids(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with the column ``token_ids``, replacing one of that name."""
    return docs.withColumn("token_ids", Tokenizer(docs.sparkSession, path).encode(F.col("text")))


def default_ranks() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    tokenizer = Tokenizer(spark, path or default_ranks())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    # explode keeps the planner from encoding once for the ids and again for the decoder
    docs = docs.select("doc_id", F.explode(F.array(tokenizer.encode(F.col("text")))).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
