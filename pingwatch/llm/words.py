"""Words and their hashes, read straight from the UTF-8 bytes of an Arrow text column.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Whole batches are handled with numpy, so a
word costs nanoseconds instead of a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer document is handled alone, whole.
SLICE_BYTES = 1_000_000
#: Bytes hashed at once, however long the text is.
PIECE_BYTES = 1 << 17

WORD_BREAK = np.zeros(256, bool)
WORD_BREAK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C17)  # odd, and 3 modulo 4
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def _powers(base: np.uint64) -> np.ndarray:
    powers = np.full(PIECE_BYTES + 1, base)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)


@dataclass
class Texts:
    """The bytes of some documents; document i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def per_document(self, flags: np.ndarray) -> np.ndarray:
        """How many of each document's bytes are flagged."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(total[self.bounds])

    def spans(self, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every longest run of bytes that are no breaks; documents' ends break too."""
        first, last = np.ones(len(breaks), bool), np.ones(len(breaks), bool)
        first[1:], last[:-1] = breaks[:-1], breaks[1:]
        filled = self.bounds[:-1] < self.bounds[1:]
        first[self.bounds[:-1][filled]] = True
        last[self.bounds[1:][filled] - 1] = True
        return np.flatnonzero(first & ~breaks), np.flatnonzero(last & ~breaks) + 1

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """The document each ascending position lies in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(np.searchsorted(starts, self.bounds)))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; equal bytes have equal hashes anywhere.

        Spans ascend and do not overlap. Those that cross pieces add up their parts.
        """
        sums = np.zeros(len(starts), np.uint64)
        total = np.zeros(PIECE_BYTES + 1, np.uint64)
        for at in range(0, len(self.data), PIECE_BYTES):
            codes = _BYTE_CODES[self.data[at : at + PIECE_BYTES]]
            np.cumsum(codes * _UP[: len(codes)], out=total[1 : len(codes) + 1])
            here = slice(np.searchsorted(ends, at, "right"), np.searchsorted(starts, at + len(codes)))
            low = np.maximum(starts[here] - at, 0)
            parts = (total[np.minimum(ends[here] - at, len(codes))] - total[low]) * _DOWN[low]
            if len(parts) and starts[here][0] < at:
                parts[:1] *= np.uint64(pow(int(_BASE), int(at - starts[here][0]), 1 << 64))
            sums[here] += parts
        return mix(sums)


def slices(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Texts]]:
    """Consecutive runs of documents (first, past the last, their bytes); NULL reads as empty text."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        part = data[offsets[at] : offsets[to]]
        yield at, to, Texts(LOWER[part] if lower else part, offsets[at : to + 1] - offsets[at])
        at = to


def window_hashes(words: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words inside one document."""
    if len(words) < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    n = len(words) - size + 1
    first = np.flatnonzero(owners[:n] == owners[size - 1 :])
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total = mix(total + words[first + k]) * _BASE
    return first, mix(total)


def repeated(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags: the value occurs twice or more in its document; it occurred earlier in it."""
    keys = mix(values + owners.astype(np.uint64) * _BASE)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, later = np.zeros(len(values), bool), np.zeros(len(values), bool)
    later[order[1:]] = same
    often[order[1:]] |= same
    often[order[:-1]] |= same
    return often, later
