"""Words of whole Arrow columns as numpy arrays.

A word is a run of bytes without ASCII white space (space, tab to carriage
return).  Texts are handled as UTF-8 bytes, many documents at a time, and each
word becomes a 64-bit hash, so later steps (shingles, windows, seeds) are array
arithmetic instead of loops over strings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reamwise.llm.columns import offsets

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LINE_FEED = np.arange(256) == 10
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _BASE, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """Words of consecutive documents.

    ``data`` holds the documents' bytes, ``first`` the index of each document's
    first word (one more entry than documents), ``start`` and ``end`` each
    word's byte positions in ``data``, ``begin`` each document's first byte.
    """

    data: np.ndarray
    begin: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def document(self) -> np.ndarray:
        """Index of the document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and each text's offset in them; null counts as empty."""
    column = column.cast(pa.string()) if column.type != pa.string() else column
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at, data = offsets(column), column.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def split_words(column: pa.Array, lower: bool = True, gap: np.ndarray = SPACE) -> Words:
    """Find and hash the words of every text; ``lower`` folds A-Z first.

    ``gap`` marks the bytes that end a word; with line feeds alone, the "words" are lines.
    """
    data, begin = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = ~gap[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[begin] = True
    before = np.empty(len(data) + 1, dtype=bool)
    before[0], before[1:] = False, inside
    start = np.flatnonzero(inside & (~before[:-1] | edge[:-1]))
    after = np.append(inside[1:], False) if len(data) else inside
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    size = end - start
    at = np.cumsum(size) - size
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    if len(size):
        place = np.arange(len(letters)) - np.repeat(at, size)
        letters *= _powers(int(size.max()))[place]
        value = mix(np.add.reduceat(letters, at) + size.astype(np.uint64) * _MIX2)
    else:
        value = np.zeros(0, np.uint64)
    return Words(data, begin, np.searchsorted(start, begin), start, end, value)


def window_hashes(value: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` consecutive words from each position on (shorter by ``n - 1``)."""
    m = len(value) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(m, np.uint64)
    for k in range(n):
        out = out * _BASE + value[k:k + m]
    return mix(out)
