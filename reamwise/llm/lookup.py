"""A read-only hash table over numpy arrays."""

from __future__ import annotations

import numpy as np


class Lookup:
    """Values of distinct 64-bit keys, for many keys at a time.

    Each key has one slot; keys that lose theirs to another stay in a sorted
    list, which only questions that meet a contested slot are looked up in.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, default):
        bits = max(4, int(np.ceil(np.log2(max(len(keys), 1) * 8))))
        self.shift, self.default = np.uint64(64 - bits), values.dtype.type(default)
        keys = keys.astype(np.uint64)
        slot = self._slot(keys)
        self.keys, self.values = np.zeros(1 << bits, np.uint64), np.full(1 << bits, default, values.dtype)
        self.used = np.zeros(1 << bits, np.int8)
        self.keys[slot], self.values[slot], self.used[slot] = keys, values, 1
        lost = self.keys[slot] != keys
        self.used[slot[lost]] = 2
        order = np.argsort(keys[lost])
        self.rest, self.rest_values = keys[lost][order], values[lost][order]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The values of ``keys``, the default for those not in the table."""
        keys = keys.astype(np.uint64)
        slot = self._slot(keys)
        state, hit = self.used[slot], self.keys[slot] == keys
        out = np.where(hit & (state > 0), self.values[slot], self.default)
        ask = np.flatnonzero(~hit & (state == 2))
        if len(ask):
            at = np.minimum(np.searchsorted(self.rest, keys[ask]), len(self.rest) - 1)
            out[ask] = np.where(self.rest[at] == keys[ask], self.rest_values[at], self.default)
        return out
