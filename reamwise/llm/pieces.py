"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

Words of many texts are encoded together: all their symbols lie in one flat
array, every round finds each word's best-ranked pair (the leftmost one among
equals), merges it in all words at once and closes the gaps, until no word has
a pair left.  The ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import heapq
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reamwise.llm.columns import arrow_column, offsets
from reamwise.llm.lookup import Lookup

SPACE_MARK = "▁"
NO_PAIR = np.int64(1 << 30)
#: Words of more symbols are merged one by one with a heap: rounds would cost their length squared.
LONG_WORD = 64
#: Encoded words a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


class PieceTables:
    """A sentencepiece BPE model as arrays: symbols, pair ranks and piece texts."""

    def __init__(self, model_file: str):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if sp.normalize("ﬁ  A ") != "▁ﬁ▁▁A▁":
            raise ValueError("only models that keep texts as they are (identity normaliser, space prefix) are supported")
        size = len(sp)
        names = [sp.id_to_piece(i) for i in range(size)]
        special = np.array([sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in range(size)])
        if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in names):
            raise ValueError("the model has pieces that reach over a space, so words cannot be encoded apart")
        self.end_id = sp.eos_id()
        symbol = {p: i for i, p in enumerate(names) if not special[i]}
        for char in sorted({c for p in symbol for c in p} - symbol.keys()):
            symbol[char] = len(names)
            names.append(char)
        order = sorted((i for i in range(size) if not special[i]), key=lambda i: (-sp.get_score(i), i))
        self.piece_of_rank = np.array(order, np.int64)
        rank = {i: r for r, i in enumerate(order)}
        pairs = {(symbol[p[:k]], symbol[p[k:]]): rank[i] for p, i in symbol.items() if i < size
                 for k in range(1, len(p)) if p[:k] in symbol and p[k:] in symbol}
        self.width = np.int64(len(names))
        keys = np.array([a * len(names) + b for a, b in pairs], np.int64)
        by = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[by], np.array(list(pairs.values()), np.int64)[by]
        chars = sorted(((ord(p), i) for p, i in symbol.items() if len(p) == 1))
        self.char_codes = np.array([c for c, _ in chars], np.int64)
        self.char_symbols = np.array([i for _, i in chars], np.int64)
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        self.vocabulary = size
        self.unlisted = {i: names[i] for i in range(size, len(names))}
        texts = [b"" if sp.is_control(i) else " ⁇ ".encode() if sp.is_unknown(i)
                 else bytes([int(names[i][3:5], 16)]) if sp.is_byte(i)
                 else names[i].replace(SPACE_MARK, " ").encode() for i in range(size)]
        self.texts = texts
        self.marked = np.array([not special[i] and names[i].startswith(SPACE_MARK) for i in range(size)])
        self.silent = np.array([sp.is_control(i) for i in range(size)])


class Encoder:
    """Encodes words, remembering those it has seen."""

    def __init__(self, tables: PieceTables):
        self.t = tables
        self.pairs = Lookup(tables.pair_keys, tables.pair_ranks, NO_PAIR)
        self.plain = np.full(1 << 16, -1, np.int64)
        low = tables.char_codes < 1 << 16
        self.plain[tables.char_codes[low]] = tables.char_symbols[low]
        self.forget()

    @cached_property
    def rank_of_pair(self) -> dict[int, int]:
        """The pair ranks for looking up one pair at a time, built when the first long word comes."""
        return dict(zip(self.t.pair_keys.tolist(), self.t.pair_ranks.tolist()))

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat = np.zeros(1 << 16, np.int32)
        self.used = 0
        self.begin = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each symbol pair, NO_PAIR where they do not merge."""
        return self.pairs.get(np.where((a >= 0) & (b >= 0), a * self.t.width + b, -2))

    def _symbols(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        out = self.plain[np.minimum(codes, 0xFFFF)]
        high = np.flatnonzero(codes > 0xFFFF)
        if len(high):
            at = np.minimum(np.searchsorted(self.t.char_codes, codes[high]), len(self.t.char_codes) - 1)
            out[high] = np.where(self.t.char_codes[at] == codes[high], self.t.char_symbols[at], -1)
        return np.where(out < 0, -2 - codes, out)

    def _merge(self, symbol: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left in each word when no pair remains, words in their given order, and their number."""
        done, owner = [], np.arange(len(size))
        rank = np.full(len(symbol), NO_PAIR, np.int64)
        if len(symbol) > 1:
            rank[:-1] = self._rank(symbol[:-1], symbol[1:])
        rank[np.cumsum(size) - 1] = NO_PAIR
        while len(size):
            start = np.cumsum(size) - size
            best = np.minimum.reduceat((rank << 32) + np.arange(len(rank)), start)
            going = best >> 32 < NO_PAIR
            if not going.all():
                stay = np.repeat(going, size)
                done.append((owner[~going], size[~going], symbol[~stay]))
                moved = np.cumsum(stay) - 1
                symbol, rank, owner, size, best = symbol[stay], rank[stay], owner[going], size[going], best[going]
                if not len(size):
                    break
                at = moved[best & 0xFFFFFFFF]
            else:
                at = best & 0xFFFFFFFF
            symbol[at] = self.t.piece_of_rank[best >> 32]
            ends = np.cumsum(size) - 1
            last_of_word = ends == at + 1
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            symbol, rank = symbol[keep], rank[keep]
            at = at - np.arange(len(at))
            size = size - 1
            follow = np.minimum(at + 1, len(symbol) - 1)
            rank[at] = np.where(last_of_word, NO_PAIR, self._rank(symbol[at], symbol[follow]))
            first = at == np.cumsum(size) - size
            before = at[~first]
            rank[before - 1] = self._rank(symbol[before - 1], symbol[before])
        if not done:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        owner, size, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return gather(symbol, (np.cumsum(size) - size)[order], size[order]), size[order]

    def _merge_long(self, symbol: np.ndarray) -> np.ndarray:
        """The same merges for one long word, next best pair from a heap."""
        s, n = symbol.tolist(), len(symbol)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self._rank(symbol[:-1], symbol[1:]).tolist()
        heap = [(r, i, s[i], s[i + 1]) for i, r in enumerate(ranks) if r < NO_PAIR]
        heapq.heapify(heap)
        pairs, width = self.rank_of_pair, int(self.t.width)

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < n and s[i] >= 0 and s[j] >= 0 and (r := pairs.get(s[i] * width + s[j])) is not None:
                heapq.heappush(heap, (r, i, s[i], s[j]))

        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if s[i] != a or j >= n or s[j] != b:
                continue
            s[i], s[j] = int(self.t.piece_of_rank[r]), None
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return np.array([x for x in s if x is not None], np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode words not seen before."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        symbol = self._symbols("".join(words).replace(" ", SPACE_MARK))
        long = size > LONG_WORD
        if long.any():
            start = np.cumsum(size) - size
            short, left = self._merge(symbol[np.repeat(~long, size)], size[~long])
            parts = {k: self._merge_long(symbol[start[k]:start[k] + size[k]]) for k in np.flatnonzero(long)}
            size[~long] = left
            size[long] = [len(parts[k]) for k in np.flatnonzero(long)]
            symbol = np.empty(size.sum(), np.int64)
            of_long = np.repeat(long, size)
            symbol[~of_long] = short
            symbol[of_long] = np.concatenate(list(parts.values()))
        else:
            symbol, size = self._merge(symbol, size)
        odd = (symbol < 0) | (symbol >= self.t.vocabulary)
        if odd.any():
            symbol, size = self._spell(symbol, size, odd)
        need = self.used + len(symbol)
        if need > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros(max(need, len(self.flat)), np.int32)])
        self.flat[self.used:need] = symbol
        self.begin = np.concatenate([self.begin, self.used + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.used = need

    def _spell(self, symbol: np.ndarray, size: np.ndarray, odd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece become one id for each of their UTF-8 bytes."""
        at = np.flatnonzero(odd)
        spelled = [self.t.byte_ids[list((self.t.unlisted[s] if s >= 0 else chr(-2 - s)).encode())]
                   for s in symbol[at].tolist()]
        times = np.ones(len(symbol), np.int64)
        times[at] = [len(x) for x in spelled]
        ends = np.cumsum(size)
        out = np.repeat(symbol, times)
        out[np.repeat(odd, times)] = np.concatenate(spelled)
        total = np.concatenate([[0], np.cumsum(times)])
        return out, total[ends] - total[ends - size]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end id, and each text's number of ids."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        known, fresh, found, count = self.known, [], [], []
        for text in texts:
            words = _WORDS.findall(" " + text.replace(SPACE_MARK, " ")) if text else []
            count.append(len(words))
            for k, w in enumerate(words):
                at = known.get(w)
                if at is None:
                    at = known[w] = len(known)
                    fresh.append(w)
                words[k] = at
            found.append(np.array(words, np.int64))
        if fresh:
            self._learn(fresh)
        size = np.array(count, np.int64)
        which = np.concatenate(found) if found else np.zeros(0, np.int64)
        parts = self.size[which]
        total = np.concatenate([[0], np.cumsum(parts)])
        ends = np.cumsum(size)
        tokens = total[ends] - total[ends - size] + 1
        out = np.full(int(tokens.sum()), self.t.end_id, np.int32)
        inner = np.ones(len(out), bool)
        inner[np.cumsum(tokens) - 1] = False
        out[inner] = gather(self.flat, self.begin[which], parts)
        return out, tokens


_WORDS = re.compile(r" *[^ ]+| +")


def gather(flat: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``flat[begin[i]:begin[i] + size[i]]`` for every i, end to end."""
    at = np.cumsum(size) - size
    return flat[np.repeat(begin - at, size) + np.arange(int(size.sum()))]


def encode_pieces(df: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with column ``ids``: the texts' piece ids and the end id, as an array of int.

    ``model_file`` is read on the driver; executors get its tables.  A null or
    empty text gives the end id alone.  Texts of any length are encoded whole.
    A column named as ``ids`` is replaced.
    """
    tables = df.sparkSession.sparkContext.broadcast(PieceTables(model_file))

    def start():
        encoder = Encoder(tables.value)

        def work(texts: pa.Array) -> pa.Array:
            flat, size = encoder.encode(texts.to_pylist())
            ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

        return work

    return df.withColumn(ids, arrow_column(T.ArrayType(T.IntegerType()), start, 2 << 20)(df[text]))


def decode_pieces(df: DataFrame, model_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with column ``decoded``: the text that the piece ids stand for.

    The space before the first word is dropped and control ids are silent.  A
    null or empty array gives an empty text.  Bytes that are no valid UTF-8
    become U+FFFD; an id outside the vocabulary is an error.  A column named as
    ``decoded`` is replaced.
    """
    tables = df.sparkSession.sparkContext.broadcast(PieceTables(model_file))

    def start():
        t = tables.value
        size = np.array([len(x) for x in t.texts], np.int64)
        flat = np.frombuffer(b"".join(t.texts), np.uint8)
        begin = np.cumsum(size) - size

        def text_of(x: np.ndarray) -> str:
            text = gather(flat, begin[x], size[x]).tobytes().decode("utf-8", "replace")
            said = x[~t.silent[x]][:1]
            return text[1:] if len(said) and t.marked[said[0]] else text

        def work(lists: pa.Array) -> pa.Array:
            at, items = offsets(lists), np.asarray(lists.values)
            return pa.array([text_of(items[a:b]) for a, b in zip(at, at[1:])], pa.string())

        return work

    return df.withColumn(decoded, arrow_column(T.StringType(), start, 1 << 20)(df[ids]))
