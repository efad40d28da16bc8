"""Benchmark passages in documents, also when lightly edited.

Each benchmark item slides over the documents as a window of its own length.  A
CGK random walk turns a window into a sequence in which few edits cause few
differing places, so bit-sampling hashes find windows near an item; candidates
are then aligned exactly.  Edits count in words, A-Z lower-cased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reamwise.llm.columns import arrow_column
from reamwise.llm.words import mix, split_words

#: Places sampled per hash, and hashes taken from one random walk.
SAMPLED, HASHES = 2, 8
MOST_WALKS = 16
#: Items up to this many times as long as another share a first test of where they may lie.
BAND = 1.3
#: Items whose tables are sent to the executors at once; more are handled in blocks.
BLOCK_ITEMS = 10_000

_LEAKS = T.ArrayType(T.StructType([T.StructField("item", T.LongType()), T.StructField("edits", T.LongType()),
                                   T.StructField("end_word", T.LongType())]))


def walk_hashes(windows: np.ndarray, walk: int) -> np.ndarray:
    """HASHES bit-sampling hashes of each row's CGK embedding under one random walk.

    At every step the embedding repeats the current word; a random function of
    step and word decides whether to move on to the next one.  Past the end it
    is padded.
    """
    rows, m = windows.shape
    rng = np.random.default_rng([walk, m])
    steps = 2 * m
    keys = rng.integers(1, 1 << 63, steps, dtype=np.uint64)
    places = np.sort(rng.integers(0, steps, (HASHES, SAMPLED)), axis=1)
    out = np.full((rows, HASHES), np.uint64(walk * 4096 + m))
    out += np.arange(HASHES, dtype=np.uint64) << np.uint64(40)
    padded = np.concatenate([windows, np.zeros((rows, 1), np.uint64)], axis=1)
    flat, base, at = padded.reshape(-1), np.arange(rows) * (m + 1), np.zeros(rows, np.int64)
    read: dict[int, list[int]] = {}
    for h, steps_read in enumerate(places.tolist()):
        for step in steps_read:
            read.setdefault(step, []).append(h)
    for step in range(max(read) + 1):
        word = flat[base + at]
        for h in read.get(step, ()):
            out[:, h] = (out[:, h] + word) * np.uint64(0xBF58476D1CE4E5B9)
        move = ((word ^ keys[step]) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(63)
        at = np.minimum(at + move.view(np.int64), m)
    return mix(out)


def edit_distances(items: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest word edits from each item to any part of its region, and where the best part ends."""
    ramp = np.arange(regions.shape[1] + 1)
    row = np.zeros((len(items), regions.shape[1] + 1), np.int64)
    for i in range(items.shape[1]):
        new = np.empty_like(row)
        new[:, 0] = i + 1
        new[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + (regions != items[:, i, None]))
        row = np.minimum.accumulate(new - ramp, axis=1) + ramp
    return row.min(axis=1), row.argmin(axis=1)


class Items:
    """Benchmark items as arrays, their hashes and the words they use."""

    def __init__(self, ids: list[int], texts: list[str | None], edits: float, recall: float, least_words: int):
        words = split_words(pa.array(texts, pa.string()))
        self.edits = edits
        by_size: dict[int, list[int]] = {}
        for k, size in enumerate(np.diff(words.first)):
            if size >= least_words:
                by_size.setdefault(int(size), []).append(k)
        self.groups = {m: (np.array([ids[k] for k in rows], np.int64),
                           np.stack([words.hash[words.first[k]:words.first[k] + m] for k in rows]))
                       for m, rows in by_size.items()}
        used = [w.reshape(-1) for _, w in self.groups.values()]
        self.vocabulary, uses = np.unique(np.concatenate(used or [np.zeros(0, np.uint64)]), return_counts=True)
        # Edits can take all but one of an item's (most edits + 1) rarest words, so a window near it holds one.
        rarest = [np.take_along_axis(w, np.argsort(uses[np.searchsorted(self.vocabulary, w)], axis=1, kind="stable")
                                     [:, :self.most_edits(m) + 1], axis=1).reshape(-1)
                  for m, (_, w) in self.groups.items()]
        self.telling = np.unique(np.concatenate(rarest or [np.zeros(0, np.uint64)]))
        self.walks = self._walks_for(recall)
        self.tables = {m: self._table(w) for m, (_, w) in self.groups.items()}

    def most_edits(self, m: int) -> int:
        return int(self.edits * m)

    def _table(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([walk_hashes(items, w).reshape(-1) for w in range(self.walks)])
        rows = np.tile(np.repeat(np.arange(len(items)), HASHES), self.walks)
        order = np.argsort(keys, kind="stable")
        return keys[order], rows[order]

    def _walks_for(self, recall: float) -> int:
        """Walks after which the wanted share of items, edited as much as allowed, is found."""
        rng = np.random.default_rng(7)
        tried = [(m, w[rng.integers(0, len(w), 20)]) for m, (_, w) in sorted(self.groups.items())]
        edited = []
        for m, items in tried:
            rows = []
            for item in items:
                seq = list(item)
                for _ in range(self.most_edits(m) // 2):
                    del seq[rng.integers(0, len(seq))]
                    seq.insert(rng.integers(0, len(seq) + 1), np.uint64(rng.integers(1, 1 << 62)))
                rows.append(seq)
            edited.append(np.array(rows, np.uint64))
        found = [np.zeros(len(x), bool) for x in edited]
        for walk in range(MOST_WALKS):
            for k, (_, items) in enumerate(tried):
                found[k] |= (walk_hashes(items, walk) == walk_hashes(edited[k], walk)).any(axis=1)
            if not found or np.concatenate(found).mean() >= recall:
                return walk + 1
        return MOST_WALKS


def _find(items: Items):
    """Function from texts to each text's matching items."""
    def among(some: np.ndarray) -> np.ndarray:
        bits = np.zeros(1 << 22, bool)
        bits[some & np.uint64((1 << 22) - 1)] = True
        return bits

    known, telling = among(items.vocabulary), among(items.telling)
    # Filler words around each document give its ends, and documents shorter than an item, windows too.  They count as
    # edits, and there is one more of them than any item allows, so no window reaches into two documents.
    filler = 1 + max(map(items.most_edits, items.groups), default=0)

    bands: dict[int, list[int]] = {}
    for m in sorted(items.groups):
        least = max(bands, default=0)
        bands.setdefault(least if least and m <= BAND * least else m, []).append(m)

    def windows_near(strange: np.ndarray, told: np.ndarray, document: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each item size, starts of the windows with few enough words that no item has, and a telling one.

        Items of similar size share one test of every place, by the shortest of
        them; only what passes it is tested for each size.
        """
        for least, sizes in bands.items():
            if len(document) < least:
                continue
            missing = strange[least:] - strange[:-least]
            near = np.flatnonzero(missing <= items.most_edits(sizes[-1]))
            for m in sizes:
                at = near[near + m <= len(document)]
                yield m, at[(strange[at + m] - strange[at] <= items.most_edits(m)) & (told[at + m] > told[at])]

    def work(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        # Each document's filler comes before it; the last one's end has its own.
        begin = words.first + filler * np.arange(1, len(words.first) + 1)
        document = np.repeat(np.arange(len(texts) + 1), np.append(np.diff(words.first), 0) + filler)
        real = np.arange(len(words.hash)) + filler * (words.document() + 1)
        value = np.zeros(len(document), np.uint64)
        value[real] = words.hash
        place = words.hash & np.uint64((1 << 22) - 1)
        foreign, tells = np.ones(len(value), bool), np.zeros(len(value), bool)
        foreign[real], tells[real] = ~known[place], telling[place]
        strange, told = (np.concatenate([[0], np.cumsum(x, dtype=np.int32)]).astype(np.int32) for x in (foreign, tells))
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for m, starts in windows_near(strange, told, document):
            if not len(starts):
                continue
            ids, rows = items.groups[m]
            keys, owner = items.tables[m]
            for at in range(0, len(starts), 20_000):
                some = starts[at:at + 20_000]
                windows = value[some[:, None] + np.arange(m)]
                pairs = []
                for walk in range(items.walks):
                    hashes = walk_hashes(windows, walk)
                    low, high = np.searchsorted(keys, hashes, "left"), np.searchsorted(keys, hashes, "right")
                    w, h = np.nonzero(high > low)
                    count = high[w, h] - low[w, h]
                    hit = np.repeat(low[w, h] - np.cumsum(count) + count, count) + np.arange(count.sum())
                    pairs.append(np.stack([some[np.repeat(w, count)], owner[hit]], axis=1))
                pairs = np.unique(np.concatenate(pairs), axis=0)
                for p in range(0, len(pairs), 5_000):
                    _align(value, begin, document, ids, rows, m, pairs[p:p + 5_000], found)
        out = [[] for _ in range(len(texts))]
        for (doc, item), (edits, end) in sorted(found.items()):
            out[doc].append({"item": item, "edits": edits, "end_word": end})
        return pa.array(out, pa.list_(pa.struct([("item", pa.int64()), ("edits", pa.int64()), ("end_word", pa.int64())])))

    def _align(value, begin, document, ids, rows, m, pairs, found) -> None:
        """Keep each document's best alignment with each item within the allowed edits."""
        most = items.most_edits(m)
        doc = document[pairs[:, 0]]
        places = pairs[:, 0, None] + np.arange(-most, m + most)
        inside = (places >= begin[doc][:, None]) & (places < begin[doc + 1][:, None] - filler)
        regions = np.where(inside, value[np.clip(places, 0, len(value) - 1)], np.uint64(0))
        edits, end = edit_distances(rows[pairs[:, 1]], regions)
        for k in np.flatnonzero(edits <= most):
            key = (int(doc[k]), int(ids[pairs[k, 1]]))
            at = int(pairs[k, 0] - most + end[k] - begin[doc[k]])
            found[key] = min(found.get(key, (most + 1, 0)), (int(edits[k]), at))

    return work


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2, recall: float = 0.99,
                    least_words: int = 5, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                    item_text: str = "text") -> DataFrame:
    """(doc id, item id, edits, end_word) of every benchmark item found in a document.

    An item is found where part of the document becomes the item with at most
    ``edits`` times its number of words inserted, deleted or replaced;
    ``end_word`` is the number of document words up to the end of that part.
    Hashing repeats until items edited that much are found with probability
    ``recall``; unedited ones always are.

    The benchmark is the query set: it goes to the executors in blocks of
    BLOCK_ITEMS items, and documents are neither shuffled nor joined.  Items with
    fewer than ``least_words`` words, or without text or id, match nothing, as do
    documents without words.  Repeated items and documents give repeated rows.
    """
    out = None
    for leaks in _leak_columns(benchmark, edits, recall, least_words, item_id, item_text):
        found = (docs.select(docs[id].alias("_doc"), F.explode(leaks(docs[text])).alias("_leak"))
                 .select(F.col("_doc").alias(id), F.col("_leak.item").alias(item_id), "_leak.edits", "_leak.end_word"))
        out = found if out is None else out.unionByName(found)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2, recall: float = 0.99,
                  least_words: int = 5, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """``docs`` without the documents in which :func:`benchmark_leaks` finds an item."""
    for leaks in _leak_columns(benchmark, edits, recall, least_words, item_id, item_text):
        docs = docs.where(F.size(leaks(docs[text])) == 0)
    return docs


def _leak_columns(benchmark: DataFrame, edits: float, recall: float, least_words: int, item_id: str, item_text: str):
    """For each block of items, the column function from a text to the items found in it."""
    items = benchmark.select(benchmark[item_id].cast("long").alias("item"), benchmark[item_text].alias("text")) \
        .where("item is not null and text is not null")
    blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        sent = benchmark.sparkSession.sparkContext.broadcast(
            Items([r.item for r in rows], [r.text for r in rows], edits, recall, least_words))
        yield arrow_column(_LEAKS, lambda sent=sent: _find(sent.value))
