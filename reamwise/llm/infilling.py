"""Fill-in-the-middle examples: texts cut in three and written in another order.

A model that reads prefix and suffix before the middle learns to fill gaps.  Cuts
fall between tokens (runs of letters, any other character) that are counted from
the text's start.  An indexable skip list over the tokens leads from a rank to its
place: every lane knows how many tokens and how many code points each of its steps
covers, so descending through the lanes finds a cut without a walk over the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reamwise.llm.columns import arrow_column
from reamwise.llm.words import mix, text_bytes

#: Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


class SkipList:
    """Places of items in a sequence, found by rank.

    ``size`` holds each item's code points.  Every lane keeps about a quarter of
    the nodes of the lane below.  A node knows how many items and how many code
    points lie between it and the next node of its lane.
    """

    def __init__(self, size: np.ndarray):
        # One empty item at the end, so that no rank leads past the last node.
        items, points = np.ones(len(size) + 1, np.int64), np.append(size.astype(np.int64), 0)
        height, below = _heights(len(items)), None
        self.lanes = [(items, points, below)]
        while len(items) > 4:
            keep = height >= len(self.lanes)
            keep[0] = True
            below = np.flatnonzero(keep)
            height, items, points = height[below], np.add.reduceat(items, below), np.add.reduceat(points, below)
            self.lanes.append((items, points, below))

    def code_points(self, ranks: np.ndarray) -> np.ndarray:
        """Code points before the item of each rank; all ranks descend through the lanes together."""
        left, passed, node = ranks.copy(), np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
        for items, points, below in reversed(self.lanes):
            going = np.flatnonzero(items[node] <= left)
            while len(going):
                left[going] -= items[node[going]]
                passed[going] += points[node[going]]
                node[going] += 1
                going = going[items[node[going]] <= left[going]]
            if below is not None:
                node = below[node]
        return passed


def _heights(n: int) -> np.ndarray:
    """How many lanes above the lowest each item reaches: one item in four goes one higher."""
    draw = (mix(np.arange(1, n + 1, dtype=np.uint64)) >> np.uint64(11)).astype(float) + 1
    return ((53 - np.log2(draw)) / 2).astype(np.int64)


def token_sizes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all tokens, text after text, and the number of each text's first token (and the end)."""
    data, begin = text_bytes(texts)
    lead, letter, edge = (data & 0xC0) != 0x80, _LETTER[data], np.zeros(len(data) + 1, bool)
    edge[begin] = True
    after_letter = np.append(False, letter)[:-1]
    start = np.flatnonzero(lead & (~letter | ~after_letter | edge[:-1]))
    size = np.add.reduceat(lead.astype(np.int64), start) if len(start) else np.zeros(0, np.int64)
    return size, np.searchsorted(start, begin)


_MADE = T.StructType([T.StructField("n", T.LongType()), T.StructField("prefix_chars", T.LongType()),
                      T.StructField("middle_chars", T.LongType()), T.StructField("text", T.StringType())])


def _rearranged(marks: tuple[str, str, str]):
    before_prefix, before_suffix, before_middle = marks

    def work(texts: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
        size, token = token_sizes(texts)
        n = np.diff(token)
        cuts = np.sort(np.stack([np.asarray(first) % (n + 1), np.asarray(second) % (n + 1)]), axis=0)
        places = SkipList(size).code_points((token[:-1] + np.vstack([np.zeros_like(n), cuts])).reshape(-1))
        start, low, high = places.reshape(3, -1)
        out = []
        for count, a, b, how, t in zip(n.tolist(), (low - start).tolist(), (high - start).tolist(), form.to_pylist(),
                                       texts.to_pylist()):
            if how == "plain":
                out.append((count, None, None, t))
                continue
            head, tail = before_prefix + t[:a], before_suffix + t[b:]
            out.append((count, a, b - a, (head + tail if how == "psm" else tail + head) + before_middle + t[a:b]))
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in out], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string()))],
            names=_MADE.fieldNames())
    return work


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20,
                   marks: tuple[str, str, str] = MARKS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with columns fim_text, fim_form, fim_tokens, prefix_chars and middle_chars.

    ``percent`` of the texts are cut at two random token ranks.  Their form is
    "psm" (prefix, suffix, middle) or, for ``suffix_first`` percent of them, "spm"
    (suffix, prefix, middle).  The others stay as they are ("plain"), as do empty
    texts and texts that contain a mark; they have no lengths.  :func:`original_text`
    undoes it.

    All draws depend only on ``seed`` and the id, so rows that repeat an id are cut
    by the same draws; a null id counts as an empty one.  Null texts count as empty.
    Columns of the same names are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id].cast("string"), F.lit(""))).cast("binary"), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(docs[text], F.lit(""))
    marked = F.lit(False)
    for mark in marks:
        marked |= F.contains(whole, F.lit(mark))
    form = (F.when((whole == "") | marked | (draw[2] % 100 >= percent), "plain")
            .when(draw[3] % 100 < suffix_first, "spm").otherwise("psm"))
    made = arrow_column(_MADE, lambda: _rearranged(marks))
    return (docs.withColumn("fim_form", form)
            .withColumn("_made", made(whole, draw[0], draw[1], F.col("fim_form")))
            .withColumns({"fim_text": F.col("_made.text"), "fim_tokens": F.col("_made.n"),
                          "prefix_chars": F.col("_made.prefix_chars"), "middle_chars": F.col("_made.middle_chars")})
            .drop("_made"))


def original_text(made: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text from which :func:`fill_in_middle` made ``made``."""
    part = F.split(made, "|".join(rf"\Q{m}\E" for m in marks), -1)
    return (F.when(form == "plain", made)
            .when(form == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))
