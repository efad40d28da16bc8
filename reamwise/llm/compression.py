"""Quality of texts from how well they compress with good and with bad examples.

Two zstandard dictionaries are built, one from good and one from bad texts.  A
text that compresses better with the good one resembles good texts; the
difference in compressed size, over the plain size, becomes a calibrated score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reamwise.llm.columns import arrow_column
from reamwise.llm.logistic import fit_logistic, sigmoid

DICTIONARY_BYTES = 1_000_000
#: Texts are compressed in pieces of this size, so a dictionary counts throughout a long text.
PIECE_BYTES = 2_000
LEVEL = 3


@dataclass
class CompressionModel:
    """Dictionaries of good and bad text, and the calibration of their size difference."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float


class _Meter:
    def __init__(self, good: bytes, bad: bytes):
        import zstandard

        self.packers = [zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_dict_id=False,
                                                 dict_data=_prepared(zstandard.ZstdCompressionDict(
                                                     d, dict_type=zstandard.DICT_TYPE_RAWCONTENT)))
                        for d in (good, bad)]

    def difference(self, text: bytes) -> float:
        """How many bytes the good dictionary saves over the bad one, per byte of text."""
        good, bad = (sum(len(p.compress(text[a:a + PIECE_BYTES])) for a in range(0, len(text), PIECE_BYTES))
                     for p in self.packers)
        return (bad - good) / max(len(text), 1)


def _prepared(dictionary):
    dictionary.precompute_compress(level=LEVEL)
    return dictionary


def _dictionary(texts: list[bytes]) -> bytes:
    """Pieces of many texts end to end; zstandard refers to them as if they stood before the text."""
    share = max(DICTIONARY_BYTES // max(len(texts), 1), 200)
    return b"\n".join(t[len(t) // 3:len(t) // 3 + share] for t in texts)[:DICTIONARY_BYTES] or b" " * 8


def fit_compression_model(sample: list[tuple[str, int, float]]) -> CompressionModel:
    """Build the dictionaries from one half of (text, 1 for good, weight) triples and calibrate on the other."""
    rows = [(t.encode(), y, w) for t, y, w in sample]
    build, rest = rows[::2], rows[1::2]
    good, bad = (_dictionary([t for t, y, _ in build if y == label]) for label in (1, 0))
    if len({y for _, y, _ in rest}) < 2:
        share = sum(y * w for _, y, w in rows) / max(sum(w for _, _, w in rows), 1)
        return CompressionModel(good, bad, 0.0, 40 * (2 * share - 1))
    meter = _Meter(good, bad)
    x = np.array([[100 * meter.difference(t)] for t, _, _ in rest])
    w, intercept = fit_logistic(x, np.array([float(y) for _, y, _ in rest]), np.array([v for _, _, v in rest]),
                                penalty=1e-6, steps=1500)
    return CompressionModel(good, bad, 100 * float(w[0]), intercept)


def score_quality(docs: DataFrame, model: CompressionModel, text: str = "text", score: str = "quality_score") -> DataFrame:
    """``docs`` with column ``score``: the probability (0 to 1) that the text is a good one.

    Null and empty texts resemble neither side and get the score of a zero
    difference.  Texts are compressed whole; a column of the same name is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        m = sent.value
        meter = _Meter(m.good, m.bad)

        def work(texts: pa.Array) -> pa.Array:
            x = np.array([meter.difference(t or b"") for t in texts.cast(pa.binary()).to_pylist()], float)
            return pa.array(sigmoid(m.slope * x + m.intercept))
        return work

    return docs.withColumn(score, arrow_column(T.DoubleType(), start)(docs[text]))
