"""Importance resampling of documents towards a target distribution.

Word features are hashed into buckets.  A bucket that is more frequent in the
target texts than in the corpus has a positive gain, and a document's weight is the
sum of its features' gains.  With Gumbel noise added, the highest scores are a
random draw without replacement in proportion to the weights.

The draw needs exact ranks over all documents.  They come from parallel sorting by
regular sampling: every partition sorts its rows and offers keys at regular
intervals, these give splitters, rows move to the segment between two splitters and
are sorted there, and the counts of the segments before give the ranks.  Only
segments with drawn documents are moved and sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reamwise.llm.columns import arrow_column, slices
from reamwise.llm.tables import settle
from reamwise.llm.words import split_words

BUCKETS = 10_000
#: Rows of a segment, and the most segments; beyond their product, segments grow and Spark sorts them on disk.
SEGMENT_ROWS, MOST_SEGMENTS = 20_000, 5_000
#: Keys offered per segment.
OFFERS = 16

_GAP = np.ones(256, bool)
_GAP[48:58] = _GAP[65:91] = _GAP[97:123] = _GAP[128:] = False
_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _TABLE = np.where(_TABLE & 1, (_TABLE >> 1) ^ np.uint32(0xEDB88320), _TABLE >> 1)
#: Words longer than this many bytes get their checksum one by one.
_LONG = 48


def _checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray) -> np.ndarray:
    """crc32 of each byte range, carried on from the checksums ``before``."""
    crc, size = ~before, end - start
    going = np.flatnonzero(size <= _LONG)
    for k in range(_LONG):
        going = going[size[going] > k]
        if not len(going):
            break
        crc[going] = _TABLE[(crc[going] ^ data[start[going] + k]) & 0xFF] ^ (crc[going] >> 8)
    crc = ~crc
    for i in np.flatnonzero(size > _LONG):
        crc[i] = zlib.crc32(data[start[i]:end[i]], int(before[i]))
    return crc


def feature_buckets(texts: pa.Array, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every feature, and each text's number of words.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased;
    features are all runs of 1 to ``longest`` words, joined by one space.
    """
    words = split_words(texts, gap=_GAP)
    owner, crc = words.document(), np.zeros(len(words.start), np.uint32)
    buckets, owners = [], []
    for n in range(longest):
        # ``crc`` holds the runs of n words from each word on; the next word makes them n + 1 long.
        whole = np.flatnonzero(owner[:max(len(owner) - n, 0)] == owner[n:])
        crc = crc[whole]
        if n:
            crc = _checksums(np.array([32], np.uint8), np.zeros(len(crc), np.int64), np.ones(len(crc), np.int64), crc)
        last = whole + n
        run = np.zeros(len(owner), np.uint32)
        run[whole] = _checksums(words.data, words.start[last], words.end[last], crc)
        buckets.append(run[whole] % BUCKETS)
        owners.append(owner[whole])
        crc = run
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners), np.diff(words.first)


def bucket_counts(texts: DataFrame, longest: int = 1, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends its sums only."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                total += np.bincount(feature_buckets(batch.column(0).slice(a, b - a), longest)[0], minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    sums = (texts.select(texts[text].alias("text")).where("text is not null").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))
    for bucket, n in sums.collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the corpus, one feature added to each."""
    all_corpus, all_target = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(((t + 1) * (all_corpus + BUCKETS)) / ((s + 1) * (all_target + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


_WEIGHED = T.StructType([T.StructField(n, T.LongType()) for n in ("n_words", "n_features", "weight")])


def _weights(gains: np.ndarray, longest: int):
    def work(texts: pa.Array) -> pa.Array:
        bucket, owner, n_words = feature_buckets(texts, longest)
        weight = np.zeros(len(texts), np.int64)
        np.add.at(weight, owner, gains[bucket])
        return pa.StructArray.from_arrays([pa.array(n_words), pa.array(np.bincount(owner, minlength=len(texts))),
                                           pa.array(weight)], names=_WEIGHED.fieldNames())
    return work


def _segment(splitters: list[tuple[int, int]]):
    """Number of splitters that come before a (score, id), in falling order of score and rising order of id."""
    score, id = (np.array(x, np.int64) for x in (zip(*splitters) if splitters else ((), ())))

    def work(scores: pa.Array, ids: pa.Array) -> pa.Array:
        s, i = np.asarray(scores), np.asarray(ids)
        # Splitters sort before equal keys, so equal keys share a segment.
        order = np.lexsort((np.repeat([0, 1], [len(score), len(s)]), np.append(id, i), -np.append(score, s)))
        before = np.empty(len(order), np.int64)
        before[order] = np.cumsum(order < len(score))
        return pa.array(before[len(score):])
    return work


def ranked_draw(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` (id, score, eligible and more) with the rank of every drawn row: 1 for the highest score.

    Of N eligible rows, floor(N * percent / 100) are drawn; ties go to the smaller
    id, then to the smaller values of the other columns.  All other ranks are null.
    """
    able = scored.where("eligible")
    total = able.count()
    drawn, segments = total * percent // 100, min(max(total // SEGMENT_ROWS, 1), MOST_SEGMENTS)

    tie = F.coalesce("id", F.lit(-(1 << 63)))
    # Sorted runs offer every interval-th row; Spark numbers the rows of a partition from a multiple of 2^33.
    interval = max(total // (segments * OFFERS), 1)
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    offered = [] if segments == 1 else (
        able.select("score", tie.alias("id")).sortWithinPartitions(F.desc("score"), F.asc("id")).withColumn("place", place)
        .where(F.col("place") % interval == interval // 2).select("score", "id").collect())
    offered = sorted(((r.score, r.id) for r in offered), key=lambda r: (-r[0], r[1]))
    splitters = [offered[len(offered) * k // segments] for k in range(1, segments)] if offered else []

    placed = able.withColumn("segment", arrow_column(T.LongType(), lambda: _segment(splitters))("score", tie))
    size = dict(placed.groupBy("segment").count().collect())
    before = {s: sum(n for other, n in size.items() if other < s) for s in size}
    needed = {s: n for s, n in before.items() if n < drawn}
    last = max(needed, default=-1)

    order = Window.partitionBy("segment").orderBy(
        F.desc("score"), F.asc("id"), *[c for c in scored.columns if c not in ("score", "id")])
    offset = F.create_map(*[F.lit(x) for pair in (needed or {-1: 0}).items() for x in pair]).cast("map<bigint,bigint>")
    rank = offset[F.col("segment")] + F.row_number().over(order)
    top = placed.where(F.col("segment") <= last).withColumn("rank", F.when(rank <= drawn, rank))
    rest = placed.where(F.col("segment") > last).drop("segment").unionByName(scored.where("not eligible"))
    return top.drop("segment").unionByName(rest.withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             seed: int = 2024, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, n_features, weight, score and rank among the drawn ones (null: not drawn).

    ``percent`` of the documents with at least ``least_words`` words are drawn, so
    that they resemble the texts of ``target`` (column ``text``).  Draws depend only
    on ``seed`` and the id, which must be an integer.

    Null and empty texts have no features, weight 0, and are not drawn unless
    ``least_words`` is 0.  Null ids share one random draw and win ties.  Rows that
    repeat an id are documents of their own.  If ``target`` is empty, all its shares
    count as equal.  Other columns are ignored.
    """
    plain = docs.select(docs[id].cast("long").alias("id"), docs[text].alias("text"))
    gains = bucket_gains(bucket_counts(plain, longest), bucket_counts(target, longest, text))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = plain.select("id", noise.alias("noise"),
                           arrow_column(_WEIGHED, lambda: _weights(gains, longest))("text").alias("w"))
    scored = settle(weighed.select("id", "w.n_features", "w.weight", (F.col("w.weight") + F.col("noise")).alias("score"),
                                   (F.col("w.n_words") >= least_words).alias("eligible")), "scored")
    return ranked_draw(scored, percent).select(F.col("id").alias(id), "n_features", "weight", "score", "rank")
