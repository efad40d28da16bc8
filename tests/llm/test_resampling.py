"""Importance resampling against a plain recount of features, scores and ranks."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from reamwise.llm import resampling
from reamwise.llm.resampling import BUCKETS, ranked_draw, resample

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, weight string, segment string"


def features(text: str | None, longest: int) -> list[int]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % BUCKETS
            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs: list[tuple], target: list[str | None], longest: int, percent: int) -> dict[int, tuple]:
    s = Counter(b for _, t in docs for b in features(t, longest))
    t = Counter(b for x in target for b in features(x, longest))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS))))
            for b in range(BUCKETS)]
    out, able = {}, []
    for id, text in docs:
        found = features(text, longest)
        u = (int(hashlib.sha256(f"2024:{id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(gain[b] for b in found)
        out[id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None]
        if len(features(text, 1)) >= 20:
            able.append(id)
    for i, id in enumerate(sorted(able, key=lambda i: (-out[i][2], i))[:len(able) * percent // 100], 1):
        out[id][3] = i
    return out


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 50), (1, 0), (1, 100)])
def test_draw_equals_a_plain_recount(spark, monkeypatch, longest, percent):
    # Small segments, so that the sorted runs need many splitters.
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", 20)
    rng = random.Random(3)
    vocabulary = ["Alpha", "beta", "GAMMA", "née", "中文", "x1", "12", "w" * 60, "Éa"]
    texts = [None, "", "--- !", "one", "a b " * 30_000]
    texts += [rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(400)]
    docs = list(enumerate(texts))
    target = ["alpha alpha née x1", None, "", "中文 12"]
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], SCHEMA).repartition(5)
    found = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest=longest).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found} == expected(docs, target, longest, percent)


def test_ranks_of_ties_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", 7)
    rows = [(i % 40 if i % 9 else None, 5 if i < 60 else i, i != 3) for i in range(100)]
    drawn = ranked_draw(spark.createDataFrame(rows, "id long, score long, eligible boolean").repartition(4), 80).collect()
    able = sorted((r for r in rows if r[2]), key=lambda r: (-r[1], r[0] is not None, r[0]))
    assert sorted((r.rank, r.score, r.id) for r in drawn if r.rank) == [(i + 1, r[1], r[0]) for i, r in enumerate(able[:79])]
    assert len(drawn) == 100


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words", None, None), (None, None, None, None)], SCHEMA)
    none = docs.limit(0).select("text")
    assert resample(docs.limit(0), none).collect() == []
    assert {(r.doc_id, r.rank) for r in resample(docs, none).collect()} == {(1, None), (None, None)}
