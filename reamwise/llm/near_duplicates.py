"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are compared as sets of word shingles.  Copies with equal sets are
collapsed first.  Banded signatures propose candidate pairs; each pair's
signatures are compared a batch at a time and the pair is dropped as soon as
the posterior probability that its similarity reaches the threshold falls below
a chosen miss probability.  What survives is verified on the full sets.

No group of copies is expanded into pairs: every band bucket links its members
to one pivot.  Members that stay apart from each other after that (different
components in one bucket) are compared in blocks, so no link is lost, and only
links that join components leave a block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reamwise.llm.columns import arrow_column
from reamwise.llm.components import connected_components
from reamwise.llm.tables import settle
from reamwise.llm.words import Words, mix, split_words, window_hashes

#: 32 bands of 5 hashes miss a pair of similarity 0.8 with a probability of 3 in a million.
BANDS, ROWS = 32, 5
BATCH = 16
MISS = 1e-7
#: Members of a block; a text counts once more for every WEIGHT_BYTES it has.
BLOCK, WEIGHT_BYTES = 256, 16_384
#: Shingles whose holders are compared in one matrix.
ITEMS_AT_ONCE = 4_096

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).reshape(2, -1)
_FACTOR, _SHIFT = _SEEDS[0] | np.uint64(1), _SEEDS[1]


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Each document's distinct shingles of ``width`` words, as sorted hashes.

    A text with fewer words has its whole sequence as its only shingle, one
    without words an empty set.
    """
    value = window_hashes(words.hash, width)
    out = []
    for a, b in zip(words.first, words.first[1:]):
        if b - a >= width:
            out.append(np.unique(value[a:b - width + 1]))
        else:
            out.append(window_hashes(words.hash[a:b], int(b - a)) if b > a else value[:0])
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash signature: the smallest value of each hash function over the set."""
    low = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(low, ((shingles[at:at + 2048, None] ^ _SHIFT) * _FACTOR).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def least_matches(hashes: int, similarity: float, miss: float) -> int:
    """Fewest equal hashes among ``hashes`` with which a pair may still reach ``similarity``.

    Under a uniform prior, the posterior probability of reaching the threshold
    after m matches is that of at most m successes in ``hashes + 1`` trials.
    """
    total = 0.0
    for m in range(hashes + 1):
        total += math.comb(hashes + 1, m) * similarity ** m * (1 - similarity) ** (hashes + 1 - m)
        if total >= miss:
            return m
    return hashes


def _still_similar(a: np.ndarray, b: np.ndarray, bounds: list[tuple[int, int]]) -> np.ndarray:
    """Indices of the signature pairs that no batch rules out."""
    left, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for n, least in bounds:
        matches = matches + (a[left, n - BATCH:n] == b[left, n - BATCH:n]).sum(axis=1)
        going = matches >= least
        left, matches = left[going], matches[going]
    return left


_SKETCH = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("k1", T.LongType()), T.StructField("k2", T.LongType()),
    T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("signature", T.BinaryType())])


def _sketch(width: int):
    def start():
        def work(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(split_words(texts), width)
            n = np.array([len(s) for s in sets], np.int64)
            k1 = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
            k2 = np.array([np.bitwise_xor.reduce(mix(s)) if len(s) else 0 for s in sets], np.uint64)
            signs = np.array([signature(s) for s in sets], np.uint32).reshape(len(sets), BANDS * ROWS)
            keys = signs.reshape(len(sets), BANDS, ROWS).astype(np.uint64)
            key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS)).copy()
            for r in range(ROWS):
                key = mix(key * np.uint64(31) + keys[:, :, r])
            ends = np.arange(0, len(sets) * BANDS + 1, BANDS, dtype=np.int32)
            return pa.StructArray.from_arrays(
                [pa.array(n), pa.array(k1.view(np.int64)), pa.array(k2.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(key.reshape(-1).view(np.int64))),
                 pa.array([s.tobytes() for s in signs], pa.binary())], names=_SKETCH.fieldNames())
        return work
    return arrow_column(_SKETCH, start)


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), BANDS * ROWS)


def _bounds(percent: int, miss: float) -> list[tuple[int, int]]:
    return [(n, least_matches(n, percent / 100, miss)) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]


def _plausible(percent: int, miss: float):
    """Whether two signatures may belong to a pair of at least the wanted similarity."""
    def start():
        bounds = _bounds(percent, miss)

        def work(a: pa.Array, b: pa.Array) -> pa.Array:
            out = np.zeros(len(a), bool)
            out[_still_similar(_signatures(a), _signatures(b), bounds)] = True
            return pa.array(out)
        return work
    return arrow_column(T.BooleanType(), start)


def _confirmed(width: int, percent: int):
    """Whether the full shingle sets of two texts reach the similarity."""
    def start():
        def work(a: pa.Array, b: pa.Array) -> pa.Array:
            out = []
            for x, y in zip(shingle_sets(split_words(a), width), shingle_sets(split_words(b), width)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                out.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            return pa.array(out, pa.bool_())
        return work
    return arrow_column(T.BooleanType(), start, 1 << 20)


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many items each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    item = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    out = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(item[-1]) + 1 if len(item) else 0, ITEMS_AT_ONCE):
        a, b = np.searchsorted(item, [first, first + ITEMS_AT_ONCE])
        holds = np.zeros((len(sets), ITEMS_AT_ONCE), np.float32)
        holds[owner[a:b], item[a:b] - first] = 1
        out += holds @ holds.T
    return out.astype(np.int64)


def joining_links(component: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Which of the pairs (rows of positions) join two components that the ones before leave apart."""
    root = {c: c for c in component.tolist()}

    def top(c: int) -> int:
        while root[c] != c:
            root[c] = c = root[root[c]]
        return c

    out = np.zeros(len(pairs), bool)
    for n, (a, b) in enumerate(component[pairs].tolist()):
        a, b = top(a), top(b)
        if a != b:
            root[a], out[n] = b, True
    return out


def _links_apart(members: DataFrame, firsts: DataFrame, texts: DataFrame, width: int, percent: int, miss: float) -> DataFrame:
    """Links (a, b) that join different components with members in one bucket.

    ``members``: key, id, component, weight.  In each bucket the members outside
    its largest component meet all others in blocks of bounded weight, each pair of
    blocks in a group of its own.  There, signatures rule out most pairs and full
    sets decide the rest, and only links that join components are returned: fewer
    than a block has members, however many pairs are similar.  Signatures and texts
    are fetched only for buckets with several components.
    """
    sizes = members.groupBy("key", "component").agg(F.sum("weight").alias("weight"))
    buckets = (sizes.groupBy("key").agg(F.max_by("component", F.struct("weight", "component")).alias("largest"),
                                        F.sum("weight").alias("all"), F.max("weight").alias("most"), F.count("*").alias("parts"))
               .where("parts > 1")
               .select("key", "largest", F.ceil(F.col("all") / BLOCK).alias("n_all"),
                       F.ceil((F.col("all") - F.col("most")) / BLOCK).alias("n_some")))
    rows = (settle(members.join(buckets, "key"), "apart-members")
            .join(firsts.select("id", "signature"), "id").join(texts.select("id", "text"), "id"))

    def dealt(df: DataFrame, own: str, own_count: str, other: str, other_count: str, some: bool) -> DataFrame:
        return df.select("key", F.pmod(F.xxhash64("id"), own_count).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1)).alias(other),
                         F.lit(some).alias("some"), "id", "component", "signature", "text")

    met = (dealt(rows.where("component != largest"), "x", "n_some", "y", "n_all", True)
           .unionByName(dealt(rows, "y", "n_all", "x", "n_some", False)))
    bounds = _bounds(percent, miss)

    def compare(group: pa.Table) -> pa.Table:
        some, id, component = (np.asarray(group.column(c)) for c in ("some", "id", "component"))
        signs, others, pairs = _signatures(group.column("signature")), np.flatnonzero(~some), []
        for k in np.flatnonzero(some):
            at = others[component[others] != component[k]]
            at = at[_still_similar(np.broadcast_to(signs[k], (len(at), signs.shape[1])), signs[at], bounds)]
            pairs.append(np.stack([np.full(len(at), k), at], axis=1))
        pairs = np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)
        if len(pairs):
            used, place = np.unique(pairs, return_inverse=True)
            place = place.reshape(-1, 2)
            sets = shingle_sets(split_words(group.column("text").take(pa.array(used)).combine_chunks()), width)
            both, n = common_counts(sets)[place[:, 0], place[:, 1]], np.array([len(s) for s in sets])[place]
            pairs = pairs[(both > 0) & (100 * both >= percent * (n.sum(axis=1) - both))]
            pairs = pairs[joining_links(component, pairs)]
        ends = np.sort(id[pairs], axis=1).reshape(-1, 2)
        return pa.table({"a": pa.array(ends[:, 0], pa.int64()), "b": pa.array(ends[:, 1], pa.int64())})

    return met.groupBy("key", "x", "y").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text",
                    miss: float = MISS) -> DataFrame:
    """One row per document: its set size, the component of linked documents it is in, and whether it stays.

    Two documents are linked when their sets of ``width``-word shingles (A-Z
    lower-cased) have a Jaccard similarity of at least ``percent`` / 100.
    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    that document.  ``id`` must be an integer column.

    Null and empty texts have no shingles and are linked with nothing.  A null
    id is its own component, null, and is kept.  Rows that repeat an id count as
    one document of the group and share its fate.  Other columns are ignored.
    """
    plain = docs.select(docs[id].cast("long").alias("id"), docs[text].alias("text"))
    sketches = settle(plain.withColumn("s", _sketch(width)("text")).select("id", "s.*"), "sketches")
    filled = sketches.where("n > 0 and id is not null")
    copies = ["n", "k1", "k2"]
    classes = settle(filled.groupBy(*copies).agg(F.min("id").alias("first")), "classes")
    firsts = settle(filled.join(classes.select(F.col("first").alias("id"), *copies), ["id", *copies], "left_semi")
                    .select("id", "bands", "signature").dropDuplicates(["id"]), "firsts")

    banded = firsts.select("id", F.explode("bands").alias("key"))
    pivots = banded.groupBy("key").agg(F.min("id").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    shared = settle(banded.join(pivots, "key"), "buckets")
    # Only documents that share a bucket are looked at again. While their ids can be broadcast, no text is moved to find them.
    ids = settle(shared.select("id").distinct(), "sharing")
    texts = settle(plain.join(ids, "id")
                   .withColumn("weight", 1 + F.floor(F.octet_length("text") / WEIGHT_BYTES)), "texts")
    candidates = shared.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    found = connected_components(_links(candidates, firsts, texts, width, percent, miss))

    labelled = (shared.where("size > 2").select("key", "id").join(found, F.col("id") == F.col("node"), "left")
                .select("key", "id", F.coalesce("component", "id").alias("component")))
    weights = texts.groupBy("id").agg(F.sum("weight").alias("weight"))
    more = settle(_links_apart(labelled.join(weights, "id"), firsts, texts, width, percent, miss), "apart")
    if not more.isEmpty():
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                     .unionByName(more))

    return (sketches.join(classes, copies, "left")
            .join(found, F.col("first") == F.col("node"), "left")
            .select(F.col("id").alias(id), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "first", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id), F.lit(True))))


def _links(pairs: DataFrame, firsts: DataFrame, texts: DataFrame, width: int, percent: int, miss: float) -> DataFrame:
    """The candidate pairs that pass the signature test and the exact one."""
    signs = firsts.select("id", "signature")
    plausible = settle(pairs.join(signs.toDF("a", "sa"), "a").join(signs.toDF("b", "sb"), "b")
                       .where(_plausible(percent, miss)("sa", "sb")).select("a", "b"), "plausible")
    words = texts.select("id", "text")
    return (plausible.join(words.toDF("a", "ta"), "a").join(words.toDF("b", "tb"), "b")
            .where(_confirmed(width, percent)("ta", "tb")).select("a", "b"))
