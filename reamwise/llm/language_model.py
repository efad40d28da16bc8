"""Scoring texts with a hashed maximum-entropy language model.

A word's probability is that of its class given the words before it, times that
of the word within its class.  The class distribution is a softmax over hashed
n-gram and skip features.  It starts from how often each class follows each
feature and is trained by gradient updates; both are summed over all partitions
of the corpus before the weights change, so that the model does not depend on how
the corpus is partitioned.  Word counts come from the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reamwise.llm.columns import arrow_column, slices
from reamwise.llm.lookup import Lookup
from reamwise.llm.tables import settle
from reamwise.llm.words import mix, split_words

END = np.uint64(0x5851F42D4C957F2D)
#: Class 0 is the end of a text, the next ones are the most frequent words', the rest are told apart by word endings.
CLASSES, OWN = 64, 32
FEATURE_ROWS = 1 << 14
#: Features of every token.
FEATURES = 4
STEP_TOKENS = 4_096
#: Gradient updates, each from its own share of the documents.
UPDATES = 2
#: Share of what a feature tells about the class that the first weights keep, as features overlap.
FIRST_SHARE = 0.3
#: Expected tokens added to those of a feature and class, so that rare ones move little.
CALM = 10.0
#: Length of an update; 1 is the step that never makes the fit worse.
RATE = 2.0
#: Words with at least this share of all tokens are sent to every executor; there can be no more than its inverse.
FREQUENT = 1e-6


@dataclass
class Tokens:
    """Tokens of consecutive texts: hash, ending class, text, and place in the text."""

    hash: np.ndarray
    ending: np.ndarray
    text: np.ndarray
    place: np.ndarray


def tokens_of(texts: pa.Array) -> Tokens:
    """The words of every text (A-Z lower-cased), each text followed by an end token."""
    words = split_words(texts)
    size = np.diff(words.first) + 1
    text = np.repeat(np.arange(len(size)), size)
    last = np.cumsum(size) - 1
    inner = np.ones(len(text), bool)
    inner[last] = False
    value, ending = np.full(len(text), END), np.zeros(len(text), np.int64)
    value[inner] = words.hash
    tail = words.data[words.end - 1].astype(np.uint64) << np.uint64(8)
    tail |= words.data[np.maximum(words.end - 2, words.start)]
    ending[inner] = OWN + (mix(tail) % np.uint64(CLASSES - OWN)).astype(np.int64)
    return Tokens(value, ending, text, np.arange(len(text)) - np.repeat(last + 1 - size, size))


class Classes:
    """The class of every token, given the most frequent words."""

    def __init__(self, own: np.ndarray):
        self.own = Lookup(own, np.arange(1, len(own) + 1), 0)

    def of(self, tokens: Tokens) -> np.ndarray:
        own = self.own.get(tokens.hash)
        return np.where(own > 0, own, tokens.ending)


def features(tokens: Tokens, kind: np.ndarray) -> np.ndarray:
    """Rows of the weight table for every token: word before, word before that, and classes of the last four."""
    def back(x: np.ndarray, n: int, none) -> np.ndarray:
        out = np.full(len(x), none, x.dtype)
        out[n:] = x[:-n] if len(x) > n else x[:0]
        return np.where(tokens.place >= n, out, none)

    classes = [back(kind, n, 0).astype(np.uint64) for n in (1, 2, 3, 4)]
    told = [back(tokens.hash, 1, END), back(tokens.hash, 2, END) + np.uint64(1),
            classes[0] * np.uint64(CLASSES) + classes[1], classes[2] * np.uint64(CLASSES) + classes[3]]
    return np.stack([(mix(t + np.uint64(n << 40)) % np.uint64(FEATURE_ROWS)).astype(np.int64)
                     for n, t in enumerate(told)], axis=1)


def class_chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Softmax over the classes for every token's feature rows."""
    z = weights[rows[:, 0]]
    for k in range(1, rows.shape[1]):
        z += weights[rows[:, k]]
    z -= z.max(axis=1, keepdims=True)
    np.exp(z, out=z)
    z /= z.sum(axis=1, keepdims=True)
    return z


def add_by_row(sums: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add every token's values to those of each of its feature rows."""
    for k in range(rows.shape[1]):
        # Rows fit in 16 bits, for which numpy sorts by radix.
        order = np.argsort(rows[:, k].astype(np.uint16), kind="stable")
        found = rows[order, k]
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        sums[found[first]] += np.add.reduceat(values[order], first, axis=0)


def _sum_over_tokens(texts: DataFrame, own: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Tokens of each feature row and class; with ``weights``, how many more of them the model expects than there are."""
    sent = texts.sparkSession.sparkContext.broadcast((own, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, weights = sent.value
        classes, sums = Classes(own), np.zeros((FEATURE_ROWS, CLASSES))
        for batch in batches:
            column = batch.column(0)
            for a, b in slices(column):
                tokens = tokens_of(column[a:b])
                kind = classes.of(tokens)
                rows = features(tokens, kind)
                if weights is None:
                    cells = (rows * CLASSES + kind[:, None]).reshape(-1)
                    sums += np.bincount(cells, minlength=sums.size).reshape(sums.shape)
                    continue
                for at in range(0, len(kind), STEP_TOKENS):
                    some, wanted = rows[at:at + STEP_TOKENS], kind[at:at + STEP_TOKENS]
                    slope = class_chances(weights, some)
                    slope[np.arange(len(wanted)), wanted] -= 1
                    add_by_row(sums, some, slope)
        at = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(at.astype(np.int32))] + [pa.array(sums[at, c].astype(np.float32)) for c in range(CLASSES)],
            names=["row"] + [f"s{c}" for c in range(CLASSES)])

    schema = "row int, " + ", ".join(f"s{c} float" for c in range(CLASSES))
    table = texts.mapInArrow(run, schema).groupBy("row").agg(*[F.sum(f"s{c}").alias(f"s{c}") for c in range(CLASSES)]).toArrow()
    out = np.zeros((FEATURE_ROWS, CLASSES))
    if table.num_rows:
        out[table.column("row").to_numpy()] = np.stack([table.column(f"s{c}").to_numpy() for c in range(CLASSES)], axis=1)
    return out


def train_weights(texts: DataFrame, own: np.ndarray) -> np.ndarray:
    """Weights of the class model: one row per hashed feature, one column per class.

    An update divides each weight's slope by the tokens expected there and by the
    number of features, which share the correction among them.
    """
    seen = _sum_over_tokens(texts, own)
    common = (seen.sum(axis=0) + 1) / (seen.sum() + CLASSES)
    told = (seen + CALM * common) / (seen.sum(axis=1, keepdims=True) + CALM)
    weights = np.log(common) / FEATURES + FIRST_SHARE * np.log(told / common)
    for turn in range(UPDATES):
        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(UPDATES)) == turn)
        slope = _sum_over_tokens(share, own, weights.astype(np.float32))
        expected = np.maximum(seen / UPDATES + slope, 0)
        weights -= np.clip(slope / (FEATURES * (expected + CALM)) * RATE, -1, 1)
    return weights.astype(np.float32)


@dataclass
class LanguageModel:
    """Word counts of the whole training corpus (a table) and what every executor needs to score texts."""

    counts: DataFrame
    tokens: int
    distinct: int
    own: np.ndarray
    frequent: np.ndarray
    frequent_counts: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    weights: np.ndarray


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """(hash, ending, n) of every distinct token, end tokens included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                tokens = tokens_of(batch.column(0)[a:b])
                value, first, n = np.unique(tokens.hash, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value.view(np.int64)), pa.array(tokens.ending[first].astype(np.int32)), pa.array(n)],
                    names=["hash", "ending", "n"])

    parts = docs.select(text).mapInArrow(run, "hash long, ending int, n long")
    return parts.groupBy("hash", "ending").agg(F.sum("n").alias("n"))


def train_language_model(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Train on all texts of ``docs``; null texts count as empty."""
    docs = docs.select(F.coalesce(text, F.lit("")).alias("text"))
    counts = settle(count_tokens(docs), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("hash") != int(END.view(np.int64))).orderBy(F.desc("n"), "hash").limit(OWN - 1).toArrow()
    own = top.column("hash").to_numpy().view(np.uint64)
    frequent = counts.where(F.col("n") >= max(1, FREQUENT * total)).select("hash", "n").toArrow()
    frequent_hash, frequent_n = frequent.column("hash").to_numpy().view(np.uint64), frequent.column("n").to_numpy()
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for ending, n, words in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        class_tokens[ending], class_words[ending] = n, words
    for k, (ending, n) in enumerate(zip(top.column("ending").to_pylist(), top.column("n").to_pylist()), 1):
        class_tokens[[k, ending]] += n, -n
        class_words[[k, ending]] += 1, -1
    weights = train_weights(docs, own)
    return LanguageModel(counts, int(total), int(distinct), own, frequent_hash, frequent_n, class_tokens, class_words, weights)


_SCORED = T.StructType([
    T.StructField("tokens", T.LongType()), T.StructField("known", T.LongType()), T.StructField("counted", T.DoubleType()),
    T.StructField("context", T.DoubleType()), T.StructField("rare", T.ArrayType(T.LongType()))])


def score_texts(docs: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, n_tokens, n_known, base_score and score.

    ``score`` is the model's log10 probability of the text with its end;
    ``base_score`` that of the words' frequencies alone, with one added to each
    count.  ``n_known`` counts tokens that the training corpus has.

    Counts of frequent words are at hand in every task; the others are joined
    from the counts table.  Null and empty texts are an end token.  Rows that
    repeat an id and a null id are scored like any other.
    """
    sent = docs.sparkSession.sparkContext.broadcast(
        (model.own, model.frequent, model.frequent_counts, model.class_tokens + model.class_words + 1, model.weights))

    def start():
        own, frequent, counts, space, weights = sent.value
        classes, table = Classes(own), Lookup(frequent, counts, 0)

        def work(texts: pa.Array) -> pa.Array:
            tokens, n = tokens_of(texts), len(texts)
            kind, count = classes.of(tokens), table.get(tokens.hash)
            context = -np.log10(space[kind])
            rows = features(tokens, kind)
            for at in range(0, len(kind), STEP_TOKENS):
                some = slice(at, at + STEP_TOKENS)
                chance = class_chances(weights, rows[some])[np.arange(len(kind[some])), kind[some]]
                context[some] += np.log10(np.maximum(chance, 1e-30))
            rare = count == 0
            ends = np.concatenate([[0], np.cumsum(np.bincount(tokens.text[rare], minlength=n))]).astype(np.int32)
            per_text = lambda x: pa.array(np.bincount(tokens.text, weights=x, minlength=n))
            return pa.StructArray.from_arrays([
                pa.array(np.bincount(tokens.text, minlength=n)), pa.array(np.bincount(tokens.text[~rare], minlength=n)),
                per_text(np.log10(count + 1.0)), per_text(context),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens.hash[rare].view(np.int64)))],
                names=_SCORED.fieldNames())
        return work

    body = F.coalesce(docs[text], F.lit(""))
    scored = settle(docs.select(docs[id].alias("id"), F.monotonically_increasing_id().alias("row"),
                                arrow_column(_SCORED, start)(body).alias("s")).select("id", "row", "s.*"), "scored")
    rare = (scored.select("row", F.explode("rare").alias("hash")).join(model.counts.select("hash", "n"), "hash")
            .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_counted")))
    counted = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    plain = float(np.log10(model.tokens + model.distinct + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id), F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (counted - F.col("tokens") * plain).alias("base_score"), (counted + F.col("context")).alias("score"))
