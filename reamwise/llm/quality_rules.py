"""Quality rules for documents: repetition and size rules, and a line labeller.

A linear-chain conditional random field labels every line of a text as content
or boilerplate from how the line looks (symbols, capitals, digits, sentence
ends, repeats) and from its neighbours; Viterbi decoding finds the best
sequence.  A document stays when enough of its words are in content lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reamwise.llm.columns import arrow_column
from reamwise.llm.words import LINE_FEED, SPACE, Words, mix, split_words, window_hashes

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
LETTER = UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122))
DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
SHOUT = np.isin(np.arange(256), list(b"!?"))
STOP = np.isin(np.arange(256), list(b".!?:;\"')"))
CHARACTER = (np.arange(256) & 0xC0) != 0x80

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

QUALITY = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()), T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()), T.StructField("content_share", T.DoubleType())])


@dataclass
class LineModel:
    """Weight of each line feature for "content", and of each move between labels (0 boilerplate, 1 content)."""

    emission: np.ndarray
    moves: np.ndarray


#: Used where there are no labelled documents to learn from: lines are content unless full of symbols or repeats.
PLAIN_MODEL = LineModel(np.array([3.0, -8.0, -3.0, -2.0, 1.0, -1.0, -2.0, -4.0]), np.array([[1.0, -1.0], [-1.0, 1.0]]))


@dataclass
class Lines:
    """Lines with a word of consecutive documents: document, words, look, and whether an earlier line is equal."""

    document: np.ndarray
    size: np.ndarray
    features: np.ndarray
    repeated: np.ndarray


def _between(mask: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
    return total[end] - total[start]


def _repeats(owner: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: is it found more than once under its owner, and does an equal one come before it?"""
    key = mix(value ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[order][1:] == key[order][:-1]
    many, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    many[order], later[order] = same[1:] | same[:-1], same[:-1]
    return many, later


def find_lines(column: pa.Array, words: Words) -> Lines:
    """The lines of every text that have a word, described by their features."""
    lines = split_words(column, lower=False, gap=LINE_FEED)
    first = np.searchsorted(words.start, lines.start)
    size = np.searchsorted(words.start, lines.end) - first
    full = size > 0
    start, end, size, owner = lines.start[full], lines.end[full], size[full], lines.document()[full]
    _, repeated = _repeats(owner, lines.hash[full])
    data = lines.data
    letters = np.maximum(_between(LETTER[data], start, end), 1)
    last = words.end[first[full] + size - 1] - 1 if len(size) else size
    features = np.stack([
        np.ones(len(size)),
        np.minimum(_between(SYMBOLS[data], start, end) / np.maximum(size, 1), 1),
        np.minimum(_between(UPPER[data], start, end) / letters, 1),
        np.minimum(_between(DIGIT[data], start, end) / np.maximum(end - start, 1), 1),
        STOP[data[last]] if len(size) else np.ones(0),
        size < 4,
        repeated,
        np.minimum(_between(SHOUT[data], start, end) / np.maximum(size, 1), 1)], axis=1).astype(float)
    return Lines(owner, size, features, repeated)


def label_lines(lines: Lines, documents: int, model: LineModel) -> np.ndarray:
    """Viterbi: whether each line is content, decoding all documents side by side."""
    count = np.bincount(lines.document, minlength=documents)
    begin = np.cumsum(count) - count
    order = np.argsort(-count, kind="stable")
    size = count[order]
    gain = lines.features @ model.emission
    best = np.zeros((documents, 2))
    came = np.zeros((len(gain), 2), np.int8)
    longest = int(size[0]) if documents else 0
    for t in range(longest):
        n = int(np.searchsorted(-size, -t, "left"))
        at = begin[order[:n]] + t
        if t:
            options = best[:n, :, None] + model.moves
            came[at] = options.argmax(axis=1)
            best[:n] = options.max(axis=1)
        best[:n, 1] += gain[at]
    content = np.zeros(len(gain), bool)
    state = (best[:, 1] >= best[:, 0]).astype(np.int64)
    for t in range(longest - 1, -1, -1):
        n = int(np.searchsorted(-size, -t, "left"))
        at = begin[order[:n]] + t
        content[at] = state[:n] == 1
        state[:n] = came[at, state[:n]]
    return content


def fit_line_model(texts: list[str], good: list[bool], steps: int = 150, rate: float = 0.2,
                   penalty: float = 1e-3) -> LineModel:
    """Learn the field from whole documents known to be good or bad.

    Every line of a good document counts as content and every line of a bad one
    as boilerplate; maximum likelihood over many documents evens out lines that
    are not.  The gradient is the difference between the label counts seen and
    those expected by forward-backward.
    """
    column = pa.array(texts, pa.string())
    lines = find_lines(column, split_words(column, lower=False))
    count = np.bincount(lines.document, minlength=len(texts))
    if not count.any() or len(set(good)) < 2:
        return PLAIN_MODEL
    docs, longest = len(texts), int(count.max())
    place = np.arange(len(lines.document)) - np.repeat(np.cumsum(count) - count, count)
    x = np.zeros((longest, docs, lines.features.shape[1]))
    x[place, lines.document] = lines.features
    there = np.arange(longest)[:, None] < count
    label = np.array(good, float)
    w, moves = np.zeros(x.shape[2]), np.zeros((2, 2))
    seen = np.einsum("tdf,td->f", x, there * label)
    pairs = np.maximum(count - 1, 0)
    seen_moves = np.diag([(pairs * (1 - label)).sum(), (pairs * label).sum()])
    total, first, second = there.sum(), [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        emit = np.exp(np.clip(np.stack([np.zeros((longest, docs)), x @ w], axis=2), -30, 30))
        jump = np.exp(moves)
        forward, backward = np.empty((longest, docs, 2)), np.ones((longest, docs, 2))
        forward[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            a = (forward[t - 1] @ jump) * emit[t]
            forward[t] = a / a.sum(axis=1, keepdims=True)
        expected_moves = np.zeros((2, 2))
        for t in range(longest - 2, -1, -1):
            onward = emit[t + 1] * backward[t + 1]
            joint = forward[t][:, :, None] * jump * onward[:, None, :]
            joint /= joint.sum(axis=(1, 2), keepdims=True)
            expected_moves += joint[there[t + 1]].sum(axis=0)
            b = onward @ jump.T
            backward[t] = np.where(there[t + 1][:, None], b / b.sum(axis=1, keepdims=True), 1)
        chance = forward * backward
        chance = chance[:, :, 1] / chance.sum(axis=2) * there
        for k, (value, slope) in enumerate(((w, (seen - np.einsum("tdf,td->f", x, chance)) / total - penalty * w),
                                            (moves, (seen_moves - expected_moves) / total - penalty * moves))):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope ** 2
            value += rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(w, moves)


def describe(column: pa.Array, model: LineModel) -> pa.Array:
    """The QUALITY record of every text."""
    words = split_words(column, lower=False)
    docs, owner = len(column), words.document()
    value = window_hashes(words.hash, WINDOW)
    whole = np.flatnonzero(owner[WINDOW - 1:] == owner[:len(value)]) if len(value) else np.zeros(0, np.int64)
    many, _ = _repeats(owner[whole], value[whole])
    cover = np.zeros(len(owner) + 1, np.int64)
    np.add.at(cover, whole[many], 1)
    np.add.at(cover, whole[many] + WINDOW, -1)
    repeated = np.cumsum(cover[:-1]) > 0
    lines = find_lines(column, words)
    content = label_lines(lines, docs, model)
    begin, end = words.begin[:-1], words.begin[1:]
    n_words = np.diff(words.first)
    per_document = lambda mask: np.bincount(lines.document[mask], minlength=docs)
    share = np.bincount(lines.document, weights=lines.size * content, minlength=docs) / np.maximum(n_words, 1)
    return pa.StructArray.from_arrays([
        pa.array(n_words.astype(np.int64)),
        pa.array(_between(CHARACTER[words.data] & ~SPACE[words.data], begin, end)),
        pa.array(_between(SYMBOLS[words.data], begin, end)),
        pa.array(per_document(lines.repeated).astype(np.int64)),
        pa.array(np.bincount(owner[repeated], minlength=docs).astype(np.int64)),
        pa.array(share)], names=QUALITY.fieldNames())


def quality_rules(docs: DataFrame, model: LineModel = PLAIN_MODEL, least_content: float = 0.5,
                  text: str = "text") -> DataFrame:
    """``docs`` with the rules' measures and verdict.

    New columns: n_words, word_chars (code points in words), n_symbols (of
    ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in 8-word windows that occur more than once),
    content_share (of the words, those in lines labelled content), base_failed
    (under 20 words, or over 30 percent of them repeated) and kept.

    Null and empty texts have no words and fail.  Texts are read whole.  Columns
    of the same names are replaced; repeated rows are judged alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    judge = arrow_column(QUALITY, lambda: lambda texts: describe(texts, sent.value), 2 << 20)
    measures = QUALITY.fieldNames()
    out = docs.withColumn("_quality", judge(docs[text]))
    out = out.withColumns({m: F.col(f"_quality.{m}") for m in measures}).drop("_quality")
    out = out.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                         | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= least_content))
