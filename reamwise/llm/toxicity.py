"""Toxicity of texts from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits written for letters become plain letters, other punctuation spaces.  An Aho-Corasick automaton
finds all lexicon entries in one pass; exception phrases cancel the entries
inside them.  The matches' weights are normalised by the text's length.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reamwise.llm.columns import arrow_column
from reamwise.llm.logistic import fit_logistic, sigmoid

#: Cyrillic letters, Greek letters, digits and signs, each with the Latin letter it is used for.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d", "һ": "h",
    "ο": "o", "α": "a", "ε": "e", "ν": "v", "ι": "i", "κ": "k", "υ": "u", "ρ": "p", "τ": "t",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}

#: Signs that end a word or stand around it; those used as letters are replaced first.
PUNCTUATION = re.compile(r"""[!"#%&'()*+,\-./:;<=>?\[\\\]^_`{|}~“”„‘’‚«»¡¿…–—]+""")

#: Entries are beginnings of words of these lengths, and whole words.
BEGINNINGS = range(4, 9)
MOST_ENTRIES = 400
#: Words of an exception phrase.
PHRASE_WORDS = range(1, 4)
LEAST_DOCUMENTS = 5
#: Matches per hundred words beyond which an entry adds no more.
MOST_DENSITY = 5.0


def fold(text: str) -> str:
    """Lower-case text with look-alikes replaced, no punctuation, single spaces between words and around the text."""
    if not text.isascii() and not unicodedata.is_normalized("NFKC", text):
        text = unicodedata.normalize("NFKC", text)
    text = text.lower()
    for char, letter in LOOK_ALIKES.items():
        text = text.replace(char, letter)
    return " " + " ".join(PUNCTUATION.sub(" ", text).split()) + " "


@dataclass
class Lexicon:
    """Folded entries with weights, exception phrases, and the intercept of the score."""

    weights: dict[str, float]
    exceptions: list[str]
    intercept: float


def _densities(text: str, grams: dict[str, int], size: int) -> np.ndarray:
    words = text.split()
    out = np.zeros(size)
    for word, n in Counter(words).items():
        for gram in _entries(word):
            if gram in grams:
                out[grams[gram]] += n
    return np.minimum(100 * out / max(len(words), 1), MOST_DENSITY)


def _entries(word: str) -> list[str]:
    return [f" {word[:k]}" for k in BEGINNINGS if k <= len(word)] + [f" {word} "]


def _phrases(text: str, weights: dict[str, float]) -> set[str]:
    """The phrases of a folded text that hold a word with a positive entry, that word included."""
    words = text.split()
    told = {w: any(weights.get(e, 0) > 0 for e in _entries(w)) for w in set(words)}
    return {" " + " ".join(words[a:a + n]) + " " for at, w in enumerate(words) if told[w]
            for n in PHRASE_WORDS for a in range(max(at - n + 1, 0), min(at, len(words) - n) + 1)}


def fit_lexicon(sample: list[tuple[str, int, float]]) -> Lexicon:
    """Learn entries and weights from (text, 1 for toxic, weight) triples.

    Entries are the word beginnings and words that tell most about the label by
    their share of toxic and other documents; a logistic regression over their
    densities weighs them.  Words and phrases that hold a positive entry but are
    less common in toxic texts than in others become exceptions.
    """
    texts = [fold(t) for t, _, _ in sample]
    label = np.array([y for _, y, _ in sample], float)
    if len(set(label)) < 2:
        return Lexicon({}, [], -40.0 if not label.any() else 40.0)
    seen = (Counter(), Counter())
    for text, y in zip(texts, label):
        seen[int(y)].update({g for w in set(text.split()) for g in _entries(w)})
    size = (label == 0).sum(), (label == 1).sum()

    def gain(gram: str) -> float:
        p, q = (seen[1][gram] + 0.5) / (size[1] + 1), (seen[0][gram] + 0.5) / (size[0] + 1)
        return p * np.log(p / q) if p > q else 0.0

    common = [g for g, n in seen[1].items() if n >= LEAST_DOCUMENTS]
    best = sorted(common, key=lambda g: (-gain(g), g))[:MOST_ENTRIES]
    grams = {g: i for i, g in enumerate(best)}
    x = np.array([_densities(t, grams, len(grams)) for t in texts]).reshape(len(texts), len(grams))
    w, intercept = fit_logistic(x, label, np.array([v for _, _, v in sample]), penalty=3e-4)
    weights = {g: float(w[i]) for g, i in grams.items()}
    held = (Counter(), Counter())
    for text, y in zip(texts, label):
        held[int(y)].update(_phrases(text, weights))
    exceptions = sorted(p for p, n in held[0].items()
                        if n >= LEAST_DOCUMENTS and p not in grams and held[1][p] / size[1] < n / size[0])
    if not exceptions:
        return Lexicon(weights, [], intercept)
    # Entries weigh more once harmless phrases no longer count against them.
    scorer = Scorer(Lexicon(weights, exceptions, intercept))
    x = np.array([scorer.densities(t)[0] for t in texts])
    w, intercept = fit_logistic(x, label, np.array([v for _, _, v in sample]), penalty=3e-4)
    return Lexicon(dict(zip(scorer.entries, w.tolist())), exceptions, intercept)


class Scorer:
    """Finds a lexicon's entries in texts."""

    def __init__(self, lexicon: Lexicon):
        import ahocorasick

        self.lexicon, self.entries = lexicon, list(lexicon.weights)
        self.weight = np.array([lexicon.weights[e] for e in self.entries])
        self.automaton = ahocorasick.Automaton()
        for i, entry in enumerate(self.entries):
            self.automaton.add_word(entry, (i, len(entry)))
        for phrase in lexicon.exceptions:
            if phrase not in lexicon.weights:
                self.automaton.add_word(phrase, (-1, len(phrase)))
        self.automaton.make_automaton()

    def matches(self, folded: str) -> list[tuple[int, int, int]]:
        """(entry, start, end) of every match outside exception phrases."""
        if not len(self.automaton):
            return []
        found = [(i, end + 1 - n, end + 1) for end, (i, n) in self.automaton.iter(folded)]
        spared = [(a, b) for i, a, b in found if i < 0]
        if spared:
            # Exceptions are whole words or phrases, so a match is inside one if it starts within it.
            inside = {at for a, b in spared for at in range(a, b - 1)}
            found = [m for m in found if m[0] >= 0 and m[1] not in inside]
        return found

    def densities(self, folded: str) -> tuple[np.ndarray, int]:
        """Each entry's matches per hundred words of a folded text, and the number of all matches."""
        found = self.matches(folded)
        count = np.bincount([m[0] for m in found], minlength=len(self.weight)) if found else np.zeros(len(self.weight))
        return np.minimum(100 * count / max(folded.count(" ") - 1, 1), MOST_DENSITY), len(found)

    def score(self, text: str | None) -> tuple[float, int]:
        """Probability that the text is toxic, and its number of matches."""
        density, found = self.densities(fold(text or ""))
        return float(sigmoid(density @ self.weight + self.lexicon.intercept)), found


_SCORED = T.StructType([T.StructField("toxicity", T.DoubleType()), T.StructField("n_matches", T.LongType())])


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """``docs`` with columns toxicity (0 to 1) and n_matches (lexicon entries found).

    Null and empty texts have no matches and get the score of a text without
    any.  Texts are read whole; columns of the same names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)

    def start():
        scorer = Scorer(sent.value)

        def work(texts: pa.Array) -> pa.Array:
            scored = [scorer.score(t) for t in texts.to_pylist()]
            return pa.StructArray.from_arrays([pa.array([s for s, _ in scored], pa.float64()),
                                               pa.array([n for _, n in scored], pa.int64())], names=_SCORED.fieldNames())
        return work

    out = docs.withColumn("_toxicity", arrow_column(_SCORED, start)(docs[text]))
    return out.withColumns({f: out[f"_toxicity.{f}"] for f in _SCORED.fieldNames()}).drop("_toxicity")
