"""Languages of texts from how well they compress with examples of each language.

Every language gets a zstandard raw-content dictionary of example text.  A text
is compressed with all of them and the smallest result names its language; where
the runner-up comes too close, the answer is marked as unsure.  Only letters
count: case, digits and punctuation say little about a language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reamwise.llm.columns import arrow_column

UNKNOWN = "und"
LEVEL = 5
#: Texts are compressed in pieces of this size, so a dictionary counts throughout a long text.
PIECE_BYTES = 1_000
DICTIONARY_BYTES = 200_000
EXCERPT_CHARS = 500


@dataclass
class LanguageModel:
    """Dictionary of every language, languages with more documents first."""

    dictionaries: dict[str, bytes]


def only_letters(text: Column) -> Column:
    """Lower-cased runs of letters with one space between them."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}]+", " "))


def fit_languages(docs: DataFrame, language: str = "lang", most_each: int = 600, id: str = "doc_id",
                  text: str = "text") -> LanguageModel:
    """Build the dictionaries from excerpts of about ``most_each`` documents of each language.

    Rows without text or language teach nothing.  The sample is drawn by a hash
    of ``id``, so it is the same in every run, and it is bounded however large the
    table is: one excerpt of EXCERPT_CHARS characters, from anywhere in the text,
    of each sampled document.
    """
    known = docs.where(docs[language].isNotNull() & docs[text].rlike(r"\p{L}")).select(
        docs[language].alias("language"), docs[text].alias("text"), F.xxhash64(docs[id]).alias("draw"))
    count = {r[0]: r[1] for r in known.groupBy("language").count().collect()}
    if not count:
        return LanguageModel({})
    # Of n documents, those whose draw falls into the lowest most_each / n of a million tickets.
    tickets = F.create_map(*[F.lit(x) for name, n in count.items() for x in (name, min(1.0, most_each / n) * 1e6)])
    start = 1 + F.pmod(F.shiftright("draw", 20), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1)))
    rows = (known.where(F.pmod("draw", F.lit(1_000_000)) < tickets[F.col("language")])
            .select("language", "draw", only_letters(F.substring("text", start.cast("int"), F.lit(EXCERPT_CHARS))).alias("excerpt"))
            .collect())
    examples: dict[str, list[bytes]] = {name: [] for name in sorted(count, key=lambda name: (-count[name], name))}
    for r in sorted(rows, key=lambda r: (r.draw, r.excerpt)):
        examples[r.language].append(r.excerpt.encode())
    return LanguageModel({name: b"\n".join(e)[:DICTIONARY_BYTES].ljust(8) for name, e in examples.items()})


class _Scale:
    """Compressed sizes of a text with every dictionary."""

    def __init__(self, dictionaries: list[bytes]):
        import zstandard

        self.packers = []
        for content in dictionaries:
            d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=LEVEL)
            self.packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False,
                                                         write_dict_id=False))

    def weigh(self, text: bytes) -> np.ndarray:
        pieces = [text[a:a + PIECE_BYTES] for a in range(0, len(text), PIECE_BYTES)]
        return np.array([sum(len(p.compress(piece)) for piece in pieces) for p in self.packers])


def identify_languages(docs: DataFrame, model: LanguageModel, least_score: float = 0.6, text: str = "text") -> DataFrame:
    """``docs`` with columns language, language_score and language_sure.

    The language is the one whose dictionary compresses the whole text best; of
    equals, the one with more documents.  Each byte by which it beats another
    language doubles the odds against that one, which gives the score (0 to 1).
    ``language_sure`` is false where the score stays below ``least_score``.

    Null texts, texts without a letter and all texts of a model without languages
    are "und" with score 0 and not sure.  Columns of the same names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = T.StructType([T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType())])

    def start():
        names, scale = list(sent.value.dictionaries), _Scale(list(sent.value.dictionaries.values()))

        def work(texts: pa.Array) -> pa.Array:
            language, score = [], []
            for t in texts.cast(pa.binary()).to_pylist():
                if t is None or not names:
                    language.append(UNKNOWN)
                    score.append(0.0)
                    continue
                sizes = scale.weigh(t)
                best = int(np.argmin(sizes))
                language.append(names[best])
                score.append(float(1 / np.exp2(-np.minimum(sizes - sizes[best], 1000.0)).sum()))
            return pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(score, pa.float64())],
                                              names=["language", "score"])
        return work

    letters = F.when(docs[text].rlike(r"\p{L}"), only_letters(docs[text]))
    return (docs.withColumn("_found", arrow_column(kind, start)(letters))
            .withColumns({"language": F.col("_found.language"), "language_score": F.col("_found.score"),
                          "language_sure": F.col("_found.score") >= least_score})
            .drop("_found"))
