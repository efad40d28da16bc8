"""Language identification on made-up languages, against a plain recount of compressed sizes."""

from __future__ import annotations

import random

import pytest
import zstandard

from reamwise.llm.languages import LEVEL, PIECE_BYTES, fit_languages, identify_languages

# Invented languages: each builds its words from syllables of its own.
SYLLABLES = {"xa": ["ka", "to", "mi", "ru"], "xb": ["eth", "orn", "ing", "sch"], "xc": ["éa", "ou", "ñi", "ção"]}


def sentence(language: str, seed: int, words: int = 30) -> str:
    rng = random.Random(f"{language} {seed}")
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, sentence(name, i), name) for i, name in enumerate(["xa"] * 60 + ["xb"] * 40 + ["xc"] * 30)]
    rows += [(900, None, "xa"), (901, "12 34", "xb"), (902, sentence("xc", 1), None)]
    return fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_unseen_texts_are_recognised(spark, model):
    texts = [(i, sentence(name, 1000 + i).upper() + " 123!", name) for i, name in enumerate(sorted(SYLLABLES) * 20)]
    rows = identify_languages(spark.createDataFrame(texts, "doc_id long, text string, wanted string"), model).collect()
    assert [r.language for r in rows] == [r.wanted for r in rows]
    assert all(0 <= r.language_score <= 1 for r in rows)


def test_sizes_equal_a_plain_recount(spark, model):
    text = sentence("xa", 7, 400) + " " + sentence("xb", 8, 350)
    row = identify_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    data, size = text.lower().encode(), {}
    for name, content in model.dictionaries.items():
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)
        size[name] = sum(len(packer.compress(data[a:a + PIECE_BYTES])) for a in range(0, len(data), PIECE_BYTES))
    assert row.language == min(size, key=size.get)


def test_odd_texts(spark, model):
    texts = [None, "", " \n", "12 + 34", "é", "kato " * 50_000, "kato", "kato"]
    rows = spark.createDataFrame([(i if i < 7 else 6, t, "old", "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, language string, _extra string")
    found = [(r.language, r.language_score, r.language_sure) for r in identify_languages(rows, model).collect()]
    assert found[:4] == [("und", 0.0, False)] * 4
    assert found[4][0] in SYLLABLES
    assert found[5][0] == "xa" and found[6] == found[7]
    assert identify_languages(rows.limit(0), model).collect() == []


def test_narrow_margins_are_marked(spark, model):
    row = identify_languages(spark.createDataFrame([(1, "zz")], "doc_id long, text string"), model).first()
    assert row.language == "xa" and not row.language_sure


def test_no_languages_to_learn(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs, fit_languages(docs)).first().language == "und"
