"""Fill-in-the-middle examples against a plain cut of the token list, and back to the original texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from reamwise.llm.infilling import SkipList, fill_in_middle, original_text

# The last texts hold marks or parts of them.
TEXTS = [None, "", " ", "one", "é中😀 a\tb", "ab12cd  EF", "Some words, and more.\n" * 40, "a b " * 40_000,
         "<P", "P><S", "a<b<M", "has <S> inside", "one", "one"]


def expected(id: int, text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{id}".encode()).hexdigest()
    draw = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(d % (len(tokens) + 1) for d in draw[:2])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    made = f"<S>{suffix}<P>{prefix}<M>{middle}" if draw[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), "spm" if draw[3] % 100 < 20 else "psm", len(prefix), len(middle), made


def test_examples_equal_plain_cuts_and_restore(spark):
    ids = list(range(len(TEXTS) - 1)) + [len(TEXTS) - 2]
    many = [(i + 100 * copy, t) for copy in range(8) for i, t in zip(ids, TEXTS)]
    # Columns named like the results are replaced, others stay.
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in many], "doc_id long, text string, prefix_chars string, _n string")
    made = fill_in_middle(docs).withColumn("restored", original_text(F.col("fim_text"), F.col("fim_form")))
    rows = made.collect()
    assert len(rows) == len(many)
    for r in rows:
        assert (r.fim_tokens, r.fim_form, r.prefix_chars, r.middle_chars, r.fim_text) == expected(r.doc_id, r.text)
        assert r.restored == (r.text or "") and r._n == "y"
    assert {r.fim_form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_null_ids_are_cut_like_empty_ones(spark):
    row = fill_in_middle(spark.createDataFrame([(None, "some words here")], "doc_id long, text string")).first()
    assert row.fim_text is not None and row.fim_tokens == 5


def test_skip_list_finds_every_rank():
    for n in (0, 1, 5, 1000):
        size = np.random.default_rng(n).integers(1, 9, n)
        assert SkipList(size).code_points(np.arange(n + 1)).tolist() == [0, *np.cumsum(size).tolist()]
    assert len(SkipList(np.ones(1000, np.int64)).lanes) > 3
