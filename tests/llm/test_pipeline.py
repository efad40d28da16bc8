"""Every stage of the corpus pipeline on a few rows, with odd texts and clashing column names.

All documents are made up, the passwords in them too.
"""

from __future__ import annotations

import pytest

from corpus_pipeline import hide_secrets, keep_one_of_each
from reamwise.llm.secrets import mask_secrets

SCHEMA = "doc_id long, text string, lang string, spans string, k1 string, component_id string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", "k", "c") for i, t in enumerate(texts)], SCHEMA)


def test_masking_leaves_other_columns_alone(spark):
    docs = frame(spark, ["password = abcdefgh1 and more", None, "", "nothing here"])
    rows = hide_secrets(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["[assign] and more", None, "", "nothing here"]
    assert {(r.spans, r.k1, r.component_id) for r in rows} == {("s", "k", "c")}
    with_length = docs.selectExpr("*", "99 as n_chars")
    assert [r.n_chars for r in hide_secrets(spark, with_length, "").orderBy("doc_id").collect()] == [17, None, 0, 12]
    assert mask_secrets(docs.limit(0)).collect() == []


@pytest.mark.parametrize("stage", [keep_one_of_each, hide_secrets])
def test_empty_tables_stay_empty(spark, stage):
    assert stage(spark, frame(spark, ["x"]).limit(0), "").collect() == []
