"""Bounded samples of labelled documents for fitting small classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a fixed split into folds."""
    return F.crc32(id.cast("string").cast("binary")) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_each: int = 2_000, most_chars: int = 20_000,
                    id: str = "doc_id", text: str = "text") -> list[tuple[str, int, float]]:
    """Up to ``most_each`` (text, label, weight) of each label 0 and 1, the same ones in every run.

    The weight restores the labels' shares among all labelled rows.

    The sample is bounded, so a classifier can be fitted on the driver however
    large the tables are: ``most_each`` documents of each label and texts of at
    most ``most_chars`` characters (longer documents are not sampled, never cut).
    """
    known = labels.where(F.col(label).isin(0, 1)).select(id, F.col(label).alias("_label"))
    total = {r[0]: r[1] for r in known.groupBy("_label").count().collect()}
    out = []
    for value in (0, 1):
        chosen = known.where(F.col("_label") == value).withColumn("_order", F.xxhash64(id)) \
            .orderBy("_order", id).limit(2 * most_each)
        rows = (docs.select(id, text).join(F.broadcast(chosen), id)
                .where(F.length(text).between(1, most_chars)).orderBy("_order", id).limit(most_each)
                .select(text, "_label").collect())
        out += [(r[0], int(r[1]), total[value] / len(rows)) for r in rows]
    return out
