"""Exact near-duplicate string pairs by edit distance, without comparing all pairs.

Symmetric-deletion blocking: if two strings are within Levenshtein
distance d, deleting at most d characters from each makes them equal
(a substitution deletes one character from each side, an insertion or a
deletion one from one side).  Every string therefore emits its variants
with up to d characters deleted, strings are joined on equal variants, and
only those candidate pairs are measured with Spark's ``levenshtein``.  The
blocking is exact: no pair within distance d is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletion_variants(keys: DataFrame, key: str, max_deletions: int = 2) -> DataFrame:
    """Distinct (key, variant) rows: each key with 0 to ``max_deletions`` characters deleted, as a 64-bit hash.

    Positions count Unicode code points, as Spark's ``substring`` does.  ``keys``
    must not repeat a key.
    """
    if max_deletions not in (1, 2):
        raise ValueError("max_deletions must be 1 or 2")
    s = F.col(key)
    n = F.char_length(s)

    def without(i: Column, j: Column) -> Column:
        """Hash of the key less its characters i and j; positions after its end delete nothing."""
        return F.xxhash64(F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, j - i - 1), F.substring(s, j + 1, n)))

    if max_deletions == 1:
        hashes = F.transform(F.sequence(F.lit(1), n + 1), lambda i: without(i, n + 2))
    else:
        hashes = F.flatten(F.transform(F.sequence(F.lit(1), n + 1), lambda i: F.transform(
            F.sequence(i + 1, n + 2), lambda j: without(i, j))))
    return keys.select(key, F.explode(F.array_distinct(hashes)).alias("variant"))


def close_pairs(keys: DataFrame, key: str, max_distance: int = 2) -> DataFrame:
    """Pairs (key_a < key_b) of distinct keys with 1 <= Levenshtein distance <= ``max_distance``.

    A key has about a hundred variants, far more than its own size suggests, so
    they are always shuffled by variant and never broadcast, and keys are dealt
    to all tasks before their variants are made.
    """
    tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    v = deletion_variants(keys.select(key).repartition(tasks, key).distinct(), key, max_distance)
    a = v.select(F.col(key).alias("key_a"), "variant")
    b = v.select(F.col(key).alias("key_b"), "variant")
    return (a.hint("merge").join(b.hint("merge"), "variant").filter(F.col("key_a") < F.col("key_b"))
            .withColumn("distance", F.levenshtein("key_a", "key_b", max_distance))
            .filter(F.col("distance").between(1, max_distance))
            .select("key_a", "key_b", "distance").distinct())
