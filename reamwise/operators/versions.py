"""Keep the latest version of each entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order: list[str | Column],
              columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple.

    Expressed as ``max_by`` in a grouped aggregation, so the choice is made
    partially on each map task before the shuffle; repeated rows and older
    versions never travel, and a key with many versions is combined
    incrementally instead of being sorted as one group.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    return (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*columns), ordering).alias("_latest"))
              .select(*keys, "_latest.*"))
