"""Dealing rows to a fixed number of tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as the session's shuffles have.

    Adaptive execution merges shuffle partitions by their compressed bytes.  Rows of
    small numbers compress so well that one merged task may have to sort or group
    many gigabytes; a number of partitions that is asked for stays as it is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
