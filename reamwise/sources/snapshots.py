"""Tables that are rebuilt as a whole, kept as snapshots.

Every build goes to a new folder and readers take the newest finished one.  A
build that stops halfway is never read, a rebuild does not disturb running
readers, and nothing that is stored is replaced or deleted.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from reamwise.sources.files import folders, path_exists


def write_snapshot(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the newest snapshot of ``table`` and return it as read back."""
    path = f"{table}/snapshot={time.time_ns()}"
    df.write.partitionBy(*(partition_by or [])).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The newest finished snapshot of ``table``."""
    done = [p for p in folders(spark, table) if path_exists(spark, f"{p}/_SUCCESS")]
    if not done:
        raise FileNotFoundError(f"{table} has no finished snapshot")
    return spark.read.parquet(max(done))
