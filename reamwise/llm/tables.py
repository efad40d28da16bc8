"""Reading corpus tables and settling intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reamwise.session import scratch_dir


def read_corpus(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The Parquet table ``<base>/<table>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread of the table, not the
    work that led to it.
    """
    path = scratch_dir(df.sparkSession, purpose) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
