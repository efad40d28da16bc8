"""Readers for the raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reamwise.sources.schemas import RAW_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of a raw table: one Parquet file or folder per table under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    The declared schema pins every column's type, so a file whose column
    changed type fails at the scan instead of changing a report downstream.
    """
    schema = RAW_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base, name))
    return df.select(*schema.fieldNames())


def read_plain(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table that has no declared schema, as its files describe it."""
    return spark.read.parquet(table_path(base, name))
