"""File-system helpers that work on any Hadoop-supported path (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet table (a ``_SUCCESS`` marker or data files)."""
    if not path_exists(spark, path):
        return False
    fs, p = _fs(spark, path)
    return any(not s.getPath().getName().startswith((".", "_")) or s.getPath().getName() == "_SUCCESS"
               for s in fs.listStatus(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def folders(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the folders in ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()]
