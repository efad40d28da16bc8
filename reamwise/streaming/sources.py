"""Streaming file sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reamwise.sources.files import is_dir, is_file

#: Files of one micro-batch, so that a first run over a long backlog is cut into bounded batches.
FILES_PER_BATCH = 1_000


def read_stream(spark: SparkSession, schema: StructType, path: str,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Read Parquet files arriving under ``path`` as a stream.

    ``path`` is a folder that new files land in, or a single file or glob
    (its parent folder is then the base path).  Files are taken oldest
    first; ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = (spark.readStream.schema(schema).option("latestFirst", "false")
              .option("maxFilesPerTrigger", str(max_files_per_trigger)))
    has_glob = any(ch in path for ch in "*?[")
    if not has_glob and is_file(spark, path):
        # A file stream source needs a folder or a glob; a one-character class
        # turns the file name into a glob that matches exactly that file.
        path = f"{path[:-1]}[{path[-1]}]"
    if has_glob or not is_dir(spark, path):
        parts = path.rstrip("/").split("/")
        fixed = []
        for part in parts[:-1]:
            if any(ch in part for ch in "*?["):
                break
            fixed.append(part)
        reader = reader.option("basePath", "/".join(fixed) or "/")
    return reader.parquet(path)
