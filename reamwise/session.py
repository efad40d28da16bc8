"""Session helpers: building a session and finding durable scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "reamwise",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the reports are written for.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed join partitions split at run time; the session time zone is UTC
    because every timestamp in the data is a local ``timestamp_ntz``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    The cluster names it in ``spark.checkpoint.dir``.  Only in local mode may
    that setting be absent; a fresh local folder is then created and set.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="reamwise-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/reamwise/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


# Version of the on-disk layout of job tables; a change of layout gets new folders,
# so a stream never resumes from state written in an older layout.
TABLE_LAYOUT_VERSION = 5


def table_home(spark: SparkSession, source: str, name: str) -> str:
    """Stable folder, under the shared checkpoint root, for a job's tables over one data source.

    The same source always maps to the same folder, so rerunning a job
    rewrites its own tables (or, for a stream, resumes from its checkpoint)
    instead of creating new ones.
    """
    import hashlib

    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/reamwise/tables/v{TABLE_LAYOUT_VERSION}/{digest}/{name}"
