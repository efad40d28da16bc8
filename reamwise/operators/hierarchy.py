"""Reachability in a management hierarchy, cycles included.

The transitive closure of ``child -> parent`` links is built by semi-naive
iteration: each round joins only the pairs found in the previous round with
the links, removes pairs already known with an anti join, and stops when a
round finds nothing new.  Every rep keeps one parent, so the closure holds
one pair per (rep, ancestor) and the number of rounds is bounded by the
longest chain.  Each round is written as a table under the shared
checkpoint folder and read back, so the plan does not grow with the number
of rounds and a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reamwise.session import scratch_dir


def ancestor_pairs(links: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """All (child, ancestor) pairs reachable through one or more links.

    ``links`` has one row per link with non-NULL ``child`` and ``parent``.
    In a cycle every member reaches every other member and itself.
    """
    spark = links.sparkSession
    work = scratch_dir(spark, "closure")

    def materialise(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    edges = materialise(links.select(F.col(child).alias("c"), F.col(parent).alias("p")).distinct(), "edges")
    known = edges
    frontier = edges
    for i in count():
        e = edges.select(F.col("c").alias("ec"), F.col("p").alias("ep"))
        step = (frontier.join(e, frontier["p"] == e["ec"])
                .select(frontier["c"].alias("c"), e["ep"].alias("p")).distinct())
        new = materialise(step.join(known, ["c", "p"], "left_anti"), f"new-{i}")
        if new.isEmpty():
            break
        known = materialise(known.unionByName(new), f"known-{i}")
        frontier = new
    return known.select(F.col("c").alias(child), F.col("p").alias("ancestor"))
