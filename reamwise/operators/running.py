"""Running totals over a total order, computed in parallel.

A window ``ORDER BY`` without ``PARTITION BY`` (or with one huge partition)
sends every row to a single task.  :func:`running_sum` instead splits each
group into value ranges whose boundaries come from an approximate quantile
sketch, computes running sums inside each range in parallel, and adds the
total of all earlier ranges, taken from a small table of range totals.
Rows with equal sort keys always fall in the same range, so the result is
exactly that of one big window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reamwise.operators.joins import join_on_keys

DEFAULT_RANGES = 32


def running_sum(df: DataFrame, group: list[str], key: Column, order: list[Column], value: str,
                out: str = "running", total: str = "group_total",
                ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``out`` (inclusive running sum of ``value``) and ``total`` (group sum).

    Rows are ordered within each ``group`` by ``order``, whose first term must
    sort like the numeric ``key`` (ascending).  ``ranges`` bounds how many
    parallel slices one group is cut into; use 1 when there are many groups,
    none of which can grow large (one slice per group, no sketch).
    """
    keyed = df.withColumn("_key", key.cast("double"))
    if ranges <= 1:
        # Many small groups: one slice per group, a plain window partitioned by group.
        w = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return (keyed.withColumn(out, F.sum(value).over(w))
                .withColumn(total, F.sum(value).over(Window.partitionBy(*group)))
                .drop("_key"))
    probs = [i / ranges for i in range(1, ranges)]
    sketch = F.percentile_approx("_key", probs, 1000).alias("_bounds")
    if group:
        sliced = join_on_keys(keyed, keyed.groupBy(*group).agg(sketch), group, "left")
    else:
        sliced = keyed.withColumn("_bounds", keyed.agg(sketch).scalar())
    below = F.lit(0)
    for i in range(1, ranges):
        below = below + F.when(F.element_at("_bounds", i) < F.col("_key"), 1).otherwise(0)
    sliced = sliced.withColumn("_slice", below).drop("_bounds")
    within = Window.partitionBy(*group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.withColumn("_local", F.sum(value).over(within))
    totals = sliced.groupBy(*group, "_slice").agg(F.sum(value).alias("_slice_total"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*group)
    offsets = (totals.withColumn("_offset", F.coalesce(F.sum("_slice_total").over(before), F.lit(0)))
               .withColumn(total, F.sum("_slice_total").over(everything))
               .drop("_slice_total"))
    return (join_on_keys(local, offsets, [*group, "_slice"], "left")
            .withColumn(out, F.col("_local") + F.col("_offset"))
            .drop("_local", "_offset", "_slice", "_key"))
