"""Exact interpolated percentiles and quartile scores, without large group buffers.

The percentile at fraction p of n ascending values is the value at position
(n - 1) * p counted from 0, interpolated linearly between its two
neighbouring positions; repeated values count each time.

Instead of buffering every value of a group in one aggregate, values are
first counted per (group, value) with a map-side combined aggregation, then
positions are found with a parallel running count
(:func:`reamwise.operators.running.running_sum`), so a group holding a third
of all rows is still spread over many tasks and only its distinct values
are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reamwise.operators.running import DEFAULT_RANGES, running_sum


def exact_percentiles(df: DataFrame, group: list[str], value: str | Column,
                      fractions: dict[str, float], count_as: str | None = None,
                      ranges: int = DEFAULT_RANGES) -> DataFrame:
    """One row per group with a non-NULL value: one double column per fraction.

    ``fractions`` maps output column names to fractions in [0, 1].  With
    ``count_as`` the number of non-NULL values is returned as well.
    ``ranges`` is passed to the running count: 1 suits many small groups.
    """
    v = F.col(value) if isinstance(value, str) else value
    counts = (df.select(*group, v.cast("double").alias("_v"))
              .filter(F.col("_v").isNotNull())
              .groupBy(*group, "_v").agg(F.count("*").alias("_c")))
    ranked = running_sum(counts, group, F.col("_v"), [F.col("_v")], "_c", out="_cum", total="_n", ranges=ranges)
    first_pos = F.col("_cum") - F.col("_c")
    last_pos = F.col("_cum") - 1
    wanted = []
    for i, p in enumerate(fractions.values()):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        for side, k in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            wanted.append(F.struct(F.lit(i).alias("i"), F.lit(side).alias("side"), k.alias("k")))
    hits = (ranked.select(*group, "_v", "_n", F.explode(F.array(*wanted)).alias("_t"))
            .filter((F.col("_t.k") >= first_pos) & (F.col("_t.k") <= last_pos)))
    aggs = [F.first("_n").alias("_n")]
    for i in range(len(fractions)):
        for side in ("lo", "hi"):
            aggs.append(F.max(F.when((F.col("_t.i") == i) & (F.col("_t.side") == side), F.col("_v")))
                        .alias(f"_{side}{i}"))
    picked = hits.groupBy(*group).agg(*aggs)
    out = [*group]
    for i, (name, p) in enumerate(fractions.items()):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append((lo + (hi - lo) * frac).alias(name))
    if count_as:
        out.append(F.col("_n").cast("bigint").alias(count_as))
    return picked.select(*out)


QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def quartile_cut_points(df: DataFrame, value: str) -> Column:
    """Array of the 25th, 50th and 75th percentiles of ``value`` over all rows, as a scalar subquery."""
    return quartile_cuts(df, [value])[value]


def quartile_cuts(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Quartile cut points of several columns from one pass, as fields of one scalar subquery.

    The columns are stacked into (measure, value) rows, so one exact
    percentile computation grouped by measure serves them all.
    """
    stacked = (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in columns])).alias("s"))
        .select("s.*"))
    q = exact_percentiles(stacked, ["measure"], "v", QUARTILES)
    one = q.agg(*[F.max(F.when(F.col("measure") == c, F.array("q25", "q50", "q75"))).alias(c) for c in columns])
    row = one.select(F.struct(*columns).alias("cuts")).scalar()
    return {c: row.getField(c) for c in columns}


def count_cut_points(cuts: Column, n: int, test) -> Column:
    """How many of the ``n`` elements of ``cuts`` pass ``test`` (NULL elements never do)."""
    total = F.lit(0)
    for i in range(1, n + 1):
        total = total + F.when(test(F.element_at(cuts, i)), 1).otherwise(0)
    return total


def score_above(value: Column, cuts: Column, n: int = 3) -> Column:
    """1 plus the number of cut points strictly below ``value``."""
    return (count_cut_points(cuts, n, lambda c: value.cast("double") > c) + 1).cast("int")


def score_below(value: Column, cuts: Column, n: int = 3) -> Column:
    """1 plus the number of cut points strictly above ``value``."""
    return (count_cut_points(cuts, n, lambda c: value.cast("double") < c) + 1).cast("int")
