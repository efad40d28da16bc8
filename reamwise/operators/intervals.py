"""Validity periods: cleaning ownership history and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def non_overlapping_periods(periods: DataFrame, key: str, value: str,
                            start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Clean a validity history into ordered, non-overlapping periods per ``key``.

    Exact repeats count once; among rows sharing ``(key, start)`` the one with
    the largest ``value`` wins.  Each period ends at the earlier of its own end
    (NULL = open) and the next period's start, so gaps stay gaps; periods that
    end at or before they start are dropped.  The window is partitioned by
    ``key``, and one key holds only its own handful of periods.
    """
    winners = (periods.groupBy(key, start)
               .agg(F.max(F.struct(F.col(value), F.col(end))).alias("_w"))
               .select(key, start, F.col(f"_w.{value}").alias(value), F.col(f"_w.{end}").alias(end)))
    nxt = F.lead(start).over(Window.partitionBy(key).orderBy(start))
    clipped = winners.withColumn(end, F.least(F.col(end), nxt))
    return (clipped.filter(F.col(end).isNull() | (F.col(end) > F.col(start)))
            .select(key, value, start, end))


def value_at(events: DataFrame, periods: DataFrame, key: str, ts: str, value: str,
             out: str, start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Attach to each event the ``value`` of the period containing its ``ts``.

    ``periods`` must not overlap per key (see :func:`non_overlapping_periods`),
    so at most one period matches and the left join keeps every event exactly
    once, with NULL when no period covers it.  The equi-join on ``key`` keeps
    partners per event bounded by that key's periods; adaptive execution
    splits the event side of a hot key.
    """
    p = periods.select(F.col(key).alias("_pk"), F.col(value).alias(out),
                       F.col(start).alias("_ps"), F.col(end).alias("_pe"))
    cond = ((F.col(key) == F.col("_pk")) & (F.col(ts) >= F.col("_ps"))
            & (F.col("_pe").isNull() | (F.col(ts) < F.col("_pe"))))
    return events.join(p, cond, "left").drop("_pk", "_ps", "_pe")


def listed_value_at(events: DataFrame, periods: DataFrame, key: str, day: str, value: str,
                    start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Attach to each event the ``value`` of the period that contains ``day``, from a short list of periods.

    Periods may overlap: the one that started last wins.  Every event stays one
    row, with NULL when no period covers it.  ``periods`` must be a table that does
    not grow, such as a price list: its rows are gathered per ``key`` and broadcast.
    """
    lists = (periods.groupBy(F.col(key).alias("_key"))
             .agg(F.sort_array(F.collect_list(F.struct(start, end, value)), asc=False).alias("_periods")))
    current = F.filter("_periods", lambda p: (p[start] <= F.col(day)) & (p[end].isNull() | (F.col(day) < p[end])))
    return (events.join(F.broadcast(lists), F.col(key) == F.col("_key"), "left")
            .withColumn(value, F.get(current, F.lit(0))[value]).drop("_key", "_periods"))
