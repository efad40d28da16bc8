"""Ordered scans per key that stay parallel when one key is huge.

A window ``PARTITION BY account ORDER BY time`` puts each account in one
task; an account with a third of all rows would then be sorted by a single
task.  These operators split each key's rows into time buckets (see
:func:`span_number`), work inside (key, bucket) partitions, and stitch buckets
together through a small table with one row per (key, bucket).  Buckets are long,
because most keys have few rows: with a bucket per day that table would be nearly
as large as the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reamwise.operators.dealing import deal


def carry_forward(df: DataFrame, key: str, bucket: Column, order: list[Column], value: str,
                  out: str, until: Column | None = None) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row, per ``key``.

    Rows are scanned in ascending (``bucket``, ``order``); ``bucket`` is a
    coarse prefix of that order (a span number for a timestamp) and
    ``order`` are value expressions.  To scan backwards, pass negated
    buckets and keys.

    Where a value is wanted for a limited time only, ``until`` is the last bucket
    that it may be wanted in.  Values are then copied to the buckets up to there, and
    rows are shuffled once; a row of a later bucket may get NULL instead of the value.
    """
    if until is not None:
        wanted = F.when(F.col(value).isNotNull(), F.sequence(bucket, until))
        scan = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        # Shuffled before the window, which would otherwise send its order expressions along.
        return (df.withColumn("_bucket", F.explode(F.coalesce(wanted, F.array(bucket)))).repartition(key, "_bucket")
                .withColumn(out, F.last(value, ignorenulls=True).over(scan))
                .filter(F.col("_bucket").eqNullSafe(bucket)).drop("_bucket"))
    b = df.withColumn("_bucket", bucket)
    keys = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    b = b.select("*", *keys)
    okeys = [F.col(f"_o{i}") for i in range(len(order))]
    within = Window.partitionBy(key, "_bucket").orderBy(*okeys).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("_local", F.last(value, ignorenulls=True).over(within))
    end = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*okeys)))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (b.groupBy(key, "_bucket").agg(end.alias("_end"))
               .select(key, "_bucket", F.last("_end", ignorenulls=True).over(earlier).alias("_carried")))
    return (local.join(carried, [key, "_bucket"], "left")
            .withColumn(out, F.coalesce("_local", "_carried"))
            .drop("_local", "_carried", "_bucket", *[f"_o{i}" for i in range(len(order))]))


def running_counts(df: DataFrame, key: str, bucket: Column, order: list[Column], values: list[str]) -> DataFrame:
    """Replace every column of ``values`` by its running sum up to each row, per ``key``.

    Scans like :func:`carry_forward`; rows that are equal in ``order`` count for
    each other.
    """
    b = df.withColumn("_bucket", bucket).select("*", *[o.alias(f"_o{i}") for i, o in enumerate(order)])
    okeys = [f"_o{i}" for i in range(len(order))]
    within = Window.partitionBy(key, "_bucket").orderBy(*okeys)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (b.groupBy(key, "_bucket").agg(*[F.sum(v).alias(v) for v in values])
              .select(key, "_bucket", *[F.sum(v).over(earlier).alias(f"_before_{v}") for v in values]))
    local = deal(b, key, "_bucket").withColumns({v: F.sum(v).over(within) for v in values})
    return (local.join(before, [key, "_bucket"], "left")
            .withColumns({v: F.col(v) + F.coalesce(F.col(f"_before_{v}"), F.lit(0)) for v in values})
            .drop("_bucket", *okeys, *[f"_before_{v}" for v in values]))


def numbered(df: DataFrame, key: str, bucket: Column, order: list[Column], out: str) -> DataFrame:
    """Add ``out``: the number of each row within its ``key``, from 1 and without gaps, in (``bucket``, ``order``).

    Like ``row_number`` over ``PARTITION BY key ORDER BY bucket, order``, but rows
    are numbered within (key, bucket) and shifted by the rows of earlier buckets.
    """
    b = df.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (b.groupBy(key, "_bucket").agg(F.count("*").alias("_n"))
              .select(F.col(key).alias("_key"), F.col("_bucket").alias("_b"), F.sum("_n").over(earlier).alias("_before")))
    local = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order))
    return (b.withColumn("_local", local)
            .join(before, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_bucket") == F.col("_b")))
            .withColumn(out, F.col("_local") + F.coalesce("_before", F.lit(0)))
            .drop("_bucket", "_local", "_key", "_b", "_before"))


def adjacent_value(df: DataFrame, key: str, bucket: Column, order: list[Column], value: str, out: str,
                   previous: bool = True) -> DataFrame:
    """Add ``out``: ``value`` of the previous (or next) row of the same ``key`` in scan order.

    Like ``lag``/``lead`` over ``PARTITION BY key ORDER BY bucket, order``,
    but the window is partitioned by (key, bucket); the rows at bucket edges
    take their neighbour from a per-(key, bucket) table of first and last
    values.  ``bucket`` must be a coarse prefix of the order (a month number
    for order dates).
    """
    b = df.withColumn("_bucket", bucket).select("*", *[o.alias(f"_o{i}") for i, o in enumerate(order)])
    okeys = [F.col(f"_o{i}") for i in range(len(order))]
    w = Window.partitionBy(key, "_bucket").orderBy(*okeys)
    shift = F.lag if previous else F.lead
    local = (b.withColumn("_local", shift(value).over(w))
             .withColumn("_edge_row", shift(F.lit(1)).over(w).isNull()))
    ends = b.groupBy(key, "_bucket").agg(F.max_by(value, F.struct(*okeys)).alias("_last"),
                                         F.min_by(value, F.struct(*okeys)).alias("_first"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    edge = F.lag("_last").over(wb) if previous else F.lead("_first").over(wb)
    ends = ends.select(key, "_bucket", edge.alias("_edge"))
    return (local.join(ends, [key, "_bucket"], "left")
            .withColumn(out, F.when(F.col("_edge_row"), F.col("_edge")).otherwise(F.col("_local")))
            .drop("_local", "_edge_row", "_edge", "_bucket", *[f"_o{i}" for i in range(len(order))]))


def month_number(ts: Column) -> Column:
    """Months since year 0 of a timestamp or date."""
    d = ts.cast("date")
    return F.year(d) * 12 + F.month(d)


def day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp or date."""
    return F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date"))


SPAN_DAYS = 91


def span_number(ts: Column) -> Column:
    """Number of the quarter-long span of days that a timestamp or date falls in."""
    return F.floor(day_number(ts) / SPAN_DAYS).cast("int")


def forward_micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def sessionize(visits: DataFrame, key: str, ts: str, tiebreak: str, gap_seconds: int,
               out: str = "session_start", end: str | None = None) -> DataFrame:
    """Tag each row with the start time of its session.

    Per ``key``, rows sorted by (``ts``, ``tiebreak``) start a new session at
    the first row and at every row more than ``gap_seconds`` after the end of
    all rows before it (exactly ``gap_seconds`` continues the session).  A row
    ends at ``ts``, or at column ``end`` where rows are periods, such as parts
    of sessions.  ``tiebreak`` must tell rows with equal ``ts`` apart.
    """
    end = end or ts
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    scan = Window.partitionBy(key, "_span").orderBy(ts, tiebreak)
    starts = (visits.withColumn("_span", span_number(F.col(ts)))
              .withColumn("_before", F.max(end).over(scan.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("_start", F.when(F.col("_before").isNull() | (F.col(ts) > F.col("_before") + gap), F.col(ts)))
              .withColumn("_start", F.max("_start").over(scan.rowsBetween(Window.unboundedPreceding, 0))))
    # Sessions that reach into a later span take over those that start there within the gap; few spans have any.
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    reaching = (starts.groupBy(key, "_span")
                .agg(F.min(ts).alias("_first"), F.max("_start").alias("_last"), F.max(end).alias("_end"))
                .withColumn("_until", F.max("_end").over(earlier) + gap)
                .withColumn("_own", F.when(F.col("_until").isNull() | (F.col("_last") > F.col("_until")), F.col("_last")))
                .withColumn("_open", F.last("_own", ignorenulls=True).over(earlier))
                .filter(F.col("_first") <= F.col("_until")).select(key, "_span", "_until", "_open"))
    return (starts.join(reaching, [key, "_span"], "left")
            .withColumn(out, F.when(F.col("_start") <= F.col("_until"), F.col("_open")).otherwise(F.col("_start")))
            .drop("_span", "_before", "_start", "_until", "_open"))


def sessions_by_span(rows: DataFrame, key: str, ts: str, tiebreak: str, gap_seconds: int,
                     out: str = "session_start", end: str | None = None) -> DataFrame:
    """Tag each row with its span ``_span`` and the start of its session within that span.

    Sessions are those of :func:`sessionize`, cut at the edges of spans.  Rows are
    shuffled once, by key and span; a column ``_span`` that they bring is kept.  Rows
    that are equal in ``key``, ``ts`` and ``tiebreak`` are copies and count once.
    ``_edge`` marks sessions that may go on in a neighbouring span; periods up to
    ``end`` must end in the span they begin in.
    """
    end, gap = end or ts, F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    span = Window.partitionBy(key, "_span")
    scan = span.orderBy(ts, tiebreak)
    rows = rows if "_span" in rows.columns else rows.withColumn("_span", span_number(F.col(ts)))
    begin = F.date_add(F.lit("1970-01-01").cast("date"), F.col("_span") * SPAN_DAYS).cast("timestamp_ntz")
    until = begin + F.expr(f"INTERVAL {SPAN_DAYS} DAYS")
    copied = (F.col(ts) == F.col("_ts")) & (F.col(tiebreak) == F.col("_tie"))
    return (rows.withColumns({"_ts": F.lag(ts).over(scan), "_tie": F.lag(tiebreak).over(scan),
                              "_before": F.max(end).over(scan.rowsBetween(Window.unboundedPreceding, -1))})
            .withColumn(out, F.when(F.col("_before").isNull() | (F.col(ts) > F.col("_before") + gap), F.col(ts)))
            .withColumn(out, F.max(out).over(scan.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumns({"_last": F.max(out).over(span), "_end": F.max(end).over(span)})
            .filter(~F.coalesce(copied, F.lit(False)))
            .withColumn("_edge", (F.col(out) <= begin + gap) | ((F.col(out) == F.col("_last")) & (F.col("_end") + gap >= until)))
            .drop("_ts", "_tie", "_before", "_last", "_end"))


def per_session(rows: DataFrame, key: str, ts: str, tiebreak: str, gap_seconds: int,
                summarise: Callable[[DataFrame, list[str]], DataFrame], out: str = "session_start",
                end: str | None = None) -> DataFrame:
    """What ``summarise(rows, keys)`` makes of every session.

    ``summarise`` groups rows by ``keys``, which include ``key`` and ``out``.  Most
    sessions lie within a span and are summarised where :func:`sessions_by_span` forms
    them; only those at an edge, at most two per key and span, are joined and shuffled again.
    """
    gap, keys = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS"), [key, "_span", out]
    tagged = sessions_by_span(rows, key, ts, tiebreak, gap_seconds, out, end)
    edge = tagged.filter("_edge").drop("_edge")
    scan = Window.partitionBy(key).orderBy(out)
    whole = (edge.groupBy(*keys).agg(F.max(end or ts).alias("_end"))
             .withColumn("_before", F.lag("_end").over(scan))
             .withColumn("_whole", F.when(F.col("_before").isNull() | (F.col(out) > F.col("_before") + gap), F.col(out)))
             .withColumn("_whole", F.max("_whole").over(scan.rowsBetween(Window.unboundedPreceding, 0)))
             .select(*keys, "_whole"))
    across = (edge.join(whole, keys).withColumn(out, F.col("_whole")).withColumn("_span", span_number(F.col(out)))
              .drop("_whole"))
    return (summarise(tagged.filter(~F.col("_edge")).drop("_edge"), keys)
            .unionByName(summarise(across, keys)).drop("_span"))
