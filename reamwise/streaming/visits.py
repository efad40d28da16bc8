"""Hourly channel counts and sessions from the web-visit stream.

Each batch writes only its own partitions of every table, so nothing
already stored is ever rewritten: the cost of a batch follows the batch,
not the table.

* The visits table is partitioned by (visit_date, batch); the smaller
  tables (late rows, first-seen accounts, hourly parts) by batch alone.
* Repeated deliveries: a batch keeps the visit_ids not delivered by an
  earlier batch, found with an anti join on the narrow (visit_date,
  visit_id) columns of the days the batch touches.
* A row is late when it arrived more than the lateness limit after it
  happened; late rows go to a late-rows table and are never counted.
* Hourly counts are additive per batch: new visits per (hour, channel), and
  accounts seen in an (hour, channel) for the first time, kept as a first-
  seen set.  The result sums the per-batch parts.
* Each batch stores the sessions that its own new visits form; reading joins
  those parts where they are no further apart than the session gap.  So an
  on-time visit that arrives in any later file extends, or links, the
  sessions it belongs to, and the order of the files does not matter.
* An hour or a session is closed once the latest arrival time seen, less the
  lateness limit, has passed it: with rows arriving in order, it can no longer
  change.  Readers get closed ones only, unless they ask for the open ones;
  a stream job returns all, since its input is exhausted.

A retried batch rewrites exactly its own partitions and reads only earlier
batches, so a retry or a restart from the streaming checkpoint neither
loses nor double-counts a visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reamwise.functions.calendar import hours_between
from reamwise.operators.sequences import per_session, sessions_by_span
from reamwise.plans.cleaned_sql import CLEANED_VIEWS
from reamwise.sources.files import table_exists
from reamwise.sources.ingest import clean_visit_rows, delivered_visit_rows
from reamwise.sources.schemas import WEB_VISITS
from reamwise.sources.sinks import replace_partitions
from reamwise.streaming.sources import FILES_PER_BATCH, read_stream

HOURLY_LATENESS_HOURS = 24
SESSION_LATENESS_HOURS = 2
SESSION_GAP_SECONDS = 30 * 60
BATCH_PARTITIONS = ["visit_date", "batch"]
# Smaller per-batch tables are partitioned by batch only and sorted by day, so
# Parquet row-group statistics still skip other days when they are filtered.
BATCH_ONLY = ["batch"]


def _earlier(spark: SparkSession, path: str, dates: list, batch_id: int, columns: list[str]) -> DataFrame | None:
    """Rows of earlier batches on the given days, only the named columns."""
    if not table_exists(spark, path):
        return None
    return (spark.read.parquet(path).filter(F.col("visit_date").isin(dates) & (F.col("batch") < batch_id))
            .select(*columns))


def new_visits(batch: DataFrame, batch_id: int, out_dir: str, lateness_hours: float) -> DataFrame:
    """Store the batch's visits not delivered before; return them with a ``late`` flag.

    Copies of a visit share its day, so visits are shuffled once, by day and, where a
    batch has few days, by parts of a day: repeats are dropped and files written there.
    """
    spark = batch.sparkSession
    # Days the batch touches: at most one row per calendar day, so a short list.
    days = (batch.groupBy(F.col("occurred_at").cast("date").alias("visit_date"))
            .agg(F.max("received_at").alias("latest")).collect())
    if not days:
        return clean_visit_rows(batch).withColumns({"late": F.lit(False), "batch": F.lit(batch_id).cast("long")}).limit(0)
    dates = [d["visit_date"] for d in days]
    latest = max((d["latest"] for d in days if d["latest"] is not None), default=None)
    progress = spark.createDataFrame([(latest, batch_id)], "latest timestamp_ntz, batch bigint")
    replace_partitions(progress, f"{out_dir}/progress", BATCH_ONLY)
    parts = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // len(dates))
    part, place = F.pmod(F.xxhash64("visit_id"), F.lit(parts)), ["visit_date", "_part", "visit_id"]
    fresh = (delivered_visit_rows(batch).withColumn("_part", part)
             .repartition("visit_date", "_part").dropDuplicates(place)
             .withColumn("late", hours_between(F.col("occurred_at"), F.col("received_at"))
                         > F.lit(float(lateness_hours)))
             .withColumn("batch", F.lit(batch_id).cast("long")))
    seen = _earlier(spark, f"{out_dir}/visits", dates, batch_id, ["visit_date", "visit_id"])
    if seen is not None:
        fresh = fresh.join(seen.withColumn("_part", part), place, "left_anti")
    replace_partitions(fresh.drop("_part"), f"{out_dir}/visits", BATCH_PARTITIONS)
    stored = spark.read.parquet(f"{out_dir}/visits").filter(
        F.col("visit_date").isin(dates) & (F.col("batch") == batch_id))
    replace_partitions(stored.filter("late").sortWithinPartitions("visit_date"), f"{out_dir}/late", BATCH_ONLY)
    return stored


def _closed(spark: SparkSession, out_dir: str, end: F.Column, lateness_hours: int) -> F.Column:
    """Whether no visit up to ``end`` can still arrive on time, judged by the latest arrival so far."""
    latest = spark.read.parquet(f"{out_dir}/progress").agg(F.max("latest")).first()[0]
    return F.coalesce(end < F.lit(latest).cast("timestamp_ntz") - F.expr(f"INTERVAL {lateness_hours} HOURS"),
                      F.lit(False))


# ---------------------------------------------------------------- hourly channel counts

def _hour(col: str = "occurred_at") -> F.Column:
    return F.date_trunc("hour", F.col(col)).cast("timestamp_ntz")


def process_hourly_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        fresh = new_visits(batch, batch_id, out_dir, HOURLY_LATENESS_HOURS).filter(~F.col("late")).persist()
        dates = [r[0] for r in fresh.select("visit_date").distinct().collect()]
        if not dates:
            fresh.unpersist()
            return
        combos = (fresh.filter(F.col("account_id").isNotNull())
                  .select("visit_date", _hour().alias("window_start"), "channel", "account_id").distinct())
        seen = _earlier(spark, f"{out_dir}/accounts_seen", dates, batch_id,
                        ["visit_date", "window_start", "channel", "account_id"])
        first_seen = combos if seen is None else combos.join(
            seen, ["visit_date", "window_start", "channel", "account_id"], "left_anti")
        first_seen = first_seen.withColumn("batch", F.lit(batch_id).cast("long"))
        replace_partitions(first_seen.sortWithinPartitions("visit_date"), f"{out_dir}/accounts_seen", BATCH_ONLY)
        visits = fresh.groupBy("visit_date", _hour().alias("window_start"), "channel").agg(
            F.count("*").alias("n_visits"))
        accounts = first_seen.groupBy("visit_date", "window_start", "channel").agg(
            F.count("*").alias("n_accounts"))
        parts = (visits.join(accounts, ["visit_date", "window_start", "channel"], "full")
                 .select("visit_date", "window_start", "channel",
                         F.coalesce("n_visits", F.lit(0)).alias("n_visits"),
                         F.coalesce("n_accounts", F.lit(0)).alias("n_accounts"),
                         F.lit(batch_id).cast("long").alias("batch")))
        replace_partitions(parts.sortWithinPartitions("visit_date"), f"{out_dir}/hourly_parts", BATCH_ONLY)
        fresh.unpersist()
    finally:
        batch.unpersist()


def stream_channel_hourly(spark: SparkSession, source: str, out_dir: str,
                          max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Run the hourly channel stream over what has arrived and return its counts.

    Windows that are still open when the input is exhausted are returned as
    well, since no further row is coming; a later run resumes and may add to
    them.
    """
    visits = read_stream(spark, WEB_VISITS, source, max_files_per_trigger)
    (visits.writeStream.foreachBatch(lambda df, bid: process_hourly_batch(df, bid, out_dir))
     .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start()
     .awaitTermination())
    return read_hourly(spark, out_dir, include_open=True)


def read_hourly(spark: SparkSession, out_dir: str, include_open: bool = False) -> DataFrame:
    """Visits and distinct known accounts per closed hour window and channel: the sum of the batch parts."""
    if not table_exists(spark, f"{out_dir}/hourly_parts"):
        return spark.createDataFrame([], "window_start timestamp_ntz, channel string, n_visits bigint, "
                                         "n_accounts bigint")
    parts = spark.read.parquet(f"{out_dir}/hourly_parts")
    if not include_open:
        window_end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
        parts = parts.filter(_closed(spark, out_dir, window_end, HOURLY_LATENESS_HOURS))
    return (parts.groupBy("window_start", "channel")
            .agg(F.sum("n_visits").cast("bigint").alias("n_visits"),
                 F.sum("n_accounts").cast("bigint").alias("n_accounts"))
            .filter(F.col("n_visits") > 0))


# ---------------------------------------------------------------- sessions

def process_session_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    fresh = (new_visits(batch, batch_id, out_dir, SESSION_LATENESS_HOURS)
             .filter(~F.col("late") & F.col("account_id").isNotNull())
             .select("visit_id", "account_id", "occurred_at"))
    # Sessions are left cut at the edges of spans: reading joins parts anyway.
    tagged = sessions_by_span(fresh, "account_id", "occurred_at", "visit_id", SESSION_GAP_SECONDS)
    parts = (tagged.groupBy("account_id", "_span", "session_start")
             .agg(F.max("occurred_at").alias("session_end"), F.count("*").alias("n_visits"))
             .drop("_span").withColumn("batch", F.lit(batch_id).cast("long")))
    replace_partitions(parts, f"{out_dir}/session_parts", BATCH_ONLY)


def stream_web_sessions(spark: SparkSession, source: str, out_dir: str,
                        max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Run the session stream over what has arrived and return its sessions.

    Sessions still open when the input is exhausted are returned as well,
    since no further row is coming; a later run resumes and may extend
    them.
    """
    visits = read_stream(spark, WEB_VISITS, source, max_files_per_trigger)
    (visits.writeStream.foreachBatch(lambda df, bid: process_session_batch(df, bid, out_dir))
     .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start()
     .awaitTermination())
    return read_sessions(spark, out_dir, include_open=True)


def read_sessions(spark: SparkSession, out_dir: str, include_open: bool = False) -> DataFrame:
    """Closed sessions: the parts of all batches, joined where they belong together."""
    if not table_exists(spark, f"{out_dir}/session_parts"):
        return spark.createDataFrame([], "account_id bigint, session_start timestamp_ntz, "
                                         "session_end timestamp_ntz, n_visits bigint")
    parts = spark.read.parquet(f"{out_dir}/session_parts").withColumnRenamed("session_start", "part_start")

    def joined(parts: DataFrame, keys: list[str]) -> DataFrame:
        return parts.groupBy(*keys).agg(F.max("session_end").alias("session_end"),
                                        F.sum("n_visits").cast("bigint").alias("n_visits"))

    sessions = per_session(parts, "account_id", "part_start", "batch", SESSION_GAP_SECONDS, joined, end="session_end")
    if include_open:
        return sessions
    gap_end = F.col("session_end") + F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")
    return sessions.filter(_closed(spark, out_dir, gap_end, SESSION_LATENESS_HOURS))


# Batch definitions of the two streams' final results, over the raw tables.
CHANNEL_HOURLY_SQL = CLEANED_VIEWS + """
SELECT date_trunc('hour', occurred_at) AS window_start, channel, CAST(count(DISTINCT visit_id) AS BIGINT) AS n_visits,
       CAST(count(DISTINCT account_id) AS BIGINT) AS n_accounts
FROM clean_visits WHERE (epoch_us(received_at) - epoch_us(occurred_at)) / 3600000000.0 <= 24
GROUP BY 1, 2
"""

STREAM_SESSIONS_SQL = CLEANED_VIEWS + """
, v AS (
  SELECT *, lag(occurred_at) OVER (PARTITION BY account_id ORDER BY occurred_at, visit_id) AS prev FROM clean_visits
  WHERE account_id IS NOT NULL AND (epoch_us(received_at) - epoch_us(occurred_at)) / 3600000000.0 <= 2
),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR occurred_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY account_id ORDER BY occurred_at, visit_id ROWS UNBOUNDED PRECEDING) AS sid FROM v
)
SELECT account_id, min(occurred_at) AS session_start, max(occurred_at) AS session_end, CAST(count(*) AS BIGINT) AS n_visits
FROM s GROUP BY account_id, sid
"""
