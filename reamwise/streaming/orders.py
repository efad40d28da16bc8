"""Keep current orders and daily revenue up to date from the order feed stream.

Each micro-batch is validated like the batch ingestion (bad rows go to a
quarantine table, one partition per batch id), then merged into the
current-orders table partitioned by order_date, where a version replaces the
stored row only when its number is higher.  Daily revenue is recomputed for
the order dates the batch touched, from the merged current orders, so a
replaced version's contribution is withdrawn and the new one added.

Progress lives in the streaming checkpoint; every write of a batch is
idempotent (merges keep the highest version, partition writes replace), so
a batch retried after a failure, or a restart from the last committed
batch, neither loses nor double-counts a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reamwise.functions.measures import MONEY
from reamwise.plans.cleaned_sql import CLEANED_VIEWS
from reamwise.sources.current_table import merge_current_orders, read_current_orders
from reamwise.sources.files import table_exists
from reamwise.sources.ingest import order_feed_rows
from reamwise.sources.schemas import ORDERS_FEED
from reamwise.sources.sinks import replace_partitions
from reamwise.streaming.sources import FILES_PER_BATCH, read_stream


def _daily_totals(current: DataFrame) -> DataFrame:
    """Live orders and revenue per order_date; dates whose orders are all cancelled keep a zero row."""
    live = ~F.col("is_cancelled")
    return (current.groupBy("order_date")
            .agg(F.count_if(live).alias("n_orders"),
                 F.coalesce(F.sum(F.when(live, F.col("amount_usd"))), F.lit(0)).cast(MONEY).alias("revenue_usd")))


def process_order_batch(batch: DataFrame, batch_id: int, out_dir: str, daily: bool = True) -> None:
    """Validate, quarantine and merge one micro-batch of the order feed."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        split = order_feed_rows(batch)
        rejected = split.rejected.withColumn("batch_id", F.lit(batch_id))
        replace_partitions(rejected, f"{out_dir}/quarantine", ["batch_id"])
        touched = merge_current_orders(spark, f"{out_dir}/current", split.accepted)
        if daily:
            replace_partitions(_daily_totals(touched).repartition("order_date"), f"{out_dir}/daily", ["order_date"])
    finally:
        batch.unpersist()


def run_order_stream(spark: SparkSession, source: str, out_dir: str, daily: bool = True,
                     max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Process everything that has arrived under ``source`` and stop.

    Uses the ``availableNow`` trigger: all files present at start are taken
    in bounded micro-batches, then the query stops.  Run it again later and
    it resumes after the last committed batch.
    """
    feed = read_stream(spark, ORDERS_FEED, source, max_files_per_trigger)
    query = (feed.writeStream
             .foreachBatch(lambda df, bid: process_order_batch(df, bid, out_dir, daily))
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Live revenue per order date with at least one live order."""
    if not table_exists(spark, f"{out_dir}/daily"):
        return spark.createDataFrame([], "order_date date, n_orders bigint, revenue_usd decimal(18,2)")
    daily = spark.read.parquet(f"{out_dir}/daily")
    return (daily.filter(F.col("n_orders") > 0)
            .select(F.col("order_date").cast("date"), F.col("n_orders").cast("bigint"), "revenue_usd"))


def stream_current_orders(spark: SparkSession, source: str, out_dir: str,
                          max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Run the order stream over what has arrived and return the current-orders table."""
    run_order_stream(spark, source, out_dir, daily=False, max_files_per_trigger=max_files_per_trigger)
    return read_current_orders(spark, f"{out_dir}/current")


def stream_daily_revenue(spark: SparkSession, source: str, out_dir: str,
                         max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Run the order stream over what has arrived and return live revenue per order date."""
    run_order_stream(spark, source, out_dir, daily=True, max_files_per_trigger=max_files_per_trigger)
    return read_daily_revenue(spark, out_dir)


DAILY_REVENUE_SQL = CLEANED_VIEWS + """
SELECT order_date, CAST(count(*) AS BIGINT) AS n_orders, CAST(sum(amount_usd) AS DECIMAL(18, 2)) AS revenue_usd
FROM live GROUP BY 1
"""
