"""The current-orders table: merging order versions so a higher version always wins.

The table is Parquet partitioned by order_date and only ever added to.  A
merge appends the incoming versions that are higher than the stored ones, and
readers take the highest version of each order.  Nothing stored is deleted or
replaced, so a job that stops in the middle of a write loses nothing, and
running it again adds what is missing.

Merging is idempotent and order-independent: the same versions merged
twice, in any order or batches, give the same orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reamwise.model import current_order_rows
from reamwise.operators.versions import latest_by
from reamwise.sources.files import table_exists

CURRENT_COLUMNS = ["order_id", "account_id", "order_date", "occurred_at", "received_at", "version", "status",
                   "standard_qty", "gloss_qty", "poster_qty", "total_qty", "amount_usd", "is_cancelled"]


def merge_current_orders(spark: SparkSession, table: str, accepted: DataFrame) -> DataFrame:
    """Merge accepted order versions into the current-orders table at ``table``.

    Every version of an order has the same date, so only the days of the
    incoming rows are read.  Returns the current orders of those days.
    """
    rows = current_order_rows(accepted).select(*CURRENT_COLUMNS).persist()
    # At most one value per calendar day; as literals they prune the scan of the stored table.
    days = [r[0] for r in rows.select("order_date").distinct().collect()]
    higher = rows
    if table_exists(spark, table):
        stored = spark.read.parquet(table).filter(F.col("order_date").isin(days)).select(
            F.col("order_id").alias("_id"), F.col("version").alias("_version"))
        higher = rows.join(stored, (F.col("order_id") == F.col("_id")) & (F.col("_version") >= F.col("version")),
                           "left_anti")
    # Rebalancing keeps a day's rows together but splits a large day over several tasks.
    higher.hint("rebalance", "order_date").write.mode("append").partitionBy("order_date").parquet(table)
    rows.unpersist()
    return read_current_orders(spark, table, days)


def read_current_orders(spark: SparkSession, table: str, days: list | None = None) -> DataFrame:
    """The highest stored version of every order, of the given days or of all."""
    stored = spark.read.parquet(table)
    if days is not None:
        stored = stored.filter(F.col("order_date").isin(days))
    return latest_by(stored, ["order_id"], ["version"], CURRENT_COLUMNS[1:]).select(*CURRENT_COLUMNS)
