"""Order-feed streams: batches, restarts and repeats give the batch result."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from reamwise.model import Model
from reamwise.plans import sales
from reamwise.sources.tables import read_table
from reamwise.streaming import orders
from tests.oracle import assert_matches

def land_in_arrival_order(spark, feed, landing: str, n_files: int) -> None:
    """Write the feed as ``n_files`` files in received_at order, like an arriving feed."""
    ranked = feed.withColumn("_part", F.ntile(n_files).over(Window.orderBy("received_at", "order_id", "version")))
    for i in range(1, n_files + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            f"{landing}/part-{i:03d}")


def test_stream_in_batches_with_restart_equals_batch(spark, small_dir):
    feed = read_table(spark, small_dir, "orders_feed")
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    land_in_arrival_order(spark, feed, f"{landing}/a", 3)
    orders.stream_daily_revenue(spark, f"{landing}/*/*", out, max_files_per_trigger=1)
    # More files arrive, including a repeat delivery of the first file; the job restarts.
    land_in_arrival_order(spark, feed, f"{landing}/b", 2)
    got = orders.stream_daily_revenue(spark, f"{landing}/*/*", out, max_files_per_trigger=1)
    assert_matches(got, small_dir, orders.DAILY_REVENUE_SQL)
    current = orders.stream_current_orders(spark, f"{landing}/*/*", out)
    assert_matches(current, small_dir, sales.CURRENT_ORDERS_SQL)
    assert spark.read.parquet(f"{out}/quarantine").count() > 0


def test_stream_over_raw_file(spark, small_dir):
    out = tempfile.mkdtemp(prefix="stream-out-")
    got = orders.stream_current_orders(spark, f"{small_dir}/orders_feed.parquet", out)
    assert_matches(got, small_dir, sales.CURRENT_ORDERS_SQL)
    m = Model(spark, small_dir)
    assert got.count() == m.current_orders.count()
