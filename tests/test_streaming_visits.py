"""Visit streams: batches, repeats and restarts give the batch definitions."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from reamwise.operators.sequences import SPAN_DAYS
from reamwise.sources.schemas import WEB_VISITS
from reamwise.sources.tables import read_table
from reamwise.streaming import visits
from tests.oracle import assert_matches

def land(spark, df, landing: str, n_files: int) -> None:
    """Write rows as ``n_files`` files in received_at order, like an arriving feed."""
    ranked = df.withColumn("_p", F.ntile(n_files).over(Window.orderBy("received_at", "visit_id")))
    for i in range(1, n_files + 1):
        ranked.filter(F.col("_p") == i).drop("_p").coalesce(1).write.mode("overwrite").parquet(
            f"{landing}/part-{i:03d}")


def test_hourly_stream_in_batches_with_restart(spark, small_dir):
    raw = read_table(spark, small_dir, "web_visits")
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="visits-out-")
    land(spark, raw, f"{landing}/a", 3)
    visits.stream_channel_hourly(spark, f"{landing}/*/*", out, max_files_per_trigger=1)
    land(spark, raw, f"{landing}/b", 2)
    got = visits.stream_channel_hourly(spark, f"{landing}/*/*", out, max_files_per_trigger=1)
    assert_matches(got, small_dir, visits.CHANNEL_HOURLY_SQL)
    assert spark.read.parquet(f"{out}/late").count() > 0


def test_session_stream_in_batches_equals_definition(spark, small_dir):
    raw = read_table(spark, small_dir, "web_visits")
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="sessions-out-")
    land(spark, raw, f"{landing}/a", 4)
    got = visits.stream_web_sessions(spark, f"{landing}/*/*", out, max_files_per_trigger=1)
    assert_matches(got, small_dir, visits.STREAM_SESSIONS_SQL)
    assert visits.read_sessions(spark, out).count() > 0


def at(hours: float) -> datetime:
    return datetime(2025, 3, 1) + timedelta(hours=hours)


def batch_of(spark, rows: list[tuple[int, int, float]]):
    """Made-up visits (visit_id, account_id, hour) that arrive when they happen."""
    full = [(visit, account, at(hour), at(hour), "search", "/", None, "phone") for visit, account, hour in rows]
    return spark.createDataFrame(full, WEB_VISITS)


def test_files_out_of_order_give_the_same_sessions(spark):
    # The visit at 10:20 comes last and links what would otherwise be two sessions.
    batches = [[(1, 7, 10.0), (5, 8, 23.9)], [(3, 7, 10 + 40 / 60), (4, 7, 30.0)],
               [(6, 8, 24.2), (1, 7, 10.0)], [(2, 7, 10 + 20 / 60)]]
    want = {(7, at(10), at(10 + 40 / 60), 3), (7, at(30), at(30), 1), (8, at(23.9), at(24.2), 2)}
    for order in (batches, batches[::-1]):
        out = tempfile.mkdtemp(prefix="sessions-out-")
        for i, rows in enumerate(order):
            visits.process_session_batch(batch_of(spark, rows), i, out)
        visits.process_session_batch(batch_of(spark, order[-1]), len(order) - 1, out)  # a retry
        assert {tuple(r) for r in visits.read_sessions(spark, out, include_open=True).collect()} == want
        closed = visits.read_sessions(spark, out).collect()
        assert {tuple(r) for r in closed} == {w for w in want if w[2] != at(30)}


def test_a_session_over_the_edge_of_a_span_is_stored_in_parts_and_read_whole(spark):
    """No visit is shuffled again to join the parts before they are stored."""
    edge = datetime(1970, 1, 1) + timedelta(days=221 * SPAN_DAYS)
    hour = (edge - at(0)).total_seconds() / 3600
    out = tempfile.mkdtemp(prefix="sessions-out-")
    visits.process_session_batch(batch_of(spark, [(1, 7, hour - 0.25), (2, 7, hour), (2, 7, hour), (3, 7, hour + 0.25)]), 0, out)
    assert spark.read.parquet(f"{out}/session_parts").count() == 2
    got = visits.read_sessions(spark, out, include_open=True).collect()
    assert [tuple(r) for r in got] == [(7, edge - timedelta(minutes=15), edge + timedelta(minutes=15), 3)]


def test_hour_is_published_once_closed(spark):
    out = tempfile.mkdtemp(prefix="visits-out-")
    visits.process_hourly_batch(batch_of(spark, [(1, 7, 10.5), (2, 8, 34.9)]), 0, out)
    assert visits.read_hourly(spark, out).count() == 0
    visits.process_hourly_batch(batch_of(spark, [(3, 7, 35.1)]), 1, out)
    assert [r["window_start"] for r in visits.read_hourly(spark, out).collect()] == [at(10)]
    assert visits.read_hourly(spark, out, include_open=True).count() == 3
