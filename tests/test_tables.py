"""Ingestion jobs, the current-orders merge and partitioned publishing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from reamwise import jobs
from reamwise.model import Model
from reamwise.plans import cleaned_sql, publishing, sales
from reamwise.sources import ingest
from reamwise.sources.current_table import merge_current_orders, read_current_orders
from reamwise.sources.tables import read_table
from tests.oracle import assert_matches


def fresh(spark) -> str:
    return tempfile.mkdtemp(prefix="reamwise-test-")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_jobs_match_sql_and_rerun_unchanged(spark, mid_dir):
    out = fresh(spark)
    cases = [(jobs.ingest_orders_feed, cleaned_sql.ACCEPTED_VERSIONS_SQL),
             (jobs.ingest_web_visits, cleaned_sql.CLEAN_VISITS_SQL),
             (jobs.ingest_survey_responses, cleaned_sql.VALID_RESPONSES_SQL),
             (jobs.ingest_support_tickets, cleaned_sql.CLEAN_TICKETS_SQL)]
    for i, (job, sql) in enumerate(cases):
        first = job(spark, mid_dir, f"{out}/{i}")
        assert_matches(first, mid_dir, sql)
        before = rows(first)
        assert rows(job(spark, mid_dir, f"{out}/{i}")) == before


def test_quarantine_holds_rejected_rows(spark, mid_dir):
    out = fresh(spark)
    jobs.ingest_orders_feed(spark, mid_dir, out)
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.count() > 0
    reasons = {r[0] for r in q.select(F.explode(F.split("reason", ","))).distinct().collect()}
    assert reasons <= {"null_account", "bad_status", "negative_qty"}


def test_visits_table_is_partitioned_by_day(spark, mid_dir):
    out = fresh(spark)
    jobs.ingest_web_visits(spark, mid_dir, out)
    assert any(name.startswith("visit_date=") for name in os.listdir(f"{out}/visits"))


def test_merge_in_batches_any_order_equals_one_shot(spark, mid_dir):
    accepted = ingest.order_feed_rows(read_table(spark, mid_dir, "orders_feed")).accepted
    table = f"{fresh(spark)}/current"
    # Feed the versions in three batches, highest versions first, with one batch repeated.
    parts = [accepted.filter(F.col("version") >= 3), accepted.filter(F.col("version") == 2),
             accepted.filter(F.col("version") == 1), accepted.filter(F.col("version") == 2)]
    for part in parts:
        merge_current_orders(spark, table, part)
    assert_matches(read_current_orders(spark, table), mid_dir, sales.CURRENT_ORDERS_SQL)


def test_merge_only_adds_files_and_completes_an_interrupted_write(spark, small_dir):
    accepted = ingest.order_feed_rows(read_table(spark, small_dir, "orders_feed")).accepted
    table = f"{fresh(spark)}/current"

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}

    # A write that stopped half-way leaves some of the batch's orders in the table.
    merge_current_orders(spark, table, accepted.filter(F.col("order_id") % 2 == 0))
    written = files()
    merge_current_orders(spark, table, accepted)
    assert written < files()
    assert_matches(read_current_orders(spark, table), small_dir, sales.CURRENT_ORDERS_SQL)
    complete = files()
    merge_current_orders(spark, table, accepted)
    assert spark.read.parquet(*complete).count() == read_current_orders(spark, table).count()
    assert_matches(read_current_orders(spark, table), small_dir, sales.CURRENT_ORDERS_SQL)


def test_publish_replaces_only_republished_months(spark, mid_dir):
    m = Model(spark, mid_dir)
    out = f"{fresh(spark)}/report"
    full = publishing.publish_territory_monthly(m, out)
    assert_matches(full, mid_dir, publishing.TERRITORY_MONTHLY_SQL)
    months = sorted({r["month"] for r in full.select("month").collect()})
    keep, redo = months[0], months[-1]
    listing_before = set(os.listdir(f"{out}/month={keep}"))
    publishing.publish_territory_monthly(m, out, months=[str(redo)])
    assert set(os.listdir(f"{out}/month={keep}")) == listing_before
    assert_matches(publishing.read_published(spark, out), mid_dir, publishing.TERRITORY_MONTHLY_SQL)
