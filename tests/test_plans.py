"""Physical plans: no cartesian products, nested-loop joins or row-at-a-time Python UDFs."""

from __future__ import annotations

import re

import pytest

from reamwise import jobs
from reamwise.functions.text import nfc
from reamwise.model import Model
from reamwise.plans.billing import billing_differences
from reamwise.plans.customers import account_timeline

# Jobs that write tables or run streams take an output folder; they are covered elsewhere.
WRITERS = {"ingest_orders_feed", "ingest_web_visits", "ingest_survey_responses", "ingest_support_tickets",
           "current_orders_upsert", "publish_territory_monthly", "stream_current_orders", "stream_daily_revenue",
           "stream_channel_hourly", "stream_web_sessions", "sales_lines", "merge_duplicate_accounts",
           "account_activity_timeline", "reconcile_invoices", "account_monthly_history"}
REPORTS = [name for name in jobs.report_names() if name not in WRITERS]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_forbidden_operators(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_flagship_prunes_columns(spark, small_dir):
    """The order notes and the name normalisation are never touched by the flagship report."""
    df = jobs.revenue_by_territory(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and not any("notes" in s for s in schemas)
    assert "ArrowEvalPython" not in plan


@pytest.mark.parametrize("report", [jobs.nps_by_territory, jobs.nps_monthly_trend, jobs.csat_by_rep])
def test_score_reports_read_no_comments(spark, small_dir, report):
    plan = report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "survey_responses" in plan and "comment" not in plan


@pytest.mark.parametrize("report, most", [(jobs.web_sessions, 6), (jobs.web_funnel_by_channel, 7),
                                          (jobs.visit_to_order_conversion, 18)])
def test_session_reports_shuffle_visits_few_times(spark, small_dir, report, most):
    plan = report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= most


@pytest.mark.parametrize("report", [jobs.web_sessions, jobs.web_funnel_by_channel, jobs.visit_to_order_conversion])
def test_session_reports_do_not_shuffle_visits_by_id(spark, small_dir, report):
    plan = report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(visit_id" not in plan


def test_last_touch_reads_and_shuffles_orders_and_visits_once(spark, small_dir):
    plan = jobs.last_touch_attribution(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2 and "Join" not in plan
    assert plan.count("Exchange hashpartitioning(account_id") == 1


def test_timeline_does_not_shuffle_visits_by_id(spark, small_dir):
    plan = account_timeline(Model(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "web_visits" in plan and "hashpartitioning(visit_id" not in plan


@pytest.mark.parametrize("report", [jobs.linear_touch_attribution, jobs.data_quality_report, jobs.products_bought_together])
def test_wide_groups_are_dealt_to_all_tasks(spark, small_dir, report):
    """Partitions of a number that is asked for are not merged into few large ones."""
    plan = report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_billing_groups_are_dealt_to_all_tasks(spark, small_dir):
    plan = billing_differences(Model(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_only_texts_beyond_ascii_are_sent_to_python(spark):
    df = spark.createDataFrame([("cafe\u0301",), ("plain",), (None,), ("",)], "t string").select(nfc("t").alias("t"))
    assert [r.t for r in df.collect()] == ["caf\u00e9", "plain", None, ""]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "RLIKE" in plan
