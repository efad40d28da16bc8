"""Data quality checks and SQL access to the cleaned tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reamwise.model import Model
from reamwise.operators.dealing import deal
from reamwise.plans.cleaned_sql import CLEANED_VIEWS
from reamwise.sources.ingest import ORDER_STATUSES, QUANTITY_COLUMNS, normalised_status
from reamwise.sources.schemas import WEB_VISITS

CHECK_NAMES = (
    "orders_null_account", "orders_bad_status", "orders_negative_qty", "orders_qty_total_mismatch",
    "orders_amount_total_mismatch", "orders_unknown_account", "visits_repeated",
    "surveys_score_out_of_range", "tickets_bad_times", "reps_unknown_manager",
)


def _checks(df: DataFrame, failures: dict[str, F.Column]) -> DataFrame:
    """One row per named check over ``df``: n_failed and n_checked, from one scan."""
    agg = df.agg(F.count("*").alias("_n"), *[F.count_if(c).alias(name) for name, c in failures.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in failures)
    return agg.selectExpr(f"stack({len(failures)}, {pairs}) AS (check_name, n_failed)", "_n AS n_checked")


def data_quality_report(m: Model) -> DataFrame:
    """Rows failing each named check across the raw tables; all ten checks always appear.

    The five order-feed checks share one scan of the feed; every check is a
    conditional count, so each table is read once and combined map-side.  Visits are
    dealt by id first, so that every task compares only its share of them.
    """
    feed = m.raw("orders_feed")
    qty_sum = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in QUANTITY_COLUMNS])
    amt_sum = reduce(lambda a, b: a + b, [F.coalesce(F.col(f"{t}_amt_usd"), F.lit(0))
                                          for t in ("standard", "gloss", "poster")])
    negative = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in QUANTITY_COLUMNS])
    orders = _checks(feed, {
        "orders_null_account": F.col("account_id").isNull(),
        "orders_bad_status": ~F.coalesce(normalised_status(F.col("status")).isin(*ORDER_STATUSES), F.lit(False)),
        "orders_negative_qty": negative,
        "orders_qty_total_mismatch": ~F.col("total_qty").eqNullSafe(qty_sum),
        "orders_amount_total_mismatch": ~F.col("total_amt_usd").eqNullSafe(amt_sum),
    })
    known = m.raw("accounts").select("account_id").withColumn("_known", F.lit(True))
    current = m.current_orders.select("account_id").join(known, "account_id", "left")
    unknown = _checks(current, {"orders_unknown_account": F.col("_known").isNull()})
    visits = deal(m.raw("web_visits"), "visit_id")
    repeated = (visits.groupBy(*WEB_VISITS.fieldNames()).agg(F.count("*").alias("_n"))
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_checked"), F.count("*").alias("_d"))
                .select(F.lit("visits_repeated").alias("check_name"),
                        (F.col("n_checked") - F.col("_d")).alias("n_failed"), "n_checked"))
    surveys = _checks(m.raw("survey_responses"), {
        "surveys_score_out_of_range": F.coalesce((F.col("nps_score") < 0) | (F.col("nps_score") > 10), F.lit(False))})
    tickets = _checks(m.clean_tickets, {"tickets_bad_times": F.col("invalid")})
    reps = m.raw("sales_reps")
    managers = reps.select(F.col("rep_id").alias("manager_id")).withColumn("_m", F.lit(True))
    rep_rows = reps.select("manager_id").join(managers, "manager_id", "left")
    unknown_mgr = _checks(rep_rows, {"reps_unknown_manager": F.col("manager_id").isNotNull() & F.col("_m").isNull()})
    parts = [orders, unknown, repeated, surveys, tickets, unknown_mgr]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("check_name", F.col("n_failed").cast("bigint"), F.col("n_checked").cast("bigint"))


DATA_QUALITY_REPORT_SQL = CLEANED_VIEWS + """
SELECT check_name, CAST(n_failed AS BIGINT) AS n_failed, CAST(n_checked AS BIGINT) AS n_checked FROM (
  SELECT 'orders_null_account' AS check_name, count(*) FILTER (WHERE account_id IS NULL) AS n_failed, count(*) AS n_checked FROM orders_feed
  UNION ALL SELECT 'orders_bad_status', count(*) FILTER (WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) NOT IN ('placed', 'amended', 'cancelled') OR status IS NULL), count(*) FROM orders_feed
  UNION ALL SELECT 'orders_negative_qty', count(*) FILTER (WHERE standard_qty < 0 OR gloss_qty < 0 OR poster_qty < 0), count(*) FROM orders_feed
  UNION ALL SELECT 'orders_qty_total_mismatch', count(*) FILTER (WHERE total_qty IS DISTINCT FROM coalesce(standard_qty, 0) + coalesce(gloss_qty, 0) + coalesce(poster_qty, 0)), count(*) FROM orders_feed
  UNION ALL SELECT 'orders_amount_total_mismatch', count(*) FILTER (WHERE total_amt_usd IS DISTINCT FROM coalesce(standard_amt_usd, 0) + coalesce(gloss_amt_usd, 0) + coalesce(poster_amt_usd, 0)), count(*) FROM orders_feed
  UNION ALL SELECT 'orders_unknown_account', count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM accounts)), count(*) FROM current_orders
  UNION ALL SELECT 'visits_repeated', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_visits)), count(*) FROM web_visits
  UNION ALL SELECT 'surveys_score_out_of_range', count(*) FILTER (WHERE nps_score < 0 OR nps_score > 10), count(*) FROM survey_responses
  UNION ALL SELECT 'tickets_bad_times', count(*) FILTER (WHERE invalid), count(*) FROM clean_tickets
  UNION ALL SELECT 'reps_unknown_manager', count(*) FILTER (WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT rep_id FROM sales_reps)), count(*) FROM sales_reps
)
"""


REPORT_VIEWS = ("current_orders", "live_orders", "order_lines", "accounts_dim", "reps", "territories",
                "owner_intervals", "clean_visits", "valid_responses", "clean_tickets")


def register_views(m: Model, prefix: str = "") -> list[str]:
    """Register the cleaned tables as temporary views for ad hoc SQL; returns their names.

    Views are lazy: a query over them is planned by Catalyst together with
    the cleaning steps, so filters and column pruning reach the raw scans.
    """
    names = []
    for name in REPORT_VIEWS:
        view = f"{prefix}{name}"
        getattr(m, name).createOrReplaceTempView(view)
        names.append(view)
    return names


def sql_report_views(m: Model, prefix: str = "") -> DataFrame:
    """Register the views and return, as a first report over them, each view's row count."""
    names = register_views(m, prefix)
    union = " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS n_rows FROM {n}" for n in names)
    return m.spark.sql(union)


def run_sql(m: Model, query: str, args: dict | None = None, prefix: str = "") -> DataFrame:
    """Run an analyst's SQL over the cleaned views, with optional named parameters."""
    register_views(m, prefix)
    return m.spark.sql(query, args=args) if args else m.spark.sql(query)
