"""Sales quotes: how well reps win them, and what the open ones promise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reamwise.functions.measures import MONEY, money, ratio, zero
from reamwise.functions.text import strip_whitespace
from reamwise.model import Model
from reamwise.operators.quantiles import exact_percentiles
from reamwise.plans.cleaned_sql import CLEANED_VIEWS

OPEN_STATUSES = ("draft", "sent")


def quote_rows(m: Model) -> DataFrame:
    """Quotes, each once, with trimmed and lower-cased status; a missing amount is 0."""
    return (m.raw("quotes").dropDuplicates(["quote_id"])
            .withColumns({"status": F.lower(strip_whitespace("status")),
                          "amount_usd": F.coalesce("amount_usd", F.lit(0)).cast(MONEY)}))


def rep_quote_win_rate(m: Model) -> DataFrame:
    """How often, for how much and how fast each rep turns quotes into orders.

    Rates compare won quotes with all that were decided.  The median counts days
    from creation to win; quotes won before they were created are left out of it.
    """
    quotes = quote_rows(m).filter(F.col("rep_id").isNotNull())
    won, lost, usd = F.col("status") == "won", F.col("status") == "lost", F.col("amount_usd")
    nothing = F.lit(0).cast(MONEY)
    sums = quotes.groupBy("rep_id").agg(
        F.count("*").alias("n_quotes"), F.count_if(won).alias("n_won"), F.count_if(lost).alias("n_lost"),
        F.sum(F.when(won, usd).otherwise(nothing)).alias("won_usd"),
        F.sum(F.when(won | lost, usd).otherwise(nothing)).alias("decided_usd"))
    days = F.datediff(F.col("closed_at").cast("date"), F.col("created_at").cast("date"))
    speed = exact_percentiles(quotes.filter(won & (F.col("closed_at") >= F.col("created_at"))), ["rep_id"], days,
                              {"median_days_to_win": 0.5}, ranges=1)
    return (sums.join(speed, "rep_id", "left")
            .select("rep_id", "n_quotes", "n_won", "n_lost", ratio("n_won", F.col("n_won") + F.col("n_lost")).alias("win_rate"),
                    money("won_usd").alias("won_usd"), ratio("won_usd", "decided_usd").alias("value_win_rate"),
                    "median_days_to_win"))


# One row per quote.
QUOTE_ROWS = r"""
, quote_rows AS (
  SELECT * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, coalesce(amount_usd, 0) AS amount_usd)
  FROM quotes QUALIFY row_number() OVER (PARTITION BY quote_id) = 1
)
"""

REP_QUOTE_WIN_RATE_SQL = CLEANED_VIEWS + QUOTE_ROWS + """
, q AS (
  SELECT *, status = 'won' AS won, status IN ('won', 'lost') AS decided,
         CASE WHEN status = 'won' AND closed_at >= created_at THEN CAST(closed_at AS DATE) - CAST(created_at AS DATE) END AS days
  FROM quote_rows WHERE rep_id IS NOT NULL
)
SELECT rep_id, count(*) AS n_quotes, count(*) FILTER (WHERE won) AS n_won,
       count(*) FILTER (WHERE decided AND NOT won) AS n_lost,
       CAST(count(*) FILTER (WHERE won) AS DOUBLE) / nullif(count(*) FILTER (WHERE decided), 0) AS win_rate,
       CAST(coalesce(sum(amount_usd) FILTER (WHERE won), 0) AS DECIMAL(18, 2)) AS won_usd,
       CAST(coalesce(sum(amount_usd) FILTER (WHERE won), 0) AS DOUBLE)
         / nullif(CAST(sum(amount_usd) FILTER (WHERE decided) AS DOUBLE), 0) AS value_win_rate,
       quantile_cont(CAST(days AS DOUBLE), 0.5) AS median_days_to_win
FROM q GROUP BY rep_id
"""


def rep_pipeline_coverage(m: Model) -> DataFrame:
    """Each rep's open quotes, and how far those due in the coming quarter cover its quota.

    The coming quarter is the one after the quarter of the latest live order.  Reps
    who have left before it have no quota.
    """
    quarter = F.add_months(F.trunc(m.as_of, "quarter"), 3)
    open_quotes = quote_rows(m).filter(F.col("status").isin(*OPEN_STATUSES) & F.col("rep_id").isNotNull())
    due = (F.col("expected_order_date") >= quarter) & (F.col("expected_order_date") < F.add_months(quarter, 3))
    sums = open_quotes.groupBy("rep_id").agg(
        F.count("*").alias("n_open"), F.sum("amount_usd").alias("open_usd"),
        F.sum(F.when(due, F.col("amount_usd"))).alias("due_usd"))
    quota = F.when(F.col("end_date").isNull() | (F.col("end_date") >= quarter), F.col("monthly_quota_usd") * 3)
    return (m.reps.join(sums, "rep_id", "left")
            .select("rep_id", quarter.alias("quarter"), zero("n_open").alias("n_open"),
                    *[money(F.coalesce(c, F.lit(0))).alias(c) for c in ("open_usd", "due_usd")], money(quota).alias("quota_usd"))
            .withColumn("coverage", ratio("due_usd", "quota_usd")))


REP_PIPELINE_COVERAGE_SQL = CLEANED_VIEWS + QUOTE_ROWS + """
, coming AS (SELECT CAST(date_trunc('quarter', as_of) + INTERVAL 3 MONTH AS DATE) AS quarter FROM as_of_date),
sums AS (
  SELECT rep_id, count(*) AS n_open, sum(amount_usd) AS open_usd,
         sum(amount_usd) FILTER (WHERE expected_order_date >= quarter AND expected_order_date < quarter + INTERVAL 3 MONTH) AS due_usd
  FROM quote_rows, coming WHERE status IN ('draft', 'sent') GROUP BY rep_id
),
covered AS (
  SELECT r.rep_id, c.quarter, coalesce(s.n_open, 0) AS n_open, CAST(coalesce(s.open_usd, 0) AS DECIMAL(18, 2)) AS open_usd,
         CAST(coalesce(s.due_usd, 0) AS DECIMAL(18, 2)) AS due_usd,
         CAST(CASE WHEN r.end_date IS NULL OR r.end_date >= c.quarter THEN 3 * r.monthly_quota_usd END AS DECIMAL(18, 2)) AS quota_usd
  FROM sales_reps r CROSS JOIN coming c LEFT JOIN sums s ON r.rep_id = s.rep_id
)
SELECT *, CAST(due_usd AS DOUBLE) / nullif(CAST(quota_usd AS DOUBLE), 0) AS coverage FROM covered
"""
