"""Sales and revenue reports over live orders.

Revenue is the order amount of live orders (current, not cancelled), dated
by order_date.  Reports aggregate orders per account first and join the
account dimension afterwards, so the large order table is never joined
row by row to a dimension when a per-account total will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reamwise.functions.calendar import month_start, period_start
from reamwise.functions.measures import money, ratio, zero
from reamwise.functions.text import strip_whitespace
from reamwise.model import Model, order_line_rows
from reamwise.operators.intervals import listed_value_at, value_at
from reamwise.operators.quantiles import exact_percentiles
from reamwise.plans.cleaned_sql import CLEANED_VIEWS
from reamwise.sources.snapshots import write_snapshot

GRAIN_STEP = {"month": "1 month", "quarter": "3 months", "year": "1 year"}


def per_account_orders(m: Model) -> DataFrame:
    """Live order count and revenue per account_id (known to accounts or not)."""
    return (m.live_orders.groupBy("account_id")
            .agg(F.count("*").alias("n"), F.sum("amount_usd").alias("usd")))


# ---------------------------------------------------------------- territory

def revenue_by_territory(m: Model) -> DataFrame:
    """Live order revenue, orders and buying accounts per sales territory.

    An order belongs to the territory of its account's current rep.  Orders
    of unknown accounts or accounts without a territory form one row with a
    NULL territory, present only when such orders exist.  Every territory
    appears, with zeros when it sold nothing.  ``share`` is the territory's
    fraction of all live revenue (NULL when that total is 0).
    """
    dim = m.accounts_dim.select("account_id", "territory_id")
    by_territory = (per_account_orders(m).join(dim, "account_id", "left")
                    .groupBy("territory_id")
                    .agg(F.sum("n").alias("n_orders"), F.count("account_id").alias("n_accounts"),
                         F.sum("usd").alias("revenue_usd")))
    terr = m.territories.select("territory_id", "territory_name")
    joined = terr.join(by_territory, "territory_id", "full")
    revenue = F.coalesce("revenue_usd", F.lit(0))
    return joined.select(
        F.col("territory_id").cast("int"), "territory_name",
        zero("n_orders").alias("n_orders"), zero("n_accounts").alias("n_accounts"),
        money(revenue).alias("revenue_usd"),
        ratio(revenue, F.sum(revenue).over(Window.partitionBy())).alias("share"),
    )


REVENUE_BY_TERRITORY_SQL = CLEANED_VIEWS + """
, per_terr AS (
  SELECT d.territory_id, count(*) AS n_orders, count(DISTINCT l.account_id) AS n_accounts,
         sum(l.amount_usd) AS revenue_usd
  FROM live l LEFT JOIN accounts_dim d ON l.account_id = d.account_id
  GROUP BY d.territory_id
)
SELECT CAST(coalesce(t.territory_id, p.territory_id) AS INTEGER) AS territory_id, t.territory_name,
       CAST(coalesce(p.n_orders, 0) AS BIGINT) AS n_orders,
       CAST(coalesce(p.n_accounts, 0) AS BIGINT) AS n_accounts,
       CAST(coalesce(p.revenue_usd, 0) AS DECIMAL(18, 2)) AS revenue_usd,
       CAST(coalesce(p.revenue_usd, 0) AS DOUBLE)
         / nullif(CAST(sum(coalesce(p.revenue_usd, 0)) OVER () AS DOUBLE), 0) AS share
FROM territories t FULL JOIN per_terr p ON t.territory_id = p.territory_id
"""


def revenue_territory_rollup(m: Model) -> DataFrame:
    """Revenue rolled up from (territory, rep) pairs to territories to a grand total.

    Level 0 rows are (territory_id, rep_id) pairs with orders, level 1 rows
    territories (rep_id NULL), level 2 the grand total.  NULL ids from the
    data are ordinary values at levels 0 and 1; ``level`` tells them apart
    from subtotals.
    """
    dim = m.accounts_dim.select("account_id", "territory_id", "rep_id")
    credited = per_account_orders(m).join(dim, "account_id", "left")
    rolled = (credited.rollup("territory_id", "rep_id")
              .agg(F.grouping_id().alias("_g"), F.sum("n").alias("n_orders"), F.sum("usd").alias("revenue_usd")))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return rolled.select(F.col("territory_id").cast("int"), F.col("rep_id").cast("bigint"),
                         level.cast("int").alias("level"), zero("n_orders").alias("n_orders"),
                         money("revenue_usd").alias("revenue_usd"))


REVENUE_TERRITORY_ROLLUP_SQL = CLEANED_VIEWS + """
SELECT CAST(d.territory_id AS INTEGER) AS territory_id, CAST(d.rep_id AS BIGINT) AS rep_id,
       CAST(CASE grouping(d.territory_id, d.rep_id) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       CAST(count(*) AS BIGINT) AS n_orders, CAST(sum(l.amount_usd) AS DECIMAL(18, 2)) AS revenue_usd
FROM live l LEFT JOIN accounts_dim d ON l.account_id = d.account_id
GROUP BY ROLLUP (d.territory_id, d.rep_id)
"""


# ---------------------------------------------------------------- summary and periods

def sales_summary(m: Model) -> DataFrame:
    """One row: live order count, buying accounts, revenue and order value range.

    With no live orders the counts and revenue are 0 and the rest NULL.
    """
    return m.live_orders.agg(
        F.count("*").cast("bigint").alias("n_orders"),
        F.count_distinct("account_id").cast("bigint").alias("n_accounts"),
        money(F.coalesce(F.sum("amount_usd"), F.lit(0))).alias("revenue_usd"),
        ratio(F.sum("amount_usd"), F.count("*")).alias("avg_order_usd"),
        money(F.min("amount_usd")).alias("min_order_usd"),
        money(F.max("amount_usd")).alias("max_order_usd"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


SALES_SUMMARY_SQL = CLEANED_VIEWS + """
SELECT CAST(count(*) AS BIGINT) AS n_orders, CAST(count(DISTINCT account_id) AS BIGINT) AS n_accounts,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(18, 2)) AS revenue_usd,
       CAST(sum(amount_usd) AS DOUBLE) / nullif(count(*), 0) AS avg_order_usd,
       CAST(min(amount_usd) AS DECIMAL(18, 2)) AS min_order_usd,
       CAST(max(amount_usd) AS DECIMAL(18, 2)) AS max_order_usd,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM live
"""


def revenue_by_month(m: Model, grain: str = "month") -> DataFrame:
    """Live orders, buying accounts and revenue per month, quarter or year.

    Periods run without gaps from the period of the first to that of the
    last live order; periods without orders show 0.  The period scaffold is
    exploded from the data's own first and last period.
    """
    step = GRAIN_STEP[grain]
    per = (m.live_orders.withColumn("period", period_start(F.col("order_date"), grain))
           .groupBy("period")
           .agg(F.count("*").alias("n_orders"), F.count_distinct("account_id").alias("n_accounts"),
                F.sum("amount_usd").alias("revenue_usd")))
    periods = (per.agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
               .filter(F.col("lo").isNotNull())
               .select(F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {step}"))).alias("period")))
    return (periods.join(per, "period", "left")
            .select("period", zero("n_orders").alias("n_orders"), zero("n_accounts").alias("n_accounts"),
                    money(F.coalesce("revenue_usd", F.lit(0))).alias("revenue_usd")))


def _period_ctes(trunc: str, step: str) -> str:
    return CLEANED_VIEWS + f"""
, per AS (
  SELECT CAST(date_trunc('{trunc}', order_date) AS DATE) AS period, count(*) AS n_orders,
         count(DISTINCT account_id) AS n_accounts, sum(amount_usd) AS revenue_usd
  FROM live GROUP BY 1
),
periods AS (
  SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL {step})) AS DATE) AS period FROM per
),
series AS (
  SELECT p.period, CAST(coalesce(n_orders, 0) AS BIGINT) AS n_orders,
         CAST(coalesce(n_accounts, 0) AS BIGINT) AS n_accounts,
         CAST(coalesce(revenue_usd, 0) AS DECIMAL(18, 2)) AS revenue_usd
  FROM periods p LEFT JOIN per USING (period)
)
"""


MONTHLY_SERIES_CTES = _period_ctes("month", "'1 month'")
REVENUE_BY_MONTH_SQL = MONTHLY_SERIES_CTES + "SELECT * FROM series\n"


def monthly_series(m: Model) -> DataFrame:
    return revenue_by_month(m, "month").select("period", "revenue_usd")


def revenue_growth(m: Model) -> DataFrame:
    """Month-over-month and year-over-year growth of monthly revenue.

    The monthly series has no gaps, so the previous month and the same month
    a year earlier are 1 and 12 rows back.  The window runs over months, a
    table whose size is bounded by the calendar, not by the data volume.
    """
    w = Window.orderBy("period")
    s = (monthly_series(m)
         .withColumn("prior_month_usd", F.lag("revenue_usd", 1).over(w))
         .withColumn("prior_year_usd", F.lag("revenue_usd", 12).over(w)))
    return s.select("period", "revenue_usd", money("prior_month_usd").alias("prior_month_usd"),
                    _growth("prior_month_usd").alias("mom_growth"),
                    money("prior_year_usd").alias("prior_year_usd"),
                    _growth("prior_year_usd").alias("yoy_growth"))


def _growth(prior: str) -> F.Column:
    return ratio(F.col("revenue_usd") - F.col(prior), F.col(prior))


REVENUE_GROWTH_SQL = MONTHLY_SERIES_CTES + """
SELECT period, revenue_usd,
       CAST(lag(revenue_usd, 1) OVER w AS DECIMAL(18, 2)) AS prior_month_usd,
       CAST(revenue_usd - lag(revenue_usd, 1) OVER w AS DOUBLE)
         / nullif(CAST(lag(revenue_usd, 1) OVER w AS DOUBLE), 0) AS mom_growth,
       CAST(lag(revenue_usd, 12) OVER w AS DECIMAL(18, 2)) AS prior_year_usd,
       CAST(revenue_usd - lag(revenue_usd, 12) OVER w AS DOUBLE)
         / nullif(CAST(lag(revenue_usd, 12) OVER w AS DOUBLE), 0) AS yoy_growth
FROM series WINDOW w AS (ORDER BY period)
"""


def revenue_running_total(m: Model, months: int = 3) -> DataFrame:
    """Year-to-date revenue and a trailing ``months``-month moving average.

    Empty months count as 0; at the start of the series the average is over
    the months available.
    """
    s = monthly_series(m)
    ytd = Window.partitionBy(F.year("period")).orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    trail = Window.orderBy("period").rowsBetween(1 - months, 0)
    return s.select("period", "revenue_usd",
                    money(F.sum("revenue_usd").over(ytd)).alias("ytd_usd"),
                    ratio(F.sum("revenue_usd").over(trail), F.count("*").over(trail)).alias("moving_avg_usd"))


REVENUE_RUNNING_TOTAL_SQL = MONTHLY_SERIES_CTES + """
SELECT period, revenue_usd,
       CAST(sum(revenue_usd) OVER (PARTITION BY year(period) ORDER BY period
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18, 2)) AS ytd_usd,
       CAST(sum(revenue_usd) OVER (ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE)
         / count(*) OVER (ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_usd
FROM series
"""


def revenue_seasonality(m: Model) -> DataFrame:
    """Average revenue of each calendar month and its index against the average month.

    The last month of the series is left out when the latest live order date
    is not that month's last day, because it is incomplete.
    """
    s = monthly_series(m)
    last = m.as_of
    complete = (F.col("period") < month_start(last)) | (last == F.last_day(last))
    kept = s.filter(complete)
    per = kept.groupBy(F.month("period").alias("month_of_year")).agg(
        F.count("*").alias("n_months"), ratio(F.sum("revenue_usd"), F.count("*")).alias("avg_revenue_usd"))
    overall = kept.agg(ratio(F.sum("revenue_usd"), F.count("*"))).scalar()
    return per.select(F.col("month_of_year").cast("int"), F.col("n_months").cast("bigint"),
                      "avg_revenue_usd", ratio(F.col("avg_revenue_usd"), overall).alias("seasonal_index"))


REVENUE_SEASONALITY_SQL = MONTHLY_SERIES_CTES + """
, last_date AS (SELECT max(order_date) AS d FROM live),
kept AS (
  SELECT * FROM series, last_date
  WHERE period < CAST(date_trunc('month', d) AS DATE) OR d = last_day(d)
)
SELECT CAST(month(period) AS INTEGER) AS month_of_year, CAST(count(*) AS BIGINT) AS n_months,
       CAST(sum(revenue_usd) AS DOUBLE) / count(*) AS avg_revenue_usd,
       (CAST(sum(revenue_usd) AS DOUBLE) / count(*))
         / nullif((SELECT CAST(sum(revenue_usd) AS DOUBLE) / count(*) FROM kept), 0) AS seasonal_index
FROM kept GROUP BY 1
"""


# ---------------------------------------------------------------- products and order values

def paper_type_mix(m: Model) -> DataFrame:
    """Yearly quantity and revenue per paper type, with each type's share of the year."""
    per = (m.order_lines.groupBy(F.year("order_date").alias("year"), "paper_type")
           .agg(F.sum("qty").alias("qty"), F.sum("amount_usd").alias("revenue_usd")))
    year_total = F.sum("revenue_usd").over(Window.partitionBy("year"))
    return per.select(F.col("year").cast("int"), "paper_type", F.col("qty").cast("bigint"),
                      money("revenue_usd").alias("revenue_usd"),
                      ratio("revenue_usd", "qty").alias("usd_per_unit"),
                      ratio(F.col("revenue_usd"), year_total).alias("share"))


PAPER_TYPE_MIX_SQL = CLEANED_VIEWS + """
, per AS (
  SELECT year(order_date) AS year, paper_type, sum(qty) AS qty, sum(amount_usd) AS revenue_usd
  FROM order_lines GROUP BY 1, 2
)
SELECT CAST(year AS INTEGER) AS year, paper_type, CAST(qty AS BIGINT) AS qty,
       CAST(revenue_usd AS DECIMAL(18, 2)) AS revenue_usd,
       CAST(revenue_usd AS DOUBLE) / nullif(qty, 0) AS usd_per_unit,
       CAST(revenue_usd AS DOUBLE) / nullif(CAST(sum(revenue_usd) OVER (PARTITION BY year) AS DOUBLE), 0) AS share
FROM per
"""


def top_accounts_by_revenue(m: Model, k: int = 10) -> DataFrame:
    """The k accounts with the highest live revenue (ties: smaller account_id).

    ``orderBy().limit(k)`` plans as a top-k that keeps only k rows per task;
    only those k rows are joined to the account names.
    """
    top = (per_account_orders(m)
           .orderBy(F.col("usd").desc(), F.col("account_id").asc())
           .limit(k))
    names = m.accounts_dim.select("account_id", "account_name")
    pos = F.row_number().over(Window.orderBy(F.col("usd").desc(), F.col("account_id").asc()))
    return (top.join(names, "account_id", "left")
            .select(pos.cast("int").alias("position"), "account_id", "account_name",
                    F.col("n").cast("bigint").alias("n_orders"), money("usd").alias("revenue_usd")))


TOP_ACCOUNTS_BY_REVENUE_SQL = CLEANED_VIEWS + """
, per AS (SELECT account_id, count(*) AS n_orders, sum(amount_usd) AS revenue_usd FROM live GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue_usd DESC, per.account_id) AS INTEGER) AS position,
       per.account_id, d.account_name, CAST(n_orders AS BIGINT) AS n_orders,
       CAST(revenue_usd AS DECIMAL(18, 2)) AS revenue_usd
FROM per LEFT JOIN accounts_dim d ON per.account_id = d.account_id
ORDER BY revenue_usd DESC, per.account_id LIMIT 10
"""


def order_value_percentiles(m: Model) -> DataFrame:
    """Exact quartiles of live order amounts per account industry.

    Orders of unknown accounts or accounts without an industry form the
    NULL-industry group.
    """
    orders = m.live_orders.join(m.accounts_dim.select("account_id", "industry"), "account_id", "left")
    q = exact_percentiles(orders, ["industry"], "amount_usd",
                          {"p25_usd": 0.25, "p50_usd": 0.5, "p75_usd": 0.75}, count_as="n_orders")
    return q.select("industry", "n_orders", "p25_usd", "p50_usd", "p75_usd")


ORDER_VALUE_PERCENTILES_SQL = CLEANED_VIEWS + """
SELECT d.industry, CAST(count(*) AS BIGINT) AS n_orders,
       quantile_cont(CAST(l.amount_usd AS DOUBLE), 0.25) AS p25_usd,
       quantile_cont(CAST(l.amount_usd AS DOUBLE), 0.5) AS p50_usd,
       quantile_cont(CAST(l.amount_usd AS DOUBLE), 0.75) AS p75_usd
FROM live l LEFT JOIN accounts_dim d ON l.account_id = d.account_id
GROUP BY d.industry
"""


def order_amount_quantiles_approx(m: Model, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of live order amounts per territory.

    Uses Spark's mergeable quantile sketch (``percentile_approx``); with the
    default accuracy the rank error is at most 1/10,000, well within 1%.
    """
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    orders = m.live_orders.join(m.accounts_dim.select("account_id", "territory_id"), "account_id", "left")
    q = orders.groupBy("territory_id").agg(
        F.count("*").alias("n_orders"),
        F.percentile_approx(F.col("amount_usd").cast("double"), probs, accuracy).alias("_v"))
    zipped = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_v").alias("v"))
    return (q.select("territory_id", "n_orders", F.explode(zipped).alias("_z"))
            .select(F.col("territory_id").cast("int"), F.col("_z.p").cast("double").alias("p"),
                    F.col("n_orders").cast("bigint"), F.col("_z.v").cast("double").alias("value_usd")))


def order_time_heatmap(m: Model) -> DataFrame:
    """Live orders and revenue by ISO day of week (1 = Monday) and hour of placement.

    All 168 cells are present; the grid is generated with two small
    ``sequence`` explodes and joined to the aggregated cells.
    """
    cells = (m.live_orders
             .groupBy((F.weekday("occurred_at") + 1).alias("day_of_week"), F.hour("occurred_at").alias("hour"))
             .agg(F.count("*").alias("n_orders"), F.sum("amount_usd").alias("revenue_usd")))
    grid = (cells.sparkSession.range(1)
            .select(F.explode(F.sequence(F.lit(1), F.lit(7))).alias("day_of_week"))
            .select("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    return (grid.join(cells, ["day_of_week", "hour"], "left")
            .select(F.col("day_of_week").cast("int"), F.col("hour").cast("int"),
                    zero("n_orders").alias("n_orders"),
                    money(F.coalesce("revenue_usd", F.lit(0))).alias("revenue_usd")))


ORDER_TIME_HEATMAP_SQL = CLEANED_VIEWS + """
, cells AS (
  SELECT isodow(occurred_at) AS day_of_week, hour(occurred_at) AS hour, count(*) AS n_orders,
         sum(amount_usd) AS revenue_usd
  FROM live GROUP BY 1, 2
),
grid AS (SELECT d.day_of_week, h.hour FROM range(1, 8) d(day_of_week), range(0, 24) h(hour))
SELECT CAST(g.day_of_week AS INTEGER) AS day_of_week, CAST(g.hour AS INTEGER) AS hour,
       CAST(coalesce(n_orders, 0) AS BIGINT) AS n_orders,
       CAST(coalesce(revenue_usd, 0) AS DECIMAL(18, 2)) AS revenue_usd
FROM grid g LEFT JOIN cells c ON g.day_of_week = c.day_of_week AND g.hour = c.hour
"""


def revenue_cube(m: Model) -> DataFrame:
    """Quantity and revenue over every subset of (territory, paper type, year).

    ``grouping`` has bit 4 for territory_id, 2 for paper_type and 1 for year
    when that dimension is rolled up, so the grand total has grouping 7.
    Lines are first summed per (account, paper type, year), so the cube's
    expansion works on that smaller table.
    """
    per = (m.order_lines.groupBy("account_id", "paper_type", F.year("order_date").alias("year"))
           .agg(F.sum("qty").alias("qty"), F.sum("amount_usd").alias("usd")))
    lines = per.join(m.accounts_dim.select("account_id", "territory_id"), "account_id", "left")
    cube = (lines.cube("territory_id", "paper_type", "year")
            .agg(F.grouping_id().alias("grouping"), F.sum("qty").alias("qty"), F.sum("usd").alias("revenue_usd")))
    return cube.select(F.col("territory_id").cast("int"), "paper_type", F.col("year").cast("int"),
                       F.col("grouping").cast("int"), F.col("qty").cast("bigint"),
                       money("revenue_usd").alias("revenue_usd"))


REVENUE_CUBE_SQL = CLEANED_VIEWS + """
SELECT CAST(d.territory_id AS INTEGER) AS territory_id, l.paper_type, CAST(year(l.order_date) AS INTEGER) AS year,
       CAST(grouping(d.territory_id, l.paper_type, year(l.order_date)) AS INTEGER) AS grouping,
       CAST(sum(l.qty) AS BIGINT) AS qty, CAST(sum(l.amount_usd) AS DECIMAL(18, 2)) AS revenue_usd
FROM order_lines l LEFT JOIN accounts_dim d ON l.account_id = d.account_id
GROUP BY CUBE (d.territory_id, l.paper_type, year(l.order_date))
"""


def price_compliance(m: Model) -> DataFrame:
    """Order lines whose amount differs from quantity times the list price of the order date.

    Where several prices are valid at once, the one that started last counts.
    Lines without a valid price are listed with NULL price columns.
    """
    priced = listed_value_at(m.order_lines, m.raw("price_book"), "paper_type", "order_date", "unit_price_usd")
    expected = money(F.col("qty") * F.col("unit_price_usd"))
    return (priced.withColumn("expected_usd", expected)
            .filter(F.col("expected_usd").isNull() | (F.col("amount_usd") != F.col("expected_usd")))
            .select("order_id", "paper_type", "order_date", "qty", "amount_usd", "unit_price_usd",
                    "expected_usd", money(F.col("amount_usd") - F.col("expected_usd")).alias("diff_usd")))


# Order lines with the list price of the order date.
PRICED_LINES = """
, priced AS (
  SELECT l.*, p.unit_price_usd, CAST(l.qty * p.unit_price_usd AS DECIMAL(18, 2)) AS expected_usd
  FROM order_lines l LEFT JOIN price_book p
    ON l.paper_type = p.paper_type AND p.valid_from <= l.order_date
   AND (p.valid_to IS NULL OR l.order_date < p.valid_to)
  QUALIFY row_number() OVER (PARTITION BY l.order_id, l.paper_type ORDER BY p.valid_from DESC) = 1
)
"""

PRICE_COMPLIANCE_SQL = CLEANED_VIEWS + PRICED_LINES + """
SELECT order_id, paper_type, order_date, qty, amount_usd, unit_price_usd, expected_usd,
       CAST(amount_usd - expected_usd AS DECIMAL(18, 2)) AS diff_usd
FROM priced WHERE expected_usd IS NULL OR amount_usd <> expected_usd
"""


def sales_lines(m: Model, table: str) -> DataFrame:
    """The wide table of sales lines for analysts: one row per order line with its account, reps and list price.

    rep_id, rep_name and the territory are those of the account's current rep,
    order_rep_id is who owned the account when the order was placed.  Accounts are
    joined to orders, before these are split into lines.  The lines are written to
    ``table``, partitioned by order_month.
    """
    accounts = (m.accounts_dim.select("account_id", "account_name", "industry", "rep_id", "territory_id", "territory_name")
                .join(m.reps.select("rep_id", strip_whitespace("rep_name").alias("rep_name")), "rep_id", "left"))
    orders = value_at(m.live_orders_wide, m.owner_intervals, "account_id", "occurred_at", "rep_id", "order_rep_id")
    keep = ["order_id", "account_id", "order_date", "order_rep_id", *[c for c in accounts.columns if c != "account_id"]]
    lines = order_line_rows(orders.join(accounts, "account_id", "left"), keep)
    priced = listed_value_at(lines, m.raw("price_book"), "paper_type", "order_date", "unit_price_usd")
    wide = priced.select("order_id", "paper_type", "order_date", "account_id", "account_name", "industry", "rep_id",
                         "rep_name", "territory_id", "territory_name", "order_rep_id", "unit_price_usd", "qty", "amount_usd",
                         month_start(F.col("order_date")).alias("order_month"))
    # Rebalancing writes few files per month and still splits a large month over several tasks.
    return write_snapshot(wide.hint("rebalance", "order_month"), table, ["order_month"]).drop("order_month")


SALES_LINES_SQL = CLEANED_VIEWS + PRICED_LINES + r"""
SELECT l.order_id, l.paper_type, l.order_date, l.account_id, d.account_name, d.industry, d.rep_id,
       regexp_replace(r.rep_name, '^\s+|\s+$', '', 'g') AS rep_name, d.territory_id, d.territory_name,
       w.rep_id AS order_rep_id, l.unit_price_usd, l.qty, l.amount_usd
FROM priced l JOIN current_orders o ON l.order_id = o.order_id
LEFT JOIN accounts_dim d ON l.account_id = d.account_id
LEFT JOIN sales_reps r ON d.rep_id = r.rep_id
LEFT JOIN owner_intervals w ON l.account_id = w.account_id AND w.valid_from <= o.occurred_at
  AND (w.valid_to IS NULL OR o.occurred_at < w.valid_to)
"""


def stratified_order_sample(m: Model, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of live orders, the same fraction in every territory.

    Each order is kept when a hash of (order_id, seed) maps below
    ``fraction`` on [0, 1), so the sample depends only on the seed and the
    data, never on partitioning or task retries.
    """
    u = (F.xxhash64(F.col("order_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / F.lit(float(1 << 53)))
    kept = m.live_orders.filter(u < F.lit(float(fraction)))
    return (kept.join(m.accounts_dim.select("account_id", "territory_id"), "account_id", "left")
            .select("order_id", "account_id", F.col("territory_id").cast("int"), "order_date", "amount_usd"))


def order_change_rate(m: Model) -> DataFrame:
    """Share of orders amended or cancelled after placement, per order month.

    An order is amended when any accepted version says so, and cancelled
    when its highest version does.
    """
    per = (m.accepted_versions.groupBy("order_id")
           .agg(F.min("occurred_at").alias("occurred_at"),
                F.bool_or(F.col("status") == "amended").alias("amended"),
                F.max_by("status", "version").alias("last_status")))
    return (per.groupBy(month_start(F.col("occurred_at")).alias("order_month"))
            .agg(F.count("*").alias("n_orders"), F.count_if("amended").alias("n_amended"),
                 F.count_if(F.col("last_status") == "cancelled").alias("n_cancelled"))
            .select("order_month", F.col("n_orders").cast("bigint"), F.col("n_amended").cast("bigint"),
                    F.col("n_cancelled").cast("bigint"), ratio("n_amended", "n_orders").alias("amend_rate"),
                    ratio("n_cancelled", "n_orders").alias("cancel_rate")))


ORDER_CHANGE_RATE_SQL = CLEANED_VIEWS + """
, per AS (
  SELECT order_id, min(occurred_at) AS occurred_at, bool_or(status = 'amended') AS amended,
         arg_max(status, version) AS last_status
  FROM accepted GROUP BY order_id
)
SELECT CAST(date_trunc('month', occurred_at) AS DATE) AS order_month, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(count(*) FILTER (WHERE amended) AS BIGINT) AS n_amended,
       CAST(count(*) FILTER (WHERE last_status = 'cancelled') AS BIGINT) AS n_cancelled,
       CAST(count(*) FILTER (WHERE amended) AS DOUBLE) / count(*) AS amend_rate,
       CAST(count(*) FILTER (WHERE last_status = 'cancelled') AS DOUBLE) / count(*) AS cancel_rate
FROM per GROUP BY 1
"""


def order_lines_unpivot(m: Model) -> DataFrame:
    """Each live order as one row per paper type ordered (quantity above 0)."""
    return m.order_lines.select("order_id", "paper_type", "account_id", "order_date", "qty", "amount_usd")


ORDER_LINES_UNPIVOT_SQL = CLEANED_VIEWS + """
SELECT order_id, paper_type, account_id, order_date, qty, amount_usd FROM order_lines
"""


def current_orders(m: Model) -> DataFrame:
    """The current state of every order (see :func:`reamwise.model.current_order_rows`)."""
    return m.current_orders


CURRENT_ORDERS_SQL = CLEANED_VIEWS + """
SELECT * FROM current_orders
"""
