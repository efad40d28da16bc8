"""Customer (account) reports: lifetime value, tiers, RFM, cadence, cohorts, churn.

Only accounts present in ``accounts`` are reported unless a report says
otherwise; live orders of unknown account ids still count where the report
groups them under a NULL dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reamwise.functions.calendar import calendar_months, month_start
from reamwise.functions.measures import money, ratio, zero
from reamwise.model import Model
from reamwise.operators.quantiles import exact_percentiles, quartile_cuts, score_above, score_below
from reamwise.operators.running import running_sum
from reamwise.operators.sequences import adjacent_value, month_number
from reamwise.operators.similarity import close_pairs
from reamwise.operators.spatial import nearest_neighbours
from reamwise.plans.cleaned_sql import CLEANED_VIEWS


def account_lifetime_value(m: Model) -> DataFrame:
    """Every account's live order count, revenue, average order and first and last order.

    Accounts without orders are kept with 0 orders and revenue; orders of
    account ids unknown to ``accounts`` are left out.
    """
    per = (m.live_orders.groupBy("account_id")
           .agg(F.count("*").alias("n_orders"), F.sum("amount_usd").alias("revenue_usd"),
                F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")))
    acc = m.raw("accounts").select("account_id")
    return (acc.join(per, "account_id", "left")
            .select("account_id", zero("n_orders").alias("n_orders"),
                    money(F.coalesce("revenue_usd", F.lit(0))).alias("revenue_usd"),
                    ratio("revenue_usd", "n_orders").alias("avg_order_usd"),
                    "first_order_date", "last_order_date",
                    F.datediff("last_order_date", "first_order_date").cast("int").alias("tenure_days")))


ALV_CTE = """
, alv AS (
  SELECT a.account_id, CAST(coalesce(p.n_orders, 0) AS BIGINT) AS n_orders,
         CAST(coalesce(p.revenue_usd, 0) AS DECIMAL(18, 2)) AS revenue_usd,
         CAST(p.revenue_usd AS DOUBLE) / nullif(p.n_orders, 0) AS avg_order_usd,
         p.first_order_date, p.last_order_date,
         CAST(p.last_order_date - p.first_order_date AS INTEGER) AS tenure_days
  FROM accounts a LEFT JOIN (
    SELECT account_id, count(*) AS n_orders, sum(amount_usd) AS revenue_usd,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM live GROUP BY account_id) p ON a.account_id = p.account_id
)
"""

ACCOUNT_LIFETIME_VALUE_SQL = CLEANED_VIEWS + ALV_CTE + "SELECT * FROM alv\n"


def top_accounts_by_territory(m: Model, k: int = 5) -> DataFrame:
    """The k buying accounts with the highest revenue in each territory (NULL is a group).

    The ``row_number() <= k`` filter plans as a window group limit, so each
    task keeps only its own top k per territory before the shuffle.
    """
    alv = account_lifetime_value(m).filter(F.col("n_orders") > 0)
    ranked = alv.join(m.accounts_dim.select("account_id", "territory_id"), "account_id", "left")
    w = Window.partitionBy("territory_id").orderBy(F.col("revenue_usd").desc(), F.col("account_id").asc())
    return (ranked.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
            .select(F.col("territory_id").cast("int"), F.col("position").cast("int"), "account_id", "revenue_usd"))


TOP_ACCOUNTS_BY_TERRITORY_SQL = CLEANED_VIEWS + ALV_CTE + """
SELECT * FROM (
  SELECT CAST(d.territory_id AS INTEGER) AS territory_id,
         CAST(row_number() OVER (PARTITION BY d.territory_id ORDER BY alv.revenue_usd DESC, alv.account_id)
              AS INTEGER) AS position,
         alv.account_id, alv.revenue_usd
  FROM alv JOIN accounts_dim d ON alv.account_id = d.account_id
  WHERE alv.n_orders > 0)
WHERE position <= 5
"""


SPEND_TIERS = ("low", "mid", "high")


def account_spend_tiers(m: Model, mid: float = 10_000, high: float = 50_000) -> DataFrame:
    """Accounts and revenue per spend tier; all three tiers always appear.

    'high' from ``high`` dollars, 'mid' from ``mid``, else 'low' (accounts
    without orders included); lower bounds are inclusive.
    """
    alv = account_lifetime_value(m)
    rev = F.col("revenue_usd")
    tier = F.when(rev >= F.lit(high), "high").when(rev >= F.lit(mid), "mid").otherwise("low")
    per = alv.groupBy(tier.alias("tier")).agg(F.count("*").alias("n_accounts"), F.sum("revenue_usd").alias("usd"))
    tiers = alv.sparkSession.range(1).select(F.explode(F.array(*[F.lit(t) for t in SPEND_TIERS])).alias("tier"))
    return (tiers.join(per, "tier", "left")
            .select("tier", zero("n_accounts").alias("n_accounts"),
                    money(F.coalesce("usd", F.lit(0))).alias("revenue_usd")))


ACCOUNT_SPEND_TIERS_SQL = CLEANED_VIEWS + ALV_CTE + """
, per AS (
  SELECT CASE WHEN revenue_usd >= 50000 THEN 'high' WHEN revenue_usd >= 10000 THEN 'mid' ELSE 'low' END AS tier,
         count(*) AS n_accounts, sum(revenue_usd) AS usd
  FROM alv GROUP BY 1
)
SELECT t.tier, CAST(coalesce(n_accounts, 0) AS BIGINT) AS n_accounts,
       CAST(coalesce(usd, 0) AS DECIMAL(18, 2)) AS revenue_usd
FROM (VALUES ('low'), ('mid'), ('high')) t(tier) LEFT JOIN per USING (tier)
"""


def account_rfm(m: Model, as_of: str | None = None) -> DataFrame:
    """Recency, frequency and monetary scores of every buying account.

    Cut points are the exact 25th, 50th and 75th percentiles of each measure
    over the buying accounts, computed as scalar subqueries; f and m score
    1 plus the cut points the value is above, r 1 plus those it is below.
    """
    day = m.as_of_or(as_of)
    acc = m.raw("accounts").select("account_id")
    per = (m.live_orders.filter(F.col("order_date") <= day)
           .groupBy("account_id")
           .agg(F.max("order_date").alias("last"), F.count("*").alias("n_orders"),
                F.sum("amount_usd").alias("revenue_usd"))
           .join(acc, "account_id", "left_semi")
           .select("account_id", F.datediff(day, "last").cast("int").alias("recency_days"),
                   F.col("n_orders").cast("bigint"), money("revenue_usd").alias("revenue_usd")))
    cuts = quartile_cuts(per, ["recency_days", "n_orders", "revenue_usd"])
    r_cuts, f_cuts, m_cuts = cuts["recency_days"], cuts["n_orders"], cuts["revenue_usd"]
    scored = per.select("*", score_below(F.col("recency_days"), r_cuts).alias("r_score"),
                        score_above(F.col("n_orders"), f_cuts).alias("f_score"),
                        score_above(F.col("revenue_usd"), m_cuts).alias("m_score"))
    return scored.withColumn("rfm_code", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                                  F.col("m_score").cast("string")))


RFM_CTE = """
, rfm_base AS (
  SELECT l.account_id, CAST((SELECT as_of FROM as_of_date) - max(order_date) AS INTEGER) AS recency_days,
         CAST(count(*) AS BIGINT) AS n_orders, CAST(sum(amount_usd) AS DECIMAL(18, 2)) AS revenue_usd
  FROM live l JOIN accounts a ON l.account_id = a.account_id
  WHERE order_date <= (SELECT as_of FROM as_of_date)
  GROUP BY l.account_id
),
cuts AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.25, 0.5, 0.75]) AS rc,
         quantile_cont(CAST(n_orders AS DOUBLE), [0.25, 0.5, 0.75]) AS fc,
         quantile_cont(CAST(revenue_usd AS DOUBLE), [0.25, 0.5, 0.75]) AS mc
  FROM rfm_base
),
rfm AS (
  SELECT b.*,
    CAST(1 + (CAST(recency_days < rc[1] AS INTEGER) + CAST(recency_days < rc[2] AS INTEGER) + CAST(recency_days < rc[3] AS INTEGER)) AS INTEGER) AS r_score,
    CAST(1 + (CAST(n_orders > fc[1] AS INTEGER) + CAST(n_orders > fc[2] AS INTEGER) + CAST(n_orders > fc[3] AS INTEGER)) AS INTEGER) AS f_score,
    CAST(1 + (CAST(CAST(revenue_usd AS DOUBLE) > mc[1] AS INTEGER) + CAST(CAST(revenue_usd AS DOUBLE) > mc[2] AS INTEGER)
                   + CAST(CAST(revenue_usd AS DOUBLE) > mc[3] AS INTEGER)) AS INTEGER) AS m_score
  FROM rfm_base b, cuts
)
"""

ACCOUNT_RFM_SQL = CLEANED_VIEWS + RFM_CTE + """
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code FROM rfm
"""


def account_order_cadence(m: Model) -> DataFrame:
    """Gaps in days between consecutive live orders of accounts with two or more.

    Orders are sequenced per account by (occurred_at, order_id); same-day
    orders give a gap of 0.  The median is the exact interpolated one.  The
    previous order is found per (account, month) with month edges stitched
    through a small table, so a very large account is not one sorted task.
    """
    orders = m.live_orders.select("account_id", "order_date", "occurred_at", "order_id")
    with_prev = adjacent_value(orders, "account_id", month_number(F.col("occurred_at")),
                               [F.col("occurred_at"), F.col("order_id")], "order_date", "prev_date")
    gaps = (with_prev.withColumn("gap", F.datediff("order_date", "prev_date"))
            .filter(F.col("gap").isNotNull()))
    stats = gaps.groupBy("account_id").agg(
        F.count("*").alias("n_gaps"), F.avg(F.col("gap").cast("double")).alias("avg_gap_days"),
        F.max("gap").alias("max_gap_days"))
    med = exact_percentiles(gaps, ["account_id"], "gap", {"median_gap_days": 0.5}, ranges=1)
    return (stats.join(med, "account_id", "left")
            .select("account_id", F.col("n_gaps").cast("bigint"), "avg_gap_days", "median_gap_days",
                    F.col("max_gap_days").cast("int")))


ACCOUNT_ORDER_CADENCE_SQL = CLEANED_VIEWS + """
, gaps AS (
  SELECT account_id, order_date - lag(order_date) OVER (PARTITION BY account_id ORDER BY occurred_at, order_id) AS gap
  FROM live
)
SELECT account_id, CAST(count(*) AS BIGINT) AS n_gaps, avg(CAST(gap AS DOUBLE)) AS avg_gap_days,
       quantile_cont(CAST(gap AS DOUBLE), 0.5) AS median_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps WHERE gap IS NOT NULL GROUP BY account_id
"""


def cohort_retention(m: Model) -> DataFrame:
    """Share of each monthly cohort of new buying accounts ordering in each later month.

    Orders are first reduced to distinct (account, month) pairs, so every
    later step works on at most one row per account and month.
    """
    active = m.live_orders.select("account_id", month_start(F.col("order_date")).alias("month")).distinct()
    first = active.groupBy("account_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    cells = (active.join(first, "account_id")
             .groupBy("cohort_month", calendar_months(F.col("cohort_month"), F.col("month")).alias("months_since"))
             .agg(F.count("*").alias("n_active")))
    return (cells.join(sizes, "cohort_month")
            .select("cohort_month", F.col("months_since").cast("int"), F.col("cohort_size").cast("bigint"),
                    F.col("n_active").cast("bigint"), ratio("n_active", "cohort_size").alias("retention")))


COHORT_RETENTION_SQL = CLEANED_VIEWS + """
, active AS (SELECT DISTINCT account_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM live),
first AS (SELECT account_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT f.cohort_month,
       CAST((year(a.month) * 12 + month(a.month)) - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS INTEGER)
         AS months_since,
       CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS n_active,
       count(*) / CAST(any_value(s.cohort_size) AS DOUBLE) AS retention
FROM active a JOIN first f USING (account_id) JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2
"""


def inactive_accounts(m: Model, days: int = 180, as_of: str | None = None) -> DataFrame:
    """Accounts without a live order in the last ``days`` days, including those that never ordered.

    Recent means ``as_of - days < order_date <= as_of``, so an order exactly
    ``days`` before as_of is not recent.
    """
    day = m.as_of_or(as_of)
    upto = m.live_orders.filter(F.col("order_date") <= day)
    last = upto.groupBy("account_id").agg(F.max("order_date").alias("last_order_date"))
    dim = m.accounts_dim.select("account_id", "account_name", "rep_id", "territory_id")
    return (dim.join(last, "account_id", "left")
            .filter(F.col("last_order_date").isNull() | (F.col("last_order_date") <= F.date_sub(day, days)))
            .select("account_id", "account_name", "rep_id", F.col("territory_id").cast("int"), "last_order_date",
                    F.datediff(day, "last_order_date").cast("int").alias("days_since")))


INACTIVE_CTE = """
, last_orders AS (
  SELECT account_id, max(order_date) AS last_order_date FROM live
  WHERE order_date <= (SELECT as_of FROM as_of_date) GROUP BY 1
),
inactive AS (
  SELECT d.account_id, d.account_name, d.rep_id, CAST(d.territory_id AS INTEGER) AS territory_id,
         lo.last_order_date, CAST((SELECT as_of FROM as_of_date) - lo.last_order_date AS INTEGER) AS days_since
  FROM accounts_dim d LEFT JOIN last_orders lo ON d.account_id = lo.account_id
  WHERE lo.last_order_date IS NULL OR lo.last_order_date <= (SELECT as_of FROM as_of_date) - {days}
)
"""

INACTIVE_ACCOUNTS_SQL = CLEANED_VIEWS + INACTIVE_CTE.format(days=180) + "SELECT * FROM inactive\n"


ABC_LIMITS = (("A", 0.8), ("B", 0.95))


def revenue_concentration_abc(m: Model) -> DataFrame:
    """Classify buying accounts A, B or C by the revenue share ranked ahead of them.

    Accounts are sorted by revenue descending (ties: smaller id); class A
    while the share before an account is under 80%, B under 95%, else C.
    The running share is computed by :func:`running_sum` over revenue
    ranges, not by one unpartitioned window.
    """
    buyers = account_lifetime_value(m).filter(F.col("revenue_usd") > 0).select("account_id", "revenue_usd")
    ranked = running_sum(buyers, [], -F.col("revenue_usd").cast("double"),
                         [F.col("revenue_usd").desc(), F.col("account_id").asc()], "revenue_usd",
                         out="cum", total="total")
    before = (F.col("cum") - F.col("revenue_usd")).cast("double") / F.col("total").cast("double")
    cls = F.when(before < ABC_LIMITS[0][1], "A").when(before < ABC_LIMITS[1][1], "B").otherwise("C")
    per = ranked.groupBy(cls.alias("abc_class")).agg(
        F.count("*").alias("n_accounts"), F.sum("revenue_usd").alias("usd"), F.first("total").alias("total"))
    return per.select("abc_class", F.col("n_accounts").cast("bigint"), money("usd").alias("revenue_usd"),
                      ratio("usd", "total").alias("share"))


REVENUE_CONCENTRATION_ABC_SQL = CLEANED_VIEWS + ALV_CTE + """
, ranked AS (
  SELECT account_id, revenue_usd,
         CAST(sum(revenue_usd) OVER (ORDER BY revenue_usd DESC, account_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - revenue_usd AS DOUBLE)
           / CAST(sum(revenue_usd) OVER () AS DOUBLE) AS before,
         sum(revenue_usd) OVER () AS total
  FROM alv WHERE revenue_usd > 0
)
SELECT CASE WHEN before < 0.8 THEN 'A' WHEN before < 0.95 THEN 'B' ELSE 'C' END AS abc_class,
       CAST(count(*) AS BIGINT) AS n_accounts, CAST(sum(revenue_usd) AS DECIMAL(18, 2)) AS revenue_usd,
       CAST(sum(revenue_usd) AS DOUBLE) / CAST(any_value(total) AS DOUBLE) AS share
FROM ranked GROUP BY 1
"""


def industry_profile(m: Model) -> DataFrame:
    """Accounts, buyers, orders and revenue per (territory, industry); NULLs form groups."""
    alv = account_lifetime_value(m)
    rows = alv.join(m.accounts_dim.select("account_id", "territory_id", "industry"), "account_id")
    per = rows.groupBy("territory_id", "industry").agg(
        F.count("*").alias("n_accounts"), F.count_if(F.col("n_orders") > 0).alias("n_buyers"),
        F.sum("n_orders").alias("n_orders"), F.sum("revenue_usd").alias("revenue_usd"))
    return per.select(F.col("territory_id").cast("int"), "industry", F.col("n_accounts").cast("bigint"),
                      F.col("n_buyers").cast("bigint"), F.col("n_orders").cast("bigint"),
                      ratio("revenue_usd", "n_accounts").alias("revenue_per_account"),
                      money("revenue_usd").alias("revenue_usd"))


INDUSTRY_PROFILE_SQL = CLEANED_VIEWS + ALV_CTE + """
SELECT CAST(d.territory_id AS INTEGER) AS territory_id, d.industry, CAST(count(*) AS BIGINT) AS n_accounts,
       CAST(count(*) FILTER (WHERE alv.n_orders > 0) AS BIGINT) AS n_buyers,
       CAST(sum(alv.n_orders) AS BIGINT) AS n_orders,
       CAST(sum(alv.revenue_usd) AS DOUBLE) / count(*) AS revenue_per_account,
       CAST(sum(alv.revenue_usd) AS DECIMAL(18, 2)) AS revenue_usd
FROM alv JOIN accounts_dim d ON alv.account_id = d.account_id
GROUP BY 1, 2
"""


FIRST_CREATED = "2023-01-01"


def time_to_first_order(m: Model, since: str = FIRST_CREATED) -> DataFrame:
    """Days from account creation to first live order, per creation month.

    Covers accounts created on or after ``since``; days may be negative when
    the first order predates the recorded creation.
    """
    first = m.live_orders.groupBy("account_id").agg(F.min("order_date").alias("first"))
    acc = (m.raw("accounts").filter(F.col("created_at") >= F.lit(since).cast("timestamp_ntz"))
           .select("account_id", "created_at").join(first, "account_id", "left")
           .withColumn("days", F.datediff("first", F.col("created_at").cast("date")))
           .withColumn("created_month", month_start(F.col("created_at"))))
    per = acc.groupBy("created_month").agg(F.count("*").alias("n_created"), F.count("days").alias("n_converted"))
    med = exact_percentiles(acc, ["created_month"], "days", {"median_days": 0.5})
    return (per.join(med, "created_month", "left")
            .select("created_month", F.col("n_created").cast("bigint"), F.col("n_converted").cast("bigint"),
                    ratio("n_converted", "n_created").alias("conversion_rate"), "median_days"))


TIME_TO_FIRST_ORDER_SQL = CLEANED_VIEWS + """
, acc AS (
  SELECT CAST(date_trunc('month', a.created_at) AS DATE) AS created_month,
         f.first - CAST(a.created_at AS DATE) AS days
  FROM accounts a LEFT JOIN (SELECT account_id, min(order_date) AS first FROM live GROUP BY 1) f
    ON a.account_id = f.account_id
  WHERE a.created_at >= TIMESTAMP '2023-01-01'
)
SELECT created_month, CAST(count(*) AS BIGINT) AS n_created, CAST(count(days) AS BIGINT) AS n_converted,
       count(days) / CAST(count(*) AS DOUBLE) AS conversion_rate,
       quantile_cont(CAST(days AS DOUBLE), 0.5) AS median_days
FROM acc GROUP BY 1
"""


def first_two_orders(m: Model) -> DataFrame:
    """Each account's first and second live order by (occurred_at, order_id).

    ``row_number() <= 2`` is planned as a window group limit: every task
    keeps at most two rows per account before the shuffle, so an account
    with millions of orders moves two of them.
    """
    w = Window.partitionBy("account_id").orderBy("occurred_at", "order_id")
    two = (m.live_orders.select("account_id", "occurred_at", "order_id", "order_date")
           .withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= 2))
    return two.groupBy("account_id").agg(
        F.max(F.when(F.col("rn") == 1, F.col("order_date"))).alias("first_date"),
        F.max(F.when(F.col("rn") == 2, F.col("order_date"))).alias("second_date"))


def repeat_purchase_rate(m: Model, days: int = 90, as_of: str | None = None) -> DataFrame:
    """Share of new buying accounts whose second order follows within ``days`` of the first.

    Only accounts whose first order is at least ``days`` old are judged.
    Grouped by industry; unknown accounts fall under NULL.
    """
    day = m.as_of_or(as_of)
    firsts = first_two_orders(m).filter(F.col("first_date") <= F.date_sub(day, days))
    rows = firsts.join(m.accounts_dim.select("account_id", "industry"), "account_id", "left")
    repeat = F.coalesce(F.col("second_date") <= F.date_add("first_date", days), F.lit(False))
    per = rows.groupBy("industry").agg(F.count("*").alias("n_accounts"), F.count_if(repeat).alias("n_repeat"))
    return per.select("industry", F.col("n_accounts").cast("bigint"), F.col("n_repeat").cast("bigint"),
                      ratio("n_repeat", "n_accounts").alias("repeat_rate"))


REPEAT_PURCHASE_RATE_SQL = CLEANED_VIEWS + """
, seq AS (
  SELECT account_id, order_date,
         row_number() OVER (PARTITION BY account_id ORDER BY occurred_at, order_id) AS rn FROM live
),
two AS (
  SELECT account_id, max(order_date) FILTER (WHERE rn = 1) AS first_date,
         max(order_date) FILTER (WHERE rn = 2) AS second_date
  FROM seq WHERE rn <= 2 GROUP BY 1
)
SELECT d.industry, CAST(count(*) AS BIGINT) AS n_accounts,
       CAST(count(*) FILTER (WHERE second_date <= first_date + 90) AS BIGINT) AS n_repeat,
       count(*) FILTER (WHERE second_date <= first_date + 90) / CAST(count(*) AS DOUBLE) AS repeat_rate
FROM two LEFT JOIN accounts_dim d ON two.account_id = d.account_id
WHERE first_date <= (SELECT as_of FROM as_of_date) - 90
GROUP BY 1
"""


def account_dimension(m: Model) -> DataFrame:
    """One clean row per account with name key, current rep and territory."""
    return m.accounts_dim


ACCOUNT_DIMENSION_SQL = CLEANED_VIEWS + "SELECT * FROM accounts_dim\n"


def duplicate_account_names(m: Model) -> DataFrame:
    """Accounts whose name keys are equal, with group size and survivor (smallest id).

    Groups are found with an aggregation on name_key and joined back, so a
    very common key is combined map-side instead of sorted as one window.
    """
    dim = m.accounts_dim.select("name_key", "account_id")
    groups = (dim.groupBy("name_key").agg(F.count("*").alias("group_size"), F.min("account_id").alias("survivor_id"))
              .filter(F.col("group_size") >= 2))
    return (dim.join(groups, "name_key")
            .select("name_key", "account_id", F.col("group_size").cast("bigint"), "survivor_id"))


DUPLICATE_ACCOUNT_NAMES_SQL = CLEANED_VIEWS + """
SELECT name_key, account_id, CAST(count(*) OVER (PARTITION BY name_key) AS BIGINT) AS group_size,
       min(account_id) OVER (PARTITION BY name_key) AS survivor_id
FROM accounts_dim QUALIFY count(*) OVER (PARTITION BY name_key) >= 2
"""




MIN_FUZZY_LENGTH = 6


def similar_account_names(m: Model, max_distance: int = 2, min_length: int = MIN_FUZZY_LENGTH) -> DataFrame:
    """Pairs of accounts whose name keys differ by one or two character edits.

    Exact matches are left to :func:`duplicate_account_names`; keys shorter
    than ``min_length`` characters are not compared.  Candidate pairs come
    from exact deletion-variant blocking, so no pair is missed and no pair
    of unrelated names is measured.
    """
    dim = (m.accounts_dim.filter(F.char_length("name_key") >= min_length)
           .select("account_id", "name_key"))
    pairs = close_pairs(dim, "name_key", max_distance)
    a = dim.select(F.col("account_id").alias("id_a"), F.col("name_key").alias("key_a"))
    b = dim.select(F.col("account_id").alias("id_b"), F.col("name_key").alias("key_b"))
    joined = pairs.join(a, "key_a").join(b, "key_b")
    first = F.col("id_a") < F.col("id_b")
    return joined.select(
        F.least("id_a", "id_b").alias("account_a"), F.greatest("id_a", "id_b").alias("account_b"),
        F.when(first, F.col("key_a")).otherwise(F.col("key_b")).alias("name_key_a"),
        F.when(first, F.col("key_b")).otherwise(F.col("key_a")).alias("name_key_b"),
        F.col("distance").cast("int"))


def nearest_accounts(m: Model, k: int = 3) -> DataFrame:
    """For each located account, its k nearest other accounts by haversine distance (km)."""
    located = m.raw("accounts").filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return nearest_neighbours(located, "account_id", "latitude", "longitude", k)


NEAREST_ACCOUNTS_SQL = """
WITH located AS (SELECT account_id, latitude, longitude FROM accounts WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT a.account_id, b.account_id AS neighbor_id,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_km
  FROM located a JOIN located b ON a.account_id <> b.account_id
)
SELECT account_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY distance_km, neighbor_id) AS rank FROM pairs)
WHERE rank <= 3
"""


def account_churn_by_month(m: Model, min_age_months: int = 3, as_of: str | None = None) -> DataFrame:
    """Per month, active accounts and those whose last live order ever fell in that month.

    Months closer than ``min_age_months`` calendar months to the as_of month
    are left out, because their accounts have had no time to return.
    """
    day = m.as_of_or(as_of)
    active = m.live_orders.select("account_id", month_start(F.col("order_date")).alias("month")).distinct()
    last = active.groupBy("account_id").agg(F.max("month").alias("last_month"))
    rows = (active.join(last, "account_id", "left")
            .filter(calendar_months(F.col("month"), day) >= min_age_months))
    per = rows.groupBy("month").agg(
        F.count("*").alias("n_active"),
        F.count_if(F.col("month") == F.col("last_month")).alias("n_lost"))
    return per.select("month", F.col("n_active").cast("bigint"), F.col("n_lost").cast("bigint"),
                      ratio("n_lost", "n_active").alias("lost_share"))


ACCOUNT_CHURN_BY_MONTH_SQL = CLEANED_VIEWS + """
, active AS (SELECT DISTINCT account_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM live),
last AS (SELECT account_id, max(month) AS last_month FROM active GROUP BY 1)
SELECT a.month, CAST(count(*) AS BIGINT) AS n_active,
       CAST(count(*) FILTER (WHERE a.month = l.last_month) AS BIGINT) AS n_lost,
       count(*) FILTER (WHERE a.month = l.last_month) / CAST(count(*) AS DOUBLE) AS lost_share
FROM active a LEFT JOIN last l ON a.account_id IS NOT DISTINCT FROM l.account_id
WHERE (year((SELECT as_of FROM as_of_date)) * 12 + month((SELECT as_of FROM as_of_date)))
      - (year(a.month) * 12 + month(a.month)) >= 3
GROUP BY 1
"""


def account_owner_intervals(m: Model) -> DataFrame:
    """Cleaned, non-overlapping ownership periods per account (see :mod:`reamwise.operators.intervals`)."""
    return m.owner_intervals


ACCOUNT_OWNER_INTERVALS_SQL = CLEANED_VIEWS + "SELECT account_id, rep_id, valid_from, valid_to FROM owner_intervals\n"


def declining_accounts(m: Model, days: int = 365, as_of: str | None = None) -> DataFrame:
    """Accounts whose live revenue in the last ``days`` days fell against the ``days`` before.

    Windows are ``(as_of - days, as_of]`` and ``(as_of - 2 days, as_of - days]``.
    One row per known account with revenue in the earlier window and less in
    the later one: both revenues, the change and the change as a fraction.
    """
    day = m.as_of_or(as_of)
    d = F.col("order_date")
    recent = (d > F.date_sub(day, days)) & (d <= day)
    earlier = (d > F.date_sub(day, 2 * days)) & (d <= F.date_sub(day, days))
    per = (m.live_orders.filter(d > F.date_sub(day, 2 * days))
           .groupBy("account_id")
           .agg(F.coalesce(F.sum(F.when(earlier, F.col("amount_usd"))), F.lit(0)).alias("prior"),
                F.coalesce(F.sum(F.when(recent, F.col("amount_usd"))), F.lit(0)).alias("recent")))
    return (per.filter((F.col("prior") > 0) & (F.col("recent") < F.col("prior")))
            .join(m.raw("accounts").select("account_id"), "account_id", "left_semi")
            .select("account_id", money("prior").alias("prior_usd"), money("recent").alias("recent_usd"),
                    money(F.col("recent") - F.col("prior")).alias("change_usd"),
                    ratio(F.col("recent") - F.col("prior"), F.col("prior")).alias("change_rate")))


DECLINING_ACCOUNTS_SQL = CLEANED_VIEWS + """
, per AS (
  SELECT l.account_id,
    coalesce(sum(amount_usd) FILTER (WHERE order_date > (SELECT as_of FROM as_of_date) - 730
                                       AND order_date <= (SELECT as_of FROM as_of_date) - 365), 0) AS prior,
    coalesce(sum(amount_usd) FILTER (WHERE order_date > (SELECT as_of FROM as_of_date) - 365
                                       AND order_date <= (SELECT as_of FROM as_of_date)), 0) AS recent
  FROM live l JOIN accounts a ON l.account_id = a.account_id
  WHERE order_date > (SELECT as_of FROM as_of_date) - 730
  GROUP BY l.account_id
)
SELECT account_id, CAST(prior AS DECIMAL(18, 2)) AS prior_usd, CAST(recent AS DECIMAL(18, 2)) AS recent_usd,
       CAST(recent - prior AS DECIMAL(18, 2)) AS change_usd,
       CAST(recent - prior AS DOUBLE) / CAST(prior AS DOUBLE) AS change_rate
FROM per WHERE prior > 0 AND recent < prior
"""
