"""Sales rep (employee) performance reports.

A live order is credited to its account's current rep in the account
dimension; orders of unknown or unassigned accounts credit no rep.  Orders
are summed per account before being joined to reps, so the order table is
aggregated once and the joins work on per-account totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reamwise.functions.calendar import calendar_months, month_start
from reamwise.functions.measures import MONEY, money, ratio, zero
from reamwise.functions.scores import nps_aggregates, nps_value
from reamwise.model import Model
from reamwise.operators.hierarchy import ancestor_pairs
from reamwise.operators.intervals import value_at
from reamwise.operators.quantiles import exact_percentiles, quartile_cuts, score_above
from reamwise.plans.cleaned_sql import CLEANED_VIEWS


def credited_orders(m: Model) -> DataFrame:
    """Live orders with the rep they are credited to (only orders with a rep)."""
    reps = m.accounts_dim.filter(F.col("rep_id").isNotNull()).select("account_id", "rep_id")
    return m.live_orders.join(reps, "account_id")


def rep_scorecard(m: Model) -> DataFrame:
    """Every rep's accounts, credited orders, buying accounts and revenue."""
    per_account = (m.live_orders.groupBy("account_id")
                   .agg(F.count("*").alias("n"), F.sum("amount_usd").alias("usd")))
    owned = (m.accounts_dim.filter(F.col("rep_id").isNotNull()).select("account_id", "rep_id")
             .join(per_account, "account_id", "left")
             .groupBy("rep_id")
             .agg(F.count("*").alias("n_accounts"), F.sum("n").alias("n_orders"),
                  F.count("n").alias("n_buying_accounts"), F.sum("usd").alias("usd")))
    return (m.reps.select("rep_id", "territory_id").join(owned, "rep_id", "left")
            .select("rep_id", F.col("territory_id").cast("int"), zero("n_accounts").alias("n_accounts"),
                    zero("n_orders").alias("n_orders"), zero("n_buying_accounts").alias("n_buying_accounts"),
                    money(F.coalesce("usd", F.lit(0))).alias("revenue_usd"),
                    ratio("usd", "n_orders").alias("avg_order_usd")))


SCORECARD_CTE = """
, credited AS (
  SELECT l.*, d.rep_id FROM live l JOIN accounts_dim d ON l.account_id = d.account_id WHERE d.rep_id IS NOT NULL
),
owned AS (
  SELECT d.rep_id, count(*) AS n_accounts, sum(p.n) AS n_orders, count(p.n) AS n_buying_accounts, sum(p.usd) AS usd
  FROM accounts_dim d LEFT JOIN (SELECT account_id, count(*) AS n, sum(amount_usd) AS usd FROM live GROUP BY 1) p
    ON d.account_id = p.account_id
  WHERE d.rep_id IS NOT NULL GROUP BY d.rep_id
),
scorecard AS (
  SELECT r.rep_id, CAST(r.territory_id AS INTEGER) AS territory_id,
         CAST(coalesce(o.n_accounts, 0) AS BIGINT) AS n_accounts, CAST(coalesce(o.n_orders, 0) AS BIGINT) AS n_orders,
         CAST(coalesce(o.n_buying_accounts, 0) AS BIGINT) AS n_buying_accounts,
         CAST(coalesce(o.usd, 0) AS DECIMAL(18, 2)) AS revenue_usd,
         CAST(o.usd AS DOUBLE) / nullif(o.n_orders, 0) AS avg_order_usd
  FROM sales_reps r LEFT JOIN owned o ON r.rep_id = o.rep_id
)
"""

REP_SCORECARD_SQL = CLEANED_VIEWS + SCORECARD_CTE + "SELECT * FROM scorecard\n"


def rep_leaderboard(m: Model, k: int = 3) -> DataFrame:
    """Reps ranked k or better by credited revenue within their territory; ties share a rank."""
    w = Window.partitionBy("territory_id").orderBy(F.col("revenue_usd").desc())
    return (rep_scorecard(m).withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)
            .select("territory_id", "rep_id", F.col("rank").cast("int"), "revenue_usd"))


REP_LEADERBOARD_SQL = CLEANED_VIEWS + SCORECARD_CTE + """
SELECT territory_id, rep_id, rank, revenue_usd FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY territory_id ORDER BY revenue_usd DESC) AS INTEGER) AS rank FROM scorecard)
WHERE rank <= 3
"""


def rep_vs_peers(m: Model) -> DataFrame:
    """Each rep's revenue against its territory's average and its percent rank among peers."""
    group = Window.partitionBy("territory_id")
    ordered = group.orderBy("revenue_usd")
    sc = rep_scorecard(m)
    avg = ratio(F.sum("revenue_usd").over(group), F.count("*").over(group))
    return sc.select("rep_id", "territory_id", "revenue_usd", avg.alias("territory_avg_usd"),
                     ratio(F.col("revenue_usd"), avg).alias("ratio_to_avg"),
                     F.percent_rank().over(ordered).alias("pct_rank"))


REP_VS_PEERS_SQL = CLEANED_VIEWS + SCORECARD_CTE + """
SELECT rep_id, territory_id, revenue_usd,
       CAST(sum(revenue_usd) OVER (PARTITION BY territory_id) AS DOUBLE)
         / count(*) OVER (PARTITION BY territory_id) AS territory_avg_usd,
       CAST(revenue_usd AS DOUBLE) / nullif(CAST(sum(revenue_usd) OVER (PARTITION BY territory_id) AS DOUBLE)
         / count(*) OVER (PARTITION BY territory_id), 0) AS ratio_to_avg,
       coalesce(CAST(rank() OVER (PARTITION BY territory_id ORDER BY revenue_usd) - 1 AS DOUBLE)
         / nullif(count(*) OVER (PARTITION BY territory_id) - 1, 0), 0) AS pct_rank
FROM scorecard
"""


def rep_yearly_growth(m: Model) -> DataFrame:
    """Credited revenue per rep and calendar year, against the previous calendar year.

    The prior year is found by joining on ``year - 1``, so a skipped year
    gives NULL rather than the revenue of an earlier year.
    """
    per = (credited_orders(m).groupBy("rep_id", F.year("order_date").alias("year"))
           .agg(F.sum("amount_usd").alias("usd")))
    prior = per.select("rep_id", (F.col("year") + 1).alias("year"), F.col("usd").alias("prior"))
    return (per.join(prior, ["rep_id", "year"], "left")
            .select("rep_id", F.col("year").cast("int"), money("usd").alias("revenue_usd"),
                    money("prior").alias("prior_usd"),
                    ratio(F.col("usd") - F.col("prior"), F.col("prior")).alias("growth")))


REP_YEARLY_GROWTH_SQL = CLEANED_VIEWS + SCORECARD_CTE + """
, per AS (SELECT rep_id, year(order_date) AS year, sum(amount_usd) AS usd FROM credited GROUP BY 1, 2)
SELECT a.rep_id, CAST(a.year AS INTEGER) AS year, CAST(a.usd AS DECIMAL(18, 2)) AS revenue_usd,
       CAST(b.usd AS DECIMAL(18, 2)) AS prior_usd,
       CAST(a.usd - b.usd AS DOUBLE) / nullif(CAST(b.usd AS DOUBLE), 0) AS growth
FROM per a LEFT JOIN per b ON a.rep_id = b.rep_id AND b.year = a.year - 1
"""


def rep_performance_tiers(m: Model, band: float = 0.1) -> DataFrame:
    """Every rep 'above', 'par' or 'below' against the mean revenue of current reps."""
    sc = rep_scorecard(m).join(m.reps.select("rep_id", "end_date"), "rep_id")
    mean = sc.filter(F.col("end_date").isNull()).agg(ratio(F.sum("revenue_usd"), F.count("*"))).scalar()
    rev = F.col("revenue_usd").cast("double")
    tier = (F.when(rev >= F.lit(1 + band) * F.col("company_mean_usd"), "above")
             .when(rev < F.lit(1 - band) * F.col("company_mean_usd"), "below").otherwise("par"))
    return (sc.select("rep_id", "revenue_usd", mean.alias("company_mean_usd"))
            .withColumn("tier", tier))


REP_PERFORMANCE_TIERS_SQL = CLEANED_VIEWS + SCORECARD_CTE + """
, mean AS (
  SELECT CAST(sum(s.revenue_usd) AS DOUBLE) / count(*) AS m FROM scorecard s JOIN sales_reps r ON s.rep_id = r.rep_id
  WHERE r.end_date IS NULL
)
SELECT rep_id, revenue_usd, m AS company_mean_usd,
       CASE WHEN CAST(revenue_usd AS DOUBLE) >= 1.1 * m THEN 'above'
            WHEN CAST(revenue_usd AS DOUBLE) < 0.9 * m THEN 'below' ELSE 'par' END AS tier
FROM scorecard, mean
"""


def rep_account_dependency(m: Model) -> DataFrame:
    """Each rep's largest account by credited revenue and its share of the rep's total."""
    per = credited_orders(m).groupBy("rep_id", "account_id").agg(F.sum("amount_usd").alias("usd"))
    top = per.groupBy("rep_id").agg(
        F.max_by(F.struct("account_id", "usd"), F.struct(F.col("usd"), -F.col("account_id"))).alias("top"),
        F.sum("usd").alias("total"))
    return (top.filter(F.col("total") > 0)
            .select("rep_id", F.col("top.account_id").alias("top_account_id"),
                    money("top.usd").alias("top_account_usd"), ratio("top.usd", "total").alias("share")))


REP_ACCOUNT_DEPENDENCY_SQL = CLEANED_VIEWS + SCORECARD_CTE + """
, per AS (SELECT rep_id, account_id, sum(amount_usd) AS usd FROM credited GROUP BY 1, 2)
SELECT rep_id, top_account_id, CAST(top_usd AS DECIMAL(18, 2)) AS top_account_usd,
       CAST(top_usd AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM (
  SELECT rep_id, arg_max(account_id, (usd, -account_id)) AS top_account_id, max(usd) AS top_usd, sum(usd) AS total
  FROM per GROUP BY rep_id)
WHERE total > 0
"""


def rep_quota_attainment(m: Model, as_of: str | None = None) -> DataFrame:
    """Quarterly credited revenue against quota (3 x monthly quota) for reps with a quota.

    Quarters run from the later of the hire quarter and the first live order
    quarter to the earlier of the end quarter (if any) and the as_of
    quarter.  The per-rep quarter list is bounded by the calendar.
    """
    day = m.as_of_or(as_of)
    first = m.live_orders.agg(F.min("order_date")).scalar()
    reps = m.reps.filter(F.col("monthly_quota_usd").isNotNull())
    lo = F.greatest(F.trunc("hire_date", "quarter"), F.trunc(first, "quarter"))
    hi_end = F.trunc(day, "quarter")
    hi = F.when(F.col("end_date").isNotNull(), F.least(F.trunc("end_date", "quarter"), hi_end)).otherwise(hi_end)
    quarters = (reps.select("rep_id", "monthly_quota_usd", lo.alias("lo"), hi.alias("hi"))
                .filter(F.col("lo") <= F.col("hi"))
                .select("rep_id", "monthly_quota_usd",
                        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 3 MONTHS"))).alias("quarter")))
    per = (credited_orders(m).groupBy("rep_id", F.trunc("order_date", "quarter").alias("quarter"))
           .agg(F.sum("amount_usd").alias("usd")))
    quota = money(F.col("monthly_quota_usd") * 3)
    return (quarters.join(per, ["rep_id", "quarter"], "left")
            .select("rep_id", "quarter", money(F.coalesce("usd", F.lit(0))).alias("revenue_usd"),
                    quota.alias("quota_usd"))
            .withColumn("attainment", ratio("revenue_usd", "quota_usd")))


REP_QUOTA_ATTAINMENT_SQL = CLEANED_VIEWS + SCORECARD_CTE + """
, bounds AS (
  SELECT rep_id, monthly_quota_usd,
         greatest(CAST(date_trunc('quarter', hire_date) AS DATE),
                  CAST(date_trunc('quarter', (SELECT min(order_date) FROM live)) AS DATE)) AS lo,
         CASE WHEN end_date IS NOT NULL
              THEN least(CAST(date_trunc('quarter', end_date) AS DATE),
                         CAST(date_trunc('quarter', (SELECT as_of FROM as_of_date)) AS DATE))
              ELSE CAST(date_trunc('quarter', (SELECT as_of FROM as_of_date)) AS DATE) END AS hi
  FROM sales_reps WHERE monthly_quota_usd IS NOT NULL
),
quarters AS (
  SELECT rep_id, monthly_quota_usd, CAST(unnest(generate_series(lo, hi, INTERVAL 3 MONTH)) AS DATE) AS quarter
  FROM bounds WHERE lo <= hi
),
per AS (
  SELECT rep_id, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter, sum(amount_usd) AS usd
  FROM credited GROUP BY 1, 2
)
SELECT q.rep_id, q.quarter, CAST(coalesce(p.usd, 0) AS DECIMAL(18, 2)) AS revenue_usd,
       CAST(q.monthly_quota_usd * 3 AS DECIMAL(18, 2)) AS quota_usd,
       CAST(CAST(coalesce(p.usd, 0) AS DECIMAL(18, 2)) AS DOUBLE)
         / nullif(CAST(CAST(q.monthly_quota_usd * 3 AS DECIMAL(18, 2)) AS DOUBLE), 0) AS attainment
FROM quarters q LEFT JOIN per p ON q.rep_id = p.rep_id AND q.quarter = p.quarter
"""


def rep_team_rollup(m: Model) -> DataFrame:
    """Revenue and size of each rep's whole reporting tree, through any number of levels.

    Manager ids naming no rep count as NULL.  In a cycle every member's team
    includes the others, each rep counted once; the depth of a rep whose
    chain enters a cycle is NULL.
    """
    reps = m.reps.select("rep_id", "manager_id")
    known = reps.select(F.col("rep_id").alias("manager_id"))
    links = (reps.join(known, "manager_id", "left_semi")
             .select(F.col("rep_id").alias("child"), F.col("manager_id").alias("parent")))
    pairs = ancestor_pairs(links)
    sc = rep_scorecard(m).select("rep_id", "revenue_usd")
    members = (pairs.filter(F.col("child") != F.col("ancestor"))
               .select(F.col("ancestor").alias("rep_id"), F.col("child").alias("member"))
               .unionByName(reps.select("rep_id", F.col("rep_id").alias("member"))))
    team = (members.join(sc.select(F.col("rep_id").alias("member"), "revenue_usd"), "member", "left")
            .groupBy("rep_id").agg(F.count("*").alias("team_size"), F.sum("revenue_usd").alias("team_usd")))
    direct = links.groupBy(F.col("parent").alias("rep_id")).agg(F.count("*").alias("direct_reports"))
    in_cycle = pairs.filter(F.col("child") == F.col("ancestor")).select(F.col("child").alias("a")).distinct()
    up = pairs.join(in_cycle, F.col("ancestor") == F.col("a"), "left")
    self_cycle = in_cycle.select(F.col("a").alias("rep_id"), F.lit(True).alias("self_cyclic"))
    depth = (up.groupBy(F.col("child").alias("rep_id"))
             .agg(F.count_distinct("ancestor").alias("n_up"), F.count("a").alias("n_cyclic")))
    return (reps.select("rep_id")
            .join(direct, "rep_id", "left").join(team, "rep_id", "left")
            .join(depth, "rep_id", "left").join(self_cycle, "rep_id", "left")
            .select("rep_id", zero("direct_reports").alias("direct_reports"),
                    F.col("team_size").cast("bigint"), money("team_usd").alias("team_revenue_usd"),
                    F.when(F.coalesce("n_cyclic", F.lit(0)) > 0, F.lit(None))
                     .when(F.col("self_cyclic").isNotNull(), F.lit(None))
                     .otherwise(F.coalesce("n_up", F.lit(0))).cast("int").alias("depth")))


REP_TEAM_ROLLUP_SQL = CLEANED_VIEWS + SCORECARD_CTE + """
, links AS (
  SELECT r.rep_id AS child, r.manager_id AS parent FROM sales_reps r
  WHERE r.manager_id IN (SELECT rep_id FROM sales_reps)
),
pairs AS (
  WITH RECURSIVE walk(child, ancestor) USING KEY (child, ancestor) AS (
    SELECT child, parent FROM links
    UNION
    SELECT w.child, l.parent FROM walk w JOIN links l ON w.ancestor = l.child
  )
  SELECT DISTINCT child, ancestor FROM walk
),
members AS (
  SELECT ancestor AS rep_id, child AS member FROM pairs WHERE child <> ancestor
  UNION ALL SELECT rep_id, rep_id FROM sales_reps
),
cyc AS (SELECT DISTINCT child AS a FROM pairs WHERE child = ancestor)
SELECT r.rep_id,
       CAST((SELECT count(*) FROM links WHERE parent = r.rep_id) AS BIGINT) AS direct_reports,
       CAST((SELECT count(*) FROM members mm WHERE mm.rep_id = r.rep_id) AS BIGINT) AS team_size,
       CAST((SELECT sum(s.revenue_usd) FROM members mm JOIN scorecard s ON s.rep_id = mm.member
             WHERE mm.rep_id = r.rep_id) AS DECIMAL(18, 2)) AS team_revenue_usd,
       CASE WHEN r.rep_id IN (SELECT a FROM cyc)
              OR EXISTS (SELECT 1 FROM pairs p JOIN cyc ON p.ancestor = cyc.a WHERE p.child = r.rep_id) THEN NULL
            ELSE CAST((SELECT count(*) FROM pairs p WHERE p.child = r.rep_id) AS INTEGER) END AS depth
FROM sales_reps r
"""


def rep_revenue_at_order_time(m: Model) -> DataFrame:
    """Credit under the point-in-time owner versus the current rep, per rep (NULL included).

    The point-in-time owner comes from the cleaned ownership periods at the
    order's occurred_at.  Both credits are summed in one aggregation over a
    union of (rep, measures) rows, so reps credited by only one rule appear.
    """
    live = m.live_orders.select("order_id", "account_id", "occurred_at", "amount_usd")
    asof = value_at(live, m.owner_intervals, "account_id", "occurred_at", "rep_id", "rep_id")
    now = live.join(m.accounts_dim.select("account_id", "rep_id"), "account_id", "left")
    rows = (asof.select("rep_id", F.lit(1).alias("o"), F.col("amount_usd").alias("a"),
                        F.lit(0).cast(MONEY).alias("c"))
            .unionByName(now.select("rep_id", F.lit(0).alias("o"), F.lit(0).cast(MONEY).alias("a"),
                                    F.col("amount_usd").alias("c"))))
    per = rows.groupBy("rep_id").agg(F.sum("o").alias("asof_orders"), F.sum("a").alias("asof_usd"),
                                     F.sum("c").alias("current_usd"))
    return per.select("rep_id", F.col("asof_orders").cast("bigint"), money("asof_usd").alias("asof_revenue_usd"),
                      money("current_usd").alias("current_revenue_usd"),
                      money(F.col("asof_usd") - F.col("current_usd")).alias("revenue_shift_usd"))


REP_REVENUE_AT_ORDER_TIME_SQL = CLEANED_VIEWS + """
, asof_rep AS (
  SELECT l.order_id, l.amount_usd, o.rep_id FROM live l LEFT JOIN owner_intervals o
    ON l.account_id = o.account_id AND o.valid_from <= l.occurred_at AND (o.valid_to IS NULL OR l.occurred_at < o.valid_to)
),
now_rep AS (SELECT l.order_id, l.amount_usd, d.rep_id FROM live l LEFT JOIN accounts_dim d ON l.account_id = d.account_id),
rows AS (
  SELECT rep_id, 1 AS o, amount_usd AS a, CAST(0 AS DECIMAL(18, 2)) AS c FROM asof_rep
  UNION ALL SELECT rep_id, 0, CAST(0 AS DECIMAL(18, 2)), amount_usd FROM now_rep
)
SELECT rep_id, CAST(sum(o) AS BIGINT) AS asof_orders, CAST(sum(a) AS DECIMAL(18, 2)) AS asof_revenue_usd,
       CAST(sum(c) AS DECIMAL(18, 2)) AS current_revenue_usd, CAST(sum(a) - sum(c) AS DECIMAL(18, 2)) AS revenue_shift_usd
FROM rows GROUP BY rep_id
"""


def rep_ticket_handling(m: Model) -> DataFrame:
    """Support workload, exact median response and resolution hours, and reopen rate per assignee."""
    t = m.clean_tickets.filter(F.col("assignee_rep_id").isNotNull()).withColumnRenamed("assignee_rep_id", "rep_id")
    per = t.groupBy("rep_id").agg(
        F.count("*").alias("n_tickets"), F.count_if("is_open").alias("n_open"),
        F.count_if("invalid").alias("n_invalid"), F.count_if(F.col("status") == "reopened").alias("n_reopened"))
    valid = t.filter(~F.col("invalid"))
    resp = exact_percentiles(valid, ["rep_id"], "response_hours", {"median_response_hours": 0.5})
    reso = exact_percentiles(valid, ["rep_id"], "resolution_hours", {"median_resolution_hours": 0.5})
    return (per.join(resp, "rep_id", "left").join(reso, "rep_id", "left")
            .select("rep_id", F.col("n_tickets").cast("bigint"), F.col("n_open").cast("bigint"),
                    F.col("n_invalid").cast("bigint"), "median_response_hours", "median_resolution_hours",
                    ratio("n_reopened", "n_tickets").alias("reopen_rate")))


REP_TICKET_HANDLING_SQL = CLEANED_VIEWS + """
SELECT assignee_rep_id AS rep_id, CAST(count(*) AS BIGINT) AS n_tickets,
       CAST(count(*) FILTER (WHERE is_open) AS BIGINT) AS n_open,
       CAST(count(*) FILTER (WHERE invalid) AS BIGINT) AS n_invalid,
       quantile_cont(response_hours, 0.5) FILTER (WHERE NOT invalid) AS median_response_hours,
       quantile_cont(resolution_hours, 0.5) FILTER (WHERE NOT invalid) AS median_resolution_hours,
       count(*) FILTER (WHERE status = 'reopened') / CAST(count(*) AS DOUBLE) AS reopen_rate
FROM clean_tickets_h WHERE assignee_rep_id IS NOT NULL GROUP BY 1
"""


def rep_tenure_ramp(m: Model) -> DataFrame:
    """Credited revenue by calendar months since each rep's hire month."""
    per = (credited_orders(m).groupBy("rep_id", month_start(F.col("order_date")).alias("month"))
           .agg(F.sum("amount_usd").alias("usd")))
    tenure = calendar_months(F.col("hire_date"), F.col("month"))
    rows = (per.join(m.reps.select("rep_id", "hire_date"), "rep_id")
            .withColumn("tenure_month", tenure).filter(F.col("tenure_month") >= 0))
    out = rows.groupBy("tenure_month").agg(F.count_distinct("rep_id").alias("n_reps"), F.sum("usd").alias("usd"))
    return out.select(F.col("tenure_month").cast("int"), F.col("n_reps").cast("bigint"),
                      money("usd").alias("revenue_usd"), ratio("usd", "n_reps").alias("revenue_per_rep"))


REP_TENURE_RAMP_SQL = CLEANED_VIEWS + SCORECARD_CTE + """
, rows AS (
  SELECT c.rep_id, c.amount_usd,
         (year(c.order_date) * 12 + month(c.order_date)) - (year(r.hire_date) * 12 + month(r.hire_date)) AS tenure_month
  FROM credited c JOIN sales_reps r ON c.rep_id = r.rep_id
)
SELECT CAST(tenure_month AS INTEGER) AS tenure_month, CAST(count(DISTINCT rep_id) AS BIGINT) AS n_reps,
       CAST(sum(amount_usd) AS DECIMAL(18, 2)) AS revenue_usd,
       CAST(sum(amount_usd) AS DOUBLE) / count(DISTINCT rep_id) AS revenue_per_rep
FROM rows WHERE tenure_month >= 0 GROUP BY 1
"""


def csat_by_rep(m: Model) -> DataFrame:
    """Satisfaction per rep who owned the account when each survey was answered."""
    r = value_at(m.valid_responses, m.owner_intervals, "account_id", "submitted_at", "rep_id", "owner")
    per = (r.filter(F.col("owner").isNotNull()).groupBy(F.col("owner").alias("rep_id"))
           .agg(F.count("*").alias("n_responses"), F.count("csat").alias("n_csat"),
                F.avg("csat").alias("avg_csat"), *nps_aggregates(F.col("nps_score"))))
    return per.select("rep_id", F.col("n_responses").cast("bigint"), F.col("n_csat").cast("bigint"),
                      F.col("avg_csat").cast("double"), F.col("n_scored").cast("bigint"),
                      nps_value(F.col("n_promoters"), F.col("n_detractors"), F.col("n_scored")).alias("nps"))


CSAT_BY_REP_CTE = """
, csat_rep AS (
  SELECT o.rep_id, CAST(count(*) AS BIGINT) AS n_responses, CAST(count(v.csat) AS BIGINT) AS n_csat,
         avg(CAST(v.csat AS DOUBLE)) AS avg_csat, CAST(count(v.nps_score) AS BIGINT) AS n_scored,
         100.0 * (count(*) FILTER (WHERE v.nps_score >= 9) - count(*) FILTER (WHERE v.nps_score <= 6))
           / nullif(count(v.nps_score), 0) AS nps
  FROM valid_responses v JOIN owner_intervals o
    ON v.account_id = o.account_id AND o.valid_from <= v.submitted_at
   AND (o.valid_to IS NULL OR v.submitted_at < o.valid_to)
  GROUP BY o.rep_id
)
"""

CSAT_BY_REP_SQL = CLEANED_VIEWS + CSAT_BY_REP_CTE + "SELECT * FROM csat_rep\n"


def reps_by_satisfaction_and_revenue(m: Model) -> DataFrame:
    """Each rep in a 4 x 4 grid of revenue and CSAT quartiles over reps with a CSAT."""
    both = (rep_scorecard(m).select("rep_id", "revenue_usd")
            .join(csat_by_rep(m).filter(F.col("avg_csat").isNotNull()).select("rep_id", "avg_csat"), "rep_id"))
    cuts = quartile_cuts(both, ["revenue_usd", "avg_csat"])
    rev_cuts, csat_cuts = cuts["revenue_usd"], cuts["avg_csat"]
    return both.select("rep_id", "revenue_usd", "avg_csat",
                       score_above(F.col("revenue_usd"), rev_cuts).alias("revenue_quartile"),
                       score_above(F.col("avg_csat"), csat_cuts).alias("csat_quartile"))


REPS_BY_SATISFACTION_AND_REVENUE_SQL = CLEANED_VIEWS + SCORECARD_CTE + CSAT_BY_REP_CTE + """
, both_ AS (
  SELECT s.rep_id, s.revenue_usd, c.avg_csat FROM scorecard s JOIN csat_rep c ON s.rep_id = c.rep_id
  WHERE c.avg_csat IS NOT NULL
),
cuts AS (
  SELECT quantile_cont(CAST(revenue_usd AS DOUBLE), [0.25, 0.5, 0.75]) AS rc,
         quantile_cont(avg_csat, [0.25, 0.5, 0.75]) AS cc FROM both_
)
SELECT rep_id, revenue_usd, avg_csat,
  CAST(1 + CAST(CAST(revenue_usd AS DOUBLE) > rc[1] AS INTEGER) + CAST(CAST(revenue_usd AS DOUBLE) > rc[2] AS INTEGER)
         + CAST(CAST(revenue_usd AS DOUBLE) > rc[3] AS INTEGER) AS INTEGER) AS revenue_quartile,
  CAST(1 + CAST(avg_csat > cc[1] AS INTEGER) + CAST(avg_csat > cc[2] AS INTEGER) + CAST(avg_csat > cc[3] AS INTEGER)
       AS INTEGER) AS csat_quartile
FROM both_, cuts
"""


def rep_portfolio_concentration(m: Model) -> DataFrame:
    """How concentrated each rep's credited revenue is across its accounts.

    ``hhi`` is the Herfindahl index, the sum of squared revenue shares of
    the rep's buying accounts (1 = one account, near 0 = many equal ones);
    ``effective_accounts`` is its inverse.  Reps with credited revenue above 0.
    """
    per = credited_orders(m).groupBy("rep_id", "account_id").agg(F.sum("amount_usd").alias("usd"))
    total = per.groupBy("rep_id").agg(F.sum("usd").alias("total"), F.count("*").alias("n_buying_accounts"))
    shares = per.join(total.filter(F.col("total") > 0), "rep_id").withColumn(
        "s", F.col("usd").cast("double") / F.col("total").cast("double"))
    out = shares.groupBy("rep_id").agg(F.first("n_buying_accounts").alias("n_buying_accounts"),
                                       F.first("total").alias("total"), F.sum(F.col("s") * F.col("s")).alias("hhi"))
    return out.select("rep_id", F.col("n_buying_accounts").cast("bigint"), money("total").alias("revenue_usd"),
                      "hhi", ratio(F.lit(1.0), F.col("hhi")).alias("effective_accounts"))


REP_PORTFOLIO_CONCENTRATION_SQL = CLEANED_VIEWS + SCORECARD_CTE + """
, per AS (SELECT rep_id, account_id, sum(amount_usd) AS usd FROM credited GROUP BY 1, 2),
tot AS (SELECT rep_id, sum(usd) AS total, count(*) AS n FROM per GROUP BY 1 HAVING sum(usd) > 0)
SELECT p.rep_id, CAST(any_value(t.n) AS BIGINT) AS n_buying_accounts,
       CAST(any_value(t.total) AS DECIMAL(18, 2)) AS revenue_usd,
       sum(pow(CAST(p.usd AS DOUBLE) / CAST(t.total AS DOUBLE), 2)) AS hhi,
       1.0 / sum(pow(CAST(p.usd AS DOUBLE) / CAST(t.total AS DOUBLE), 2)) AS effective_accounts
FROM per p JOIN tot t ON p.rep_id = t.rep_id GROUP BY p.rep_id
"""
