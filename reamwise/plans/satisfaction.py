"""Customer satisfaction and support reports: NPS, CSAT, tickets, reorders and risk.

Valid responses have in-range scores only, NFC comments and one response
per (account, order).  NPS is 100 x (promoters - detractors) / scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reamwise.functions.calendar import month_start
from reamwise.functions.measures import ratio, zero
from reamwise.functions.scores import nps_aggregates, nps_group, nps_value
from reamwise.functions.text import normalised_words
from reamwise.model import Model
from reamwise.operators.quantiles import exact_percentiles
from reamwise.operators.sequences import adjacent_value, month_number
from reamwise.plans.accounts import INACTIVE_CTE, account_lifetime_value, inactive_accounts
from reamwise.plans.cleaned_sql import CLEANED_VIEWS

# Resolution service levels in hours per ticket priority.
SLA_HOURS = {"urgent": 4, "high": 24, "normal": 72, "low": 120}


def nps_by_territory(m: Model) -> DataFrame:
    """Net promoter score per territory of the responding account (NULL when unknown)."""
    r = (m.valid_responses.filter(F.col("nps_score").isNotNull())
         .join(m.accounts_dim.select("account_id", "territory_id"), "account_id", "left"))
    per = r.groupBy("territory_id").agg(*nps_aggregates(F.col("nps_score")))
    return per.select(F.col("territory_id").cast("int"), F.col("n_scored").cast("bigint").alias("n_responses"),
                      F.col("n_promoters").cast("bigint"), F.col("n_passives").cast("bigint"),
                      F.col("n_detractors").cast("bigint"),
                      nps_value(F.col("n_promoters"), F.col("n_detractors"), F.col("n_scored")).alias("nps"))


NPS_BY_TERRITORY_SQL = CLEANED_VIEWS + """
SELECT CAST(d.territory_id AS INTEGER) AS territory_id, CAST(count(*) AS BIGINT) AS n_responses,
       CAST(count(*) FILTER (WHERE nps_score >= 9) AS BIGINT) AS n_promoters,
       CAST(count(*) FILTER (WHERE nps_score BETWEEN 7 AND 8) AS BIGINT) AS n_passives,
       CAST(count(*) FILTER (WHERE nps_score <= 6) AS BIGINT) AS n_detractors,
       100.0 * (count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score <= 6)) / count(*) AS nps
FROM valid_responses v LEFT JOIN accounts_dim d ON v.account_id = d.account_id
WHERE nps_score IS NOT NULL GROUP BY 1
"""


def nps_monthly_trend(m: Model) -> DataFrame:
    """Monthly NPS and average CSAT, with NPS over this and the two previous months.

    Months run without gaps from the first to the last month with a
    response; the rolling NPS pools the three months' counts.
    """
    r = m.valid_responses.withColumn("month", month_start(F.col("submitted_at")))
    per = r.groupBy("month").agg(*nps_aggregates(F.col("nps_score")), F.avg("csat").alias("avg_csat"))
    months = (per.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).filter(F.col("lo").isNotNull())
              .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    s = months.join(per, "month", "left")
    w = Window.orderBy("month").rowsBetween(-2, 0)
    roll = {c: F.sum(F.coalesce(F.col(c), F.lit(0))).over(w) for c in ("n_scored", "n_promoters", "n_detractors")}
    return s.select("month", zero("n_scored").alias("n_scored"),
                    nps_value(F.col("n_promoters"), F.col("n_detractors"), F.col("n_scored")).alias("nps"),
                    F.col("avg_csat").cast("double"),
                    nps_value(roll["n_promoters"], roll["n_detractors"], roll["n_scored"]).alias("rolling_nps"))


NPS_MONTHLY_TREND_SQL = CLEANED_VIEWS + """
, per AS (
  SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS month, count(nps_score) AS n_scored,
         count(*) FILTER (WHERE nps_score >= 9) AS p, count(*) FILTER (WHERE nps_score <= 6) AS d,
         avg(CAST(csat AS DOUBLE)) AS avg_csat
  FROM valid_responses GROUP BY 1
),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM per),
s AS (SELECT m.month, coalesce(n_scored, 0) AS n_scored, coalesce(p, 0) AS p, coalesce(d, 0) AS d, avg_csat
      FROM months m LEFT JOIN per USING (month))
SELECT month, CAST(n_scored AS BIGINT) AS n_scored, 100.0 * (p - d) / nullif(n_scored, 0) AS nps, avg_csat,
       100.0 * (sum(p) OVER w - sum(d) OVER w) / nullif(sum(n_scored) OVER w, 0) AS rolling_nps
FROM s WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def survey_response_rate(m: Model) -> DataFrame:
    """Share of live orders answered by a valid response, and the median days to answer."""
    first = (m.valid_responses.filter(F.col("order_id").isNotNull())
             .groupBy("order_id").agg(F.min("submitted_at").alias("first_at")))
    o = (m.live_orders.select("order_id", "order_date").join(first, "order_id", "left")
         .withColumn("order_month", month_start(F.col("order_date")))
         .withColumn("days", F.datediff(F.col("first_at").cast("date"), "order_date")))
    per = o.groupBy("order_month").agg(F.count("*").alias("n_orders"), F.count("first_at").alias("n_answered"))
    med = exact_percentiles(o, ["order_month"], "days", {"median_days_to_answer": 0.5})
    return (per.join(med, "order_month", "left")
            .select("order_month", F.col("n_orders").cast("bigint"), F.col("n_answered").cast("bigint"),
                    ratio("n_answered", "n_orders").alias("response_rate"), "median_days_to_answer"))


SURVEY_RESPONSE_RATE_SQL = CLEANED_VIEWS + """
, first AS (SELECT order_id, min(submitted_at) AS first_at FROM valid_responses WHERE order_id IS NOT NULL GROUP BY 1),
o AS (
  SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS order_month, f.first_at,
         CAST(f.first_at AS DATE) - l.order_date AS days
  FROM live l LEFT JOIN first f ON l.order_id = f.order_id
)
SELECT order_month, CAST(count(*) AS BIGINT) AS n_orders, CAST(count(first_at) AS BIGINT) AS n_answered,
       count(first_at) / CAST(count(*) AS DOUBLE) AS response_rate,
       quantile_cont(CAST(days AS DOUBLE), 0.5) AS median_days_to_answer
FROM o GROUP BY 1
"""


def ticket_resolution_sla(m: Model) -> DataFrame:
    """Resolution speed and service-level compliance per ticket priority.

    Resolved tickets are valid and closed; a resolved ticket is within its
    service level when resolved in at most the priority's hours.  Unknown
    priorities never count as within.
    """
    t = m.clean_tickets
    sla = F.create_map(*[x for k, v in SLA_HOURS.items() for x in (F.lit(k), F.lit(float(v)))])
    resolved = ~F.col("invalid") & F.col("closed_at").isNotNull()
    within = resolved & F.coalesce(F.col("resolution_hours") <= F.element_at(sla, F.col("priority")), F.lit(False))
    per = t.groupBy("priority").agg(
        F.count("*").alias("n_tickets"), F.count_if("invalid").alias("n_invalid"),
        F.count_if("is_open").alias("n_open"), F.count_if(resolved).alias("n_resolved"),
        F.count_if(within).alias("within_sla"))
    q = exact_percentiles(t.filter(resolved), ["priority"], "resolution_hours",
                          {"p50_resolution_hours": 0.5, "p90_resolution_hours": 0.9})
    return (per.join(q, "priority", "left")
            .select("priority", *[F.col(c).cast("bigint") for c in ("n_tickets", "n_invalid", "n_open",
                                                                     "n_resolved", "within_sla")],
                    ratio("within_sla", "n_resolved").alias("sla_rate"),
                    "p50_resolution_hours", "p90_resolution_hours"))


TICKET_RESOLUTION_SLA_SQL = CLEANED_VIEWS + """
, t AS (
  SELECT *, NOT invalid AND closed_at IS NOT NULL AS resolved,
         CASE priority WHEN 'urgent' THEN 4 WHEN 'high' THEN 24 WHEN 'normal' THEN 72 WHEN 'low' THEN 120 END AS sla
  FROM clean_tickets_h
)
SELECT priority, CAST(count(*) AS BIGINT) AS n_tickets, CAST(count(*) FILTER (WHERE invalid) AS BIGINT) AS n_invalid,
       CAST(count(*) FILTER (WHERE is_open) AS BIGINT) AS n_open,
       CAST(count(*) FILTER (WHERE resolved) AS BIGINT) AS n_resolved,
       CAST(count(*) FILTER (WHERE resolved AND resolution_hours <= sla) AS BIGINT) AS within_sla,
       count(*) FILTER (WHERE resolved AND resolution_hours <= sla) / nullif(CAST(count(*) FILTER (WHERE resolved) AS DOUBLE), 0) AS sla_rate,
       quantile_cont(resolution_hours, 0.5) FILTER (WHERE resolved) AS p50_resolution_hours,
       quantile_cont(resolution_hours, 0.9) FILTER (WHERE resolved) AS p90_resolution_hours
FROM t GROUP BY 1
"""


def ticket_backlog_by_day(m: Model) -> DataFrame:
    """Valid tickets opened, closed and still open at the end of each day.

    The day series comes from the data's own first and last dates; the
    backlog is the running difference of opened and closed counts, over a
    table with one row per day.
    """
    t = m.clean_tickets.filter(~F.col("invalid"))
    opened = t.groupBy(F.col("opened_at").cast("date").alias("day")).agg(F.count("*").alias("opened"))
    closed = (t.filter(F.col("closed_at").isNotNull())
              .groupBy(F.col("closed_at").cast("date").alias("day")).agg(F.count("*").alias("closed")))
    span = t.agg(F.min(F.col("opened_at").cast("date")).alias("lo"),
                 F.greatest(F.max(F.col("opened_at").cast("date")), F.max(F.col("closed_at").cast("date"))).alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    s = days.join(opened, "day", "left").join(closed, "day", "left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return s.select("day", zero("opened").alias("opened"), zero("closed").alias("closed"),
                    (F.sum(F.coalesce("opened", F.lit(0))).over(w)
                     - F.sum(F.coalesce("closed", F.lit(0))).over(w)).cast("bigint").alias("backlog"))


TICKET_BACKLOG_BY_DAY_SQL = CLEANED_VIEWS + """
, t AS (SELECT * FROM clean_tickets WHERE NOT invalid),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(opened_at AS DATE)),
         greatest(max(CAST(opened_at AS DATE)), max(CAST(closed_at AS DATE))), INTERVAL 1 DAY)) AS DATE) AS day FROM t
)
SELECT d.day,
  CAST((SELECT count(*) FROM t WHERE CAST(opened_at AS DATE) = d.day) AS BIGINT) AS opened,
  CAST((SELECT count(*) FROM t WHERE CAST(closed_at AS DATE) = d.day) AS BIGINT) AS closed,
  CAST((SELECT count(*) FROM t WHERE opened_at < d.day + INTERVAL 1 DAY
        AND (closed_at IS NULL OR closed_at >= d.day + INTERVAL 1 DAY)) AS BIGINT) AS backlog
FROM days d
"""


def ticket_category_trend(m: Model) -> DataFrame:
    """Monthly tickets per category, and per 1,000 live orders of that month."""
    tickets = (m.clean_tickets.groupBy(month_start(F.col("opened_at")).alias("month"), "category")
               .agg(F.count("*").alias("n_tickets")))
    orders = m.live_orders.groupBy(month_start(F.col("order_date")).alias("month")).agg(F.count("*").alias("n_orders"))
    return (tickets.join(orders, "month", "left")
            .select("month", "category", F.col("n_tickets").cast("bigint"), zero("n_orders").alias("n_orders"),
                    ratio(F.col("n_tickets") * 1000, F.col("n_orders")).alias("tickets_per_1000_orders")))


TICKET_CATEGORY_TREND_SQL = CLEANED_VIEWS + """
, tk AS (SELECT CAST(date_trunc('month', opened_at) AS DATE) AS month, category, count(*) AS n_tickets
         FROM clean_tickets GROUP BY 1, 2),
o AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n_orders FROM live GROUP BY 1)
SELECT tk.month, category, CAST(n_tickets AS BIGINT) AS n_tickets, CAST(coalesce(n_orders, 0) AS BIGINT) AS n_orders,
       1000.0 * n_tickets / nullif(n_orders, 0) AS tickets_per_1000_orders
FROM tk LEFT JOIN o ON tk.month = o.month
"""


def next_orders(m: Model) -> DataFrame:
    """Each live order with its account's following live order date, by (occurred_at, order_id).

    The lookup is partitioned by (account, month) with month edges stitched
    through a small table, so a very large account is spread over many tasks.
    """
    orders = m.live_orders.select("order_id", "account_id", "order_date", "occurred_at")
    return adjacent_value(orders, "account_id", month_number(F.col("occurred_at")),
                          [F.col("occurred_at"), F.col("order_id")], "order_date", "next_date", previous=False)


def reorder_after_ticket(m: Model, days: int = 90, as_of: str | None = None) -> DataFrame:
    """How often accounts reorder within ``days`` after orders with and without a support ticket.

    The next order is found among all live orders before old-enough orders
    are selected, so a recent reorder still counts for an older order.
    """
    day = m.as_of_or(as_of)
    ticketed = (m.clean_tickets.filter(F.col("order_id").isNotNull()).select("order_id").distinct()
                .withColumn("had_ticket", F.lit(True)))
    o = (next_orders(m).filter(F.col("order_date") <= F.date_sub(day, days))
         .join(ticketed, "order_id", "left")
         .withColumn("had_ticket", F.coalesce("had_ticket", F.lit(False))))
    reordered = F.coalesce(F.col("next_date") <= F.date_add("order_date", days), F.lit(False))
    per = o.groupBy("had_ticket").agg(F.count("*").alias("n_orders"), F.count_if(reordered).alias("n_reordered"))
    return per.select("had_ticket", F.col("n_orders").cast("bigint"), F.col("n_reordered").cast("bigint"),
                      ratio("n_reordered", "n_orders").alias("reorder_rate"))


REORDER_AFTER_TICKET_SQL = CLEANED_VIEWS + """
, nx AS (
  SELECT order_id, order_date,
         lead(order_date) OVER (PARTITION BY account_id ORDER BY occurred_at, order_id) AS next_date FROM live
),
o AS (
  SELECT nx.*, order_id IN (SELECT order_id FROM clean_tickets WHERE order_id IS NOT NULL) AS had_ticket
  FROM nx WHERE order_date <= (SELECT as_of FROM as_of_date) - 90
)
SELECT had_ticket, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(count(*) FILTER (WHERE next_date <= order_date + 90) AS BIGINT) AS n_reordered,
       count(*) FILTER (WHERE next_date <= order_date + 90) / CAST(count(*) AS DOUBLE) AS reorder_rate
FROM o GROUP BY 1
"""


def last_scores(m: Model) -> DataFrame:
    """Each account's latest valid NPS score (ties: larger response_id)."""
    return (m.valid_responses.filter(F.col("nps_score").isNotNull())
            .groupBy("account_id")
            .agg(F.max_by("nps_score", F.struct("submitted_at", "response_id")).alias("last_nps")))


def recent_tickets(m: Model, day, days: int = 365) -> DataFrame:
    """Tickets per account opened in the ``days`` days up to ``day``."""
    d = F.col("opened_at").cast("date")
    return (m.clean_tickets.filter((d > F.date_sub(day, days)) & (d <= day))
            .groupBy("account_id").agg(F.count("*").alias("n_recent_tickets")))


def at_risk_accounts(m: Model, days: int = 180, max_nps: int = 6, min_tickets: int = 3,
                     as_of: str | None = None) -> DataFrame:
    """Inactive accounts whose last score was a detractor's or who raised many recent tickets."""
    day = m.as_of_or(as_of)
    inactive = inactive_accounts(m, days, as_of).select("account_id")
    rows = (inactive.join(last_scores(m), "account_id", "left")
            .join(recent_tickets(m, day), "account_id", "left")
            .join(account_lifetime_value(m).select("account_id", "revenue_usd"), "account_id", "left")
            .withColumn("n_recent_tickets", zero("n_recent_tickets")))
    det = F.coalesce(F.col("last_nps") <= max_nps, F.lit(False))
    many = F.col("n_recent_tickets") >= min_tickets
    reason = F.when(det & many, "both").when(det, "detractor").when(many, "tickets")
    return (rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("account_id", "revenue_usd", F.col("last_nps").cast("int"), "n_recent_tickets", "reason"))


RISK_CTES = INACTIVE_CTE.format(days=180) + """
, last_score AS (
  SELECT account_id, arg_max(nps_score, (submitted_at, response_id)) AS last_nps
  FROM valid_responses WHERE nps_score IS NOT NULL GROUP BY 1
),
recent_t AS (
  SELECT account_id, count(*) AS n FROM clean_tickets
  WHERE CAST(opened_at AS DATE) > (SELECT as_of FROM as_of_date) - 365
    AND CAST(opened_at AS DATE) <= (SELECT as_of FROM as_of_date)
  GROUP BY 1
)
"""

AT_RISK_ACCOUNTS_SQL = CLEANED_VIEWS + RISK_CTES + """
, alv_rev AS (
  SELECT a.account_id, CAST(coalesce(sum(l.amount_usd), 0) AS DECIMAL(18, 2)) AS revenue_usd
  FROM accounts a LEFT JOIN live l ON a.account_id = l.account_id GROUP BY 1
),
rows AS (
  SELECT i.account_id, r.revenue_usd, CAST(s.last_nps AS INTEGER) AS last_nps,
         CAST(coalesce(t.n, 0) AS BIGINT) AS n_recent_tickets
  FROM inactive i LEFT JOIN last_score s ON i.account_id = s.account_id
  LEFT JOIN recent_t t ON i.account_id = t.account_id LEFT JOIN alv_rev r ON i.account_id = r.account_id
)
SELECT *, CASE WHEN last_nps <= 6 AND n_recent_tickets >= 3 THEN 'both' WHEN last_nps <= 6 THEN 'detractor'
               ELSE 'tickets' END AS reason
FROM rows WHERE last_nps <= 6 OR n_recent_tickets >= 3
"""


def account_health_profile(m: Model, as_of: str | None = None) -> DataFrame:
    """One wide row per account: revenue, web activity, satisfaction and support."""
    day = m.as_of_or(as_of)
    visits = m.clean_visits.groupBy("account_id").agg(F.count("*").alias("n_visits"))
    nps = (m.valid_responses.groupBy("account_id").agg(F.avg("nps_score").alias("avg_nps")))
    tickets = m.clean_tickets.groupBy("account_id").agg(F.count("*").alias("n_tickets"),
                                                        F.count_if("is_open").alias("n_open_tickets"))
    alv = account_lifetime_value(m).select("account_id", "n_orders", "revenue_usd", "last_order_date")
    rows = (m.accounts_dim.select("account_id", "rep_id", "territory_id")
            .join(alv, "account_id", "left").join(visits, "account_id", "left")
            .join(nps, "account_id", "left").join(last_scores(m), "account_id", "left")
            .join(tickets, "account_id", "left"))
    return rows.select("account_id", "rep_id", F.col("territory_id").cast("int"), "n_orders", "revenue_usd",
                       "last_order_date", zero("n_visits").alias("n_visits"), F.col("avg_nps").cast("double"),
                       F.col("last_nps").cast("int"), zero("n_tickets").alias("n_tickets"),
                       zero("n_open_tickets").alias("n_open_tickets"),
                       F.datediff(day, "last_order_date").cast("int").alias("days_since_order"))


ACCOUNT_HEALTH_PROFILE_SQL = CLEANED_VIEWS + RISK_CTES + """
, per AS (
  SELECT account_id, count(*) AS n_orders, CAST(sum(amount_usd) AS DECIMAL(18, 2)) AS revenue_usd,
         max(order_date) AS last_order_date FROM live GROUP BY 1
)
SELECT d.account_id, d.rep_id, CAST(d.territory_id AS INTEGER) AS territory_id,
       CAST(coalesce(p.n_orders, 0) AS BIGINT) AS n_orders, CAST(coalesce(p.revenue_usd, 0) AS DECIMAL(18, 2)) AS revenue_usd,
       p.last_order_date,
       CAST((SELECT count(*) FROM clean_visits v WHERE v.account_id = d.account_id) AS BIGINT) AS n_visits,
       (SELECT avg(CAST(nps_score AS DOUBLE)) FROM valid_responses r WHERE r.account_id = d.account_id) AS avg_nps,
       CAST(s.last_nps AS INTEGER) AS last_nps,
       CAST((SELECT count(*) FROM clean_tickets t WHERE t.account_id = d.account_id) AS BIGINT) AS n_tickets,
       CAST((SELECT count(*) FROM clean_tickets t WHERE t.account_id = d.account_id AND is_open) AS BIGINT) AS n_open_tickets,
       CAST((SELECT as_of FROM as_of_date) - p.last_order_date AS INTEGER) AS days_since_order
FROM accounts_dim d LEFT JOIN per p ON d.account_id = p.account_id LEFT JOIN last_score s ON d.account_id = s.account_id
"""


TOP_WORDS = 50


def comment_word_counts(m: Model, k: int = TOP_WORDS) -> DataFrame:
    """The k most frequent comment words of promoters, passives and detractors.

    Words are counted per (group, word) with a map-side combined aggregation
    of (response, word) pairs; the top-k filter on ``row_number`` is planned
    as a window group limit over that aggregated table.
    """
    r = (m.valid_responses.filter(F.col("comment").isNotNull() & F.col("nps_score").isNotNull())
         .select("response_id", nps_group(F.col("nps_score")).alias("nps_group"),
                 F.explode(normalised_words(F.col("comment"))).alias("word")))
    per_resp = r.groupBy("nps_group", "word", "response_id").agg(F.count("*").alias("n"))
    per = per_resp.groupBy("nps_group", "word").agg(F.sum("n").alias("n_occurrences"),
                                                    F.count("*").alias("n_responses"))
    # Spark compares strings by their UTF-8 bytes, which is code point order.
    w = Window.partitionBy("nps_group").orderBy(F.col("n_occurrences").desc(), F.col("word").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("nps_group", F.col("rank").cast("int"), "word", F.col("n_occurrences").cast("bigint"),
                         F.col("n_responses").cast("bigint"))
