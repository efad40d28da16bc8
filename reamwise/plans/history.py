"""Every account's state at the end of each month, as it was known then."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reamwise.functions.calendar import month_start
from reamwise.functions.measures import MONEY, money, zero
from reamwise.model import PAPER_TYPES, Model
from reamwise.plans.cleaned_sql import CLEANED_VIEWS
from reamwise.sources.files import folders
from reamwise.sources.sinks import replace_partitions

HISTORY = ("account_id bigint, month date, rep_id bigint, n_orders bigint, revenue_usd decimal(18,2), last_order_date date, "
           "n_visits bigint, n_open_tickets bigint, last_nps int")
#: Stands for the end of ownership periods without one.
NO_END = "9999-12-31"


def order_changes(m: Model) -> DataFrame:
    """How each account's live orders changed per month: orders, usd, lasting_date and passing_date.

    At a month's end, an order counts in the state of its highest version that had
    arrived: from ``month`` up to the month before ``until`` (NULL: still).  The date
    of an order that changed later is a passing_date of just those months.
    """
    amount = reduce(lambda a, b: a + b, [F.coalesce(F.col(f"{t}_amt_usd"), F.lit(0)) for t in PAPER_TYPES])
    values = ["account_id", "order_date", "usd"]
    arrived = (m.valid_versions.filter("occurred_at is not null and received_at is not null")
               .select("order_id", "version", month_start(F.greatest("occurred_at", "received_at")).alias("month"), "account_id",
                       F.col("occurred_at").cast("date").alias("order_date"),
                       F.when(F.col("status") != "cancelled", amount.cast(MONEY)).alias("usd"))
               .groupBy("order_id", "month")
               .agg(F.max("version").alias("version"), *[F.max_by(c, "version").alias(c) for c in values]))
    by_month = Window.partitionBy("order_id").orderBy("month")
    highest_before = F.max("version").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    states = (arrived.withColumn("before", highest_before).filter("before is null or version > before")
              .withColumn("until", F.lead("month").over(by_month)).filter("usd is not null")
              .groupBy("account_id", "month", "until")
              .agg(F.count("*").alias("n"), F.sum("usd").cast(MONEY).alias("usd"), F.max("order_date").alias("last_date")))

    def change(month, n=F.lit(0), usd=F.lit(0), lasting=F.lit(None), passing=F.lit(None)):
        return F.struct(month.alias("month"), n.cast("bigint").alias("orders"), usd.cast(MONEY).alias("usd"),
                        lasting.cast("date").alias("lasting_date"), passing.cast("date").alias("passing_date"))

    month, until, n, usd, date = (F.col(c) for c in ("month", "until", "n", "usd", "last_date"))
    passing = F.transform(F.sequence(month, F.add_months(until, -1), F.expr("interval 1 month")), lambda x: change(x, passing=date))
    changes = (F.when(until.isNull(), F.array(change(month, n, usd, lasting=date)))
               .otherwise(F.concat(F.array(change(month, n, usd), change(until, -n, -usd)), passing)))
    return states.select("account_id", F.explode(changes).alias("c")).select("account_id", "c.*")


def monthly_history(m: Model) -> DataFrame:
    """One row per account and closed month since both the account and the order feed exist.

    Rows that arrived after a month's end never count in it.  Every source is summed
    per account and month first, so what is lined up per account grows with the
    calendar and not with its orders or visits.
    """
    def changes(rows: DataFrame, **values) -> DataFrame:
        return rows.select("account_id", "month", *[v.alias(c) for c, v in values.items()])

    first = month_start(m.valid_versions.agg(F.min("occurred_at")).scalar())
    last = F.add_months(month_start(F.date_add(m.as_of, 1)), -1)
    accounts = (m.raw("accounts").select("account_id", F.greatest(month_start(F.col("created_at")), first).alias("start"), last.alias("last"))
                .filter("start <= last")
                .select("account_id", F.explode(F.expr("sequence(start, last, interval 1 month)")).alias("month")))

    visits = (m.clean_visits.filter("account_id is not null and occurred_at is not null and received_at is not null")
              .groupBy("account_id", month_start(F.greatest("occurred_at", "received_at")).alias("month")).agg(F.count("*").alias("n")))
    tickets = (m.clean_tickets.filter("opened_at is not null")
               .select("account_id", F.explode(F.array(
                   F.struct(month_start(F.col("opened_at")).alias("month"), F.lit(1).alias("n")),
                   F.struct(F.when(F.col("closed_at").isNotNull(), month_start(F.greatest("opened_at", "closed_at"))).alias("month"),
                            F.lit(-1).alias("n")))).alias("c")).select("account_id", "c.*").filter("month is not null")
               .groupBy("account_id", "month").agg(F.sum("n").alias("n")))
    scores = (m.raw("survey_responses").filter("nps_score between 0 and 10 and submitted_at is not null")
              .groupBy("account_id", month_start(F.col("submitted_at")).alias("month"))
              .agg(F.max_by("nps_score", F.struct("submitted_at", "response_id")).alias("nps")))
    owners = (m.owner_intervals.groupBy("account_id", month_start(F.col("valid_from")).alias("month"))
              .agg(F.max_by("rep_id", "valid_from").alias("rep"),
                   F.max_by(F.coalesce("valid_to", F.lit(NO_END).cast("timestamp_ntz")), "valid_from").alias("owned_until")))
    parts = [
        changes(accounts, listed=F.lit(True)),
        order_changes(m),
        changes(visits, visits=F.col("n")), changes(tickets, tickets=F.col("n")), changes(scores, nps=F.col("nps")),
        changes(owners, rep=F.col("rep"), owned_until=F.col("owned_until"))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums, latest = ("orders", "usd", "visits", "tickets"), ("listed", "lasting_date", "passing_date", "nps", "rep", "owned_until")
    months = rows.groupBy("account_id", "month").agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in latest])

    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    owner = F.when(F.col("owned_until").isNotNull(), F.struct("rep", "owned_until"))
    return (months.select(
        "account_id", "month", "listed", *[F.sum(c).over(so_far).alias(c) for c in sums],
        F.greatest(F.max("lasting_date").over(so_far), "passing_date").alias("last_order_date"),
        F.last("nps", ignorenulls=True).over(so_far).alias("last_nps"),
        F.last(owner, ignorenulls=True).over(so_far).alias("owner"))
        .filter("listed")
        .select("account_id", "month",
                F.when(F.col("owner.owned_until") >= F.add_months("month", 1), F.col("owner.rep")).alias("rep_id"),
                zero("orders").alias("n_orders"), money(F.coalesce("usd", F.lit(0))).alias("revenue_usd"), "last_order_date",
                zero("visits").alias("n_visits"), zero("tickets").alias("n_open_tickets"), "last_nps"))


def account_monthly_history(m: Model, table: str) -> DataFrame:
    """Add the months closed since the last run to ``table``, one folder per month, and return the whole table.

    Stored months are never written again.
    """
    stored = [f.rsplit("month=", 1)[1] for f in folders(m.spark, table) if "/month=" in f]
    new = monthly_history(m).filter(~F.col("month").cast("string").isin(stored))
    # Rebalancing gives each month few files and splits months that are too large for one.
    replace_partitions(new.hint("rebalance", "month"), table, ["month"])
    return m.spark.read.schema(HISTORY).parquet(table).select(*[c.split()[0] for c in HISTORY.split(", ")])


ACCOUNT_MONTHLY_HISTORY_SQL = CLEANED_VIEWS + """
, months AS (
  SELECT CAST(month AS DATE) AS month, month + INTERVAL 1 MONTH AS close
  FROM (SELECT unnest(generate_series(date_trunc('month', (SELECT min(occurred_at) FROM accepted)),
                                      date_trunc('month', (SELECT as_of + 1 FROM as_of_date)) - INTERVAL 1 MONTH,
                                      INTERVAL 1 MONTH)) AS month)
),
known AS (
  SELECT m.month, a.account_id, a.order_date, a.status,
         coalesce(standard_amt_usd, 0) + coalesce(gloss_amt_usd, 0) + coalesce(poster_amt_usd, 0) AS usd
  FROM months m JOIN (SELECT *, CAST(occurred_at AS DATE) AS order_date FROM accepted) a ON a.occurred_at < m.close AND a.received_at < m.close
  QUALIFY row_number() OVER (PARTITION BY m.month, a.order_id ORDER BY a.version DESC) = 1
),
o AS (SELECT account_id, month, count(*) AS n, sum(usd) AS usd, max(order_date) AS last FROM known WHERE status <> 'cancelled' GROUP BY 1, 2),
v AS (
  SELECT account_id, month, count(*) AS n FROM months JOIN clean_visits ON occurred_at < close AND received_at < close GROUP BY 1, 2
),
t AS (
  SELECT account_id, month, count(*) AS n FROM months JOIN support_tickets
    ON opened_at < close AND (closed_at IS NULL OR closed_at >= close) GROUP BY 1, 2
),
r AS (
  SELECT account_id, month, arg_max(nps_score, (submitted_at, response_id)) AS nps
  FROM months JOIN survey_responses ON submitted_at < close AND nps_score BETWEEN 0 AND 10 GROUP BY 1, 2
)
SELECT a.account_id, m.month, w.rep_id, coalesce(o.n, 0) AS n_orders, CAST(coalesce(o.usd, 0) AS DECIMAL(18, 2)) AS revenue_usd,
       o.last AS last_order_date, coalesce(v.n, 0) AS n_visits, coalesce(t.n, 0) AS n_open_tickets, r.nps AS last_nps
FROM accounts a JOIN months m ON a.created_at IS NULL OR a.created_at < m.close
LEFT JOIN owner_intervals w ON w.account_id = a.account_id AND w.valid_from < m.close AND (w.valid_to IS NULL OR w.valid_to >= m.close)
LEFT JOIN o ON o.account_id = a.account_id AND o.month = m.month
LEFT JOIN v ON v.account_id = a.account_id AND v.month = m.month
LEFT JOIN t ON t.account_id = a.account_id AND t.month = m.month
LEFT JOIN r ON r.account_id = a.account_id AND r.month = m.month
"""
