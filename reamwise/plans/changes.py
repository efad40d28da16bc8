"""Why revenue differs: from what was first reported, and from a year earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reamwise.functions.calendar import month_start, period_start
from reamwise.functions.measures import MONEY, money
from reamwise.model import PAPER_TYPES, Model
from reamwise.plans.cleaned_sql import CLEANED_VIEWS


def revenue_restatements(m: Model) -> DataFrame:
    """How the revenue of each month changed after the month was closed.

    An order has two states: its highest version that had arrived when its month
    closed (before the first moment of the next month), and its highest version
    now.  Both come from one aggregation over the order versions.  final_usd is
    reported_usd + late_usd + amended_usd - cancelled_usd.
    """
    amount = sum((F.coalesce(F.col(f"{t}_amt_usd"), F.lit(0)) for t in PAPER_TYPES[1:]),
                 F.coalesce(F.col(f"{PAPER_TYPES[0]}_amt_usd"), F.lit(0)))
    month = month_start(F.col("occurred_at"))
    in_time = F.col("received_at") < F.add_months(month, 1).cast("timestamp_ntz")
    # A state without live amount is NULL: cancelled, or not known at the time.
    states = (m.valid_versions
              .select("order_id", "version", month.alias("month"), in_time.alias("in_time"),
                      F.when(F.col("status") != "cancelled", amount.cast(MONEY)).alias("usd"))
              .groupBy("order_id")
              .agg(F.max_by("month", "version").alias("month"), F.max_by("usd", "version").alias("now"),
                   F.max_by("usd", F.when(F.col("in_time"), F.col("version"))).alias("then"))
              .where("now is not null or then is not null"))

    def total(value, condition):
        return money(F.sum(F.when(condition, value).otherwise(F.lit(0).cast(MONEY))))

    now, then = F.col("now"), F.col("then")
    return states.groupBy("month").agg(
        total(then, then.isNotNull()).alias("reported_usd"),
        total(now, then.isNull()).alias("late_usd"),
        total(now - then, now.isNotNull() & then.isNotNull()).alias("amended_usd"),
        total(then, now.isNull()).alias("cancelled_usd"),
        total(now, now.isNotNull()).alias("final_usd"))


REVENUE_RESTATEMENTS_SQL = CLEANED_VIEWS + """
, versions AS (
  SELECT order_id, version, status <> 'cancelled' AS live, CAST(date_trunc('month', occurred_at) AS DATE) AS month,
         received_at < date_trunc('month', occurred_at) + INTERVAL 1 MONTH AS in_time,
         coalesce(standard_amt_usd, 0) + coalesce(gloss_amt_usd, 0) + coalesce(poster_amt_usd, 0) AS usd
  FROM accepted
),
final AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
closed AS (
  SELECT * FROM versions WHERE in_time QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1
),
states AS (
  SELECT f.month, CASE WHEN f.live THEN f.usd END AS now, CASE WHEN c.live THEN c.usd END AS then_usd
  FROM final f LEFT JOIN closed c ON f.order_id = c.order_id
)
SELECT month, CAST(coalesce(sum(then_usd), 0) AS DECIMAL(18, 2)) AS reported_usd,
       CAST(coalesce(sum(now) FILTER (WHERE then_usd IS NULL), 0) AS DECIMAL(18, 2)) AS late_usd,
       CAST(coalesce(sum(now - then_usd), 0) AS DECIMAL(18, 2)) AS amended_usd,
       CAST(coalesce(sum(then_usd) FILTER (WHERE now IS NULL), 0) AS DECIMAL(18, 2)) AS cancelled_usd,
       CAST(coalesce(sum(now), 0) AS DECIMAL(18, 2)) AS final_usd
FROM states WHERE now IS NOT NULL OR then_usd IS NOT NULL GROUP BY month
"""


def price_volume_effects(m: Model) -> DataFrame:
    """Each paper type's revenue change over the same quarter a year earlier, split into volume and price.

    The volume effect is the change in quantity at last year's average price; the
    price effect is the rest.  The average price is never rounded: cents are divided
    as whole numbers, half a cent away from zero.
    """
    quarters = (m.order_lines.groupBy("paper_type", period_start(F.col("order_date"), "quarter").alias("quarter"))
                .agg(F.sum("qty").alias("qty"), F.sum("amount_usd").alias("usd")))
    # Every quarter counts for itself and as last year's of the same quarter a year later.
    both = quarters.select("paper_type", F.explode(F.array(
        F.struct("quarter", "qty", "usd", F.lit(False).alias("prior")),
        F.struct(F.add_months("quarter", 12).alias("quarter"), "qty", "usd", F.lit(True).alias("prior")))).alias("q"))
    compared = (both.select("paper_type", "q.*").groupBy("paper_type", "quarter")
                .agg(*[F.max(F.when(F.col("prior") == prior, F.col(c))).alias(name)
                       for prior, c, name in ((False, "qty", "qty"), (False, "usd", "usd"),
                                              (True, "qty", "prior_qty"), (True, "usd", "prior_usd"))])
                .where("qty is not null and prior_qty is not null"))
    whole = "decimal(38,0)"
    cents = (F.col("qty") - F.col("prior_qty")).cast("decimal(19,0)") * (F.col("prior_usd") * 100).cast("decimal(18,0)")
    doubled, divisor = (2 * F.abs(cents.cast(whole)) + F.col("prior_qty")).cast(whole), (2 * F.col("prior_qty")).cast("decimal(19,0)")
    rounded = F.signum(cents).cast("int") * ((doubled - doubled % divisor) / divisor).cast("decimal(18,0)")
    return (compared.withColumn("volume_effect_usd", money(rounded * F.lit("0.01").cast("decimal(3,2)")))
            .select("paper_type", "quarter", money("usd").alias("revenue_usd"), money("prior_usd").alias("prior_usd"),
                    "volume_effect_usd", money(F.col("usd") - F.col("prior_usd") - F.col("volume_effect_usd"))
                    .alias("price_effect_usd")))


PRICE_VOLUME_EFFECTS_SQL = CLEANED_VIEWS + """
, quarters AS (
  SELECT paper_type, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter, CAST(sum(qty) AS HUGEINT) AS qty,
         CAST(sum(amount_usd) * 100 AS HUGEINT) AS cents
  FROM order_lines GROUP BY 1, 2
),
compared AS (
  SELECT q.paper_type, q.quarter, q.cents, p.cents AS prior_cents,
         sign(q.qty - p.qty) * ((2 * abs((q.qty - p.qty) * p.cents) + p.qty) // (2 * p.qty)) AS volume_cents
  FROM quarters q JOIN quarters p ON q.paper_type = p.paper_type AND q.quarter = p.quarter + INTERVAL 1 YEAR
)
SELECT paper_type, quarter, CAST(cents / 100 AS DECIMAL(18, 2)) AS revenue_usd,
       CAST(prior_cents / 100 AS DECIMAL(18, 2)) AS prior_usd,
       CAST(volume_cents / 100 AS DECIMAL(18, 2)) AS volume_effect_usd,
       CAST((cents - prior_cents - volume_cents) / 100 AS DECIMAL(18, 2)) AS price_effect_usd
FROM compared
"""


def account_revenue_bridge(m: Model) -> DataFrame:
    """Yearly revenue growth at the end of each quarter, by what customers did.

    The twelve months ending with a quarter are compared with the twelve before:
    revenue came from new and returned accounts, and was lost with accounts that
    stopped; accounts of both years grew or shrank.  Orders are summed per account and
    quarter, and each of these sums counts in the eight quarters that look back on it.
    """
    number = F.year("order_date") * 4 + F.quarter("order_date") - 1
    sums = (m.live_orders.groupBy("account_id", number.alias("q")).agg(F.sum("amount_usd").alias("usd")))
    seen = sums.select("account_id", "usd", "q", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("age"))
    current, prior = F.col("age") < 4, F.col("age") >= 4
    per = (seen.groupBy("account_id", (F.col("q") + F.col("age")).alias("quarter_no"))
           .agg(F.sum(F.when(current, F.col("usd"))).alias("now"), F.sum(F.when(prior, F.col("usd"))).alias("before")))
    first = m.live_orders.groupBy("account_id").agg(F.min(number).alias("first"))
    now, before = F.col("now"), F.col("before")
    known = F.col("first") <= F.col("quarter_no") - 4
    parts = {
        "prior_usd": before, "new_usd": F.when(before.isNull() & ~known, now), "returned_usd": F.when(before.isNull() & known, now),
        "grown_usd": F.when(now > before, now - before), "shrunk_usd": F.when(now < before, before - now),
        "lost_usd": F.when(now.isNull(), before), "current_usd": now}
    totals = per.join(first, "account_id").groupBy("quarter_no").agg(*[F.sum(v).alias(c) for c, v in parts.items()])

    # Quarters that are over and have two whole years of data behind them, also those without an order.
    span = m.live_orders.agg(F.min(number).alias("a"), F.max("order_date").alias("as_of")).where("a is not null")
    day_after = F.date_add("as_of", 1)
    last = F.year(day_after) * 4 + F.quarter(day_after) - 2
    quarters = (span.withColumn("last", last).where("last >= a + 7")
                .select(F.explode(F.sequence(F.col("a") + 7, F.col("last"))).alias("quarter_no")))
    start = F.make_date(F.floor(F.col("quarter_no") / 4).cast("int"), F.pmod("quarter_no", F.lit(4)) * 3 + 1, F.lit(1))
    return (quarters.join(totals, "quarter_no", "left")
            .select(start.alias("quarter"), *[money(F.coalesce(c, F.lit(0))).alias(c) for c in parts]))


ACCOUNT_REVENUE_BRIDGE_SQL = CLEANED_VIEWS + """
, quarters AS (
  SELECT CAST(q AS DATE) AS quarter, CAST(q + INTERVAL 3 MONTH AS DATE) AS stop, CAST(q - INTERVAL 9 MONTH AS DATE) AS start,
         CAST(q - INTERVAL 21 MONTH AS DATE) AS prior_start
  FROM (SELECT unnest(generate_series(date_trunc('quarter', min(order_date)) + INTERVAL 21 MONTH, max(order_date)::TIMESTAMP,
                                      INTERVAL 3 MONTH)) AS q FROM live)
  WHERE CAST(q + INTERVAL 3 MONTH AS DATE) - 1 <= (SELECT as_of FROM as_of_date)
),
per AS (
  SELECT q.quarter, l.account_id, sum(amount_usd) FILTER (WHERE order_date >= q.start) AS now,
         sum(amount_usd) FILTER (WHERE order_date >= q.prior_start AND order_date < q.start) AS before,
         bool_or(order_date < q.start) AS known
  FROM quarters q JOIN live l ON l.order_date < q.stop GROUP BY 1, 2
)
SELECT quarter, CAST(coalesce(sum(before), 0) AS DECIMAL(18, 2)) AS prior_usd,
       CAST(coalesce(sum(now) FILTER (WHERE before IS NULL AND NOT known), 0) AS DECIMAL(18, 2)) AS new_usd,
       CAST(coalesce(sum(now) FILTER (WHERE before IS NULL AND known), 0) AS DECIMAL(18, 2)) AS returned_usd,
       CAST(coalesce(sum(now - before) FILTER (WHERE now > before), 0) AS DECIMAL(18, 2)) AS grown_usd,
       CAST(coalesce(sum(before - now) FILTER (WHERE now < before), 0) AS DECIMAL(18, 2)) AS shrunk_usd,
       CAST(coalesce(sum(before) FILTER (WHERE now IS NULL), 0) AS DECIMAL(18, 2)) AS lost_usd,
       CAST(coalesce(sum(now), 0) AS DECIMAL(18, 2)) AS current_usd
FROM per GROUP BY 1
"""
