"""Invoices: what was billed against what was ordered, and what remains of the list value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reamwise.functions.calendar import month_start
from reamwise.functions.measures import money, money_sum, ratio, zero
from reamwise.functions.text import strip_whitespace
from reamwise.model import PAPER_TYPES, Model
from reamwise.operators.dealing import deal
from reamwise.plans.cleaned_sql import CLEANED_VIEWS
from reamwise.sources.ingest import Split
from reamwise.sources.snapshots import write_snapshot

EXACT = "decimal(24,6)"


def invoice_rows(m: Model) -> DataFrame:
    """Invoice lines, each once, with the paper type trimmed and lower-cased."""
    return (m.raw("invoice_lines").dropDuplicates(["invoice_line_id"])
            .withColumn("paper_type", F.lower(strip_whitespace("paper_type"))))


def checked_invoice_rows(m: Model) -> Split:
    """Invoice lines that can be compared with orders, and the others with the reason why not."""
    reason = F.concat_ws(",", F.when(~F.coalesce(F.col("paper_type").isin(*PAPER_TYPES), F.lit(False)), "unknown_paper_type"),
                         F.when(~F.coalesce(F.col("qty") >= 1, F.lit(False)), "no_quantity"))
    rows = invoice_rows(m).withColumn("reason", reason)
    return Split(rows.filter("reason = ''").drop("reason"), rows.filter("reason != ''"))


def billing_differences(m: Model) -> DataFrame:
    """Order lines that were not billed exactly once in the ordered quantity and at the ordered amount.

    Orders and invoices are stacked and summed per (order_id, paper_type), so one
    shuffle compares both sides and a quantity billed in several lines is no
    difference.  Amounts are before discount; returns change nothing.
    """
    def side(rows: DataFrame, qty: str, usd: Column, ordered: bool) -> DataFrame:
        values = {True: (F.col(qty).cast("bigint"), money(usd)), False: (F.lit(None).cast("bigint"), money(F.lit(None)))}
        return rows.select("order_id", "paper_type", values[ordered][0].alias("oq"), values[ordered][1].alias("ou"),
                           values[not ordered][0].alias("bq"), values[not ordered][1].alias("bu"))

    both = (deal(side(m.order_lines, "qty", F.col("amount_usd"), True)
                 .unionByName(side(checked_invoice_rows(m).accepted, "qty", F.col("qty") * F.col("unit_price_usd"), False)),
                 "order_id", "paper_type")
            .groupBy("order_id", "paper_type").agg(*[F.sum(c).alias(c) for c in ("oq", "ou", "bq", "bu")]))
    issue = (F.when(F.col("bq").isNull(), "unbilled").when(F.col("oq").isNull(), "no_live_order")
             .when(F.col("oq") != F.col("bq"), "quantity").otherwise("price"))
    return (both.withColumn("issue", issue)
            .select("order_id", "paper_type", zero("oq").alias("ordered_qty"), zero("bq").alias("billed_qty"),
                    money(F.coalesce("ou", F.lit(0))).alias("ordered_usd"),
                    money(F.coalesce("bu", F.lit(0))).alias("billed_usd"), "issue")
            .filter("ordered_qty != billed_qty or ordered_usd != billed_usd"))


def reconcile_invoices(m: Model, out_dir: str) -> DataFrame:
    """Write invoice lines that cannot be compared to ``out_dir/quarantine`` and all differences to ``out_dir/differences``."""
    write_snapshot(checked_invoice_rows(m).rejected, f"{out_dir}/quarantine")
    return write_snapshot(billing_differences(m), f"{out_dir}/differences")


# One row per invoice line, as finance counts them.
INVOICES = r"""
, invoices AS (
  SELECT * REPLACE (lower(regexp_replace(paper_type, '^\s+|\s+$', '', 'g')) AS paper_type) FROM invoice_lines
  QUALIFY row_number() OVER (PARTITION BY invoice_line_id) = 1
)
"""

RECONCILE_INVOICES_SQL = CLEANED_VIEWS + INVOICES + """
, billed AS (
  SELECT order_id, paper_type, sum(qty) AS qty, sum(qty * unit_price_usd) AS usd
  FROM invoices WHERE paper_type IN ('standard', 'gloss', 'poster') AND qty >= 1 GROUP BY 1, 2
)
SELECT coalesce(o.order_id, b.order_id) AS order_id, coalesce(o.paper_type, b.paper_type) AS paper_type,
       CAST(coalesce(o.qty, 0) AS BIGINT) AS ordered_qty, CAST(coalesce(b.qty, 0) AS BIGINT) AS billed_qty,
       CAST(coalesce(o.amount_usd, 0) AS DECIMAL(18, 2)) AS ordered_usd, CAST(coalesce(b.usd, 0) AS DECIMAL(18, 2)) AS billed_usd,
       CASE WHEN b.qty IS NULL THEN 'unbilled' WHEN o.qty IS NULL THEN 'no_live_order'
            WHEN o.qty <> b.qty THEN 'quantity' ELSE 'price' END AS issue
FROM order_lines o FULL JOIN billed b ON o.order_id = b.order_id AND o.paper_type = b.paper_type
WHERE coalesce(o.qty, 0) <> coalesce(b.qty, 0) OR coalesce(o.amount_usd, 0) <> coalesce(b.usd, 0)
"""


def discount_share() -> Column:
    """The discount of an invoice line as a fraction; one below 0 or above 100 percent counts as none."""
    return F.when(F.col("discount_pct").between(0, 100), F.col("discount_pct")).otherwise(0) * F.lit("0.01").cast("decimal(2,2)")


def gross_to_net_revenue(m: Model) -> DataFrame:
    """Monthly list value per paper type, less discounts and returns: what the company keeps.

    Impossible discounts (below 0 or above 100 percent) count as none, returns
    are between 0 and the billed quantity.  Amounts are exact, not rounded.
    """
    qty, price, off = F.col("qty"), F.col("unit_price_usd"), discount_share()
    returned = F.greatest(F.least(F.coalesce("returned_qty", F.lit(0)), qty), F.lit(0))
    month = month_start(F.col("invoice_date")).alias("month")
    sums = (invoice_rows(m).filter(qty >= 1).groupBy(month, "paper_type")
            .agg(F.sum(qty).alias("qty"), money_sum(qty * price).alias("list_usd"),
                 F.sum(qty * price * off).cast(EXACT).alias("discount_usd"),
                 F.sum(returned * price * (1 - off)).cast(EXACT).alias("returned_usd"), F.sum(returned).alias("units_back")))
    return sums.select("month", "paper_type", F.col("qty").cast("bigint"), "list_usd", "discount_usd", "returned_usd",
                       (F.col("list_usd") - F.col("discount_usd") - F.col("returned_usd")).cast(EXACT).alias("net_usd"),
                       ratio("units_back", "qty").alias("return_rate"))


GROSS_TO_NET_REVENUE_SQL = CLEANED_VIEWS + INVOICES + """
, billed AS (
  SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
         CAST(CASE WHEN discount_pct BETWEEN 0 AND 100 THEN discount_pct ELSE 0 END AS DECIMAL(5, 2)) AS pct,
         greatest(least(coalesce(returned_qty, 0), qty), 0) AS back
  FROM invoices WHERE qty >= 1
),
sums AS (
  SELECT month, paper_type, sum(qty) AS qty, sum(back) AS back, sum(qty * unit_price_usd) AS list_usd,
         sum(qty * unit_price_usd * pct * 0.01) AS discount_usd, sum(back * unit_price_usd * (100 - pct) * 0.01) AS returned_usd
  FROM billed GROUP BY 1, 2
)
SELECT month, paper_type, CAST(qty AS BIGINT) AS qty, CAST(list_usd AS DECIMAL(18, 2)) AS list_usd,
       CAST(discount_usd AS DECIMAL(24, 6)) AS discount_usd, CAST(returned_usd AS DECIMAL(24, 6)) AS returned_usd,
       CAST(list_usd - discount_usd - returned_usd AS DECIMAL(24, 6)) AS net_usd,
       CAST(back AS DOUBLE) / CAST(qty AS DOUBLE) AS return_rate
FROM sums
"""


def rep_discounting(m: Model) -> DataFrame:
    """The average discount that each rep's accounts received, next to that of the rep's territory.

    Lines belong to the current rep of the account that ordered; those of cancelled
    orders count too.  Lines are summed per order and then per account before these
    are joined to reps.
    """
    qty, price = F.col("qty"), F.col("unit_price_usd")
    sums = ["n_lines", "list_usd", "discount_usd"]

    def added(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(*[F.sum(c).alias(c) for c in sums])

    orders = (invoice_rows(m).filter(qty >= 1)
              .select("order_id", F.lit(1).alias("n_lines"), (qty * price).alias("list_usd"),
                      (qty * price * discount_share()).alias("discount_usd")))
    accounts = added(orders, "order_id").join(m.current_orders.select("order_id", "account_id"), "order_id")
    reps = added(accounts, "account_id").join(m.accounts_dim.select("account_id", "rep_id"), "account_id").filter("rep_id is not null")
    per = (m.reps.select("rep_id", "territory_id").join(added(reps, "rep_id"), "rep_id", "left")
           .select("rep_id", "territory_id", zero("n_lines").alias("n_lines"), money(F.coalesce("list_usd", F.lit(0))).alias("list_usd"),
                   F.coalesce("discount_usd", F.lit(0)).cast(EXACT).alias("discount_usd")))
    territory = Window.partitionBy("territory_id")
    return (per.withColumn("discount_rate", ratio("discount_usd", "list_usd"))
            .withColumn("territory_rate", ratio(F.sum("discount_usd").over(territory), F.sum("list_usd").over(territory)))
            .withColumn("ratio_to_territory", ratio("discount_rate", "territory_rate")))


REP_DISCOUNTING_SQL = CLEANED_VIEWS + INVOICES + """
, billed AS (
  SELECT d.rep_id, count(*) AS n_lines, sum(i.qty * i.unit_price_usd) AS list_usd,
         sum(i.qty * i.unit_price_usd * CAST(CASE WHEN i.discount_pct BETWEEN 0 AND 100 THEN i.discount_pct ELSE 0 END
                                             AS DECIMAL(5, 2)) * 0.01) AS discount_usd
  FROM invoices i JOIN current_orders o ON i.order_id = o.order_id JOIN accounts_dim d ON o.account_id = d.account_id
  WHERE i.qty >= 1 GROUP BY 1
),
per AS (
  SELECT r.rep_id, r.territory_id, coalesce(b.n_lines, 0) AS n_lines, CAST(coalesce(b.list_usd, 0) AS DECIMAL(18, 2)) AS list_usd,
         CAST(coalesce(b.discount_usd, 0) AS DECIMAL(24, 6)) AS discount_usd
  FROM sales_reps r LEFT JOIN billed b ON r.rep_id = b.rep_id
),
rates AS (
  SELECT *, CAST(discount_usd AS DOUBLE) / nullif(CAST(list_usd AS DOUBLE), 0) AS discount_rate,
         CAST(sum(discount_usd) OVER t AS DOUBLE) / nullif(CAST(sum(list_usd) OVER t AS DOUBLE), 0) AS territory_rate
  FROM per WINDOW t AS (PARTITION BY territory_id)
)
SELECT *, discount_rate / nullif(territory_rate, 0) AS ratio_to_territory FROM rates
"""
