"""The monthly territory report and its partitioned publication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reamwise.functions.calendar import month_start
from reamwise.functions.measures import MONEY, money, zero
from reamwise.functions.scores import is_detractor, is_promoter, nps_value
from reamwise.model import Model
from reamwise.plans.cleaned_sql import CLEANED_VIEWS
from reamwise.sources.files import table_exists
from reamwise.sources.sinks import replace_partitions

REPORT_COLUMNS = ["month", "territory_id", "n_orders", "revenue_usd", "n_tickets", "n_scored", "nps"]


def territory_monthly(m: Model) -> DataFrame:
    """Orders, revenue, tickets and NPS per month and territory with any of them.

    Each source is aggregated on its own to (month, territory) and the three
    small results are combined with one union and aggregation.
    """
    terr = m.accounts_dim.select("account_id", "territory_id")

    def measures(**given):
        names = ("o", "usd", "t", "s", "p", "d")
        return [given.get(n, F.lit(0).cast(MONEY if n == "usd" else "bigint")).alias(n) for n in names]

    orders = (m.live_orders.groupBy("account_id", month_start(F.col("order_date")).alias("month"))
              .agg(F.count("*").alias("n"), F.sum("amount_usd").alias("a"))
              .join(terr, "account_id", "left")
              .select("month", "territory_id", *measures(o=F.col("n"), usd=F.col("a").cast(MONEY))))
    tickets = (m.clean_tickets.groupBy("account_id", month_start(F.col("opened_at")).alias("month"))
               .agg(F.count("*").alias("n")).join(terr, "account_id", "left")
               .select("month", "territory_id", *measures(t=F.col("n"))))
    scored = m.valid_responses.filter(F.col("nps_score").isNotNull())
    surveys = (scored.groupBy("account_id", month_start(F.col("submitted_at")).alias("month"))
               .agg(F.count("*").alias("n"), F.count_if(is_promoter(F.col("nps_score"))).alias("pp"),
                    F.count_if(is_detractor(F.col("nps_score"))).alias("dd"))
               .join(terr, "account_id", "left")
               .select("month", "territory_id", *measures(s=F.col("n"), p=F.col("pp"), d=F.col("dd"))))
    rows = reduce(DataFrame.unionByName, [orders, tickets, surveys])
    per = rows.groupBy("month", "territory_id").agg(*[F.sum(c).alias(c) for c in ("o", "usd", "t", "s", "p", "d")])
    return per.select("month", F.col("territory_id").cast("int"), zero("o").alias("n_orders"),
                      money(F.coalesce("usd", F.lit(0))).alias("revenue_usd"), zero("t").alias("n_tickets"),
                      zero("s").alias("n_scored"), nps_value(F.col("p"), F.col("d"), F.col("s")).alias("nps"))


TERRITORY_MONTHLY_SQL = CLEANED_VIEWS + """
, rows AS (
  SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS month, d.territory_id, 1 AS o, l.amount_usd AS usd,
         0 AS t, 0 AS s, 0 AS p, 0 AS dd
  FROM live l LEFT JOIN accounts_dim d ON l.account_id = d.account_id
  UNION ALL
  SELECT CAST(date_trunc('month', t.opened_at) AS DATE), d.territory_id, 0, 0, 1, 0, 0, 0
  FROM clean_tickets t LEFT JOIN accounts_dim d ON t.account_id = d.account_id
  UNION ALL
  SELECT CAST(date_trunc('month', v.submitted_at) AS DATE), d.territory_id, 0, 0, 0, 1,
         CASE WHEN nps_score >= 9 THEN 1 ELSE 0 END, CASE WHEN nps_score <= 6 THEN 1 ELSE 0 END
  FROM valid_responses v LEFT JOIN accounts_dim d ON v.account_id = d.account_id WHERE nps_score IS NOT NULL
)
SELECT month, CAST(territory_id AS INTEGER) AS territory_id, CAST(sum(o) AS BIGINT) AS n_orders,
       CAST(sum(usd) AS DECIMAL(18, 2)) AS revenue_usd, CAST(sum(t) AS BIGINT) AS n_tickets,
       CAST(sum(s) AS BIGINT) AS n_scored, 100.0 * (sum(p) - sum(dd)) / nullif(sum(s), 0) AS nps
FROM rows GROUP BY 1, 2
"""


def publish_territory_monthly(m: Model, out_dir: str, months: list[str] | None = None) -> DataFrame:
    """Publish the report to ``out_dir`` partitioned by month, replacing only the months written.

    With ``months`` only those months are recomputed and replaced; every
    other month's folder is left untouched.  A month in question that no longer
    has any row is replaced by a marker row, which readers leave out.  Returns the
    published table.
    """
    report = territory_monthly(m)
    if months:
        report = report.filter(F.col("month").isin([F.lit(x).cast("date") for x in months]))
    if table_exists(m.spark, out_dir):
        before = m.spark.read.parquet(out_dir).select(F.col("month").cast("date").alias("month")).distinct()
        if months:
            before = before.filter(F.col("month").isin([F.lit(x).cast("date") for x in months]))
        gone = before.join(report.select("month"), "month", "left_anti").checkpoint()
        report = report.unionByName(gone, allowMissingColumns=True)
    replace_partitions(report.repartition("month"), out_dir, ["month"])
    return read_published(m.spark, out_dir)


def read_published(spark, out_dir: str) -> DataFrame:
    published = spark.read.parquet(out_dir).where("n_orders IS NOT NULL")
    return published.select(F.col("month").cast("date").alias("month"),
                            *[c for c in REPORT_COLUMNS if c != "month"])
