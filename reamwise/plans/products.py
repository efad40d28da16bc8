"""Product reports from order lines: top products, returns, discounts and shipping delay.

Every row of ``lineitem`` counts, repeated and returned ones included.  A line's
net is its price less its discount, before tax; both are rounded to cents and
hundredths first and are 0 when NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reamwise.functions.measures import ratio
from reamwise.operators.dealing import deal

NET = "decimal(22,4)"


def _gross() -> Column:
    return F.coalesce(F.col("l_extendedprice").cast("decimal(12,2)"), F.lit(0).cast("decimal(12,2)"))


def _discount() -> Column:
    return F.coalesce(F.col("l_discount").cast("decimal(5,2)"), F.lit(0).cast("decimal(5,2)"))


def _net() -> Column:
    return (_gross() * (F.lit(1).cast("decimal(5,2)") - _discount())).cast("decimal(18,4)")


def sales_top_products(lines: DataFrame, parts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest net revenue, ties to the smaller id; names are NULL for unknown products."""
    top = (lines.where("l_partkey IS NOT NULL").groupBy(F.col("l_partkey").alias("product_id"))
           .agg(F.sum(F.coalesce("l_quantity", F.lit(0.0))).alias("units"), F.sum(_net()).cast(NET).alias("net"))
           .orderBy(F.desc("net"), "product_id").limit(k))
    names = parts.select(F.col("p_partkey").alias("product_id"), F.col("p_name").alias("product_name"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("net")).alias("order"), "product_id", "product_name", "units", "net")))
    # At most k rows are left, so they are numbered in one list.
    return (names.join(F.broadcast(top), "product_id", "right").agg(ranked.alias("rows"))
            .select(F.posexplode("rows").alias("at", "r"))
            .select((F.col("at") + 1).alias("position"), "r.product_id", "r.product_name", "r.units", "r.net"))


def satisfaction_return_rate(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Share of sold lines that customers returned, per product category; unknown categories form one row."""
    returned = F.coalesce(F.col("l_returnflag") == "R", F.lit(False))
    per_product = lines.groupBy(F.col("l_partkey").alias("p_partkey")).agg(
        F.count("*").alias("n_lines"), F.count_if(returned).alias("n_returned"),
        F.sum(F.when(returned, _net()).otherwise(F.lit(0).cast("decimal(18,4)"))).alias("returned_net"))
    return (per_product.join(parts.select("p_partkey", "p_type"), "p_partkey", "left")
            .groupBy(F.col("p_type").alias("category"))
            .agg(F.sum("n_lines").alias("n_lines"), F.sum("n_returned").alias("n_returned"),
                 F.sum("returned_net").cast(NET).alias("returned_net"))
            .select("category", "n_lines", "n_returned", ratio("n_returned", "n_lines").alias("return_rate"), "returned_net"))


def sales_discount_impact(lines: DataFrame) -> DataFrame:
    """What discounts cost: lines, units and revenue per discount band (none, low up to 5 percent, high)."""
    band = F.when(_discount() <= 0, "none").when(_discount() <= F.lit(0.05).cast("decimal(5,2)"), "low").otherwise("high")
    per_band = lines.groupBy(band.alias("band")).agg(
        F.count("*").alias("n_lines"), F.sum(F.coalesce("l_quantity", F.lit(0.0))).alias("units"),
        F.sum(_gross()).cast("decimal(18,2)").alias("gross"), F.sum(_net()).cast(NET).alias("net"))
    return per_band.withColumn("discount_cost", (F.col("gross") - F.col("net")).cast(NET))


def satisfaction_ship_delay(lines: DataFrame, orders: DataFrame, sla_days: int = 30) -> DataFrame:
    """How long customers wait for shipment, and how often it takes at most ``sla_days``, per order priority.

    Lines shipped before their order and lines without one of the dates are
    counted apart and left out of the average and the rate.
    """
    placed = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_orderpriority", F.to_date("o_orderdate").alias("placed"))
    delay = F.datediff(F.to_date("l_shipdate"), F.col("placed"))
    valid = F.col("delay") >= 0
    return (lines.select("l_orderkey", "l_shipdate").join(placed, "l_orderkey")
            .select(F.col("o_orderpriority").alias("priority"), delay.alias("delay")).groupBy("priority")
            .agg(F.count("*").alias("n_lines"), F.count_if(F.col("delay").isNull()).alias("n_undated"),
                 F.count_if(F.col("delay") < 0).alias("n_invalid"), F.avg(F.when(valid, F.col("delay"))).alias("avg_delay_days"),
                 F.avg(F.when(valid, (F.col("delay") <= sla_days).cast("double"))).alias("on_time_rate")))


_NET_SQL = ("CAST(coalesce(CAST(l_extendedprice AS DECIMAL(12, 2)), 0) * (1 - coalesce(CAST(l_discount AS DECIMAL(5, 2)), 0))"
            " AS DECIMAL(18, 4))")

SALES_TOP_PRODUCTS_SQL = f"""
WITH top AS (SELECT l_partkey AS product_id, sum(coalesce(l_quantity, 0)) AS units, sum({_NET_SQL}) AS net
             FROM lineitem WHERE l_partkey IS NOT NULL GROUP BY 1 ORDER BY net DESC, product_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY net DESC, product_id) AS INTEGER) AS position, product_id,
       p_name AS product_name, units, CAST(net AS DECIMAL(22, 4)) AS net
FROM top LEFT JOIN part ON product_id = p_partkey
"""

SATISFACTION_RETURN_RATE_SQL = f"""
SELECT p_type AS category, count(*) AS n_lines, count(*) FILTER (WHERE l_returnflag = 'R') AS n_returned,
       count(*) FILTER (WHERE l_returnflag = 'R') / CAST(count(*) AS DOUBLE) AS return_rate,
       CAST(coalesce(sum({_NET_SQL}) FILTER (WHERE l_returnflag = 'R'), 0) AS DECIMAL(22, 4)) AS returned_net
FROM lineitem LEFT JOIN part ON l_partkey = p_partkey GROUP BY 1
"""

SALES_DISCOUNT_IMPACT_SQL = f"""
WITH l AS (SELECT coalesce(CAST(l_discount AS DECIMAL(5, 2)), 0) AS off, coalesce(l_quantity, 0) AS units,
                  coalesce(CAST(l_extendedprice AS DECIMAL(12, 2)), 0) AS gross, {_NET_SQL} AS net FROM lineitem)
SELECT CASE WHEN off <= 0 THEN 'none' WHEN off <= 0.05 THEN 'low' ELSE 'high' END AS band, count(*) AS n_lines,
       sum(units) AS units, CAST(sum(gross) AS DECIMAL(18, 2)) AS gross, CAST(sum(net) AS DECIMAL(22, 4)) AS net,
       CAST(sum(gross) - sum(net) AS DECIMAL(22, 4)) AS discount_cost
FROM l GROUP BY 1
"""

SATISFACTION_SHIP_DELAY_SQL = """
WITH d AS (SELECT o_orderpriority AS priority, date_diff('day', CAST(o_orderdate AS DATE), CAST(l_shipdate AS DATE)) AS delay
           FROM lineitem JOIN orders ON l_orderkey = o_orderkey)
SELECT priority, count(*) AS n_lines, count(*) FILTER (WHERE delay IS NULL) AS n_undated,
       count(*) FILTER (WHERE delay < 0) AS n_invalid, avg(delay) FILTER (WHERE delay >= 0) AS avg_delay_days,
       avg(CASE WHEN delay <= 30 THEN 1.0 ELSE 0.0 END) FILTER (WHERE delay >= 0) AS on_time_rate
FROM d GROUP BY 1
"""


def products_bought_together(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products that occur together in at least ``min_orders`` orders, and how far that exceeds chance.

    A lift of 1 is what independent products would have.  Products in fewer orders
    cannot be in such a pair and are dropped before an order's products are paired;
    the pairs of an order are few, as orders have few lines.
    """
    baskets = lines.where("l_partkey is not null").select(F.col("l_orderkey").alias("order"), F.col("l_partkey").alias("product")).distinct()
    held = baskets.groupBy("product").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders)
    frequent = baskets.join(held.select("product"), "product", "left_semi")
    a, b = (frequent.select("order", F.col("product").alias(f"product_{side}")) for side in "ab")
    pairs = (deal(a.join(b, "order").where("product_a < product_b").select("product_a", "product_b"), "product_a", "product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders")).where(F.col("n_orders") >= min_orders))
    for side in "ab":
        pairs = pairs.join(held.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_orders_{side}")), f"product_{side}")
    orders = baskets.select("order").distinct().agg(F.count("*")).scalar()
    return pairs.select("product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b",
                        ratio(F.col("n_orders") * orders, F.col("n_orders_a") * F.col("n_orders_b")).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
held AS (SELECT p, count(*) AS n FROM baskets GROUP BY p),
pairs AS (
  SELECT a.p AS product_a, b.p AS product_b, count(*) AS n_orders
  FROM baskets a JOIN baskets b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT product_a, product_b, n_orders, x.n AS n_orders_a, y.n AS n_orders_b,
       CAST(n_orders * (SELECT count(DISTINCT o) FROM baskets) AS DOUBLE) / (x.n * y.n) AS lift
FROM pairs JOIN held x ON product_a = x.p JOIN held y ON product_b = y.p
"""
