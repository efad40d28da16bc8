"""What happened around an order, and what it did to the customer's score."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reamwise.model import Model
from reamwise.plans.billing import invoice_rows
from reamwise.plans.cleaned_sql import CLEANED_VIEWS

FACTORS = ("amended", "ticket", "discount", "return", "split", "repeat")


def scored_orders(m: Model) -> DataFrame:
    """(response_id, nps_score, one flag per factor) of every score given to a live order.

    An order is 'amended' in its second or a later version, has a 'ticket' opened by
    the time of the answer, a billed 'discount', a 'return', or a 'split' paper type
    billed in several lines; it is a 'repeat' order if the account placed one before.
    """
    orders = m.live_orders.select("order_id", "version", F.col("account_id").alias("buyer"), "occurred_at")
    first = orders.groupBy("buyer").agg(F.min("occurred_at").alias("first_at"))
    tickets = m.clean_tickets.filter("order_id is not null").groupBy("order_id").agg(F.min("opened_at").alias("ticket_at"))
    billed = (invoice_rows(m).groupBy("order_id", "paper_type")
              .agg(F.max((F.col("discount_pct") > 0) & (F.col("discount_pct") <= 100)).alias("discount"),
                   F.max(F.col("returned_qty") > 0).alias("return"),
                   (F.col("paper_type").isNotNull() & (F.count("*") > 1)).alias("split"))
              .groupBy("order_id").agg(*[F.max(c).alias(c) for c in ("discount", "return", "split")]))
    flags = {"amended": F.col("version") > 1, "ticket": F.col("ticket_at") <= F.col("submitted_at"),
             "repeat": F.col("first_at") < F.col("occurred_at")}
    return (m.valid_responses.filter("nps_score is not null").select("response_id", "order_id", "submitted_at", "nps_score")
            .join(orders, "order_id").join(first, "buyer").join(tickets, "order_id", "left").join(billed, "order_id", "left")
            .select("response_id", "nps_score",
                    *[F.coalesce(flags.get(f, F.col(f"`{f}`")), F.lit(False)).cast("int").alias(f) for f in FACTORS]))


def satisfaction_drivers(m: Model) -> DataFrame:
    """How much each factor of :func:`scored_orders` raises or lowers the score, the others held equal.

    ``effect`` is the factor's coefficient in the least-squares fit of the score to a
    constant and all factors; where factors always come together, they share it.  It
    is NULL for factors that all or none of the answers have.  The fit needs only the
    number and sum of scores per combination of factors, of which there are at most 64.
    """
    groups = scored_orders(m).groupBy(*FACTORS).agg(F.count("*").alias("n"), F.sum("nps_score").alias("total")).collect()
    x = np.array([[g[f] for f in FACTORS] for g in groups], float).reshape(-1, len(FACTORS))
    n, total = (np.array([g[c] for g in groups], float) for c in ("n", "total"))
    answers, weight = n.sum(), np.sqrt(n)[:, None]
    if answers:
        # Centred values leave the constant out of the fit, so the smallest solution is that of the effects alone.
        score = (total / n - total.sum() / answers)[:, None]
        effects = np.linalg.lstsq(weight * (x - n @ x / answers), weight * score, rcond=1e-10)[0][:, 0]
    rows = []
    for k, factor in enumerate(FACTORS):
        n_with, sum_with = float(n @ x[:, k]), float(total @ x[:, k])
        n_without, sum_without = float(answers - n_with), float(total.sum() - sum_with)
        rows.append((factor, int(n_with), sum_with / n_with if n_with else None, sum_without / n_without if n_without else None,
                     float(effects[k]) if n_with and n_without else None))
    return m.spark.createDataFrame(rows, "factor string, n_with bigint, avg_with double, avg_without double, effect double")


SCORED_ORDERS_SQL = CLEANED_VIEWS + """
, billed AS (
  SELECT DISTINCT ON (invoice_line_id) order_id, lower(regexp_replace(paper_type, '^\\s+|\\s+$', '', 'g')) AS paper_type,
         discount_pct, returned_qty
  FROM invoice_lines
)
SELECT r.response_id, r.nps_score, CAST(o.version > 1 AS INTEGER) AS amended,
       CAST(EXISTS (SELECT 1 FROM support_tickets t WHERE t.order_id = o.order_id AND t.opened_at <= r.submitted_at) AS INTEGER) AS ticket,
       CAST(EXISTS (SELECT 1 FROM billed b WHERE b.order_id = o.order_id AND b.discount_pct > 0 AND b.discount_pct <= 100) AS INTEGER)
         AS discount,
       CAST(EXISTS (SELECT 1 FROM billed b WHERE b.order_id = o.order_id AND b.returned_qty > 0) AS INTEGER) AS return,
       CAST(o.order_id IN (SELECT order_id FROM billed WHERE paper_type IS NOT NULL AND order_id IS NOT NULL
                           GROUP BY order_id, paper_type HAVING count(*) > 1) AS INTEGER) AS split,
       CAST(EXISTS (SELECT 1 FROM live l WHERE l.account_id = o.account_id AND l.occurred_at < o.occurred_at) AS INTEGER) AS repeat
FROM valid_responses r JOIN live o ON r.order_id = o.order_id WHERE r.nps_score IS NOT NULL
"""
