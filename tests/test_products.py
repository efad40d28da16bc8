"""Product reports against their SQL and on hand-made rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from reamwise import jobs
from reamwise.plans import products
from tests.oracle import assert_matches

REPORTS = ["sales_top_products", "satisfaction_return_rate", "sales_discount_impact", "satisfaction_ship_delay",
           "products_bought_together"]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, small_dir, name):
    assert_matches(getattr(jobs, name)(spark, small_dir), small_dir, getattr(products, f"{name.upper()}_SQL"))


def test_hand_made_lines(spark):
    day = lambda d: datetime(2024, 1, d)
    lines = spark.createDataFrame(
        [(1, 10, 2.0, 100.0, 0.05, "R", day(9)), (1, 11, 1.0, 50.0, 0.0, "N", day(1)), (2, None, None, None, None, None, None),
         (2, 10, 1.0, 10.0, 0.06, "N", day(31))],
        "l_orderkey long, l_partkey long, l_quantity double, l_extendedprice double, l_discount double, l_returnflag string,"
        " l_shipdate timestamp")
    parts = spark.createDataFrame([(10, "pad", "paper")], "p_partkey long, p_name string, p_type string")
    orders = spark.createDataFrame([(1, "high", day(5)), (2, None, day(1))],
                                   "o_orderkey long, o_orderpriority string, o_orderdate timestamp")
    top = [tuple(r) for r in products.sales_top_products(lines, parts).collect()]
    assert top == [(1, 10, "pad", 3.0, Decimal("104.4000")), (2, 11, None, 1.0, Decimal("50.0000"))]
    rates = {r.category: (r.n_lines, r.n_returned, r.returned_net) for r in products.satisfaction_return_rate(lines, parts).collect()}
    assert rates == {"paper": (2, 1, Decimal("95.0000")), None: (2, 0, Decimal("0.0000"))}
    bands = {r.band: (r.n_lines, r.discount_cost) for r in products.sales_discount_impact(lines).collect()}
    assert bands == {"none": (2, Decimal(0)), "low": (1, Decimal("5.0000")), "high": (1, Decimal("0.6000"))}
    delays = {r.priority: tuple(r)[1:] for r in products.satisfaction_ship_delay(lines, orders).collect()}
    assert delays == {"high": (2, 0, 1, 4.0, 1.0), None: (2, 1, 0, 30.0, 1.0)}


def test_products_bought_together_count_orders_once(spark):
    baskets = {1: [10, 11, 11, None], 2: [11, 10, 12], 3: [10, 12], 4: [13], 5: [None], 6: [10]}
    lines = spark.createDataFrame([(o, p) for o, ps in baskets.items() for p in ps], "l_orderkey long, l_partkey long")
    got = sorted(map(tuple, products.products_bought_together(lines).collect()))
    assert got == [(10, 11, 2, 4, 2, 2 * 5 / 8), (10, 12, 2, 4, 2, 2 * 5 / 8)]
