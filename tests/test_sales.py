import pytest
from pyspark.sql import functions as F

from reamwise.plans import sales
from tests.oracle import assert_matches, duckdb_rows

CHECKED = [
    ("revenue_by_territory", sales.revenue_by_territory, sales.REVENUE_BY_TERRITORY_SQL),
    ("revenue_territory_rollup", sales.revenue_territory_rollup, sales.REVENUE_TERRITORY_ROLLUP_SQL),
    ("sales_summary", sales.sales_summary, sales.SALES_SUMMARY_SQL),
    ("revenue_by_month", sales.revenue_by_month, sales.REVENUE_BY_MONTH_SQL),
    ("revenue_growth", sales.revenue_growth, sales.REVENUE_GROWTH_SQL),
    ("revenue_running_total", sales.revenue_running_total, sales.REVENUE_RUNNING_TOTAL_SQL),
    ("revenue_seasonality", sales.revenue_seasonality, sales.REVENUE_SEASONALITY_SQL),
    ("paper_type_mix", sales.paper_type_mix, sales.PAPER_TYPE_MIX_SQL),
    ("top_accounts_by_revenue", sales.top_accounts_by_revenue, sales.TOP_ACCOUNTS_BY_REVENUE_SQL),
    ("order_value_percentiles", sales.order_value_percentiles, sales.ORDER_VALUE_PERCENTILES_SQL),
    ("order_time_heatmap", sales.order_time_heatmap, sales.ORDER_TIME_HEATMAP_SQL),
    ("revenue_cube", sales.revenue_cube, sales.REVENUE_CUBE_SQL),
    ("price_compliance", sales.price_compliance, sales.PRICE_COMPLIANCE_SQL),
    ("order_change_rate", sales.order_change_rate, sales.ORDER_CHANGE_RATE_SQL),
    ("order_lines_unpivot", sales.order_lines_unpivot, sales.ORDER_LINES_UNPIVOT_SQL),
    ("current_orders", sales.current_orders, sales.CURRENT_ORDERS_SQL),
]


@pytest.mark.parametrize("name,report,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_report_matches_sql(model, mid_dir, name, report, sql):
    assert_matches(report(model), mid_dir, sql)


def test_revenue_totals_agree(model):
    total = sales.sales_summary(model).first()["revenue_usd"]
    assert sales.revenue_by_territory(model).agg(F.sum("revenue_usd")).first()[0] == total
    assert sales.revenue_by_month(model).agg(F.sum("revenue_usd")).first()[0] == total
    grand = sales.revenue_territory_rollup(model).filter("level = 2").first()["revenue_usd"]
    assert grand == total


def test_approx_deciles_within_rank_error(model, mid_dir):
    got = sales.order_amount_quantiles_approx(model).collect()
    _, exact = duckdb_rows(mid_dir, sales.CLEANED_VIEWS + """
        SELECT d.territory_id, CAST(l.amount_usd AS DOUBLE) FROM live l
        LEFT JOIN accounts_dim d ON l.account_id = d.account_id""")
    by_group = {}
    for t, v in exact:
        by_group.setdefault(t, []).append(v)
    assert {r["territory_id"] for r in got} == set(by_group)
    for r in got:
        values = by_group[r["territory_id"]]
        n = len(values)
        assert r["n_orders"] == n
        share = sum(1 for v in values if v <= r["value_usd"]) / n
        assert r["p"] - 0.01 <= share <= r["p"] + 0.01 + 1 / n


def test_sample_is_reproducible_and_sized(model):
    a = sales.stratified_order_sample(model, 0.1, seed=7)
    b = sales.stratified_order_sample(model, 0.1, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r["territory_id"]: r["count"] for r in a.groupBy("territory_id").count().collect()}
    live = model.live_orders.join(model.accounts_dim.select("account_id", "territory_id"), "account_id", "left")
    for r in live.groupBy("territory_id").count().collect():
        n, f = r["count"], 0.1
        kept = counts.get(r["territory_id"], 0)
        assert abs(kept - n * f) <= 4 * (n * f * (1 - f)) ** 0.5 + 1
