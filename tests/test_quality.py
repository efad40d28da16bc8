from reamwise.plans import quality, sales
from tests.oracle import assert_matches


def test_data_quality_report_matches_sql(model, mid_dir):
    assert_matches(quality.data_quality_report(model), mid_dir, quality.DATA_QUALITY_REPORT_SQL)


def test_sql_over_views_equals_dataframe_report(model):
    sql = """SELECT d.territory_id, count(*) AS n_orders, CAST(sum(o.amount_usd) AS DECIMAL(18,2)) AS revenue_usd
             FROM live_orders o LEFT JOIN accounts_dim d ON o.account_id = d.account_id
             WHERE o.order_date >= :since GROUP BY d.territory_id"""
    got = {r["territory_id"]: (r["n_orders"], r["revenue_usd"])
           for r in quality.run_sql(model, sql, {"since": "2020-01-01"}).collect()}
    want = {r["territory_id"]: (r["n_orders"], r["revenue_usd"])
            for r in sales.revenue_by_territory(model).collect() if r["n_orders"] > 0}
    assert got == want


def test_views_row_counts(model):
    rows = {r["view_name"]: r["n_rows"] for r in quality.sql_report_views(model).collect()}
    assert rows["live_orders"] == model.live_orders.count()
    assert rows["accounts_dim"] == model.raw("accounts").count()
