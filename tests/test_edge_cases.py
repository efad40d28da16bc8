"""Hand-built inputs with repeats, NULLs, ties and exact boundaries.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from reamwise.model import Model
from reamwise.plans import accounts, learning, reps, sales
from reamwise.sources import schemas

T = dt.datetime
D = dt.date


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def feed_row(order_id, version, account_id, when, status, std=1, gloss=0, poster=0, amt="10.00", received=None):
    return (order_id, version, account_id, when, received or when, status, std, gloss, poster, std + gloss + poster,
            Decimal(amt), Decimal("0.00"), Decimal("0.00"), Decimal(amt), None)


def base_tables(spark, feed_rows, accounts_rows=None, reps_rows=None, owners_rows=None, visits_rows=None):
    territories = frame(spark, schemas.TERRITORIES, [(1, "North", "US"), (2, "South", "US")])
    reps_rows = reps_rows if reps_rows is not None else [
        (10, "Ann", None, 1, None, D(2020, 1, 1), None, Decimal("1000.00")),
        (11, "Bob", None, 2, 10, D(2020, 1, 1), None, Decimal("1000.00"))]
    accounts_rows = accounts_rows if accounts_rows is not None else [
        (1, "Acme  Paper", None, 40.0, -74.0, None, None, 10, "legal", T(2023, 1, 1)),
        (2, "acme paper.", None, 40.1, -74.1, None, None, 11, None, T(2023, 1, 1)),
        (3, "Quiet Co", None, None, None, None, None, None, "retail", T(2023, 1, 1))]
    return {
        "territories": territories,
        "sales_reps": frame(spark, schemas.SALES_REPS, reps_rows),
        "accounts": frame(spark, schemas.ACCOUNTS, accounts_rows),
        "account_owners": frame(spark, schemas.ACCOUNT_OWNERS, owners_rows or []),
        "orders_feed": frame(spark, schemas.ORDERS_FEED, feed_rows),
        "web_visits": frame(spark, schemas.WEB_VISITS, visits_rows or []),
        "survey_responses": frame(spark, schemas.SURVEY_RESPONSES, []),
        "support_tickets": frame(spark, schemas.SUPPORT_TICKETS, []),
        "price_book": frame(spark, schemas.PRICE_BOOK, []),
    }


def test_current_orders_take_highest_version_whatever_arrives_first(spark):
    rows = [
        feed_row(100, 2, 1, T(2024, 1, 5), " Cancelled ", amt="30.00", received=T(2024, 1, 6)),
        feed_row(100, 1, 1, T(2024, 1, 5), "placed", amt="10.00", received=T(2024, 1, 9)),
        feed_row(100, 1, 1, T(2024, 1, 5), "placed", amt="10.00", received=T(2024, 1, 9)),
        feed_row(101, 1, None, T(2024, 1, 5), "placed"),
        feed_row(102, 1, 2, T(2024, 1, 5), "shipped"),
        feed_row(103, 1, 2, T(2024, 1, 5), "placed", std=-1),
        feed_row(104, 1, 9, T(2024, 1, 7), "PLACED", amt="5.00"),
    ]
    m = Model(spark, tables=base_tables(spark, rows))
    current = {r["order_id"]: r for r in m.current_orders.collect()}
    assert set(current) == {100, 104}
    assert current[100]["version"] == 2 and current[100]["is_cancelled"]
    assert current[100]["amount_usd"] == Decimal("30.00")
    assert [r["order_id"] for r in m.live_orders.collect()] == [104]


def test_unknown_account_forms_null_territory_and_empty_territory_shows_zero(spark):
    rows = [feed_row(1, 1, 1, T(2024, 1, 1), "placed", amt="10.00"),
            feed_row(2, 1, 99, T(2024, 1, 2), "placed", amt="5.00")]
    m = Model(spark, tables=base_tables(spark, rows))
    got = {r["territory_id"]: (r["n_orders"], r["revenue_usd"], r["share"])
           for r in sales.revenue_by_territory(m).collect()}
    assert got == {1: (1, Decimal("10.00"), 10 / 15), 2: (0, Decimal("0.00"), 0.0), None: (1, Decimal("5.00"), 5 / 15)}


def test_inactive_boundary_and_never_ordered(spark):
    rows = [feed_row(1, 1, 1, T(2024, 1, 1), "placed"), feed_row(2, 1, 2, T(2024, 6, 29), "placed")]
    m = Model(spark, tables=base_tables(spark, rows))
    got = {r["account_id"]: r["days_since"] for r in accounts.inactive_accounts(m, days=180).collect()}
    # as_of is 2024-06-29; account 1 ordered exactly 180 days earlier, so it is inactive.
    assert got == {1: 180, 3: None}


def test_spend_tier_bounds_are_inclusive(spark):
    rows = [feed_row(1, 1, 1, T(2024, 1, 1), "placed", amt="10000.00"),
            feed_row(2, 1, 2, T(2024, 1, 1), "placed", amt="50000.00")]
    m = Model(spark, tables=base_tables(spark, rows))
    got = {r["tier"]: r["n_accounts"] for r in accounts.account_spend_tiers(m).collect()}
    assert got == {"low": 1, "mid": 1, "high": 1}


def test_duplicate_names_ignore_case_spacing_and_punctuation(spark):
    m = Model(spark, tables=base_tables(spark, [feed_row(1, 1, 1, T(2024, 1, 1), "placed")]))
    got = {(r["account_id"], r["group_size"], r["survivor_id"]) for r in accounts.duplicate_account_names(m).collect()}
    assert got == {(1, 2, 1), (2, 2, 1)}


def test_top_accounts_tie_goes_to_smaller_id_and_leaderboard_keeps_ties(spark):
    rows = [feed_row(1, 1, 2, T(2024, 1, 1), "placed", amt="7.00"),
            feed_row(2, 1, 1, T(2024, 1, 1), "placed", amt="7.00")]
    m = Model(spark, tables=base_tables(spark, rows))
    top = sales.top_accounts_by_revenue(m, k=1).collect()
    assert [(r["position"], r["account_id"]) for r in top] == [(1, 1)]
    reps_rows = [(10, "Ann", None, 1, None, D(2020, 1, 1), None, None),
                 (11, "Bob", None, 1, None, D(2020, 1, 1), None, None)]
    m = Model(spark, tables=base_tables(spark, rows, reps_rows=reps_rows))
    board = {(r["rep_id"], r["rank"]) for r in reps.rep_leaderboard(m, k=1).collect()}
    assert board == {(10, 1), (11, 1)}


def test_skipped_year_gives_null_prior(spark):
    rows = [feed_row(1, 1, 1, T(2022, 3, 1), "placed", amt="10.00"),
            feed_row(2, 1, 1, T(2024, 3, 1), "placed", amt="20.00")]
    m = Model(spark, tables=base_tables(spark, rows))
    got = {(r["year"]): (r["prior_usd"], r["growth"]) for r in reps.rep_yearly_growth(m).collect()}
    assert got == {2022: (None, None), 2024: (None, None)}


def test_team_rollup_with_cycle(spark):
    reps_rows = [(1, "a", None, 1, None, D(2020, 1, 1), None, None),
                 (2, "b", None, 1, 1, D(2020, 1, 1), None, None),
                 (3, "c", None, 1, 4, D(2020, 1, 1), None, None),
                 (4, "d", None, 1, 3, D(2020, 1, 1), None, None),
                 (5, "e", None, 1, 77, D(2020, 1, 1), None, None)]
    m = Model(spark, tables=base_tables(spark, [feed_row(1, 1, 1, T(2024, 1, 1), "placed")], reps_rows=reps_rows,
                                        accounts_rows=[(1, "x", None, None, None, None, None, 2, None, T(2023, 1, 1))]))
    got = {r["rep_id"]: (r["direct_reports"], r["team_size"], r["team_revenue_usd"], r["depth"])
           for r in reps.rep_team_rollup(m).collect()}
    assert got[1] == (1, 2, Decimal("10.00"), 0)
    assert got[2] == (0, 1, Decimal("10.00"), 1)
    assert got[3] == (1, 2, Decimal("0.00"), None)
    assert got[4] == (1, 2, Decimal("0.00"), None)
    assert got[5] == (0, 1, Decimal("0.00"), 0)


def test_forecast_from_eighteen_steady_months_stays_steady(spark):
    rows = [feed_row(i, 1, 1, T(2023 + i // 12, i % 12 + 1, 28), "placed", std=100) for i in range(18)]
    rows.append(feed_row(18, 1, 1, T(2024, 7, 31), "placed", std=100))
    m = Model(spark, tables=base_tables(spark, rows))
    got = [r["forecast_qty"] for r in learning.demand_forecast(m).collect()]
    assert len(got) == 6 and set(got) == {100.0}


def test_empty_feed_gives_empty_groups_and_zero_summary(spark):
    m = Model(spark, tables=base_tables(spark, []))
    assert sales.revenue_by_month(m).count() == 0
    assert sales.revenue_territory_rollup(m).count() == 0
    row = sales.sales_summary(m).first()
    assert (row["n_orders"], row["revenue_usd"], row["avg_order_usd"]) == (0, Decimal("0.00"), None)


@pytest.mark.parametrize("report", [accounts.account_order_cadence, accounts.cohort_retention,
                                    sales.order_value_percentiles])
def test_reports_run_on_empty_input(spark, report):
    m = Model(spark, tables=base_tables(spark, []))
    assert report(m).count() == 0
