"""Monthly account history, new reps for accounts, satisfaction drivers and revenue forecasts.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from reamwise import jobs
from reamwise.model import Model
from reamwise.plans import drivers, handover, history, learning, reps
from reamwise.sources import schemas
from tests.conftest import data_root
from tests.oracle import assert_matches, duckdb_rows
from tests.test_edge_cases import base_tables, feed_row, frame

T, D, USD = dt.datetime, dt.date, Decimal


# ---------------------------------------------------------------- monthly history

HISTORY_ORDERS = [
    # Placed in January; the cancellation arrives in March.
    feed_row(1, 1, 1, T(2024, 1, 30), "placed", amt="10.00"),
    feed_row(1, 2, 1, T(2024, 1, 30), "cancelled", amt="10.00", received=T(2024, 3, 5)),
    # Version 2 arrives before version 1, which must not bring the old amount back.
    feed_row(2, 2, 1, T(2024, 1, 10), "amended", amt="7.00", received=T(2024, 1, 11)),
    feed_row(2, 1, 1, T(2024, 1, 10), "placed", amt="5.00", received=T(2024, 2, 2)),
    # Arrives exactly when February closes, so March is the first month that knows it.
    feed_row(3, 1, 1, T(2024, 2, 20), "placed", amt="1.00", received=T(2024, 3, 1)),
    feed_row(4, 1, 2, T(2024, 3, 31), "placed", amt="2.00")]


def test_closed_months_know_nothing_that_came_later(spark):
    owners = [(1, 10, T(2024, 1, 1), T(2024, 3, 1)), (1, 11, T(2024, 3, 1), None), (2, 10, T(2024, 1, 5), T(2024, 1, 20))]
    m = Model(spark, tables=base_tables(spark, HISTORY_ORDERS, owners_rows=owners))
    got = {(r.account_id, r.month.month): r for r in history.monthly_history(m).collect()}
    assert sorted(got) == [(a, month) for a in (1, 2, 3) for month in (1, 2, 3)]
    assert [(got[1, i].n_orders, got[1, i].revenue_usd, got[1, i].last_order_date) for i in (1, 2, 3)] == [
        (2, USD("17.00"), D(2024, 1, 30)), (2, USD("17.00"), D(2024, 1, 30)), (2, USD("8.00"), D(2024, 2, 20))]
    assert [got[1, i].rep_id for i in (1, 2, 3)] == [10, 10, 11]
    assert [got[2, i].rep_id for i in (1, 2, 3)] == [None] * 3
    assert (got[3, 3].n_orders, got[3, 3].revenue_usd, got[3, 3].last_order_date, got[3, 3].last_nps) == (0, USD(0), None, None)


def test_later_runs_add_months_and_keep_stored_ones(spark, tmp_path):
    table = str(tmp_path / "history")
    history.account_monthly_history(Model(spark, tables=base_tables(spark, HISTORY_ORDERS)), table)
    files = {f: os.stat(f).st_mtime_ns for f in map(str, (tmp_path / "history").glob("month=*/*.parquet"))}
    later = HISTORY_ORDERS + [feed_row(5, 1, 1, T(2024, 4, 30), "placed", amt="4.00")]
    for _ in range(2):
        rows = history.account_monthly_history(Model(spark, tables=base_tables(spark, later)), table).collect()
        assert len(rows) == len({(r.account_id, r.month) for r in rows}) == 12
    assert all(os.stat(f).st_mtime_ns == at for f, at in files.items())


def test_history_without_a_closed_month_is_empty(spark, tmp_path):
    m = Model(spark, tables=base_tables(spark, [feed_row(1, 1, 1, T(2024, 1, 30), "placed")]))
    assert history.account_monthly_history(m, str(tmp_path / "history")).collect() == []


# ---------------------------------------------------------------- new reps

def deal_by_hand(accounts, active):
    """The rule as stated: the highest revenue first, each to the rep with the lowest load."""
    loads = {r.rep_id: [r.territory_id, r.revenue_usd] for r in active}
    out = {}
    for a in sorted(accounts, key=lambda a: (-a.revenue_usd, a.account_id)):
        near = [(load, rep) for rep, (territory, load) in loads.items() if territory == a.territory_id and territory is not None]
        out[a.account_id] = min(near)[1] if near else None
        if near:
            loads[min(near)[1]][1] += a.revenue_usd
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accounts_go_to_the_rep_with_the_lowest_load(spark, folder):
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} sample")
    m = Model(spark, base)
    accounts = handover.accounts_to_reassign(m).collect()
    active = reps.rep_scorecard(m).join(handover.active_reps(m), "rep_id").collect()
    got = handover.account_reassignment(m).collect()
    assert len(got) == len(accounts) > 0
    assert {r.account_id: r.new_rep_id for r in got} == deal_by_hand(accounts, active)
    assert {(r.account_id, r.revenue_usd) for r in got} == {(a.account_id, a.revenue_usd) for a in accounts}


def test_reps_who_left_and_accounts_without_territory(spark):
    staff = [(10, "Ann", None, 1, None, D(2020, 1, 1), D(2024, 1, 5), USD(1)), (11, "Bob", None, 1, None, D(2020, 1, 1), D(2024, 1, 6), USD(1)),
             (12, "Cat", None, 1, None, D(2024, 1, 6), None, USD(1)), (13, "Dan", None, 2, None, D(2020, 1, 1), None, USD(1))]
    names = [(i, f"Shop {i}", None, None, None, None, None, rep, None, T(2023, 1, 1)) for i, rep in ((1, 10), (2, 11), (3, None), (4, None), (5, 13))]
    m = Model(spark, tables=base_tables(spark, [feed_row(1, 1, 1, T(2024, 1, 5), "placed", amt="9.00")], names, staff,
                                        owners_rows=[(3, 13, T(2023, 1, 1), T(2023, 2, 1)), (3, 99, T(2023, 2, 1), None)]))
    # Ann left on the last day and Bob leaves a day later; Cat starts a day too late.
    assert {r.account_id: (r.territory_id, r.old_rep_id, r.new_rep_id) for r in handover.account_reassignment(m).collect()} == {
        1: (1, 10, 11), 3: (2, None, 13), 4: (None, None, None)}


# ---------------------------------------------------------------- satisfaction drivers

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drivers_equal_a_fit_over_single_answers(spark, folder):
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} sample")
    m = Model(spark, base)
    assert_matches(drivers.scored_orders(m), base, drivers.SCORED_ORDERS_SQL)
    rows = np.array(duckdb_rows(base, drivers.SCORED_ORDERS_SQL)[1], float)
    score, x = rows[:, 1], rows[:, 2:]
    wanted = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), score, rcond=None)[0][1:]
    for k, r in enumerate(drivers.satisfaction_drivers(m).collect()):
        assert (r.factor, r.n_with) == (drivers.FACTORS[k], x[:, k].sum())
        assert r.avg_with == pytest.approx(score[x[:, k] == 1].mean()) and r.avg_without == pytest.approx(score[x[:, k] == 0].mean())
        assert r.effect == pytest.approx(wanted[k], abs=1e-9)


def test_factors_that_always_come_together_share_their_effect(spark):
    orders = [feed_row(i, 1, i, T(2024, 1, i), "placed") for i in (1, 2)]
    answers = [(1, 1, 1, T(2024, 2, 1), 10, None, None, "email"), (2, 2, 2, T(2024, 2, 1), 4, None, None, "email")]
    lines = [(1, 2, "gloss", D(2024, 1, 9), 1, USD(1), USD(5), 1)]
    tables = base_tables(spark, orders) | {"survey_responses": frame(spark, schemas.SURVEY_RESPONSES, answers),
                                           "invoice_lines": frame(spark, schemas.RAW_SCHEMAS["invoice_lines"], lines)}
    got = {r.factor: r.effect for r in drivers.satisfaction_drivers(Model(spark, tables=tables)).collect()}
    assert got == {"amended": None, "ticket": None, "split": None, "repeat": None, "discount": pytest.approx(-3), "return": pytest.approx(-3)}
    tables["survey_responses"] = frame(spark, schemas.SURVEY_RESPONSES, [])
    empty = drivers.satisfaction_drivers(Model(spark, tables=tables)).collect()
    assert [tuple(r) for r in empty] == [(f, 0, None, None, None) for f in drivers.FACTORS]


# ---------------------------------------------------------------- revenue forecast

def test_forecasts_are_close_to_held_out_revenue_and_do_not_use_it(spark):
    base = os.path.join(data_root(), "sf0.1")
    m = Model(spark, base)
    held = learning.account_revenue_forecast(m).filter("is_holdout")
    start = F.date_sub(m.as_of, 180)
    actual = m.live_orders.filter(F.col("order_date") > start).groupBy("account_id").agg(F.sum("amount_usd").cast("double").alias("usd"))
    rows = held.join(actual, "account_id", "left").fillna(0.0, ["usd"]).toPandas()
    assert len(rows) >= 1_000 and (rows["forecast_usd"] >= 0).all()
    assert abs(rows["forecast_usd"].sum() / rows["usd"].sum() - 1) <= 0.2
    assert (rows["forecast_usd"] - rows["usd"]).abs().sum() <= 0.8 * rows["usd"].sum()

    # Other amounts after the start leave the held-out forecasts as they are.
    feed = m.raw("orders_feed")
    later = F.col("occurred_at").cast("date") > F.lit(rows["start_date"].iloc[0])
    changed = feed.withColumns({c: F.when(later, F.lit(1)).otherwise(F.col(c)).cast(feed.schema[c].dataType)
                                for c in ("standard_amt_usd", "gloss_amt_usd", "poster_amt_usd")})
    again = learning.account_revenue_forecast(Model(spark, base, {"orders_feed": changed})).filter("is_holdout").toPandas()
    both = rows.merge(again, on="account_id")
    assert len(both) == len(rows) == len(again) and np.allclose(both["forecast_usd_x"], both["forecast_usd_y"])


def test_short_histories_go_on_evenly(spark):
    orders = [feed_row(1, 1, 1, T(2024, 6, 1), "placed", amt="365.00"), feed_row(2, 1, 99, T(2024, 6, 2), "placed", amt="5.00")]
    got = learning.account_revenue_forecast(Model(spark, tables=base_tables(spark, orders))).collect()
    assert [(r.account_id, r.start_date, r.is_holdout, round(r.forecast_usd, 6)) for r in got] == [(1, D(2024, 6, 2), False, 180.0)]
