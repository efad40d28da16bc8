"""Hand-computed cases for invoices, restatements, merged accounts, timelines, moves and surveys.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from reamwise import jobs
from reamwise.model import Model
from reamwise.plans import billing, changes, customers, sales, service
from reamwise.sources import schemas
from reamwise.sources.snapshots import read_snapshot, write_snapshot
from tests.test_edge_cases import base_tables, feed_row, frame

T, D, USD = dt.datetime, dt.date, Decimal


def tables(spark, orders=(), **raw):
    out = base_tables(spark, list(orders))
    return out | {name: frame(spark, schemas.RAW_SCHEMAS[name], rows) for name, rows in raw.items()}


# ---------------------------------------------------------------- sales lines

def test_overlapping_prices_give_one_line_with_the_latest_price(spark, tmp_path):
    prices = [("standard", D(2024, 1, 1), None, USD("10.00")), ("standard", D(2024, 2, 1), D(2024, 3, 1), USD("12.00")),
              ("standard", D(2024, 2, 1), D(2024, 3, 1), USD("12.00"))]
    orders = [feed_row(1, 1, 1, T(2024, 1, 31, 23), "placed", amt="10.00"),
              feed_row(2, 1, 1, T(2024, 2, 1), "placed", std=2, gloss=1, amt="24.00"),
              feed_row(3, 1, 99, T(2024, 3, 1), "placed", amt="12.00")]
    owners = [(1, 11, T(2023, 1, 1), T(2024, 2, 1)), (1, 10, T(2024, 2, 1), None)]
    m = Model(spark, tables=tables(spark, orders, price_book=prices, account_owners=owners))
    wide = {(r.order_id, r.paper_type): r for r in sales.sales_lines(m, str(tmp_path)).collect()}
    assert {k: r.unit_price_usd for k, r in wide.items()} == {
        (1, "standard"): USD("10.00"), (2, "standard"): USD("12.00"), (2, "gloss"): None, (3, "standard"): USD("10.00")}
    # Current owner and owner at the time of the order differ; an unknown account has neither.
    assert [(wide[i, "standard"].rep_id, wide[i, "standard"].order_rep_id) for i in (1, 2, 3)] == [(10, 11), (10, 10), (None, None)]
    off = {(r.order_id, r.paper_type): r.diff_usd for r in sales.price_compliance(m).collect()}
    assert off == {(2, "gloss"): None, (3, "standard"): USD("2.00")}


def test_sales_lines_are_stored_by_month_and_none_is_lost(spark, small_dir, tmp_path):
    wide = jobs.sales_lines(spark, small_dir, str(tmp_path))
    lines = Model(spark, small_dir).order_lines
    assert wide.count() == lines.count() == wide.select("order_id", "paper_type").distinct().count()
    assert wide.agg({"amount_usd": "sum"}).first() == lines.agg({"amount_usd": "sum"}).first()
    (snapshot,) = [d for d in os.listdir(tmp_path) if d.startswith("snapshot=")]
    assert any(d.startswith("order_month=") for d in os.listdir(tmp_path / snapshot))


# ---------------------------------------------------------------- restatements

def test_versions_count_as_reported_only_if_they_came_before_the_close(spark):
    jan, close = T(2024, 1, 10), T(2024, 2, 1)
    before = close - dt.timedelta(microseconds=1)
    orders = [
        feed_row(1, 1, 1, jan, "placed", amt="10.00"), feed_row(1, 2, 1, jan, "amended", amt="15.00", received=close),
        feed_row(2, 1, 1, jan, "placed", amt="20.00"), feed_row(2, 2, 1, jan, "amended", amt="27.00", received=before),
        feed_row(3, 1, 1, jan, "placed", amt="40.00", received=close),
        feed_row(4, 1, 1, jan, "placed", amt="80.00"), feed_row(4, 2, 1, jan, "cancelled", amt="80.00", received=T(2024, 2, 5)),
        # Cancelled at the close and placed again later; known late and cancelled: neither reported nor final.
        feed_row(5, 1, 1, jan, "cancelled", amt="160.00"), feed_row(5, 2, 1, jan, "amended", amt="160.00", received=T(2024, 3, 1)),
        feed_row(6, 1, 1, T(2024, 3, 1), "cancelled", amt="1.00", received=T(2024, 5, 1))]
    (row,) = changes.revenue_restatements(Model(spark, tables=tables(spark, orders))).collect()
    assert tuple(row) == (D(2024, 1, 1), USD("117.00"), USD("200.00"), USD("5.00"), USD("80.00"), USD("242.00"))
    assert row.final_usd == row.reported_usd + row.late_usd + row.amended_usd - row.cancelled_usd


def test_price_and_volume_effects_to_the_half_cent(spark):
    orders = [feed_row(1, 1, 1, T(2023, 1, 5), "placed", std=2, amt="0.01"),
              feed_row(2, 1, 1, T(2024, 2, 5), "placed", std=3, amt="0.02"),
              feed_row(3, 1, 1, T(2023, 4, 5), "placed", std=10, amt="50.00"),
              feed_row(4, 1, 1, T(2024, 6, 5), "placed", std=4, amt="20.00"),
              feed_row(5, 1, 1, T(2023, 7, 5), "placed", std=2, amt="0.01"),
              feed_row(6, 1, 1, T(2024, 7, 5), "placed", std=1, amt="0.01"),
              feed_row(7, 1, 1, T(2025, 10, 5), "placed", amt="1.00")]
    got = {r.quarter: tuple(r)[2:] for r in changes.price_volume_effects(Model(spark, tables=tables(spark, orders))).collect()}
    assert got == {D(2024, 1, 1): (USD("0.02"), USD("0.01"), USD("0.01"), USD("0.00")),
                   D(2024, 4, 1): (USD("20.00"), USD("50.00"), USD("-30.00"), USD("0.00")),
                   D(2024, 7, 1): (USD("0.01"), USD("0.01"), USD("-0.01"), USD("0.01"))}


# ---------------------------------------------------------------- invoices

def invoice(id, order_id, kind="standard", qty=1, price="10.00", off=None, back=None):
    return id, order_id, kind, D(2024, 1, 20), qty, USD(price), off and USD(off), back


def test_every_kind_of_billing_difference(spark, tmp_path):
    when = T(2024, 1, 5)
    orders = [feed_row(i, 1, 1, when, "cancelled" if i == 5 else "placed", std=3, amt="30.00") for i in range(1, 7)]
    bills = [invoice(1, 1, " Standard", 1), invoice(2, 1, "STANDARD\t", 2, back=2), invoice(2, 1, "STANDARD\t", 2, back=2),
             invoice(3, 3, qty=2), invoice(4, 4, qty=3, price="9.00", off="50"), invoice(5, 5, qty=3),
             invoice(6, 6, qty=3), invoice(7, 6, "glitter"), invoice(8, 6, qty=0), invoice(9, 6, "", -1), invoice(10, 77, "gloss")]
    m = Model(spark, tables=tables(spark, orders, invoice_lines=bills))
    got = {(r.order_id, r.paper_type): (r.issue, r.ordered_qty, r.billed_qty, r.ordered_usd, r.billed_usd)
           for r in billing.reconcile_invoices(m, str(tmp_path)).collect()}
    assert got == {(2, "standard"): ("unbilled", 3, 0, USD("30.00"), USD("0.00")),
                   (3, "standard"): ("quantity", 3, 2, USD("30.00"), USD("20.00")),
                   (4, "standard"): ("price", 3, 3, USD("30.00"), USD("27.00")),
                   (5, "standard"): ("no_live_order", 0, 3, USD("0.00"), USD("30.00")),
                   (77, "gloss"): ("no_live_order", 0, 1, USD("0.00"), USD("10.00"))}
    reasons = {r.invoice_line_id: r.reason for r in read_snapshot(spark, f"{tmp_path}/quarantine").collect()}
    assert reasons == {7: "unknown_paper_type", 8: "no_quantity", 9: "unknown_paper_type,no_quantity"}


def test_impossible_discounts_and_returns(spark):
    bills = [invoice(1, 1, qty=4, off="25", back=9), invoice(2, 1, qty=2, off="120", back=-1), invoice(3, 1, qty=0)]
    (row,) = billing.gross_to_net_revenue(Model(spark, tables=tables(spark, invoice_lines=bills))).collect()
    assert tuple(row) == (D(2024, 1, 1), "standard", 6, USD("60.00"), USD("10"), USD("30"), USD("20"), 4 / 6)


def test_discounts_belong_to_the_accounts_current_rep(spark):
    orders = [feed_row(1, 1, 1, T(2024, 1, 5), "cancelled"), feed_row(2, 1, 3, T(2024, 1, 5), "placed")]
    bills = [invoice(1, 1, qty=2, off="10"), invoice(1, 1, qty=2, off="10"), invoice(2, 1, qty=2, off="101"), invoice(3, 1, qty=0),
             invoice(4, 2, off="50"), invoice(5, 99, off="50")]
    got = {r.rep_id: tuple(r)[1:] for r in billing.rep_discounting(Model(spark, tables=tables(spark, orders, invoice_lines=bills))).collect()}
    assert got == {10: (1, 2, USD("40.00"), USD("2"), 0.05, 0.05, 1.0), 11: (2, 0, USD("0.00"), USD("0"), None, None, None)}


def test_revenue_bridge_tells_new_returned_and_lost_accounts_apart(spark):
    def order(id, account, when, usd):
        return feed_row(id, 1, account, when, "placed", amt=usd)

    orders = [order(1, 1, T(2021, 1, 1), "1.00"), order(2, 1, T(2023, 12, 31), "2.00"),    # returned in the last quarter of 2023
              order(3, 2, T(2022, 3, 1), "4.00"), order(4, 2, T(2023, 3, 1), "12.00"),     # grew
              order(5, 3, T(2022, 1, 1), "16.00"), order(6, 4, T(2023, 1, 1), "32.00"),    # lost, new
              order(7, 5, T(2022, 6, 1), "64.00"), order(8, 5, T(2023, 6, 1), "60.00")]    # shrank
    rows = {r.quarter: tuple(r)[1:] for r in changes.account_revenue_bridge(Model(spark, tables=tables(spark, orders))).collect()}
    assert min(rows) == D(2022, 10, 1) and max(rows) == D(2023, 10, 1) and len(rows) == 5
    assert rows[D(2023, 10, 1)] == tuple(map(USD, ("84.00", "32.00", "2.00", "8.00", "4.00", "16.00", "106.00")))


# ---------------------------------------------------------------- merged accounts

def test_merged_accounts_take_the_first_known_attribute_and_all_facts(spark, tmp_path):
    accounts = [(5, "ACME  Paper!", None, None, None, "Ann", "a@x", 10, None, T(2022, 1, 1)),
                (2, "Acme Paper", None, None, None, None, "b@x", None, "legal", T(2023, 1, 1)),
                (9, "acme paper", "x.com", None, None, "Cid", None, 404, "retail", T(2021, 1, 1)),
                (7, "Other", None, None, None, None, None, None, None, T(2023, 5, 1))]
    when = T(2024, 1, 5)
    orders = [feed_row(i, 1, a, when, "placed", amt="10.00") for i, a in enumerate((2, 5, 9, 7, 99))]
    tickets = [(1, 9, None, None, when, None, None, "new", "low", "other", "s")]
    m = Model(spark, tables=tables(spark, orders, accounts=accounts, support_tickets=tickets))
    results = [sorted(map(tuple, customers.merge_duplicate_accounts(m, str(tmp_path)).collect())) for _ in range(2)]
    assert results[0] == results[1] == [
        (2, "Acme Paper", 3, "x.com", "Ann", "b@x", "legal", 10, T(2021, 1, 1), 3, USD("30.00"), 0, 0, 1),
        (7, "Other", 1, None, None, None, None, None, T(2023, 5, 1), 1, USD("10.00"), 0, 0, 0)]
    ids = {r.account_id: r.surviving_id for r in read_snapshot(spark, f"{tmp_path}/account_ids").collect()}
    assert ids == {2: 2, 5: 2, 9: 2, 7: 7}
    assert sorted(r.account_id for r in read_snapshot(spark, f"{tmp_path}/orders").collect()) == [2, 2, 2, 7, 99]
    assert [r.account_id for r in read_snapshot(spark, f"{tmp_path}/tickets").collect()] == [2]


def test_snapshots_that_stopped_halfway_are_not_read(spark, tmp_path):
    write_snapshot(spark.range(3), str(tmp_path))
    os.makedirs(tmp_path / "snapshot=9999999999999999999")
    assert read_snapshot(spark, str(tmp_path)).count() == 3
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, f"{tmp_path}/none")


# ---------------------------------------------------------------- timeline

def test_one_account_is_numbered_without_gaps_and_read_alone(spark, mid_dir, tmp_path):
    whole = jobs.account_activity_timeline(spark, mid_dir, str(tmp_path))
    largest = 1000001
    one = customers.timeline_of(spark, str(tmp_path), largest)
    rows = one.collect()
    assert [r.seq for r in rows] == list(range(1, whole.filter(f"account_id = {largest}").count() + 1))
    assert len(rows) > 1000 and rows == sorted(rows, key=lambda r: (r.happened_at, r.kind, r.source_id or 0))
    # The scan is limited to one of the folders.
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(account_group" in plan
    (snapshot,) = os.listdir(tmp_path)
    assert len([d for d in os.listdir(tmp_path / snapshot) if d.startswith("account_group=")]) > 32


def test_entries_at_the_same_time_are_ordered_by_kind_and_id(spark, tmp_path):
    when = T(2024, 1, 5)
    orders = [feed_row(i, 1, 99, when, "placed") for i in (8, 3)]
    tickets = [(4, 99, None, None, when, None, None, "new", "low", "other", "s")]
    raw = tables(spark, orders, support_tickets=tickets, account_owners=[(99, 10, when, None)])
    got = [tuple(r)[1:5] for r in customers.account_timeline(Model(spark, tables=raw)).orderBy("seq").collect()]
    assert got == [(1, when, "order", 3), (2, when, "order", 8), (3, when, "owner", 10), (4, when, "ticket", 4)]


# ---------------------------------------------------------------- territory moves

def test_moves_there_and_back_across_unknown_reps_with_exact_windows(spark):
    first, back = T(2024, 1, 10, 12), T(2024, 6, 1)
    owners = [(1, 10, T(2023, 1, 1), T(2023, 6, 1)), (1, 404, T(2023, 6, 1), first), (1, 11, first, back), (1, 10, back, None),
              (2, 10, T(2023, 1, 1), first), (2, 12, first, None)]
    reps = [(10, "Ann", None, 1, None, D(2020, 1, 1), None, None), (11, "Bob", None, 2, None, D(2020, 1, 1), None, None),
            (12, "Cy", None, 1, None, D(2020, 1, 1), None, None)]
    span, tick = dt.timedelta(days=10), dt.timedelta(microseconds=1)
    times = [first - span - tick, first - span, first - tick, first, first + span - tick, first + span, back + span]
    orders = [feed_row(i, 1, 1, t, "placed", amt=f"{2 ** i}.00") for i, t in enumerate(times)]
    raw = tables(spark, orders, account_owners=owners, sales_reps=reps)
    got = sorted(map(tuple, customers.account_territory_moves(Model(spark, tables=raw), days=10).collect()))
    assert got == [(1, first, 1, 2, USD("6.00"), USD("24.00"), True), (1, back, 2, 1, USD("0.00"), USD("0.00"), True)]


# ---------------------------------------------------------------- surveys and support

def test_survey_funnel_matches_answers_and_reminders_in_order(spark):
    def sent(id, order, day, channel="email", bounced=False):
        return id, 1, order, T(2024, 1, day), channel, bounced

    def answer(id, order, day):
        return id, 1, order, T(2024, 1, day), 99, None, None, "web"

    invitations = [sent(1, 1, 1, bounced=True), sent(2, 1, 5), sent(3, 1, 9, "web"),  # answered on the 7th: reminded too late
                   sent(4, 2, 5), sent(5, 2, 6), sent(6, 2, 9),                       # answered after the first reminder
                   sent(7, 3, 5), sent(8, 3, 5),                                      # answered only before the invitation
                   sent(9, 4, 1, bounced=True)]
    answers = [answer(1, 1, 2), answer(2, 1, 7), answer(3, 2, 8), answer(4, 3, 4), answer(5, 4, 4), answer(6, None, 9)]
    raw = tables(spark, survey_invitations=invitations, survey_responses=answers)
    (row,) = service.survey_invitation_funnel(Model(spark, tables=raw)).collect()
    assert tuple(row) == (D(2024, 1, 1), "email", 3, 2, 2 / 3, 2, 1)


def test_experience_comes_from_the_latest_ticket_in_the_window(spark):
    day = dt.timedelta(days=1)
    now = T(2024, 6, 1)

    def ticket(id, account, opened, closed, priority="high"):
        return id, account, None, None, opened, None, closed, "open", priority, "other", "s"

    tickets = [ticket(1, 1, now - 90 * day, now - 89 * day), ticket(2, 2, now - 91 * day, now - 90 * day),
               ticket(3, 3, now, None), ticket(4, 4, now - 9 * day, now - 7 * day), ticket(5, 4, now - 20 * day, now - 20 * day),
               ticket(6, 5, now - 2 * day, now - 3 * day), ticket(7, 6, now - 2 * day, now - 2 * day, "other"),
               ticket(8, 7, now + day, None), ticket(9, 8, now - day, now + day)]
    answers = [(i, i, None, now, 10, i % 5 + 1, None, "web") for i in range(1, 9)] + [(99, 1, None, now, None, 1, None, "web")]
    raw = tables(spark, support_tickets=tickets, survey_responses=answers)
    got = {r.experience: r.n_responses for r in service.nps_after_support(Model(spark, tables=raw)).collect()}
    assert got == {"in_time": 1, "no_ticket": 3, "unresolved": 2, "late": 2}
