"""Reports over invoices, quotes, surveys and merged accounts agree with their reference SQL, also on untidy data."""

from __future__ import annotations

import os

import pytest

from reamwise import jobs
from reamwise.plans import billing, changes, customers, history, quotes, sales, service
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = {
    "price_compliance": sales.PRICE_COMPLIANCE_SQL,
    "sales_lines": sales.SALES_LINES_SQL,
    "revenue_restatements": changes.REVENUE_RESTATEMENTS_SQL,
    "price_volume_effects": changes.PRICE_VOLUME_EFFECTS_SQL,
    "reconcile_invoices": billing.RECONCILE_INVOICES_SQL,
    "gross_to_net_revenue": billing.GROSS_TO_NET_REVENUE_SQL,
    "rep_discounting": billing.REP_DISCOUNTING_SQL,
    "account_revenue_bridge": changes.ACCOUNT_REVENUE_BRIDGE_SQL,
    "merge_duplicate_accounts": customers.MERGE_DUPLICATE_ACCOUNTS_SQL,
    "account_activity_timeline": customers.ACCOUNT_ACTIVITY_TIMELINE_SQL,
    "account_monthly_history": history.ACCOUNT_MONTHLY_HISTORY_SQL,
    "account_territory_moves": customers.ACCOUNT_TERRITORY_MOVES_SQL,
    "survey_invitation_funnel": service.SURVEY_INVITATION_FUNNEL_SQL,
    "nps_after_support": service.NPS_AFTER_SUPPORT_SQL,
    "ticket_first_response_sla": service.TICKET_FIRST_RESPONSE_SLA_SQL,
    "rep_quote_win_rate": quotes.REP_QUOTE_WIN_RATE_SQL,
    "rep_pipeline_coverage": quotes.REP_PIPELINE_COVERAGE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_report_matches_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} sample")
    assert_matches(getattr(jobs, name)(spark, base), base, CASES[name])
