import pytest

from reamwise.plans import accounts
from tests.oracle import assert_matches

CHECKED = [
    ("account_lifetime_value", accounts.account_lifetime_value, accounts.ACCOUNT_LIFETIME_VALUE_SQL),
    ("top_accounts_by_territory", accounts.top_accounts_by_territory, accounts.TOP_ACCOUNTS_BY_TERRITORY_SQL),
    ("account_spend_tiers", accounts.account_spend_tiers, accounts.ACCOUNT_SPEND_TIERS_SQL),
    ("account_rfm", accounts.account_rfm, accounts.ACCOUNT_RFM_SQL),
    ("account_order_cadence", accounts.account_order_cadence, accounts.ACCOUNT_ORDER_CADENCE_SQL),
    ("cohort_retention", accounts.cohort_retention, accounts.COHORT_RETENTION_SQL),
    ("inactive_accounts", accounts.inactive_accounts, accounts.INACTIVE_ACCOUNTS_SQL),
    ("revenue_concentration_abc", accounts.revenue_concentration_abc, accounts.REVENUE_CONCENTRATION_ABC_SQL),
    ("industry_profile", accounts.industry_profile, accounts.INDUSTRY_PROFILE_SQL),
    ("time_to_first_order", accounts.time_to_first_order, accounts.TIME_TO_FIRST_ORDER_SQL),
    ("repeat_purchase_rate", accounts.repeat_purchase_rate, accounts.REPEAT_PURCHASE_RATE_SQL),
    ("account_dimension", accounts.account_dimension, accounts.ACCOUNT_DIMENSION_SQL),
    ("duplicate_account_names", accounts.duplicate_account_names, accounts.DUPLICATE_ACCOUNT_NAMES_SQL),
    ("account_churn_by_month", accounts.account_churn_by_month, accounts.ACCOUNT_CHURN_BY_MONTH_SQL),
    ("account_owner_intervals", accounts.account_owner_intervals, accounts.ACCOUNT_OWNER_INTERVALS_SQL),
    ("declining_accounts", accounts.declining_accounts, accounts.DECLINING_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("name,report,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_report_matches_sql(model, mid_dir, name, report, sql):
    assert_matches(report(model), mid_dir, sql)


def test_retention_is_one_at_start(model):
    rows = accounts.cohort_retention(model).filter("months_since = 0").collect()
    assert rows and all(r["retention"] == 1.0 for r in rows)


def test_tiers_cover_all_accounts(model):
    total = sum(r["n_accounts"] for r in accounts.account_spend_tiers(model).collect())
    assert total == model.raw("accounts").count()
