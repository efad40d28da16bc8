import pytest

from reamwise.plans import reps
from tests.oracle import assert_matches

CHECKED = [
    ("rep_scorecard", reps.rep_scorecard, reps.REP_SCORECARD_SQL),
    ("rep_leaderboard", reps.rep_leaderboard, reps.REP_LEADERBOARD_SQL),
    ("rep_vs_peers", reps.rep_vs_peers, reps.REP_VS_PEERS_SQL),
    ("rep_yearly_growth", reps.rep_yearly_growth, reps.REP_YEARLY_GROWTH_SQL),
    ("rep_performance_tiers", reps.rep_performance_tiers, reps.REP_PERFORMANCE_TIERS_SQL),
    ("rep_account_dependency", reps.rep_account_dependency, reps.REP_ACCOUNT_DEPENDENCY_SQL),
    ("rep_quota_attainment", reps.rep_quota_attainment, reps.REP_QUOTA_ATTAINMENT_SQL),
    ("rep_team_rollup", reps.rep_team_rollup, reps.REP_TEAM_ROLLUP_SQL),
    ("rep_revenue_at_order_time", reps.rep_revenue_at_order_time, reps.REP_REVENUE_AT_ORDER_TIME_SQL),
    ("rep_ticket_handling", reps.rep_ticket_handling, reps.REP_TICKET_HANDLING_SQL),
    ("rep_tenure_ramp", reps.rep_tenure_ramp, reps.REP_TENURE_RAMP_SQL),
    ("csat_by_rep", reps.csat_by_rep, reps.CSAT_BY_REP_SQL),
    ("rep_portfolio_concentration", reps.rep_portfolio_concentration, reps.REP_PORTFOLIO_CONCENTRATION_SQL),
    ("reps_by_satisfaction_and_revenue", reps.reps_by_satisfaction_and_revenue,
     reps.REPS_BY_SATISFACTION_AND_REVENUE_SQL),
]


@pytest.mark.parametrize("name,report,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_report_matches_sql(model, mid_dir, name, report, sql):
    assert_matches(report(model), mid_dir, sql)
