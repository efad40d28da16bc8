import unicodedata

import pytest

from reamwise.plans import satisfaction
from tests.oracle import assert_matches, duckdb_rows

CHECKED = [
    ("nps_by_territory", satisfaction.nps_by_territory, satisfaction.NPS_BY_TERRITORY_SQL),
    ("nps_monthly_trend", satisfaction.nps_monthly_trend, satisfaction.NPS_MONTHLY_TREND_SQL),
    ("survey_response_rate", satisfaction.survey_response_rate, satisfaction.SURVEY_RESPONSE_RATE_SQL),
    ("ticket_resolution_sla", satisfaction.ticket_resolution_sla, satisfaction.TICKET_RESOLUTION_SLA_SQL),
    ("ticket_backlog_by_day", satisfaction.ticket_backlog_by_day, satisfaction.TICKET_BACKLOG_BY_DAY_SQL),
    ("ticket_category_trend", satisfaction.ticket_category_trend, satisfaction.TICKET_CATEGORY_TREND_SQL),
    ("reorder_after_ticket", satisfaction.reorder_after_ticket, satisfaction.REORDER_AFTER_TICKET_SQL),
    ("at_risk_accounts", satisfaction.at_risk_accounts, satisfaction.AT_RISK_ACCOUNTS_SQL),
    ("account_health_profile", satisfaction.account_health_profile, satisfaction.ACCOUNT_HEALTH_PROFILE_SQL),
]


@pytest.mark.parametrize("name,report,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_report_matches_sql(model, mid_dir, name, report, sql):
    assert_matches(report(model), mid_dir, sql)


def test_comment_word_counts_match_python_count(model, mid_dir):
    """Brute-force recount of words in plain Python over the valid responses."""
    import regex

    _, rows = duckdb_rows(mid_dir, satisfaction.CLEANED_VIEWS + """
        SELECT nps_score, comment FROM valid_responses WHERE comment IS NOT NULL AND nps_score IS NOT NULL""")
    occ, resp = {}, {}
    for score, comment in rows:
        group = "promoter" if score >= 9 else "passive" if score >= 7 else "detractor"
        words = regex.findall(r"[\p{L}\p{N}']+", unicodedata.normalize("NFC", comment).lower())
        for w in words:
            occ[(group, w)] = occ.get((group, w), 0) + 1
        for w in set(words):
            resp[(group, w)] = resp.get((group, w), 0) + 1
    got = satisfaction.comment_word_counts(model).collect()
    for group in {g for g, _ in occ}:
        ranked = sorted(((w, c) for (g, w), c in occ.items() if g == group), key=lambda t: (-t[1], t[0]))[:50]
        mine = sorted((r for r in got if r["nps_group"] == group), key=lambda r: r["rank"])
        assert [(r["word"], r["n_occurrences"]) for r in mine] == ranked
        assert all(r["n_responses"] == resp[(group, r["word"])] for r in mine)
