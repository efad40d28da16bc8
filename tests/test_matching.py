"""Fuzzy account-name pairs and nearest accounts against brute force."""

from __future__ import annotations

import math
import unicodedata

from reamwise.plans import accounts
from tests.oracle import assert_matches


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_similar_names_equal_brute_force(model):
    dim = [(r["account_id"], r["name_key"]) for r in model.accounts_dim.select("account_id", "name_key").collect()]
    dim = [(i, k) for i, k in dim if len(k) >= 6]
    want = set()
    for x in range(len(dim)):
        for y in range(len(dim)):
            (ia, ka), (ib, kb) = dim[x], dim[y]
            if ia < ib and ka != kb and abs(len(ka) - len(kb)) <= 2:
                d = levenshtein(ka, kb)
                if d <= 2:
                    want.add((ia, ib, ka, kb, d))
    got = {tuple(r) for r in accounts.similar_account_names(model).collect()}
    assert got == want


def test_similar_names_count_code_points(spark):
    # Made-up names for the test: one differs by an accented letter, one by two edits.
    from reamwise.operators.similarity import close_pairs

    df = spark.createDataFrame([(unicodedata.normalize("NFC", "café paper"),), ("cafe paper",),
                                ("cafe papers!",), ("unrelated co",)], "k string")
    got = {(r["key_a"], r["key_b"], r["distance"]) for r in close_pairs(df, "k").collect()}
    assert ("cafe paper", "café paper", 1) in got
    assert ("cafe paper", "cafe papers!", 2) in got
    assert all("unrelated co" not in (a, b) for a, b, _ in got)


def test_nearest_accounts_match_brute_force_sql(model, mid_dir):
    assert_matches(accounts.nearest_accounts(model), mid_dir, accounts.NEAREST_ACCOUNTS_SQL)


def test_nearest_neighbours_equal_brute_force_across_longitude_180(spark):
    # Made-up points: a crowd on both sides of longitude 180, one near each pole, one far from all others.
    from reamwise.operators.spatial import nearest_neighbours

    def distance(a, b):
        (la, oa), (lb, ob) = ([math.radians(x) for x in p] for p in (a, b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
        return 2 * math.asin(math.sqrt(h))

    points = {1: (0.0, 179.99), 2: (0.0, -179.99), 3: (0.0, 179.9), 4: (0.05, -179.95), 5: (0.0, 180.0),
              6: (89.9, 10.0), 7: (89.9, -170.0), 8: (-89.5, 0.0), 9: (20.0, 3.0)}
    df = spark.createDataFrame([(i, *p) for i, p in points.items()], "id long, lat double, lon double")
    want = {(i, rank, j) for i, p in points.items()
            for rank, j in enumerate(sorted(points.keys() - {i}, key=lambda j: (distance(p, points[j]), j))[:2], 1)}
    for cell in (1.0, 50.0):
        got = nearest_neighbours(df, "id", "lat", "lon", 2, start_cell=cell)
        assert {(r["id"], r["rank"], r["neighbor_id"]) for r in got.collect()} == want


def test_nearest_neighbours_send_no_points_through_the_driver(spark, monkeypatch):
    # Made-up points on a line.
    from reamwise.operators.spatial import nearest_neighbours

    df = spark.range(200).selectExpr("id", "id / 7.0D as lat", "id / 9.0D as lon")
    plans, checkpoint = [], type(df).checkpoint

    def recorded(self, *args):
        out = checkpoint(self, *args)
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(type(df), "checkpoint", recorded)
    assert nearest_neighbours(df, "id", "lat", "lon", 2).count() == 400
    assert plans and not any("Broadcast" in p for p in plans)
