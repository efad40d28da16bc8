"""Core operators against brute force on random rows with ties, repeats and NULL groups."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from reamwise.operators.quantiles import exact_percentiles
from reamwise.operators.running import running_sum
from reamwise.operators.sequences import SPAN_DAYS, adjacent_value, carry_forward, per_session, sessionize
from reamwise.operators.similarity import close_pairs

rng = random.Random(20240101)


def random_rows(n=400):
    groups = ["a", "b", None, "c"]
    return [(rng.choice(groups), i, float(rng.randint(0, 40)), rng.randint(1, 5)) for i in range(n)]


def test_running_sum_equals_cumulative_sum(spark):
    rows = random_rows()
    df = spark.createDataFrame(rows, "g string, id long, key double, v long")
    got = running_sum(df, ["g"], F.col("key"), [F.col("key"), F.col("id")], "v", ranges=4).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "id", "key", "v"])
    pdf["gk"] = pdf["g"].fillna("<null>")
    pdf = pdf.sort_values(["gk", "key", "id"])
    pdf["want"] = pdf.groupby("gk")["v"].cumsum()
    pdf["total"] = pdf.groupby("gk")["v"].transform("sum")
    merged = got.merge(pdf, on="id")
    assert (merged["running"] == merged["want"]).all()
    assert (merged["group_total"] == merged["total"]).all()


def test_exact_percentiles_equal_numpy(spark):
    rows = random_rows()
    df = spark.createDataFrame(rows, "g string, id long, key double, v long")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "key", {"p10": 0.1, "p50": 0.5, "p90": 0.9},
                                                 count_as="n", ranges=3).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "id", "key", "v"])
    for g, part in pdf.groupby(pdf["g"].fillna("<null>")):
        key = None if g == "<null>" else g
        values = part["key"].to_numpy()
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert abs(got[key][name] - np.percentile(values, p * 100)) < 1e-9
        assert got[key]["n"] == len(values)


def test_adjacent_value_and_carry_forward_equal_pandas(spark):
    rows = [(rng.randint(1, 4), i, rng.randint(0, 90), (i if rng.random() < 0.3 else None)) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, id long, t long, v long")
    prev = adjacent_value(df, "k", (F.col("t") / 10).cast("long"), [F.col("t"), F.col("id")], "id", "prev")
    nxt = adjacent_value(df, "k", (F.col("t") / 10).cast("long"), [F.col("t"), F.col("id")], "id", "next",
                         previous=False)
    carried = carry_forward(df, "k", (F.col("t") / 10).cast("long"), [F.col("t"), F.col("id")], "v", "last_v")
    pdf = pd.DataFrame(rows, columns=["k", "id", "t", "v"]).sort_values(["k", "t", "id"])
    pdf["prev"] = pdf.groupby("k")["id"].shift(1)
    pdf["next"] = pdf.groupby("k")["id"].shift(-1)
    pdf["last_v"] = pdf.groupby("k")["v"].ffill()
    for got, col in ((prev, "prev"), (nxt, "next"), (carried, "last_v")):
        g = got.select("id", col).toPandas().set_index("id")[col]
        w = pdf.set_index("id")[col]
        assert ((g.isna() & w.isna()) | (g == w)).loc[w.index].all(), col


def test_a_value_wanted_for_a_time_reaches_over_bucket_edges(spark):
    """Up to 15 after its own time every value is found, also from the bucket before; NULL keys and times stay."""
    rows = [(rng.choice([1, 2, None]), i, rng.choice([None, *range(90)]), (i if rng.random() < 0.2 else None)) for i in range(300)]
    df = (spark.createDataFrame(rows, "k long, id long, t long, v long")
          .withColumn("v", F.when(F.col("v").isNotNull(), F.struct("t", "id"))))
    carried = carry_forward(df, "k", F.floor(F.col("t") / 10), [F.col("t"), F.col("id")], "v", "last_v",
                            until=F.floor((F.col("t") + 15) / 10))
    got = {r["id"]: r["last_v"] for r in carried.collect()}
    assert carried.count() == len(got) == len(rows)
    for k, i, t, _ in rows:
        if t is not None:
            want = max(((u, j) for q, j, u, v in rows if q == k and u is not None and v is not None and (u, j) <= (t, i)), default=None)
            recent = want if want and want[0] >= t - 15 else None
            assert (tuple(got[i]) if got[i] and got[i]["t"] >= t - 15 else None) == recent


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_close_pairs_equal_brute_force(spark):
    alphabet = "abé "
    words = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(3, 7))) for _ in range(120)})
    df = spark.createDataFrame([(w,) for w in words], "k string")
    got = {(r["key_a"], r["key_b"], r["distance"]) for r in close_pairs(df, "k").collect()}
    want = {(a, b, levenshtein(a, b)) for a in words for b in words if a < b and levenshtein(a, b) <= 2}
    assert got == want


def test_close_pairs_never_broadcast_the_variants(spark, small_dir):
    """A small table of names has a hundred times as many variants, which must not pass through the driver."""
    names = spark.read.parquet(f"{small_dir}/accounts.parquet").select("account_name")
    assert "Broadcast" not in close_pairs(names, "account_name")._jdf.queryExecution().executedPlan().toString()


def test_sessions_reach_over_several_spans(spark):
    """Periods around the edges of spans, one longer than a span, against a plain scan."""
    edge, rows = datetime(1970, 1, 1) + timedelta(days=200 * SPAN_DAYS), []
    for i in range(400):
        start = edge + timedelta(days=SPAN_DAYS * rng.randint(0, 3), minutes=rng.randint(-300, 300))
        rows.append((rng.randint(1, 4), i, start, start + timedelta(minutes=rng.randint(0, 9))))
    rows += [(4, 400, edge - timedelta(minutes=5), edge + timedelta(days=SPAN_DAYS + 3)), (5, 401, edge, edge)]
    want, open_sessions = {}, {}
    for key, i, start, end in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        session, until = open_sessions.get(key, (None, datetime.min))
        if start > until + timedelta(minutes=10) or session is None:
            session = start
        open_sessions[key] = (session, max(until, end))
        want[i] = session
    df = spark.createDataFrame(rows, "k long, id long, at timestamp_ntz, until timestamp_ntz")
    got = sessionize(df, "k", "at", "id", 600, end="until")
    assert got.columns == [*df.columns, "session_start"]
    assert {r["id"]: r["session_start"] for r in got.collect()} == want


def test_sessions_at_edges_of_spans_are_summarised_whole(spark):
    """Visits around the edges of spans, each delivered twice, and one account that never pauses for a whole span."""
    edge = datetime(1970, 1, 1) + timedelta(days=200 * SPAN_DAYS)
    rows = [(rng.randint(1, 4), i, edge + timedelta(days=SPAN_DAYS * rng.randint(0, 3), minutes=rng.randint(-90, 90)))
            for i in range(200)]
    rows += [(5, 1000 + i, edge + timedelta(hours=12 * i - 30)) for i in range(2 * SPAN_DAYS + 9)]
    want = {}
    for gap, keys in ((10, (1, 2, 3, 4)), (12 * 60, (5,))):
        last = {}
        for key, _, at in sorted((r for r in rows if r[0] in keys), key=lambda r: (r[0], r[2], r[1])):
            start, end = last.get(key, (at, at))
            start = at if at > end + timedelta(minutes=gap) else start
            last[key] = (start, at)
            want[key, start] = (at, want.get((key, start), (at, 0))[1] + 1)
        df = spark.createDataFrame([r for r in rows if r[0] in keys] * 2, "k long, id long, at timestamp_ntz")
        got = per_session(df, "k", "at", "id", gap * 60,
                          lambda r, by: r.groupBy(*by).agg(F.max("at").alias("end"), F.count("*").alias("n")))
        assert {(r.k, r.session_start): (r.end, r.n) for r in got.collect()} == {k: v for k, v in want.items() if k[0] in keys}
        assert got.count() == sum(k[0] in keys for k in want)
