"""Learned models: fixed-point, held-out accuracy and forecast error checks."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reamwise.model import Model
from reamwise.plans import learning


def roc_auc(scores, labels) -> float:
    """Rank-sum AUC with ties counted one half."""
    s, y = np.asarray(scores, dtype=float), np.asarray(labels, dtype=float)
    order = np.argsort(s, kind="mergesort")
    ranks = np.empty(len(s))
    sorted_s = s[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and sorted_s[j + 1] == sorted_s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = y.sum()
    neg = len(y) - pos
    return float((ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg))


@pytest.fixture(scope="module")
def big_model(spark):
    return Model(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


def test_kmeans_is_a_fixed_point(model):
    seg = learning.account_segments_kmeans(model).toPandas()
    feats = learning.segment_features(model).toPandas().merge(seg, on="account_id")
    cols = list(learning.SEGMENT_FEATURES)
    assert sorted(seg["segment"].unique()) == [0, 1, 2, 3]
    centroids = feats.groupby("segment")[cols].mean().sort_index()
    assert list(centroids["f_revenue"]) == sorted(centroids["f_revenue"])
    x = feats[cols].to_numpy()
    d = np.sqrt(((x[:, None, :] - centroids.to_numpy()[None, :, :]) ** 2).sum(axis=2))
    own = d[np.arange(len(x)), feats["segment"].to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert np.allclose(own, feats["distance"].to_numpy(), atol=1e-9)


def test_churn_model_beats_bound_on_held_out(big_model):
    scored = learning.churn_risk_model(big_model)
    labels = learning.churn_features(big_model).select("account_id", "label")
    held = scored.join(labels, "account_id").filter(F.col("account_id") % 5 == 0).toPandas()
    assert len(held) >= 200
    assert held["churn_score"].between(0, 1).all()
    assert roc_auc(held["churn_score"], held["label"]) >= 0.70


def test_detractor_classifier_beats_bound_on_held_out(big_model):
    scored = learning.detractor_comment_classifier(big_model)
    labels = (big_model.valid_responses.filter(F.col("comment").isNotNull() & F.col("nps_score").isNotNull())
              .select("response_id", (F.col("nps_score") <= 6).cast("double").alias("label")))
    held = scored.join(labels, "response_id").filter(F.col("response_id") % 5 == 0).toPandas()
    assert len(held) >= 200
    assert roc_auc(held["p_detractor"], held["label"]) >= 0.80


def test_demand_forecast_error_bound(big_model):
    fc = learning.demand_forecast(big_model).toPandas()
    actual = learning.monthly_quantity(big_model).toPandas()
    held = fc[fc["is_holdout"]].merge(actual, on=["paper_type", "month"])
    assert (fc["forecast_qty"] >= 0).all()
    assert len(fc[~fc["is_holdout"]]) == 3 * fc["paper_type"].nunique()
    lines = big_model.order_lines.toPandas()
    months = set(held["month"])
    for t, g in held.groupby("paper_type"):
        n_lines = sum(1 for _, r in lines[lines["paper_type"] == t].iterrows()
                      if r["order_date"].replace(day=1) in months)
        if n_lines >= 2000:
            assert (g["forecast_qty"] - g["qty"]).abs().sum() <= 0.25 * g["qty"].sum()
