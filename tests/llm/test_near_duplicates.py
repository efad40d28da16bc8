"""Near-duplicate groups at the similarity threshold, where many pairs are close and only some are links."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reamwise.llm import near_duplicates as nd


def edited(base: list[str], seed: int, share: float) -> str:
    rng = random.Random(seed)
    return " ".join(f"x{seed}y{i}" if rng.random() < share else w for i, w in enumerate(base))


def test_common_counts_equal_set_intersections(monkeypatch):
    monkeypatch.setattr(nd, "ITEMS_AT_ONCE", 7)
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, n)).astype(np.uint64) for n in (0, 5, 30, 60, 1)]
    expected = [[len(set(a.tolist()) & set(b.tolist())) for b in sets] for a in sets]
    assert nd.common_counts(sets).tolist() == expected
    assert nd.common_counts([sets[0], sets[0]]).tolist() == [[0, 0], [0, 0]]


def test_only_links_that_join_components_are_kept():
    component = np.array([1, 1, 2, 3, 4])
    pairs = np.array([[0, 2], [1, 2], [2, 3], [3, 0], [4, 1]])
    assert nd.joining_links(component, pairs).tolist() == [True, False, True, False, True]
