"""Stores regrouped by their sales, against the same rounds in numpy."""

import numpy as np

from plancast.plans.regroup import recluster_stores
from tests.golden import golden_tables, rows


def _regrouped(sales, first: dict[int, int], rounds: int = 30) -> dict[int, int]:
    """All distances of all stores, in plain arrays."""
    items = sorted({i for _, i, _, _ in sales})
    sold = {s: np.zeros(len(items)) for s in first}
    for _, item, store, n in sales:
        if store in sold and n is not None:
            sold[store][items.index(item)] += n
    mixes = {s: np.maximum(x, 0) / np.maximum(x, 0).sum() for s, x in sold.items() if (x > 0).any()}
    groups = {s: first[s] for s in mixes}
    for _ in range(rounds):
        centres = {g: np.mean([mixes[s] for s in mixes if groups[s] == g], axis=0) for g in set(groups.values())}
        moved = {}
        for store, mix in mixes.items():
            far = {g: ((mix - c) ** 2).sum() for g, c in centres.items()}
            tied = [g for g, x in far.items() if x <= min(far.values()) + 1e-12]
            moved[store] = groups[store] if groups[store] in tied else min(tied)
        if moved == groups:
            break
        groups = moved
    return groups


def test_rounds_equal_plain_arrays(spark):
    chance = np.random.default_rng(5)
    first = {s: int(chance.integers(1, 5)) for s in range(1, 41)}
    sales = [
        ("20240107", int(item), s, None if chance.random() < 0.05 else int(chance.integers(-3, 10)) + 30 * int(item == s % 5))
        for s in first for item in chance.choice(12, 6, replace=False)
    ]
    sales += [("20240107", 1, 41, 5), ("20240107", 1, 42, 0)]
    digest = [("P", "20240101000000", "20240101", "20240331", "Plan")]
    clusters = [("P", s, c, "x") for s, c in [*first.items(), (42, 1), (43, 2)]]
    found = recluster_stores(golden_tables(spark, digest=digest, clusters=clusters, sales=sales))
    expected = _regrouped(sales, first)
    assert len(set(expected.items()) - set(first.items())) > 5
    assert rows(found, "store_id", "from_cluster_id", "to_cluster_id") == {(s, first[s], g) for s, g in expected.items()}


def test_first_group_and_ties(spark):
    digest = [
        ("P", "20240101000000", "20240101", "20240331", "One"), ("Q", "20240101000000", "20240401", "20240630", "Two"),
        ("R", "20240101000000", "20240401", "20240630", "Three"),
    ]
    clusters = [("P", 1, 9, "x"), ("Q", 1, 8, "x"), ("R", 1, 7, "x"), ("R", 1, 6, "x"), ("P", 2, 5, "x")]
    sales = [("20240107", 1, 1, 4), ("20240107", 1, 2, 9)]
    found = recluster_stores(golden_tables(spark, digest=digest, clusters=clusters, sales=sales))
    # Both stores sell the same, so either group is as near: they stay.
    assert rows(found) == {(1, 6, 6), (2, 5, 5)}
    assert recluster_stores(golden_tables(spark, sales=[])).count() == 0
