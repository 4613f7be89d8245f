"""Nearest vectors against all pairs.  The vectors are made up."""

import numpy as np

from plancast.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, block int"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)


def test_few_neighbours_are_missed_and_scores_are_exact(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 30)
    pick = np.random.default_rng(5)
    vectors = pick.standard_normal((3000, 24)).astype(np.float32)
    vectors[1000:2000] = vectors[0] + 0.05 * vectors[1000:2000]  # a third are near copies
    rows = frame(spark, [(i, v.tolist()) for i, v in enumerate(vectors)])
    got: dict[int, list] = {}
    for r in neighbours.nearest(rows, rows.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    exact = vectors.astype(float)
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        cosine = unit @ unit[query]
        cosine[query] = -2
        ranks, ids, scores = zip(*sorted(got[query]))
        assert ranks == (1, 2, 3, 4, 5) and np.allclose(scores, cosine[list(ids)], atol=1e-12) and list(scores) == sorted(scores, reverse=True)
        hits += len(set(ids) & set(np.argsort(-cosine)[:5].tolist()))
    assert len(got) == 60 and hits >= 0.95 * 300


def test_unusable_rows_ties_and_extreme_lengths(spark):
    rows = [
        (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3e38, 0.0]), (3, [1e-38, 1e-38]), (3, [1e-38, 1e-38]), (4, [-1.0, 0.0]),
        (5, None), (6, []), (7, [0.0, 0.0]), (8, [1.0, None]), (9, [float("nan"), 1.0]), (10, [float("inf"), 1.0]), (None, [1.0, 0.0]), (11, [1.0]),
    ]
    table = frame(spark, rows)
    found = sorted(neighbours.nearest(table, table, wanted=3).collect())
    got = [(r.vec_id, round(r.score, 6)) for r in found if r.query_id == 0]
    assert got == [(1, 1.0), (2, 1.0), (3, 0.707107)]
    assert {r.query_id for r in found} == {0, 1, 2, 3, 4}


def test_fewer_vectors_than_wanted_and_empty_tables(spark):
    table = frame(spark, [(1, [1.0, 2.0]), (2, [2.0, 1.0])])
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest(table, table).orderBy("query_id").collect()] == [(1, 2), (2, 1)]
    assert neighbours.nearest(table.limit(0), table).count() == 0 and neighbours.nearest(table, table.limit(0)).count() == 0
