"""Nearly all true neighbours are found, with exact scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rallylog.llm import neighbours as nb


def brute_force(rows, query, count):
    vectors = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    scored = [(-float(v @ vectors[query]), i) for i, v in vectors.items()
              if i != query and len(v) == len(vectors[query])]
    return [(i, -s) for s, i in sorted(scored)[:count]]


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(0)
    vectors, queries = rng.normal(size=(2000, 96)), rng.normal(size=(20, 96))
    bits, scale, error = nb.encode(vectors)
    off = (nb.estimate(queries, bits, scale) - queries @ vectors.T) / (error * np.linalg.norm(queries, axis=1)[:, None])
    assert abs(off.mean()) < 0.05 and 0.9 < off.std() < 1.1


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(nb, "VECTOR_ROWS", 400)
    monkeypatch.setattr(nb, "QUERY_ROWS", 20)
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(1500)]
    rows += [(i, rows[40][1]) for i in range(1500, 1700)]
    rows += [(1700, None), (1720, [0.0] * 64), (1740, [float("nan")] * 64), (1760, [None] * 64), (1780, []),
             (1800, [1.0, 2.0]), (1801, [3.0, 4.0]), (1802, [float("inf"), 1.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, code string")
    found = {}
    for r in nb.nearest(nb.code_vectors(df), F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    queries = [*range(0, 1700, 20), 1800]
    assert sorted(found) == queries
    hits = 0
    for query in queries:
        expected = brute_force(rows, query, 20)
        assert sorted(found[query]) == list(range(1, len(expected) + 1))
        hits += len({i for i, _ in expected} & {i for i, _ in found[query].values()}) / len(expected)
        for i, score in found[query].values():
            assert np.isclose(score, np.dot(dict(rows)[i], dict(rows)[query]), rtol=1e-12)
    assert hits / len(queries) > 0.98
    assert [found[40][k][0] for k in range(1, 21)] == list(range(1500, 1520))


def test_all_neighbours_in_a_block_of_one_more():
    rng = np.random.default_rng(2)
    vectors, ids = rng.normal(size=(21, 64)) + 1, np.arange(21)
    vectors[20] = -10 * vectors[0]
    (_, found, scores), = nb.search_block(vectors[:1], ids[:1], vectors, ids, nb.encode(vectors), 20)
    assert sorted(found) == [*range(1, 21)] and found[-1] == 20 and np.allclose(scores, vectors[found] @ vectors[0])
    (_, found, _), = nb.search_block(vectors[:1], ids[:1], vectors[:1], ids[:1], nb.encode(vectors[:1]), 20)
    assert not len(found)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nb.nearest(nb.code_vectors(df), F.col("vec_id") % 20 == 0).count() == 0
