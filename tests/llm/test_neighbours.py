"""Nearest neighbours against inner products with every vector."""

import numpy as np
import pytest

from cardlake.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, label int, point int, rank int"


def expected(vectors, every, count):
    good = {i: np.array(v, float) for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 6}
    rows = {}
    for q in good:
        if q % every == 0:
            scores = sorted((-float((good[q] * v).sum()), i) for i, v in good.items() if i != q)
            rows[q] = [(i, -s) for s, i in scores[:count]]
    return rows


def answers(frame):
    rows = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        rows.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(rows[r.query_id])
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_without_relaxed_pruning_all_neighbours_are_found(spark, monkeypatch, small):
    if small:
        for name, value in [("CELL_ROWS", 40), ("MAX_CELLS", 4), ("QUERY_ROWS", 30), ("LEAF_ROWS", 8), ("SAMPLE_PER_CELL", 5)]:
            monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(5)
    # Small whole numbers give many ties; every fifth vector is a copy of one.
    vectors = [(i, [1.0, 0.0, 2.0, 0.0, 0.0, 1.0] if i % 5 == 0 else rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(400)]
    vectors += [(400, None), (405, []), (410, [0.0] * 6), (415, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (420, [float("nan")] * 6)]
    vectors += [(425, [float("inf")] + [1.0] * 5), (430, [1.0, 2.0])]
    table = spark.createDataFrame([(*v, 1, 2, 3) for v in vectors], SCHEMA)
    assert answers(neighbours.nearest(table, every=3, count=4, pruning=1.0)) == expected(vectors, 3, 4)


def test_relaxed_pruning_finds_nearly_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 500)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 64)
    rng = np.random.default_rng(6)
    points = rng.normal(size=(3000, 64))
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype("float32")
    table = spark.createDataFrame([(i, p.tolist(), 1, 2, 3) for i, p in enumerate(points)], SCHEMA)
    found = answers(neighbours.nearest(table, pruning=neighbours.UNIT_PRUNING))
    scores = points[::20].astype(float) @ points.T.astype(float)
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    assert len(found) == 150 and all(len(x) == 20 for x in found.values())
    assert np.mean([len({i for i, _ in found[20 * q]} & set(true[q].tolist())) / 20 for q in range(150)]) >= 0.9


def test_few_vectors_give_all_there_are(spark):
    rows = [(0, [1.0, 2.0], 1, 2, 3), (1, [2.0, 1.0], 1, 2, 3)]
    assert answers(neighbours.nearest(spark.createDataFrame(rows, SCHEMA))) == {0: [(1, 4.0)]}
    assert neighbours.nearest(spark.createDataFrame([], SCHEMA)).collect() == []
