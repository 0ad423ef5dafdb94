"""Approximate neighbours against a comparison with all vectors."""

import numpy as np
import pytest

from placement_analytics.llm.neighbours import build_graph, search

SCHEMA = "vec_id long, embedding array<float>, score int"
K = 10


def vectors():
    """Groups of near vectors of various lengths, with one vector repeated many times."""
    random = np.random.default_rng(4)
    centres = random.normal(size=(40, 12))
    rows = centres[random.integers(0, 40, 1500)] + random.normal(size=(1500, 12)) * 0.3
    rows *= random.uniform(0.8, 1.2, (1500, 1))
    rows[700:800] = rows[3]
    return rows.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark):
    odd = [None, [0.0] * 12, [None] + [1.0] * 11, [float("nan")] + [1.0] * 11, [float("inf")] * 12, []]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors())] + [(5000 + 20 * i, v, None) for i, v in enumerate(odd)]
    rows += [rows[20], (9000, [1.0, 2.0], 0), (9001, [2.0, 1.0], 0), (None, [1.0, 2.0], 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_most_true_neighbours_are_found(table):
    values = vectors().astype(float)
    found = {}
    for r in search(table, table.where("vec_id % 20 = 0"), K).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == {*range(0, 1500, 20), 9000}
    assert found.pop(9000) == [(1, 9001, 4.0)]
    hits = 0
    for query, rows in found.items():
        rows.sort()
        ids = [i for _, i, _ in rows]
        scores = (values * values[query]).sum(axis=1)
        assert [n for n, _, _ in rows] == list(range(1, K + 1)) and query not in ids
        assert [s for _, _, s in rows] == pytest.approx(scores[ids])
        assert ids == sorted(ids, key=lambda i: (-scores[i], i))
        best = [i for i in np.lexsort((np.arange(len(values)), -scores)) if i != query][:K]
        hits += len(set(best) & set(ids))
    assert hits >= 0.95 * K * len(found)


def test_small_and_empty_tables(spark, table):
    few = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [0.5, 0.0], 0), (3, [0.5, 0.0], 0)], SCHEMA)
    found = [tuple(r) for r in search(few, few.where("vec_id = 1"), K).collect()]
    assert found == [(1, 1, 2, 0.5), (1, 2, 3, 0.5)]
    assert search(few.limit(0), few, K).isEmpty() and search(few, few.limit(0), K).isEmpty()


def test_every_node_of_a_graph_has_neighbours():
    for size in (1, 2, 17, 300):
        order, graph = build_graph(vectors()[:size].astype(float))
        assert sorted(order) == list(range(size))
        assert size == 1 or (graph.levels[0] >= 0).any(axis=1).all()
