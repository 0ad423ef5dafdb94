"""Vector operators against brute force, with odd vectors among made-up ones."""

import numpy as np
import pytest

from placement_analytics.llm import embeddings, topk
from placement_analytics.llm.graph import components
from placement_analytics.llm.workspace import Workspace

SCHEMA = "vec_id long, embedding array<float>, first int"


def vectors():
    random = np.random.default_rng(9)
    base = random.normal(size=(400, 16))
    base[200:300] = base[:100] + random.normal(size=(100, 16)) * 0.15
    base[300:320] = base[5]
    return base.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark):
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16, []]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors())] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_links_equal_brute_force(table):
    unit = vectors().astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    found = {r.vec_id: r for r in embeddings.near_duplicates(table).collect()}
    counts = np.array([found[i].n_links for i in range(len(unit))])
    assert (counts <= near.sum(axis=1)).all() and counts.sum() >= 0.9 * near.sum()
    assert all(found[i].component_id == 5 for i in range(300, 320))
    assert all((found[1000 + i].n_links, found[1000 + i].component_id, found[1000 + i].kept) == (0, 1000 + i, True) for i in range(6))
    assert embeddings.near_duplicates(table.limit(0)).count() == 0


def test_a_link_found_from_one_side_counts_for_both(spark, monkeypatch):
    # Pairs far from each other, in so fine a grid that few neighbours are looked for.
    monkeypatch.setattr(embeddings, "CELL_ROWS", 2)
    random = np.random.default_rng(2)
    one = random.normal(size=(300, 16))
    other = one + random.normal(size=(300, 16)) * 0.35
    cosine = (one * other).sum(axis=1) / np.linalg.norm(one, axis=1) / np.linalg.norm(other, axis=1)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([one, other]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embeddings.near_duplicates(table, recall=0.5).collect()}
    linked = [i for i in range(300) if found[i + 300].component_id == i]
    assert 100 < len(linked) <= (cosine >= 0.9).sum()
    assert all(found[i].n_links == found[i + 300].n_links == (i in linked) for i in range(300))


def test_near_vectors_of_every_length_are_linked(spark):
    rows = [(i, [1.0, i / 100, 0.0]) for i in range(4)] + [(i, [0.0, 1.0, i / 1000, 0.0, 0.0]) for i in range(10, 13)] + [(20, [2.0]), (21, [3.0]), (22, [-1.0]), (30, [1.0, 0.0])]
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert found == {**{i: (3, 0) for i in range(4)}, **{i: (2, 10) for i in range(10, 13)}, 20: (1, 20), 21: (1, 20), 22: (0, 22), 30: (0, 30)}


def test_best_matches_equal_brute_force(table):
    values = np.floor(1024 * vectors().astype(float)).astype(np.int64)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.search(table, table.where("vec_id % 50 = 0"), k=7).collect()}
    expected = {}
    for q in range(0, 400, 50):
        scores = values @ values[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        expected |= {(q, n): (i, scores[i]) for n, i in enumerate(order, 1)}
    # The zero vector takes part and is asked as well; it ties with everything.
    assert {k: v for k, v in found.items() if k[0] < 1000} == expected
    assert topk.search(table.limit(0), table).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(1, i) for i in range(500, 700)] + [(900, i) for i in range(600, 650)]
    links = spark.createDataFrame(chain + star + [(7, 7), (101, 100)], "a long, b long")
    found = dict(tuple(r) for r in components(links, Workspace(spark)).collect())
    assert found == {**{i: 100 for i in range(101, 141)}, **{i: 1 for i in range(500, 700)}, 900: 1}
