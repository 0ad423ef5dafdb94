"""Approximate nearest neighbours by small-world graphs, one per shard of the vectors.

A graph links every vector to near ones in various directions. A search walks from
node to node towards the query and keeps the best it has met. Above the whole graph
lie ever thinner ones of a part of its nodes, which bring the walk close at once. Each
level is stored as one flat array with a row of neighbours per node; nodes that reach
higher levels come first, so a level is a prefix of the one below.

Nearness is the largest inner product. With one more component that gives all vectors
of a shard the same length, it orders them as distance does.

Equal vectors are one node, so thousands of copies do not crowd out other neighbours;
their ids are put back at the end.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placement_analytics.llm.vectors import is_finite
from placement_analytics.llm.workspace import Workspace

# Neighbours a new node chooses, and the most any node keeps.
CHOSEN = 16
KEPT = 32
# Nodes that a search keeps in view while a graph is built, and when it is asked.
BUILD_WIDTH = 64
SEARCH_WIDTH = 160
# Nodes inserted, or queries answered, at a time.
BATCH = 512
# A shard holds so many vectors at least and at most; between them it grows with the root of their number.
LEAST_SHARD, MOST_SHARD = 1 << 13, 1 << 18
# Queries that meet a shard's graph in one task.
QUERY_ROWS = 1 << 14


def _similarity(vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products of each query with its own row of nodes; the lowest possible where there is none."""
    products = np.matmul(vectors[nodes], queries[:, :, None])[:, :, 0]
    return np.where(nodes >= 0, products, -np.inf)


@dataclass
class Graph:
    """Unit-length vectors, nodes of the highest levels first, and each level's neighbours, -1 where there is none."""

    vectors: np.ndarray
    levels: list[np.ndarray]

    def walk(self, queries: np.ndarray, links: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes met from each query's entry nodes, best first, and their similarities."""
        rows = np.arange(len(queries))
        view = np.full((len(queries), width), -1)
        view[:, : entry.shape[1]] = entry[:, :width]
        near = _similarity(self.vectors, view, queries)
        order = np.argsort(-near, axis=1, kind="stable")
        view, near = np.take_along_axis(view, order, 1), np.take_along_axis(near, order, 1)
        walked = view < 0
        # One column more takes the marks of missing nodes.
        met = np.zeros((len(queries), len(links) + 1), bool)
        met[rows[:, None], view] = True
        while len(rows):
            # Each query goes on from the few best nodes it has not left yet.
            steps = np.argsort(walked[rows], axis=1, kind="stable")[:, :4]
            ahead = np.where(np.take_along_axis(walked[rows], steps, 1), -1, np.take_along_axis(view[rows], steps, 1))
            walked[rows[:, None], steps] = True
            found = np.where(ahead[:, :, None] >= 0, links[ahead], -1).reshape(len(rows), -1)
            found.sort(axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[met[rows[:, None], found]] = -1
            met[rows[:, None], found] = True
            products = _similarity(self.vectors, found, queries[rows])
            both = np.concatenate([near[rows], products], axis=1)
            best = np.argsort(-both, axis=1, kind="stable")[:, :width]
            near[rows] = np.take_along_axis(both, best, 1)
            view[rows] = np.take_along_axis(np.concatenate([view[rows], found], axis=1), best, 1)
            left = np.concatenate([walked[rows], found < 0], axis=1)
            walked[rows] = np.take_along_axis(left, best, 1)
            rows = rows[~walked[rows].all(axis=1)]
        return view, near

    def search(self, queries: np.ndarray, width: int, lowest: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Walk down the levels to ``lowest``, each from the best nodes of the level above."""
        entry = np.zeros((len(queries), 1), np.int64)
        near = np.zeros((len(queries), 1))
        for level in range(len(self.levels) - 1, lowest - 1, -1):
            entry, near = self.walk(queries, self.levels[level], entry[:, :4], width if level == lowest else 8)
        return entry, near

    def _choose(self, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """Neighbours in various directions: first those nearer to their node than to any better one chosen, then the nearest."""
        order = np.argsort(-near, axis=1, kind="stable")
        nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
        there = self.vectors[nodes]
        between = there @ there.transpose(0, 2, 1)
        chosen = np.zeros(nodes.shape, bool)
        closest = np.full(nodes.shape, -np.inf)
        for i in range(nodes.shape[1]):
            chosen[:, i] = (nodes[:, i] >= 0) & (closest[:, i] < near[:, i]) & (chosen.sum(axis=1) < most)
            closest = np.where(chosen[:, i, None], np.maximum(closest, between[:, i]), closest)
        return np.take_along_axis(nodes, np.lexsort((~chosen, nodes < 0), axis=1)[:, :most], 1)

    def insert(self, level: int, first: int, last: int) -> None:
        """Link the nodes from ``first`` up to ``last`` into a level that holds those before them."""
        links, new = self.levels[level], np.arange(first, last)
        queries = self.vectors[new]
        known, near = self.walk(queries, links[:first], self.search(queries, 8, level + 1)[0][:, :4], BUILD_WIDTH)
        # The new nodes can be each other's neighbours too.
        among = queries @ queries.T
        np.fill_diagonal(among, -np.inf)
        closest = np.argsort(-among, axis=1)[:, : min(CHOSEN, len(new) - 1)]
        candidates = np.concatenate([known, new[closest]], axis=1)
        chosen = self._choose(candidates, np.concatenate([near, np.take_along_axis(among, closest, 1)], axis=1), CHOSEN)
        links[first:last, :CHOSEN] = chosen

        # Links back, the nearest of them where a node gets many.
        source, column = np.nonzero(chosen >= 0)
        target = chosen[source, column]
        closeness = (self.vectors[target] * queries[source]).sum(axis=1)
        order = np.lexsort((-closeness, target))
        source, target = new[source[order]], target[order]
        nodes, start = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(start, np.diff([*start, len(target)]))
        few = place < KEPT
        back = np.full((len(nodes), KEPT), -1)
        back[np.searchsorted(nodes, target[few]), place[few]] = source[few]
        for part in range(0, len(nodes), BATCH):
            own, added = nodes[part : part + BATCH], back[part : part + BATCH]
            added = np.where((added[:, :, None] == links[own][:, None, :]).any(axis=2), -1, added)
            both = np.concatenate([links[own], added], axis=1)
            full = (both >= 0).sum(axis=1) > KEPT
            kept = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), 1)[:, :KEPT]
            if full.any():
                kept[full] = self._choose(both[full], _similarity(self.vectors, both[full], self.vectors[own[full]]), KEPT)
            links[own] = kept


def of_equal_length(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that gives all of them length one, scaled by the longest."""
    squares = (vectors**2).sum(axis=1)
    return np.column_stack([vectors / squares.max() ** 0.5, np.sqrt(np.maximum(1 - squares / squares.max(), 0))]).astype(np.float32)


def build_graph(vectors: np.ndarray, seed: int = 11) -> tuple[np.ndarray, Graph]:
    """Order of the vectors in the graph, and the graph over them."""
    order = np.random.default_rng(seed).permutation(len(vectors))
    sizes = [len(vectors)]
    while sizes[-1] > CHOSEN:
        sizes.append(-(-sizes[-1] // CHOSEN))
    graph = Graph(of_equal_length(vectors[order]), [np.full((size, KEPT), -1, np.int32) for size in sizes])
    top = np.arange(sizes[-1])
    for node in top:
        graph.levels[-1][node, : len(top) - 1] = top[top != node]
    for level in range(len(sizes) - 2, -1, -1):
        # A level starts from the links of the one above.
        graph.levels[level][: sizes[level + 1]] = graph.levels[level + 1]
        first = sizes[level + 1]
        while first < sizes[level]:
            last = min(first + min(first, BATCH), sizes[level])
            graph.insert(level, first, last)
            first = last
    return order, graph


def _build_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    order, graph = build_graph(vectors)
    parts = {"nodes": rows["node"].to_numpy(np.int64)[order], "vectors": vectors[order]}
    levels = [links.astype("<i4").tobytes() for links in graph.levels]
    return pd.DataFrame([{"length": key[0], "shard": key[1], **{n: p.tobytes() for n, p in parts.items()}, "levels": levels}])


def _ask_shard(key: tuple, shard: pd.DataFrame, queries: pd.DataFrame, k: int, width: int) -> pd.DataFrame:
    """The ``k`` best nodes of a shard for each query, with their exact inner products."""
    found = []
    if len(shard) and len(queries):
        stored = shard.iloc[0]
        vectors = np.frombuffer(stored["vectors"]).reshape(-1, key[0])
        levels = [np.frombuffer(links, "<i4").reshape(-1, KEPT) for links in stored["levels"]]
        graph, nodes = Graph(of_equal_length(vectors), levels), np.frombuffer(stored["nodes"], np.int64)
        for first in range(0, len(queries), BATCH):
            part = queries.iloc[first : first + BATCH]
            asked = np.stack(part["embedding"].to_numpy()).astype(np.float64)
            scaled = asked / np.abs(asked).max(axis=1, keepdims=True)
            seen, _ = graph.search(np.column_stack([scaled, np.zeros(len(asked))]).astype(np.float32), max(width, k))
            scores = np.where(seen >= 0, (vectors[seen] * asked[:, None, :]).sum(axis=2), -np.inf)
            best = np.lexsort((nodes[seen], -scores), axis=1)[:, :k]
            rows = {"query_id": np.repeat(part["vec_id"].to_numpy(np.int64), best.shape[1])}
            rows |= {"node": nodes[np.take_along_axis(seen, best, 1)].ravel(), "score": np.take_along_axis(scores, best, 1).ravel()}
            found.append(pd.DataFrame(rows))
    rows = pd.concat(found) if found else pd.DataFrame({"query_id": [], "node": [], "score": []})
    return rows[np.isfinite(rows["score"].astype(float))]


def _taking_part(vectors: DataFrame) -> DataFrame:
    """Vectors that can be near to others: without null and non-finite components, and not zero."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.where(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))


def _rank(candidate: str) -> Column:
    """Place among a query's candidates: the highest score first, then the smallest id."""
    return F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), candidate))


def search(vectors: DataFrame, queries: DataFrame, k: int, width: int = SEARCH_WIDTH) -> DataFrame:
    """The ``k`` nearest other vectors found for every query, by inner product.

    Both tables have ``vec_id`` and ``embedding``; a query's own vec_id is no
    candidate for it. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    the exact inner product; ties go to the smaller vec_id. Vectors that are null, zero
    or hold null or non-finite components take no part, and only vectors of equal
    length are compared. Repeated rows count once. A larger ``width`` finds more of the
    true neighbours and takes longer.
    """
    workspace = Workspace(vectors.sparkSession)
    # Of equal vectors no result holds more than k and the query itself.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (
        _taking_part(vectors)
        .distinct()
        .withColumn("place", F.row_number().over(copies))
        .where(F.col("place") <= k + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    )
    distinct = workspace.save(distinct, "vectors")
    asked = workspace.save(_taking_part(queries).distinct(), "queries")
    rows, count = distinct.count(), asked.count()
    shards = -(-rows // int(np.clip(64 * rows**0.5, LEAST_SHARD, MOST_SHARD))) or 1
    groups = -(-count // QUERY_ROWS) or 1

    length = F.size("embedding").alias("length")
    nodes = distinct.select(F.col("ids")[0].alias("node"), "embedding", length, F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"))
    graphs = nodes.groupBy("length", "shard").applyInPandas(
        _build_shard, "length int, shard int, nodes binary, vectors binary, levels array<binary>"
    )
    graphs = workspace.save(graphs, "graphs")
    # Every group of queries meets every shard once.
    graphs = graphs.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = asked.select("vec_id", "embedding", length, F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    keys = ("length", "shard", "group")
    answer = partial(_ask_shard, k=k + 1, width=width)
    found = graphs.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(answer, "query_id long, node long, score double")
    nearest = found.withColumn("rank", _rank("node")).where(F.col("rank") <= k + 1)
    several = distinct.where(F.size("ids") > 1).select(F.col("ids")[0].alias("node"), "ids")
    members = nearest.join(several, "node", "left").select(
        "query_id", "score", F.explode(F.coalesce("ids", F.array("node"))).alias("vec_id")
    )
    ranked = members.where("vec_id <> query_id").withColumn("rank", _rank("vec_id"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
