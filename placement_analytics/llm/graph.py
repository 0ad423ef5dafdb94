"""Connected components of links, within one task and over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placement_analytics.llm.workspace import Workspace


def star_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from each node to the smallest node it is connected to.

    The result connects the same nodes with fewer links than there are nodes.
    """
    nodes, flat = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = flat[: len(left)], flat[len(left) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new[root], root):
            break
        root = new[root]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def components(links: DataFrame, workspace: Workspace, name: str = "links") -> DataFrame:
    """Connected components of the links in columns ``a`` and ``b`` (both long).

    Returns ``node`` and ``component``, the smallest node it is connected to,
    for every node that is not itself the smallest of its component. Each pass
    hangs the larger neighbours of every node on its smallest neighbour, then
    its smaller ones, until nothing moves; long chains shrink geometrically.
    Each step joins written tables, so a node with very many links is split
    over tasks.
    """

    def smallest(edges: DataFrame, node: str, other: str) -> DataFrame:
        return edges.groupBy(F.col(node).alias("node")).agg(F.min(other).alias("low"))

    def tidy(edges: DataFrame) -> DataFrame:
        return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = workspace.save(tidy(links), f"{name}-0")
    before, step = state(edges), 0
    while before[0]:
        step += 1
        # Every node's smallest neighbour; its larger neighbours now hang on that one.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = workspace.save(smallest(both, "a", "b").select("node", F.least("node", "low").alias("low")), f"{name}-low-{step}")
        large = edges.join(low, edges.b == low.node).select("a", F.col("low").alias("b"))
        large = workspace.save(tidy(large), f"{name}-large-{step}")
        # Every node's smaller neighbours hang on the smallest of them.
        less = workspace.save(smallest(large, "a", "b"), f"{name}-less-{step}")
        moved = large.join(less, large.a == less.node)
        small = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(less.select(F.col("node").alias("a"), F.col("low").alias("b")))
        workspace.drop(f"{name}-{step - 1}")
        edges = workspace.save(tidy(small), f"{name}-{step}")
        for table in ("low", "large", "less"):
            workspace.drop(f"{name}-{table}-{step}")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
