"""Near-duplicate embeddings by an inverted multi-index.

Vectors of length one are cut in half, and each half has its own codebook; the
product of the two is a fine grid of cells. A vector looks for its neighbours in
the cells nearest to it, found by walking both sorted codebooks together. How
many cells it visits is set so that a neighbour at the very edge of the allowed
distance is reached with the target probability; nearer ones are reached more
often. Every vector met there is verified with the exact cosine.

Equal vectors are merged before the search and counted again after it, and
cells with many vectors are split into blocks, so no group of copies has to fit
in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placement_analytics.llm.graph import components, star_links
from placement_analytics.llm.vectors import is_finite, matrix
from placement_analytics.llm.workspace import Workspace

TARGET_RECALL = 0.99
# Vectors, chosen by a hash, that the codebooks are fitted on; every vector is indexed.
LEAST_SAMPLE = 8192
CELL_ROWS = 512
# Sampled vectors per code of a codebook, at least.
CODE_ROWS = 16
FITTING_ROUNDS = 10
# Members and visitors of a cell that meet at a time.
BLOCK_ROWS = 4096


@dataclass
class MultiIndex:
    """Two codebooks, and the number of cells a search visits."""

    left: np.ndarray
    right: np.ndarray
    visits: int

    def _costs(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        halves = np.split(vectors, [self.left.shape[1]], axis=1)
        return tuple((c**2).sum(axis=1) - 2 * h @ c.T for h, c in zip(halves, (self.left, self.right)))

    def cell(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self._costs(vectors)
        return first.argmin(axis=1) * len(self.right) + second.argmin(axis=1)

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cells each vector visits, nearest first.

        With both codebooks sorted by distance, the cell at places (i, j) comes
        after the (i + 1)(j + 1) - 1 cells at smaller places, so only places whose
        product stays within the number of visits can be among the nearest.
        """
        first, second = self._costs(vectors)
        one, two = first.argsort(axis=1), second.argsort(axis=1)
        i, j = np.divmod(np.arange(first.shape[1] * second.shape[1]), second.shape[1])
        i, j = (p[(i + 1) * (j + 1) <= self.visits] for p in (i, j))
        cost = np.take_along_axis(first, one[:, i], 1) + np.take_along_axis(second, two[:, j], 1)
        nearest = np.argsort(cost, axis=1, kind="stable")[:, : self.visits]
        return np.take_along_axis(one[:, i] * second.shape[1] + two[:, j], nearest, 1)


def _codebook(rows: np.ndarray, codes: int, random: np.random.Generator) -> np.ndarray:
    centres = rows[random.choice(len(rows), codes, replace=False)]
    for _ in range(FITTING_ROUNDS):
        own = ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
        held = np.bincount(own, minlength=codes)
        sums = np.array([np.bincount(own, column, codes) for column in rows.T]).reshape(-1, codes).T
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return centres


def _codes(rows: int) -> int:
    """Codes of each codebook, so that cells stay equally full however many vectors there are."""
    return max(round((rows / CELL_ROWS) ** 0.5), 1)


def fit(sample: np.ndarray, rows: int, least_cosine: float, recall: float = TARGET_RECALL, seed: int = 3) -> MultiIndex:
    """Fit the codebooks to a sample of unit vectors and set the visits for ``rows`` vectors.

    Each sampled vector gets an artificial neighbour at exactly ``least_cosine``
    in a random direction; the place of that neighbour's cell in the vector's own
    walk tells how many cells reach the target recall.
    """
    random = np.random.default_rng(seed)
    codes = min(_codes(rows), len(sample))
    half = sample.shape[1] // 2
    index = MultiIndex(_codebook(sample[:, :half], codes, random), _codebook(sample[:, half:], codes, random), codes * codes)
    probes = sample[:1024]
    away = random.normal(size=probes.shape)
    away -= (away * probes).sum(axis=1, keepdims=True) * probes
    length = np.linalg.norm(away, axis=1, keepdims=True)
    edge = least_cosine * probes + (1 - least_cosine**2) ** 0.5 * np.divide(away, length, out=np.zeros_like(away), where=length > 0)
    places = (index.nearest_cells(probes) == index.cell(edge)[:, None]).argmax(axis=1) + 1
    index.visits = int(np.quantile(places, recall, method="higher"))
    return index


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _link_block(members: pa.Table, visitors: pa.Table, least_cosine: float) -> pa.Table:
    """What visitors of a cell find there: links that connect them, and how many vectors each end links with.

    A visitor counts the members it finds, and a member those visitors whose own cell it
    does not visit in turn, so each pair counts once for both.
    """
    names = ["a", "b", "links"]
    if not members.num_rows or not visitors.num_rows:
        return pa.table([pa.array([], pa.int64())] * 3, names=names)
    own, copies = members["first"].to_numpy(), members["copies"].to_numpy()
    guests, guest_copies = visitors["first"].to_numpy(), visitors["copies"].to_numpy()
    homes, home = np.unique(visitors["home"].to_numpy(), return_inverse=True)
    going = matrix(members["cells"], np.int64)
    # Whether each member visits each of the cells that the visitors come from.
    met_there = np.stack([(going == cell).any(axis=1) for cell in homes])
    there, coming = _unit(matrix(members["embedding"], np.float64)), _unit(matrix(visitors["embedding"], np.float64))
    counts, missed = np.zeros(len(guests), np.int64), np.zeros(len(own), np.int64)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for at in range(0, len(guests), 512):
        near = coming[at : at + 512] @ there.T >= least_cosine
        near &= guests[at : at + 512, None] != own
        counts[at : at + 512] = near @ copies
        missed += guest_copies[at : at + 512] @ (near & ~met_there[home[at : at + 512]])
        guest, member = np.nonzero(near)
        a, b = star_links(guests[at : at + 512][guest], own[member])
        left.append(a)
        right.append(b)
    a, b = star_links(np.concatenate(left), np.concatenate(right))
    # Counts stand in rows that link a vector with itself.
    nodes, links = np.concatenate([guests, own]), np.concatenate([counts, missed])
    nodes, links = nodes[links > 0], links[links > 0]
    found = ([nodes, a], [nodes, b], [links, np.zeros(len(a), np.int64)])
    return pa.table([pa.array(np.concatenate(parts)) for parts in found], names=names)


def _found_links(classes: DataFrame, index: MultiIndex, least_cosine: float, workspace: Workspace, suffix: str) -> DataFrame:
    """``a``, ``b``, ``links``: links between classes, and how many vectors each class links with."""

    @F.pandas_udf("array<int>")
    def visited(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(index.nearest_cells(_unit(np.stack(vectors.to_numpy()).astype(float))).astype(np.int32)) if len(vectors) else [])

    @F.pandas_udf("int")
    def home(vectors: pd.Series) -> pd.Series:
        return pd.Series(index.cell(_unit(np.stack(vectors.to_numpy()).astype(float))) if len(vectors) else [], dtype="int32")

    placed = workspace.save(classes.select("first", "copies", "embedding", home("embedding").alias("home"), visited("embedding").alias("cells")), f"placed{suffix}")
    # How many blocks the members and the visitors of each cell fill.
    members = placed.groupBy(F.col("home").alias("cell")).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("member_blocks"))
    guests = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("guest_blocks"))
    blocks = workspace.save(members.join(guests, "cell"), f"blocks{suffix}")

    def some(of: str) -> Column:
        return F.pmod(F.xxhash64("first"), F.col(of))

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))

    data = ["first", "copies", "embedding"]
    left = placed.select(*data, "cells", F.col("home").alias("cell")).join(blocks, "cell").select(*data, "cells", "cell", some("member_blocks").alias("m"), every("guest_blocks").alias("g"))
    right = placed.select(*data, "home", F.explode("cells").alias("cell")).join(blocks, "cell").select(*data, "home", "cell", every("member_blocks").alias("m"), some("guest_blocks").alias("g"))
    keys = ["cell", "m", "g"]
    # toDF gives the second side columns of its own, as both come from one table.
    met = left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))
    return met.applyInArrow(partial(_link_block, least_cosine=least_cosine), "a long, b long, links long")


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.9, recall: float = TARGET_RECALL) -> DataFrame:
    """Links and duplicate groups of all vectors with a cosine of at least ``least_cosine``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id reachable over links) and ``kept``
    (whether that is its own). A vector that is null, zero or holds a null or
    non-finite component links with nothing. Vectors link only with those of the
    same length, each length being searched by an index of its own. A repeated
    vec_id gives as many rows.
    """
    workspace = Workspace(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    sound = is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = workspace.save(rows.withColumn("embedding", F.when(sound, F.col("embedding"))), "rows")
    classes = rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = workspace.save(classes.where("first is not null"), "classes")
    found = vectors.sparkSession.createDataFrame([], "a long, b long, links long")
    # One row per vector length; a vector alone in its length has no neighbours to search.
    for length in classes.groupBy(F.size("embedding").alias("dims")).count().where("count > 1").orderBy("dims").collect():
        alike = classes.where(F.size("embedding") == length["dims"])
        size = max(LEAST_SAMPLE, CODE_ROWS * _codes(length["count"]))
        share = F.pmod(F.xxhash64("first"), F.lit(length["count"])) < size
        sample = alike.where(share).select("first", "embedding").limit(2 * size).toPandas().sort_values("first")
        if sample.empty:
            sample = alike.select("first", "embedding").limit(size).toPandas()
        index = fit(_unit(np.stack(sample["embedding"].to_numpy())), length["count"], least_cosine, recall)
        found = found.unionByName(_found_links(alike, index, least_cosine, workspace, f"-{length['dims']}"))
    found = workspace.save(found, "found")

    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    roots = components(found.where("a <> b").select("a", "b"), workspace).withColumnRenamed("node", "of")
    joined = classes.join(counts, F.col("first") == F.col("node"), "left").join(roots, F.col("first") == F.col("of"), "left")
    grouped = workspace.save(
        joined.select(
            F.col("embedding").alias("vector"),
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        ),
        "grouped",
    )
    out = rows.join(grouped, F.col("embedding") == F.col("vector"), "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
