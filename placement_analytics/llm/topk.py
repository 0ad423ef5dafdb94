"""Exact top-k inner products over an impact-ordered index.

Vectors are turned into integers. Each block of vectors keeps one posting list
per dimension, ordered by value and cut into segments. A query reads the
segments of all dimensions by descending impact (its own component times the
best value in the segment) and adds up what each vector is known to score. From
the best and the worst that the unread segments can still add follows which
vectors may belong to the best k. The query stops once those are few, and they
are scored exactly; no other vector can belong, however early it stops.

Queries meet the index block by block, so neither side is ever held whole.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placement_analytics.llm.vectors import is_finite, matrix
from placement_analytics.llm.workspace import Workspace

SCALE = 1024
SEGMENTS = 8
# Rows of the index, and queries, that meet in one task's block.
BLOCK_ROWS = 32768
# Share of all segments read between two looks at the bounds.
READ_SHARE = 0.25
# A query stops reading when this share of a block may still belong to its best.
OPEN_SHARE = 0.02


class ImpactIndex:
    """Posting lists of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.values = ids, values
        self.rows = np.argsort(values, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(values.T, self.rows, axis=1)
        low, high = self.sorted[:, :1], self.sorted[:, -1:]
        # Segments of equal value range; a posting's segment follows from its value.
        self.segment = ((values - low.T) * SEGMENTS // (high.T - low.T + 1)).astype(np.int8)
        held = np.stack([np.bincount(s, minlength=SEGMENTS) for s in self.segment.T])
        self.ends = np.cumsum(held, axis=1)
        self.starts = self.ends - held

    def best(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but the query's own, ties to the smaller id."""
        dims, last = len(query), len(self.ids) - 1
        falling = query < 0
        # Segments in the order each dimension is read: the best for this query first.
        order = np.where(falling[:, None], np.arange(SEGMENTS), np.arange(SEGMENTS)[::-1])
        starts, ends = np.take_along_axis(self.starts, order, 1), np.take_along_axis(self.ends, order, 1)
        first = np.where(falling[:, None], np.minimum(starts, last), np.maximum(ends - 1, 0))
        impact = query[:, None] * np.take_along_axis(self.sorted, first, 1)
        impact = np.minimum.accumulate(impact, axis=1)
        worst = query * np.where(falling, self.sorted[:, -1], self.sorted[:, 0])
        turn = np.argsort(-impact, axis=None, kind="stable")
        place = np.where(falling, self.segment, SEGMENTS - 1 - self.segment)

        score = np.where(self.ids == own_id, np.iinfo(np.int64).min // 4, 0)
        step = max(1, int(len(turn) * READ_SHARE))
        for at in range(0, len(turn), step):
            for d, s in zip(*np.divmod(turn[at : at + step], SEGMENTS)):
                a, b = starts[d, s], ends[d, s]
                score[self.rows[d, a:b]] += query[d] * self.sorted[d, a:b]
            read = np.bincount(turn[: at + step] // SEGMENTS, minlength=dims)
            unread = (place >= read).astype(np.float64)
            most = np.where(read < SEGMENTS, impact[np.arange(dims), np.minimum(read, SEGMENTS - 1)], 0)
            sure = score + unread @ worst
            bar = np.partition(sure, -k)[-k] if len(sure) > k else -np.inf
            possible = np.flatnonzero((score + unread @ most >= bar) & (self.ids != own_id))
            if len(possible) <= max(4 * k, OPEN_SHARE * len(self.ids)):
                break
        exact = self.values[possible] @ query
        top = np.lexsort((self.ids[possible], -exact))[:k]
        return self.ids[possible][top], exact[top]


def _search_block(index: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if index.num_rows and queries.num_rows:
        block = ImpactIndex(index["vec_id"].to_numpy(), matrix(index["values"], np.int64))
        for own_id, query in zip(queries["vec_id"].to_numpy(), matrix(queries["values"], np.int64)):
            ids, scores = block.best(query, own_id, k)
            found.append((np.full(len(ids), own_id), ids, scores))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The k vectors with the highest integer inner product for every query.

    Both tables have ``vec_id`` and ``embedding``; components become
    floor(scale * x). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, ties to the smaller id, fewer rows where fewer vectors exist. A
    query never finds its own id. Vectors that are null or empty or hold null
    or non-finite components take no part, those of different lengths never
    meet, and a repeated id counts once.
    """

    def whole(rows: DataFrame) -> DataFrame:
        usable = rows.where(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")) & (F.size("embedding") > 0))
        values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
        return usable.select(F.col("vec_id").cast("long"), values.alias("values")).dropDuplicates(["vec_id"])

    workspace = Workspace(vectors.sparkSession)
    index, asked = workspace.save(whole(vectors), "index"), workspace.save(whole(queries), "queries")
    index_blocks, query_blocks = (-(-max(t.count(), 1) // BLOCK_ROWS) for t in (index, asked))

    def part(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))

    left = index.select("*", F.size("values").alias("dims"), part(index_blocks).alias("block"), every(query_blocks).alias("turn"))
    right = asked.select("*", F.size("values").alias("dims"), every(index_blocks).alias("block"), part(query_blocks).alias("turn"))
    keys = ["dims", "block", "turn"]
    met = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(partial(_search_block, k=k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
