"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each.

The documents of a source are the leaves of its tree, in order of doc_id, and the
sources' roots are the leaves of the tree above. Every node is the SHA-256 of up to
three neighbours. A document's proof, its witness, holds the neighbours it meets on
the way to the root, so whoever knows the root can check a single document without
the others.

Trees are built from aligned blocks of leaves. Nodes are appended one by one; an open
subtree carries the partial witnesses of its leaves, and each time a run of neighbours
is complete they grow by one step. A block's root is then appended to the tree of
blocks in the same way, and the witness it gets there is passed down to the block's
leaves. So a source of any size is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placement_analytics.llm.workspace import Workspace

# Neighbours that make one node of the level above, and leaves of a block: a power of them.
RUN = 3
BLOCK = RUN**7
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_WITNESSED = "tree string, place long, doc_id long, copy int, leaf string, witness binary, subroot string, root string"


def digest_of(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class WitnessTree:
    """A tree to which nodes are appended, and which keeps the witnesses of all nodes up to date.

    A witness is a list of steps, one per level: two bytes with the number of
    neighbours before and after, then their digests.
    """

    def __init__(self) -> None:
        # Per level, the open run: digests of its nodes and the witnesses below each.
        self.runs: list[list[tuple[str, list[bytearray]]]] = [[]]

    def append(self, digest: str, witness: bytearray) -> None:
        self._add(0, (digest, [witness]))

    def _add(self, level: int, node: tuple[str, list[bytearray]]) -> None:
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append(node)
        if len(self.runs[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [bytes.fromhex(digest) for digest, _ in run]
        for i, (_, witnesses) in enumerate(run):
            step = bytes([i, len(run) - 1 - i]) + b"".join(digests[:i] + digests[i + 1 :])
            for witness in witnesses:
                witness += step
        self._add(level + 1, (digest_of("".join(digest for digest, _ in run)), [w for _, witnesses in run for w in witnesses]))

    def close(self, height: int) -> str:
        """Complete all open runs below ``height`` and return the one node there."""
        for level in range(height):
            if self.runs[level]:
                self._complete(level)
        ((root, _),) = self.runs[height]
        return root


def _height(size: int, block: int) -> int:
    """Levels within a block of a tree of ``size`` nodes: all of a small tree, else those of a full block."""
    height = 0
    while RUN**height < min(size, block):
        height += 1
    return height


def _blocks(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Rows with equal values in their first ``keys`` columns, which stand together."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    return groupby(rows, itemgetter(*range(keys)))


def _table(rows: list[tuple], names: Sequence[str], types: Sequence[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((),) * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=list(names))


def _close_blocks(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """The root of every block, as a node of the level above."""
    names, types = ("tree", "place", "size", "digest"), (pa.string(), pa.int64(), pa.int64(), pa.string())
    found = []
    for (tree, place), rows in _blocks(batches, 2):
        nodes = WitnessTree()
        for *_, size, digest in rows:
            nodes._add(0, (digest, []))
        found.append((tree, place, -(-size // block), nodes.close(_height(size, block))))
        if len(found) >= 10_000:
            yield _table(found, names, types)
            found = []
    yield _table(found, names, types)


def _hand_down(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """The witnesses of a block's nodes, with that of the block itself behind them.

    The first row of each block brings the block's own witness.
    """
    names = ("tree", "place", "doc_id", "copy", "leaf", "witness", "subroot", "root")
    types = (pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.binary(), pa.string(), pa.string())
    for (tree, _block), rows in _blocks(batches, 2):
        *_, above, subroot, root = next(rows)
        nodes, members = WitnessTree(), []
        for _, _, place, size, digest, doc_id, copy, *_ in rows:
            witness = bytearray()
            nodes.append(digest, witness)
            members.append((place, doc_id, copy, digest, witness))
        nodes.close(_height(size, block))
        found = [(tree, place, doc_id, copy, digest, bytes(witness + above), subroot, root) for place, doc_id, copy, digest, witness in members]
        yield _table(found, names, types)


def _placed(nodes: DataFrame, workspace: Workspace, name: str, *order: str) -> DataFrame:
    """``nodes`` with their place in their tree and its size, for trees of any size.

    Rows are sorted over all tasks; what each task holds of a tree gives the place
    of its first row there.
    """
    row = F.monotonically_increasing_id()
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", row)
    ordered = workspace.save(ordered.withColumn("task", F.shiftright("row", 33)), name)
    held = ordered.groupBy("tree", "task").agg(F.count("*").alias("held"), F.min("row").alias("first_row"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = held.select("tree", "task", "first_row", F.coalesce(before, F.lit(0)).alias("before"), F.sum("held").over(tree).alias("size"))
    place = F.col("before") + F.col("row") - F.col("first_row")
    return ordered.join(starts, ["tree", "task"]).select(*nodes.columns, place.alias("place"), "size")


def _levels(nodes: DataFrame, workspace: Workspace, name: str, block: int) -> list[DataFrame]:
    """Each tree's nodes, then the roots of their blocks, and so on until every tree is one node."""
    levels = [workspace.save(nodes, f"{name}-0")]
    most = levels[0].agg(F.max("size")).first()[0] or 0
    while most > 1:
        rows = levels[-1].select("tree", F.expr(f"place div {block}").alias("block"), "place", "size", "digest")
        rows = rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
        roots = rows.mapInArrow(partial(_close_blocks, block=block), "tree string, place long, size long, digest string")
        roots = roots.select("*", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("int").alias("copy"))
        levels.append(workspace.save(roots, f"{name}-{len(levels)}"))
        most = -(-most // block)
    return levels


def _witnesses(levels: Sequence[DataFrame], tops: DataFrame, block: int) -> DataFrame:
    """Witnesses of the first level's nodes; ``tops`` brings those of the trees' roots, with ``subroot`` and ``root``."""
    above = tops.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(levels[:-1]):
        heads = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "witness", "subroot", "root")
        rows = nodes.withColumn("block", F.expr(f"place div {block}")).unionByName(heads, allowMissingColumns=True)
        rows = rows.select("tree", "block", "place", "size", "digest", "doc_id", "copy", "witness", "subroot", "root")
        rows = rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
        above = rows.mapInArrow(partial(_hand_down, block=block), _WITNESSED)
    if len(levels) == 1:
        above = levels[0].withColumnRenamed("digest", "leaf").join(tops, "tree")
    return above


def _leaf(columns: Sequence[str]) -> Column:
    """Digest of a row: each value with its length in bytes in front, so that no two rows read the same; null as a dash."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)).cast("binary"), 256)


def _leaves(documents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Digest of every row. Rows that repeat a doc_id are told apart by ``copy``, in order of their digests."""
    rows = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), _leaf(columns).alias("digest"))
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("digest"))
    return rows.withColumn("copy", copy)


def build(documents: DataFrame, columns: Sequence[str] = COLUMNS, block: int = BLOCK) -> DataFrame:
    """The manifest of ``documents``: ``doc_id``, ``copy``, ``leaf``, ``witness``, ``subroot`` and ``root`` per row.

    ``columns`` are what a leaf covers; others are ignored. A null source is a source
    of its own, the first; a null doc_id comes first in its source. Nulls, empty and
    very long texts are leaves like any other, and repeated rows are each a leaf. An
    empty table has an empty manifest. ``block``, a power of three, is how many leaves
    one step of a task takes; the manifest does not depend on it.
    """
    workspace = Workspace(documents.sparkSession)
    # Sources by the bytes of their names, null first.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = workspace.save(_leaves(documents, columns).withColumn("tree", tree).drop("source"), "leaves")
    of_sources = _levels(_placed(leaves, workspace, "ordered", "doc_id", "digest"), workspace, "source", block)
    # One row per source; together they are the leaves of the tree above.
    subroots = of_sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest", "doc_id", "copy")
    sources = workspace.save(_placed(subroots, workspace, "subroots", "source"), "sources")
    top = _levels(sources.drop("source"), workspace, "top", block)
    root = top[-1].select("tree", F.lit(b"").alias("witness"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    of_roots = _witnesses(top, root, block).select("place", F.col("leaf").alias("subroot"), "witness", "root")
    tops = sources.select("place", F.col("source").alias("tree")).join(of_roots, "place").drop("place")
    return _witnesses(of_sources, tops, block).select("doc_id", "copy", "leaf", "witness", "subroot", "root")


def _steps(witness: bytes) -> Iterator[tuple[str, str]]:
    """Digests before and after, level by level."""
    at = 0
    while at < len(witness):
        middle = at + 2 + 32 * witness[at]
        end = middle + 32 * witness[at + 1]
        yield witness[at + 2 : middle].hex(), witness[middle:end].hex()
        at = end


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        proofs, folded = [], []
        for digest, witness in zip(*(column.to_pylist() for column in batch.columns[-2:])):
            steps = None if witness is None else list(_steps(witness))
            for before, after in steps or ():
                digest = digest_of(before + digest + after)
            folded.append(None if steps is None else digest)
            proofs.append(None if steps is None else digest_of("".join(chain.from_iterable(steps))))
        columns = [*batch.columns[:-2], pa.array(proofs, pa.string()), pa.array(folded, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def verify(documents: DataFrame, manifest: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Check every row of ``documents`` against a manifest of how they should be.

    Returns ``doc_id``, the ``leaf``, ``subroot`` and ``root`` that the manifest
    holds, ``proof_sha256`` (digest of the witness), ``folded_root`` (the root that
    follows from the row as it is now) and ``verified``. A row that the manifest does
    not hold is not verified and has nulls. Rows that repeat a doc_id are compared
    with the leaves of that id in the order of their digests.
    """
    expected = manifest.withColumnsRenamed({"doc_id": "of_doc", "copy": "of_copy"})
    found = _leaves(documents, columns).drop("source")
    joined = found.join(expected, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("copy") == F.col("of_copy")), "left")
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    folded = joined.select("doc_id", "leaf", "subroot", "root", "digest", "witness").mapInArrow(_fold, schema)
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
