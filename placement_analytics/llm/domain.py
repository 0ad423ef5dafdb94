"""How much a text reads like a target domain, by cross-entropy difference.

Two n-gram models over the letters of texts, alike in order, smoothing and
vocabulary, are counted in one pass: one over the texts of the target domain,
one over the whole corpus as background. A text's score is the mean difference
of their losses per letter; the lower, the closer the text is to the target.

Every n-gram is counted under its own key, so the models are tables that grow
with the corpus. Texts are handled in blocks: a block lists the n-grams it holds
once each, and gets back their losses, not the whole models. Texts move between
machines once, compressed, to meet those losses; which of them belong to the
target domain is sent to where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placement_analytics.llm.packing import slices
from placement_analytics.llm.workspace import Workspace

ORDER = 4
# Weight of the next shorter history, in occurrences of the longer one.
SMOOTHING = 4.0
ALPHABET = 256
_START = "\x02"
# Bits of a letter's code point; the three letters of the longest history fill a long.
_BITS = 21
# Letters in a block; each takes about 60 bytes while it is handled.
BLOCK_CHARS = 3_000_000
_BLOCKS = "block long, doc_ids array<long>, texts binary"
_COUNTED = "block long, number int, history long, letter int, everything long, target long"


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of the n-gram that ends at every letter, each n-gram's history and last letter, and the letters per text.

    N-grams are numbered as they first occur. Every text starts with marks, so
    none reaches from one text into another.
    """
    before = ORDER - 1
    marked = [_START * before + (t or "").lower() for t in texts]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    letters = np.ones(len(codes), bool)
    letters[((np.cumsum(sizes) - sizes)[:, None] + np.arange(before)).ravel()] = False
    history = np.zeros(len(codes) - before, np.int64)
    for i in range(before):
        history = history << _BITS | codes[i : i - before]
    of, histories = pd.factorize(history[letters[before:]])
    numbers, pairs = pd.factorize(of << _BITS | codes[letters])
    return numbers, histories[pairs >> _BITS], pairs & (1 << _BITS) - 1, sizes - before


def _packed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _unpacked(packed: pa.BinaryScalar) -> list[str | None]:
    return pa.ipc.open_stream(packed.as_buffer()).read_all().column(0).to_pylist()


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block, with the ids of its documents and their compressed texts."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part, _ in slices(batch, 1, BLOCK_CHARS):
            ids = pa.array([part.column(0).to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([block]), ids, pa.array([_packed(part.select([1]))])], names=["block", "doc_ids", "texts"])
            block += 1


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every block a row per n-gram with its counts, over all texts and over those at the places in the target domain."""
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    names = [column.split()[0] for column in _COUNTED.split(", ")]
    for batch in batches:
        for block, packed, places in zip(*batch.columns):
            numbers, histories, letters, sizes = _grams(_unpacked(packed))
            in_target = np.zeros(len(sizes), bool)
            in_target[places.as_py() or []] = True
            n = len(histories)
            counts = [np.bincount(of, minlength=n) for of in (numbers, numbers[np.repeat(in_target, sizes)])]
            columns = [np.full(n, block.as_py()), np.arange(n), histories, letters, *counts]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _score_block(block: pa.Table, known: pa.Table) -> pa.Table:
    """Mean loss per letter of every text of a block under both models, from the losses of its n-grams."""
    out = []
    for doc_ids, packed in zip(block["doc_ids"], block["texts"]):
        numbers, histories, _, sizes = _grams(_unpacked(packed))
        ends, means = np.cumsum(sizes), []
        for model in ("target_loss", "background_loss"):
            losses = np.zeros(len(histories))
            losses[known["number"].to_numpy()] = known[model].to_numpy()
            sums = np.concatenate([[0.0], np.cumsum(losses[numbers])])
            means.append((sums[ends] - sums[ends - sizes]) / np.maximum(sizes, 1))
        out.append(pa.table([doc_ids.values, pa.array(sizes), *map(pa.array, means)], names=["doc_id", "letters", "target_loss", "background_loss"]))
    return pa.concat_tables(out)


def _losses(counts: DataFrame) -> DataFrame:
    """``history``, ``letter`` and the loss of the letter after that history under both models.

    ``counts`` has one row per n-gram of the full order. Those of shorter ones are
    sums of them, as every letter ends one n-gram of each order.
    """
    size = counts.agg(F.sum("everything").alias("everything"), F.sum("target").alias("target")).first()
    scale = {"everything": (size["target"] or 0) / (size["everything"] or 1), "target": 1.0}
    chances = None
    for n in range(1, ORDER + 1):
        history = F.col("history").bitwiseAND(F.lit((1 << _BITS * (n - 1)) - 1).cast("long"))
        level = counts.groupBy(history.alias("history"), "letter").agg(*(F.sum(c).alias(c) for c in scale)) if n < ORDER else counts
        level = level.withColumns({f"{c}_before": F.sum(c).over(Window.partitionBy("history")) for c in scale})
        if chances is None:
            level = level.withColumns({f"{c}_shorter": F.lit(1 / ALPHABET) for c in scale})
        else:
            shorter = chances.select(F.col("history").alias("end"), F.col("letter").alias("last"), *(F.col(c).alias(f"{c}_shorter") for c in scale))
            end = F.col("history").bitwiseAND(F.lit((1 << _BITS * (n - 2)) - 1).cast("long"))
            level = level.join(shorter, (end == F.col("end")) & (F.col("letter") == F.col("last")))
        chance = {c: (F.col(c) * by + SMOOTHING * F.col(f"{c}_shorter")) / (F.col(f"{c}_before") * by + SMOOTHING) for c, by in scale.items()}
        chances = level.select("history", "letter", *(of.alias(c) for c, of in chance.items()))
    return chances.select("history", "letter", (-F.ln("target")).alias("target_loss"), (-F.ln("everything")).alias("background_loss"))


def score(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Losses of every document, and their difference.

    ``target`` holds the ``doc_id`` of the documents that make up the target
    domain. Returns ``doc_id``, ``letters``, ``target_loss``,
    ``background_loss`` (both per letter) and ``score``, their difference: below
    0 the text is closer to the target than the corpus is. Background counts are
    scaled to the size of the target's, so smoothing weighs alike in both. Null
    and empty texts score 0, and so does every text when no document is in the
    target domain.
    """
    workspace = Workspace(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = workspace.save(rows.mapInArrow(_pack_batches, _BLOCKS), "blocks")
    ids = target.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    members = blocks.select("block", F.posexplode("doc_ids").alias("place", "doc_id")).join(ids, "doc_id")
    # Four bytes per document of the target domain, so that the texts need not move.
    places = F.broadcast(members.groupBy("block").agg(F.collect_list("place").alias("places")))
    marked = blocks.join(places, "block", "left").select("block", "texts", "places")
    grams = workspace.save(marked.mapInArrow(_count_blocks, _COUNTED), "counted")
    counts = grams.groupBy("history", "letter").agg(F.sum("everything").alias("everything"), F.sum("target").alias("target"))
    losses = _losses(workspace.save(counts, "counts"))
    known = grams.select("block", "number", "history", "letter").join(losses, ["history", "letter"]).select("block", "number", "target_loss", "background_loss")
    scored = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_score_block, "doc_id long, letters long, target_loss double, background_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))
