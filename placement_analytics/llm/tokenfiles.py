"""Token ids of a corpus in compact files, with canonical Huffman codes.

The code is made from the id counts of the whole corpus and limited in length,
so that decoding is one table look-up per id. A file is a Parquet table in
ascending doc_id order with one coded document per row. Inside a document every
block of ids can be decoded on its own from its bit offset, which is stored as a
checkpoint; decoding advances through all blocks of a batch together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placement_analytics.llm.packing import END_ID, slices
from placement_analytics.llm.tokens import worker_encoder
from placement_analytics.llm.workspace import Workspace

LONGEST_CODE = 18
BLOCK_IDS = 256
_DECODED_BYTES = 2_000_000
# Texts counted together; each count is as long as the vocabulary.
_COUNTED_TEXTS = 64


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Code length of every id, 0 for unused ones, by merging packages of rare ids level by level."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids do not fit codes of {longest} bits")
    if len(used) == 1:
        lengths[used] = 1
    if len(used) < 2:
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.int64)
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(longest):
        items = np.concatenate([single, packages])
        by_weight = np.argsort(items, kind="stable")
        levels.append(by_weight < len(single))
        merged = items[by_weight]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    # An id's code is as long as the number of levels whose cheapest items include it.
    taken = 2 * len(single) - 2
    for is_single in reversed(levels):
        singles = int(is_single[:taken].sum())
        lengths[order[:singles]] += 1
        taken = 2 * (taken - singles)
    return lengths


@dataclass
class Code:
    """Canonical code: codes of one length are consecutive numbers in the order of their ids."""

    lengths: np.ndarray

    def __post_init__(self) -> None:
        order = np.lexsort((np.arange(len(self.lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        spans = np.int64(1) << (LONGEST_CODE - self.lengths[order].astype(np.int64))
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[order] = starts >> (LONGEST_CODE - self.lengths[order].astype(np.int64))
        self.table = np.zeros(1 << LONGEST_CODE, np.uint32)
        self.table[: spans.sum()] = np.repeat(order, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Coded bits in whole 32-bit words, and the bit offset of every block."""
        lengths = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        word, shift = starts >> 5, (64 - (starts & 31) - lengths).astype(np.uint64)
        bits = self.codes[ids] << shift
        size = int(ends[-1] >> 5) + 2
        # Codes never overlap, so adding them sets the same bits as joining them would; sums stay below 2**32.
        words = np.bincount(word, (bits >> np.uint64(32)).astype(np.float64), size) + np.bincount(word + 1, (bits & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        return words.astype("<u4").tobytes(), starts[::BLOCK_IDS]

    def decode(self, coded: np.ndarray, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Ids of blocks that start at bit ``offsets`` of ``coded`` (32-bit words) and hold ``sizes`` ids, one after another."""
        order = np.argsort(-sizes, kind="stable")
        first, at = (np.cumsum(sizes) - sizes)[order], offsets[order].astype(np.int64)
        running = -sizes[order]
        ids = np.empty(int(sizes.sum()), "<u4")
        wide = coded.astype(np.uint64)
        for step in range(int(sizes.max(initial=0))):
            n = int(np.searchsorted(running, -step))
            here = at[:n] >> 5
            window = (wide[here] << np.uint64(32)) | wide[here + 1]
            found = self.table[(window >> (64 - LONGEST_CODE - (at[:n] & 31)).astype(np.uint64)) & np.uint64((1 << LONGEST_CODE) - 1)]
            ids[first[:n] + step] = found
            at[:n] += self.lengths[found]
        return ids


def _encode_texts(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(tokenizer_file, END_ID)
    for batch in batches:
        for part, texts in slices(batch, 1):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(encoder.encode(texts), pa.binary())], names=["doc_id", "ids"])


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for first in range(0, batch.num_rows, _COUNTED_TEXTS):
            own = np.bincount(np.frombuffer(b"".join(batch.column(0).slice(first, _COUNTED_TEXTS).to_pylist()), "<u4"))
            if len(own) > len(counts):
                own, counts = counts, own
            counts[: len(own)] += own
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])


def _encode_ids(batches: Iterator[pa.RecordBatch], lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    code = Code(lengths)
    for batch in batches:
        rows = []
        for cell in batch.column(1):
            ids = np.frombuffer(cell.as_buffer(), "<u4")
            coded, offsets = code.encode(ids)
            rows.append((len(ids), offsets.astype("<i8").tobytes(), coded))
        types = (pa.int64(), pa.binary(), pa.binary())
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_tokens", "checkpoints", "coded"])


def _add_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the number of ids that stand before each document in its file."""
    total = 0
    for batch in batches:
        ends = total + np.cumsum(batch.column(1).to_numpy())
        yield batch.append_column("before", pa.array(ends - batch.column(1).to_numpy()))
        total = int(ends[-1]) if len(ends) else total


def _decode_batches(batches: Iterator[pa.RecordBatch], lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    code = Code(lengths)

    def decoded(rows: pa.RecordBatch) -> pa.RecordBatch:
        coded = [np.frombuffer(c.as_buffer(), "<u4") for c in rows.column(3)]
        offsets = [np.frombuffer(c.as_buffer(), "<i8") for c in rows.column(2)]
        tokens = rows.column(1).to_numpy()
        before = (np.cumsum([len(c) for c in coded]) - [len(c) for c in coded]) * 32
        starts = np.concatenate([o + b for o, b in zip(offsets, before)])
        sizes = np.concatenate([np.minimum(BLOCK_IDS, n - BLOCK_IDS * np.arange(len(o))) for n, o in zip(tokens, offsets)])
        ids = code.decode(np.concatenate(coded), starts, sizes)
        ends = np.cumsum(tokens)
        texts = [ids[b - n : b].tobytes() for n, b in zip(tokens, ends)]
        columns = [rows.column(0), rows.column(1), pa.array(texts, pa.binary()), rows.column(4), rows.column(5)]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids", "before", "file"])

    for batch in batches:
        first, size = 0, 0
        for i, cell in enumerate(batch.column(3)):
            size += len(cell.as_buffer())
            if size > _DECODED_BYTES or i == batch.num_rows - 1:
                yield decoded(batch.slice(first, i + 1 - first))
                first, size = i + 1, 0


def write(documents: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode every text (null: empty) with an end id behind it, and write the ids to ``path``.

    ``path``/code holds the code lengths and ``path``/ids the coded documents in
    ascending doc_id order over the files, null first.
    """
    workspace = Workspace(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded = rows.mapInArrow(partial(_encode_texts, tokenizer_file=tokenizer_file), "doc_id long, ids binary")
    tokens = workspace.save(encoded, "tokens", compression="zstd")
    # At most one row per id of the vocabulary.
    counts = tokens.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    of_id = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    of_id[counts["id"]] = counts["n"]
    lengths = code_lengths(of_id)
    schema = "doc_id long, n_tokens long, checkpoints binary, coded binary"
    # Ordering reads its input twice, first to find the ranges; coding is done before.
    coded = workspace.save(tokens.mapInArrow(partial(_encode_ids, lengths=lengths), schema), "coded")
    workspace.drop("tokens")
    ordered = coded.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(_add_starts, f"{schema}, before long")
    ordered.withColumn("file", F.spark_partition_id()).write.parquet(f"{path}/ids")
    documents.sparkSession.range(1).select(F.lit(lengths.tobytes()).alias("lengths")).write.parquet(f"{path}/code")
    workspace.drop("coded")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Documents in files written by :func:`write`: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it, ``ids`` are
    little-endian unsigned 32-bit numbers.
    """
    lengths = np.frombuffer(bytes(spark.read.parquet(f"{path}/code").first()["lengths"]), np.uint8)
    rows = spark.read.schema("doc_id long, n_tokens long, checkpoints binary, coded binary, before long, file int").parquet(f"{path}/ids")
    decoded = rows.mapInArrow(partial(_decode_batches, lengths=lengths), "doc_id long, n_tokens long, ids binary, before long, file int")
    # One row per file gives the ids of all files in front of it.
    sums = rows.groupBy(F.col("file").alias("of_file")).agg(F.sum("n_tokens").alias("tokens"))
    earlier = F.sum("tokens").over(Window.orderBy("of_file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = F.broadcast(sums.select("of_file", F.coalesce(earlier, F.lit(0)).alias("offset")))
    joined = decoded.join(offsets, F.col("file") == F.col("of_file"))
    return joined.select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids")
