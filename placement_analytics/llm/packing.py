"""Training sequences that never cross documents.

Each document's token ids are cut into pieces whose lengths are powers of two,
the longest first. Every piece is a sequence of its own, and sequences of equal
length form a bucket, so batches need no padding and attention never reaches
from one document into another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placement_analytics.llm.tokens import worker_encoder

MAX_TOKENS = 4096
END_ID = 2
_ID_BYTES = 4
# Texts encoded at a time, in characters, so that memory does not follow the batch size.
_SLICE_CHARS = 4_000_000


def piece_lengths(tokens: int, longest: int = MAX_TOKENS) -> list[int]:
    """Powers of two that sum to ``tokens``, none above ``longest``, in descending order."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << i for i in reversed(range(longest.bit_length())) if rest >> i & 1]


def slices(batch: pa.RecordBatch, column: int, most_chars: int = _SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Parts of a batch with their texts, a bounded number of characters or a single row each."""
    first, texts, chars = 0, [], 0
    for i, cell in enumerate(batch.column(column)):
        texts.append(cell.as_py())
        chars += len(texts[-1] or "")
        if chars > most_chars:
            yield batch.slice(first, len(texts)), texts
            first, texts, chars = i + 1, [], 0
    if texts:
        yield batch.slice(first, len(texts)), texts


def _pack_batches(batches: Iterator[pa.RecordBatch], tokenizer_file: str, longest: int) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(tokenizer_file, END_ID)
    names = ["doc_id", "start", "length", "doc_tokens", "ids"]
    for batch in batches:
        for part, texts in slices(batch, 1):
            rows: list[tuple] = []
            for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                tokens, start = len(ids) // _ID_BYTES, 0
                for length in piece_lengths(tokens, longest):
                    rows.append((doc_id, start, length, tokens, ids[start * _ID_BYTES : (start + length) * _ID_BYTES]))
                    start += length
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def pack(documents: DataFrame, tokenizer_file: str, longest: int = MAX_TOKENS) -> DataFrame:
    """One row per sequence: a piece of one document, of power-of-two length.

    Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens`` (with the end id), ``ids`` (little-endian
    unsigned 32-bit), ``sequence_id`` (unique) and ``offset`` of the piece in
    its sequence, always 0. A null or empty text is one end id. Rows that
    repeat a document are packed each on its own.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, got {longest}")
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    pieces = rows.mapInArrow(partial(_pack_batches, tokenizer_file=tokenizer_file, longest=longest), schema)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences to one folder per length, so that a loader draws batches of equal lengths."""
    packed.write.partitionBy("length").parquet(path)
