"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints link when few of their 64 bits differ. To find links without
comparing all pairs, every fingerprint emits the variants of itself within
half the allowed distance: two linked fingerprints then meet at a common
variant in the middle. When the distance is odd, one differing bit is left
over; it is absorbed by blanking a third of the bits in turn, because one of
the three blanks always covers a differing bit. Variants are shuffled by value
and the fingerprints that meet at one are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from placement_analytics.llm.graph import components, star_links
from placement_analytics.llm.workspace import Workspace

BITS = 64
BLANKS = 3
HASH_SEED = 42

# Bits set in each byte value, by position from the lowest.
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a text as an unsigned number; 0 when it has no word.

    ASCII letters are lower-cased; words are runs of anything but ASCII white
    space. Every shingle counts as often as it occurs; a text shorter than a
    shingle is one shingle. A bit is set when over half the hashes set it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    counts = [np.bincount(columns[:, i], minlength=256) @ _BYTE_BITS for i in range(8)]
    bits = np.concatenate(counts) * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), dtype=np.uint64, count=batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "print"])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's bits as a signed long) of every row."""
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words), "doc_id long, print long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def variants(max_bits: int) -> list[tuple[int, int]]:
    """(kept bits, flipped bits) of every variant of a fingerprint, as signed longs."""
    everything = (1 << BITS) - 1
    if max_bits % 2:
        edges = [BITS * i // BLANKS for i in range(BLANKS + 1)]
        kept = [everything ^ ((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    else:
        kept = [everything]
    out = []
    for keep in kept:
        places = [i for i in range(BITS) if keep >> i & 1]
        for n in range(max_bits // 2 + 1):
            out += [(_signed(keep), _signed(sum(1 << i for i in flips))) for flips in combinations(places, n)]
    return out


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints that share a key; ``keys`` are sorted."""
    left, right, pending = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    # Counting bits of a signed number would count those of its absolute value.
    bits = prints.view(np.uint64)
    at, step = np.arange(len(keys)), 1
    while len(at):
        at = at[: np.searchsorted(at, len(keys) - step)]
        at = at[keys[at + step] == keys[at]]
        close = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= max_bits]
        left.append(prints[close])
        right.append(prints[close + step])
        pending += len(close)
        if pending > 1_000_000:
            a, b = star_links(np.concatenate(left), np.concatenate(right))
            left, right, pending = [a], [b], 0
        step += 1
    return star_links(np.concatenate(left), np.concatenate(right))


def _verify_batches(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints at the same variant; rows come sorted by variant."""

    def verified(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = _links(keys, prints, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    keys = prints = np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy()])
        # The last variant may go on in the next batch.
        whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        yield verified(keys[:whole], prints[:whole])
        keys, prints = keys[whole:], prints[whole:]
    yield verified(keys, prints)


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints differing in at most ``max_bits`` bits.

    The fingerprints that meet at one variant are connected by one link each,
    not by all their pairs. They agree on all but a third of their bits up to
    the flips, which bounds how many distinct ones can meet.
    """
    keys = F.array(*(F.col("print").bitwiseAND(F.lit(keep)).bitwiseXOR(F.lit(flip)) for keep, flip in variants(max_bits)))
    emitted = prints.select(F.explode(keys).alias("variant"), "print")
    met = emitted.repartition("variant").sortWithinPartitions("variant", "print")
    return met.mapInArrow(partial(_verify_batches, max_bits=max_bits), "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id``, the smallest doc_id reachable over links. Null and empty
    texts have fingerprint zero and link like any other. Rows that repeat a
    doc_id each give a row; a null doc_id is never the smallest unless its
    group has no other.
    """
    workspace = Workspace(documents.sparkSession)
    prints = workspace.save(fingerprints(documents, shingle_words), "prints")
    distinct = workspace.save(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct")
    roots = components(fingerprint_links(distinct.select("print"), max_bits), workspace)
    rooted = workspace.save(
        distinct.join(roots, distinct.print == roots.node, "left").select("print", "first", F.coalesce("component", "print").alias("root")), "rooted"
    )
    smallest = workspace.save(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "smallest")
    groups = workspace.save(rooted.join(smallest, "root").select("print", "component_id"), "groups")
    return prints.join(groups, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays.

    Rows that repeat a doc_id are one document and stay or go together.
    """
    groups = near_duplicates(documents, shingle_words, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
