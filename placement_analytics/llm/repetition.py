"""Runs of repeated words: places where a text says the same thing over and over.

A run of period q repeats every q-th word for at least four periods. Shifted by q, it
overlaps itself by at least three periods, so any piece of that length comes again q
words later. Pieces are therefore indexed by lengths that suit periods of 1, 2-3, 4-7
and so on. Two neighbouring places of one piece lie on a diagonal, a shift of the text
against itself, and the run follows by walking the diagonal both ways until the words
differ. For every shift a table holds how far it has been walked, so the many pieces of
one run cost a single walk.

Pieces long enough to hold a whole period cannot recur sooner than the shortest period,
so every run is found from neighbouring places alone and no other pairs are needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Periods and words that make a run.
LEAST_PERIODS = 4
LEAST_WORDS = 6

# Characters of text whose words are indexed together.
_TOGETHER = 4_000_000

RUNS = "array<struct<start: long, length: long, period: long>>"


def _names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair, equal for equal pairs; -1 where it occurs once or a half does."""
    whole = (left >= 0) & (right >= 0)
    names = np.full(len(left), -1, np.int64)
    codes, _ = pd.factorize(left[whole] * (int(right.max(initial=0)) + 1) + right[whole])
    names[whole] = np.where(np.bincount(codes)[codes] > 1, codes, -1) if len(codes) else codes
    return names


def _longer(names: np.ndarray, shift: int) -> np.ndarray:
    """Names of the pieces that two pieces ``shift`` words apart cover together."""
    return _names(names[: max(len(names) - shift, 0)], names[shift:])


def _neighbours(names: np.ndarray, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of repeated pieces and how far on they come again, if within the given distances."""
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    lag = np.diff(at)
    near = (names[at[1:]] == names[at[:-1]]) & (lag >= shortest) & (lag <= longest)
    return at[:-1][near], lag[near]


def _agreement(one: np.ndarray, other: np.ndarray) -> int:
    """Number of leading words that two stretches share."""
    length, size, done = min(len(one), len(other)), 64, 0
    while done < length:
        differ = one[done : min(done + size, length)] != other[done : min(done + size, length)]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + size, 2 * size
    return length


def _seeds(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and shifts at which pieces come again, for every class of periods."""
    three = _longer(_longer(words, 1), 1)
    yield _neighbours(_longer(three, 2), 1, 1)
    names, period = _longer(three, 3), 2
    while (names >= 0).any():
        yield _neighbours(names, period, 2 * period - 1)
        names, period = _longer(names, 3 * period), 2 * period


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs in a series of non-negative numbers, by start and period."""
    runs = []
    for places, lags in _seeds(words):
        # Furthest place that each shift has been walked to.
        walked: dict[int, int] = {}
        for at, lag in sorted(zip(places.tolist(), lags.tolist())):
            if at < walked.get(lag, 0):
                continue
            end = at + _agreement(words[at:], words[at + lag :])
            start = at - _agreement(words[:at][::-1], words[: at + lag][::-1])
            walked[lag] = end
            length = end + lag - start
            if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                runs.append((start, length, lag))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _runs_of_texts(texts: list[str | None]) -> Iterator[tuple[list[dict[str, int]], str]]:
    # Bytes split at exactly the six characters that separate words here.
    words = [(text or "").encode().split() for text in texts]
    ends = np.cumsum([0, *map(len, words)])
    codes, known = pd.factorize(np.array([w for own in words for w in own] + [b""], object)[:-1])
    # The same word counts as another one in each text, so nothing is found across texts.
    codes = codes + np.repeat(np.arange(len(texts)), np.diff(ends)) * max(len(known), 1)
    runs = find_runs(pd.factorize(codes)[0].astype(np.int64))
    starts = np.array([run[0] for run in runs], np.int64)
    first = np.searchsorted(starts, ends)
    for text, own in enumerate(words):
        kept, found = np.ones(len(own), bool), []
        for start, length, period in runs[first[text] : first[text + 1]]:
            start -= int(ends[text])
            kept[start + period : start + length] = False
            found.append({"start": start, "length": length, "period": period})
        yield found, b" ".join(own if kept.all() else [own[i] for i in np.flatnonzero(kept)]).decode()


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    whole = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        sizes = np.cumsum(batch.column(2).to_numpy(zero_copy_only=False)) // _TOGETHER
        for part in np.unique(sizes):
            first, last = np.searchsorted(sizes, [part, part + 1])
            rows = batch.slice(first, last - first)
            found = list(_runs_of_texts(rows.column(1).to_pylist()))
            columns = [rows.column(0), pa.array([f[0] for f in found], whole), pa.array([f[1] for f in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])


def collapse_repetition(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in every text, and the text with each run cut to its first period.

    Returns ``doc_id``, ``runs`` (``start`` and ``length`` in words, ``period``; by
    start, then period) and ``collapsed`` (the words left, with single spaces), one row
    per document; other columns are ignored and repeated rows stay. Null and empty texts
    have no runs and collapse to an empty text. Texts of any length are searched whole,
    and time grows with their length, however repetitive they are.
    """
    rows = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size")
    )
    return rows.mapInArrow(_collapse, f"doc_id long, runs {RUNS}, collapsed string")
