"""Text quality from document statistics, by kernel ridge regression.

A handful of statistics describes each whole text. Random Fourier features
approximate a Gaussian kernel over them, so a linear fit in those features is a
smooth, non-linear one in the statistics. Each task sums its part of the normal
equations, Spark adds the parts, and the driver solves one small system. Scores
become probabilities by isotonic regression on labelled rows that the fit
behind them had not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placement_analytics.llm.columns import fold, free_name
from placement_analytics.llm.workspace import Workspace

FOLDS = 3
HELD_OUT_FOLD = 1
FEATURES = 128
KERNEL_WIDTH = 5.0
RIDGE = 1e-3
CALIBRATION_STEPS = 500

STATISTICS = (
    "log_words",
    "mean_word_length",
    "distinct_words",
    "distinct_lines",
    "log_line_words",
    "upper_letters",
    "digits",
    "sentence_marks",
    "other_marks",
    "words_ending_in_marks",
)

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER, _DIGITS, _SPACES = slice(65, 91), slice(48, 58), [9, 10, 11, 12, 13, 32]
_SENTENCE_MARKS = [ord(c) for c in ".,;:?'\"-()"]


def statistics(text: str | None) -> list[float]:
    """The statistics named in ``STATISTICS``; all 0 for null and for texts of white space alone."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in data.split(b"\n") if line.strip()]
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters = max(1, int(count[_LETTERS].sum()))
    inked = len(data) - int(count[_SPACES].sum())
    digits, marks = int(count[_DIGITS].sum()), int(count[_SENTENCE_MARKS].sum())
    # Bytes that may end a word in a mark: those in front of white space, and the last one.
    ends = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = ends[np.flatnonzero(ends == 32) - 1]
    return [
        np.log1p(len(words)),
        inked / len(words),
        len(set(words)) / len(words) ** 0.9,
        len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)),
        int(count[_UPPER].sum()) / letters,
        digits / inked,
        marks / inked,
        (inked - int(count[_LETTERS].sum()) - digits - marks) / inked,
        float(np.mean(~_LETTERS[ends])),
    ]


def fourier(rows: np.ndarray, mean: np.ndarray, spread: np.ndarray, seed: int = 11) -> np.ndarray:
    """Random Fourier features of standardised statistics, with a constant in front."""
    random = np.random.default_rng(seed)
    directions = random.normal(size=(rows.shape[1], FEATURES)) / KERNEL_WIDTH
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    scaled = np.clip((rows - mean) / spread, -8, 8)
    return np.hstack([np.ones((len(rows), 1)), np.sqrt(2 / FEATURES) * np.cos(scaled @ directions + phases)])


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of statistics."""
        return np.interp(fourier(rows, self.mean, self.spread) @ self.weights, self.raw, self.calibrated)


def _statistics_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return compute(text.cast("string"))


def _sum_batches(batches: Iterator[pa.RecordBatch], mean: np.ndarray, spread: np.ndarray) -> Iterator[pa.RecordBatch]:
    """This task's part of the normal equations, per half of the training rows, one row per matrix entry."""
    size = FEATURES + 1
    upper = np.triu_indices(size)
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        z = fourier(np.stack(batch.column(0).to_numpy(zero_copy_only=False)), mean, spread)
        labels, halves = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        for half in np.unique(halves):
            own, y = z[halves == half], labels[halves == half]
            part = np.concatenate([(own.T @ own)[upper], own.T @ y, [len(y)]])
            sums[int(half)] = sums.get(int(half), 0) + part
    for half, values in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(values), half, np.int64)), pa.array(np.arange(len(values))), pa.array(values)], names=["half", "entry", "value"]
        )


def _solve(sums: np.ndarray) -> np.ndarray:
    size = FEATURES + 1
    entries = size * (size + 1) // 2
    gram = np.zeros((size, size))
    gram[np.triu_indices(size)] = sums[:entries]
    gram = np.triu(gram) + np.triu(gram, 1).T
    rows = max(sums[-1], 1.0)
    return np.linalg.solve(gram / rows + RIDGE * np.eye(size), sums[entries : entries + size] / rows)


def isotonic(good: np.ndarray, all_rows: np.ndarray) -> np.ndarray:
    """Non-decreasing shares that fit ``good / all_rows`` best, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for hits, rows in zip(good, all_rows):
        pools.append([hits, rows, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            hits, rows, steps = pools.pop()
            pools[-1] = [pools[-1][0] + hits, pools[-1][1] + rows, pools[-1][2] + steps]
    return np.repeat([p[0] / p[1] for p in pools], [int(p[2]) for p in pools])


def _score_batches(batches: Iterator[pa.RecordBatch], mean: np.ndarray, spread: np.ndarray, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of the calibration histogram: each half scored by the fit to the other half."""
    for batch in batches:
        if batch.num_rows:
            z = fourier(np.stack(batch.column(0).to_numpy(zero_copy_only=False)), mean, spread)
            raw = np.einsum("ij,ij->i", z, weights[1 - batch.column(2).to_numpy()])
            steps = np.clip(np.round(raw * CALIBRATION_STEPS), -CALIBRATION_STEPS, 2 * CALIBRATION_STEPS)
            yield pa.RecordBatch.from_arrays([pa.array(steps.astype(np.int64)), batch.column(1)], names=["step", "label"])


def train(described: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit to all rows of ``described`` (``doc_id``, ``statistics``) that ``labels`` marks, outside the held-out fold.

    What reaches the driver has a fixed size: means, one matrix per half of the
    training rows, and a histogram of scores. Without labels every score is 0.5.
    """
    each = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = described.agg(*(F.avg(c).alias(f"m{i}") for i, c in enumerate(each)), *(F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(each))).first()
    mean, spread = np.array([v or 0.0 for v in moments], float).reshape(2, -1)
    spread = np.maximum(spread, 1e-3)

    marks = labels.where(F.col("quality").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("of")).agg(F.max("quality").cast("double").alias("label"))
    marks = marks.where(fold(F.col("of"), FOLDS) != HELD_OUT_FOLD)
    half = (fold(F.col("of"), FOLDS) > HELD_OUT_FOLD).cast("long")
    rows = described.join(marks, F.col("doc_id") == F.col("of")).select("statistics", "label", half.alias("half"))

    parts = rows.mapInArrow(partial(_sum_batches, mean=mean, spread=spread), "half long, entry long, value double")
    sums = parts.groupBy("half", "entry").agg(F.sum("value").alias("value")).toPandas()
    size = FEATURES + 1
    halves = np.zeros((2, size * (size + 1) // 2 + size + 1))
    halves[sums["half"], sums["entry"]] = sums["value"]
    if not halves[:, -1].any():
        return QualityModel(mean, spread, np.zeros(size), np.zeros(1), np.full(1, 0.5))

    crossed = np.stack([_solve(h if h[-1] else halves.sum(axis=0)) for h in halves])
    scored = rows.mapInArrow(partial(_score_batches, mean=mean, spread=spread, weights=crossed), "step long, label double")
    steps = scored.groupBy("step").agg(F.sum("label").alias("good"), F.count("*").alias("rows")).toPandas().sort_values("step")
    shares = isotonic(steps["good"].to_numpy(), steps["rows"].to_numpy())
    return QualityModel(mean, spread, _solve(halves.sum(axis=0)), steps["step"].to_numpy() / CALIBRATION_STEPS, shares)


def _probability(model: QualityModel, values: Column) -> Column:
    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_numpy())) if len(rows) else np.zeros(0))

    return score(values)


def assess(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score of every document.

    Returns ``doc_id``, ``held_out``, ``score`` (the higher, the likelier its
    label is 1) and ``predicted`` (1 from a score of 0.5). Null and empty texts
    are scored by their statistics, which are all 0. A document with several
    labels counts with the highest. Only the text enters a score.
    """
    workspace = Workspace(documents.sparkSession)
    described = workspace.save(documents.select(F.col("doc_id").cast("long"), _statistics_column(F.col("text")).alias("statistics")), "statistics")
    model = train(described, labels)
    scored = described.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"), _probability(model, F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents whose quality score is at least ``least_score``."""
    workspace = Workspace(documents.sparkSession)
    values = free_name(documents, "text_statistics")
    described = workspace.save(documents.select(F.col("doc_id").cast("long"), _statistics_column(F.col("text")).alias("statistics")), "statistics")
    model = train(described, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts])) if len(texts) else np.zeros(0))

    marked = documents.withColumn(values, score(F.col("text").cast("string")))
    return marked.where(F.col(values) >= least_score).drop(values)
