"""Runs of repeated words against a search over all starts and periods."""

import re

import numpy as np
import pytest

from placement_analytics.llm.repetition import collapse_repetition, find_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    """Every stretch that keeps a period and can't be made longer, under its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_words_equal_a_full_search():
    random = np.random.default_rng(3)
    for trial in range(400):
        parts = [random.integers(0, 1 + trial % 4, random.integers(1, 12)) for _ in range(4)]
        words = np.concatenate([np.tile(p, random.integers(1, 9)) for p in parts])
        assert find_runs(words) == plain_runs(words.tolist()), words


def test_a_period_that_repeats_within_itself():
    loops = [[0, 1, 2, 3, 4], [0, 1, 2, 3, 5, 6]]
    words = np.array((loops[0] * 2 + loops[1] * 2) * 5)
    assert find_runs(words) == plain_runs(words.tolist()) == [(0, len(words), 22)]


TEXTS = [
    None, "", " \t\n", "one", "buy now " * 5, "a a a a a", "a a a a a a",
    "x y x y x y " * 3, "so it goes on and on and on and on and on, and then\fstops", "día\vnoche " * 4 + "día",
]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(n, text, None) for n, text in enumerate(TEXTS)] + [(4, TEXTS[4], None), (None, "z " * 50_000, None)]
    return collapse_repetition(spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)).collect()


def test_collapsed_texts(found):
    assert len(found) == len(TEXTS) + 2
    for row, text in zip(found, [*TEXTS, TEXTS[4], "z " * 50_000]):
        words = WORD.findall(text or "")
        runs = [(0, 50_000, 1)] if row.doc_id is None else plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_no_documents(spark):
    assert collapse_repetition(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
