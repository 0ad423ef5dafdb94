"""Language of whole texts, word by word, with a linear-chain conditional random field.

Each word has a score for each language from its affixes, its letter n-grams
and a lexicon of words seen in training. Learned transitions say how likely the
language changes from one word to the next, and forward-backward turns both
into the probability of every language at every word, so texts that switch
languages are followed through. A document gets the language that holds the
largest share of its words.

Training runs on the driver over a bounded sample of labelled documents; only
its fixed-size weights travel to the tasks.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placement_analytics.llm.columns import fold, free_name

UNDETERMINED = "und"
FOLDS = 5
HELD_OUT_FOLD = 0

# Bounds of the training sample: documents per language, and characters of each,
# taken from a place in the text that depends on its id.
TRAINING_DOCUMENTS = 200
TRAINING_CHARS = 1200

GRAM_LENGTHS = (1, 2, 3, 4)
GRAM_SLOTS = 1 << 16
# A training word enters the lexicon when it occurs this often.
LEXICON_COUNT = 3
# Words in one chain; longer texts are several chains.
CHAIN_WORDS = 256
# Mean length of the stretches of one language in the training chains.
STRETCH_WORDS = 30
TRAINING_STEPS = 25
LEARNING_RATE = 0.12
# Characters of text labelled at a time; each takes some tens of bytes of working memory.
_SLICE_CHARS = 1_000_000

_WORD = re.compile(r"[^\W\d_]+")
_START, _END = "\x02", "\x03"


def _grams(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word, slot) of every letter n-gram of the marked words; those with a mark are the affixes."""
    codes = np.frombuffer("".join(f"{_START}{w}{_END}" for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    of = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    at, slots = [], []
    for n in GRAM_LENGTHS:
        ends = len(codes) - n + 1
        if ends <= 0:
            continue
        value = np.full(ends, n, np.uint64)
        for i in range(n):
            value = value * np.uint64(0x100000001B3) + codes[i : i + ends]
        value ^= value >> np.uint64(29)
        value *= np.uint64(0x9E3779B97F4A7C15)
        inside = of[:ends] == of[n - 1 :]
        at.append(of[:ends][inside])
        slots.append((value[inside] >> np.uint64(48)).astype(np.int64) % GRAM_SLOTS)
    return np.concatenate(at), np.concatenate(slots)


def forward_backward(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each word, and the expected number of each transition.

    Chain i covers ``lengths[i]`` rows of ``scores`` from ``starts[i]``. All
    chains advance together, one word a step.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    running = [int(np.searchsorted(-lengths, -t)) for t in range(int(lengths[0]) + 1)] if len(lengths) else [0]
    own = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions)
    ahead = np.empty_like(own)
    behind = np.ones_like(own)
    for t in range(len(running) - 1):
        at = starts[: running[t]] + t
        state = own[at] if t == 0 else (state[: running[t]] @ move) * own[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    for t in reversed(range(len(running) - 2)):
        at = starts[: running[t + 1]] + t
        state = (behind[at + 1] * own[at + 1]) @ move.T
        behind[at] = state / state.sum(axis=1, keepdims=True)
    shares = ahead * behind
    shares /= shares.sum(axis=1, keepdims=True)
    inner = np.ones(len(own), bool)
    inner[starts + lengths - 1] = False
    here = np.flatnonzero(inner)
    after = own[here + 1] * behind[here + 1]
    total = np.einsum("ni,ij,nj->n", ahead[here], move, after)
    return shares, np.einsum("ni,nj->ij", ahead[here] / total[:, None], after) * move


@dataclass
class LanguageModel:
    """Learned weights: ``grams`` by slot, ``lexicon`` by known word, ``transitions`` between languages."""

    languages: list[str]
    grams: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, int] = field(default_factory=dict)
    known: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        """Score of each language for each of some distinct words."""
        at, slots = _grams(words)
        scores = np.stack([np.bincount(at, self.grams[slots, k], len(words)) for k in range(len(self.languages))], axis=1)
        listed = np.fromiter((self.lexicon.get(w, -1) for w in words), np.int64, len(words))
        scores[listed >= 0] += self.known[listed[listed >= 0]]
        return scores

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text and the share of its words, in probability, that are in it."""
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        codes, counts = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text and any(map(str.isalpha, text)):
                words = _WORD.findall(text.lower())
                counts[i] = len(words)
                codes.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
        names, best = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not codes or not self.languages:
            return names, best
        scores = self.word_scores(list(number))[np.concatenate(codes)]
        first = np.cumsum(counts) - counts
        chains = -(-counts // CHAIN_WORDS)
        nth = np.arange(chains.sum()) - np.repeat(np.cumsum(chains) - chains, chains)
        starts = np.repeat(first, chains) + nth * CHAIN_WORDS
        lengths = np.minimum(np.repeat(counts, chains) - nth * CHAIN_WORDS, CHAIN_WORDS)
        shares, _ = forward_backward(scores, starts, lengths, self.transitions)
        filled = np.flatnonzero(counts)
        held = np.add.reduceat(shares, first[filled], axis=0) / counts[filled][:, None]
        for i, k, share in zip(filled, held.argmax(axis=1), held.max(axis=1)):
            names[i], best[i] = self.languages[k], min(1.0, float(share))
        return names, best


def train(texts: Sequence[str], labels: Sequence[str], seed: int = 5) -> LanguageModel:
    """Fit the model by gradient ascent on the likelihood of labelled words.

    Every word of a text carries the text's label. Stretches of different texts
    are strung together, so that the chains switch languages.
    """
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    stretches: list[tuple[list[str], int]] = []
    for text, label in zip(texts, labels):
        words = _WORD.findall((text or "").lower())
        cuts = np.flatnonzero(random.random(len(words)) < 1 / STRETCH_WORDS).tolist()
        stretches += [(words[a:b], languages.index(label)) for a, b in zip([0, *cuts], [*cuts, len(words)]) if b > a]
    if not stretches:
        return LanguageModel(languages, np.zeros((GRAM_SLOTS, len(languages))), np.zeros((len(languages),) * 2), {}, np.zeros((0, len(languages))))
    stretches = [stretches[i] for i in random.permutation(len(stretches))]
    words = [w for own, _ in stretches for w in own]
    truth = np.repeat([k for _, k in stretches], [len(own) for own, _ in stretches])
    starts = np.arange(0, len(words), CHAIN_WORDS)
    lengths = np.minimum(CHAIN_WORDS, len(words) - starts)

    seen = Counter(words)
    distinct = list(seen)
    number = {w: i for i, w in enumerate(distinct)}
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    frequent = [w for w in distinct if seen[w] >= LEXICON_COUNT]
    model = LanguageModel(
        languages,
        np.zeros((GRAM_SLOTS, len(languages))),
        np.zeros((len(languages),) * 2),
        {w: i for i, w in enumerate(frequent)},
        np.zeros((len(frequent), len(languages))),
    )
    at, slots = _grams(distinct)
    listed = np.array([number[w] for w in frequent], np.int64)
    one_hot = np.eye(len(languages))[truth]
    follows = np.flatnonzero(np.arange(len(words) - 1) % CHAIN_WORDS != CHAIN_WORDS - 1)
    moved = np.zeros((len(languages),) * 2)
    np.add.at(moved, (truth[follows], truth[follows + 1]), 1)

    def by(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(keys, values[:, k], size) for k in range(values.shape[1])], axis=1)

    weights = [model.grams, model.known, model.transitions]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, TRAINING_STEPS + 1):
        scores = by(at, model.grams[slots], len(distinct))
        scores[listed] += model.known
        shares, moves = forward_backward(scores[codes], starts, lengths, model.transitions)
        error = by(codes, one_hot - shares, len(distinct))
        slopes = [by(slots, error[at], GRAM_SLOTS), error[listed], moved - moves]
        for w, m, s, slope in zip(weights, mean, spread, slopes):
            slope = slope / len(words) - 1e-7 * w
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            w += LEARNING_RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-9)
    return model


def training_sample(documents: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> tuple[list[str], list[str]]:
    """Texts and languages of about ``per_language`` labelled documents of each language, chosen by a hash of their ids."""
    steps = 1 << 20
    usable = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    usable = usable.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD))
    chance = F.least(F.lit(1.0), per_language / F.col("labelled"))
    quotas = usable.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("labelled")).select("of", (chance * steps).alias("below"))
    # One row per language, so the texts stay where they are.
    drawn = usable.join(F.broadcast(quotas), F.col("lang") == F.col("of")).where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < F.col("below"))
    room = F.greatest(F.length("text") - TRAINING_CHARS, F.lit(0)) + 1
    window = F.substring(F.col("text"), (F.pmod(F.xxhash64("doc_id", F.lit(1)), room) + 1).cast("int"), F.lit(TRAINING_CHARS))
    rows = drawn.select("lang", window.alias("text"), "doc_id").toPandas().sort_values(["doc_id", "text"])
    return rows["text"].tolist(), rows["lang"].tolist()


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, shares, part, chars = [], [], [], 0
        for i, value in enumerate(texts, 1):
            part.append(value)
            chars += len(value or "")
            if chars > _SLICE_CHARS or i == len(texts):
                own, share = model.predict(part)
                names += own
                shares.append(share)
                part, chars = [], 0
        return pd.DataFrame({"lang_pred": names, "score": np.concatenate(shares) if shares else np.zeros(0)})

    return predict(text.cast("string"))


def identify(documents: DataFrame) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fold.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` (a label seen in training;
    ``und`` for a text that is null or has no letter) and ``score``, the share
    of the text's words in that language. Without labelled documents every text
    is ``und``. Rows that repeat are predicted alike.
    """
    model = train(*training_sample(documents))
    found = documents.select(F.col("doc_id"), language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"), "found.lang_pred", "found.score")


def keep_identified(documents: DataFrame, least_share: float = 0.3) -> DataFrame:
    """The documents whose text is in a known language for at least ``least_share`` of its words."""
    model = train(*training_sample(documents))
    found = free_name(documents, "found_language")
    marked = documents.withColumn(found, language_of(model, F.col("text")))
    return marked.where((F.col(found)["lang_pred"] != UNDETERMINED) & (F.col(found)["score"] >= least_share)).drop(found)
