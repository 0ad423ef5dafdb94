"""Token ids of whole texts, from a public tokenizer's file.

The tokenizers used here never let a token reach from a character that is not
white space into white space behind it, nor from a letter into a full stop or comma,
so a text can be cut in front of those and its pieces encoded one by one. Most pieces are common words. A batch is
cut and its equal pieces are found without making a Python string of each; only
pieces that the worker has not met before go through the tokenizer. Most of those
are plain words, for which its normalizing and splitting are simple: they are done
for all words at once, and only the tokenizer's model sees each word.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_MARKS = ".,;:!?"
_MARK = np.isin(np.arange(256), list(_MARKS.encode()))
_ASCII_LETTER = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])
# White space outside ASCII, in UTF-8. A text is not cut behind it, since the white space goes on.
_WIDE_SPACE = ["\x85", "\xa0", "\u1680", *map(chr, range(0x2000, 0x200B)), "\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
_WIDE_CODES = np.array([int.from_bytes(c.encode()) for c in _WIDE_SPACE])

_LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha() and c not in "ªµº")
# A word that may stand behind a line feed or a space and in front of a mark.
_PLAIN = rf"^(\n?)( ?[{_LETTERS}]+)([{_MARKS}]?)$"
_CUT = "\0"

# Pieces that a worker remembers before it starts afresh; about 90 MB.
REMEMBERED = 500_000


def _piece_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pieces start in UTF-8 ``data``: at each text, where white space follows something else, and where a mark follows a letter."""
    space = _SPACE[data]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = space[1:] & ~space[:-1]
    behind_wide = np.flatnonzero(starts[:-1])
    behind_wide = behind_wide[data[behind_wide - 1] >= 0x80]
    before = [data[np.maximum(behind_wide - n, 0)].astype(np.int64) for n in (1, 2, 3)]
    two, three = before[0] | before[1] << 8, before[0] | before[1] << 8 | before[2] << 16
    starts[behind_wide[np.isin(two, _WIDE_CODES) | np.isin(three, _WIDE_CODES)]] = False
    starts[1:-1] |= _MARK[data[1:]] & _ASCII_LETTER[data[:-1]]
    starts[texts] = True
    return np.flatnonzero(starts[:-1])


class _WordEncoder:
    """Encodes plain words by the model of a byte-level tokenizer alone, many in one call."""

    def __init__(self, tokenizer) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        def alike(a: str, b: str) -> bool:
            return tokenizer.encode(a, add_special_tokens=False).ids == tokenizer.encode(b, add_special_tokens=False).ids

        self.any_case, self.any_space = alike("A", "a"), alike(" a", "a")
        self.model = Tokenizer(tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.Split(_CUT, "removed")
        # The model's letters stand for bytes.
        self.letter_of = np.zeros(256, "<u2")
        for c in f"\n {_MARKS}{_LETTERS}":
            self.letter_of[list(c.encode())] = list(map(ord, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0]))
        vocabulary = tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        for token, number in vocabulary.items():
            self.sizes[number] = len(token.removesuffix(suffix))

    def encode(self, words: pa.Array) -> list[bytes]:
        if self.any_case:
            words = pc.utf8_lower(words)
        if self.any_space:
            words = pc.utf8_ltrim(words, " \n")
        parts = pc.replace_substring_regex(words, _PLAIN, rf"\1{_CUT}\2{_CUT}\3{_CUT}")
        offsets = np.frombuffer(parts.buffers()[1], np.int32, len(parts) + 1)
        data = np.frombuffer(parts.buffers()[2], np.uint8, offsets[-1])
        ids = np.array(self.model.encode_batch_fast([self.letter_of[data].tobytes().decode("utf-16-le")], add_special_tokens=False)[0].ids, "<u4")
        # Tokens cover the words letter by letter, so their sizes tell where a word's ids end.
        letters = np.concatenate([[0], np.cumsum(data != 0)])[offsets]
        cuts = (np.searchsorted(np.cumsum(self.sizes[ids]), letters, "right") * ids.itemsize).tolist()
        joined = ids.tobytes()
        return [joined[a:b] for a, b in zip(cuts, cuts[1:])]


class TextEncoder:
    """Encodes texts into little-endian unsigned 32-bit token ids as the tokenizer does by default, without special tokens around them."""

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end = np.array([end_id], "<u4").tobytes()
        self.words = _WordEncoder(self.tokenizer)
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        column = pa.array(pieces, pa.string())
        plain = pc.match_substring_regex(column, _PLAIN)
        words, others = column.filter(plain), column.filter(pc.invert(plain)).to_pylist()
        if len(words):
            self.known.update(zip(words.to_numpy(zero_copy_only=False).tolist(), self.words.encode(words)))
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((piece, np.array(e.ids, "<u4").tobytes()) for piece, e in zip(others, encoded))

    def _ids(self, pieces: list[str]) -> list[bytes]:
        new = [piece for piece in pieces if piece not in self.known]
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known = {piece: self.known[piece] for piece in pieces if piece in self.known}
            self._learn(new)
        return [self.known[piece] for piece in pieces]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of every text with the end id behind them; a null text counts as empty."""
        whole = pa.array([text or "" for text in texts], pa.string())
        offsets = np.frombuffer(whole.buffers()[1], np.int32, len(whole) + 1) if len(whole) else np.zeros(1, np.int32)
        if not offsets[-1]:
            return [self.end] * len(whole)
        data = np.frombuffer(whole.buffers()[2], np.uint8, offsets[-1])
        starts = _piece_starts(data, offsets)
        bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        pieces = pa.Array.from_buffers(pa.string(), len(starts), [None, bounds, whole.buffers()[2]]).dictionary_encode()
        ids = pa.array(self._ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()).take(pieces.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1)
        # The ids of all pieces now stand one after another; a text has those from its first piece on.
        cuts = ends[np.searchsorted(starts, offsets)].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        return [bytes(joined[a:b]) + self.end for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_file: str, end_id: int) -> TextEncoder:
    """The encoder of this Python worker, so that its next task starts with what it has met."""
    return TextEncoder(tokenizer_file, end_id)
