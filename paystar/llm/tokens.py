"""Token ids of whole columns of text, with each distinct word encoded once.

Tokenizers that drop white space give a text the ids of its words one after
another, so a batch is split at spaces and newlines, its distinct words are
encoded by the tokenizers library (and remembered for later batches), and the
ids of the whole batch are gathered with array operations. A tokenizer for
which that does not hold encodes whole texts.

Where the tokenizer also ignores case and always cuts between letters and
marks, a word is looked up as its letters in lower case and the marks after
them, so "Word", "word," and "word" are encoded once. New runs of letters are
encoded many at a time: the tokens that end a word tell them apart.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct words remembered per Python worker; beyond it the memory starts anew.
REMEMBERED_WORDS = 500_000
# Letters whose lower case and normal form are single letters too, and marks that may follow them.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = """!"#$%&()*+,-./:;=?@"""
WORD = rf"^(?P<letters>[{LETTERS}]+)(?P<marks>[{re.escape(MARKS)}]*)$"
# Text bytes encoded at once; longer single texts are still encoded whole.
SLICE_BYTES = 8 << 20


def slices_by_sizes(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """(start, stop) row ranges whose sizes add up to about ``limit`` each."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def text_bytes(texts: pa.Array) -> np.ndarray:
    """The bytes of every text; NULL has none."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def slices_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, stop) row ranges holding about ``limit`` bytes each."""
    return slices_by_sizes(text_bytes(texts), limit)


def gather_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``flat[s:s+n]`` for each (s, n), concatenated."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    return flat[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]


class TokenEncoder:
    """Encode columns of text with one tokenizer file, without special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        probe = ["ab,c", "Don't", "x1"]
        alone = [i for word in probe for i in self._encode([word])[0]]
        self.by_word = self._encode([" ".join(probe)])[0] == self._encode([" \n\n ".join(probe) + "\n"])[0] == alone
        self.closing = self._closing_tokens() if self.by_word else None
        self._forget()

    def _closing_tokens(self) -> np.ndarray | None:
        """Boolean per token id: does it end a run of letters? None if words
        can't be looked up as lower-case letters and marks."""
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if not suffix or normalizer is None or cutter is None:
            return None
        letters = "".join(c for c in map(chr, range(256)) if re.match(f"[{LETTERS}]", c))
        pairs = [c + mark for c in letters.lower() for mark in MARKS]
        cut = all(len(cutter.pre_tokenize_str(pair)) == 2 for pair in pairs)
        if normalizer.normalize_str(letters) != letters.lower() or not cut or len(cutter.pre_tokenize_str(letters.lower())) != 1:
            return None
        vocabulary = self.tokenizer.get_vocab()
        closing = np.zeros(max(vocabulary.values()) + 1, bool)
        closing[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        return closing

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 14, np.int64)
        self.used = 0

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str], letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words one after another, number of ids per word)."""
        if letters:
            joined = self._encode([" ".join(words[at : at + 50]) for at in range(0, len(words), 50)])
            ids = np.fromiter(chain.from_iterable(joined), np.uint32)
            ends = np.flatnonzero(self.closing[ids]) + 1
            # Every word has at least one such token, so equal numbers mean one each.
            if len(ends) == len(words) and ends[-1] == len(ids):
                return ids, np.diff(ends, prepend=0)
        encoded = self._encode(words)
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(map(len, encoded), np.int64, len(words))

    def _learn(self, words: list[str], letters: bool) -> None:
        for at in range(0, len(words), 20_000):
            part = words[at : at + 20_000]
            ids, lengths = self._encode_words(part, letters)
            n, total = len(self.known), len(ids)
            while self.used + total > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            while n + len(part) + 1 > len(self.starts):
                self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.ids[self.used : self.used + total] = ids
            self.starts[n + 1 : n + len(part) + 1] = self.used + np.cumsum(lengths)
            self.used += total
            self.known.update(zip(part, range(n, n + len(part)), strict=True))

    def _places(self, words: pa.Array, letters: bool = False) -> np.ndarray:
        """Where each word stands in the memory; new ones are encoded. ``letters``:
        all words are lower-case letters only."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        places = list(map(self.known.get, distinct))
        new = [word for word, place in zip(distinct, places, strict=True) if place is None]
        if new:
            self._learn(new, letters)
            places = list(map(self.known.__getitem__, distinct))
        return np.array(places, np.int64)[coded.indices.to_numpy()] if distinct else np.zeros(0, np.int64)

    def _ids_per_word(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of distinct words one after another, where each word's ids start, and the end)."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        if self.closing is None:
            place = self._places(words)
        else:
            # Two places a word: its letters, if it is letters and marks, and the rest.
            found = pc.extract_regex(words, WORD)
            plain = found.is_valid().to_numpy(zero_copy_only=False)
            place = np.full((len(words), 2), self._places(pa.array([""]))[0])
            place[plain, 0] = self._places(pc.utf8_lower(pc.struct_field(found, "letters").drop_null()), letters=True)
            place[:, 1] = self._places(pc.coalesce(pc.struct_field(found, "marks"), words))
        starts = self.starts[place]
        lengths = self.starts[place + 1] - starts
        per_word = lengths.reshape(len(words), -1).sum(axis=1)
        return gather_runs(self.ids, starts.reshape(-1), lengths.reshape(-1)), np.concatenate([[0], np.cumsum(per_word)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all rows one after another, number of ids per row); NULL has none."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            encoded = self._encode(texts.to_pylist())
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            return np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum())), lengths
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        ids, edges = self._ids_per_word(coded.dictionary)
        place = coded.indices.to_numpy()
        starts = edges[place]
        per_word = edges[place + 1] - starts
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        upto = np.concatenate([[0], np.cumsum(per_word)])
        return gather_runs(ids, starts, per_word), upto[bounds[1:]] - upto[bounds[:-1]]

    def encode_closed(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, with ``end_id`` after the ids of every row."""
        ids, lengths = self.encode(texts)
        closed = np.full(len(ids) + len(lengths), end_id, np.uint32)
        ends = np.cumsum(lengths + 1) - 1
        body = np.ones(len(closed), bool)
        body[ends] = False
        closed[body] = ids
        return closed, lengths + 1


@lru_cache(maxsize=2)
def encoder_for(path: str) -> TokenEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return TokenEncoder(path)
