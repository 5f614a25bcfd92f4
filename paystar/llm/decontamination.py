"""Find passages of benchmark items in training documents.

The words of the items form a generalised suffix automaton. Every document
streams through it once; at each word the automaton knows the longest match
that ends there, and with it every item window that does.

A window is ``window`` consecutive words of an item; an item of fewer words is
one window as a whole. Words are runs of ASCII digits, letters (A-Z counts as
a-z) and any non-ASCII characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.session import materialize

WINDOW = 13
# Words of benchmark items in one automaton. Larger benchmarks are split by
# item, and the documents pass through one automaton after another.
AUTOMATON_WORDS = 250_000

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_NOT_WORD = bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122))
_FOLD = bytes.maketrans(_NOT_WORD + bytes(range(65, 91)), b" " * len(_NOT_WORD) + bytes(range(97, 123)))


def split_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text; NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


@dataclass
class ItemAutomaton:
    """Suffix automaton over word ids, with the items each window belongs to."""

    window: int = WINDOW
    words: dict[bytes, int] = field(default_factory=dict)
    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    # State -> (window length, item) of the windows that are its longest suffixes of that length.
    ending: dict[int, set[tuple[int, str]]] = field(default_factory=dict)
    # State -> the nearest state of its suffix chain (itself first) that ends a window, or -1.
    output: list[int] = field(default_factory=list)
    shortest: int = WINDOW

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, c: int, q: int) -> int:
        copy = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p != -1 and self.next[p].get(c) == q:
            self.next[p][c] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, c: int) -> int:
        q = self.next[last].get(c)
        if q is not None:
            return q if self.length[q] == self.length[last] + 1 else self._split(last, c, q)
        new, p = self._state(self.length[last] + 1, {}, 0), last
        while p != -1 and c not in self.next[p]:
            self.next[p][c] = new
            p = self.link[p]
        if p != -1:
            q = self.next[p][c]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, c, q)
        return new

    def build(self, items: list[tuple[str, list[bytes]]]) -> ItemAutomaton:
        self.shortest = self.window
        coded = [(item, [self.words.setdefault(w, len(self.words)) for w in words]) for item, words in items]
        for _, sequence in coded:
            last = 0
            for c in sequence:
                last = self._extend(last, c)
        for item, sequence in coded:
            size, state = min(self.window, len(sequence)), 0
            self.shortest = min(self.shortest, size or self.shortest)
            matched = 0
            for c in sequence:
                state, matched = self.next[state][c], matched + 1
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                    matched = self.length[state]
                if size and matched >= size:
                    self.ending.setdefault(state, set()).add((size, item))
        self.output = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            above = self.output[self.link[state]] if self.link[state] >= 0 else -1
            self.output[state] = state if state in self.ending else above
        return self

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged [first, end) word spans covered by windows, and their items."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        known = np.fromiter(map(self.words.get, words, [-1] * len(words)), np.int64, len(words))
        inside = np.flatnonzero(known >= 0)
        # Runs of known words shorter than every window cannot hold one.
        edges = np.flatnonzero(np.diff(inside, prepend=-2, append=len(words) + 1) != 1)
        runs = np.diff(edges)
        inside = inside[np.repeat(runs >= self.shortest, runs)]
        state, matched, previous = 0, 0, -2
        for at, c in zip(inside.tolist(), known[inside].tolist(), strict=True):
            if at != previous + 1:  # a word of no item ends every match
                state, matched = 0, 0
            previous = at
            while state and c not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if c in self.next[state]:
                state, matched = self.next[state][c], matched + 1
            found, longest = self.output[state], 0
            while found >= 0:
                for size, item in self.ending[found]:
                    if size <= matched:
                        items.add(item)
                        longest = max(longest, size)
                found = self.output[self.link[found]] if self.link[found] >= 0 else -1
            if longest:
                first = at + 1 - longest
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, at + 1))
        return spans, items


def _automata(benchmark: DataFrame, item: str, text: str, window: int, limit: int) -> Iterator[ItemAutomaton]:
    """Automata over disjoint parts of the benchmark of about ``limit`` words each."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.coalesce(text, F.lit("")).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-size // (5 * limit)))  # words with their separators take over five characters
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        yield ItemAutomaton(window).build(sorted((str(r.item), split_words(r.text)) for r in rows))


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text: str = "text",
    key: str = "doc_id",
    item: str = "item_id",
    automaton_words: int = AUTOMATON_WORDS,
    keep: tuple[Column, ...] = (),
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, spans (merged word ranges
    ``first``, ``end`` covered by item windows), items (sorted ids of items with a window
    in the document) and the columns ``keep``.

    NULL and empty texts have no words; an empty benchmark matches nothing;
    repeated items count once per id. Texts are read whole, once per automaton.
    """
    span = T.StructType.fromDDL("first bigint, end bigint")
    found = T.StructType(
        [T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(span)), T.StructField("items", T.ArrayType(T.StringType()))]
    )
    empty = F.lit(None).cast(found)
    current = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("_text"), *keep, empty.alias("_found"))
    schema = T.StructType(current.schema.fields[:-1] + [T.StructField("_found", found)])
    arrow_span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
    arrow_found = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(arrow_span)), ("items", pa.list_(pa.string()))])
    for i, automaton in enumerate(_automata(benchmark, item, text="text", window=window, limit=automaton_words)):
        shared = docs.sparkSession.sparkContext.broadcast(automaton)  # at most about ``automaton_words`` words

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for batch in batches:
                results = []
                for value, before in zip(batch.column(1), batch.column(batch.num_columns - 1), strict=True):
                    words = split_words(value.as_py())
                    spans, items = automaton.matches(words)
                    if before.is_valid:
                        earlier = before.as_py()
                        spans = merge_spans(spans + [(s["first"], s["end"]) for s in earlier["spans"]])
                        items |= set(earlier["items"])
                    results.append(
                        {"n_words": len(words), "spans": [{"first": a, "end": b} for a, b in spans], "items": sorted(items)}
                    )
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(results, arrow_found)], batch.schema.names)

        current = (materialize(current) if i else current).mapInArrow(scan, schema)
    return current.select("doc_id", "_found.n_words", "_found.spans", "_found.items", *current.columns[2:-1])


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def judge_contamination(passages: DataFrame, one_in: int = 20) -> DataFrame:
    """Add n_hit (words inside windows) and contaminated: some word is hit, and
    at least one in ``one_in`` of the document's words is."""
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["first"])
    judged = passages.withColumn("n_hit", n_hit)
    return judged.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and what stands between them."""
    bounds = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at : bounds[first][0]])
        at = bounds[end - 1][1]
    return "".join(kept) + text[at:]
