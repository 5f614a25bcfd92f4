"""Remove passages that repeat an earlier one, exactly and across a corpus.

Every string of ``length`` bytes that also starts earlier (in a document with a
smaller id, or earlier in the same one) is removed, wherever it lies. Equal
strings are found like the equal groups of a depth-limited radix sort of all
suffixes, one digit pass after another, where a pass only carries on what the
one before left undecided:

1. Each string belongs to its anchor, the piece of it with the smallest hash.
   Consecutive strings with one anchor form a range. Ranges are grouped by
   their anchor: a range whose anchor occurs once holds no repeated string.
2. Ranges with equal anchors and equal bytes are copies; all but the first go.
3. Where ranges with equal anchors differ, their strings are grouped one by one.

Tasks settle what repeats inside their own share first, so that a passage in a
third of all documents sends at most two rows per task to its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm.tokens import gather_runs, slices_by_bytes
from paystar.session import run_folder

LENGTH = 100
ANCHOR = 48
# Bytes hashed at once, and rows held by a task before it passes them on.
HASHED_BYTES = 2 << 20
HELD_ROWS = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random value per byte; powers of the base and of its inverse modulo 2**64."""
    table = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)
    steps = np.ones((2, size), np.uint64)
    steps[0, 1:], steps[1, 1:] = np.uint64(_BASE), np.uint64(_BASE_INVERSE)
    return table, np.multiply.accumulate(steps[0]), np.multiply.accumulate(steps[1])


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RollingHash:
    """64-bit hashes of any stretches of one buffer."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(22, int(len(data)).bit_length())
        table, power, self.inverse = _powers(size)
        self.upto = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * power[: len(data)], out=self.upto[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        size = (ends - starts).astype(np.uint64)
        return _mix((self.upto[ends] - self.upto[starts]) * self.inverse[starts] + size)

    def of_all(self, length: int) -> np.ndarray:
        """Hashes of the stretches of ``length`` bytes from every place on."""
        n = len(self.upto) - length
        return _mix((self.upto[length:] - self.upto[:n]) * self.inverse[:n])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def anchored_ranges(data: np.ndarray, sizes: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(document, first string, last string, anchor hash, content hash) of every range.

    ``data`` holds the documents one after another. Strings start at places
    counted in ``data`` and never cross documents.
    """
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = RollingHash(data)
    # Upper half: hash; lower half: place, so the leftmost of equal hashes wins.
    keyed = hashes.of_all(ANCHOR) & np.uint64(0xFFFFFFFF00000000)
    keyed |= np.arange(len(keyed), dtype=np.uint64)
    anchors = (_sliding_minimum(keyed, length - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum(sizes)
    counts = np.maximum(sizes - length + 1, 0)
    starts = gather_runs(np.arange(len(data)), ends - sizes, counts)
    document = np.repeat(np.arange(len(sizes)), counts)
    anchor = anchors[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    s, e, a = starts[first], starts[last], anchor[first]
    return document[first], s, e, hashes.of(a, a + ANCHOR), hashes.of(s, e + length)


def _later_copies(keys: list[np.ndarray], place: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(order, later): rows sorted by keys and place; whether a row follows
    another of equal keys at a later place."""
    order = np.lexsort((place[1], place[0], *keys))
    same = np.ones(max(len(order) - 1, 0), bool)
    for key in keys:
        same &= key[order][1:] == key[order][:-1]
    groups = np.cumsum(np.concatenate([[True], ~same])) - 1 if len(order) else np.zeros(0, np.int64)
    heads = np.flatnonzero(np.concatenate([[True], ~same])) if len(order) else groups
    lead = order[heads][groups]
    return order, (place[0][order] != place[0][lead]) | (place[1][order] != place[1][lead])


# Rows travel between tasks as compressed columns, one blob per task and part.
COLUMNS = (("key", np.uint64), ("content", np.uint64), ("doc", np.int64), ("first", np.int64), ("last", np.int64), ("state", np.uint8))
BLOBS = "part int, rows binary"
OPEN, REPEATED, INSPECT = 0, 1, 2


def _pack(columns: list[np.ndarray]) -> bytes:
    """Columns byte by byte (all lowest bytes first), compressed."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns]
    plain = b"".join(planes)
    return len(columns[0]).to_bytes(8, "little") + pa.compress(plain, "zstd", asbytes=True)


def _unpack(blob: bytes) -> list[np.ndarray]:
    n = int.from_bytes(blob[:8], "little")
    plain = np.frombuffer(pa.decompress(blob[8:], n * sum(np.dtype(t).itemsize for _, t in COLUMNS), "zstd", asbytes=True), np.uint8)
    columns, at = [], 0
    for _, kind in COLUMNS:
        width = np.dtype(kind).itemsize
        columns.append(np.ascontiguousarray(plain[at : at + n * width].reshape(width, n).T).view(kind).reshape(n))
        at += n * width
    return columns


def _blobs(pieces: list[tuple], parts: int) -> pa.RecordBatch:
    """Rows (in the order of COLUMNS) split by key into one blob per part."""
    columns = [np.concatenate(c).astype(kind) for c, (_, kind) in zip(zip(*pieces, strict=True), COLUMNS, strict=True)]
    part = (columns[0] % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((columns[0], part))
    columns, part = [c[order] for c in columns], part[order]
    bounds = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
    ranges = list(zip(bounds[:-1], bounds[1:], strict=True))
    blobs = [_pack([c[a:b] for c in columns]) for a, b in ranges]
    return pa.RecordBatch.from_arrays([pa.array(part[bounds[:-1]], pa.int32()), pa.array(blobs, pa.binary())], ["part", "rows"])


def _settled(doc: np.ndarray, first: np.ndarray, last: np.ndarray, state: int) -> tuple:
    """Rows whose state is known; a key of their own spreads them evenly."""
    order = np.lexsort((first, doc))
    doc, first, last = doc[order], first[order], last[order]
    if state == REPEATED and len(doc):  # adjoining ranges become one row
        new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (first[1:] > last[:-1] + 1)])
        heads = np.flatnonzero(new)
        doc, first, last = doc[heads], first[heads], np.maximum.reduceat(last, heads)
    key = _mix(doc.astype(np.uint64) * np.uint64(_BASE) + first.astype(np.uint64))
    return key, np.zeros(len(doc), np.uint64), doc, first, last, np.full(len(doc), state, np.uint8)


def _local_pass(anchor, content, doc, first, last) -> list[tuple]:
    """Settle one task's ranges; pass on at most two contents per anchor."""
    order, later = _later_copies([content, anchor], (doc, first))
    gone, kept = order[later], order[~later]
    kept = kept[np.lexsort((content[kept], anchor[kept]))]
    edge = np.concatenate([[True], anchor[kept][1:] != anchor[kept][:-1], [True]])[: len(kept) + 1]
    passed = edge[:-1] | edge[1:]  # smallest and largest content of each anchor
    inner, out = kept[~passed], kept[passed]
    return [
        _settled(doc[gone], first[gone], last[gone], REPEATED),
        _settled(doc[inner], first[inner], last[inner], INSPECT),
        (anchor[out], content[out], doc[out], first[out], last[out], np.zeros(len(out), np.uint8)),
    ]


def _judge(key, content, doc, first, last, state) -> pa.RecordBatch:
    """Rows of one part that are repeated or need a closer look: equal contents
    under a key leave the first place; different contents leave all open."""
    settled, opened = np.flatnonzero(state != OPEN), np.flatnonzero(state == OPEN)
    order, later = _later_copies([key[opened]], (doc[opened], first[opened]))
    order = opened[order]
    heads = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]])[: len(order)])
    if len(order):
        sizes = np.diff(heads, append=len(order))
        differ = np.minimum.reduceat(content[order], heads) != np.maximum.reduceat(content[order], heads)
        verdict = np.where(np.repeat(differ, sizes), INSPECT, np.where(later, REPEATED, OPEN))
        rows, states = np.concatenate([settled, order[verdict != OPEN]]), np.concatenate([state[settled], verdict[verdict != OPEN]])
    else:
        rows, states = settled, state[settled]
    columns = [pa.array(c[rows]) for c in (doc, first, last)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(states.astype(np.int32))], ["doc", "first", "last", "state"])


def _decide(blobs: DataFrame, parts: int) -> DataFrame:
    """(doc, first, last, state) of repeated and of undecided rows."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for part, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held.setdefault(part, []).append(blob)
        for part in sorted(held):
            yield _judge(*map(np.concatenate, zip(*map(_unpack, held.pop(part)), strict=True)))

    return blobs.repartitionById(parts, F.col("part")).mapInArrow(judge, "doc bigint, first bigint, last bigint, state int")


def _texts(docs: DataFrame, text: str, key: str) -> DataFrame:
    smallest = F.lit(-(1 << 63)).cast("bigint")
    return docs.select(F.coalesce(F.col(key).cast("bigint"), smallest).alias("doc"), F.coalesce(text, F.lit("")).cast("binary").alias("data"))


def _ranges(texts: DataFrame, length: int, parts: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for start, stop in slices_by_bytes(batch.column(1), HASHED_BYTES):
                data, sizes = _buffer(batch.column(1)[start:stop])
                ids = batch.column(0)[start:stop].to_numpy()
                for row, first, last, anchor, content in _in_parts(data, sizes, length):
                    begin = (np.cumsum(sizes) - sizes)[row]
                    held.append((anchor, content, ids[row], first - begin, last - begin))
                if sum(len(h[0]) for h in held) > HELD_ROWS:
                    yield _blobs(_local_pass(*map(np.concatenate, zip(*held, strict=True))), parts)
                    held = []
        if held:
            yield _blobs(_local_pass(*map(np.concatenate, zip(*held, strict=True))), parts)

    return texts.mapInArrow(scan, BLOBS)


def _buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = column.buffers()[2]
    data = np.frombuffer(whole, np.uint8)[offsets[0] : offsets[-1]] if whole else np.zeros(0, np.uint8)
    return data, np.diff(offsets)


def _in_parts(data: np.ndarray, sizes: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ranges of a buffer. A single text beyond the limit is hashed in parts
    that overlap by one string; ranges cut there are told apart in pass 3."""
    if len(sizes) > 1 or len(data) <= 2 * HASHED_BYTES:
        yield anchored_ranges(data, sizes, length)
        return
    for at in range(0, len(data), HASHED_BYTES):
        part = data[at : at + HASHED_BYTES + length - 1]
        row, first, last, anchor, content = anchored_ranges(part, np.array([len(part)]), length)
        yield row, first + at, last + at, anchor, content


def _strings(texts: DataFrame, inspect: DataFrame, length: int, parts: int) -> DataFrame:
    """Every string of the undecided ranges, hashed; tasks settle their own repeats."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def settle() -> pa.RecordBatch:
            content, doc, first = map(np.concatenate, zip(*held, strict=True))
            order, later = _later_copies([content], (doc, first))
            gone, out = order[later], order[~later]
            none = np.zeros(len(out), np.uint64)
            passed = (content[out], none, doc[out], first[out], first[out], none.astype(np.uint8))
            return _blobs([_settled(doc[gone], first[gone], first[gone], REPEATED), passed], parts)

        for batch in batches:
            for doc, data, ranges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                spans = np.array([(r["first"], r["last"]) for r in ranges.as_py()], np.int64)
                data = np.frombuffer(data.as_buffer(), np.uint8)
                spans = spans[np.argsort(spans[:, 0])]
                group = np.cumsum(np.concatenate([[0], spans[1:, 0] > spans[:-1, 1] + HASHED_BYTES]))
                for g in range(group[-1] + 1):  # far apart parts of a long text are hashed on their own
                    part = spans[group == g]
                    low, high = part[0, 0], part[:, 1].max() + length
                    hashes = RollingHash(data[low:high])
                    counts = part[:, 1] - part[:, 0] + 1
                    first = np.arange(counts.sum()) + np.repeat(part[:, 0] - low - (np.cumsum(counts) - counts), counts)
                    held.append((hashes.of(first, first + length), np.full(len(first), doc, np.int64), first + low))
            if sum(len(h[0]) for h in held) > HELD_ROWS:
                yield settle()
                held = []
        if held:
            yield settle()

    ranges = inspect.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    return texts.join(ranges, "doc").mapInArrow(scan, BLOBS)


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, removed (sorted, separate
    [start, end) byte spans) and kept (the remaining UTF-8 bytes).

    A NULL text counts as empty, texts under ``length`` bytes stay whole, and a
    NULL id comes before all others. Exact repeats of a row count as one
    document; rows that share an id but not the text lose each other's spans
    too. Other columns are ignored. Equality is by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = _texts(docs, text, key)
    folder = run_folder(spark, "repeated-passages")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _decide(_ranges(texts, length, parts), parts).write.parquet(f"{folder}/ranges")
    ranges = spark.read.parquet(f"{folder}/ranges")
    strings = _decide(_strings(texts, ranges.where(F.col("state") == INSPECT), length, parts), parts)
    removed = ranges.where(F.col("state") == REPEATED).unionByName(strings).groupBy("doc")
    spans = removed.agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for data, spans in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                merged: list[list[int]] = []
                for first, last in sorted((s["first"], s["last"]) for s in spans.as_py() or ()):
                    end = min(last + length, len(data))
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    elif first < end:
                        merged.append([first, end])
                bounds = [0, *(b for span in merged for b in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in merged])
            sizes = pa.array([len(d) for d in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(removed, arrow_spans), pa.array(kept, pa.binary())],
                ["doc", "n_bytes", "removed", "kept"],
            )

    arrow_spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    result = texts.join(spans, "doc", "left").mapInArrow(
        cut, "doc bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"
    )
    doc_id = F.when(F.col("doc") > -(1 << 63), F.col("doc"))
    return result.select(doc_id.alias("doc_id"), "n_bytes", "removed", "kept")
