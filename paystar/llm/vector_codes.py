"""Vectors compressed to one byte per part, by codebooks learned from all of them.

A vector's components become integers (``SCALE`` times the value, rounded down),
and the vector is cut into ``PARTS`` equal parts. Every part position has a
codebook of up to ``ENTRIES`` entries; a part's code is the index of its nearest
entry. Integer arithmetic makes codes and codebooks the same on every cluster.

The nearest entry is found by an equal-average search. For a part and an entry
of d components, the squared difference of their component sums is at most d
times their squared distance. So entries are sorted by sum and tried outward
from the part's own sum until that difference proves the rest to be farther off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 4
ENTRIES = 256
SCALE = 1024
ROUNDS = 4

# Parts searched together, and entries tried at once on either side.
_GROUP = 512
_STEP = 16


def largest_component(width: int) -> int:
    """Bound on integer components that keeps all arithmetic on parts of
    ``width`` components within 64 bits."""
    return 2**30 // width


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the nearest entry, squared distance) of every part; equally
    near entries go to the lower index. Both arguments hold integers."""
    width, n = parts.shape[1], len(entries)
    # Whole numbers are exact in doubles up to 2**53, and doubles multiply faster.
    peak = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * width * int(peak) ** 2 < 2**53 else np.int64
    sums, entry_sums = parts.sum(axis=1), entries.sum(axis=1)
    by_sum = np.argsort(entry_sums, kind="stable")
    sorted_sums = entry_sums[by_sum]
    parts, entries = parts.astype(kind), entries.astype(kind)
    part_norms, entry_norms = (parts**2).sum(axis=1), (entries**2).sum(axis=1)
    index, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    order = np.argsort(sums, kind="stable")
    for at in range(0, len(order), _GROUP):
        rows = order[at : at + _GROUP]
        low = max(int(np.searchsorted(sorted_sums, sums[rows[0]])) - _STEP, 0)
        high = min(int(np.searchsorted(sorted_sums, sums[rows[-1]], side="right")) + _STEP, n)
        best = np.full(len(rows), -1, np.int64)
        chosen = np.zeros(len(rows), np.int64)
        tried = [(low, high)]
        while tried:
            for start, stop in tried:
                tries = np.sort(by_sum[start:stop])
                gaps = part_norms[rows, None] + entry_norms[tries] - 2 * (parts[rows] @ entries[tries].T)
                first = gaps.argmin(axis=1)
                found = gaps[np.arange(len(rows)), first].astype(np.int64)
                better = (best < 0) | (found < best) | ((found == best) & (tries[first] < chosen))
                best[better], chosen[better] = found[better], tries[first][better]
            tried = []
            if low and ((sums[rows] - sorted_sums[low - 1]) ** 2 <= best * width).any():
                tried.append((max(low - _STEP, 0), low))
                low = tried[-1][0]
            if high < n and ((sorted_sums[high] - sums[rows]) ** 2 <= best * width).any():
                tried.append((high, min(high + _STEP, n)))
                high = tried[-1][1]
        index[rows], distance[rows] = chosen, best
    return index, distance


def _whole_numbers(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Integer components of the batch's vectors: (row, part, position)."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    bound = largest_component(width)
    return np.clip(np.floor(values * SCALE), -bound, bound).astype(np.int64).reshape(-1, PARTS, width)


def usable(vector: str, size: int | None = None) -> Column:
    """True for vectors of ``size`` components, none of them NULL or not finite."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fits = F.size(vector) > 0 if size is None else F.size(vector) == size
    return F.coalesce(F.col(vector).isNotNull() & fits & ~broken, F.lit(False))


def learn_codebooks(vectors: DataFrame, size: int) -> list[np.ndarray]:
    """The codebook of every part position after ``ROUNDS`` passes over all
    rows of ``vectors`` (vec_id, vector, each of ``size`` components).

    Codebooks start from the vectors of the ``ENTRIES`` smallest ids. A pass
    gives each part to its nearest entry and moves the entry to the mean of its
    parts, rounded down; an entry without parts stays. Every task sends one row
    per used entry to the aggregation, whatever the number of its vectors.
    """
    width = size // PARTS
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    start = pa.RecordBatch.from_pydict({"vector": pa.array([r.vector for r in first], pa.list_(pa.float64()))})
    books = list(_whole_numbers(start, width).transpose(1, 0, 2))
    totals = [f"total_{i}" for i in range(width)]

    def add_up(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((PARTS, len(books[0])), np.int64)
        total = np.zeros((PARTS, len(books[0]), width), np.int64)
        for batch in batches:
            numbers = _whole_numbers(batch, width)
            for part in range(PARTS):
                index, _ = nearest_entries(numbers[:, part], books[part])
                count[part] += np.bincount(index, minlength=len(count[part]))
                np.add.at(total[part], index, numbers[:, part])
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry], *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "n", *totals])

    schema = ", ".join(f"{name} bigint" for name in ["part", "entry", "n", *totals])
    for _ in range(ROUNDS):
        sums = vectors.select("vector").mapInArrow(lambda batches, b=books: add_up(batches, b), schema)
        moved = sums.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ["n", *totals]])
        books = [book.copy() for book in books]
        for row in moved.collect():  # at most one row per codebook entry
            books[row.part][row.entry] = [row[c] // row.n for c in totals]
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """(vec_id, label, code, error) of every row: two hexadecimal digits per
    part, and the squared distance between the vector and what the code stands for."""
    width = books[0].shape[1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _whole_numbers(batch, width)
            found = [nearest_entries(numbers[:, part], books[part]) for part in range(PARTS)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)],
                ["vec_id", "label", "code", "error"],
            )

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(encode, f"vec_id bigint, label {label}, code string, error bigint")


def usual_size(vectors: DataFrame) -> int:
    """The most frequent vector length that divides into parts; 0 if there is none."""
    sizes = vectors.where(usable("vector")).groupBy(F.size("vector").alias("size")).count()
    found = sizes.where(F.col("size") % PARTS == 0).orderBy(F.desc("count"), "size").first()
    return found["size"] if found else 0


def compress_vectors(
    rows: DataFrame, vector: str = "embedding", key: str = "vec_id", label: str = "label"
) -> tuple[DataFrame, list[np.ndarray]]:
    """(codes, codebooks) of a table of vectors: one row (vec_id, label, code,
    error) for every usable vector.

    Left out are vectors that are NULL or empty, hold NULL or non-finite
    components, or are not of the usual length. Repeated rows and repeated or
    NULL keys are kept, each with its own code. Components beyond
    ``largest_component`` count as that bound. An empty table gives no rows and
    no codebooks. Other columns are ignored.
    """
    plain = rows.select(F.col(key).cast("bigint").alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    size = usual_size(plain)
    if not size:
        empty = plain.limit(0).select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error"))
        return empty, []
    kept = plain.where(usable("vector", size))
    books = learn_codebooks(kept, size)
    return encode_vectors(kept, books), books
