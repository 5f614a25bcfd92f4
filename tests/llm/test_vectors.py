"""Vector codes against a plain search over all codebook entries."""

import math
import random

import numpy as np
from paystar.llm import vector_codes


def _plain_nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))


def _plain_codes(rows, parts=4, entries=256, rounds=4):
    """({vec_id: (code, error)}, codebooks) in plain Python integers."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for _, v in kept] for p in range(parts)]
    books = [[list(v) for v in column[:entries]] for column in cut]
    for _ in range(rounds):
        for column, book in zip(cut, books, strict=True):
            near = [_plain_nearest(v, book)[1] for v in column]
            for entry in set(near):
                own = [v for v, n in zip(column, near, strict=True) if n == entry]
                book[entry] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    found = [[_plain_nearest(v, book) for v in column] for column, book in zip(cut, books, strict=True)]
    return {
        i: ("".join(f"{column[row][1]:02x}" for column in found), sum(column[row][0] for column in found))
        for row, (i, _) in enumerate(kept)
    }, books


def test_codes_equal_a_plain_search(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(20)] + [(500, [0.0] * 8), (501, [60000.0, -60000.0] * 4)]
    odd = [(600, None, 1), (601, [1.0, None] * 4, 1), (602, [math.nan] * 8, 1), (603, [math.inf] * 8, 1), (604, [1.0] * 4, 1), (605, [], 1)]
    table = spark.createDataFrame(
        [(i, v, i % 3 or None, "x") for i, v in rows] + [(*o, "x") for o in odd],
        "vec_id bigint, embedding array<double>, label int, code string",
    )
    codes, books = vector_codes.compress_vectors(table.repartition(3))
    expected, expected_books = _plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert [b.tolist() for b in books] == expected_books


def test_equally_near_entries_go_to_the_lower_index():
    entries = np.array([[4, 0], [0, 4], [2, 2], [2, 2], [-9, 90]])
    parts = np.array([[2, 2], [4, 4], [0, 0], [-9, 90], [3, 1]])
    index, distance = vector_codes.nearest_entries(parts, entries)
    expected = [_plain_nearest(p, entries.tolist()) for p in parts.tolist()]
    assert list(zip(distance.tolist(), index.tolist(), strict=True)) == expected


def test_tables_without_usable_vectors(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    for rows in ([], [(1, None, 2), (None, [], None)]):
        codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, schema))
        assert codes.collect() == [] and books == []


def test_repeated_and_null_ids_keep_their_rows(spark):
    rows = [(1, [0.5, 1.0, 2.0, 3.0], None), (1, [0.5, 1.0, 2.0, 3.0], None), (None, [9.0, 9.0, 9.0, 9.0], 3)]
    codes, _ = vector_codes.compress_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"))
    assert sorted((str(r.vec_id), r.error) for r in codes.collect()) == [("1", 0), ("1", 0), ("None", 0)]
