"""Repeated passages, benchmark passages and near duplicates by brute force."""

import random
import re

import numpy as np
import pyarrow as pa
from paystar.llm import decontamination, near_duplicates, repeated_passages
from rows import documents, odd_texts, sentence


def test_repeated_strings_are_removed(spark):
    texts = odd_texts()
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        expected[i] = (bytes(b for b, g in zip(data, gone, strict=True) if not g), len(re.findall(b"\1+", gone)))
    rows = repeated_passages.remove_repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: (bytes(r.kept), len(r.removed)) for r in rows} == expected


def test_repeats_with_null_ids_repeated_rows_and_no_rows(spark):
    long = sentence(random.Random(2), 80)
    docs = spark.createDataFrame([(None, long), (5, long), (5, long), (7, None)], "doc_id bigint, text string")
    kept = [(r.doc_id, len(r.kept)) for r in repeated_passages.remove_repeated_passages(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, len(long)), (5, 0), (5, 0), (7, 0)], key=str)
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def _windows(items):
    found = {}
    for item, text in items:
        words = decontamination.split_words(text)
        n = min(13, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            found.setdefault(tuple(words[at : at + n]), set()).add(item)
    return found


def test_benchmark_windows(spark):
    rng = random.Random(4)
    items = [("a", sentence(rng, 30)), ("b", sentence(rng, 13)), ("c", "only Three words"), ("d", ""), ("e", None), ("f", "is"), ("b", "a twin")]
    items.append(("g", " ".join(items[0][1].split()[5:25])))
    texts = [*odd_texts(), items[0][1].upper(), f"x {items[1][1]}, is only three; words {items[0][1][:90]}", "only three", "this is a twin is a"]
    texts.append(" ".join([*items[0][1].split()[2:20], *items[0][1].split()[3:25]]))
    windows, expected = _windows(items), {}
    for i, text in enumerate(texts):
        words = decontamination.split_words(text)
        hit, of = set(), set()
        for at in range(len(words)):
            for n in {len(w) for w in windows}:
                if (names := windows.get(tuple(words[at : at + n]))) and at + n <= len(words):
                    hit |= set(range(at, at + n))
                    of |= names
        expected[i] = (len(words), len(hit), sorted(of))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for limit in (250_000, 20):  # one automaton, and several
        found = decontamination.find_benchmark_passages(documents(spark, texts), benchmark, automaton_words=limit)
        rows = decontamination.judge_contamination(found).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected
        assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in rows)
    none = decontamination.find_benchmark_passages(documents(spark, texts), benchmark.limit(0)).collect()
    assert len(none) == len(texts) and not any(r.spans for r in none)


def test_words_are_cut_out():
    assert decontamination.cut_words("One two, three four!", [(1, 3)]) == "One  four!"


def test_near_duplicates(spark):
    rng = random.Random(6)
    original = sentence(rng, 200).split()
    copies = []
    for _ in range(12):
        copy = list(original)
        copy[rng.randrange(200)] = "changed"
        copies.append(" ".join(copy))
    texts = [None, "", "", sentence(rng, 200), " ".join(original), *copies, " ".join(original).upper() + " !", "short one", "Short one."]
    docs = documents(spark, texts)
    classes = {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(docs.union(docs)).collect()}
    assert classes == {i: 4 if 4 <= i <= 17 else 18 if i >= 18 else i for i in range(len(texts))}
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_among_texts_of_the_same_passages(spark):
    rng = random.Random(7)
    passages = [sentence(rng, 40) for _ in range(20)]
    texts = [" ".join(passages[k] for k in sorted(rng.sample(range(20), 12))) for _ in range(1000)]
    docs = documents(spark, texts)
    first, hashes, weights, _ = near_duplicates.shingle_sets(pa.array(texts), near_duplicates.word_weights(docs))
    # Brute force: the weight that each text shares with every other.
    _, codes = np.unique(hashes, return_inverse=True)
    total, expected, similar = np.add.reduceat(weights, first[:-1]), list(range(len(texts))), 0
    for i in range(len(texts)):
        own = np.zeros(codes.max() + 1, np.float32)
        own[codes[first[i] : first[i + 1]]] = weights[first[i] : first[i + 1]]
        shared = np.add.reduceat(np.minimum(own[codes], weights), first[:-1])
        for j in np.flatnonzero(shared >= near_duplicates.SIMILARITY * (total + total[i] - shared)).tolist():
            similar += i < j
            low, high = sorted((expected[i], expected[j]))
            expected = [low if c == high else c for c in expected] if low < high else expected
    assert similar > 100
    assert {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(docs).collect()} == dict(enumerate(expected))


def test_a_group_gives_fewer_links_than_texts():
    # 300 texts of 100 shingles: each lacks one of the shingles that all share; the last one is unlike the others.
    shingles = [np.delete(np.arange(101, dtype=np.uint64), i % 101) for i in range(299)] + [np.arange(500, 600, dtype=np.uint64)]
    sizes, hashes = np.array([len(s) for s in shingles]), np.concatenate(shingles)
    weights = np.ones(len(hashes), np.float32)
    links = list(near_duplicates.joining_links(np.arange(300), sizes, hashes, weights, 0.8))
    assert len(links) == 298 and {x for link in links for x in link} == set(range(299))
    assert not list(near_duplicates.joining_links(np.zeros(300, np.int64), sizes, hashes, weights, 0.8))


def test_large_buckets_are_compared_whole(spark, monkeypatch):
    # Any two texts of a bucket meet in one block, and a block arrives whole in whatever batches.
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", 100)
    buckets = spark.range(2, 60).selectExpr("7L AS band", "id AS doc", "0L AS smallest", "1L AS central")
    leads = buckets.selectExpr("doc AS lead", "10L AS shingles")
    linked = spark.createDataFrame([(2, 2), (3, 2)], "node bigint, component bigint")
    rows = near_duplicates._unlinked(buckets, linked, leads).toPandas().sort_values("block")
    blocks = rows.groupby("block")["doc"].apply(set)
    assert len(blocks) > 1
    assert all(any({x, y} <= block for block in blocks) for x in range(2, 60) for y in range(2, x))
    batches = pa.Table.from_pandas(rows, preserve_index=False).to_batches(max_chunksize=7)
    assert sum(len(set(table["block"].to_pylist())) for table in near_duplicates.whole_blocks(batches)) == len(blocks)


def test_pairs_are_compared_in_parts_bounded_by_both_texts():
    # One long text beside many short ones counts once, different long ones each time.
    texts = {"b": range(8), "text_a": ["x" * 100] * 8, "text_b": ["y"] * 8}
    same, different = ({"a": a, **texts} for a in ([1] * 8, range(8)))
    batches = [pa.RecordBatch.from_pydict({k: list(v) for k, v in rows.items()}) for rows in (same, different)]
    assert [list(near_duplicates.pair_slices(b, 250)) for b in batches] == [[(0, 8)], [(0, 2), (2, 4), (4, 6), (6, 8)]]
