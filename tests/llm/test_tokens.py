"""Packing and token files against the tokenizer's own ids."""

import os
import uuid

import numpy as np
import pytest
from paystar.llm import packing, token_files
from paystar.llm.jobs import tokenizer_path
from rows import documents, odd_texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


def _ids(texts, end_id):
    from tokenizers import Tokenizer

    encoded = Tokenizer.from_file(tokenizer_path()).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array([*e.ids, end_id], "<u4") for e in encoded]


def test_pieces_hold_every_token_once(spark):
    texts = odd_texts()
    capacity = 64
    pieces = packing.pack_documents(documents(spark, texts), tokenizer_path(), capacity=capacity).collect()
    found = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found.setdefault(p.doc_id, b"")) // 4 and len(p.token_ids) == 4 * p.length
        found[p.doc_id] += p.token_ids
    assert found == {i: ids.tobytes() for i, ids in enumerate(_ids(texts, 2))}
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= capacity


def test_words_are_encoded_once_whatever_their_case_and_marks():
    import pyarrow as pa
    from paystar.llm.tokens import TokenEncoder

    encoder = TokenEncoder(tokenizer_path())
    texts = ["Straße, été. WORD!! word... Word", "x1. don't IT'S, (word) a÷b", "İi. J\u030c, e\u0301. ſ ẞ Å İ.", None, "<|EndOfText|>. \0 \r\ta,b"]
    ids, lengths = encoder.encode_closed(pa.array(texts), 2)
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == [i.tolist() for i in _ids(texts, 2)]
    before = len(encoder.known)
    encoder.encode(pa.array(["STRASSE strasse, Strasse. strasse"]))
    assert len(encoder.known) == before + 1


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(30):
        capacity = 16
        ends = np.unique(np.cumsum(rng.integers(1, 8, 25)))
        documents_, total = ends[::3], int(ends[-1])
        cuts = packing.choose_cuts(total, np.union1d(documents_, [total]), ends, capacity)
        assert cuts[-1] == total and np.diff(cuts, prepend=0).max() <= capacity
        # Brute force: the fewest tokens of padding and penalties to reach some place near the end.
        cost = {0: 0}
        for p in ends.tolist():
            penalty = 0 if p in set(documents_.tolist()) | {total} else packing.SENTENCE_CUT
            cost[p] = penalty + min(cost[q] + capacity - (p - q) for q in cost if 0 < p - q <= capacity)
        near = min(v for p, v in cost.items() if total - p < capacity)
        chosen, at, spent = [c for c in cuts.tolist() if c in cost], 0, []
        for c in chosen:
            penalty = 0 if c in set(documents_.tolist()) | {total} else packing.SENTENCE_CUT
            spent.append((spent[-1] if spent else 0) + penalty + capacity - (c - at))
            at = c
        assert near in spent or total <= capacity


def test_last_tokens_are_cut_only_where_it_pays():
    for total, cuts in ((4095, [4095]), (4096, [4096]), (3000, [2048, 2560, 2816, 2944, 2976, 2992, 3000]), (1, [1])):
        assert packing.choose_cuts(total, np.array([total]), np.array([total])).tolist() == cuts


def test_token_files_return_all_ids_in_order(spark, tmp_path):
    texts = odd_texts()
    folder = f"file://{tmp_path}/{uuid.uuid4().hex}"
    token_files.write_token_files(documents(spark, texts), folder, tokenizer_path())
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.doc_id)
    start = 0
    for row, ids in zip(rows, _ids(texts, 1), strict=True):
        assert (row.start, row.n_tokens, bytes(row.token_ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)


def test_empty_table(spark, tmp_path):
    none = documents(spark, [])
    assert packing.pack_documents(none, tokenizer_path()).count() == 0
    folder = f"file://{tmp_path}/{uuid.uuid4().hex}"
    token_files.write_token_files(none, folder, tokenizer_path())
    assert token_files.read_token_files(spark, folder).count() == 0


def test_code_lengths_are_optimal_and_limited():
    import heapq

    rng = np.random.default_rng(5)
    for n in (2, 3, 17, 400):
        counts = rng.integers(1, 1000, n)
        heap = counts.tolist()
        heapq.heapify(heap)
        best = 0
        while len(heap) > 1:
            pair = heapq.heappop(heap) + heapq.heappop(heap)
            best += pair
            heapq.heappush(heap, pair)
        assert (token_files.limited_code_lengths(counts) * counts).sum() == best
    steep = token_files.limited_code_lengths(np.array([2**i for i in range(40)]), 8)
    assert steep.max() <= 8 and (0.5**steep).sum() == 1
