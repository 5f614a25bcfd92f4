"""Packing of tokenised documents into fixed-length training sequences.

Documents keep the order in which they are stored. Every task packs its own
share of the table, so nothing is shuffled: it lays the ids of its documents
end to end and chooses the cuts of the sequences by dynamic programming over
document and sentence ends. The cost of a cut list is its padding plus a
penalty for every cut inside a document; a monotone queue finds the best
previous cut of each candidate in constant time.

A sequence is padded to ``capacity`` unless its length is a power of two.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from paystar.llm.tokens import encoder_for, slices_by_bytes

CAPACITY = 4096
# Costs of a cut in padded tokens: at a sentence end, and inside a sentence.
SENTENCE_CUT = 4
INNER_CUT = 64
# Text bytes encoded and tokens laid end to end at once; they bound a task's memory.
SLICE_BYTES = 4 << 20
STREAM_TOKENS = 500_000


def sentence_end_ids(tokenizer) -> np.ndarray:
    """Boolean per token id: does the token close a sentence?"""
    ends = np.zeros(tokenizer.get_vocab_size() + 1, bool)
    for token, i in tokenizer.get_vocab().items():
        ends[i] = token.removesuffix("</w>").endswith((".", "!", "?"))
    return ends


def _candidates(total: int, document_ends: np.ndarray, sentence_ends: np.ndarray, capacity: int):
    """Positions where a sequence may end, with their penalties, ascending."""
    cost = dict.fromkeys(sentence_ends.tolist(), SENTENCE_CUT)
    cost.update(dict.fromkeys(document_ends.tolist(), 0))
    positions = np.array(sorted(cost), np.int64)
    gaps = np.diff(positions, prepend=0)
    step = capacity // 2
    for i in np.flatnonzero(gaps > step):  # long stretches without a sentence end
        for p in range(int(positions[i] - gaps[i]) + step, int(positions[i]), step):
            cost[p] = INNER_CUT
    ordered = sorted(p for p in cost if 0 < p <= total)
    return ordered, [cost[p] for p in ordered]


def _tail_cuts(start: int, end: int, capacity: int) -> list[int]:
    """Cuts of the last tokens, at most ``capacity``: power-of-two lengths, which
    need no padding, where that saves more padding than the cuts cost; else one sequence."""
    cuts: list[int] = []
    if start < end and ((end - start).bit_count() - 1) * INNER_CUT > capacity - (end - start):
        return [end]
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        cuts.append(start)
    return cuts


def choose_cuts(
    total: int, document_ends: np.ndarray, sentence_ends: np.ndarray, capacity: int = CAPACITY
) -> np.ndarray:
    """Ends of the sequences over a stream of ``total`` tokens.

    best[j] = penalty[j] + min over i with p[j] - p[i] <= capacity of
    best[i] + capacity - (p[j] - p[i]); the minimum of best[i] + p[i] over the
    sliding range stands at the head of a monotone queue. The tokens after
    the best cut within the last ``capacity`` become one padded sequence or
    several of power-of-two lengths, whichever costs less.
    """
    positions, penalties = _candidates(total, document_ends, sentence_ends, capacity)
    previous: list[int] = []
    queue: deque[tuple[int, int, int]] = deque([(0, 0, -1)])  # (best + position, position, candidate)
    last_cut, least = -1, None
    for j, (p, penalty) in enumerate(zip(positions, penalties, strict=True)):
        while p - queue[0][1] > capacity:
            queue.popleft()
        key, _, i = queue[0]
        previous.append(i)
        key += penalty + capacity  # best[j] + p
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, p, j))
        if total - p < capacity and (least is None or key - p < least):
            last_cut, least = j, key - p
    if total <= capacity:
        last_cut = -1
    cuts, j = [], last_cut
    while j >= 0:
        cuts.append(positions[j])
        j = previous[j]
    cuts.reverse()
    return np.array(cuts + _tail_cuts(cuts[-1] if cuts else 0, total, capacity), np.int64)


def _pieces(ids: np.ndarray, lengths: np.ndarray, doc_ids: pa.Array, ends_sentence: np.ndarray, first: int, capacity: int):
    """The record batch of pieces of one stream and its number of sequences."""
    document_ends = np.cumsum(lengths)
    sentence_ends = np.flatnonzero(ends_sentence[np.minimum(ids, len(ends_sentence) - 1)]) + 1
    cuts = choose_cuts(len(ids), document_ends, sentence_ends, capacity)
    ends = np.union1d(cuts, document_ends)
    starts = np.concatenate([[0], ends[:-1]])
    document = np.searchsorted(document_ends, starts, side="right")
    sequence = np.searchsorted(cuts, starts, side="right")
    sequence_starts = np.concatenate([[0], cuts[:-1]])
    offsets = np.concatenate([[0], ends]).astype(np.int32) * 4
    payload = pa.Array.from_buffers(
        pa.binary(), len(ends), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())]
    )
    columns = [
        doc_ids.take(pa.array(document)),
        pa.array(starts - (document_ends - lengths)[document]),
        pa.array(ends - starts),
        pa.array(lengths[document]),
        pa.array(first + sequence),
        pa.array(starts - sequence_starts[sequence]),
        payload,
    ]
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
    return pa.RecordBatch.from_arrays(columns, names), len(cuts)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = CAPACITY, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Cut every document into pieces that fill sequences of ``capacity`` tokens.

    One row per piece: doc_id, start (ids of the document before it), length,
    doc_tokens (with the closing ``end_id``), sequence_id, offset in the
    sequence, and token_ids (little-endian unsigned 32-bit). A NULL or empty
    text is the single ``end_id``; repeated rows are packed once each; an
    empty table gives no pieces. Other columns of ``docs`` are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_path)
        ends_sentence = sentence_end_ids(encoder.tokenizer)
        next_id = TaskContext.get().partitionId() << 40
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []
        size = 0

        def flush():
            nonlocal held, size, next_id
            ids, lengths, keys = zip(*held, strict=True)
            held, size = [], 0
            batch, n = _pieces(
                np.concatenate(ids), np.concatenate(lengths), pa.concat_arrays(keys), ends_sentence, next_id, capacity
            )
            next_id += n
            return batch

        for batch in batches:
            for start, stop in slices_by_bytes(batch.column(1), SLICE_BYTES):
                ids, lengths = encoder.encode_closed(batch.column(1)[start:stop], end_id)
                held.append((ids, lengths, batch.column(0)[start:stop]))
                size += len(ids)
                if size >= STREAM_TOKENS:
                    yield flush()
        if held:
            yield flush()

    fields = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[key].dataType)]
        + [T.StructField(name, T.LongType()) for name in fields]
        + [T.StructField("token_ids", T.BinaryType())]
    )
    return docs.select(key, text).mapInArrow(pack, schema)
