"""Token ids of a corpus in compact binary files, written and read by Spark.

Format: a folder with two Parquet tables.

``code``    symbol, bits: the length of each id's code word. Code words are
            canonical (assigned by length, then id), so lengths describe them.
``blocks``  one row per independent block of whole documents in ascending
            document order: first token's place in the corpus, the documents'
            ids and token counts, the Huffman-coded ids, and the bit offset of
            every ``STRIDE``-th token, from which decoding can start.

The code comes from the counts of all ids in the corpus, with code words of at
most ``MAX_BITS`` bits, so a block decodes by table look-up, many checkpoints
side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.llm.tokens import encoder_for, gather_runs, slices_by_bytes

MAX_BITS = 18
STRIDE = 128
BLOCK_TOKENS = 65_536


def limited_code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for positive counts (package-merge)."""
    n = len(counts)
    if n <= 1:
        return np.ones(n, np.int64)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols do not fit code words of {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    level, leaf_counts = leaves, [np.arange(n + 1)]
    for _ in range(max_bits - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        ranks = np.argsort(both, kind="stable")
        level = both[ranks]
        leaf_counts.append(np.concatenate([[0], np.cumsum(ranks < n)]))
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for upto in reversed(leaf_counts):
        chosen = int(upto[take])
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    result = np.empty(n, np.int64)
    result[order] = lengths
    return result


def canonical_codes(symbols: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, bits, code words), sorted by length and then symbol."""
    order = np.lexsort((symbols, bits))
    symbols, bits = symbols[order], bits[order].astype(np.int64)
    shares = np.int64(1) << (MAX_BITS - bits)
    return symbols, bits, (np.cumsum(shares) - shares) >> (MAX_BITS - bits)


def encode_block(ids: np.ndarray, code_of: np.ndarray, bits_of: np.ndarray) -> tuple[bytes, bytes]:
    """(coded bits, bit offsets of every STRIDE-th token as little-endian uint32)."""
    bits = bits_of[ids].astype(np.int64)
    ends = np.cumsum(bits)
    at = ends - bits
    words = np.zeros((int(ends[-1]) >> 5) + 2, np.uint64)
    place = at >> 5
    value = code_of[ids].astype(np.uint64) << (64 - (at & 31) - bits).astype(np.uint64)
    firsts = np.flatnonzero(np.diff(place, prepend=-1))
    joined = np.bitwise_or.reduceat(value, firsts)
    words[place[firsts]] |= joined >> np.uint64(32)
    words[place[firsts] + 1] |= joined & np.uint64(0xFFFFFFFF)
    return words.astype(">u4").tobytes(), at[::STRIDE].astype("<u4").tobytes()


class Decoder:
    """Look-up table over the next MAX_BITS bits: symbol and code length."""

    def __init__(self, symbols: np.ndarray, bits: np.ndarray):
        symbols, bits, _ = canonical_codes(symbols, bits)
        shares = 1 << (MAX_BITS - bits)
        self.symbol = np.zeros(1 << MAX_BITS, np.uint32)
        self.bits = np.zeros(1 << MAX_BITS, np.int64)
        self.symbol[: shares.sum()] = np.repeat(symbols, shares)
        self.bits[: shares.sum()] = np.repeat(bits, shares)

    def decode(self, coded: bytes, checkpoints: bytes, n_tokens: int) -> np.ndarray:
        """All ids of one block; every checkpoint advances one token per step."""
        data = coded + b"\0" * 8
        window = np.ndarray((len(data) - 4,), ">u4", data, strides=(1,))
        at = np.frombuffer(checkpoints, "<u4").astype(np.int64)
        out = np.zeros((len(at), STRIDE), np.uint32)
        for step in range(min(STRIDE, n_tokens)):
            live = len(at) - ((len(at) - 1) * STRIDE + step >= n_tokens)
            at = at[:live]
            ahead = (window[at >> 3].astype(np.int64) >> (32 - MAX_BITS - (at & 7))) & ((1 << MAX_BITS) - 1)
            out[:live, step] = self.symbol[ahead]
            at = at + self.bits[ahead]
        return out.reshape(-1)[:n_tokens]


def _tokens_in_order(docs: DataFrame, tokenizer_path: str, end_id: int, text: str, key: str) -> DataFrame:
    """(part, doc_id, n_tokens, before, ids): documents range-partitioned and
    sorted by id; ``before`` counts the ids of earlier documents of the part.

    Bounds are quantiles of the key column, read in a pass of its own, so the
    texts are tokenised once, before the exchange, which carries only ids.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n for i in range(1, n)] or [0.5]
    found = docs.agg(F.percentile_approx(key, shares, 100 * n)).first()[0]
    bounds = np.array(sorted(set(found or [])), np.int64)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_path)
        narrow = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4"
        for batch in batches:
            for start, stop in slices_by_bytes(batch.column(1)):
                keys = batch.column(0)[start:stop]
                ids, lengths = encoder.encode_closed(batch.column(1)[start:stop], end_id)
                width = np.dtype(narrow).itemsize
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32) * width
                payload = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(ids.astype(narrow).tobytes())]
                part = np.searchsorted(bounds, keys.fill_null(np.iinfo(np.int64).min).to_numpy(), side="left")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part.astype(np.int32)),
                        keys,
                        pa.array(lengths),
                        pa.array(np.full(len(keys), width, np.int32)),
                        pa.Array.from_buffers(pa.binary(), len(keys), payload),
                    ],
                    ["part", "doc_id", "n_tokens", "width", "ids"],
                )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: dict[int, int] = {}
        for batch in batches:
            parts, lengths = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            ends, offset = np.cumsum(lengths), np.zeros(len(lengths), np.int64)
            for part in np.unique(parts):
                rows = np.flatnonzero(parts == part)  # contiguous: the partition is sorted by part
                offset[rows] = before.get(part, 0) - (ends[rows[0]] - lengths[rows[0]])
                before[part] = before.get(part, 0) + int(lengths[rows].sum())
            yield batch.append_column("before", pa.array(ends - lengths + offset))

    schema = "part int, doc_id bigint, n_tokens bigint, width int, ids binary"
    tokens = docs.select(F.col(key).cast("bigint"), text).mapInArrow(tokenise, schema)
    ordered = tokens.repartitionById(n, F.col("part")).sortWithinPartitions("part", "doc_id", "n_tokens", "ids")
    return ordered.mapInArrow(number, schema + ", before bigint")


def _ids_of(batch: pa.RecordBatch) -> np.ndarray:
    """All ids of a batch of the token table, one after another."""
    column, widths = batch.column("ids"), batch.column("width")
    if not len(column):
        return np.zeros(0, np.uint32)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = memoryview(column.buffers()[2])[offsets[0] : offsets[-1]]
    return np.frombuffer(data, f"<u{widths[0].as_py()}")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1, text: str = "text", key: str = "doc_id"
) -> None:
    """Write the ids of all documents, in ascending order of the integer
    ``key``, to a new ``folder`` on storage that every executor reaches.

    Each document is followed by ``end_id``. NULL and empty texts are only
    that id; a NULL key sorts first; repeated keys are kept, ordered by
    content. Two passes run over the ids: one counts them, one codes them;
    the token table between them is kept in ``<folder>/tokens``.
    """
    spark = docs.sparkSession
    _tokens_in_order(docs, tokenizer_path, end_id, text, key).write.option("compression", "zstd").parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    totals = sorted(tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())  # one row per part
    part_start = dict(zip([r.part for r in totals], np.cumsum([0] + [r.n for r in totals]).tolist()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_ids_of(batch))
            if len(found) > len(seen):
                seen, found = found, seen
            seen[: len(found)] += found
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["symbol", "n"])

    counted = tokens.select("width", "ids").mapInArrow(count, "symbol bigint, n bigint")
    counts = counted.groupBy("symbol").agg(F.sum("n").alias("n")).toPandas().sort_values("symbol")  # at most the vocabulary
    symbols = counts["symbol"].to_numpy(np.int64)
    bits = limited_code_lengths(counts["n"].to_numpy(np.int64))
    code = spark.createDataFrame(
        [(int(s), int(b)) for s, b in zip(symbols, bits, strict=True)], "symbol bigint, bits int"
    )
    code.coalesce(1).write.parquet(f"{folder}/code")
    sorted_symbols, sorted_bits, words = canonical_codes(symbols, bits)
    size = int(symbols.max()) + 1 if len(symbols) else 1
    code_of, bits_of = np.zeros(size, np.uint32), np.zeros(size, np.uint8)
    code_of[sorted_symbols], bits_of[sorted_symbols] = words, sorted_bits

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths = _ids_of(batch), batch.column("n_tokens").to_numpy()
            parts, before = batch.column("part").to_numpy(), batch.column("before").to_numpy()
            ends, rows, start = np.cumsum(lengths), [], 0
            while start < len(lengths):
                first = int(ends[start] - lengths[start])
                stop = max(start + 1, int(np.searchsorted(ends, first + BLOCK_TOKENS, side="right")))
                same_part = np.flatnonzero(parts[start:stop] != parts[start])
                stop = start + int(same_part[0]) if len(same_part) else stop
                coded, checkpoints = encode_block(ids[first : ends[stop - 1]], code_of, bits_of)
                place = part_start[int(parts[start])] + int(before[start])
                documents = batch.column("doc_id")[start:stop].to_pylist()
                rows.append((place, documents, lengths[start:stop].tolist(), coded, checkpoints))
                start = stop
            yield pa.RecordBatch.from_pylist([dict(zip(block.names, r, strict=True)) for r in rows], schema=arrow_block)

    block = T.StructType.fromDDL(
        "start bigint, doc_ids array<bigint>, n_tokens array<bigint>, coded binary, checkpoints binary"
    )
    longs = pa.list_(pa.int64())
    arrow_block = pa.schema(
        [("start", pa.int64()), ("doc_ids", longs), ("n_tokens", longs), ("coded", pa.binary()), ("checkpoints", pa.binary())]
    )
    tokens.mapInArrow(encode, block).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token folder: doc_id, start (ids of all documents before
    it), n_tokens and token_ids (little-endian unsigned 32-bit, binary)."""
    code = spark.read.parquet(f"{folder}/code").toPandas()  # at most the vocabulary
    symbols, bits = code["symbol"].to_numpy(np.int64), code["bits"].to_numpy(np.int64)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(symbols, bits)
        for batch in batches:
            for row in range(batch.num_rows):
                start, documents, lengths, coded, checkpoints = (column[row].as_py() for column in batch.columns)
                ends = np.cumsum(lengths)
                ids = decoder.decode(coded, checkpoints, int(ends[-1]))
                offsets = np.concatenate([[0], ends]).astype(np.int32) * 4
                payload = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(documents, pa.int64()),
                        pa.array(start + ends - np.array(lengths)),
                        pa.array(lengths, pa.int64()),
                        pa.Array.from_buffers(pa.binary(), len(documents), payload),
                    ],
                    ["doc_id", "start", "n_tokens", "token_ids"],
                )

    blocks = spark.read.parquet(f"{folder}/blocks").select("start", "doc_ids", "n_tokens", "coded", "checkpoints")
    return blocks.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary")
