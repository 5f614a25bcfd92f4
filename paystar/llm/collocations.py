"""Phrases whose words occur together far more often than by chance.

Texts are cut into chunks by their content: a new chunk starts at the start of a
piece (the text between two marks such as commas) and at every word whose
letters hash to a trigger value, so equal passages are cut alike wherever they
stand. Each chunk also holds the next ``LONGEST - 1`` words, so that every
phrase lies whole in one chunk, and phrases are counted only at the words a
chunk owns, so overlaps count once. Repeated passages then cost one row of the
chunk dictionary, with a frequency, however often they occur.

Phrases are first counted by a hash, length by length, which gives a bitmap of
the frequent ones. A phrase can only be frequent if it is so without its first
and without its last word, so each pass skips the others. Different phrases may
share a hash or a bit, which lets more of them through but loses none. A last
pass counts the phrases that the bitmaps let through, by their text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.llm.tokens import gather_runs, slices_by_bytes
from paystar.operators.warehouse import broadcast_limit
from paystar.session import run_folder

LONGEST = 5
LEAST = 100
TRIGGER = 32
# Bits of the hash that phrases are first counted by, and of the maps of frequent phrases.
KEY_BITS = 40
MAP_BITS = 1 << 26
# Text bytes that one task counts at a time.
SLICE = 4 << 20
# Bytes of counted phrases that one task holds to add up equal ones.
HELD = 32 << 20

_SPACE, _END = b" ", b"\n"
_LETTERS = bytes(range(65, 91))
# Lower case for A-Z; one kind of space and one kind of piece end for the others.
_PLAIN = bytes.maketrans(_LETTERS + b"\t.,;:!?\x0b\x0c\r", _LETTERS.lower() + _SPACE + _END * 9)
_BITS_PER_MAP_ROW = 32_768  # of Spark's bitmap functions


def _mix(values: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit hashes."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


class Words:
    """The words of many texts as places in one buffer of plain bytes.

    Words of a piece are separated by one space, so that a phrase is a slice
    of the buffer. ``piece`` numbers the pieces."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data.translate(_PLAIN), np.uint8)
        gap = codes == _SPACE[0]
        gap |= codes == _END[0]
        # Of each run of spaces and ends keep one byte: an end if the run has any.
        first = np.flatnonzero(gap & ~np.concatenate([[False], gap[:-1]]))
        ends = np.flatnonzero(codes == _END[0])
        run_has_end = np.zeros(len(first), bool)
        run_has_end[np.searchsorted(first, ends, side="right") - 1] = True
        keep = ~gap
        keep[first] = True
        codes = codes.copy()
        codes[first] = np.where(run_has_end, _END[0], _SPACE[0])
        self.codes = codes[keep]
        breaks = np.flatnonzero((self.codes == _SPACE[0]) | (self.codes == _END[0]))
        starts, stops = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(self.codes)]])
        full = stops > starts  # the buffer may start or end with a break
        closes = np.concatenate([self.codes[breaks] == _END[0], [True]])
        self.piece = (np.cumsum(closes) - closes)[full]
        self.starts, self.stops = starts[full], stops[full]

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, salt: np.ndarray | int = 0) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        if not len(self):
            return np.zeros(0, np.uint64)
        spans = np.diff(np.concatenate([[0], self.starts[1:], [len(self.codes)]]))
        place = np.arange(len(self.codes)) - np.repeat(self.starts, spans)
        letters = _mix((self.codes.astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64) + np.uint64(1))
        letters[(self.codes == _SPACE[0]) | (self.codes == _END[0])] = 0
        return _mix(np.add.reduceat(letters, self.starts) + np.asarray(salt, np.uint64))

    def slices(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The text from word ``first`` to word ``last``, both included."""
        starts, lengths = self.starts[first], self.stops[last] - self.starts[first]
        data = gather_runs(self.codes, starts, lengths)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _joined(texts: pa.Array) -> bytes:
    """All texts with a piece end after each."""
    return "\n".join([*pc.fill_null(texts, "").to_pylist(), ""]).encode()


def _summed(lang: pa.Array, text: pa.Array, owned: np.ndarray, n: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """Rows with equal (lang, text, owned) added up."""
    return _added_up(pa.table([lang, text, pa.array(owned), pa.array(n)], names=names))


def _added_up(table: pa.Table) -> pa.RecordBatch:
    """Rows that are equal but for the last column, with that column's sum."""
    names = table.column_names
    table = table.group_by(names[:3]).aggregate([(names[3], "sum")]).select([*names[:3], f"{names[3]}_sum"])
    table = table.rename_columns(names).cast(pa.schema([(names[0], pa.string()), (names[1], pa.string()), *[(x, pa.int64()) for x in names[2:]]]))
    return table.combine_chunks().to_batches(max_chunksize=None)[0] if len(table) else pa.RecordBatch.from_pylist([], table.schema)


def _added_up_in_task(batches: Iterator[pa.RecordBatch], limit: int = HELD) -> Iterator[pa.RecordBatch]:
    """The batches of a task with equal rows added up across batches. At most
    about ``limit`` bytes are held; beyond half of that, sums are passed on."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= limit:
            held = [_added_up(pa.Table.from_batches(held))]
            size = held[0].nbytes
            if size >= limit // 2:
                yield held[0]
                held, size = [], 0
    if held:
        yield _added_up(pa.Table.from_batches(held))


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """(lang, chunk, owned, n): every distinct chunk with the number of words
    it owns and how often it occurs. ``docs`` has text and lang, both strings."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices_by_bytes(batch.column(0), SLICE):
                texts = batch.column(0)[start:stop]
                langs = batch.column(1)[start:stop]
                coded = langs.dictionary_encode()
                for code, lang in enumerate(coded.dictionary):
                    words = Words(_joined(texts.filter(pa.array(coded.indices.to_numpy() == code))))
                    if not len(words):
                        continue
                    opens = words.hashes() % np.uint64(TRIGGER) == 0
                    opens[np.flatnonzero(np.diff(words.piece, prepend=-1))] = True
                    first = np.flatnonzero(opens)
                    owned = np.diff(np.append(first, len(words)))
                    piece_end = np.searchsorted(words.piece, words.piece[first], side="right")
                    last = np.minimum(first + owned + LONGEST - 1, piece_end) - 1
                    names = ["lang", "chunk", "owned", "n"]
                    repeated = pa.array([lang.as_py()] * len(first), pa.string())
                    yield _summed(repeated, words.slices(first, last), owned, np.ones(len(first), np.int64), names)

    cuts = docs.select("text", "lang").mapInArrow(cut, "lang string, chunk string, owned bigint, n bigint")
    return cuts.groupBy("lang", "chunk", "owned").agg(F.sum("n").alias("n"))


def _lang_salts(langs: pa.Array) -> np.ndarray:
    """A number per row that depends on the language's name only."""
    coded = langs.dictionary_encode()
    salts = [int(Words(str(name).encode() + b"\n").hashes().sum()) if name.as_py() else 0 for name in coded.dictionary]
    return np.array(salts or [0], np.uint64)[coded.indices.to_numpy()] if len(langs) else np.zeros(0, np.uint64)


def _frequent_starts(
    words: Words, hashes: np.ndarray, longest: int, maps: list[np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(n, starts, keys) for n from 1 to ``longest``: the words at which a phrase
    of n words starts that the maps let through, and the phrases' keys.

    A phrase passes if its own bit is set (where there is a map for its length)
    and it passes without its first and without its last word."""
    passed, total = np.ones(len(words) + 1, bool), np.zeros(len(words) + 1, np.uint64)
    for n in range(1, min(longest, len(words)) + 1):
        total = _mix(total[:-1]) + hashes[n - 1 :]
        passed = passed[:-1] & passed[1:] & (words.piece[: len(total)] == words.piece[n - 1 :])
        starts = np.flatnonzero(passed)
        keys = (_mix(total[starts]) >> np.uint64(64 - KEY_BITS)).astype(np.int64)
        if len(maps) >= n:
            bit = keys % MAP_BITS
            set_bits = (maps[n - 1][bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
            passed[starts[~set_bits]] = False
            starts, keys = starts[set_bits], keys[set_bits]
        yield n, starts, keys


def _large_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches joined into tables of about SLICE bytes."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SLICE:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks()


def _dictionary_words(table: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the chunks, their hashes, their chunks' rows, and which of them their chunks own."""
    words = Words(_joined(table.column("chunk")))  # a chunk is one piece
    row = words.piece
    hashes = words.hashes(_lang_salts(table.column("lang").combine_chunks())[row])
    at = np.arange(len(words)) - np.searchsorted(row, row)
    return words, hashes, row, at < table.column("owned").to_numpy()[row]


def _unpacked(maps: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(zlib.decompress(m), np.uint8) for m in maps]


def frequency_map(chunks: DataFrame, length: int, maps: list[bytes], least: int) -> bytes:
    """A packed bitmap of the phrases of ``length`` words that occur ``least`` times or
    more, counted by a hash of KEY_BITS bits. ``maps`` are those of shorter phrases."""
    shared = chunks.sparkSession.sparkContext.broadcast(maps)  # MAP_BITS / 8 bytes each at most

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = _unpacked(shared.value)
        for table in _large_tables(batches):
            words, hashes, row, owned = _dictionary_words(table)
            for n, starts, keys in _frequent_starts(words, hashes, length, unpacked):
                if n < length:
                    continue
                keys, starts = keys[owned[starts]], starts[owned[starts]]
                if len(keys):
                    order = np.argsort(keys)
                    firsts = np.flatnonzero(np.diff(keys[order], prepend=-1))
                    found = np.add.reduceat(table.column("n").to_numpy()[row[starts[order]]], firsts)
                    yield pa.RecordBatch.from_arrays([pa.array(keys[order][firsts]), pa.array(found)], ["key", "n"])

    counted = chunks.select("lang", "chunk", "owned", "n").mapInArrow(count, "key bigint, n bigint").groupBy("key")
    number = F.col("key") % MAP_BITS + 1  # Spark's bitmaps count from 1
    rows = counted.agg(F.sum("n").alias("n")).where(F.col("n") >= least).groupBy(F.bitmap_bucket_number(number).alias("row"))
    found = np.zeros(MAP_BITS // 8, np.uint8)
    for row in rows.agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")).collect():  # MAP_BITS / 8 bytes
        at = (row["row"] - 1) * _BITS_PER_MAP_ROW // 8
        found[at : at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return zlib.compress(found.tobytes(), 1)


def count_phrases(chunks: DataFrame, maps: list[bytes]) -> DataFrame:
    """(lang, phrase, n_words, f): exact counts of the phrases that the maps let through."""
    shared = chunks.sparkSession.sparkContext.broadcast(maps)
    names = ["lang", "phrase", "n_words", "f"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _added_up_in_task(found(batches))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = _unpacked(shared.value)
        for table in _large_tables(batches):
            words, hashes, row, owned = _dictionary_words(table)
            langs, n_chunks = table.column("lang").combine_chunks(), table.column("n").to_numpy()
            for n, starts, _ in _frequent_starts(words, hashes, LONGEST, unpacked):
                first = starts[owned[starts]]
                size = np.full(len(first), n, np.int64)
                yield _summed(langs.take(pa.array(row[first])), words.slices(first, first + n - 1), size, n_chunks[row[first]], names)

    counted = chunks.select("lang", "chunk", "owned", "n").mapInArrow(count, "lang string, phrase string, n_words bigint, f bigint")
    return counted.groupBy("lang", "phrase", "n_words").agg(F.sum("f").alias("f"))


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals): lang, phrase, n_words and f of all phrases of up to
    ``LONGEST`` words that occur ``least`` times, and lang and n, its number of words."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "phrases")
    chunk_dictionary(docs).write.option("compression", "zstd").parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    maps: list[bytes] = []
    for length in range(1, LONGEST + 1):
        maps.append(frequency_map(chunks, length, maps, least))
    count_phrases(chunks, maps).where(F.col("f") >= least).write.parquet(f"{folder}/phrases")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("owned") * F.col("n")).alias("n"))
    return spark.read.parquet(f"{folder}/phrases").withColumn("n_words", F.col("n_words").cast("int")), totals


def _words(phrase: str, first: Column | int, n: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases of two words and more.

    Each cut of a phrase in two compares its count ``a`` with the counts of its
    parts, ``l`` and ``r``; the cut with the lowest score counts, the earliest of equals.
    """
    longer = phrases.where("n_words > 1").join(F.broadcast(totals), "lang")  # one row per language
    cuts = longer.select("lang", "phrase", F.col("f").alias("a"), "n", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": _words("phrase", F.lit(1), F.col("k")), "right": _words("phrase", F.col("k") + 1, F.lit(LONGEST))})
    small = phrases.agg(F.sum(F.length("phrase") + 50)).first()[0] or 0
    parts = F.broadcast(phrases) if small <= 50 * broadcast_limit(phrases) else phrases
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    ratio = F.expr("(1000 * CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0))) DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    best = F.min(F.struct(ratio.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a", "n").agg(best).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def without_absorbed(phrases: DataFrame, percent: int = 100) -> DataFrame:
    """(lang, phrase) of the phrases of two words and more that no longer
    phrase with at least ``percent`` of their count contains."""
    longer = phrases.where("n_words > 1")
    inside = longer.where("n_words > 2").select(
        "lang", "phrase", "n_words", F.col("f").alias("above"), F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)).alias("size")
    )
    inside = inside.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)))
    inside = inside.select("lang", _words("phrase", F.col("first"), F.col("size")).alias("phrase"), F.lit(None).cast("bigint").alias("f"), "above")
    both = longer.select("lang", "phrase", "f", F.lit(0).cast("bigint").alias("above")).union(inside)
    known = both.groupBy("lang", "phrase").agg(F.max("f").alias("f"), F.max("above").alias("above"))
    return known.where(100 * F.col("above") < percent * F.col("f")).select("lang", "phrase")


def mine_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of every collocation in the texts.

    Words are compared in lower case (A-Z only). A NULL text has no words and a
    NULL language is ``und``. Repeated rows count each time, other columns are
    ignored, and an empty table has no collocations. Every text is read whole;
    nothing is sampled or capped.
    """
    plain = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    phrases, totals = frequent_phrases(plain, least)
    return score_phrases(phrases, totals).join(without_absorbed(phrases), ["lang", "phrase"])
