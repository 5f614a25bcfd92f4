"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its five-word shingles. A shingle weighs its
number of occurrences times 1 to 2, more for rare words. Improved consistent
weighted sampling (Ioffe, ICDM 2010) draws samples that two documents share
with a chance equal to their weighted Jaccard similarity; groups of samples
(bands) select candidates, whose similarity is then computed from the texts.

Documents with the same words are one text from the start. In every band, the
texts of a bucket are first compared with its most central text (the one that
meets most others in all bands) and with its smallest id. That links large
groups of copies without comparing them pair by pair. All other texts that
share a bucket and are not linked yet, such as letters written from one
template, are then compared in blocks of a bounded size. A task holds one block
at a time and passes on only the links that join texts not joined before, so
a group of texts gives fewer links than it has texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm.tokens import slices_by_bytes, slices_by_sizes, text_bytes
from paystar.operators.patterns import connected_components
from paystar.session import run_folder, small_batches

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 16 bands of 4 samples miss a pair of similarity 0.8 once in 4,600 times.
BANDS, BAND_SAMPLES = 16, 4
# Shingles of the texts in a cell; a block is two cells of a bucket.
CELL_SHINGLES = 250_000
# Words in fewer than one in RARE documents weigh most; so at most RARE times
# the mean number of distinct words per document have a weight to look up.
RARE = 1000
NOT_A_WORD = r"[^\p{L}\p{N}]+"


def word_weights(texts: DataFrame) -> dict[str, float]:
    """0 to 1 for every word found in at least one in RARE documents:
    its inverse document frequency, with 1 standing for one in RARE."""
    total = max(texts.count(), 1)
    words = F.array_distinct(F.split(F.lower("text"), NOT_A_WORD))
    counts = texts.select(F.explode(words).alias("word")).groupBy("word").count()
    frequent = counts.where(F.col("count") * RARE >= F.lit(total)).where(F.col("count") > 1)
    return {r["word"]: float(np.log(total / r["count"]) / np.log(RARE)) for r in frequent.collect()}


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Quantile tables of Gamma(2, 1), of its logarithm and of Uniform(0, 1)."""
    grid = np.linspace(0, 40, 400_001)
    share = 1 - (1 + grid) * np.exp(-grid)
    middle = (np.arange(1 << 16) + 0.5) / (1 << 16)
    gamma = np.interp(middle, share, grid)
    return gamma.astype(np.float32), np.log(gamma).astype(np.float32), middle.astype(np.float32)


def shingle_sets(texts: pa.Array, weights: dict[str, float]) -> tuple[np.ndarray, ...]:
    """(first shingle of each text, shingle hashes, weights, digests of the words).

    Shingles are distinct and sorted within a text. A text of one to four words
    is one shingle; a text without words has none.
    """
    words = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), NOT_A_WORD)
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    rarity = np.fromiter((weights.get(w, 1.0) for w in distinct), np.float32, len(distinct))
    place = coded.indices.to_numpy()
    sizes = np.diff(words.offsets.to_numpy()).astype(np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    real = np.array([w != "" for w in distinct], bool)[place] if len(place) else np.zeros(0, bool)
    place, text = place[real], text[real]
    sizes = np.bincount(text, minlength=len(texts))
    ends = np.cumsum(sizes)
    code = hashes[place] if len(place) else np.zeros(0, np.uint64)
    digests = [xxhash.xxh3_128_digest(code[e - n : e].tobytes()) for e, n in zip(ends, sizes, strict=True)]
    left = ends[text] - np.arange(len(text))  # words from here to the end of the text
    short = sizes[text] < SHINGLE_WORDS
    mixed, rare, n = np.zeros(len(code), np.uint64), np.zeros(len(code), np.float32), np.zeros(len(code), np.float32)
    for k in range(SHINGLE_WORDS):
        upto = len(code) - k
        inside = left[:upto] > k
        mixed[:upto] = np.where(inside, (mixed[:upto] ^ code[k:]) * np.uint64(0x9E3779B97F4A7C15), mixed[:upto])
        mixed ^= mixed >> np.uint64(29)
        rare[:upto] += np.where(inside, rarity[place[k:]], 0)
        n[:upto] += inside
    starts = np.where(short, left == sizes[text], left >= SHINGLE_WORDS)
    text, mixed, rare = text[starts], mixed[starts], (rare / np.maximum(n, 1))[starts]
    order = np.lexsort((mixed, text))
    text, mixed, rare = text[order], mixed[order], rare[order]
    new = np.flatnonzero(np.concatenate([[True], (mixed[1:] != mixed[:-1]) | (text[1:] != text[:-1])])[: len(text)])
    times = np.diff(new, append=len(text)).astype(np.float32)
    return np.searchsorted(text[new], np.arange(len(texts) + 1)), mixed[new], times * (1 + rare[new]), digests


def draw_samples(first: np.ndarray, hashes: np.ndarray, weights: np.ndarray, numbers: range) -> Iterator[np.ndarray]:
    """For every sample number, 32 bits that name the shingle and weight drawn
    from each text that has shingles."""
    gamma, log_gamma, uniform = _draws()
    starts = first[:-1][np.diff(first) > 0]
    log_weight = np.log(weights).astype(np.float32)
    for sample in numbers:
        x = (hashes + np.uint64((sample + 1) * 0xA24BAED4963EE407 % (1 << 64))) * np.uint64(0x9FB21C651E98DF25)
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        r = gamma[x >> np.uint64(48)]
        b = uniform[(x >> np.uint64(32)) & np.uint64(0xFFFF)]
        t = np.floor(log_weight / r + b)
        cost = log_gamma[(x >> np.uint64(16)) & np.uint64(0xFFFF)] - r * (t - b + 1)
        bits = cost.view(np.int32)
        ordered = (bits ^ ((bits >> 31) & np.int32(0x7FFFFFFF))).astype(np.int64) + (1 << 31)
        identity = (hashes ^ (t.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) & np.uint64(0xFFFFFFFF)
        yield np.minimum.reduceat((ordered.astype(np.uint64) << np.uint64(32)) | identity, starts) & np.uint64(0xFFFFFFFF)


def band_keys(first: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One row of BANDS keys per text that has shingles."""
    keys = np.zeros((np.count_nonzero(np.diff(first)), BANDS), np.uint64)
    for sample, chosen in enumerate(draw_samples(first, hashes, weights, range(BANDS * BAND_SAMPLES))):
        band = sample // BAND_SAMPLES
        keys[:, band] = (keys[:, band] ^ chosen) * np.uint64(0x9E3779B97F4A7C15)
        keys[:, band] ^= keys[:, band] >> np.uint64(31)
    return keys + np.arange(BANDS, dtype=np.uint64)


def _signatures(texts: DataFrame, weights) -> DataFrame:
    """(doc, words digest, band keys, number of distinct shingles); texts without words have no bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices_by_bytes(batch.column(1), 4 << 20):
                first, hashes, weight, digests = shingle_sets(batch.column(1)[start:stop], weights.value)
                filled = np.diff(first) > 0
                keys = band_keys(first, hashes, weight) if filled.any() else np.zeros((0, BANDS), np.uint64)
                offsets = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
                bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64)))
                columns = [batch.column(0)[start:stop], pa.array(digests, pa.binary()), bands, pa.array(np.diff(first))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "digest", "bands", "shingles"])

    return texts.mapInArrow(sign, "doc bigint, digest binary, bands array<bigint>, shingles bigint")


def _unlinked(buckets: DataFrame, linked: DataFrame, leads: DataFrame) -> DataFrame:
    """(block, doc, part) of the texts that share a bucket with a text of another
    part, leaving out the two that all others were compared with.

    A bucket is dealt into cells of about CELL_SHINGLES shingles, and any two
    cells are a block, so every two texts of a bucket meet in a block.
    """
    others = buckets.where((F.col("doc") != F.col("smallest")) & (F.col("doc") != F.col("central"))).select("band", "doc")
    parts = linked.select(F.col("node").alias("doc"), F.col("component").alias("part"))
    others = others.join(parts, "doc", "left").join(leads.select(F.col("lead").alias("doc"), "shingles"), "doc")
    others = others.select("band", "doc", F.coalesce("part", "doc").alias("part"), "shingles")
    mixed = others.groupBy("band").agg(
        F.ceil(F.sum("shingles") / CELL_SHINGLES).alias("cells"), F.min("part").alias("_low"), F.max("part").alias("_high")
    )
    cell = F.pmod(F.xxhash64("doc"), F.col("cells"))
    dealt = others.join(mixed.where(F.col("_low") < F.col("_high")).select("band", "cells"), "band").withColumn("cell", cell)
    partners = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("cells") - 1), lambda c: (c != F.col("cell")) | (F.col("cells") == 1))
    dealt = dealt.withColumn("other", F.explode(partners))
    return dealt.select(F.xxhash64("band", F.least("cell", "other"), F.greatest("cell", "other")).alias("block"), "doc", "part")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows, sorted by their first column, with all rows of a block in one table."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held else table
        changes = np.flatnonzero(np.diff(table.column(0).to_numpy()))
        cut = changes[-1] + 1 if len(changes) else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut)
    if held:
        yield held


def joining_links(
    parts: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, weights: np.ndarray, similarity: float
) -> Iterator[tuple[int, int]]:
    """Similar pairs among texts given by their shingles, as places in ``parts``:
    enough of them to join all parts that any similar pair joins."""
    least = similarity * (1 - 1e-6)
    text = np.repeat(np.arange(len(sizes)), sizes)
    total = np.bincount(text, weights, len(sizes))
    _, code, found = np.unique(hashes, return_inverse=True, return_counts=True)
    # A similar pair shares that part of either text's weight; only shingles of two texts can be shared.
    common = found[code] > 1
    may = np.bincount(text[common], weights[common], len(sizes)) >= least * total
    common &= may[text]
    text, code, weights = text[common], code[common], weights[common]
    texts, starts = np.unique(text, return_index=True)
    part = np.unique(parts[texts], return_inverse=True)[1]
    if not len(texts) or part.max() == 0:
        return
    total, stops = total[texts], np.append(starts[1:], len(text))
    own = np.zeros(len(found), weights.dtype)
    # Of two texts in different parts, one at least is outside the largest part.
    for x in np.flatnonzero(part != np.bincount(part).argmax()):
        mine = slice(starts[x], stops[x])
        own[code[mine]] = weights[mine]
        shared = np.add.reduceat(np.minimum(own[code], weights), starts)
        own[code[mine]] = 0
        similar = np.flatnonzero((shared >= least * (total + total[x] - shared)) & (part != part[x]))
        joined, first = np.unique(part[similar], return_index=True)
        for y in similar[first]:
            yield texts[x], texts[y]
        part[np.isin(part, joined)] = part[x]


def _links_in_blocks(unlinked: DataFrame, texts: DataFrame, weights, similarity: float) -> DataFrame:
    """(a, b): similar texts of different parts, enough to join the parts of each block."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            table = table.combine_chunks()
            block, doc, part = (table.column(i).to_numpy() for i in range(3))
            text = table.column(3).combine_chunks()
            sets = [shingle_sets(text[start:stop], weights.value) for start, stop in slices_by_bytes(text, 4 << 20)]
            sizes, hashes, weight = (np.concatenate(x) for x in zip(*((np.diff(s[0]), s[1], s[2]) for s in sets), strict=True))
            first = np.concatenate([[0], np.cumsum(sizes)])
            edges = np.flatnonzero(np.diff(block)) + 1
            found = []
            for start, stop in zip([0, *edges], [*edges, len(block)], strict=True):
                inside = slice(first[start], first[stop])
                links = joining_links(part[start:stop], sizes[start:stop], hashes[inside], weight[inside], similarity)
                found += [(doc[start + x], doc[start + y]) for x, y in links]
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    rows = unlinked.join(texts, "doc").select("block", "doc", "part", "text")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a bigint, b bigint")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    # Only the texts of a pair move to the joins; most texts have no partner.
    found = pairs
    for side in ("b", "a"):
        wanted = texts.select(F.col("doc").alias(side), F.col("text").alias(f"text_{side}"))
        found = found.join(wanted.join(pairs.select(side).distinct(), side, "left_semi"), side)
    return found


def pair_slices(batch: pa.RecordBatch, limit: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """(start, stop) ranges of the rows (a, b, text_a, text_b) with about ``limit``
    bytes of text each. Neighbouring rows with the same ``a`` count its text once."""
    new = np.diff(batch.column(0).to_numpy(), prepend=-1) != 0
    new[:1] = True
    return slices_by_sizes(text_bytes(batch.column(3)) + text_bytes(batch.column(2)) * new, limit)


def _similar(pairs: DataFrame, weights, similarity: float) -> DataFrame:
    """The pairs whose texts reach ``similarity`` in weighted Jaccard."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pair_slices(batch):
                part = batch.slice(start, stop - start)
                a_ids, place = np.unique(part.column(0).to_numpy(), return_index=True)
                one = shingle_sets(part.column(2).take(pa.array(place)), weights.value)
                two = shingle_sets(part.column(3), weights.value)
                keep = np.zeros(len(part), bool)
                for i, a in enumerate(np.searchsorted(a_ids, part.column(0).to_numpy())):
                    x, y = slice(one[0][a], one[0][a + 1]), slice(two[0][i], two[0][i + 1])
                    _, p, q = np.intersect1d(one[1][x], two[1][y], assume_unique=True, return_indices=True)
                    shared = np.minimum(one[2][x][p], two[2][y][q]).sum()
                    keep[i] = shared >= similarity * (one[2][x].sum() + two[2][y].sum() - shared) * (1 - 1e-6)
                yield part.select(["a", "b"]).filter(pa.array(keep))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a bigint, b bigint")


def group_near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """(doc_id, class_id) for every distinct id: classes are documents linked
    by similarity, named by their smallest id.

    NULL, empty and wordless texts stay alone. Texts with the same words are
    similar whatever their case, punctuation and white space. Repeated rows
    count once; a NULL id is left out. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    weights = spark.sparkContext.broadcast(word_weights(texts))  # bounded by RARE
    folder = run_folder(spark, "near-duplicates")
    with small_batches(spark):
        _signatures(texts, weights).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    same = signed.where(F.size("bands") > 0).groupBy("digest").agg(
        F.min("doc").alias("lead"), F.first("bands").alias("bands"), F.first("shingles").alias("shingles")
    )
    same.write.parquet(f"{folder}/texts")
    leads = spark.read.parquet(f"{folder}/texts")

    bands = leads.select(F.col("lead").alias("doc"), F.explode("bands").alias("band"))
    sizes = bands.groupBy("band").count().where(F.col("count") > 1)
    met = bands.join(sizes, "band")
    central = met.groupBy("doc").agg(F.sum("count").alias("met"))
    ranked = met.join(central, "doc").select("band", "doc", "met")
    chosen = ranked.groupBy("band").agg(F.min("doc").alias("_smallest"), F.min(F.struct(-F.col("met"), "doc")).alias("_central"))
    led = ranked.join(chosen, "band").select("band", "doc", F.col("_smallest").alias("smallest"), F.col("_central.doc").alias("central"))
    led.write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")
    partners = F.explode(F.array_distinct(F.array("smallest", "central"))).alias("a")
    pairs = buckets.select(F.col("doc").alias("b"), partners).where(F.col("a") != F.col("b"))
    pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    with small_batches(spark):
        _similar(_with_texts(pairs, texts), weights, similarity).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    linked = connected_components(links, "a", "b")

    _unlinked(buckets, linked, leads).write.parquet(f"{folder}/unlinked")
    unlinked = spark.read.parquet(f"{folder}/unlinked")
    if not unlinked.isEmpty():
        with small_batches(spark):
            _links_in_blocks(unlinked, texts, weights, similarity).write.parquet(f"{folder}/more-links")
        more = spark.read.parquet(f"{folder}/more-links")
        if not more.isEmpty():
            linked = connected_components(links.union(more), "a", "b")
    classes = leads.select("digest", "lead").join(linked, F.col("lead") == F.col("node"), "left")
    classes = classes.select("digest", F.coalesce("component", "lead").alias("class_id"))
    members = signed.select("doc", F.when(F.size("bands") > 0, F.col("digest")).alias("digest"))
    found = members.join(classes, "digest", "left").groupBy("doc").agg(F.min("class_id").alias("class_id"))
    return found.select(F.col("doc").alias("doc_id"), F.coalesce("class_id", "doc").alias("class_id"))
