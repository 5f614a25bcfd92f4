"""The corpus operators applied to a folder of tables.

Each job takes (spark, tables_dir), reads ``<tables_dir>/<name>.parquet`` whole
and returns one row per document, page or piece.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.llm import (
    collocations,
    decontamination,
    language,
    main_text,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secrets,
    token_files,
    vector_codes,
    warc,
)
from paystar.llm.sampling import fold
from paystar.operators.warehouse import broadcast_limit
from paystar.session import read_table, run_folder

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row per piece."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents written to compact files and read back, one row per document."""
    folder = run_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_path())
    stored = token_files.read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, symbol, line and repetition figures of every document, and whether it is kept."""
    judged = quality_rules.judge_quality(read_table(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "broken_rules",
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and from which items."""
    passages = decontamination.find_benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return decontamination.judge_contamination(passages).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_ledger(spark: SparkSession, docs: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Scan the text versions that ``earlier`` lacks, store them, and return the whole ledger."""
    folder = run_folder(spark, "secret-ledger")
    secrets.scan_versions(docs, earlier).write.parquet(folder)
    new = spark.read.parquet(folder)
    return new if earlier is None else earlier.unionByName(new)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal keys of every document, with their places."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.join_findings(docs, secret_ledger(spark, docs)).drop("text")
    base = F.filter("findings", lambda f: f["rank"] < len(secrets.BASE_RULES))
    kinds = F.transform("findings", lambda f: f["kind"])
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, rule.kind)) for rule in secrets.BASE_RULES]
    return found.select(
        "doc_id",
        *[n.cast("bigint").alias(f"n_{rule.kind}") for n, rule in zip(counts, secrets.BASE_RULES, strict=True)],
        F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
        secrets.span_list(F.col("findings")).alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw a quarter of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    model = language.learn_languages(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw a fifth of the labels."""
    folder = run_folder(spark, "quality-features")
    quality_classifier.text_features(read_table(spark, tables_dir, "documents")).write.parquet(folder)
    features = spark.read.parquet(folder)
    held_out = fold("doc_id", 5) == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = quality_classifier.score_quality(features, quality_classifier.learn_quality(features, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    texts = main_text.extract_main_text(pages, main_text.learn_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier in the corpus."""
    left = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return left.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicate documents that every document belongs to."""
    return near_duplicates.group_near_duplicates(read_table(spark, tables_dir, "documents"))


def vector_codes_with_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as one byte per part, with its error and that of its whole label."""
    codes, books = vector_codes.compress_vectors(read_table(spark, tables_dir, "embeddings"))
    folder = run_folder(spark, "vector-codes")
    codes.write.parquet(folder)
    codes = spark.read.parquet(folder)
    per_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    if per_label.count() <= broadcast_limit(codes):
        per_label = F.broadcast(per_label)
    numbers = ",".join(str(n) for book in books for entry in book.tolist() for n in entry)
    joined = codes.join(per_label, codes["label"].eqNullSafe(per_label["of_label"]), "left")
    return joined.select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All web pages written to WARC files and read back, one row per record."""
    folder = run_folder(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)
    revisit = F.col("type") == "revisit"
    return records.select(
        warc.page_of("record_id").alias("page_id"),
        "payload_bytes",
        F.when(revisit, F.col("payload_digest")).otherwise(warc.base32_sha1(F.col("payload"))).alias("payload_digest"),
        F.col("type").alias("record_type"),
        warc.page_of("refers_to").alias("refers_to"),
    )


def top_collocations(spark: SparkSession, tables_dir: str, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of every language, best first."""
    found = collocations.mine_collocations(read_table(spark, tables_dir, "documents"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
