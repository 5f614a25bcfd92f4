"""From raw documents to packed training sequences, in five stages.

``run(spark, sf_dir)`` reads ``<sf_dir>/documents.parquet`` and applies the
stages in order. Every stage takes (spark, docs, sf_dir); its result is written
as Parquet and read again as the next stage's documents, so a lost executor or
a failed stage never repeats earlier ones. All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm import decontamination, jobs, language, near_duplicates, packing, secrets
from paystar.session import read_table, run_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in letters; keep the others unchanged.

    Documents need no language labels: without any, letters alone decide.
    """
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    row = docs.select(F.struct("*").alias("row"), F.col("text"))
    found = language.identify_languages(row, model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every class of near duplicates, keep the document with the smallest id."""
    classes = near_duplicates.group_near_duplicates(docs)
    copies = classes.where(F.col("class_id") != F.col("doc_id")).select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth lies in benchmark passages."""
    passages = decontamination.find_benchmark_passages(
        docs, read_table(spark, sf_dir, "benchmark"), keep=(F.struct("*").alias("row"),)
    )
    return decontamination.judge_contamination(passages).where(~F.col("contaminated")).select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every password and key in the texts; all documents stay."""
    found = secrets.join_findings(docs, jobs.secret_ledger(spark, docs))
    clean = found.withColumn("text", secrets.redact(F.col("text"), F.col("findings")))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("findings") > 0, F.length("text")).otherwise(F.col("n_chars"))
        clean = clean.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces that fill sequences of 4096 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("secret removal", without_secrets),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the documents that pass all stages."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
