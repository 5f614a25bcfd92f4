"""The batch job: landed exports to the raw table, then the model run.

Landed files are parsed once: archive entries and parsed lines are kept
(memory, spilling to disk) while the raw table, the rejected lines and the
refused files are written from them, so archives are not opened again for
each output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.plans.models import ModelRun, run_models
from paystar.schemas import BATCH_NAMESPACE, RAW_COLUMNS
from paystar.sources.csv import parse_fields
from paystar.sources.landed import csv_lines, file_entries, refused_files
from paystar.sources.tables import files_as_table, register_external_parquet


@dataclass
class IngestResult:
    raw: DataFrame
    rejected: DataFrame
    refused: DataFrame


def ingest_landed_files(
    spark: SparkSession,
    files: DataFrame,
    location: str,
    namespace: str = BATCH_NAMESPACE,
) -> IngestResult:
    """Parse every landed '.zip' and '.csv' file into the typed raw table.

    Writes, replacing earlier output: the raw Parquet folder (registered as
    ``<namespace>.raw_fraud`` over the files, no copy), the rejected lines
    (source, line number, text, reason) and the refused files (path, reason).
    """
    entries = file_entries(files).persist(StorageLevel.MEMORY_AND_DISK)
    lines = csv_lines(files, entries)
    parsed = parse_fields(lines.where(F.col("line_no") > 1), ["source", "line_no"]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        raw_path = f"{location}/raw_fraud"
        parsed.where(F.col("reason").isNull()).select(*RAW_COLUMNS).write.mode("overwrite").parquet(raw_path)
        rejected_path = f"{location}/rejected_lines"
        parsed.where(F.col("reason").isNotNull()).select(
            "source", "line_no", F.col("line").alias("text"), "reason"
        ).write.mode("overwrite").parquet(rejected_path)
        refused_path = f"{location}/refused_files"
        refused_files(files, entries).write.mode("overwrite").parquet(refused_path)
    finally:
        parsed.unpersist()
        entries.unpersist()
    register_external_parquet(spark, f"{namespace}.raw_fraud", raw_path)
    return IngestResult(
        raw=spark.read.parquet(raw_path),
        rejected=spark.read.parquet(rejected_path),
        refused=spark.read.parquet(refused_path),
    )


def run_batch(
    spark: SparkSession, files: DataFrame, location: str, namespace: str = BATCH_NAMESPACE
) -> tuple[IngestResult, ModelRun]:
    """Landed files to raw table, then every model and check on it (checks warn)."""
    ingest = ingest_landed_files(spark, files, location, namespace)
    models = run_models(spark, files_as_table(f"{location}/raw_fraud"), location, namespace)
    return ingest, models
