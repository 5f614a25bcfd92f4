"""Serving batch and stream transactions together, and merging the stream
landing table into the raw batch table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.functions.parsing import parse_timestamp_ntz
from paystar.operators.warehouse import broadcast_limit
from paystar.schemas import RAW_COLUMNS
from paystar.session import materialize

SERVING_COLUMNS = [
    "step",
    "type",
    "amount",
    "nameOrig",
    "nameDest",
    "isFraud",
    "isFlaggedFraud",
    "timestamp",
]


def landing_as_raw(landing: DataFrame) -> DataFrame:
    """Landing rows in the raw schema: the text time parsed, other values unchanged."""
    return landing.select(
        *[
            parse_timestamp_ntz("timestamp").alias(c) if c == "timestamp" else F.col(c)
            for c in RAW_COLUMNS
        ]
    )


def serving_view(raw: DataFrame, landing: DataFrame) -> DataFrame:
    """One row per transaction id in either table, preferring the batch copy.

    A single aggregation on transactionID: ``min_by`` over a source priority
    picks the row to serve, and ``copies`` counts rows in both tables.
    """
    batch = raw.where(F.col("transactionID").isNotNull()).select(
        "transactionID", F.lit(0).alias("_priority"), *SERVING_COLUMNS
    )
    stream = (
        landing_as_raw(landing)
        .where(F.col("transactionID").isNotNull())
        .select("transactionID", F.lit(1).alias("_priority"), *SERVING_COLUMNS)
    )
    both = batch.unionByName(stream)
    served = both.groupBy("transactionID").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("_priority").alias("_priority"),
        F.min_by(F.struct(*SERVING_COLUMNS), F.col("_priority")).alias("_row"),
    )
    return served.select(
        "transactionID",
        F.when(F.col("_priority") == 0, F.lit("batch")).otherwise(F.lit("stream")).alias("source"),
        F.col("copies").cast("long").alias("copies"),
        *[F.col(f"_row.{c}").alias(c) for c in SERVING_COLUMNS],
    )


def absent_from(target: DataFrame, source: DataFrame) -> DataFrame:
    """Distinct source rows whose transaction id the target does not hold; rows
    with a NULL id are skipped.

    When the source is small enough (its distinct ids are counted), the
    target is scanned once with a broadcast semi-join to find the ids it
    already holds, so the large target is never shuffled. Otherwise a
    shuffled anti-join is used.
    """
    source = source.where(F.col("transactionID").isNotNull())
    source_ids = source.select("transactionID").distinct()
    if source_ids.count() <= broadcast_limit(source):
        held = target.select("transactionID").join(F.broadcast(source_ids), "transactionID", "left_semi")
        held = held.distinct()
        return source.join(F.broadcast(held), "transactionID", "left_anti").distinct()
    return source.join(target.select("transactionID"), "transactionID", "left_anti").distinct()


def rows_missing_from(target: DataFrame, landing: DataFrame) -> DataFrame:
    """``absent_from`` for landing rows, returned in the raw schema."""
    return absent_from(target, landing_as_raw(landing))


def first_by_id(raw: DataFrame, n: int = 35) -> DataFrame:
    """The ``n`` rows with the smallest transaction ids (NULL ids left out).

    Planned as a per-partition top-n and one merge of n rows per partition.
    """
    return raw.where(F.col("transactionID").isNotNull()).orderBy(F.col("transactionID").asc()).limit(n)


def merge_missing_transactions(target_table: str, landing: DataFrame) -> DataFrame:
    """Insert into the catalog table ``target_table`` the distinct landing rows
    whose transaction id it lacks; existing rows are never changed or removed.

    Running the merge again inserts nothing, since every id it could insert
    is then held by the target.
    """
    spark = landing.sparkSession
    target = spark.table(target_table)
    new_rows = rows_missing_from(target, landing)
    # The new rows are computed from the target itself, so cut that dependency
    # (a reliable checkpoint) before writing into it.
    staged = materialize(new_rows)
    staged.select(*RAW_COLUMNS).write.insertInto(target_table)
    spark.catalog.refreshTable(target_table)
    return spark.table(target_table)
