"""Staging: readable names and labels for raw and landed transactions.

All functions are single projections or filters, so Catalyst fuses them into
the scan's whole-stage code and prunes unread columns down to the Parquet
reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.functions.labels import decode_label, is_fraud_label
from paystar.functions.parsing import parse_timestamp_ntz
from paystar.schemas import FACT_BASE_COLUMNS, STAGED_FROM_RAW

LABEL_COLUMNS = {"is_fraud", "is_flagged_fraud"}


def rename_raw(raw: DataFrame) -> DataFrame:
    """Raw columns under their staged names and order; every value unchanged
    (the labels keep their integer codes)."""
    return raw.select(*[F.col(src).alias(dst) for dst, src in STAGED_FROM_RAW])


def _staged(raw: DataFrame, time: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    cols = [F.col(c) for c in keep]
    for dst, src in STAGED_FROM_RAW:
        if dst in LABEL_COLUMNS:
            cols.append(decode_label(src).alias(dst))
        elif dst == "date_transaction":
            cols.append(time.alias(dst))
        else:
            cols.append(F.col(src).alias(dst))
    return raw.select(*cols)


def stage(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The staging model: every raw row, renamed, with text fraud labels.

    Text is passed through untouched (no trimming or case folding), NaN stays
    NaN, and undecodable label codes become NULL so the checks can see them.
    ``keep`` columns are passed through in front.
    """
    return _staged(raw, F.col("timestamp"), keep)


def stage_landing(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage stream landing rows like batch rows, parsing the text time;
    ``keep`` columns are passed through in front."""
    return _staged(landing, parse_timestamp_ntz("timestamp"), keep)


def fact_base_columns(staged: DataFrame) -> DataFrame:
    """The staged columns the fact keeps (all but payment_type), in fact order."""
    return staged.select(*FACT_BASE_COLUMNS)


def fraud_rows(df: DataFrame) -> DataFrame:
    """Rows where either label is exactly 'Fraud'; a NULL label never matches.

    On a stored fact the two equality tests reach the Parquet reader as
    pushed filters.
    """
    return df.where(
        (F.col("is_fraud") == F.lit("Fraud")) | (F.col("is_flagged_fraud") == F.lit("Fraud"))
    )


def in_time_order(staged: DataFrame) -> DataFrame:
    """Staged rows ordered by time, then transaction id, NULLs first.

    A global sort: Spark samples range boundaries and sorts each range in
    parallel, so no single task holds all rows.
    """
    return staged.orderBy(
        F.col("date_transaction").asc_nulls_first(), F.col("id_transaction").asc_nulls_first()
    )


__all__ = [
    "rename_raw",
    "stage",
    "stage_landing",
    "fact_base_columns",
    "fraud_rows",
    "in_time_order",
    "is_fraud_label",
]


# Reference SQL (DuckDB dialect, over a view named raw_fraud) stating what the
# staging functions return; tests compare the DataFrame results with it.
STAGED_SELECT_SQL = """
SELECT transactionID AS id_transaction, step, "timestamp" AS date_transaction,
       "type" AS payment_type, amount,
       nameOrig AS name_sender, oldbalanceOrg AS old_balance_sender, newbalanceOrig AS new_balance_sender,
       nameDest AS name_recipient, oldbalanceDest AS old_balance_recipient, newbalanceDest AS new_balance_recipient,
       CASE isFraud WHEN 0 THEN 'Not Fraud' WHEN 1 THEN 'Fraud' END AS is_fraud,
       CASE isFlaggedFraud WHEN 0 THEN 'Not Fraud' WHEN 1 THEN 'Fraud' END AS is_flagged_fraud
FROM raw_fraud
"""
STAGED_TRANSACTIONS_SQL = STAGED_SELECT_SQL
RENAMED_TRANSACTIONS_SQL = """
SELECT transactionID AS id_transaction, step, "timestamp" AS date_transaction,
       "type" AS payment_type, amount,
       nameOrig AS name_sender, oldbalanceOrg AS old_balance_sender, newbalanceOrig AS new_balance_sender,
       nameDest AS name_recipient, oldbalanceDest AS old_balance_recipient, newbalanceDest AS new_balance_recipient,
       isFraud AS is_fraud, isFlaggedFraud AS is_flagged_fraud
FROM raw_fraud
"""
DECODED_FRAUD_LABELS_SQL = """
SELECT transactionID, isFraud, CASE isFraud WHEN 0 THEN 'Not Fraud' WHEN 1 THEN 'Fraud' END AS is_fraud
FROM raw_fraud
"""
DECODED_FLAG_LABELS_SQL = """
SELECT transactionID, isFlaggedFraud,
       CASE isFlaggedFraud WHEN 0 THEN 'Not Fraud' WHEN 1 THEN 'Fraud' END AS is_flagged_fraud
FROM raw_fraud
"""
FACT_BASE_ROWS_SQL = f"""
SELECT id_transaction, step, date_transaction, amount, name_sender, old_balance_sender,
       new_balance_sender, name_recipient, old_balance_recipient, new_balance_recipient,
       is_fraud, is_flagged_fraud
FROM ({STAGED_SELECT_SQL}) stg
"""
FRAUD_TRANSACTIONS_SQL = f"""
SELECT * FROM ({STAGED_SELECT_SQL}) stg WHERE is_fraud = 'Fraud' OR is_flagged_fraud = 'Fraud'
"""
TRANSACTIONS_IN_TIME_ORDER_SQL = f"""
SELECT * FROM ({STAGED_SELECT_SQL}) stg
ORDER BY date_transaction NULLS FIRST, id_transaction NULLS FIRST
"""
STAGED_LANDING_ROWS_SQL = """
SELECT transactionID AS id_transaction, step,
       CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS date_transaction,
       "type" AS payment_type, amount,
       nameOrig AS name_sender, oldbalanceOrg AS old_balance_sender, newbalanceOrig AS new_balance_sender,
       nameDest AS name_recipient, oldbalanceDest AS old_balance_recipient, newbalanceDest AS new_balance_recipient,
       CASE isFraud WHEN 0 THEN 'Not Fraud' WHEN 1 THEN 'Fraud' END AS is_fraud,
       CASE isFlaggedFraud WHEN 0 THEN 'Not Fraud' WHEN 1 THEN 'Fraud' END AS is_flagged_fraud
FROM fraud_online_stream
"""
