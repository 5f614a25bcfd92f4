"""Column names, types and accepted values of the transaction data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw transaction columns, in producer (CSV and message) order, with their types.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("transactionID", T.LongType()),
    ("step", T.LongType()),
    ("type", T.StringType()),
    ("amount", T.DoubleType()),
    ("nameOrig", T.StringType()),
    ("oldbalanceOrg", T.DoubleType()),
    ("newbalanceOrig", T.DoubleType()),
    ("nameDest", T.StringType()),
    ("oldbalanceDest", T.DoubleType()),
    ("newbalanceDest", T.DoubleType()),
    ("isFraud", T.LongType()),
    ("isFlaggedFraud", T.LongType()),
    ("timestamp", T.TimestampNTZType()),
]
RAW_COLUMNS: list[str] = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# The stream landing table keeps the transaction time as unparsed text.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField(n, T.StringType() if n == "timestamp" else t, True)
        for n, t in RAW_FIELDS
    ]
)

# One delivered message of the transaction topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType(), True),
        T.StructField("publish_time", T.TimestampNTZType(), True),
        T.StructField("data", T.BinaryType(), True),
    ]
)

# A landed file, as the binaryFile source presents it.
LANDED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modificationTime", T.TimestampNTZType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# Staged name for each raw column, in staged column order.
STAGED_FROM_RAW: list[tuple[str, str]] = [
    ("id_transaction", "transactionID"),
    ("step", "step"),
    ("date_transaction", "timestamp"),
    ("payment_type", "type"),
    ("amount", "amount"),
    ("name_sender", "nameOrig"),
    ("old_balance_sender", "oldbalanceOrg"),
    ("new_balance_sender", "newbalanceOrig"),
    ("name_recipient", "nameDest"),
    ("old_balance_recipient", "oldbalanceDest"),
    ("new_balance_recipient", "newbalanceDest"),
    ("is_fraud", "isFraud"),
    ("is_flagged_fraud", "isFlaggedFraud"),
]
STAGED_COLUMNS: list[str] = [staged for staged, _ in STAGED_FROM_RAW]

# The fact keeps every staged column but the payment-type text, then adds the three ids.
FACT_BASE_COLUMNS: list[str] = [c for c in STAGED_COLUMNS if c != "payment_type"]
FACT_COLUMNS: list[str] = FACT_BASE_COLUMNS + ["id_payment_type", "id_sender", "id_recipient"]

# Accepted values of the staged checks.
PAYMENT_TYPES: tuple[str, ...] = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")
FRAUD_LABEL = "Fraud"
NOT_FRAUD_LABEL = "Not Fraud"
FRAUD_LABELS: tuple[str, ...] = (FRAUD_LABEL, NOT_FRAUD_LABEL)

# Text form of a transaction time in CSV files, messages and the landing table.

# Namespaces of the batch warehouse and of the stream landing table.
BATCH_NAMESPACE = "final_project_data"
STREAM_NAMESPACE = "stream_pubsub"
