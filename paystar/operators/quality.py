"""The sixteen data-quality checks on staging, and their report.

- unique on id_transaction: distinct non-NULL values held by 2+ rows
- not_null on 12 columns: rows holding NULL (NaN and empty text are values)
- accepted_values on payment_type and both labels: distinct non-NULL values
  outside the list (comparison is exact)

All NULL counts come from one aggregate over one scan. Values outside the
accepted lists are filtered before they are grouped, so that shuffle only
moves the rare bad rows. The report stays a lazy DataFrame of 16 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.functions.parsing import epoch_seconds
from paystar.operators.staging import STAGED_SELECT_SQL
from paystar.schemas import FRAUD_LABELS, PAYMENT_TYPES

NOT_NULL_COLUMNS: list[str] = [
    "id_transaction",
    "step",
    "date_transaction",
    "payment_type",
    "name_sender",
    "old_balance_sender",
    "new_balance_sender",
    "name_recipient",
    "old_balance_recipient",
    "new_balance_recipient",
    "is_fraud",
    "is_flagged_fraud",
]
ACCEPTED_VALUES: dict[str, tuple[str, ...]] = {
    "payment_type": PAYMENT_TYPES,
    "is_fraud": FRAUD_LABELS,
    "is_flagged_fraud": FRAUD_LABELS,
}

SEVERITY_WARN = "warn"
SEVERITY_ERROR = "error"


class QualityGateError(RuntimeError):
    """Raised when a check at error severity fails."""


def repeated_values(staged: DataFrame, column: str = "id_transaction") -> DataFrame:
    """Each non-NULL value held by two or more rows, with its number of rows."""
    return (
        staged.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def null_counts(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column, null_rows) for each checked column, from a single aggregate."""
    columns = columns or NOT_NULL_COLUMNS
    counts = staged.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("null_rows")) for c in columns])
    return counts.select(F.inline(pairs))


def unaccepted_values(staged: DataFrame, accepted: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """(column, value, rows) for every non-NULL value outside its accepted list."""
    accepted = accepted or ACCEPTED_VALUES
    bad = F.array(
        *[
            F.when(
                F.col(c).isNotNull() & ~F.col(c).isin(*values),
                F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")),
            )
            for c, values in accepted.items()
        ]
    )
    flagged = staged.select(F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("_bad"))
    return flagged.groupBy("_bad.column", "_bad.value").agg(F.count(F.lit(1)).alias("rows"))


def check_report(staged: DataFrame, severity: str = SEVERITY_WARN) -> DataFrame:
    """All 16 checks as (check, column, failures, severity, status).

    status is 'pass' when failures = 0, else the severity.
    """
    spark = staged.sparkSession
    unique = repeated_values(staged).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique").alias("check"), F.lit("id_transaction").alias("column"), "failures"
    )
    not_null = null_counts(staged).select(
        F.lit("not_null").alias("check"), "column", F.col("null_rows").alias("failures")
    )
    accepted_columns = spark.createDataFrame([(c,) for c in ACCEPTED_VALUES], "column string")
    bad_counts = unaccepted_values(staged).groupBy("column").agg(F.count(F.lit(1)).alias("failures"))
    accepted = accepted_columns.join(bad_counts, "column", "left").select(
        F.lit("accepted_values").alias("check"),
        "column",
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
    )
    report = unique.unionByName(not_null).unionByName(accepted)
    return report.select(
        "check",
        "column",
        F.col("failures").cast("long").alias("failures"),
        F.lit(severity).alias("severity"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit(severity)).alias("status"),
    )


STEP_ORIGIN = "2025-03-01 00:00:00"


def step_time_mismatches(raw, origin: str = STEP_ORIGIN):
    """Rows whose time lies outside the hour their step names.

    Step s covers [origin + (s - 1) hours, origin + s hours). ``hours_off`` is
    how many whole hours the time lies after the start of that hour (negative
    for rows timed before their step, as late deliveries are). Rows with a NULL
    step or time are not considered.
    """
    start = F.lit(origin).cast("timestamp_ntz")
    offset = epoch_seconds("timestamp") - epoch_seconds(start) - (F.col("step") - 1) * 3600
    hours_off = F.floor(offset / F.lit(3600)).cast("long")
    return (
        raw.where(F.col("step").isNotNull() & F.col("timestamp").isNotNull())
        .select("transactionID", "step", "timestamp", hours_off.alias("hours_off"))
        .where(F.col("hours_off") != 0)
    )


def failing_checks(report_rows: list) -> list[str]:
    return [f"{r['check']}({r['column']}): {r['failures']}" for r in report_rows if r["status"] != "pass"]


# Reference SQL (DuckDB, over raw_fraud) for the checks.
_STG_CTE_SQL = f"WITH stg AS ({STAGED_SELECT_SQL})\n"
REPEATED_IDS_SQL = _STG_CTE_SQL + """
SELECT id_transaction, count(*) AS occurrences FROM stg
WHERE id_transaction IS NOT NULL GROUP BY id_transaction HAVING count(*) > 1
"""
NULL_COUNTS_SQL = _STG_CTE_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows FROM stg"
    for c in NOT_NULL_COLUMNS
)
UNACCEPTED_VALUES_SQL = _STG_CTE_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, count(*) AS \"rows\" FROM stg "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in values)}) GROUP BY {c}"
    for c, values in ACCEPTED_VALUES.items()
)


def check_report_sql(severity: str = SEVERITY_WARN) -> str:
    """Reference SQL for ``check_report`` at the given severity."""
    rows = [
        "SELECT 'unique' AS \"check\", 'id_transaction' AS \"column\", "
        "(SELECT count(*) FROM (SELECT id_transaction FROM stg WHERE id_transaction IS NOT NULL "
        "GROUP BY id_transaction HAVING count(*) > 1)) AS failures"
    ]
    rows += [
        f"SELECT 'not_null', '{c}', (SELECT count(*) FROM stg WHERE {c} IS NULL)" for c in NOT_NULL_COLUMNS
    ]
    rows += [
        f"SELECT 'accepted_values', '{c}', (SELECT count(DISTINCT {c}) FROM stg WHERE {c} IS NOT NULL "
        f"AND {c} NOT IN ({', '.join(repr(v) for v in values)}))"
        for c, values in ACCEPTED_VALUES.items()
    ]
    return (
        _STG_CTE_SQL
        + "SELECT \"check\", \"column\", CAST(failures AS BIGINT) AS failures, "
        + f"'{severity}' AS severity, CASE WHEN failures = 0 THEN 'pass' ELSE '{severity}' END AS status FROM ("
        + "\nUNION ALL\n".join(rows)
        + ") r"
    )


CHECK_REPORT_SQL = check_report_sql(SEVERITY_WARN)
QUALITY_GATE_SQL = check_report_sql(SEVERITY_ERROR)
STEP_TIME_MISMATCHES_SQL = """
SELECT transactionID, step, "timestamp",
       CAST(floor((date_diff('second', TIMESTAMP '2025-03-01 00:00:00', "timestamp") - (step - 1) * 3600) / 3600.0)
            AS BIGINT) AS hours_off
FROM raw_fraud
WHERE step IS NOT NULL AND "timestamp" IS NOT NULL
  AND floor((date_diff('second', TIMESTAMP '2025-03-01 00:00:00', "timestamp") - (step - 1) * 3600) / 3600.0) <> 0
"""
