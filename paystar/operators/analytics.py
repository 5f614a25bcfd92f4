"""Fraud reporting over staged transactions and the fact.

Every aggregate here is algebraic or sketch-based (counts, sums, HyperLogLog,
quantile sketches), so Spark combines partial results map-side and a hot
payment type, day or account never sends its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.operators.staging import STAGED_SELECT_SQL
from paystar.operators.warehouse import FACT_SELECT_SQL
from paystar.schemas import PAYMENT_TYPES

FLAG_RULE_TYPE = "TRANSFER"
FLAG_RULE_AMOUNT = 200_000.0


def _valid_amount(c: str = "amount"):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def flag_rule_audit(raw: DataFrame) -> DataFrame:
    """Rows whose flagged label disagrees with the documented rule: a transfer
    of more than 200,000 (exact type text)."""
    considered = raw.where(
        F.col("type").isNotNull()
        & _valid_amount()
        & F.col("isFlaggedFraud").isin(0, 1)
    )
    rule = (F.col("type") == F.lit(FLAG_RULE_TYPE)) & (F.col("amount") > F.lit(FLAG_RULE_AMOUNT))
    return (
        considered.select("transactionID", "type", "amount", "isFlaggedFraud", rule.alias("rule_flag"))
        .where(F.col("rule_flag") != (F.col("isFlaggedFraud") == 1))
    )


def summary_by_type(staged: DataFrame) -> DataFrame:
    """Per payment type as written (NULL its own group): rows, fraud, flags,
    and amount totals ignoring NULL and NaN."""
    fraud = F.col("is_fraud") == F.lit("Fraud")
    good_amount = F.when(_valid_amount(), F.col("amount"))
    return staged.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(fraud).alias("fraud"),
        F.count_if(F.col("is_flagged_fraud") == F.lit("Fraud")).alias("flagged"),
        F.coalesce(F.sum(good_amount), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.sum(F.when(fraud, good_amount)), F.lit(0.0)).alias("fraud_amount"),
    )


def hourly_rollup(staged: DataFrame) -> DataFrame:
    """Transactions and fraud per (day, hour), per day, and in total, from one
    ROLLUP aggregate; ``grouping_id`` names the level, so the groups of NULL
    times stay apart from the subtotal rows."""
    timed = staged.select(
        F.to_date("date_transaction").alias("txn_date"),
        F.hour("date_transaction").cast("int").alias("txn_hour"),
        (F.col("is_fraud") == F.lit("Fraud")).alias("_fraud"),
    )
    rolled = timed.rollup("txn_date", "txn_hour").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if("_fraud").alias("fraud"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("hour"))
        .when(F.col("_gid") == 1, F.lit("day"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "txn_date", "txn_hour", "transactions", "fraud")


def top_fraud_recipients(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` recipients with most fraud rows (ties by name), with rank and
    the sum of their valid fraud amounts.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n merged once, so
    only n rows per partition are moved.
    """
    per_recipient = (
        fact.where(F.col("is_fraud") == F.lit("Fraud"))
        .groupBy("name_recipient")
        .agg(
            F.count(F.lit(1)).alias("fraud_transactions"),
            F.coalesce(F.sum(F.when(_valid_amount(), F.col("amount"))), F.lit(0.0)).alias("fraud_amount"),
        )
    )
    order = [F.col("fraud_transactions").desc(), F.col("name_recipient").asc()]
    top = per_recipient.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "name_recipient",
        "fraud_transactions",
        "fraud_amount",
    )


def distinct_accounts_daily(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar day: exact rows and HyperLogLog estimates of distinct senders
    and recipients (relative standard deviation ``rsd``)."""
    return (
        staged.where(F.col("date_transaction").isNotNull())
        .groupBy(F.to_date("date_transaction").alias("txn_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("name_sender", rsd).cast("double").alias("senders_est"),
            F.approx_count_distinct("name_recipient", rsd).cast("double").alias("recipients_est"),
        )
    )


def amount_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per accepted payment type: exact count and approximate median, 90th and
    99th percentile of valid amounts (rank error at most n / accuracy)."""
    valid = staged.where(F.col("payment_type").isin(*PAYMENT_TYPES) & _valid_amount())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        valid.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "payment_type",
            "n",
            F.col("_q")[0].alias("q50"),
            F.col("_q")[1].alias("q90"),
            F.col("_q")[2].alias("q99"),
        )
    )


# Reference SQL (DuckDB, over raw_fraud) for the exact reports.
_STG_CTE_SQL = f"WITH stg AS ({STAGED_SELECT_SQL})\n"
FLAG_RULE_AUDIT_SQL = """
SELECT transactionID, "type", amount, isFlaggedFraud, ("type" = 'TRANSFER' AND amount > 200000) AS rule_flag
FROM raw_fraud
WHERE "type" IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND isFlaggedFraud IN (0, 1)
  AND ("type" = 'TRANSFER' AND amount > 200000) <> (isFlaggedFraud = 1)
"""
SUMMARY_BY_TYPE_SQL = _STG_CTE_SQL + """
SELECT payment_type,
       count(*) AS transactions,
       count(*) FILTER (WHERE is_fraud = 'Fraud') AS fraud,
       count(*) FILTER (WHERE is_flagged_fraud = 'Fraud') AS flagged,
       coalesce(sum(amount) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)), 0.0) AS total_amount,
       coalesce(sum(amount) FILTER (WHERE is_fraud = 'Fraud' AND amount IS NOT NULL AND NOT isnan(amount)), 0.0)
           AS fraud_amount
FROM stg GROUP BY payment_type
"""
HOURLY_ROLLUP_SQL = _STG_CTE_SQL + """
SELECT CASE GROUPING(txn_date, txn_hour) WHEN 0 THEN 'hour' WHEN 1 THEN 'day' ELSE 'total' END AS level,
       txn_date, txn_hour, count(*) AS transactions, count(*) FILTER (WHERE is_fraud = 'Fraud') AS fraud
FROM (SELECT CAST(date_transaction AS DATE) AS txn_date, CAST(hour(date_transaction) AS INTEGER) AS txn_hour,
             is_fraud FROM stg) t
GROUP BY ROLLUP (txn_date, txn_hour)
"""
TOP_FRAUD_RECIPIENTS_SQL = FACT_SELECT_SQL.replace(
    "\nSELECT stg.id_transaction", ", fact AS (\nSELECT stg.id_transaction", 1
) + """)
SELECT CAST(row_number() OVER (ORDER BY fraud_transactions DESC, name_recipient) AS INTEGER) AS rank,
       name_recipient, fraud_transactions, fraud_amount
FROM (SELECT name_recipient, count(*) AS fraud_transactions,
             coalesce(sum(amount) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)), 0.0) AS fraud_amount
      FROM fact WHERE is_fraud = 'Fraud' GROUP BY name_recipient) r
ORDER BY fraud_transactions DESC, name_recipient
LIMIT 10
"""
