"""Per-account histories as aligned arrays, and their inverse.

Five parallel ``collect_list`` calls could misalign because ``collect_list``
skips NULLs; collecting one struct per tuple keeps the fields aligned and
keeps NULL fields. ``sort_array`` on the struct orders elements by the fields
in turn, NULLs first, so element order does not depend on shuffle order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.operators.staging import fraud_rows
from paystar.operators.warehouse import FACT_SELECT_SQL

HISTORY_FIELDS = ("date_transaction", "id_payment_type")
LABEL_FIELDS = ("is_fraud", "is_flagged_fraud")

# (account column, other party's id column) for the two roles.
ROLES: dict[str, tuple[str, str]] = {
    "sender": ("name_sender", "id_recipient"),
    "recipient": ("name_recipient", "id_sender"),
}


def history_fields(role: str) -> list[str]:
    _, other = ROLES[role]
    return [*HISTORY_FIELDS, other, *LABEL_FIELDS]


def distinct_fraud_tuples(fact: DataFrame, role: str) -> DataFrame:
    """Distinct (account, time, payment-type id, other party id, labels) of the
    fraud rows. Transaction id and amount are not in the tuple, so equal
    tuples from different transactions merge; NULLs compare equal."""
    account, _ = ROLES[role]
    return fraud_rows(fact).select(account, *history_fields(role)).distinct()


def nest(rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """One row per ``key`` with one array per field, aligned by position and
    ordered by the fields in turn (NULLs first); repeated rows stay repeated."""
    grouped = rows.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("_items")
    )
    return grouped.select(key, *[F.col("_items")[f].alias(f) for f in fields])


def fraud_history(fact: DataFrame, role: str) -> DataFrame:
    """The nested mart of one role: fraud history per sender or per recipient."""
    account, _ = ROLES[role]
    return nest(distinct_fraud_tuples(fact, role), account, history_fields(role))


def by_account(history: DataFrame, role: str) -> DataFrame:
    account, _ = ROLES[role]
    return history.orderBy(F.col(account).asc())


def unnest(history: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """One row per (key, position) with the elements at that position; position
    counts from 1. Inverse of ``nest`` (up to element order)."""
    zipped = F.arrays_zip(*[F.col(f) for f in fields])
    exploded = history.select(key, F.posexplode(zipped).alias("_pos", "_item"))
    return exploded.select(
        key,
        (F.col("_pos") + 1).cast("int").alias("position"),
        *[F.col("_item")[f].alias(f) for f in fields],
    )


def account_history(sender_mart: DataFrame, recipient_mart: DataFrame, account: str) -> DataFrame:
    """One account's history in both roles: (role, position, elements...), with
    ``other_party_id`` the id of the other side."""
    parts = []
    for role, mart in (("sender", sender_mart), ("recipient", recipient_mart)):
        key, other = ROLES[role]
        fields = history_fields(role)
        flat = unnest(mart.where(F.col(key) == F.lit(account)), key, fields)
        parts.append(
            flat.select(
                F.lit(role).alias("role"),
                "position",
                "date_transaction",
                "id_payment_type",
                F.col(other).alias("other_party_id"),
                "is_fraud",
                "is_flagged_fraud",
            )
        )
    return parts[0].unionByName(parts[1])


def all_rows_by_recipient(fact: DataFrame) -> DataFrame:
    """Every fact row of each recipient as aligned arrays (id, time, amount,
    sender id), ordered by (time, id, amount, sender id) with NULLs first."""
    fields = ["date_transaction", "id_transaction", "amount", "id_sender"]
    nested = nest(fact.select("name_recipient", *fields), "name_recipient", fields)
    return nested.select(
        "name_recipient",
        F.size("id_transaction").cast("long").alias("n_rows"),
        "id_transaction",
        "date_transaction",
        "amount",
        "id_sender",
    )


def chunked_rows_by_recipient(fact: DataFrame, chunk_size: int = 100_000, ranges: int | None = None) -> DataFrame:
    """Every fact row of each recipient as aligned arrays, in chunks of at most
    ``chunk_size`` elements: (name_recipient, chunk, first_position, n_rows,
    id_transaction, date_transaction, amount, id_sender).

    Concatenating a recipient's chunks in chunk order gives the arrays of
    ``all_rows_by_recipient``. Rows are range-partitioned and sorted on
    (recipient, time, id, amount, sender), so even a merchant holding a third of
    all rows is sorted by many tasks. Each row's position comes from its range's
    offset, as for dense keys, and no group or row grows beyond ``chunk_size``.
    """
    from pyspark.sql import Window

    from paystar.session import materialize

    fields = ["date_transaction", "id_transaction", "amount", "id_sender"]
    order = [F.col(c).asc_nulls_first() for c in ["name_recipient", *fields]]
    n = ranges or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        fact.select("name_recipient", *fields)
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_seq"))
    )
    spans = ranged.groupBy("_range", "name_recipient").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    earlier = Window.partitionBy("name_recipient").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "_range", "name_recipient", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    positioned = ranged.join(spans, ["_range", "name_recipient"], "inner").select(
        "name_recipient", *fields, (F.col("_offset") + F.col("_seq") - F.col("_first")).alias("_pos")
    )
    chunked = positioned.withColumn("chunk", (F.col("_pos") / F.lit(chunk_size)).cast("long"))
    grouped = chunked.groupBy("name_recipient", "chunk").agg(
        F.min("_pos").alias("first_position"),
        F.sort_array(F.collect_list(F.struct(*fields))).alias("_items"),
    )
    return grouped.select(
        "name_recipient",
        "chunk",
        (F.col("first_position") + 1).alias("first_position"),
        F.size("_items").cast("long").alias("n_rows"),
        *[F.col("_items")[f].alias(f) for f in ["id_transaction", "date_transaction", "amount", "id_sender"]],
    )


# Reference SQL (DuckDB, over raw_fraud) for the nested marts.
def _history_sql(account: str, other: str) -> str:
    fields = ["date_transaction", "id_payment_type", other, "is_fraud", "is_flagged_fraud"]
    order = ", ".join(f"{f} NULLS FIRST" for f in fields)
    arrays = ",\n       ".join(f"array_agg({f} ORDER BY {order}) AS {f}" for f in fields)
    return f"""
, t AS (SELECT DISTINCT {account}, {", ".join(fields)} FROM fact
        WHERE is_fraud = 'Fraud' OR is_flagged_fraud = 'Fraud')
SELECT {account},
       {arrays}
FROM t GROUP BY {account}
"""


_FACT_CTE_SQL = FACT_SELECT_SQL.replace("\nSELECT stg.id_transaction", ", fact AS (\nSELECT stg.id_transaction", 1) + ")"
SENDER_FRAUD_TUPLES_SQL = _FACT_CTE_SQL + """
SELECT DISTINCT name_sender, date_transaction, id_payment_type, id_recipient, is_fraud, is_flagged_fraud
FROM fact WHERE is_fraud = 'Fraud' OR is_flagged_fraud = 'Fraud'
"""
SENDER_FRAUD_HISTORY_SQL = _FACT_CTE_SQL + _history_sql("name_sender", "id_recipient")
RECIPIENT_FRAUD_HISTORY_SQL = _FACT_CTE_SQL + _history_sql("name_recipient", "id_sender")
SENDER_HISTORY_BY_NAME_SQL = SENDER_FRAUD_HISTORY_SQL + "ORDER BY name_sender"
FLAT_SENDER_HISTORY_SQL = _FACT_CTE_SQL + """
, t AS (SELECT DISTINCT name_sender, date_transaction, id_payment_type, id_recipient, is_fraud, is_flagged_fraud
        FROM fact WHERE is_fraud = 'Fraud' OR is_flagged_fraud = 'Fraud')
SELECT name_sender,
       CAST(row_number() OVER (PARTITION BY name_sender ORDER BY date_transaction NULLS FIRST,
            id_payment_type NULLS FIRST, id_recipient NULLS FIRST, is_fraud NULLS FIRST,
            is_flagged_fraud NULLS FIRST) AS INTEGER) AS position,
       date_transaction, id_payment_type, id_recipient, is_fraud, is_flagged_fraud
FROM t
"""
RECIPIENT_ROW_ARRAYS_SQL = _FACT_CTE_SQL + """
SELECT name_recipient, CAST(count(*) AS BIGINT) AS n_rows,
       array_agg(id_transaction ORDER BY date_transaction NULLS FIRST, id_transaction NULLS FIRST, amount NULLS FIRST, id_sender NULLS FIRST) AS id_transaction,
       array_agg(date_transaction ORDER BY date_transaction NULLS FIRST, id_transaction NULLS FIRST, amount NULLS FIRST, id_sender NULLS FIRST) AS date_transaction,
       array_agg(amount ORDER BY date_transaction NULLS FIRST, id_transaction NULLS FIRST, amount NULLS FIRST, id_sender NULLS FIRST) AS amount,
       array_agg(id_sender ORDER BY date_transaction NULLS FIRST, id_transaction NULLS FIRST, amount NULLS FIRST, id_sender NULLS FIRST) AS id_sender
FROM fact GROUP BY name_recipient
"""


def account_history_sql(account: str) -> str:
    """Reference SQL for ``account_history`` of one account."""
    safe = account.replace("'", "''")
    parts = []
    for role, key, other in (("sender", "name_sender", "id_recipient"), ("recipient", "name_recipient", "id_sender")):
        parts.append(f"""
SELECT '{role}' AS role,
       CAST(row_number() OVER (ORDER BY date_transaction NULLS FIRST, id_payment_type NULLS FIRST,
            {other} NULLS FIRST, is_fraud NULLS FIRST, is_flagged_fraud NULLS FIRST) AS INTEGER) AS position,
       date_transaction, id_payment_type, {other} AS other_party_id, is_fraud, is_flagged_fraud
FROM (SELECT DISTINCT {key}, date_transaction, id_payment_type, {other}, is_fraud, is_flagged_fraud
      FROM fact WHERE (is_fraud = 'Fraud' OR is_flagged_fraud = 'Fraud') AND {key} = '{safe}') x""")
    return _FACT_CTE_SQL + "\nUNION ALL\n".join(parts)
