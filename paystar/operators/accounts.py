"""Account histories that do not fit together: broken balances and split names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Balances are in cents; smaller differences are rounding.
TOLERANCE = 0.005

# Look-alike Cyrillic letters and the Latin account prefixes they stand for.
LOOK_ALIKES = {"С": "C", "М": "M"}


def _entries(raw: DataFrame) -> DataFrame:
    """Both sides of every transaction as balance entries; the sender's role is 0."""
    sides = [("nameOrig", "oldbalanceOrg", "newbalanceOrig"), ("nameDest", "oldbalanceDest", "newbalanceDest")]
    entries = F.array(
        *[
            F.struct(F.col(name).alias("account"), F.lit(role).alias("role"), F.col(old).alias("before"), F.col(new).alias("after"))
            for role, (name, old, new) in enumerate(sides)
        ]
    )
    rows = raw.dropna(subset=["transactionID", "timestamp"]).select("transactionID", "timestamp", F.inline(entries))
    finite = [F.abs(c) < float("inf") for c in ("before", "after")]  # false for NaN, which is the largest number
    return rows.where(finite[0] & finite[1] & ~F.col("account").startswith("M")).distinct()


def balance_breaks(raw: DataFrame) -> DataFrame:
    """Accounts where the balance before a transaction differs from the one that
    the account's previous transaction left: (account, entries, breaks,
    first_break, unexplained).

    An account's entries are compared day by day, and then the first entry of
    each day with the last of the day before it. So a busy account is spread
    over as many tasks as it has days.
    """
    order = ["timestamp", "transactionID", "role", "before", "after"]
    in_day = Window.partitionBy("account", "day").orderBy(*order)
    steps = _entries(raw).withColumn("day", F.to_date("timestamp"))
    steps = steps.withColumn("gap", F.abs(F.col("before") - F.lag("after").over(in_day)))
    days = steps.groupBy("account", "day").agg(
        F.count(F.lit(1)).alias("entries"), *_breaks("gap", "timestamp"),
        F.min(F.struct(*order)).alias("first"), F.max(F.struct(*order)).alias("last"),
    )
    by_day = Window.partitionBy("account").orderBy("day")
    edges = days.withColumn("gap", F.abs(F.col("first.before") - F.lag("last.after").over(by_day)))
    edge = F.col("gap") > TOLERANCE
    broken = edges.select(
        "account", "entries",
        (F.col("breaks") + F.coalesce(edge.cast("int"), F.lit(0))).alias("breaks"),
        F.least("first_break", F.when(edge, F.col("first.timestamp"))).alias("first_break"),
        (F.coalesce("unexplained", F.lit(0.0)) + F.coalesce(F.when(edge, F.col("gap")), F.lit(0.0))).alias("unexplained"),
    )
    accounts = broken.groupBy("account").agg(
        F.sum("entries").alias("entries"), F.sum("breaks").alias("breaks"),
        F.min("first_break").alias("first_break"), F.round(F.sum("unexplained"), 6).alias("unexplained"),
    )
    return accounts.where(F.col("breaks") > 0)


def _breaks(gap: str, at: str) -> list[Column]:
    broken = F.col(gap) > TOLERANCE
    return [
        F.count_if(broken).alias("breaks"),
        F.min(F.when(broken, F.col(at))).alias("first_break"),
        F.sum(F.when(broken, F.col(gap))).alias("unexplained"),
    ]


def resolved_account(name: Column | str) -> Column:
    """The account a written name means: outer white space removed, in upper
    case, with Latin prefixes for look-alike letters."""
    bare = F.regexp_replace(name, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    return F.translate(F.upper(bare), "".join(LOOK_ALIKES), "".join(LOOK_ALIKES.values()))


def resolve_names(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Every written account name of both tables, the account it means, how many
    spellings that account has, and how often each table uses the name."""

    def uses(rows: DataFrame, in_batch: int) -> DataFrame:
        names = rows.select(F.explode(F.array("nameOrig", "nameDest")).alias("name")).where(F.col("name").isNotNull())
        return names.select("name", F.lit(in_batch).alias("b"), F.lit(1 - in_batch).alias("s"))

    counted = uses(batch, 1).unionByName(uses(stream, 0)).groupBy("name").agg(
        F.sum("b").alias("batch_uses"), F.sum("s").alias("stream_uses")
    )
    resolved = counted.withColumn("account", resolved_account("name"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("account"))
    return resolved.select("name", "account", spellings.alias("spellings"), "batch_uses", "stream_uses")


# Reference SQL (DuckDB, over raw_fraud and fraud_online_stream).
BALANCE_BREAKS_SQL = """
WITH entries AS (
  SELECT DISTINCT * FROM (
    SELECT transactionID, "timestamp", nameOrig AS account, 0 AS role, oldbalanceOrg AS before, newbalanceOrig AS after FROM raw_fraud
    UNION ALL
    SELECT transactionID, "timestamp", nameDest, 1, oldbalanceDest, newbalanceDest FROM raw_fraud) e
  WHERE transactionID IS NOT NULL AND "timestamp" IS NOT NULL AND account NOT LIKE 'M%' AND isfinite(before) AND isfinite(after)),
gaps AS (
  SELECT *, abs(before - lag(after) OVER (PARTITION BY account ORDER BY "timestamp", transactionID, role, before, after)) AS gap
  FROM entries)
SELECT account, count(*) AS entries, count(*) FILTER (gap > 0.005) AS breaks,
       min("timestamp") FILTER (gap > 0.005) AS first_break, round(sum(gap) FILTER (gap > 0.005), 6) AS unexplained
FROM gaps GROUP BY account HAVING count(*) FILTER (gap > 0.005) > 0
"""
# The Unicode characters with the property White_Space.
_WHITE_SPACE = [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
RESOLVED_NAMES_SQL = f"""
WITH uses AS (
  SELECT unnest([nameOrig, nameDest]) AS name, 1 AS b, 0 AS s FROM raw_fraud
  UNION ALL SELECT unnest([nameOrig, nameDest]), 0, 1 FROM fraud_online_stream),
named AS (
  SELECT name, replace(replace(upper(trim(name, {" || ".join(f"chr({c})" for c in _WHITE_SPACE)})), chr(1057), 'C'), chr(1052), 'M') AS account,
         CAST(sum(b) AS BIGINT) AS batch_uses, CAST(sum(s) AS BIGINT) AS stream_uses
  FROM uses WHERE name IS NOT NULL GROUP BY name)
SELECT name, account, count(*) OVER (PARTITION BY account) AS spellings, batch_uses, stream_uses FROM named
"""
