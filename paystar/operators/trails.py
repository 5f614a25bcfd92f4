"""Where stolen money can have gone: earliest arrival along transfers in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.operators.warehouse import broadcast_limit
from paystar.session import materialize


def earliest_reached(transfers: DataFrame) -> DataFrame:
    """(account, first_reached) of every account that stolen money can have reached.

    ``transfers`` has ``source``, ``target``, ``at`` and ``stolen``. A stolen
    transfer reaches its target; any other does so if its source was reached at
    that time or earlier.

    Each round passes on only the accounts whose first time improved, and only
    their transfers between the new time and the old one, so every transfer is
    passed on once however often an account improves. A round keeps one row per
    reached account. The number of rounds is the length of the longest chain.
    """
    hops = materialize(
        transfers.dropna(subset=["source", "target", "at"])
        .groupBy("source", "target", "at")
        .agg(F.coalesce(F.max("stolen"), F.lit(False)).alias("stolen"))
    )
    never = F.lit(None).cast("timestamp_ntz")
    reached = hops.where("stolen").groupBy(F.col("target").alias("account")).agg(F.min("at").alias("first_reached"))
    reached = materialize(reached.withColumns({"before": never, "moved": F.lit(True)}))
    limit = broadcast_limit(transfers)
    while moved := reached.where("moved").count():
        news = reached.where("moved").select(F.col("account").alias("source"), "first_reached", "before")
        news = F.broadcast(news) if moved <= limit else news
        due = (F.col("at") >= F.col("first_reached")) & (F.col("before").isNull() | (F.col("at") < F.col("before")))
        arrivals = hops.join(news, "source").where(due).groupBy(F.col("target").alias("account")).agg(F.min("at").alias("arrival"))
        known = reached.select("account", F.col("first_reached").alias("before"))
        improved = F.col("before").isNull() | (F.col("arrival") < F.col("before"))
        reached = materialize(
            known.join(arrivals, "account", "full").select(
                "account", F.least("before", "arrival").alias("first_reached"), "before",
                F.coalesce(F.col("arrival").isNotNull() & improved, F.lit(False)).alias("moved"),
            )
        )
    return reached.select("account", "first_reached")


def stolen_money_trail(raw: DataFrame) -> DataFrame:
    """Every account reached by money from fraudulent transfers, when it was
    first reached, and the cash-outs made from it at that time or later.

    Names and types compare exactly; repeated rows count each time; NULL and
    NaN amounts add nothing."""
    rows = raw.dropna(subset=["type", "nameOrig", "nameDest", "timestamp"])
    transfers = rows.where(F.col("type") == "TRANSFER").select(
        F.col("nameOrig").alias("source"), F.col("nameDest").alias("target"),
        F.col("timestamp").alias("at"), (F.col("isFraud") == 1).alias("stolen"),
    )
    reached = earliest_reached(transfers)
    outs = rows.where(F.col("type") == "CASH_OUT").select(F.col("nameOrig").alias("account"), "timestamp", "amount")
    later = outs.join(reached, "account").where(F.col("timestamp") >= F.col("first_reached")).groupBy("account").agg(
        F.count(F.lit(1)).alias("cash_outs"), F.sum(F.when(~F.isnan("amount"), F.col("amount"))).alias("cashed_out")
    )
    return reached.join(later, "account", "left").select(
        "account", "first_reached",
        F.coalesce("cash_outs", F.lit(0)).cast("bigint").alias("cash_outs"), F.coalesce("cashed_out", F.lit(0.0)).alias("cashed_out"),
    )


# Reference SQL (DuckDB, over raw_fraud): all arrivals, repeated until none is new.
STOLEN_MONEY_TRAIL_SQL = """
WITH RECURSIVE base AS (
  SELECT * FROM raw_fraud WHERE "type" IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL AND "timestamp" IS NOT NULL),
transfers AS (SELECT DISTINCT nameOrig, nameDest, "timestamp" AS at_time FROM base WHERE "type" = 'TRANSFER'),
arrivals AS (
  SELECT DISTINCT nameDest AS account, "timestamp" AS at_time FROM base WHERE "type" = 'TRANSFER' AND isFraud = 1
  UNION
  SELECT t.nameDest, t.at_time FROM transfers t JOIN arrivals a ON t.nameOrig = a.account AND t.at_time >= a.at_time),
reached AS (SELECT account, min(at_time) AS first_reached FROM arrivals GROUP BY account)
SELECT r.account, r.first_reached, count(b.nameOrig) AS cash_outs,
       coalesce(sum(CASE WHEN NOT isnan(b.amount) THEN b.amount END), 0) AS cashed_out
FROM reached r LEFT JOIN base b ON b."type" = 'CASH_OUT' AND b.nameOrig = r.account AND b."timestamp" >= r.first_reached
GROUP BY r.account, r.first_reached
"""
