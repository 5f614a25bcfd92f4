"""Fraud patterns: transfer-then-cash-out chains and rings of linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.functions.parsing import epoch_seconds
from paystar.session import materialize

CHAIN_WINDOW_SECONDS = 3600


def transfer_cashout_chains(raw: DataFrame, window_seconds: int = CHAIN_WINDOW_SECONDS) -> DataFrame:
    """Pairs of a TRANSFER into an account and a CASH_OUT of the same amount
    from that account within ``window_seconds`` after it.

    A range join done as an equi-join: times are cut into buckets of
    ``window_seconds``, each cash-out is offered to its own bucket and the one
    before, and rows join on (account, amount, bucket) before the exact time
    filter. A transfer therefore only meets cash-outs of its own and the next
    bucket, so even an account holding a third of all rows never forms all
    its pairs. Exact repeats are dropped first; they cannot add a pair.
    """
    needed = ["transactionID", "type", "amount", "nameOrig", "nameDest", "timestamp"]
    present = F.col(needed[0]).isNotNull()
    for c in needed[1:]:
        present = present & F.col(c).isNotNull()
    base = raw.where(present)
    transfers = (
        base.where(F.col("type") == F.lit("TRANSFER"))
        .select(
            F.col("transactionID").alias("transfer_id"),
            F.col("nameDest").alias("account"),
            "amount",
            F.col("timestamp").alias("_t"),
        )
        .distinct()
        .withColumn("_bucket", F.floor(epoch_seconds("_t") / F.lit(window_seconds)))
    )
    cashouts = (
        base.where(F.col("type") == F.lit("CASH_OUT"))
        .select(
            F.col("transactionID").alias("cashout_id"),
            F.col("nameOrig").alias("account"),
            "amount",
            F.col("timestamp").alias("_c"),
        )
        .distinct()
        .withColumn("_own", F.floor(epoch_seconds("_c") / F.lit(window_seconds)))
        .select("*", F.explode(F.array(F.col("_own"), F.col("_own") - 1)).alias("_bucket"))
        .drop("_own")
    )
    lag = epoch_seconds("_c") - epoch_seconds("_t")
    pairs = (
        transfers.join(cashouts, ["account", "amount", "_bucket"])
        .where(
            (F.col("_c") >= F.col("_t"))
            & (F.col("_c") <= F.col("_t") + F.make_dt_interval(secs=F.lit(window_seconds)))
            & (F.col("transfer_id") != F.col("cashout_id"))
        )
        .select("transfer_id", "cashout_id", "account", "amount", lag.alias("lag_seconds"))
    )
    # Rows repeating an id with other values can give one id pair several
    # times; keep the shortest lag.
    best = pairs.groupBy("transfer_id", "cashout_id").agg(
        F.min(F.struct("lag_seconds", "account", "amount")).alias("_best")
    )
    return best.select(
        "transfer_id",
        "cashout_id",
        F.col("_best.account").alias("account"),
        F.col("_best.amount").alias("amount"),
        F.col("_best.lag_seconds").cast("long").alias("lag_seconds"),
    )


def _both_directions(edges: DataFrame) -> DataFrame:
    return (
        edges.select("a", "b")
        .unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .distinct()
    )


def _large_star(adjacent: DataFrame) -> DataFrame:
    # Each node links its larger neighbours to the smallest node of its neighbourhood.
    smallest = adjacent.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (
        adjacent.where(F.col("b") > F.col("a"))
        .join(smallest, "a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Each node links itself and its smaller neighbours to the smallest of them.
    oriented = edges.select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    ).where(F.col("hi") != F.col("lo")).distinct()
    smallest = oriented.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = (
        oriented.join(smallest, "hi")
        .where(F.col("lo") != F.col("m"))
        .select(F.col("lo").alias("a"), F.col("m").alias("b"))
    )
    return moved.unionByName(smallest.select(F.col("hi").alias("a"), F.col("m").alias("b"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to the single smallest node of its
    component: no node is both a leaf and a centre, and each leaf has one
    centre. One small aggregate, one action."""
    oriented = edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    centres = oriented.select(F.col("lo").alias("hi")).distinct().withColumn("_centre", F.lit(True))
    per_leaf = oriented.groupBy("hi").agg(F.count(F.lit(1)).alias("n"))
    summary = per_leaf.join(centres, "hi", "left").agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("most"),
        F.count_if(F.col("_centre").isNotNull()).alias("both"),
    ).first()
    return summary["most"] <= 1 and summary["both"] == 0


def connected_components(
    edges: DataFrame, src: str, dst: str, max_rounds: int = 64
) -> DataFrame:
    """(node, component) where component is the smallest node of the connected
    component, for every node touching an edge.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which
    converge in O(log^2 n) rounds of joins and aggregations. Each round is
    checkpointed, so plans stay short and a lost executor only repeats one round.
    """
    # The distinct edge set is checkpointed once; nodes and the first round
    # both read it instead of recomputing the edges' source.
    pairs = materialize(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct())
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    current = pairs.where(F.col("a") != F.col("b"))
    for _ in range(max_rounds):
        current = materialize(_small_star(_large_star(_both_directions(current))))
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    leaf_to_centre = current.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    ).distinct()
    return nodes.join(leaf_to_centre, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def fraud_rings(fact: DataFrame) -> DataFrame:
    """Accounts linked by fraudulent transactions, grouped into rings:
    (account, component = smallest name in the ring, size of the ring)."""
    edges = fact.where(F.col("is_fraud") == F.lit("Fraud")).select("name_sender", "name_recipient")
    members = connected_components(edges, "name_sender", "name_recipient")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "component").select(
        F.col("node").alias("account"), "component", F.col("size").cast("long").alias("size")
    )


# Reference SQL (DuckDB, over raw_fraud) for the transfer-then-cash-out pairs.
TRANSFER_CASHOUT_CHAINS_SQL = """
WITH base AS (
  SELECT * FROM raw_fraud
  WHERE transactionID IS NOT NULL AND "type" IS NOT NULL AND amount IS NOT NULL
    AND nameOrig IS NOT NULL AND nameDest IS NOT NULL AND "timestamp" IS NOT NULL),
pairs AS (
  SELECT t.transactionID AS transfer_id, c.transactionID AS cashout_id, t.nameDest AS account, t.amount,
         date_diff('second', t."timestamp", c."timestamp") AS lag
  FROM base t JOIN base c
    ON c.nameOrig = t.nameDest AND c.amount = t.amount
   AND c."timestamp" >= t."timestamp" AND c."timestamp" <= t."timestamp" + INTERVAL 1 HOUR
   AND c.transactionID <> t.transactionID
  WHERE t."type" = 'TRANSFER' AND c."type" = 'CASH_OUT')
SELECT transfer_id, cashout_id,
       (list(account ORDER BY lag, account, amount))[1] AS account,
       (list(amount ORDER BY lag, account, amount))[1] AS amount,
       CAST(min(lag) AS BIGINT) AS lag_seconds
FROM pairs GROUP BY transfer_id, cashout_id
"""
