"""How far the values of model features in the stream depart from the batch history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.messages import DECODED_MESSAGES_SQL, decode_messages
from paystar.session import materialize

NUMBERS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]


def _largest_gap(counts: DataFrame) -> DataFrame:
    """(feature, distance): the largest difference between the two sources'
    shares of values up to any x, from (feature, value, b, s) counts.

    Values are dealt to ranges. Each range adds up its own counts and starts from
    the totals of the ranges before it, of which there is one row per range."""
    ranges = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = counts.repartitionByRange(ranges, "feature", "value").withColumn("range", F.spark_partition_id())
    dealt = materialize(dealt)  # range bounds are sampled and must not change
    totals = dealt.groupBy("feature", "range").agg(F.sum("b").alias("range_b"), F.sum("s").alias("range_s"))
    by_range = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    feature = Window.partitionBy("feature")
    offsets = totals.select(
        "feature", "range",
        *[F.coalesce(F.sum(f"range_{c}").over(by_range), F.lit(0)).alias(f"before_{c}") for c in "bs"],
        *[F.sum(f"range_{c}").over(feature).alias(f"all_{c}") for c in "bs"],
    )
    inside = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = [(F.sum(c).over(inside) + F.col(f"before_{c}")) / F.nullif(f"all_{c}", F.lit(0)) for c in "bs"]
    gaps = dealt.join(F.broadcast(offsets), ["feature", "range"]).select("feature", F.abs(shares[0] - shares[1]).alias("gap"))
    return gaps.groupBy("feature").agg(F.max("gap").alias("distance"))


def feature_drift(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """(feature, batch_values, stream_values, distance) for the payment type and
    the five numbers, from rows with the raw columns.

    NULL and NaN are left out. The distance is the Kolmogorov-Smirnov statistic
    for numbers and the total variation distance for the type; it is NULL if
    either source has no values."""

    def numbers(rows: DataFrame, in_batch: int) -> DataFrame:
        pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in NUMBERS]))
        kept = rows.select(pairs).where(F.col("value").isNotNull() & ~F.isnan("value"))
        return kept.select("*", F.lit(in_batch).alias("b"), F.lit(1 - in_batch).alias("s"))

    def types(rows: DataFrame, in_batch: int) -> DataFrame:
        kept = rows.where(F.col("type").isNotNull())
        return kept.select(F.lit("type").alias("feature"), "type", F.lit(in_batch).alias("b"), F.lit(1 - in_batch).alias("s"))

    added = [F.sum("b").alias("b"), F.sum("s").alias("s")]
    counts = materialize(numbers(batch, 1).unionByName(numbers(stream, 0)).groupBy("feature", "value").agg(*added))
    kinds = types(batch, 1).unionByName(types(stream, 0)).groupBy("feature", "type").agg(*added)
    sums = counts.select("feature", "b", "s").unionByName(kinds.select("feature", "b", "s")).groupBy("feature").agg(*added)
    of_types = F.broadcast(sums.select("feature", F.col("b").alias("all_b"), F.col("s").alias("all_s")))
    share = [F.col(c) / F.nullif(f"all_{c}", F.lit(0)) for c in "bs"]
    variation = kinds.join(of_types, "feature").groupBy("feature").agg((F.sum(F.abs(share[0] - share[1])) / 2).alias("distance"))
    distances = _largest_gap(counts).unionByName(variation)
    features = batch.sparkSession.createDataFrame([(c,) for c in ["type", *NUMBERS]], "feature string")
    return features.join(sums, "feature", "left").join(distances, "feature", "left").select(
        "feature", F.coalesce("b", F.lit(0)).alias("batch_values"), F.coalesce("s", F.lit(0)).alias("stream_values"), "distance"
    )


def stream_against_batch(messages: DataFrame, raw: DataFrame) -> DataFrame:
    """``feature_drift`` of the good messages, each message id once."""
    good = decode_messages(messages.dropDuplicates(["message_id"]), keep=[]).where("good")
    return feature_drift(raw, good)


# Reference SQL (DuckDB, over raw_fraud and fraud_messages).
_UNPIVOTED = " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS value, b FROM both_rows" for c in NUMBERS)
FEATURE_DRIFT_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL}),
both_rows AS (
  SELECT "type", {", ".join(NUMBERS)}, 1 AS b FROM raw_fraud
  UNION ALL SELECT "type", {", ".join(NUMBERS)}, 0 FROM (SELECT DISTINCT * FROM decoded WHERE good) d),
numbers AS (SELECT feature, value, sum(b) AS b, sum(1 - b) AS s FROM ({_UNPIVOTED}) u WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
shares AS (
  SELECT feature, b, s, sum(b) OVER upto / sum(b) OVER feature AS share_b, sum(s) OVER upto / sum(s) OVER feature AS share_s
  FROM numbers WINDOW upto AS (PARTITION BY feature ORDER BY value), feature AS (PARTITION BY feature)),
kinds AS (SELECT "type", sum(b) AS b, sum(1 - b) AS s FROM both_rows WHERE "type" IS NOT NULL GROUP BY "type")
SELECT feature, CAST(sum(b) AS BIGINT) AS batch_values, CAST(sum(s) AS BIGINT) AS stream_values, max(abs(share_b - share_s)) AS distance
FROM shares GROUP BY feature
UNION ALL
SELECT 'type', CAST(sum(b) AS BIGINT), CAST(sum(s) AS BIGINT),
       (SELECT sum(abs(k.b / t.b - k.s / t.s)) / 2 FROM kinds k, (SELECT sum(b) AS b, sum(s) AS s FROM kinds) t)
FROM kinds
"""
