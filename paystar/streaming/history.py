"""Keeping the per-sender fraud history current as messages land.

The mart is stored partitioned by a hash bucket of the sender name. Each
micro-batch:

1. parses and stages its messages and keeps the fraud rows whose payment
   type, sender and recipient are present (the fact's rule);
2. gives names the dimensions do not hold yet ids after the current maximum,
   stored in a dimension partition named by the batch id;
3. reads only the mart buckets its senders fall in, merges the new tuples
   into those senders' arrays and rewrites just those buckets (dynamic
   partition overwrite).

Merging is a set union of tuples, and both writes replace what the same batch
wrote before, so a batch repeated after a failure gives the same mart. Work
per batch grows with the buckets touched, not with the whole mart.

Ids given to new names follow the batch ids rather than text order; rebuild
the dimensions in batch to renumber.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystar.functions.messages import decode_messages
from paystar.operators.keys import number_distinct
from paystar.operators.marts import history_fields, nest, unnest
from paystar.operators.staging import fraud_rows, stage_landing
from paystar.session import materialize

BUCKETS = 64
BATCH_COLUMN = "batch"
BASE_BATCH = -1


def bucket_of(name: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(name)), F.lit(buckets)).cast("int")


def write_bucketed_history(history: DataFrame, location: str, buckets: int = BUCKETS) -> None:
    """Store a per-sender mart partitioned by sender bucket (full rebuild)."""
    (
        history.withColumn("bucket", bucket_of("name_sender", buckets))
        .repartition("bucket")
        .write.mode("overwrite")
        .partitionBy("bucket")
        .parquet(location)
    )


def read_history(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location).drop("bucket")


def read_buckets(spark: SparkSession, location: str, buckets: list[int]) -> DataFrame:
    """The mart's rows in some buckets; the others' files are not opened."""
    return spark.read.parquet(location).where(F.col("bucket").isin(buckets))


def write_dimension(dim: DataFrame, location: str) -> None:
    """Store a dimension (id, key) as the base partition of a growing table."""
    dim.withColumn(BATCH_COLUMN, F.lit(BASE_BATCH)).write.mode("overwrite").partitionBy(BATCH_COLUMN).parquet(
        location
    )


def _ids_for(names: DataFrame, location: str, key: str, id_col: str, batch_id: int) -> DataFrame:
    """(key, id) for every distinct name in ``names``, adding ids after the
    current maximum for names the dimension lacks."""
    spark = names.sparkSession
    known = spark.read.parquet(location).where(F.col(BATCH_COLUMN) < F.lit(batch_id)).select(id_col, key)
    wanted = names.select(key).distinct()
    missing = wanted.join(known, key, "left_anti")
    top = known.agg(F.max(id_col)).first()[0] or 0
    numbered = number_distinct(missing, key, id_col)
    added = numbered.frame.select((F.col(id_col) + F.lit(top)).alias(id_col), key)
    (
        added.withColumn(BATCH_COLUMN, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(location)
    )
    return known.unionByName(added).join(wanted, key, "left_semi")


def merge_batch(
    staged: DataFrame,
    mart: str,
    payment_types: str,
    recipients: str,
    batch_id: int,
    buckets: int = BUCKETS,
) -> None:
    """Merge the fraud rows of one batch of staged transactions into the mart."""
    spark = staged.sparkSession
    fraud = fraud_rows(staged).where(
        F.col("payment_type").isNotNull() & F.col("name_sender").isNotNull() & F.col("name_recipient").isNotNull()
    )
    fraud = materialize(fraud)
    if fraud.isEmpty():
        return
    pt = _ids_for(fraud, payment_types, "payment_type", "id_payment_type", batch_id)
    rc = _ids_for(fraud, recipients, "name_recipient", "id_recipient", batch_id)
    fields = history_fields("sender")
    tuples = (
        fraud.join(pt, "payment_type")
        .join(rc, "name_recipient")
        .select("name_sender", *fields)
        .distinct()
        .withColumn("bucket", bucket_of("name_sender", buckets))
    )
    tuples = materialize(tuples)
    touched = [r.bucket for r in tuples.select("bucket").distinct().collect()]  # at most ``buckets`` numbers
    before = unnest(read_buckets(spark, mart, touched), "name_sender", fields).drop("position")
    merged = nest(before.unionByName(tuples.drop("bucket")).distinct(), "name_sender", fields)
    merged = materialize(merged.withColumn("bucket", bucket_of("name_sender", buckets)))
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(mart)
    )


def keep_history_current(
    messages: DataFrame,
    mart: str,
    payment_types: str,
    recipients: str,
    checkpoint: str,
    available_now: bool = True,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Stream messages into the bucketed per-sender fraud history mart."""
    good = decode_messages(messages, keep=[]).where(F.col("good")).drop("good", "reason")

    def update(batch: DataFrame, batch_id: int) -> None:
        merge_batch(stage_landing(batch), mart, payment_types, recipients, batch_id, buckets)

    writer = good.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
