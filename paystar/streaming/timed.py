"""Stream results that are final when written, with state bounded by time.

Each function turns the message stream into a stream of finished results. A
result leaves the state once the watermark shows that nothing can change it any
more. Results still open when the input ends need one more step: ``run_to_end``
adds an end mark, a row far in the future, which moves the watermark past all of
them. So every result is written once, the last ones included, and nothing has
to be corrected when the results are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystar.functions.messages import decode_messages
from paystar.functions.parsing import as_utc_instant, parse_timestamp_ntz, start_of_hour
from paystar.streaming.topic import run_available

EVENT_TIME = "_event_time"
END_OF_INPUT = dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc)


def with_end_marks(rows: DataFrame, marks: str, lateness: str) -> DataFrame:
    """A stream of ``rows`` with a watermark on EVENT_TIME, to which
    ``run_to_end`` can add an end mark through the new folder ``marks``."""
    spark = rows.sparkSession
    spark.createDataFrame([], rows.schema).write.parquet(marks)
    ends = spark.readStream.schema(rows.schema).parquet(marks)
    return rows.unionByName(ends).withWatermark(EVENT_TIME, lateness)


def run_to_end(spark: SparkSession, start: Callable[[], StreamingQuery], marks: str) -> None:
    """Run a bounded query over all input, then close its open results.

    ``start`` starts the query on its one checkpoint, each time it is called.
    The stream is at its end afterwards: rows that come later count as late."""
    run_available(start())
    schema = spark.read.parquet(marks).schema
    end = [END_OF_INPUT if name == EVENT_TIME else None for name in schema.fieldNames()]
    spark.createDataFrame([tuple(end)], schema).write.mode("append").parquet(marks)
    run_available(start())


def first_transactions(messages: DataFrame, marks: str, gap: str = "24 hours") -> DataFrame:
    """(message_id, publish_time, transactionID) of every good message that does
    not repeat a transaction id published at most ``gap`` before it.

    Messages with one id that follow each other within ``gap`` form a session,
    whose first message is the one to keep. Messages may come up to ``gap`` out
    of publish order. The state holds one row per session of the last ``gap``.
    """
    good = decode_messages(messages, keep=["message_id", "publish_time"]).where(F.col("good") & F.col("transactionID").isNotNull())
    rows = good.select(as_utc_instant("publish_time").alias(EVENT_TIME), "transactionID", "publish_time", "message_id")
    sessions = with_end_marks(rows, marks, "0 seconds").groupBy(F.session_window(EVENT_TIME, gap), "transactionID")
    first = sessions.agg(F.min(F.struct("publish_time", "message_id")).alias("first"))
    return first.select("first.message_id", "first.publish_time", "transactionID")


def hourly_counts(messages: DataFrame, marks: str, lateness: str = "2 hours") -> DataFrame:
    """Messages and fraud (isFraud = 1) per event-time hour, each hour once.

    Event time is the message's timestamp text; messages whose text does not
    parse are ignored. An hour is final, and leaves the state, when a message
    more than ``lateness`` after its end has come; messages for it that come
    later are dropped.
    """
    parsed = decode_messages(messages, keep=[]).where(F.col("good") & F.col("timestamp").isNotNull())
    timed = parsed.select(parse_timestamp_ntz(F.col("timestamp")).alias("time"), "isFraud").where(F.col("time").isNotNull())
    rows = timed.select(as_utc_instant("time").alias(EVENT_TIME), start_of_hour("time").alias("window_start"), "isFraud")
    hours = with_end_marks(rows, marks, lateness).groupBy(F.window(EVENT_TIME, "1 hour"), "window_start")
    return hours.agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("isFraud") == 1).alias("fraud")).drop("window")


def cashout_alerts(messages: DataFrame, within: str = "1 hour", lateness: str = "72 hours") -> DataFrame:
    """A streamed transfer whose recipient cashes out the same amount ``within``
    that time: (transfer_id, cashout_id, account, amount, lag_seconds).

    An alert is written in the micro-batch that brings the later of its two
    messages, whichever it is. Messages are remembered until nothing on time
    can match them; redelivered messages raise no second alert while their
    transfer is remembered.
    """
    parsed = decode_messages(messages, keep=[]).where(F.col("good") & F.col("transactionID").isNotNull() & ~F.isnan("amount"))
    timed = parsed.withColumn("time", parse_timestamp_ntz(F.col("timestamp"))).where(F.col("time").isNotNull())
    timed = timed.select("type", "transactionID", "amount", "nameOrig", "nameDest", as_utc_instant("time").alias("at"))
    transfers = timed.where(F.col("type") == "TRANSFER").select(
        F.col("transactionID").alias("transfer_id"), F.col("nameDest").alias("account"), "amount", F.col("at").alias("sent")
    )
    cashouts = timed.where(F.col("type") == "CASH_OUT").select(
        F.col("transactionID").alias("cashout_id"), F.col("nameOrig").alias("holder"), F.col("amount").alias("taken"), F.col("at").alias("left_at")
    )
    matches = transfers.withWatermark("sent", lateness).join(
        cashouts.withWatermark("left_at", lateness),
        F.expr(f"account = holder AND amount = taken AND left_at >= sent AND left_at <= sent + INTERVAL {within} AND transfer_id <> cashout_id"),
    )
    lag = F.unix_seconds("left_at") - F.unix_seconds("sent")
    alerts = matches.select("transfer_id", "cashout_id", "account", "amount", lag.alias("lag_seconds"), "sent")
    return alerts.dropDuplicates().drop("sent")
