"""Streaming jobs: bounded runs against batch brute force; the classifier."""

import datetime as dt
import json

import pytest
from collections import defaultdict

from pyspark.sql import functions as F

from paystar.functions.messages import decode_messages
from paystar.plans import jobs


def _good_messages(spark, tables):
    messages = spark.read.parquet(f"{tables}/fraud_messages.parquet")
    return decode_messages(messages, keep=["message_id", "publish_time"]).where("good")


def test_first_in_window_matches_brute_force(spark, data_dir):
    tables = f"{data_dir}/odd"
    got = sorted(tuple(r) for r in jobs.first_transaction_messages(spark, tables).collect())
    rows = sorted(
        (r.publish_time, r.message_id, r.transactionID)
        for r in _good_messages(spark, tables).where("transactionID IS NOT NULL").collect()
    )
    last_seen = {}
    expected = []
    for publish_time, message_id, txn in rows:
        previous = last_seen.get(txn)
        if previous is None or publish_time - previous > dt.timedelta(hours=24):
            expected.append((message_id, publish_time, txn))
        last_seen[txn] = publish_time
    assert got == sorted(expected)


def test_hourly_counts_within_bounds(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = {r.window_start: (r.messages, r.fraud) for r in jobs.hourly_stream_counts(spark, tables).collect()}
    everything = defaultdict(lambda: [0, 0])
    for r in _good_messages(spark, tables).select("timestamp", "isFraud").collect():
        try:
            t = dt.datetime.strptime(r.timestamp or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        hour = t.replace(minute=0, second=0)
        everything[hour][0] += 1
        everything[hour][1] += int(r.isFraud == 1)
    assert set(got) <= set(everything)
    for hour, (messages, fraud) in got.items():
        assert messages <= everything[hour][0] and fraud <= everything[hour][1]
    # A single micro-batch drops nothing.
    assert got == {k: tuple(v) for k, v in everything.items()}


def test_publish_round_trip(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    published = [json.loads(r.message) for r in jobs.published_messages(spark, tables).collect()]
    raw = spark.read.parquet(f"{tables}/raw_fraud.parquet")
    assert len(published) == raw.count()
    assert sorted(m["transactionID"] or -1 for m in published) == sorted(
        r.transactionID or -1 for r in raw.select("transactionID").collect()
    )


def test_distinct_messages_keep_one_per_id(spark, data_dir):
    got = jobs.distinct_delivered_messages(spark, f"{data_dir}/odd")
    assert got.count() == got.select("message_id").distinct().count()


def test_sender_history_update_merges_stream_fraud(spark, data_dir):
    from paystar.operators import marts, staging, warehouse

    tables = f"{data_dir}/sf0.001"
    updated = {r.name_sender: r for r in jobs.sender_history_kept_current(spark, tables).collect()}
    raw = spark.read.parquet(f"{tables}/raw_fraud.parquet")
    staged = staging.stage(raw)
    batch = {r.name_sender: r for r in marts.fraud_history(
        warehouse.build_fact(staged, warehouse.build_dimensions(staged)), "sender").collect()}
    # Every batch tuple is still there (ids of batch names are unchanged).
    for name, row in batch.items():
        kept = set(zip(updated[name].date_transaction, updated[name].is_fraud, updated[name].id_recipient))
        assert set(zip(row.date_transaction, row.is_fraud, row.id_recipient)) <= kept
    # Every streamed fraud row with all keys present shows up under its sender.
    streamed = staging.stage_landing(_good_messages(spark, tables).drop("message_id", "publish_time", "good", "reason"))
    fraud = staging.fraud_rows(streamed).where(
        "payment_type IS NOT NULL AND name_sender IS NOT NULL AND name_recipient IS NOT NULL"
    ).collect()
    assert fraud, "the stream holds fraud rows"
    for r in fraud:
        assert (r.date_transaction, r.is_fraud) in set(
            zip(updated[r.name_sender].date_transaction, updated[r.name_sender].is_fraud)
        )


def test_streamed_scores_cover_good_messages(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    scores = jobs.streamed_fraud_scores(spark, tables)
    good = _good_messages(spark, tables)
    assert scores.count() == good.count()
    assert scores.where(~F.col("fraud_probability").between(0, 1)).count() == 0
    assert scores.join(good.select("message_id"), "message_id", "left_anti").count() == 0


def test_only_touched_buckets_of_the_history_are_read_and_rewritten(spark, data_dir, tmp_path):
    import os

    from paystar.operators import marts, staging, warehouse
    from paystar.streaming import history

    staged = staging.stage(spark.read.parquet(f"{data_dir}/sf0.001/raw_fraud.parquet"))
    dims = warehouse.build_dimensions(staged)
    mart, types, names = (str(tmp_path / n) for n in ("mart", "types", "names"))
    history.write_bucketed_history(marts.fraud_history(warehouse.build_fact(staged, dims), "sender"), mart)
    history.write_dimension(warehouse.dimension_frame(dims.payment_type), types)
    history.write_dimension(warehouse.dimension_frame(dims.recipient), names)
    plan = history.read_buckets(spark, mart, [3, 5])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in plan

    files = {b: set(os.listdir(f"{mart}/{b}")) for b in os.listdir(mart) if b.startswith("bucket=")}
    one = staging.fraud_rows(staged).dropna(subset=["name_sender", "name_recipient", "payment_type"]).limit(1)
    history.merge_batch(one, mart, types, names, 0)
    changed = [b for b in files if set(os.listdir(f"{mart}/{b}")) != files[b]]
    assert len(changed) == 1
