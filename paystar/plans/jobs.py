"""Ready-to-run jobs over a folder of input tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns the job's result as a DataFrame
(jobs that write first return what they wrote, read back). Every run stores its
outputs in a new folder under the session's output folder
(``paystar.output.dir``, else the warehouse folder) and then points the catalog's
names at them, so runs may overlap and readers of an earlier run keep their
files. Streaming jobs use a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.functions.labels import decode_label
from paystar.functions.messages import decode_messages, message_object, utf8_bytes, utf8_text
from paystar.operators import accounts, analytics, drift, marts, patterns, quality, reconciliation, serving, staging, trails, velocity, warehouse
from paystar.operators.keys import account_keys
from paystar.operators.quality import SEVERITY_ERROR, QualityGateError
from paystar.plans.batch import ingest_landed_files, run_batch
from paystar.plans import hourly, star_store
from paystar.plans.models import run_models, run_quality_checks
from paystar.schemas import BATCH_NAMESPACE, FACT_COLUMNS, LANDING_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, STAGED_COLUMNS
from paystar.session import output_path, path_exists, read_stream_table, read_table, run_folder, table_path
from paystar.streaming import timed, topic
from paystar.sources import layouts
from paystar.sources.csv import csv_files_to_parquet, infer_column_types, parse_fields
from paystar.sources.landed import archive_entries, csv_lines, plain_csv_lines
from paystar.sources.tables import (
    files_as_table,
    publish_stored_view,
    publish_view,
    read_typed_folder,
    register_external_parquet,
    staging_sql,
    store_table,
    table_location,
)

# Default parameters of the ready-made jobs: the account looked up in both
# histories, the time range read from the day layout, the day read from the
# hourly fraud layout, and the size of the first-transactions sample.
ACCOUNT = "C48151623420"
RANGE_START = dt.datetime(2025, 3, 10, 0, 0, 0)
RANGE_END = dt.datetime(2025, 3, 12, 6, 0, 0)
LABEL_DAY = dt.date(2025, 3, 15)
FIRST_N = 35


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_fraud")


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage(_raw(spark, tables_dir))


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _staged(spark, tables_dir)
    return warehouse.build_fact(staged, warehouse.build_dimensions(staged))


def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged rows that the fact holds, for reports that use names and no ids:
    a join with the dimensions only drops rows with a NULL key."""
    staged = _staged(spark, tables_dir)
    return staged.dropna(subset=[key for key, _ in warehouse.DIMENSIONS.values()])


def _out(spark: SparkSession, name: str) -> str:
    """A new folder for one output of this run."""
    return output_path(spark, BATCH_NAMESPACE, f"{name}-{uuid.uuid4().hex[:12]}")


def _raw_files(tables_dir: str) -> str:
    return files_as_table(table_path(tables_dir, "raw_fraud"))


def _fact_schema(df: DataFrame) -> T.StructType:
    return T.StructType([df.schema[c] for c in FACT_COLUMNS])


# Staging and projections -------------------------------------------------


def staged_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging model, published as the view final_project_data.stg__fraud
    over the raw table's files in place."""
    return publish_view(spark, f"{BATCH_NAMESPACE}.stg__fraud", staging_sql(_raw_files(tables_dir)))


def renamed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.rename_raw(_raw(spark, tables_dir))


def decoded_fraud_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir).select("transactionID", "isFraud", decode_label("isFraud").alias("is_fraud"))


def decoded_flag_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir).select(
        "transactionID", "isFlaggedFraud", decode_label("isFlaggedFraud").alias("is_flagged_fraud")
    )


def fact_base_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.fact_base_columns(_staged(spark, tables_dir))


def fraud_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.fraud_rows(_staged(spark, tables_dir))


def transactions_in_time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.in_time_order(_staged(spark, tables_dir))


def first_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.first_by_id(_raw(spark, tables_dir), FIRST_N)


# Keys, dimensions and the fact ------------------------------------------------


def distinct_payment_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir).select("payment_type").distinct()


def account_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = account_keys(_raw(spark, tables_dir))
    return keys.frame.select("id_account", "name_account")


def _dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    key, id_col = warehouse.DIMENSIONS[name]
    dim = warehouse.build_dimension(_staged(spark, tables_dir), key, id_col)
    view = f"dim__{name}"
    return publish_stored_view(warehouse.dimension_frame(dim), f"{BATCH_NAMESPACE}.{view}", _out(spark, view))


def payment_type_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "payment_type")


def sender_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "sender")


def recipient_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "recipient")


def _with_id(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    key, id_col = warehouse.DIMENSIONS[name]
    staged = _staged(spark, tables_dir)
    dim = warehouse.build_dimension(staged, key, id_col)
    return warehouse.attach_id(staged, dim).select(*STAGED_COLUMNS, id_col)


def with_payment_type_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _with_id(spark, tables_dir, "payment_type")


def with_sender_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _with_id(spark, tables_dir, "sender")


def with_recipient_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _with_id(spark, tables_dir, "recipient")


def stored_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact, stored as final_project_data.fact__tables (replaced each run)."""
    return store_table(_fact(spark, tables_dir), f"{BATCH_NAMESPACE}.fact__tables", _out(spark, "fact__tables"))


def stored_fact_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact stored by full rebuild under the table name fact__tables."""
    return stored_fact(spark, tables_dir)


# Nested marts -----------------------------------------------------------------


def sender_fraud_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.distinct_fraud_tuples(_fact(spark, tables_dir), "sender")


def sender_fraud_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = marts.fraud_history(_fact(spark, tables_dir), "sender")
    return store_table(history, f"{BATCH_NAMESPACE}.nested__sender", _out(spark, "nested__sender"))


def recipient_fraud_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = marts.fraud_history(_fact(spark, tables_dir), "recipient")
    return store_table(history, f"{BATCH_NAMESPACE}.nested__recipient", _out(spark, "nested__recipient"))


def sender_history_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.by_account(marts.fraud_history(_fact(spark, tables_dir), "sender"), "sender")


def flattened_sender_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = marts.fraud_history(_fact(spark, tables_dir), "sender")
    return marts.unnest(history, "name_sender", marts.history_fields("sender"))


def one_account_history(spark: SparkSession, tables_dir: str, account: str = ACCOUNT) -> DataFrame:
    fact = _fact(spark, tables_dir)
    return marts.account_history(
        marts.fraud_history(fact, "sender"), marts.fraud_history(fact, "recipient"), account
    )


def recipient_row_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.all_rows_by_recipient(_fact(spark, tables_dir))


def recipient_row_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row of each recipient as ordered arrays in bounded chunks."""
    return marts.chunked_rows_by_recipient(_fact(spark, tables_dir), chunk_size=1000)


# Checks ---------------------------------------------------------------------


def repeated_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_values(_staged(spark, tables_dir), "id_transaction")


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_counts(_staged(spark, tables_dir))


def unaccepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unaccepted_values(_staged(spark, tables_dir))


def step_time_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions timed outside the hour their step names, with the offset in hours."""
    return quality.step_time_mismatches(_raw(spark, tables_dir))


def check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 16 checks at 'warn' severity, written as final_project_data.check_report."""
    staged = _staged(spark, tables_dir)
    return run_quality_checks(spark, staged, _out(spark, "checks"), BATCH_NAMESPACE, "warn")


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checks at 'error' severity in front of the model run.

    When a check fails the model run stops before any warehouse output is
    written; the written report is returned either way.
    """
    location = _out(spark, "gated-models")
    try:
        run_models(spark, _raw_files(tables_dir), location, BATCH_NAMESPACE, severity=SEVERITY_ERROR)
    except QualityGateError:
        pass
    return spark.read.parquet(f"{location}/check_report")


# Model run and layouts ----------------------------------------------------------


def all_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model and check on the raw table; returns the stored fact."""
    return run_models(spark, _raw_files(tables_dir), _out(spark, "models"), BATCH_NAMESPACE).fact


def _layout(spark: SparkSession, tables_dir: str, name: str, granularity: str, cluster_by: str | None):
    fact = _fact(spark, tables_dir)
    location = _out(spark, name)
    layouts.write_layout(fact, location, granularity=granularity, cluster_by=cluster_by)
    return location, _fact_schema(fact)


def _existing_layout(spark: SparkSession, tables_dir: str, name: str, granularity: str, cluster_by: str | None):
    """The layout written earlier from the same raw files, else a new one.

    The catalog remembers layouts by the raw files' paths, sizes and times, so
    changed input never meets an old layout. A layout whose folder was deleted
    is written again.
    """
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = _raw(spark, tables_dir).select(file.alias("f")).distinct()
    version = files.agg(F.sum(F.xxhash64("f").cast("decimal(38,0)")).alias("v")).first()["v"]
    table = f"{BATCH_NAMESPACE}.{name}_{abs(int(version or 0)):x}"
    if spark.catalog.tableExists(table) and path_exists(spark, table_location(spark, table)):
        return table_location(spark, table), _fact_schema(spark.table(table))
    location, schema = _layout(spark, tables_dir, name, granularity, cluster_by)
    register_external_parquet(spark, table, location)
    return location, schema


def day_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    location, schema = _layout(spark, tables_dir, "partitioned__dates", layouts.DAY, None)
    return layouts.read_layout(spark, location, schema, layouts.DAY).select(*FACT_COLUMNS)


def hour_layout_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    location, schema = _layout(spark, tables_dir, "clustered__fraud", layouts.HOUR, "is_fraud")
    return layouts.read_layout(spark, location, schema, layouts.HOUR).select(*FACT_COLUMNS)


def hour_layout_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    location, schema = _layout(spark, tables_dir, "clustered__payment_type", layouts.HOUR, "id_payment_type")
    return layouts.read_layout(spark, location, schema, layouts.HOUR).select(*FACT_COLUMNS)


def time_range_from_day_layout(
    spark: SparkSession, tables_dir: str, start: dt.datetime = RANGE_START, end: dt.datetime = RANGE_END
) -> DataFrame:
    location, schema = _existing_layout(spark, tables_dir, "partitioned__dates", layouts.DAY, None)
    return layouts.read_time_range(spark, location, schema, layouts.DAY, start, end)


def fraud_of_day_from_hour_layout(
    spark: SparkSession, tables_dir: str, day: dt.date = LABEL_DAY, label: str = "Fraud"
) -> DataFrame:
    location, schema = _existing_layout(spark, tables_dir, "clustered__fraud", layouts.HOUR, "is_fraud")
    return layouts.read_day_label(spark, location, schema, day, "is_fraud", label)


# Reports and patterns -------------------------------------------------------------


def flag_rule_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.flag_rule_audit(_raw(spark, tables_dir))


def fraud_summary_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.summary_by_type(_staged(spark, tables_dir))


def hourly_fraud_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_rollup(_staged(spark, tables_dir))


def top_fraud_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_fraud_recipients(_keyed(spark, tables_dir), 10)


def distinct_accounts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.distinct_accounts_daily(_staged(spark, tables_dir))


def amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.amount_quantiles(_staged(spark, tables_dir))


def transfer_cashout_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.transfer_cashout_chains(_raw(spark, tables_dir))


def stolen_money_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that money from fraudulent transfers can have reached, with later cash-outs."""
    return trails.stolen_money_trail(_raw(spark, tables_dir))


def broken_account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose balances do not follow from one transaction to the next."""
    return accounts.balance_breaks(_raw(spark, tables_dir))


def resolved_account_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which written names mean the same account, in the batch and stream tables."""
    return accounts.resolve_names(_raw(spark, tables_dir), read_table(spark, tables_dir, "fraud_online_stream"))


def streamed_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the model features' values in the stream depart from the batch history."""
    return drift.stream_against_batch(read_table(spark, tables_dir, "fraud_messages"), _raw(spark, tables_dir))


def recent_account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with its accounts' activity in the 24 hours before it."""
    return velocity.transaction_velocity(_staged(spark, tables_dir))


def fraud_ring_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.fraud_rings(_keyed(spark, tables_dir))


# Messages ------------------------------------------------------------------------


def transaction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return raw.select("transactionID", message_object(raw).alias("message"))


def payload_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = read_table(spark, tables_dir, "fraud_messages")
    text = utf8_text("data")
    return messages.select(
        "message_id",
        text.alias("text"),
        text.isNotNull().alias("valid"),
        utf8_bytes(text).alias("bytes"),
    )


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = read_table(spark, tables_dir, "fraud_messages")
    return decode_messages(messages, keep=["message_id"])


# Stream landing rows and serving -------------------------------------------------


def staged_landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_landing(read_table(spark, tables_dir, "fraud_online_stream"))


def batch_and_stream_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.serving_view(_raw(spark, tables_dir), read_table(spark, tables_dir, "fraud_online_stream"))


def streamed_against_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which streamed transactions the batch export lacks, and which fields disagree."""
    return reconciliation.compare_with_batch(read_table(spark, tables_dir, "fraud_messages"), _raw(spark, tables_dir))


# Tables and views ---------------------------------------------------------------


def raw_table_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_fraud registered in final_project_data over its files, and scanned."""
    return register_external_parquet(
        spark, f"{BATCH_NAMESPACE}.raw_fraud", table_path(tables_dir, "raw_fraud")
    )


def staging_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging query published as the view stg__fraud."""
    return staged_transactions(spark, tables_dir)


# Landed files ---------------------------------------------------------------------


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def archive_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the archives' CSV files. Archives that cannot be read are listed,
    with the reason, in the view final_project_data.refused_archives."""
    location = _out(spark, "archive_lines")
    archive_entries(_files(spark, tables_dir)).write.parquet(location)
    publish_view(
        spark,
        f"{BATCH_NAMESPACE}.refused_archives",
        f"SELECT path, error FROM {files_as_table(location)} WHERE error IS NOT NULL",
    )
    entries = spark.read.parquet(location)
    return entries.where(F.col("error").isNull()).select("path", "member", "line_no", "line")


def _accepted_rows(spark: SparkSession, lines: DataFrame, keep: list[str], rejects: str) -> DataFrame:
    """Parse the lines once; list the malformed ones, with line and reason, in
    the view ``rejects`` and return the typed rows of the others."""
    location = _out(spark, rejects)
    parse_fields(lines.where(F.col("line_no") > 1), keep).write.parquet(location)
    listed = f"SELECT {', '.join(keep)}, line AS text, reason FROM {files_as_table(location)} WHERE reason IS NOT NULL"
    publish_view(spark, f"{BATCH_NAMESPACE}.{rejects}", listed)
    return spark.read.parquet(location).where(F.col("reason").isNull()).select(*keep, *RAW_COLUMNS)


def plain_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the plain CSV files; malformed lines are listed in
    final_project_data.rejected_plain_lines."""
    return _accepted_rows(spark, plain_csv_lines(_files(spark, tables_dir)), ["path", "line_no"], "rejected_plain_lines")


def typed_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of all CSV sources; malformed lines are listed in
    final_project_data.rejected_lines."""
    return _accepted_rows(spark, csv_lines(_files(spark, tables_dir)), ["source", "line_no"], "rejected_lines")


def landed_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types that the columns of every landed CSV really hold, beside the declared ones."""
    return infer_column_types(csv_lines(_files(spark, tables_dir)))


def plain_csv_as_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed '.csv' files rewritten as Parquet (replacing earlier output)."""
    files = _files(spark, tables_dir).where(F.col("path").endswith(".csv"))
    location = _out(spark, "landed_csv_parquet")
    csv_files_to_parquet(files, location)
    return spark.read.parquet(location)


def ingested_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = ingest_landed_files(spark, _files(spark, tables_dir), _out(spark, "batch_ingest"))
    return result.raw


def hourly_check_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen checks after each landing hour, over all rows landed so far."""
    store = _out(spark, "hourly_load")
    hourly.load_new_files(_files(spark, tables_dir), store)
    return hourly.hourly_report(spark, store)


def batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, models = run_batch(spark, _files(spark, tables_dir), _out(spark, "batch_run"))
    return models.nested_sender


# Streams -----------------------------------------------------------------------


def _stream_run(spark: SparkSession, purpose: str) -> str:
    return run_folder(spark, purpose)


def subscribed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message topic consumed as a stream in a bounded run."""
    run = _stream_run(spark, "subscribe")
    stream = topic.subscribe(topic.messages_stream(spark, table_path(tables_dir, "fraud_messages")))
    topic.run_available(topic.write_stream_to(stream, f"{run}/delivered", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/delivered")


def published_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw transactions streamed out as one JSON message each to a topic folder."""
    run = _stream_run(spark, "publish")
    raw = read_stream_table(spark, table_path(tables_dir, "raw_fraud"), RAW_SCHEMA)
    topic.run_available(topic.publish_transactions(raw, f"{run}/topic", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/topic").select(F.col("data").cast("string").alias("message"))


def distinct_delivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _stream_run(spark, "dedup-messages")
    stream = topic.distinct_messages(topic.messages_stream(spark, table_path(tables_dir, "fraud_messages")))
    topic.run_available(topic.write_stream_to(stream, f"{run}/messages", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/messages")


def _closed_stream(spark: SparkSession, tables_dir: str, purpose: str, results: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``results(messages, marks folder)`` streamed to its end, read back."""
    run = _stream_run(spark, purpose)
    stream = results(topic.messages_stream(spark, table_path(tables_dir, "fraud_messages")), f"{run}/marks")
    timed.run_to_end(spark, lambda: topic.write_stream_to(stream, f"{run}/results", f"{run}/checkpoint"), f"{run}/marks")
    return spark.read.parquet(f"{run}/results")


def first_transaction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that repeat no transaction id of the 24 hours before them."""
    return _closed_stream(spark, tables_dir, "dedup-transactions", timed.first_transactions)


def hourly_stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed transactions and fraud per event-time hour."""
    return _closed_stream(spark, tables_dir, "hourly-counts", timed.hourly_counts)


def streamed_cashout_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for streamed transfers whose recipient cashes out the same amount within an hour."""
    run = _stream_run(spark, "cashout-alerts")
    alerts = timed.cashout_alerts(topic.messages_stream(spark, table_path(tables_dir, "fraud_messages")))
    topic.run_available(topic.write_stream_to(alerts, f"{run}/alerts", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/alerts").distinct()


def star_with_streamed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star schema built from raw_fraud, grown by the transactions that only
    the stream holds: the topic's messages and the rows landed before them."""
    run = _stream_run(spark, "star-load")
    messages = topic.messages_stream(spark, table_path(tables_dir, "fraud_messages"))
    topic.run_available(topic.ingest_messages(messages, f"{run}/landing", f"{run}/rejects", f"{run}/checkpoint"))
    landed = read_typed_folder(spark, f"{run}/landing", LANDING_SCHEMA)
    landing = read_table(spark, tables_dir, "fraud_online_stream").select(*landed.columns).union(landed)
    store = _out(spark, "star")
    star_store.create_star(_staged(spark, tables_dir), store)
    star_store.add_transactions(serving.absent_from(_raw(spark, tables_dir), landing), store)
    star_store.publish_star(spark, store, BATCH_NAMESPACE)
    return star_store.star_with_payment_type(spark, store)


def sender_history_kept_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-sender fraud history built in batch from raw_fraud, then kept
    current by merging the fraud rows of the message stream into it."""
    from paystar.streaming import history

    run = _stream_run(spark, "sender-history")
    staged = _staged(spark, tables_dir)
    dims = warehouse.build_dimensions(staged)
    fact = warehouse.build_fact(staged, dims)
    mart, pt, rc = f"{run}/nested_sender", f"{run}/dim_payment_type", f"{run}/dim_recipient"
    history.write_bucketed_history(marts.fraud_history(fact, "sender"), mart)
    history.write_dimension(warehouse.dimension_frame(dims.payment_type), pt)
    history.write_dimension(warehouse.dimension_frame(dims.recipient), rc)
    messages = topic.messages_stream(spark, table_path(tables_dir, "fraud_messages"))
    topic.run_available(history.keep_history_current(messages, mart, pt, rc, f"{run}/checkpoint"))
    return history.read_history(spark, mart)


# Fraud model ----------------------------------------------------------------------

TRAIN_LAST_STEP = 600


def _train_and_score(spark: SparkSession, staged: DataFrame):
    from paystar.operators import classifier

    usable = staged.where(F.col("step").isNotNull() & F.col("is_fraud").isin("Fraud", "Not Fraud"))
    model = classifier.train(usable.where(F.col("step") <= TRAIN_LAST_STEP))
    return model, classifier.score(model, usable.where(F.col("step") > TRAIN_LAST_STEP))


def fraud_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on steps up to 600, score every later labelled row; the model and
    the scores are saved under the output folder."""
    model, scores = _train_and_score(spark, _staged(spark, tables_dir))
    model.write().overwrite().save(_out(spark, "fraud_model"))
    location = _out(spark, "fraud_scores")
    scores.write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def streamed_fraud_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each good streamed message with the model trained on the batch
    history, landing (message_id, id_transaction, fraud_probability)."""
    from paystar.operators import classifier

    model = classifier.train(_staged(spark, tables_dir))
    run = _stream_run(spark, "scoring")
    messages = topic.messages_stream(spark, table_path(tables_dir, "fraud_messages"))
    parsed = decode_messages(messages, keep=["message_id"]).where(F.col("good"))
    staged = staging.stage_landing(parsed, keep=("message_id",))
    scores = classifier.score(model, staged, keep=["message_id", "id_transaction"])
    topic.run_available(topic.write_stream_to(scores, f"{run}/scores", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/scores")

