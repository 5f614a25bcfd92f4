"""Sinks, tables, views and the quality gate."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import differences, normalized_rows
from paystar.operators import staging, warehouse
from paystar.operators.quality import QualityGateError
from paystar.plans.models import run_models
from paystar.plans import jobs
from paystar.sources import layouts
from paystar.sources.csv import csv_files_to_parquet
from paystar.sources.tables import publish_view, register_external_parquet, staging_sql


def test_non_csv_input_is_refused_and_nothing_written(spark, data_dir, tmp_path):
    files = spark.read.parquet(f"{data_dir}/sf0.001/landed_files.parquet")
    target = str(tmp_path / "out")
    with pytest.raises(ValueError):
        csv_files_to_parquet(files, target)
    assert not os.path.exists(target)


def test_register_twice_and_view_follows_its_input(spark, data_dir, tmp_path):
    location = str(tmp_path / "raw")
    spark.read.parquet(f"{data_dir}/sf0.001/raw_fraud.parquet").limit(100).write.parquet(location)
    first = register_external_parquet(spark, "final_project_data.raw_view_test", location).count()
    again = register_external_parquet(spark, "final_project_data.raw_view_test", location).count()
    assert first == again == 100
    view = publish_view(spark, "final_project_data.stg_view_test", staging_sql("final_project_data.raw_view_test"))
    assert view.count() == 100
    spark.read.parquet(f"{data_dir}/sf0.001/raw_fraud.parquet").limit(7).write.mode("append").parquet(location)
    spark.catalog.refreshTable("final_project_data.raw_view_test")
    assert spark.table("final_project_data.stg_view_test").count() == 107


def test_clustered_layout_files_are_sorted(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/odd/raw_fraud.parquet")
    staged = staging.stage(raw)
    fact = warehouse.build_fact(staged, warehouse.build_dimensions(staged))
    location = tmp_path / "hourly"
    layouts.write_layout(fact, str(location), granularity=layouts.HOUR, cluster_by="is_fraud")
    files = [os.path.join(d, f) for d, _, fs in os.walk(location) for f in fs if f.endswith(".parquet")]
    hours = {os.path.dirname(f) for f in files}
    assert len(hours) > 700
    for path in files:
        labels = pq.ParquetFile(path).read(columns=["is_fraud"]).column("is_fraud").to_pylist()
        keyed = [(v is not None, v or "") for v in labels]
        assert keyed == sorted(keyed)
    back = layouts.read_layout(spark, str(location), fact.schema, layouts.HOUR).select(*fact.columns)
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0


def test_error_gate_writes_no_warehouse_output(spark, data_dir, tmp_path):
    register_external_parquet(spark, "final_project_data.raw_gate_test", f"{data_dir}/odd/raw_fraud.parquet")
    location = str(tmp_path / "gate")
    with pytest.raises(QualityGateError):
        run_models(spark, "final_project_data.raw_gate_test", location, severity="error")
    assert os.path.exists(os.path.join(location, "check_report"))
    assert not os.path.exists(os.path.join(location, "fact__tables"))
    assert not os.path.exists(os.path.join(location, "nested__sender"))


def test_model_run_twice_gives_identical_outputs(spark, data_dir, tmp_path):
    register_external_parquet(spark, "final_project_data.raw_rerun_test", f"{data_dir}/sf0.001/raw_fraud.parquet")
    location = str(tmp_path / "models")
    first = run_models(spark, "final_project_data.raw_rerun_test", location)
    fact_rows = normalized_rows(first.fact.collect())
    mart_rows = normalized_rows(first.nested_sender.collect())
    second = run_models(spark, "final_project_data.raw_rerun_test", location)
    assert normalized_rows(second.fact.collect()) == fact_rows
    assert normalized_rows(second.nested_sender.collect()) == mart_rows
    assert second.report.count() == 16


SERVING_SQL = """
WITH ids AS (
  SELECT transactionID, 0 AS src FROM raw_fraud WHERE transactionID IS NOT NULL
  UNION ALL
  SELECT transactionID, 1 FROM fraud_online_stream WHERE transactionID IS NOT NULL)
SELECT transactionID, CASE WHEN min(src) = 0 THEN 'batch' ELSE 'stream' END AS source, count(*) AS copies
FROM ids GROUP BY transactionID
"""


def test_serving_view_sources_and_copies(spark, data_dir):
    tables = f"{data_dir}/odd"
    served = jobs.batch_and_stream_view(spark, tables)
    assert differences(served.select("transactionID", "source", "copies"), tables, SERVING_SQL) == []
    # The served values come from a row of the chosen source.
    raw = spark.read.parquet(f"{tables}/raw_fraud.parquet").select("transactionID", "step", "type", "amount")
    batch_served = served.where("source = 'batch'").select("transactionID", "step", "type", "amount")
    same = [batch_served[c].eqNullSafe(raw[c]) for c in ("transactionID", "step", "type")]
    assert batch_served.join(raw, same[0] & same[1] & same[2], "left_anti").count() == 0


def test_first_n_by_id(spark, data_dir):
    rows = jobs.first_transactions(spark, f"{data_dir}/odd").collect()
    ids = sorted(r.transactionID for r in spark.read.parquet(f"{data_dir}/odd/raw_fraud.parquet")
                 .where(F.col("transactionID").isNotNull()).select("transactionID").collect())
    assert sorted(r.transactionID for r in rows) == ids[:35]


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [
        jobs.staged_transactions,
        jobs.stored_fact,
        jobs.sender_fraud_history,
        jobs.check_report,
        jobs.hourly_fraud_rollup,
        jobs.transfer_cashout_chains,
        jobs.batch_and_stream_view,
        jobs.decoded_messages,
        jobs.fraud_of_day_from_hour_layout,
    ],
)
def test_core_jobs_stay_in_the_jvm(spark, data_dir, job):
    df = job(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_landing_folder_through_ingest(spark, tmp_path):
    import zipfile

    from paystar.plans.batch import ingest_landed_files
    from paystar.sources.landed import read_landing_folder

    # Made-up export files: a plain CSV with CRLF and a BOM, a zip holding a CSV
    # and a note, a broken archive and a stray text file.
    header = "transactionID,step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud,timestamp"
    good = "1,1,TRANSFER,10.0,C1,10.0,0.0,C2,0.0,10.0,1,0,2025-03-01 00:10:00"
    bad = "2,1,TRANSFER,abc,C1,10.0,0.0,C2,0.0,10.0,1,0,2025-03-01 00:11:00"
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_bytes(("\ufeff" + header + "\r\n" + good + "\r\n" + bad + "\r\n").encode())
    with zipfile.ZipFile(folder / "b.zip", "w") as archive:
        archive.writestr("raw_fraud.csv", header + "\n" + good.replace("1,1,", "3,1,", 1) + "\n")
        archive.writestr("README.txt", "not data")
    (folder / "c.zip").write_bytes(b"PK\x03\x04 truncated")
    (folder / "note.txt").write_text("not data")
    files = read_landing_folder(spark, str(folder))
    result = ingest_landed_files(spark, files, str(tmp_path / "out"), "landing_test_ns")
    assert sorted(r.transactionID for r in result.raw.collect()) == [1, 3]
    assert [r.line_no for r in result.rejected.collect()] == [3]
    refused = {os.path.basename(r.path): r.reason for r in result.refused.collect()}
    assert refused == {"c.zip": "unreadable archive", "note.txt": "suffix"}


def test_day_read_from_hourly_layout_prunes_partitions(spark, data_dir):
    import contextlib
    import io

    df = jobs.fraud_of_day_from_hour_layout(spark, f"{data_dir}/sf0.001")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    assert "PartitionFilters: [isnotnull(txn_date" in plan and "= 2025-03-15)" in plan
    assert "EqualTo(is_fraud,Fraud)" in plan


def test_busy_day_is_written_by_many_tasks(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_fraud.parquet")
    one_day = staging.stage(raw).withColumn("date_transaction", F.lit("2025-03-10 10:00:00").cast("timestamp_ntz"))
    layouts.write_layout(one_day, str(tmp_path / "day"), cluster_by="is_fraud", ranges=8)
    files = [f for _, _, fs in os.walk(tmp_path / "day") for f in fs if f.endswith(".parquet")]
    assert len(files) >= 6


def _transactions(spark, times: str):
    """300 raw transactions at the given SQL time, a few NULL and repeated rows among them."""
    rows = spark.range(300).selectExpr(
        "id DIV 2 AS transactionID", "id AS step", "if(id % 3 = 0, 'TRANSFER', 'PAYMENT') AS type", "id * 1.5D AS amount",
        "concat('C', id % 7) AS nameOrig", "1D AS oldbalanceOrg", "2D AS newbalanceOrig", "concat('M', id % 5) AS nameDest",
        "3D AS oldbalanceDest", "4D AS newbalanceDest", "if(id % 50 = 0, NULL, id % 2) AS isFraud", "0L AS isFlaggedFraud",
        f"CAST({times} AS timestamp_ntz) AS timestamp",
    )
    return rows.union(rows.limit(5))


def test_hour_layout_of_a_stored_day_layout_leaves_rows_in_their_tasks(spark, tmp_path):
    staged = staging.stage(_transactions(spark, "'2025-03-10 10:00:00'"))
    day, hour = str(tmp_path / "day"), str(tmp_path / "hour")
    layouts.write_layout(staged, day, ranges=1)
    stored = layouts.read_layout(spark, day, staged.schema, layouts.DAY).select(*staged.columns)
    layouts.write_layout(stored, hour, granularity=layouts.HOUR, cluster_by="is_fraud", ranges=8, in_time_ranges=True)
    files = [os.path.join(d, f) for d, _, fs in os.walk(hour) for f in fs if f.endswith(".parquet")]
    assert len(files) == 1
    labels = [v or "" for v in pq.ParquetFile(files[0]).read(columns=["is_fraud"]).column("is_fraud").to_pylist()]
    assert labels == sorted(labels)
    back = layouts.read_layout(spark, hour, staged.schema, layouts.HOUR).select(*staged.columns)
    assert back.exceptAll(staged).count() == 0 and staged.exceptAll(back).count() == 0


def test_model_run_layouts_hold_the_fact(spark, tmp_path):
    raw = str(tmp_path / "raw")
    times = "if(id % 40 = 0, NULL, timestamp_ntz'2025-03-10 20:00:00' + make_dt_interval(0, id % 9))"
    _transactions(spark, times).write.parquet(raw)
    run = run_models(spark, f"parquet.`{raw}`", str(tmp_path / "models"), "layouts_test")
    assert sorted(run.layouts) == ["clustered__fraud", "clustered__payment_type", "partitioned__dates"]
    assert run.fact.count() == 305
    for name, path in run.layouts.items():
        by = layouts.DAY if name == "partitioned__dates" else layouts.HOUR
        back = layouts.read_layout(spark, path, run.fact.schema, by).select(*run.fact.columns)
        assert back.exceptAll(run.fact).count() == 0 and run.fact.exceptAll(back).count() == 0


def test_typed_table_keeps_its_rows_and_place(spark, tmp_path):
    from paystar.schemas import LANDING_SCHEMA
    from paystar.sources.tables import append_rows, ensure_typed_table

    place = str(tmp_path / "landing")
    ensure_typed_table(spark, "typed_table_test.landing", LANDING_SCHEMA, place)
    append_rows(spark.createDataFrame([(1,) + (None,) * 12], LANDING_SCHEMA), "typed_table_test.landing")
    assert ensure_typed_table(spark, "typed_table_test.landing", LANDING_SCHEMA, place).count() == 1
    with pytest.raises(ValueError):
        ensure_typed_table(spark, "typed_table_test.landing", LANDING_SCHEMA, str(tmp_path / "elsewhere"))
    assert spark.table("typed_table_test.landing").count() == 1


def test_overlapping_runs_keep_their_outputs(spark, data_dir):
    from concurrent.futures import ThreadPoolExecutor

    tables = f"{data_dir}/sf0.001"
    runs = [jobs.all_models, jobs.hour_layout_by_label, jobs.fraud_of_day_from_hour_layout, jobs.stored_fact]
    with ThreadPoolExecutor(len(runs)) as pool:
        whole, layout, _, fact = [f.result() for f in [pool.submit(run, spark, tables) for run in runs]]
    rows = normalized_rows(fact.collect())
    assert normalized_rows(whole.collect()) == rows and normalized_rows(layout.collect()) == rows


def test_stored_fact_joins_the_stored_dimension(spark, data_dir):
    jobs.all_models(spark, f"{data_dir}/sf0.001")
    other = spark.newSession()  # catalog views outlive the session that made them
    types = {r.id_payment_type: r.payment_type for r in other.table("final_project_data.dim__payment_type").collect()}
    used = {r[0] for r in other.table("final_project_data.fact__tables").select("id_payment_type").distinct().collect()}
    assert used <= set(types) and "TRANSFER" in types.values()


def test_sorted_jobs_keep_their_order(spark, data_dir):
    tables = f"{data_dir}/odd"
    times = [r.date_transaction for r in jobs.transactions_in_time_order(spark, tables).select("date_transaction").collect()]
    known = [t for t in times if t is not None]
    assert known == sorted(known) and len(known) > 100
    names = [r.name_sender for r in jobs.sender_history_by_name(spark, tables).select("name_sender").collect()]
    assert names == sorted(names, key=lambda n: n.encode()) and len(names) > 10


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_results_do_not_depend_on_the_session_zone(spark, data_dir, zone):
    tables = f"{data_dir}/odd"
    names = [jobs.transaction_messages, jobs.step_time_audit, jobs.transfer_cashout_chains]
    before = [normalized_rows(job(spark, tables).collect()) for job in names]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        after = [normalized_rows(job(spark, tables).collect()) for job in names]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_landed_csv_jobs_row_by_row(spark, data_dir):
    """Every landed line is either a typed row or listed with a reason."""
    import io
    import zipfile

    tables, lines, refused = f"{data_dir}/sf0.001", {}, set()
    for f in spark.read.parquet(f"{tables}/landed_files.parquet").collect():
        members = {f.path: bytes(f.content)} if f.path.endswith(".csv") else {}
        if f.path.endswith(".zip"):
            try:
                archive = zipfile.ZipFile(io.BytesIO(f.content))
                members = {f"{f.path}!{m}": archive.read(m) for m in archive.namelist() if m.endswith(".csv")}
            except zipfile.BadZipFile:
                refused.add(f.path)
        for source, data in members.items():
            text = data.decode("utf-8", "replace").removeprefix("﻿").replace("\r\n", "\n").removesuffix("\n")
            lines |= {(source, n): line for n, line in enumerate(text.split("\n"), 1)}
    archived = {(f"{r.path}!{r.member}", r.line_no): r.line for r in jobs.archive_csv_lines(spark, tables).collect()}
    assert archived == {k: v for k, v in lines.items() if "!" in k[0]}
    assert {r.path for r in spark.table("final_project_data.refused_archives").collect()} == refused
    typed = {(r.source, r.line_no) for r in jobs.typed_csv_rows(spark, tables).collect()}
    listed = {(r.source, r.line_no): r.text for r in spark.table("final_project_data.rejected_lines").collect()}
    assert not typed & set(listed) and typed | set(listed) == {k for k in lines if k[1] > 1}
    assert all(lines[k] == text for k, text in listed.items())
    plain = {(r.path, r.line_no) for r in jobs.plain_csv_rows(spark, tables).collect()}
    assert plain == {k for k in typed if "!" not in k[0]}
    assert jobs.plain_csv_as_parquet(spark, tables).count() == len(plain)
    assert jobs.ingested_raw_table(spark, tables).count() == len(typed)


def test_very_long_quoted_field_is_parsed(spark):
    from paystar.sources.csv import typed_lines

    name = 'x,""' * 30_000
    line = f'1,1,TRANSFER,10.0,"{name}",10.0,0.0,C2,0.0,10.0,1,0,2025-03-01 00:10:00'
    accepted, _ = typed_lines(spark.createDataFrame([(2, line)], "line_no bigint, line string"), ["line_no"])
    assert accepted.first().nameOrig == name.replace('""', '"')


def test_a_layout_whose_folder_is_gone_is_written_again(spark, data_dir, tmp_path):
    first = jobs.time_range_from_day_layout(spark, f"{data_dir}/odd").count()
    for table in spark.catalog.listTables("final_project_data"):
        if table.name.startswith("partitioned__dates_"):
            spark.sql(f"ALTER TABLE final_project_data.{table.name} SET LOCATION '{tmp_path}/gone'")
    assert jobs.time_range_from_day_layout(spark, f"{data_dir}/odd").count() == first > 0
