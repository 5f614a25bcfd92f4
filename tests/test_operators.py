"""Golden rows, properties and brute-force checks of the operators.

All rows below are made up for the tests.
"""

import datetime as dt
import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paystar.functions.messages import decode_messages, message_object
from paystar.operators import analytics, marts, patterns, quality, staging, warehouse
from paystar.operators.keys import number_distinct
from paystar.schemas import RAW_SCHEMA
from paystar.sources.csv import typed_lines

T = dt.datetime


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


# Made-up transactions: string ordering ('C10' before 'C2'), two transactions
# that merge in the nested marts (2 and 3), a flag-only row (6), an account in
# both roles (C7), and hour and day boundaries.
CLEAN = [
    (1, 1, "PAYMENT", 100.5, "C2", 1000.0, 899.5, "M1", 0.0, 0.0, 0, 0, T(2024, 1, 1, 0, 5)),
    (2, 1, "TRANSFER", 500.0, "C10", 500.0, 0.0, "C7", 0.0, 500.0, 1, 0, T(2024, 1, 1, 0, 30)),
    (3, 1, "TRANSFER", 75.0, "C10", 75.0, 0.0, "C7", 500.0, 575.0, 1, 0, T(2024, 1, 1, 0, 30)),
    (4, 2, "CASH_OUT", 575.0, "C7", 575.0, 0.0, "C9", 0.0, 575.0, 1, 0, T(2024, 1, 1, 1, 0)),
    (5, 24, "TRANSFER", 250000.0, "C10", 250000.0, 0.0, "C9", 575.0, 250575.0, 1, 1, T(2024, 1, 1, 23, 59, 59)),
    (6, 25, "TRANSFER", 300000.0, "C2", 900000.0, 600000.0, "C7", 0.0, 300000.0, 0, 1, T(2024, 1, 2)),
    (7, 25, "CASH_IN", 20.0, "C3", 0.0, 20.0, "C9", 250575.0, 250555.0, 0, 0, T(2024, 1, 2, 0, 10)),
    (8, 26, "DEBIT", 5.0, "C3", 20.0, 15.0, "C7", 300000.0, 300005.0, 0, 0, T(2024, 1, 2, 1, 15)),
]
# Made-up dirty rows appended to the clean ones: a repeated id, a misspelt
# type, a NULL amount, a NULL sender and undecodable label codes.
DIRTY = [
    (8, 27, "DEBIT", 1.0, "C3", 15.0, 14.0, "C7", 0.0, 1.0, 0, 0, T(2024, 1, 2, 2, 0)),
    (9, 27, "CASH-IN", 1.0, "C3", 14.0, 15.0, "C9", 1.0, 0.0, 0, 0, T(2024, 1, 2, 2, 10)),
    (10, 27, "CASH-IN", None, "C3", 15.0, 15.0, "C9", 0.0, 0.0, 0, 0, T(2024, 1, 2, 2, 20)),
    (11, 28, "TRANSFER", 9.0, None, 9.0, 0.0, "C7", 0.0, 9.0, 1, 0, T(2024, 1, 2, 3, 0)),
    (12, 28, "TRANSFER", 9.0, "C2", 9.0, 0.0, "C9", 0.0, 9.0, 2, 1, T(2024, 1, 2, 3, 10)),
    (13, 29, "TRANSFER", 9.0, "C2", 9.0, 0.0, "C9", 9.0, 18.0, 2, 0, T(2024, 1, 2, 4, 0)),
]


def test_golden_keys_fact_and_marts(spark):
    staged = staging.stage(raw_rows(spark, CLEAN))
    dims = warehouse.build_dimensions(staged)
    ids = {r["payment_type"]: r["id_payment_type"] for r in dims.payment_type.frame.collect()}
    assert ids == {"CASH_IN": 1, "CASH_OUT": 2, "DEBIT": 3, "PAYMENT": 4, "TRANSFER": 5}
    senders = {r["name_sender"]: r["id_sender"] for r in dims.sender.frame.collect()}
    assert senders == {"C10": 1, "C2": 2, "C3": 3, "C7": 4}
    fact = warehouse.build_fact(staged, dims)
    got = {r["id_transaction"]: (r["id_payment_type"], r["id_sender"], r["id_recipient"]) for r in fact.collect()}
    assert got == {
        1: (4, 2, 3), 2: (5, 1, 1), 3: (5, 1, 1), 4: (2, 4, 2),
        5: (5, 1, 2), 6: (5, 2, 1), 7: (1, 3, 2), 8: (3, 3, 1),
    }
    sender = {r["name_sender"]: r for r in marts.fraud_history(fact, "sender").collect()}
    assert sorted(sender) == ["C10", "C2", "C7"]
    assert sender["C10"]["id_recipient"] == [1, 2]
    assert sender["C10"]["is_flagged_fraud"] == ["Not Fraud", "Fraud"]
    recipient = {r["name_recipient"]: r for r in marts.fraud_history(fact, "recipient").collect()}
    assert recipient["C9"]["id_sender"] == [4, 1]
    assert recipient["C7"]["is_fraud"] == ["Fraud", "Not Fraud"]
    report = {(r["check"], r["column"]): r["status"] for r in quality.check_report(staged).collect()}
    assert len(report) == 16 and set(report.values()) == {"pass"}


def test_dirty_rows_warn_and_shift_ids(spark):
    staged = staging.stage(raw_rows(spark, CLEAN + DIRTY))
    report = {(r["check"], r["column"]): r["failures"] for r in quality.check_report(staged).collect()}
    failing = {k: v for k, v in report.items() if v}
    assert failing == {
        ("unique", "id_transaction"): 1,
        ("accepted_values", "payment_type"): 1,
        ("not_null", "name_sender"): 1,
        ("not_null", "is_fraud"): 2,
    }
    dims = warehouse.build_dimensions(staged)
    senders = {r["name_sender"]: r["id_sender"] for r in dims.sender.frame.collect()}
    assert senders[None] == 1 and senders["C10"] == 2
    fact = warehouse.build_fact(staged, dims)
    assert fact.count() == 13
    c2 = marts.fraud_history(fact, "sender").where("name_sender = 'C2'").first()
    assert c2["is_fraud"] == ["Not Fraud", None]
    assert c2["is_flagged_fraud"] == ["Fraud", "Fraud"]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_keys_any_partitioning(spark, partitions):
    # Made-up names: case, trailing space, a Cyrillic letter, digits sorting as text.
    names = ["C2", "C10", "c2", "C2 ", "С2", None, "M1", "C100", "C99", "C10", None, "Z", "a"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    keyed = number_distinct(df, "name", "id", partitions)
    got = sorted(((r["id"], r["name"]) for r in keyed.frame.collect()), key=lambda x: x[0])
    distinct = sorted({n for n in names if n is not None})
    expected = [(1, None)] + [(i + 2, n) for i, n in enumerate(distinct)]
    assert got == expected
    assert keyed.size == len(expected)


def test_keys_plan_has_no_single_partition_exchange(spark):
    df = spark.range(1000).select(F.concat(F.lit("C"), F.col("id").cast("string")).alias("name"))
    keyed = number_distinct(df, "name", "id", 4)
    plan = keyed.frame._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_csv_lines_against_python_csv(spark):
    import csv

    # Made-up lines covering quoting, NULL tokens and bad values.
    lines = [
        "1,1,PAYMENT,10.5,C1,0,0,M1,0,0,0,0,2025-03-01 00:00:01",
        '2,1,"TRANSFER",1e3,"Smith, ""J""",\\N,,C2,0,0,1,0,2025-03-01 00:00:02',
        "3,1,CASH_OUT,abc,C1,0,0,C2,0,0,0,0,2025-03-01 00:00:03",
        '4,"1,5",CASH_OUT,1,C1,0,0,C2,0,0,0,0,2025-03-01 00:00:04',
        "5,1,CASH_OUT,1,C1,0,0,C2,0",
        "6,1,DEBIT,NaN,C1,0,0,C2,0,0,0,0,2025-02-30 00:00:00",
        "7,1,DEBIT,-2.5,C1 ,0,0,C2,0,0,2,0,",
        "8,1,DEBIT,NaN,C1,0,0,C2,0,0,0,0,2025-03-01 00:00:08",
    ]
    df = spark.createDataFrame([(i + 2, line) for i, line in enumerate(lines)], "line_no long, line string")
    accepted, rejected = typed_lines(df, ["line_no"])
    got = {r["line_no"] - 1: r for r in accepted.collect()}
    assert {r["line_no"] - 1 for r in rejected.collect()} == {3, 4, 5, 6}
    assert set(got) == {1, 2, 7, 8}
    for n, row in got.items():
        fields = next(csv.reader([lines[n - 1]]))
        expected_name = None if fields[4] in ("", "\\N") else fields[4]
        assert len(fields) == 13 and row["nameOrig"] == expected_name
    assert got[2]["nameOrig"] == 'Smith, "J"' and got[2]["oldbalanceOrg"] is None and got[2]["amount"] == 1000.0
    assert got[2]["newbalanceOrig"] is None
    assert got[7]["nameOrig"] == "C1 " and got[7]["isFraud"] == 2 and got[7]["timestamp"] is None
    assert math.isnan(got[8]["amount"])


def test_message_decoding_rules(spark):
    # Made-up payloads, including broken ones.
    payloads = {
        "ok": b'{"transactionID": 1, "step": 2, "type": "PAYMENT", "amount": 10, "timestamp": "x", "extra": 1}',
        "empty": b"{}",
        "bad_syntax": b"{bad",
        "not_object": b"[1]",
        "float_int": b'{"isFraud": 1.0}',
        "string_step": b'{"step": "x"}',
        "string_amount": b'{"amount": "1.5"}',
        "bad_utf8": b'{"type": "PAYMENT"}\xff',
        "nulls": b'{"transactionID": null, "amount": 1.5e3, "nameOrig": "\xc3\xa9"}',
        "nan_amount": b'{"transactionID": 5, "amount": NaN}',
    }
    df = spark.createDataFrame([(k, bytearray(v)) for k, v in payloads.items()], "message_id string, data binary")
    got = {r["message_id"]: r for r in decode_messages(df, keep=["message_id"]).collect()}
    assert got["ok"]["good"] and got["ok"]["amount"] == 10.0 and got["ok"]["timestamp"] == "x"
    assert got["empty"]["good"] and got["empty"]["transactionID"] is None
    assert got["bad_syntax"]["reason"] == "syntax" and got["not_object"]["reason"] == "syntax"
    assert got["float_int"]["reason"] == "type"
    assert got["string_step"]["reason"] == "type" and got["string_amount"]["reason"] == "type"
    assert got["bad_utf8"]["reason"] == "encoding"
    assert got["nulls"]["good"] and got["nulls"]["amount"] == 1500.0 and got["nulls"]["nameOrig"] == "é"
    # Python's JSON encoder writes a NaN amount as a bare NaN token; it stays a number.
    assert got["nan_amount"]["good"] and math.isnan(got["nan_amount"]["amount"])


def test_json_encode_round_trip(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/raw_fraud.parquet")
    encoded = raw.select("*", message_object(raw).alias("message")).limit(2000).collect()
    for row in encoded:
        obj = json.loads(row["message"])
        assert list(obj) == [f.name for f in RAW_SCHEMA.fields]
        assert obj["transactionID"] == row["transactionID"]
        amount = row["amount"]
        assert obj["amount"] is None if amount is None or math.isnan(amount) else obj["amount"] == amount
        ts = row["timestamp"]
        assert obj["timestamp"] == (ts.strftime("%Y-%m-%d %H:%M:%S") if ts else None)


def _union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_fraud_rings_match_union_find(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/raw_fraud.parquet")
    staged = staging.stage(raw)
    fact = warehouse.build_fact(staged, warehouse.build_dimensions(staged))
    edges = [
        (r["name_sender"], r["name_recipient"])
        for r in fact.where("is_fraud = 'Fraud'").select("name_sender", "name_recipient").collect()
    ]
    expected = _union_find_components(edges)
    got = {r["account"]: (r["component"], r["size"]) for r in patterns.fraud_rings(fact).collect()}
    assert got == expected


def test_chains_match_brute_force(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/raw_fraud.parquet")
    rows = [r for r in raw.collect() if None not in (r.transactionID, r.type, r.amount, r.nameOrig, r.nameDest, r.timestamp)]
    transfers = [r for r in rows if r.type == "TRANSFER"]
    by_account = defaultdict(list)
    for r in rows:
        if r.type == "CASH_OUT":
            by_account[r.nameOrig].append(r)
    expected = {}
    for t in transfers:
        for c in by_account.get(t.nameDest, []):
            same = c.amount == t.amount or (math.isnan(c.amount) and math.isnan(t.amount))
            lag = (c.timestamp - t.timestamp).total_seconds()
            if same and 0 <= lag <= 3600 and c.transactionID != t.transactionID:
                key = (t.transactionID, c.transactionID)
                expected[key] = min(expected.get(key, lag), lag)
    got = {(r.transfer_id, r.cashout_id): r.lag_seconds for r in patterns.transfer_cashout_chains(raw).collect()}
    assert got == {k: int(v) for k, v in expected.items()}


def test_approximate_reports_within_bounds(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/raw_fraud.parquet")
    staged = staging.stage(raw)
    exact = {
        r["d"]: (r["s"], r["r"])
        for r in staged.where("date_transaction IS NOT NULL")
        .groupBy(F.to_date("date_transaction").alias("d"))
        .agg(F.countDistinct("name_sender").alias("s"), F.countDistinct("name_recipient").alias("r"))
        .collect()
    }
    for row in analytics.distinct_accounts_daily(staged).collect():
        s, r = exact[row["txn_date"]]
        assert abs(row["senders_est"] - s) <= 0.05 * s
        assert abs(row["recipients_est"] - r) <= 0.05 * r
    values = defaultdict(list)
    for r in staged.select("payment_type", "amount").collect():
        if r.payment_type in ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER") and r.amount is not None and not math.isnan(r.amount):
            values[r.payment_type].append(r.amount)
    for row in analytics.amount_quantiles(staged).collect():
        data = sorted(values[row["payment_type"]])
        n = len(data)
        assert row["n"] == n
        for p, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(data) if v == row[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_layout_reads_prune_partitions(spark, data_dir, tmp_path):
    from paystar.sources import layouts

    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_fraud.parquet")
    staged = staging.stage(raw)
    fact = warehouse.build_fact(staged, warehouse.build_dimensions(staged))
    location = str(tmp_path / "by_day")
    layouts.write_layout(fact, location, granularity=layouts.DAY)
    schema = fact.schema
    rows = layouts.read_time_range(
        spark, location, schema, layouts.DAY, dt.datetime(2025, 3, 10), dt.datetime(2025, 3, 12, 6)
    )
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(txn_date" in plan
    assert rows.count() == fact.where(
        "date_transaction >= '2025-03-10 00:00:00' AND date_transaction < '2025-03-12 06:00:00'"
    ).count()
    days = {p.name for p in (tmp_path / "by_day").iterdir() if p.name.startswith("txn_date=")}
    assert len(days) >= 28


@pytest.mark.parametrize("chunk_size", [1, 7, 1000])
def test_chunks_concatenate_to_recipient_arrays(spark, data_dir, chunk_size):
    raw = spark.read.parquet(f"{data_dir}/odd/raw_fraud.parquet")
    staged = staging.stage(raw)
    fact = warehouse.build_fact(staged, warehouse.build_dimensions(staged))
    whole = {r.name_recipient: r for r in marts.all_rows_by_recipient(fact).collect()}
    pieces = defaultdict(list)
    for r in marts.chunked_rows_by_recipient(fact, chunk_size=chunk_size, ranges=5).collect():
        assert r.n_rows <= chunk_size
        pieces[r.name_recipient].append(r)
    assert set(pieces) == set(whole)
    for name, chunks in pieces.items():
        chunks.sort(key=lambda r: r.chunk)
        assert [c.chunk for c in chunks] == list(range(len(chunks)))
        ids = [x for c in chunks for x in c.id_transaction]
        amounts = [x for c in chunks for x in c.amount]
        assert ids == list(whole[name].id_transaction)
        assert [str(a) for a in amounts] == [str(a) for a in whole[name].amount]


def test_line_splitting_rules(spark):
    from paystar.sources.landed import plain_csv_lines, split_lines

    # Made-up file contents: BOM, CRLF, a final line without LF, a lone CR.
    contents = {
        "a.csv": "\ufeffh1\r\nx\r\ny\n",
        "b.csv": "h\nlast\r",
        "c.csv": "h\n\nz\n",
    }
    expected = {name: split_lines(text) for name, text in contents.items()}
    assert expected["a.csv"] == ["h1", "x", "y"]
    assert expected["b.csv"] == ["h", "last\r"]
    assert expected["c.csv"] == ["h", "", "z"]
    files = spark.createDataFrame(
        [(name, bytearray(text.encode("utf-8"))) for name, text in contents.items()], "path string, content binary"
    )
    got = defaultdict(list)
    for r in plain_csv_lines(files).orderBy("path", "line_no").collect():
        got[r.path].append(r.line)
    assert dict(got) == expected


def _python_decode(data):
    """The message rules written with Python's own JSON reader."""
    from pyspark.sql import types as PT

    from paystar.schemas import LANDING_SCHEMA

    try:
        text = bytes(data).decode("utf-8")
    except UnicodeDecodeError:
        return ("encoding",)
    try:
        obj = json.loads(text)
    except ValueError:
        return ("syntax",)
    if not isinstance(obj, dict):
        return ("syntax",)
    out = []
    for field in LANDING_SCHEMA.fields:
        value = obj.get(field.name)
        if value is None:
            out.append(None)
        elif isinstance(field.dataType, PT.LongType):
            if not isinstance(value, int) or isinstance(value, bool):
                return ("type",)
            out.append(value)
        elif isinstance(field.dataType, PT.DoubleType):
            if not isinstance(value, (int, float)) or isinstance(value, bool):
                return ("type",)
            out.append("NaN" if math.isnan(float(value)) else float(value))
        else:
            if not isinstance(value, str):
                return ("type",)
            out.append(value)
    return (None, *out)


def test_message_decoding_matches_python_json(spark, data_dir):
    from paystar.schemas import LANDING_SCHEMA

    messages = spark.read.parquet(f"{data_dir}/odd/fraud_messages.parquet")
    for row in decode_messages(messages, keep=["message_id", "data"]).collect():
        mine = (row.reason,) if not row.good else (
            None,
            *["NaN" if isinstance(row[f.name], float) and math.isnan(row[f.name]) else row[f.name]
              for f in LANDING_SCHEMA.fields],
        )
        assert mine == _python_decode(row.data), row.message_id
