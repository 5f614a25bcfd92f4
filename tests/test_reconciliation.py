"""Streamed against batch rows, and inferred CSV types, by brute force."""

from collections import defaultdict

from paystar.functions.messages import decode_messages
from paystar.functions.parsing import parse_timestamp_ntz
from paystar.plans import jobs
from paystar.schemas import RAW_COLUMNS
from paystar.sources.csv import infer_column_types


def _by_id(rows):
    found = defaultdict(list)
    for r in rows:
        if r.transactionID is not None:
            found[r.transactionID].append([str(r[c]) for c in RAW_COLUMNS if c != "transactionID"])
    return found


def test_streamed_transactions_against_the_batch(spark, data_dir):
    tables = f"{data_dir}/odd"
    good = decode_messages(spark.read.parquet(f"{tables}/fraud_messages.parquet"), keep=[]).where("good")
    streamed = _by_id(good.withColumn("timestamp", parse_timestamp_ntz("timestamp")).collect())
    batch = _by_id(spark.read.parquet(f"{tables}/raw_fraud.parquet").collect())
    names = [c for c in RAW_COLUMNS if c != "transactionID"]
    expected = {}
    for i, rows in streamed.items():
        differing = [n for n, a, b in zip(names, map(set, zip(*rows)), map(set, zip(*batch[i])))if a != b] if i in batch else None
        status = "missing" if differing is None else "different" if differing else "equal"
        expected[i] = (status, len(rows), len(batch.get(i, [])), differing)
    got = {r.transactionID: tuple(r)[1:] for r in jobs.streamed_against_batch(spark, tables).collect()}
    assert got == expected and len({status for status, *_ in got.values()}) > 1


def test_inferred_types(spark):
    # Made-up export lines: a short line, an integer beyond 64 bits, quoted and NULL fields.
    lines = ["id,big,when,void,text", '"1",99999999999999999999,2025-03-01 00:00:00,\\N,"a,b"', "2,1.5,2025-03-02 00:00:00,,3", "x,y", "3,7,,\\N,"]
    rows = [("f", n, line) for n, line in enumerate(lines, 1)] + [("only header", 1, "id")]
    found = infer_column_types(spark.createDataFrame(rows, "source string, line_no bigint, line string"))
    assert sorted(tuple(r) for r in found.collect()) == sorted([
        ("f", 1, "id", "bigint", "bigint", 3, 0),
        ("f", 2, "big", "bigint", "double", 3, 2),
        ("f", 3, "when", "string", "timestamp_ntz", 2, 0),
        ("f", 4, "void", "double", None, 0, 0),
        ("f", 5, "text", "string", "string", 2, 0),
        ("only header", 1, "id", "bigint", None, 0, 0),
    ])
