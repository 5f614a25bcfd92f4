"""Values at the edge of their types, and archives that cannot be opened."""

import datetime as dt
import io
import math
import zipfile

from paystar.functions.messages import decode_messages, message_object
from paystar.schemas import RAW_COLUMNS, RAW_SCHEMA
from paystar.sources.csv import typed_lines
from paystar.sources.landed import csv_lines, refused_files

T0 = dt.datetime(2025, 3, 1)


def test_infinite_amounts_and_quoted_tokens_pass_through_messages(spark):
    names = ["x, NaN, y", 'a "quoted" [NaN]', "back\\slash\\", '"amount":"Infinity"', "plain"]
    amounts = [math.inf, -math.inf, math.nan, 1.5, None]
    rows = [(i, 1, "DEBIT", a, n, 0.0, 0.0, n, 0.0, math.inf, 0, 0, T0) for i, (n, a) in enumerate(zip(names, amounts, strict=True))]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    sent = raw.select("transactionID", message_object(raw).cast("binary").alias("data"))
    # Made up: a producer that writes NaN as a bare token beside text that holds one.
    extra = [(9, bytearray(b'{"transactionID":9,"amount":NaN,"nameOrig":"x, NaN, y\\\\\\"","newbalanceDest":Infinity}'))]
    decoded = decode_messages(sent.union(spark.createDataFrame(extra, sent.schema)), keep=[]).collect()
    got = {r.transactionID: r for r in decoded}
    assert all(r.good for r in decoded) and len(got) == 6
    for i, (name, amount) in enumerate(zip(names, amounts, strict=True)):
        assert got[i].nameOrig == name and got[i].newbalanceDest == math.inf
        assert got[i].amount == (None if amount is None or math.isnan(amount) else amount)
    assert math.isnan(got[9].amount) and got[9].nameOrig == 'x, NaN, y\\"'


def _zip(text: str, encrypted: bool = False) -> bytearray:
    """An archive made up for the test; its flags may claim a password."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("raw_fraud.csv", text)
    data = bytearray(out.getvalue())
    if encrypted:
        data[6] |= 1
        data[data.index(b"PK\x01\x02") + 8] |= 1
    return data


def test_encrypted_archives_are_listed_and_the_others_read(spark):
    line = "1,1,DEBIT,{},C1,0,0,C2,0,0,0,0,2025-03-01 00:00:08"
    text = "\n".join([",".join(RAW_COLUMNS), line.format("5"), line.format("1e999"), ""])
    files = [("a.zip", T0, 1, _zip(text)), ("b.zip", T0, 1, _zip(text, encrypted=True)), ("c.csv", T0, 1, bytearray(text.encode()))]
    landed = spark.createDataFrame(files, "path string, modificationTime timestamp_ntz, length long, content binary")
    assert [r.path for r in refused_files(landed).collect()] == ["b.zip"]
    accepted, rejected = typed_lines(csv_lines(landed), ["source", "line_no"])
    # A number beyond the range of doubles does not convert, so its line is rejected.
    assert sorted((r.source, r.line_no) for r in accepted.collect()) == [("a.zip!raw_fraud.csv", 2), ("c.csv", 2)]
    assert rejected.where("line_no > 1").count() == 2
