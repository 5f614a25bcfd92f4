"""Archives written and read back, with payloads that look like records."""

import base64
import hashlib
import random

import numpy as np
import pytest
from paystar.llm import warc
from paystar.session import run_folder

SCHEMA = "page_id bigint, url string, html string, path string, digest string, size string"


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def _table(spark, payloads):
    """Pages 0, 1, ... with extra columns whose names clash with the operator's own."""
    return spark.createDataFrame([(i, f"http://a b/{i}", h, "x", "x", "x") for i, h in enumerate(payloads)], SCHEMA)


def _expected(payloads):
    latest = {h or "": i for i, h in enumerate(payloads)}
    return {
        (i, len((h or "").encode()), _digest(h), None if latest[h or ""] == i else latest[h or ""], h or "" if latest[h or ""] == i else "")
        for i, h in enumerate(payloads)
    }


def _read(spark, folder):
    rows = warc.read_archives(spark, folder).withColumns({"page": warc.page_of("record_id"), "of": warc.page_of("refers_to")}).collect()
    assert all((r.type == "revisit") == (r.of is not None) for r in rows)
    return [(r.page, r.payload_bytes, r.payload_digest, r.of, bytes(r.payload).decode()) for r in rows]


# Payloads made up for the test: text that opens a record, whole records, and odd ends.
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
ODD = [None, "", "<p>é 漢字</p>", "same", "same", "WARC/1.", "x WARC/1.1\r\n", FAKE, FAKE * 3, f"a{FAKE}WARC/1.0\r\nContent-Length: 40\r\n\r\n", "\r\n\r\n", "end\r\n\r\nWARC/1.", "same"]


@pytest.mark.parametrize("range_bytes", ["128m", "300"])
def test_pages_come_back_whole(spark, range_bytes):
    rng = random.Random(3)
    payloads = [*ODD, *["".join(rng.choice("ab\r\n ") for _ in range(rng.randint(0, 900))) for _ in range(40)], FAKE * 30]
    folder = run_folder(spark, "archive-test")
    warc.write_archives(_table(spark, payloads).coalesce(2), folder)
    settings = {"spark.sql.files.maxPartitionBytes": range_bytes, "spark.sql.files.openCostInBytes": "10"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = _read(spark, folder)
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert len(found) == len(payloads)
    assert set(found) == _expected(payloads)


def test_small_payloads_are_not_revisited(spark):
    folder = run_folder(spark, "archive-test")
    warc.write_archives(_table(spark, ["aa", "aa", "bbbb", "bbbb"]), folder, least_bytes=3)
    assert sorted((page, of) for page, _, _, of, _ in _read(spark, folder)) == [(0, None), (1, None), (2, 3), (3, None)]


def test_no_pages(spark):
    folder = run_folder(spark, "archive-test")
    warc.write_archives(_table(spark, ["x"]).limit(0), folder)
    assert _read(spark, folder) == []


def test_repeated_and_null_keys(spark):
    rows = [(4, None, "a"), (4, None, "a"), (None, None, "a"), (None, None, "b")]
    folder = run_folder(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    assert sorted(str((page, of)) for page, _, _, of, _ in _read(spark, folder)) == ["(4, None)", "(4, None)", "(None, 4)", "(None, None)"]


def test_chains_inside_a_range():
    starts = np.array([0, 10, 14, 30, 50])
    nexts = np.array([10, 30, 20, 70, -1])
    assert warc.range_exits(starts, nexts).tolist() == [70, 70, -1, 70, -1]
    assert warc.reached_from(starts, nexts, 0).tolist() == [True, True, False, True, False]
