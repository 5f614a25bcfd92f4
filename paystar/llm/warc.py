"""Web archives (WARC): pages written as records, and records read back.

Writing: one record per page. A page whose payload another page also has is a
``revisit`` that refers to the page with the largest id, and carries no payload.

Reading splits archive files anywhere, so a task cannot know where a record
starts: the words that open a record may also stand inside a payload. Every
place where they stand is a candidate, and its header says where the record
after it would start. True records are those that this chain reaches from the
start of the file. The chain is followed by pointer jumping, first inside every
range of a file and then from range to range, so the number of steps grows with
the logarithm of the file's length.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.operators.warehouse import broadcast_limit
from paystar.session import materialize, run_folder

MAGIC = "WARC/1."
LINE, GAP = "\r\n", "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base32, as WARC digests are written."""
    hex_digits = F.sha1(data)
    # 5 hexadecimal digits are 20 bits, which are 4 digits of base 32.
    groups = [F.lpad(F.conv(F.substring(hex_digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str, value: Column | str) -> Column:
    """One header line; none if the value is NULL."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))


def _page_urn(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0
) -> None:
    """Write a record for every page to archive files in a new ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest key is a response and the others are revisits of it. A
    NULL payload is empty. Rows that repeat the largest key are all responses;
    a NULL key counts as smaller than any other. Other columns are ignored and
    an empty table gives files without records.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    plain = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("body"))
    sized = plain.withColumns({"digest": base32_sha1(F.col("body")), "size": F.octet_length("body")})
    same = sized.where(F.col("size") >= least_bytes).groupBy("digest", "size")
    repeated = same.agg(F.max("key").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n")
    if repeated.count() <= broadcast_limit(pages):
        repeated = F.broadcast(repeated)
    rows = sized.join(repeated, ["digest", "size"], "left")
    revisit = F.col("latest").isNotNull() & ~F.col("key").eqNullSafe(F.col("latest"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"),
        _field("Content-Length", F.col("size")), F.lit(LINE),
    )
    sent = F.when(revisit, F.lit("")).otherwise(F.col("body").cast("string"))
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit(f"{MAGIC}1{LINE}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _page_urn(F.col("key"))),
        _field("WARC-Date", now),
        _field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("WARC-Profile", F.when(revisit, PROFILE)),
        _field("WARC-Refers-To", F.when(revisit, _page_urn(F.col("latest")))),
        _field("Content-Type", "application/http; msgtype=response"),
        _field("Content-Length", F.octet_length(http) + F.octet_length(sent)),
        F.lit(LINE), http, sent,
    )
    rows.select(record).write.option("lineSep", GAP).text(folder)


# Candidates and their chains -------------------------------------------------------


def _hops(starts: np.ndarray, nexts: np.ndarray) -> np.ndarray:
    """Index of the candidate that each one's successor offset names; its own index if none here."""
    at = np.minimum(np.searchsorted(starts, nexts), len(starts) - 1)
    return np.where(starts[at] == nexts, at, np.arange(len(starts)))


def range_exits(starts: np.ndarray, nexts: np.ndarray) -> np.ndarray:
    """Where the chain from each candidate leaves a range of the file; -1 where it breaks off.

    ``starts`` ascend. ``nexts`` are successor offsets, -1 for a candidate without a header."""
    hop = _hops(starts, nexts)
    while (further := hop[hop]).tolist() != hop.tolist():
        hop = further
    return np.where(nexts[hop] > starts[-1], nexts[hop], -1)


def reached_from(starts: np.ndarray, nexts: np.ndarray, entry: int) -> np.ndarray:
    """Which candidates of a range the chain from offset ``entry`` reaches."""
    hop, reached, known = _hops(starts, nexts), starts == entry, 0
    while reached.sum() > known:
        known = reached.sum()
        reached[hop[reached]] = True
        hop = hop[hop]
    return reached


def _header(text: str) -> Column:
    return F.substring_index(text, GAP, 1)


def _header_field(header: Column, name: str) -> Column:
    found = F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", F.rtrim(found))


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The archives' bytes, cut before every candidate, with each one's place in
    its range and the size that its header gives the record (NULL: no header)."""
    pieces = spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("seq"),
        F.octet_length("value").cast("bigint").alias("n_bytes"),
        "value",
    )
    head = F.octet_length(_header("value")).cast("bigint")
    length = _header_field(_header("value"), "Content-Length").try_cast("bigint")
    size = len(MAGIC) + head + 2 * len(GAP) + length
    return pieces.withColumn("size", F.when(F.col("value").rlike(r"\A[0-9]\r\n") & (head < F.col("n_bytes")), size))


def _candidates(pieces: DataFrame) -> DataFrame:
    """Every candidate with its offset, its successor's offset, and where its chain leaves the range."""
    narrow = pieces.select("path", "range", "seq", "n_bytes", "size")
    totals = narrow.groupBy("path", "range").agg(F.sum(F.col("n_bytes") + len(MAGIC)).alias("total"))
    earlier = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("path", "range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("seq")
        ends = (rows["n_bytes"] + len(MAGIC)).cumsum().to_numpy()
        starts = rows["before"].to_numpy() + np.concatenate([[0], ends[:-1]]) - len(MAGIC)
        nexts = np.where(rows["size"].notna(), starts + rows["size"].fillna(0).to_numpy(np.int64), -1)
        return rows[["path", "range", "seq", "n_bytes"]].assign(start=starts, next=nexts, leaves=range_exits(starts, nexts))

    schema = "path string, range bigint, seq bigint, n_bytes bigint, start bigint, next bigint, leaves bigint"
    return narrow.join(before, ["path", "range"]).groupBy("path", "range").applyInPandas(place, schema)


def _range_entries(candidates: DataFrame) -> DataFrame:
    """(path, range, entry): the first true record of every range that has one.

    Only candidates at which some chain enters a range take part, a few per
    range of the file."""
    targets = candidates.where("leaves >= 0").select("path", F.col("leaves").alias("start")).distinct()
    openings = candidates.where("start = 0").select("path", "start")
    doors = materialize(candidates.join(targets.union(openings).distinct(), ["path", "start"]).select("path", "range", "start", "leaves"))
    jumps = doors.select("path", "start", "leaves")
    reached, known = doors.where("start = 0").select("path", "start"), 0
    while (count := reached.count()) > known:
        known = count
        onward = reached.join(jumps, ["path", "start"]).select("path", F.col("leaves").alias("start"))
        reached = materialize(reached.union(onward.join(doors, ["path", "start"], "left_semi")).distinct())
        second = jumps.select("path", F.col("start").alias("leaves"), F.col("leaves").alias("beyond"))
        jumps = materialize(jumps.join(second, ["path", "leaves"]).select("path", "start", F.col("beyond").alias("leaves")))
    return doors.join(reached, ["path", "start"]).select("path", "range", F.col("start").alias("entry"))


def _owners(candidates: DataFrame) -> DataFrame:
    """Every piece with the offset of the true record that it belongs to, and
    whether it holds that record whole."""

    def assign(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("start")
        starts, nexts = rows["start"].to_numpy(), rows["next"].to_numpy()
        entry = rows["entry"].iloc[0]
        reached = reached_from(starts, nexts, -1 if pd.isna(entry) else int(entry)) & (nexts >= 0)
        owner = np.maximum.accumulate(np.where(reached, starts, -1))
        until = np.maximum.accumulate(np.where(reached, nexts, -1))
        return rows[["path", "range", "seq", "n_bytes", "start"]].assign(owner=owner, until=until)

    schema = "path string, range bigint, seq bigint, n_bytes bigint, start bigint, owner bigint, until bigint"
    entries = _range_entries(candidates)
    owned = candidates.join(entries, ["path", "range"], "left").groupBy("path", "range").applyInPandas(assign, schema)
    # Pieces ahead of a range's first record belong to the last record of an earlier range.
    last = owned.groupBy("path", "range").agg(F.max("owner").alias("last"), F.max("until").alias("last_until"))
    earlier = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("path", "range", *[F.max(c).over(earlier).alias(c) for c in ("last", "last_until")])
    leading = F.col("owner") < 0
    placed = owned.join(carried, ["path", "range"]).withColumns(
        {"owner": F.when(leading, F.col("last")).otherwise(F.col("owner")), "until": F.when(leading, F.col("last_until")).otherwise(F.col("until"))}
    )
    end = F.col("start") + len(MAGIC) + F.col("n_bytes")
    whole = (F.col("start") == F.col("owner")) & (end + len(GAP) >= F.col("until"))
    inside = F.col("start") < F.col("until")
    return placed.select("path", "seq", "start", F.when(inside, F.col("owner")).alias("owner"), F.coalesce(whole, F.lit(False)).alias("whole"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archive files in ``folder``: path, record_id, type,
    url, refers_to, payload_digest (as declared), payload_bytes (of the full
    payload, also for revisits) and payload (binary; empty for revisits).

    Bytes after a damaged record are skipped to the end of their file, since
    nothing proves where the next record starts. The pieces of the archives
    are kept in a folder of the run, so that every later step sees the same ones.
    """
    store = run_folder(spark, "archive-pieces")
    _pieces(spark, folder).write.option("compression", "zstd").parquet(f"{store}/pieces")
    pieces = spark.read.parquet(f"{store}/pieces")
    _candidates(pieces).write.parquet(f"{store}/candidates")
    _owners(spark.read.parquet(f"{store}/candidates")).write.parquet(f"{store}/owners")
    # Few pieces are anything but one whole record: those that payloads with the opening words are cut into.
    cut = spark.read.parquet(f"{store}/owners").where(~F.col("whole")).drop("whole")
    small = cut.count() <= broadcast_limit(pieces)
    cut = F.broadcast(cut) if small else cut
    values = pieces.select("path", "seq", "value")
    parts = values.join(cut, ["path", "seq"]).where("owner IS NOT NULL").groupBy("path", "owner")
    joined = parts.agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"))
    text = F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC)
    records = values.join(cut, ["path", "seq"], "left_anti").select("path", "value")
    return _parsed(records.union(joined.select("path", text)))


def _parsed(records: DataFrame) -> DataFrame:
    header = _header("value")
    length = _header_field(header, "Content-Length").cast("int")
    block = F.substring(F.col("value").cast("binary"), F.octet_length(header) + len(GAP) + 1, length)
    split = records.select("path", header.alias("header"), block.alias("block"))
    is_http = F.coalesce(_header_field(F.col("header"), "Content-Type").startswith("application/http"), F.lit(False))
    http = F.when(is_http, F.substring_index(F.col("block").cast("string"), GAP, 1))
    split = split.withColumn("http", http)
    payload = F.when(
        is_http, F.substring(F.col("block"), F.octet_length("http") + len(GAP) + 1, F.octet_length("block"))
    ).otherwise(F.col("block"))

    def field(name: str) -> Column:
        return _header_field(F.col("header"), name)

    return split.select(
        "path",
        field("WARC-Record-ID").alias("record_id"),
        field("WARC-Type").alias("type"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        F.coalesce(_header_field(F.col("http"), "Content-Length").cast("bigint"), F.octet_length(payload).cast("bigint")).alias("payload_bytes"),
        payload.alias("payload"),
    )


def page_of(record_id: str) -> Column:
    """The integer page key in a record id that ``write_archives`` made."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
