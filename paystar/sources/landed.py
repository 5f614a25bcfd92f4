"""Landed export files (zip archives and plain CSV) as tables of lines.

Input is a DataFrame of files with the ``binaryFile`` source's columns
(path, modificationTime, length, content); ``read_landing_folder`` reads a
folder that way.

Spark has no zip codec, so files go through ``mapInArrow``: each task opens
the files of its partition (``zipfile`` for ``.zip`` archives) and returns
their lines in bounded Arrow batches. Files are spread over tasks, so they are
processed in parallel, and memory per task stays one file plus one batch of
lines. (Exploding a split array of a whole file instead would copy the file's
array into every output row.)

Line rules for both: UTF-8, a leading byte-order mark removed, split at LF,
one CR before LF removed, no row for the empty text after a final line end,
``line_no`` counting from 1 at the first line.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.session import ship_module_by_value

ARCHIVE_SUFFIX = ".zip"
CSV_SUFFIX = ".csv"
BOM = "\ufeff"
LINES_PER_BATCH = 65_536

ARCHIVE_LINE_SCHEMA = "path string, member string, line_no bigint, line string, error string"
ARCHIVE_LINE_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("member", pa.string()),
        ("line_no", pa.int64()),
        ("line", pa.string()),
        ("error", pa.string()),
    ]
)

# Damaged, encrypted (RuntimeError) or unsupported archives.
UNREADABLE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, ValueError, RuntimeError)

REFUSED_SUFFIX = "suffix"
REFUSED_UNREADABLE = "unreadable archive"


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All files under ``folder`` as (path, modificationTime, length, content)."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)


def split_lines(text: str) -> list[str]:
    """Split decoded CSV text into lines by the rules above."""
    if text.startswith(BOM):
        text = text[1:]
    pieces = text.split("\n")
    # Every piece but the last ended at an LF; only a CR right before it goes.
    lines = [p[:-1] if p.endswith("\r") else p for p in pieces[:-1]]
    if pieces[-1] != "":
        lines.append(pieces[-1])
    return lines


def _line_batches(path: str, member: str | None, text: str) -> Iterator[pa.RecordBatch]:
    lines = split_lines(text)
    for start in range(0, len(lines), LINES_PER_BATCH):
        chunk = lines[start : start + LINES_PER_BATCH]
        yield pa.RecordBatch.from_pydict(
            {
                "path": [path] * len(chunk),
                "member": [member] * len(chunk),
                "line_no": list(range(start + 1, start + 1 + len(chunk))),
                "line": chunk,
                "error": [None] * len(chunk),
            },
            schema=ARCHIVE_LINE_ARROW,
        )


def _archive_batches(path: str, blob: bytes) -> Iterator[pa.RecordBatch]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(blob))
        # Reads every member once and checks its CRC, so a damaged archive is
        # refused whole before any of its lines are returned.
        if archive.testzip() is not None:
            raise zipfile.BadZipFile("member failed its CRC check")
        members = [name for name in archive.namelist() if name.endswith(CSV_SUFFIX)]
    except UNREADABLE as exc:
        yield pa.RecordBatch.from_pydict(
            {"path": [path], "member": [None], "line_no": [None], "line": [None], "error": [f"{REFUSED_UNREADABLE}: {exc}"]},
            schema=ARCHIVE_LINE_ARROW,
        )
        return
    with archive:
        for member in members:
            yield from _line_batches(path, member, archive.read(member).decode("utf-8", errors="replace"))


def _files_to_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            blob = contents[i].as_py()
            if path.endswith(ARCHIVE_SUFFIX):
                yield from _archive_batches(path, blob)
            else:
                yield from _line_batches(path, None, blob.decode("utf-8", errors="replace"))


ship_module_by_value(__name__)


def file_entries(files: DataFrame) -> DataFrame:
    """(path, member, line_no, line, error) for every '.zip' and '.csv' file:
    one row per line of a plain file (member NULL) or of each '.csv' archive
    member, or one row with ``error`` set for an archive that cannot be read."""
    wanted = files.where(F.col("path").endswith(ARCHIVE_SUFFIX) | F.col("path").endswith(CSV_SUFFIX))
    spread = wanted.select("path", "content").repartition(F.col("path"))  # a listing of few large files is one partition
    return spread.mapInArrow(_files_to_lines, ARCHIVE_LINE_SCHEMA)


def archive_entries(files: DataFrame) -> DataFrame:
    """``file_entries`` of the '.zip' files only."""
    return file_entries(files.where(F.col("path").endswith(ARCHIVE_SUFFIX)))


def archive_lines(files: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Lines of the '.csv' members of readable '.zip' archives, header included.
    ``entries`` may pass in an already computed ``file_entries(files)``."""
    entries = archive_entries(files) if entries is None else entries
    return entries.where(F.col("member").isNotNull() & F.col("error").isNull()).select(
        "path", "member", "line_no", "line"
    )


def plain_csv_lines(files: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """(path, line_no, line) for every plain '.csv' file, header included.
    ``entries`` may pass in an already computed ``file_entries(files)``."""
    entries = file_entries(files.where(F.col("path").endswith(CSV_SUFFIX))) if entries is None else entries
    return entries.where(F.col("member").isNull() & F.col("error").isNull()).select("path", "line_no", "line")


def csv_lines(files: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Lines of every CSV source, plain files and archive members alike:
    (source, line_no, line), ``source`` being the path, with '!' and the member
    name appended for archive members."""
    entries = file_entries(files) if entries is None else entries
    source = F.concat("path", F.coalesce(F.concat(F.lit("!"), F.col("member")), F.lit("")))
    return entries.where(F.col("error").isNull()).select(source.alias("source"), "line_no", "line")


def refused_files(files: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """(path, reason) for files that give no rows: other suffixes (matched
    case-sensitively, so '.CSV' is refused) and archives that cannot be read."""
    by_suffix = files.where(
        ~F.col("path").endswith(ARCHIVE_SUFFIX) & ~F.col("path").endswith(CSV_SUFFIX)
    ).select("path", F.lit(REFUSED_SUFFIX).alias("reason"))
    entries = archive_entries(files) if entries is None else entries
    unreadable = (
        entries.where(F.col("error").isNotNull())
        .select("path", F.lit(REFUSED_UNREADABLE).alias("reason"))
    )
    return by_suffix.unionByName(unreadable)
