"""Stores of several Parquet tables that change together.

A store is a folder. ``data`` has one folder per table and load; nothing in it
changes once written. ``commits/<number>`` is a manifest that names the folders
which together make up every table after that load. A load writes its own data
folders first and its manifest last, so all tables switch at once, and a load
that fails on the way leaves the last state readable. Data folders that no
manifest names are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _commits(spark: SparkSession, store: str) -> dict[int, bool]:
    """{number: whether it is complete} of all manifests."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{store}/commits")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    found = [status.getPath() for status in fs.listStatus(folder)]
    return {int(path.getName()): fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) for path in found}


def manifest(spark: SparkSession, store: str) -> dict[str, list[str]]:
    """{table: folders} of the last complete load; empty for a new store."""
    complete = [number for number, done in _commits(spark, store).items() if done]
    if not complete:
        return {}
    tables: dict[str, list[str]] = {}
    for row in spark.read.schema("table string, folder string").json(f"{store}/commits/{max(complete):012d}").collect():
        tables.setdefault(row.table, []).append(row.folder)
    return tables


def write_part(df: DataFrame, store: str, table: str) -> str:
    """Write rows to a new data folder of a table and return its name for ``commit``."""
    folder = f"data/{table}/{uuid.uuid4().hex}"
    df.write.parquet(f"{store}/{folder}")
    return folder


def commit(spark: SparkSession, store: str, tables: dict[str, list[str]]) -> None:
    """Make ``tables`` the store's state. One load runs at a time: of two that
    start together, the second fails because its manifest exists."""
    number = max(_commits(spark, store), default=0) + 1
    rows = [(table, folder) for table, folders in tables.items() for folder in folders]
    listed = spark.createDataFrame(rows, "table string, folder string").coalesce(1)
    listed.write.mode("errorifexists").json(f"{store}/commits/{number:012d}")


def read_parts(spark: SparkSession, store: str, table: str) -> DataFrame:
    """One table of the store after its last complete load."""
    return spark.read.parquet(*[f"{store}/{folder}" for folder in manifest(spark, store)[table]])
