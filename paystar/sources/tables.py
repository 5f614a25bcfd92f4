"""Catalog tables and views: external Parquet tables, stored model tables,
published views and the typed append-only landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paystar.schemas import STAGED_FROM_RAW


def _quote(identifier: str) -> str:
    return ".".join(f"`{part}`" for part in identifier.split("."))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}")


def register_external_parquet(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Name Parquet data in place (no copy), creating its namespace if absent.

    Registering again is not an error and changes nothing; the table's file
    listing is refreshed so that a scan sees the files as they are now.
    """
    namespace, _, _ = name.rpartition(".")
    if namespace:
        ensure_namespace(spark, namespace)
    if spark.catalog.tableExists(name):
        current = table_location(spark, name)
        if current is not None and current.rstrip("/") != _qualified(spark, location).rstrip("/"):
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} USING parquet LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _qualified(spark: SparkSession, location: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString()


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location recorded for a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def store_table(df: DataFrame, name: str, location: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` in full at ``location`` and then point the table ``name`` at it.

    The result reads the files just written, whatever the name points at later,
    so runs with locations of their own do not disturb each other.
    """
    df.write.mode("overwrite").partitionBy(*partition_by or ()).parquet(location)
    register_external_parquet(df.sparkSession, name, location)
    return df.sparkSession.read.parquet(location)


def files_as_table(location: str) -> str:
    """SQL name of the Parquet files at ``location``, for views that must keep
    reading them whatever the catalog's table names point at."""
    return f"parquet.`{location}`"


def staging_sql(source_table: str) -> str:
    """SQL text of the staging model over a raw table (a catalog name, or
    ``files_as_table``), for publishing as a view."""
    cols = []
    for staged, raw in STAGED_FROM_RAW:
        if staged in ("is_fraud", "is_flagged_fraud"):
            cols.append(f"CASE `{raw}` WHEN 0 THEN 'Not Fraud' WHEN 1 THEN 'Fraud' END AS `{staged}`")
        else:
            cols.append(f"`{raw}` AS `{staged}`")
    source = source_table if "`" in source_table else _quote(source_table)
    return f"SELECT {', '.join(cols)} FROM {source}"


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Create or replace a view stored as its query, so reading it always
    reflects the current contents of its inputs."""
    namespace, _, _ = name.rpartition(".")
    if namespace:
        ensure_namespace(spark, namespace)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {sql}")
    return spark.sql(sql)


def publish_stored_view(df: DataFrame, name: str, location: str) -> DataFrame:
    """Store ``df`` at ``location`` and publish the catalog view ``name`` over it,
    which later sessions can read."""
    df.write.mode("overwrite").parquet(location)
    return publish_view(df.sparkSession, name, f"SELECT * FROM {files_as_table(location)}")


def ensure_typed_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> DataFrame:
    """Create an append-only Parquet table with ``schema`` if it is absent;
    an existing table and its rows are kept, and another ``location`` for it is
    refused with an error.

    Files are looked up recursively, so each appended batch can live in its own
    sub-folder and be rewritten whole if its write is repeated.
    """
    namespace, _, _ = name.rpartition(".")
    if namespace:
        ensure_namespace(spark, namespace)
    if spark.catalog.tableExists(name):
        current = table_location(spark, name)
        if current is not None and current.rstrip("/") != _qualified(spark, location).rstrip("/"):
            raise ValueError(f"table {name} holds rows at {current}, not at {location}")
    else:
        spark.sql(
            f"CREATE TABLE {_quote(name)} ({_ddl(schema)}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'"
        )
    spark.catalog.refreshTable(name)
    return spark.table(name)


def append_rows(df: DataFrame, name: str) -> DataFrame:
    """Append ``df`` to an existing table, columns matched by name and cast to
    the table's types. No deduplication against existing rows."""
    spark = df.sparkSession
    target = spark.table(name)
    ordered = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target.schema.fields])
    ordered.write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def read_typed_folder(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read every Parquet file under ``location`` (sub-folders included)."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(location)
