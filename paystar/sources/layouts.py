"""Time-partitioned, clustered layouts of the fact, and pruned reads of them.

The layout adds ``txn_date`` (and ``txn_hour``) partition columns derived from
the time column and writes one folder per day (or day and hour), plus the
default folder for NULL times. Rows are range-partitioned on the partition
columns, the clustering column, the time and a hash of the row before the write,
so a busy day, hour or label is split over as many tasks as its size asks for,
and each task's output is sorted: every file holds one contiguous run per clustering value, which
Parquet min/max statistics then skip. Without a clustering column, files are sorted by time.
Further layouts of the same rows can be written from a stored one without moving
the rows between tasks again, since each of its files covers a short time.

Reads filter on the partition columns (pruned from the file listing) and on
the exact time (pushed to the Parquet reader).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY = "day"
HOUR = "hour"
PARTITION_COLUMNS = {DAY: ["txn_date"], HOUR: ["txn_date", "txn_hour"]}


def with_time_partitions(df: DataFrame, time_col: str, granularity: str) -> DataFrame:
    out = df.withColumn("txn_date", F.to_date(F.col(time_col)))
    if granularity == HOUR:
        out = out.withColumn("txn_hour", F.hour(F.col(time_col)).cast("int"))
    return out


def write_layout(
    df: DataFrame,
    location: str,
    time_col: str = "date_transaction",
    granularity: str = DAY,
    cluster_by: str | None = None,
    max_records_per_file: int = 5_000_000,
    ranges: int | None = None,
    in_time_ranges: bool = False,
) -> None:
    """Write ``df`` partitioned by day or hour of ``time_col``, sorted within each
    partition by ``cluster_by`` (default: the time); earlier output at ``location``
    is replaced. ``in_time_ranges`` says that ``df`` reads a layout stored without
    ``cluster_by``: its rows are then only sorted within their tasks."""
    if granularity not in PARTITION_COLUMNS:
        raise ValueError(f"granularity must be one of {sorted(PARTITION_COLUMNS)}")
    parts = PARTITION_COLUMNS[granularity]
    order = [F.col(c).asc_nulls_first() for c in [*parts, cluster_by or time_col]]
    rows = with_time_partitions(df, time_col, granularity)
    if not in_time_ranges:
        n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartitionByRange(n, *order, F.col(time_col).asc_nulls_first(), F.xxhash64(*df.columns))
    (
        rows.sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", str(max_records_per_file))
        .partitionBy(*parts)
        .parquet(location)
    )


def layout_schema(columns_schema: T.StructType, granularity: str) -> T.StructType:
    fields = list(columns_schema.fields) + [T.StructField("txn_date", T.DateType(), True)]
    if granularity == HOUR:
        fields.append(T.StructField("txn_hour", T.IntegerType(), True))
    return T.StructType(fields)


def read_layout(spark: SparkSession, location: str, schema: T.StructType, granularity: str) -> DataFrame:
    """The layout with its data columns and the partition columns."""
    return spark.read.schema(layout_schema(schema, granularity)).parquet(location)


def _ntz_literal(value: dt.datetime):
    # Built from text so that neither the Python nor the session time zone applies.
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def read_time_range(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    granularity: str,
    start: dt.datetime,
    end: dt.datetime,
    time_col: str = "date_transaction",
) -> DataFrame:
    """Rows with ``start <= time < end``, reading only the days the range touches."""
    first_day = start.date()
    last_day = (end - dt.timedelta(microseconds=1)).date()
    layout = read_layout(spark, location, schema, granularity)
    return layout.where(
        (F.col("txn_date") >= F.lit(first_day))
        & (F.col("txn_date") <= F.lit(last_day))
        & (F.col(time_col) >= _ntz_literal(start))
        & (F.col(time_col) < _ntz_literal(end))
    ).select(*schema.fieldNames())


def read_day_label(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    day: dt.date,
    label_col: str,
    label: str,
    time_col: str = "date_transaction",
) -> DataFrame:
    """Rows of one calendar day with ``label_col = label``, from an hourly layout:
    only that day's hour folders are listed and the label filter reaches the
    Parquet reader, where sorted files let row groups be skipped."""
    layout = read_layout(spark, location, schema, HOUR)
    return layout.where(
        (F.col("txn_date") == F.lit(day))
        & (F.to_date(F.col(time_col)) == F.lit(day))
        & (F.col(label_col) == F.lit(label))
    ).select(*schema.fieldNames())


# Reference SQL (DuckDB, over raw_fraud) for the two pruned reads with the
# parameters of the shipped jobs.
def _fact_where(condition: str) -> str:
    from paystar.operators.warehouse import FACT_SELECT_SQL

    return f"SELECT * FROM ({FACT_SELECT_SQL}) fact WHERE {condition}"


TIME_RANGE_ROWS_SQL = _fact_where(
    "date_transaction >= TIMESTAMP '2025-03-10 00:00:00' AND date_transaction < TIMESTAMP '2025-03-12 06:00:00'"
)
FRAUD_OF_DAY_ROWS_SQL = _fact_where("is_fraud = 'Fraud' AND CAST(date_transaction AS DATE) = DATE '2025-03-15'")
