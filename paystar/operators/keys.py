"""Dense surrogate keys, numbered in parallel.

``ROW_NUMBER() OVER (ORDER BY key)`` with no partition moves every key into a
single task. Instead the distinct keys are range-partitioned and sorted within
each range; each row's position inside its range is read from
``monotonically_increasing_id`` (whose low 33 bits count rows within a
partition), and each range's offset is the number of keys in earlier ranges.
Only one small row per range reaches the Spark driver; the per-range shifts go
back to the executors as a broadcast table of at most that many rows.

Range boundaries are sampled, so the ranged keys are checkpointed before the
per-range counts are taken: a recomputation after an executor loss then reads
the same ranges instead of sampling new ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.session import materialize


@dataclass(frozen=True)
class NumberedKeys:
    """Distinct keys with dense ids 1..size."""

    frame: DataFrame  # columns: id_col bigint, key
    key: str
    id_col: str
    size: int


def _key_order(key: str) -> Column:
    # Strings compare by UTF-8 bytes, which is Unicode code point order.
    return F.col(key).asc_nulls_first()


def number_distinct_by_group(
    values: DataFrame, group: str, key: str, id_col: str, partitions: int | None = None
) -> tuple[DataFrame, dict]:
    """Number the distinct ``key`` values within each ``group`` 1..N (NULL
    first, then ascending), for several groups in one pass.

    Returns (frame of group, key, id_col; {group value: number of keys}).
    One distinct, one range shuffle and one checkpoint serve every group.
    """
    spark = values.sparkSession
    ranges = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(group).asc(), _key_order(key)]
    ranged = (
        values.select(group, key)
        .distinct()
        .repartitionByRange(ranges, *order)
        .sortWithinPartitions(*order)
        .select(
            group,
            key,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    ranged = materialize(ranged)

    per_range = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    # At most one row per range and group reaches the Spark driver, whatever the data size.
    shifts = []
    sizes: dict = {}
    for row in sorted(per_range.collect(), key=lambda r: (r[group], r["_range"])):
        before = sizes.get(row[group], 0)
        shifts.append((row[group], row["_range"], before - row["_first"] + 1))
        sizes[row[group]] = before + row["_n"]
    group_type = values.schema[group].dataType.simpleString()
    shift_frame = spark.createDataFrame(shifts, f"`{group}` {group_type}, _range int, _shift long")
    frame = ranged.join(F.broadcast(shift_frame), [group, "_range"]).select(
        group, (F.col("_seq") + F.col("_shift")).cast("long").alias(id_col), F.col(key)
    )
    return frame, sizes


def number_distinct(
    values: DataFrame, key: str, id_col: str, partitions: int | None = None
) -> NumberedKeys:
    """Number the distinct values of ``values[key]`` 1..N: NULL first, then ascending.

    The result is the same for any partition count. ``partitions`` sets the
    number of ranges (default: ``spark.sql.shuffle.partitions``).
    """
    tagged = values.select(F.lit(0).alias("_group"), key)
    frame, sizes = number_distinct_by_group(tagged, "_group", key, id_col, partitions)
    return NumberedKeys(frame=frame.select(id_col, key), key=key, id_col=id_col, size=sizes.get(0, 0))


def account_keys(
    raw: DataFrame,
    columns: tuple[str, str] = ("nameOrig", "nameDest"),
    name_col: str = "name_account",
    id_col: str = "id_account",
) -> NumberedKeys:
    """One dense id per distinct account name in either role (NULL included)."""
    a, b = columns
    names = raw.select(F.col(a).alias(name_col)).unionByName(raw.select(F.col(b).alias(name_col)))
    return number_distinct(names, name_col, id_col)


# Reference SQL (DuckDB, over raw_fraud): the same numbering as one global window.
ACCOUNT_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name_account NULLS FIRST) AS BIGINT) AS id_account, name_account
FROM (SELECT nameOrig AS name_account FROM raw_fraud UNION SELECT nameDest FROM raw_fraud) names
"""
