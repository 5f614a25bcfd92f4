"""Landed exports loaded hour by hour, with the checks over all rows so far.

A load reads only files that no earlier load has read. Check results are kept as
changes per landing hour: how many values each hour adds to a check's failures.
Adding them up gives the report of every hour, so no load reads the raw rows of
another. Uniqueness needs to know earlier ids. They are stored in buckets, and a
load reads those that its own ids fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.parsing import start_of_hour
from paystar.operators.quality import ACCEPTED_VALUES, NOT_NULL_COLUMNS
from paystar.operators.staging import stage
from paystar.operators.warehouse import broadcast_limit
from paystar.schemas import RAW_COLUMNS
from paystar.sources.commits import commit, manifest, read_parts, write_part
from paystar.sources.csv import parse_fields
from paystar.sources.landed import file_entries, refused_files

ID_BUCKETS = 256
UNIQUE, NOT_NULL, ACCEPTED = "unique", "not_null", "accepted_values"


def _lines(spark: SparkSession, files: DataFrame, entries: DataFrame) -> DataFrame:
    """Every data line with its landing hour: typed if accepted, as text with a reason if not."""
    hours = files.select("path", "load_hour")
    hours = F.broadcast(hours) if hours.count() <= broadcast_limit(files) else hours
    lines = entries.where(F.col("error").isNull() & (F.col("line_no") > 1)).join(hours, "path")
    keep = ["load_hour", "path", "member", "line_no"]
    text = F.when(F.col("reason").isNotNull(), F.col("line"))
    return parse_fields(lines, keep).select(*keep, text.alias("text"), "reason", *RAW_COLUMNS)


def _failing_since(seen: DataFrame, key: list[str], times: int) -> DataFrame:
    """(key, load_hour): the hour by which each key of ``seen`` (key, load_hour, n) has come ``times`` times."""
    per_hour = seen.groupBy(*key, "load_hour").agg(F.sum("n").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(*key).orderBy("load_hour"))
    reached = per_hour.withColumn("so_far", so_far).where(F.col("so_far") >= times)
    return reached.groupBy(*key).agg(F.min("load_hour").alias("load_hour"))


def _moved(earlier: DataFrame, new: DataFrame, key: list[str], times: int, check: str, column: Column) -> DataFrame:
    """Changes of a check's failures per hour when ``new`` joins ``earlier``: a key
    counts from the hour it fails, which a late file can move forward."""
    known = earlier.join(new.select(*key).distinct(), key, "left_semi")
    before = _failing_since(known, key, times).withColumn("change", F.lit(-1))
    after = _failing_since(known.unionByName(new), key, times).withColumn("change", F.lit(1))
    moved = before.unionByName(after).groupBy("load_hour", column.alias("column")).agg(F.sum("change").alias("change"))
    return moved.select("load_hour", F.lit(check).alias("check"), "column", "change")


def load_new_files(files: DataFrame, store: str) -> int:
    """Load the landed files (path, modificationTime, content) that ``store``
    does not hold yet, and return their number.

    Rows, rejected lines, refused files and check changes become visible
    together, or not at all if the load fails. Loading files again changes nothing.
    """
    spark = files.sparkSession
    tables = manifest(spark, store)
    hourly = files.withColumn("load_hour", start_of_hour("modificationTime"))
    if tables:
        hourly = hourly.join(read_parts(spark, store, "files").select("path"), "path", "left_anti")
    count = hourly.count()
    if not count:
        return 0
    added: dict[str, str] = {}

    def add(name: str, df: DataFrame) -> DataFrame:
        added[name] = write_part(df, store, name)
        return spark.read.parquet(f"{store}/{added[name]}")

    def earlier(name: str, like: DataFrame) -> DataFrame:
        return read_parts(spark, store, name).select(*like.columns) if tables else like.limit(0)

    loaded = add("files", hourly.select("path", "load_hour"))
    entries = add("entries", file_entries(hourly))
    add("refused", refused_files(hourly, entries).join(loaded, "path").select("load_hour", "path", "reason"))
    lines = add("lines", _lines(spark, hourly, entries))
    rows = lines.where(F.col("reason").isNull())
    staged = stage(rows, keep=("load_hour",))

    number = F.count(F.lit(1)).alias("n")
    bucket = F.pmod(F.xxhash64("id_transaction"), F.lit(ID_BUCKETS)).alias("bucket")
    ids = staged.where(F.col("id_transaction").isNotNull()).groupBy(bucket, "id_transaction", "load_hour").agg(number)
    ids = add("ids", ids.repartitionByRange("bucket").sortWithinPartitions("bucket"))  # readers skip other buckets' files
    touched = [r.bucket for r in ids.select("bucket").distinct().collect()]  # at most ID_BUCKETS
    earlier_ids = earlier("ids", ids).where(F.col("bucket").isin(touched))
    unique = _moved(earlier_ids, ids, ["bucket", "id_transaction"], 2, UNIQUE, F.lit("id_transaction"))

    unaccepted = F.array(*[
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(*values), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
        for c, values in ACCEPTED_VALUES.items()
    ])
    values = staged.select("load_hour", F.explode(F.array_compact(unaccepted)).alias("bad"))
    values = add("values", values.groupBy("bad.column", "bad.value", "load_hour").agg(number))
    accepted = _moved(earlier("values", values), values, ["column", "value"], 1, ACCEPTED, F.col("column"))

    nulls = staged.groupBy("load_hour").agg(number, *[F.count_if(F.col(c).isNull()).alias(c) for c in NOT_NULL_COLUMNS])
    pairs = [F.struct(F.lit(NOT_NULL).alias("check"), F.lit(c).alias("column"), F.col(c).alias("change")) for c in NOT_NULL_COLUMNS]
    rows_per_hour = F.struct(F.lit("rows").alias("check"), F.lit("").alias("column"), F.col("n").alias("change"))
    changes = nulls.select("load_hour", F.inline(F.array(*pairs, rows_per_hour)))
    add("changes", changes.unionByName(unique).unionByName(accepted).where(F.col("change") != 0))
    added.pop("entries")  # the files' lines, needed only during the load
    commit(spark, store, {name: [*tables.get(name, []), folder] for name, folder in added.items()})
    return count


def hourly_report(spark: SparkSession, store: str) -> DataFrame:
    """The sixteen checks over everything loaded up to each landing hour."""
    checks = [(UNIQUE, "id_transaction"), *[(NOT_NULL, c) for c in NOT_NULL_COLUMNS], *[(ACCEPTED, c) for c in ACCEPTED_VALUES], ("rows", "")]
    hours = read_parts(spark, store, "files").select("load_hour").distinct()
    kinds = F.inline(F.array(*[F.struct(F.lit(check).alias("check"), F.lit(column).alias("column")) for check, column in checks]))
    changes = read_parts(spark, store, "changes").groupBy("load_hour", "check", "column").agg(F.sum("change").alias("change"))
    per_hour = hours.select("load_hour", kinds).join(changes, ["load_hour", "check", "column"], "left")
    so_far = F.coalesce(F.sum("change").over(Window.partitionBy("check", "column").orderBy("load_hour")), F.lit(0))
    totals = per_hour.select("load_hour", "check", "column", so_far.alias("failures"))
    rows = totals.where(F.col("check") == "rows").select("load_hour", F.col("failures").alias("total_rows"))
    status = F.when(F.col("failures") == 0, "pass").otherwise("warn").alias("status")
    return totals.where(F.col("check") != "rows").join(rows, "load_hour").select("load_hour", "check", "column", "total_rows", "failures", status)
