"""Hourly loads against the plain checks over everything landed so far."""

from paystar.operators import quality, staging
from paystar.plans import hourly
from paystar.functions.parsing import start_of_hour
from paystar.sources.csv import typed_lines
from paystar.sources.landed import csv_lines
from paystar.sources.commits import read_parts
from pyspark.sql import functions as F


def _report(spark, store):
    return {(r.load_hour, r.check, r.column): (r.total_rows, r.failures, r.status) for r in hourly.hourly_report(spark, store).collect()}


def _plain(files, hour):
    landed = files.where(start_of_hour("modificationTime") <= F.lit(hour))
    rows, _ = typed_lines(csv_lines(landed), ["source", "line_no"])
    staged = staging.stage(rows).cache()
    total = staged.count()
    return {(hour, r.check, r.column): (total, r.failures, r.status) for r in quality.check_report(staged).collect()}


def test_reports_do_not_depend_on_how_files_are_loaded(spark, data_dir, tmp_path):
    files = spark.read.parquet(f"{data_dir}/odd/landed_files.parquet").dropDuplicates(["path"]).cache()
    hours = sorted(r.h for r in files.select(start_of_hour("modificationTime").alias("h")).distinct().collect())
    whole = f"{tmp_path}/whole"
    assert hourly.load_new_files(files, whole) == files.count()
    report = _report(spark, whole)
    assert {h for h, _, _ in report} == set(hours) and len(report) == 16 * len(hours)
    for hour in {hours[len(hours) // 2], hours[-1]}:
        assert {k: v for k, v in report.items() if k[0] == hour} == _plain(files, hour)

    # Later files first, then all: the same reports; once more: nothing new.
    parts = f"{tmp_path}/parts"
    hourly.load_new_files(files.where(start_of_hour("modificationTime") > F.lit(hours[len(hours) // 2])), parts)
    hourly.load_new_files(files, parts)
    assert _report(spark, parts) == report
    assert hourly.load_new_files(files, parts) == 0
    assert read_parts(spark, parts, "refused").count() == read_parts(spark, whole, "refused").count() > 0
