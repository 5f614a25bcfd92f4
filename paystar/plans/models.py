"""The model run: staging, checks, dimensions, fact, nested marts and layouts.

Order and storage follow the warehouse's design:

1. ``stg__fraud``: a view over the raw table (stores nothing).
2. The 16 checks, written as ``check_report``. At 'warn' severity the run
   continues whatever they find, and the checks run alongside the steps
   below; at 'error' severity they run first and any failure stops the run
   before any warehouse output is written or replaced.
3. Three dimensions with dense ids, stored, with catalog views over them.
4. ``fact__tables``, stored: the marts below read the stored fact, so the
   fraud-label filters reach its Parquet files.
5. ``nested__sender`` and ``nested__recipient``, stored.
6. Day and hour layouts of the fact (5 and 6 are written concurrently). The
   hour layouts are written from the stored day layout, so that the whole fact
   is moved into time order once and not once per layout.

Ids come from one numbering per run, so every output of a run agrees; ids are
not comparable across runs on different inputs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paystar.operators.marts import fraud_history
from paystar.operators.quality import (
    SEVERITY_ERROR,
    SEVERITY_WARN,
    QualityGateError,
    check_report,
    failing_checks,
)
from paystar.operators.warehouse import StarDimensions, build_dimensions, build_fact, dimension_frame
from paystar.schemas import BATCH_NAMESPACE
from paystar.sources.layouts import DAY, HOUR, read_layout, write_layout
from paystar.sources.tables import publish_stored_view, publish_view, staging_sql, store_table

DAY_LAYOUT = "partitioned__dates"
LAYOUTS: dict[str, tuple[str, str | None]] = {
    DAY_LAYOUT: (DAY, None),
    "clustered__fraud": (HOUR, "is_fraud"),
    "clustered__payment_type": (HOUR, "id_payment_type"),
}


@dataclass
class ModelRun:
    staging: DataFrame
    report: DataFrame | None
    dimensions: StarDimensions | None = None
    fact: DataFrame | None = None
    nested_sender: DataFrame | None = None
    nested_recipient: DataFrame | None = None
    layouts: dict[str, str] | None = None


def run_quality_checks(
    spark: SparkSession, staging: DataFrame, location: str, namespace: str, severity: str
) -> DataFrame:
    """Write the check report; at 'error' severity raise if any check fails."""
    report = store_table(check_report(staging, severity), f"{namespace}.check_report", f"{location}/check_report")
    if severity == SEVERITY_ERROR:
        failures = failing_checks(report.collect())
        if failures:
            raise QualityGateError("staging checks failed: " + "; ".join(failures))
    return report


def run_models(
    spark: SparkSession,
    raw_table: str,
    location: str,
    namespace: str = BATCH_NAMESPACE,
    severity: str = SEVERITY_WARN,
    layouts: bool = True,
) -> ModelRun:
    """Build every model from ``raw_table`` (a catalog table, or files named by
    ``files_as_table``); outputs go under ``location`` and are registered in
    ``namespace``. Runs with the same location replace each other's outputs;
    give runs that may overlap locations of their own."""
    staging = publish_view(spark, f"{namespace}.stg__fraud", staging_sql(raw_table))
    if severity == SEVERITY_ERROR:
        # The gate: nothing below runs unless every check passes.
        report = run_quality_checks(spark, staging, location, namespace, severity)
        return _build_warehouse(spark, staging, report, location, namespace, layouts)
    # Warnings stop nothing, so the checks run alongside the warehouse build.
    with ThreadPoolExecutor(max_workers=1) as checks:
        pending = checks.submit(run_quality_checks, spark, staging, location, namespace, severity)
        run = _build_warehouse(spark, staging, None, location, namespace, layouts)
        run.report = pending.result()
    return run


def _build_warehouse(
    spark: SparkSession,
    staging: DataFrame,
    report: DataFrame | None,
    location: str,
    namespace: str,
    layouts: bool,
) -> ModelRun:
    dims = build_dimensions(staging)
    for dim in (dims.payment_type, dims.sender, dims.recipient):
        view = f"dim__{dim.id_col.removeprefix('id_')}"
        publish_stored_view(dimension_frame(dim), f"{namespace}.{view}", f"{location}/{view}")

    fact = store_table(build_fact(staging, dims), f"{namespace}.fact__tables", f"{location}/fact__tables")

    # The marts and layouts need no results of each other, but for the hour
    # layouts, which follow the day layout; their jobs share the cluster.
    tasks = {
        "nested__sender": lambda: store_table(
            fraud_history(fact, "sender"), f"{namespace}.nested__sender", f"{location}/nested__sender"
        ),
        "nested__recipient": lambda: store_table(
            fraud_history(fact, "recipient"), f"{namespace}.nested__recipient", f"{location}/nested__recipient"
        ),
    }
    written = {name: f"{location}/{name}" for name in LAYOUTS} if layouts else {}
    with ThreadPoolExecutor(max_workers=len(tasks) + len(LAYOUTS)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        if layouts:
            write_layout(fact, written[DAY_LAYOUT], granularity=DAY)
            by_day = read_layout(spark, written[DAY_LAYOUT], fact.schema, DAY).select(*fact.columns)
            for name, (granularity, cluster_by) in LAYOUTS.items():
                if name != DAY_LAYOUT:
                    write = partial(write_layout, by_day, written[name], in_time_ranges=True)
                    futures[name] = pool.submit(write, granularity=granularity, cluster_by=cluster_by)
        results = {name: future.result() for name, future in futures.items()}
    return ModelRun(
        staging=staging,
        report=report,
        dimensions=dims,
        fact=fact,
        nested_sender=results["nested__sender"],
        nested_recipient=results["nested__recipient"],
        layouts=written,
    )


__all__ = ["LAYOUTS", "ModelRun", "QualityGateError", "run_models", "run_quality_checks"]
