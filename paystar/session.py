"""Session settings, shared storage locations and table access.

Every job runs in the caller's ``SparkSession``. Intermediate results whose
lineage must be cut (for example, range-partitioned keys whose sampled
boundaries must not change on recomputation) are written to the reliable
checkpoint folder named by ``spark.checkpoint.dir``, which a cluster points at
shared storage. Job outputs go under ``paystar.output.dir`` when it is set,
otherwise under the session's warehouse folder.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OUTPUT_DIR_CONF = "paystar.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
ARROW_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Settings the jobs are designed around; a cluster adds its own sizes.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    # Checkpoints go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "paystar", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, taken from the session's settings."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a recomputation could give different rows (sampled range
    boundaries, partition-dependent ids) or where a plan would otherwise grow
    with each iteration.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs run inside send at most ``rows`` rows at once to their Python workers.

    A task holds a batch several times, in the JVM and in Python, so rows with
    whole texts need smaller batches than the session's. Its setting returns afterwards.
    """
    before = spark.conf.get(ARROW_ROWS_CONF)
    if 0 < int(before) <= rows:
        yield
        return
    spark.conf.set(ARROW_ROWS_CONF, str(rows))
    try:
        yield
    finally:
        spark.conf.set(ARROW_ROWS_CONF, before)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and layouts."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable output location: reruns of the same job replace it."""
    return "/".join([output_root(spark), *parts])


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a streaming job (checkpoints, topic, landing)."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or checkpoint_dir(spark)
    return f"{root.rstrip('/')}/paystar-{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def _file_system(spark: SparkSession, path: str):
    """(file system, path) as Hadoop objects, for any storage that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def read_stream_table(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, whether it is a folder or one file.

    The file source needs a folder, so a single file is read as its folder
    restricted to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_single_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def ship_module_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value when they are sent to
    Python workers, so executors run them without the package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
