"""Spark session utilities: shared scratch storage, parallelism and small DataFrames."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daylake.sources.folders import TempFolder, escape_glob

Schema = StructType | str

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

# A row may hold an entire file. By default Parquet buffers 100 rows before checking their size,
# which produces large row groups that a reader has to decode at once.
_WIDE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 4 * 1024 * 1024,
}

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)

_defaults_lock = threading.Lock()
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="daylake-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared scratch storage."""
    return f"{_scratch_dir.get() or _application_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect new scratch paths to a temporary directory that is deleted on exit.

    Use this around work whose result is written elsewhere, such as a streaming micro-batch.
    Otherwise scratch data accumulates for as long as the stream runs.
    """
    temp_dir = TempFolder(spark, _application_folder(spark))
    token = _scratch_dir.set(temp_dir.path)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        temp_dir.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    This truncates the lineage, so later actions do not repeat side effects in ``df``, and the
    data survives executor loss.
    """
    return materialize_at(df, new_scratch_path(df.sparkSession, label))


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`materialize`, but write to ``path``, which must not already exist."""
    df.write.options(**_WIDE_ROW_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def evaluate(df: DataFrame) -> None:
    """Evaluate ``df`` for its side effects, discarding the output."""
    df.write.format("noop").mode("append").save()


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, object], only_unset: bool = False
) -> Iterator[None]:
    """Temporarily override session settings. With ``only_unset``, skip keys already set."""
    current_values = {key: spark.conf.get(key, None) for key in values}
    saved_values = {
        key: value
        for key, value in current_values.items()
        if value is None or not only_unset
    }
    for key in saved_values:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key, value in saved_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shared_default(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Apply a default to an unset config key until the last thread using it exits the context."""
    with _defaults_lock:
        if (
            is_managed := (spark, key) in _default_ref_counts
            or spark.conf.get(key, None) is None
        ):
            spark.conf.set(key, value)
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            if is_managed:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing parallelism at :func:`task_count`; Spark defaults to one task per path."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return settings(spark, {setting: task_count(spark)}, only_unset=True)


def packed_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower the file open cost so a task reads up to about 1,000 small files instead of 32."""
    return settings(spark, {"spark.sql.files.openCostInBytes": "128k"}, only_unset=True)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for work whose cost Spark cannot estimate from data size.

    A cluster may scale up, so outside local mode this is at least the shuffle partition count.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_for_io(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Repartition across all cores when rows are small but each triggers a file read or write.

    Partitioning by a hash of the keys, rather than the keys themselves, prevents Spark from
    reusing an earlier shuffle and then coalescing its small partitions.
    """
    return df.repartition(task_count(df.sparkSession), F.xxhash64(*keys))


def as_struct(schema: Schema) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few control rows, using Arrow to avoid starting Python workers."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Call ``func`` on each item in a thread pool so the resulting Spark jobs share the cluster."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def summarize_error(error: Exception) -> str:
    """Return a one-line summary of a Python or JVM exception."""
    if isinstance(error, Py4JJavaError):
        return error.java_exception.toString().partition("\n")[0]
    return f"{type(error).__name__}: {error}".partition("\n")[0]


def _application_folder(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/daylake-{spark.sparkContext.applicationId}"
