"""Read and write partitioned Parquet tables. Each is a directory with one writer at a time."""

import json
import secrets
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daylake.runtime import (
    Schema,
    batched_listing,
    run_concurrently,
    shared_default,
    create_small_df,
)
from daylake.schemas import LOAD_DATE
from daylake.sources import folders

PartitionColumns = str | Sequence[str]

_REWRITES_FOLDER = "_rewrites"

# Maximum concurrent partition writers per task. Each buffers up to one row group in memory.
_MAX_OPEN_FILES = 32
_FILE_OPTIONS = {
    "parquet.page.size": 256 * 1024,
    "parquet.block.size": 16 * 1024 * 1024,
}


def write_partitioned(
    df: DataFrame,
    path: str,
    by: PartitionColumns = LOAD_DATE,
    n_partitions: int | None = None,
) -> None:
    """Write the initial load of a partitioned table, failing if the path already exists.

    Rows are rebalanced if ``n_partitions``, the maximum output partitions per task, exceeds the
    open file limit. For file sources, it is computed by default by scanning the ``by`` columns.
    Other sources may not be safe to read twice, so they are rebalanced only if it is provided.
    """
    if (
        n_partitions is None
        and not folders.exists(df.sparkSession, path)
        and df.inputFiles()
    ):
        n_partitions = _max_partitions_per_task(df, by)
    _write(
        rebalance_if_many_partitions(df, n_partitions or 0, by),
        path,
        by,
        "errorifexists",
    )


def overwrite_partitions(
    df: DataFrame, path: str, by: PartitionColumns = LOAD_DATE
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    This does not shuffle. Call :func:`rebalance` first if a partition's rows span many tasks.
    """
    _reject_streaming_table(df.sparkSession, path)
    recover_rewrites(df.sparkSession, path)
    _overwrite(df, path, by)


def rebuild_partitions(
    df: DataFrame,
    path: str,
    partition_dirs: Iterable[str],
    by: PartitionColumns = LOAD_DATE,
) -> None:
    """Rebuild a derived table's ``partition_dirs`` to contain exactly the rows of ``df``.

    Unlike :func:`overwrite_partitions`, this truncates listed partitions that get no new rows.
    """
    spark = df.sparkSession
    old_files = {
        directory: folders.list_child_names(spark, directory)
        for directory in partition_dirs
    }
    overwrite_partitions(df, path, by)

    def truncate_if_stale(directory: str) -> None:
        # Every write generates new file names, so an unchanged listing means it was not rewritten.
        if folders.list_child_names(spark, directory) == old_files[directory]:
            df.drop(*_names(by)).limit(0).write.mode("overwrite").parquet(directory)

    run_concurrently(spark, truncate_if_stale, filter(old_files.get, old_files))


def rebuild_days(df: DataFrame, path: str, days: Iterable[date]) -> None:
    """Rebuild the given load date partitions with :func:`rebuild_partitions`."""
    rebuild_partitions(df, path, [f"{path}/{LOAD_DATE}={day}" for day in days])


def append(df: DataFrame, path: str, by: PartitionColumns = LOAD_DATE) -> None:
    """Append rows to a table. For idempotent reruns, the caller must exclude existing rows."""
    _reject_streaming_table(df.sparkSession, path)
    recover_rewrites(df.sparkSession, path)
    # Give each job its own staging directory so it cannot commit files left by a killed job.
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    )
    writer.mode("append").partitionBy(*_names(by)).parquet(path)


def rebalance(df: DataFrame, by: PartitionColumns = LOAD_DATE) -> DataFrame:
    """Rebalance by the partition columns to reduce the file count, splitting skewed partitions."""
    return df.hint("rebalance", *_names(by))


def rebalance_if_many_partitions(
    df: DataFrame, n_partitions: int, by: PartitionColumns = LOAD_DATE
) -> DataFrame:
    """Rebalance if ``n_partitions`` exceeds what a task can write without sorting its input.

    Each task then has either a few partitions, or small ones totaling at most Spark's advisory size.
    """
    return (
        rebalance(df, _quote_identifiers(by)) if n_partitions > _MAX_OPEN_FILES else df
    )


def rewrite_partitions(
    df: DataFrame,
    path: str,
    by: PartitionColumns = LOAD_DATE,
    arrange: Callable[[DataFrame, str], DataFrame] | None = None,
) -> None:
    """Overwrite partitions with rows derived from those same partitions, with crash recovery.

    An overwrite deletes a partition before moving the new files in, so a crash in between would
    lose data. Rows are therefore staged first in a hidden directory of the table, from which
    :func:`recover_rewrites` can complete the rewrite. The optional ``arrange`` callback takes the
    staged DataFrame and its path, and can adjust the data layout for the final write.
    """
    spark = df.sparkSession
    _reject_streaming_table(spark, path)
    staging_dir = folders.TempFolder(spark, f"{path}/{_REWRITES_FOLDER}")
    staged_path = f"{staging_dir.path}/rows"
    _write(df, staged_path, by, "errorifexists")
    metadata = {"by": _names(by), "schema": df.schema.jsonValue()}
    folders.create_text_file(spark, f"{staging_dir.path}/ready", json.dumps(metadata))
    staged_df = read_table(spark, staged_path, df.schema)
    _overwrite(arrange(staged_df, staged_path) if arrange else staged_df, path, by)
    folders.create_text_file(spark, f"{staging_dir.path}/done", "")
    staging_dir.remove()


def recover_rewrites(
    spark: SparkSession, path: str, in_subfolders: bool = False
) -> None:
    """Complete interrupted rewrites for a table, or for all tables in a directory.

    Call this before reading a table that you intend to modify.
    """
    pattern = folders.escape_glob(path) + ("/*" if in_subfolders else "")
    for ready_marker in folders.glob_paths(
        spark, f"{pattern}/{_REWRITES_FOLDER}/*/ready"
    ):
        staging_dir = ready_marker.removesuffix("/ready")
        if not folders.exists(spark, f"{staging_dir}/done"):
            metadata = json.loads(folders.read_text(spark, ready_marker))
            staged_df = read_table(
                spark, f"{staging_dir}/rows", StructType.fromJson(metadata["schema"])
            )
            _overwrite(
                staged_df,
                staging_dir.rpartition(f"/{_REWRITES_FOLDER}/")[0],
                metadata["by"],
            )
            folders.create_text_file(spark, f"{staging_dir}/done", "")


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a table with the given schema, returning an empty DataFrame if it does not exist."""
    if not folders.exists(spark, path):
        return create_small_df(spark, [], schema)
    with batched_listing(spark):
        return spark.read.schema(schema).parquet(folders.escape_glob(path))


def read_days(
    spark: SparkSession,
    path: str,
    schema: Schema,
    days: Iterable[date],
    by: str = LOAD_DATE,
) -> DataFrame:
    """Read the given date partitions without listing files in other partitions."""
    partition_dirs = (f"{path}/{by}={day}" for day in days)
    patterns = [
        folders.escape_glob(directory)
        for directory in partition_dirs
        if folders.exists(spark, directory)
    ]
    if not patterns:
        return create_small_df(spark, [], schema)
    with batched_listing(spark):
        return spark.read.schema(schema).option("basePath", path).parquet(*patterns)


def list_date_partitions(spark: SparkSession, path: str) -> dict[date, str]:
    """Map each load date in a table to its partition directory."""
    prefix = f"{LOAD_DATE}="
    return {
        date.fromisoformat(name.removeprefix(prefix)): f"{path}/{name}"
        for name in folders.list_child_names(spark, path)
        if name.startswith(prefix)
    }


def collect_distinct_dates(df: DataFrame, day: str = LOAD_DATE) -> list[date]:
    """Collect the distinct values of a date column in ascending order."""
    return sorted(row[day] for row in df.select(day).distinct().collect())


def count_rows_per_day(
    spark: SparkSession, path: str, days: Sequence[date] | None = None
) -> dict[date, int]:
    """Count rows per load date, optionally limited to ``days``, without reading data columns."""
    schema = f"{LOAD_DATE} date"
    load_dates_df = (
        read_table(spark, path, schema)
        if days is None
        else read_days(spark, path, schema, days)
    )
    return dict(load_dates_df.groupBy(LOAD_DATE).count().collect())


def _reject_streaming_table(spark: SparkSession, path: str) -> None:
    """Reject batch writes to a streaming sink.

    Readers rely on its metadata log, so they would miss new files and try to read deleted ones.
    """
    if folders.exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(
            f"{path} is written by a stream, so a batch job may not change it"
        )


def _overwrite(df: DataFrame, path: str, by: PartitionColumns) -> None:
    _write(df, path, by, "overwrite", partitionOverwriteMode="dynamic")


def _write(
    df: DataFrame, path: str, by: PartitionColumns, mode: str, **options
) -> None:
    """Write with concurrent partition writers to avoid Spark's default per-task buffer and sort.

    A task falls back to sorting its remaining rows only if it exceeds the open file limit.
    """
    writer = df.write.mode(mode).options(**options, **_FILE_OPTIONS)
    with shared_default(
        df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
    ):
        writer.partitionBy(*_names(by)).parquet(path)


def _max_partitions_per_task(df: DataFrame, by: PartitionColumns) -> int:
    n_partitions = F.size(F.collect_set(F.xxhash64(*_quote_identifiers(by)))).alias("n")
    return (
        df.groupBy(F.spark_partition_id()).agg(n_partitions).agg(F.max("n")).first()[0]
        or 0
    )


def _quote_identifiers(by: PartitionColumns) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in _names(by)]


def _names(by: PartitionColumns) -> list[str]:
    return [by] if isinstance(by, str) else list(by)
