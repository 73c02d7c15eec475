"""Jobs that change a table's physical layout without changing its rows."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daylake.operators.events import event_business_date
from daylake.runtime import run_concurrently, create_small_df
from daylake.schemas import LOAD_DATE
from daylake.sources import folders, tables
from daylake.sources.drifted import scans_by_schema

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_partitions(
    spark: SparkSession, table_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact date partitions that have too many files for their size, preserving each schema.

    Files are coalesced on read, without a shuffle. Returns ``files_before`` and
    ``files_after`` for every partition. If the job is interrupted, the next write to the table
    completes it; see :func:`daylake.sources.tables.rewrite_partitions`.
    """

    def target_file_count(partition_path: str) -> int:
        return max(
            1, math.ceil(folders.total_bytes(spark, partition_path) / target_bytes)
        )

    def coalesce_files(df: DataFrame, path: str) -> DataFrame:
        return df.coalesce(target_file_count(path))

    def compact(partition_path: str) -> None:
        (df,) = scans_by_schema(spark, table_path, [partition_path])
        # Re-measure the staged copy, as small files inflate a partition's size several times over.
        tables.rewrite_partitions(
            coalesce_files(df, partition_path), table_path, arrange=coalesce_files
        )

    tables.recover_rewrites(spark, table_path)
    partitions = tables.list_date_partitions(spark, table_path)
    before = _count_files_by_day(spark, partitions)
    to_compact = [
        path
        for day, path in partitions.items()
        if before[day] > target_file_count(path)
    ]
    run_concurrently(spark, compact, to_compact)
    after = _count_files_by_day(spark, partitions)
    report = [(day, before[day], after[day]) for day in partitions]
    return create_small_df(
        spark, report, f"{LOAD_DATE} date, files_before long, files_after long"
    )


def partition_by_business_date(events: DataFrame, table_path: str) -> None:
    """Write complete load dates of raw events to a copy partitioned by ``business_date``.

    Each business date is subpartitioned by load date. Late-arriving rows are therefore added to old
    partitions without reading or rewriting existing data, and rerunning a load is idempotent: it
    overwrites its own subpartitions. Events without a valid timestamp go to the null partition.
    """
    spark = events.sparkSession
    partition_by = ("business_date", LOAD_DATE)
    root = folders.escape_glob(table_path)
    days = (
        tables.collect_distinct_dates(events)
        if folders.exists(spark, table_path)
        else []
    )
    existing_paths = [
        path
        for day in days
        for path in folders.glob_paths(spark, f"{root}/*/{LOAD_DATE}={day}")
    ]
    dated = events.withColumn("business_date", event_business_date())
    tables.rebuild_partitions(
        tables.rebalance(dated, partition_by), table_path, existing_paths, partition_by
    )


def _count_files_by_day(spark: SparkSession, paths: dict[date, str]) -> dict[date, int]:
    return {
        day: folders.count_files(spark, folders.escape_glob(paths[day]))
        for day in paths
    }
