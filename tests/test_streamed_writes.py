"""Tests that partitioned writes stream rows to files without buffering a task's entire input."""

import json
import time
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.jobs import manifest_loads, trusted
from daylake.plans import event_files, events, inputs
from daylake.runtime import materialize
from daylake.schemas import EVENT_FIELDS, LOAD_DATE
from daylake.sources import tables
from daylake.sources.datasets import SharedSource, Sources
from daylake.sources.warehouse import Warehouse
from tests.support import rows, write_files


def make_events_requiring_streamed_write(spark, output_dir: Path) -> DataFrame:
    """Generate events for two apps and dates, failing if no output file is opened mid-read."""

    def generate_batches(_batches):
        for _ in range(200):
            yield pa.record_batch({"n": [0, 1] * 5000})
            time.sleep(0.1)
            if any(output_dir.rglob("part-*")):
                return
        raise AssertionError("the task held all its rows")

    event_cols = [F.col("n").cast("string").alias(name) for name in EVENT_FIELDS]
    date_col = F.expr("date_add(DATE'2021-01-01', int(n))").alias(LOAD_DATE)
    return (
        spark.range(0, 1, 1, 1)
        .mapInArrow(generate_batches, "n long")
        .select(*event_cols, date_col)
    )


def make_manifest_job_args(spark, base_dir: Path) -> tuple:
    write_files(
        base_dir, {"prd.json": '{"0": ["J0", "", "App"], "1": ["J1", "", "App"]}'}
    )
    sources = Sources(
        SharedSource(make_events_requiring_streamed_write(spark, base_dir), "app_id")
    )
    return spark, "prd", "08/01/2022", f"{base_dir}/prd.json", sources


def test_load_datasets_streams_writes(spark, tmp_path):
    job_args = make_manifest_job_args(spark, tmp_path)
    warehouse = Warehouse(f"{tmp_path}/tables")
    assert (
        rows(manifest_loads.load_datasets(*job_args, warehouse), "outcome")
        == [("loaded",)] * 2
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_promote_datasets_streams_trusted_and_rejected_writes(spark, tmp_path):
    job_args = make_manifest_job_args(spark, tmp_path)
    warehouse = Warehouse(f"{tmp_path}/tables")
    rules = trusted.RuleBook({"J1": {"require": {"has_no_id": "event_id IS NULL"}}})
    passed, rejected = sorted(
        trusted.promote_datasets(*job_args, rules, warehouse).collect()
    )
    assert (
        passed.n_rows == passed.n_source == rejected.n_rejected > rejected.n_rows == 0
    )


def run_with_streamed_write_check(
    plan, spark, base_dir: Path, monkeypatch
) -> DataFrame:
    def fake_table(_spark, _data_dir: str, name: str) -> DataFrame:
        if name == "app_events":
            return make_events_requiring_streamed_write(spark, base_dir)
        return spark.createDataFrame([], inputs.TABLES[name])

    monkeypatch.setattr("daylake.runtime.shared_root", lambda _: str(base_dir))
    monkeypatch.setattr(f"{plan.__module__}.table", fake_table)
    return plan(spark, str(base_dir))


def test_backfill_streams_initial_table_write(spark, tmp_path, monkeypatch):
    report_df = run_with_streamed_write_check(
        event_files.backfill, spark, tmp_path, monkeypatch
    )
    first, second = report_df.collect()
    assert first.n_before == first.n_rows == second.n_rows > 0


def test_overwrite_partitions_streams_initial_table_write(spark, tmp_path, monkeypatch):
    stored_df = run_with_streamed_write_check(
        event_files.overwrite_partitions, spark, tmp_path, monkeypatch
    )
    assert rows(stored_df.select("app_id", F.day(LOAD_DATE)).distinct()) == [
        ("0", 1),
        ("1", 2),
    ]


def test_initial_load_streams_writes(spark, tmp_path, monkeypatch):
    stored_df = run_with_streamed_write_check(
        events.write_partitioned, spark, tmp_path, monkeypatch
    )
    assert rows(stored_df.select("app_id", F.day(LOAD_DATE)).distinct()) == [
        ("0", 1),
        ("1", 2),
    ]


@pytest.fixture
def small_tasks(configure):
    """Limit AQE coalescing so small inputs span multiple post-shuffle tasks, like a large table."""
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1})
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionNum": 8})


def count_files_per_task(output_dir: Path) -> list[int]:
    return list(
        Counter(path.name.split("-")[1] for path in output_dir.rglob("part-*")).values()
    )


@pytest.mark.parametrize("by", [LOAD_DATE, "load.date"])
def test_initial_load_repartitions_when_dates_exceed_writer_limit(
    spark, tmp_path, small_tasks, by
):
    date_col = F.expr("date_add(DATE'2021-01-01', int(nullif(id % 48, 0)))").alias(by)
    raw_df = spark.range(0, 480, 1, 1).select((F.col("id") % 96).alias("n"), date_col)
    tables.write_partitioned(materialize(raw_df, "raw"), f"{tmp_path}/table", by)
    assert max(count_files_per_task(tmp_path)) <= 32
    assert rows(tables.read_table(spark, f"{tmp_path}/table", raw_df.schema)) == rows(
        raw_df
    )


def test_initial_load_skips_repartition_when_each_task_is_within_writer_limit(
    spark, tmp_path, small_tasks
):
    date_col = F.expr("date_add(DATE'2021-01-01', int(id))").alias(LOAD_DATE)
    raw_df = materialize(spark.range(0, 48, 1, 2).select("id", date_col), "raw")
    tables.write_partitioned(raw_df, f"{tmp_path}/table")
    assert count_files_per_task(tmp_path) == [24, 24]


def make_multi_app_job_args(spark, base_dir: Path, n_apps: int, n_rows: int) -> tuple:
    manifest = {str(n): ["J", "", "App"] for n in range(n_apps)}
    write_files(base_dir, {"prd.json": json.dumps(manifest)})
    ids_df = spark.range(0, n_apps * n_rows, 1, 1)
    raw_df = ids_df.selectExpr(
        f"string(id % {n_apps}) AS app_id", f"id DIV {n_apps} AS n"
    )
    return (
        spark,
        "prd",
        "08/01/2022",
        f"{base_dir}/prd.json",
        Sources(SharedSource(raw_df, "app_id")),
    )


def test_promote_datasets_repartitions_when_tables_exceed_writer_limit(
    spark, tmp_path, small_tasks
):
    rules = trusted.RuleBook({"J": {"require": {"is_positive": "n > 0"}}})

    def promote(n_rows: int) -> list[tuple]:
        job_args = make_multi_app_job_args(spark, tmp_path, 20, n_rows)
        report_df = trusted.promote_datasets(
            *job_args, rules, Warehouse(f"{tmp_path}/tables")
        )
        return rows(report_df, "outcome", "n_source", "n_rejected", "n_rows")

    assert promote(3) == [("loaded", 3, 1, 2)] * 20
    assert max(count_files_per_task(tmp_path)) <= 32
    assert promote(0) == [("no_source", 0, 0, 0)] * 20


def test_load_datasets_repartitions_when_tables_exceed_writer_limit(
    spark, tmp_path, small_tasks
):
    job_args = make_multi_app_job_args(spark, tmp_path, 40, 3)
    warehouse = Warehouse(f"{tmp_path}/tables")
    report_df = manifest_loads.load_datasets(*job_args, warehouse)
    assert rows(report_df, "outcome", "n_rows") == [("loaded", 3)] * 40
    assert max(count_files_per_task(tmp_path)) <= 32


@pytest.mark.parametrize(
    "write", [tables.write_partitioned, tables.overwrite_partitions]
)
def test_large_partition_is_written_in_bounded_row_groups(spark, tmp_path, write):
    columns = "sha2(string(id), 512) AS value", f"DATE'2022-01-07' AS {LOAD_DATE}"
    write(spark.range(0, 300_000, 1, 1).selectExpr(*columns), f"{tmp_path}/table")
    (footer,) = map(pq.read_metadata, tmp_path.rglob("part-*"))
    row_group_sizes = [
        footer.row_group(n).total_byte_size for n in range(footer.num_row_groups)
    ]
    assert footer.num_rows == 300_000
    assert max(row_group_sizes) < 20 * 1024 * 1024 < sum(row_group_sizes)
