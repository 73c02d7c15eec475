"""Partitioned table tests: initial loads, overwrites, crash-safe rewrites, merges and compaction."""

import itertools
import shutil
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from daylake.jobs import layout
from daylake.operators.rows import with_load_date
from daylake.runtime import create_small_df
from daylake.schemas import LOAD_DATE
from daylake.sources import tables
from daylake.sources.drifted import read_with_merged_schema
from daylake.sources.merge import merge_into
from daylake.sources.warehouse import TABLE, TablePaths, Warehouse
from tests.support import get_file_mtimes, get_physical_plan, rows

SCHEMA = f"value string, {LOAD_DATE} date"
FRIDAY = date(2022, 1, 7)
SATURDAY = date(2022, 1, 8)


@pytest.fixture
def table(spark, tmp_path) -> str:
    path = str(tmp_path / "table")
    initial_rows = [("a", FRIDAY), ("b", FRIDAY), ("c", SATURDAY)]
    one_row_per_partition_df = create_small_df(
        spark, initial_rows, SCHEMA
    ).repartitionById(3, F.ascii("value"))
    tables.write_partitioned(one_row_per_partition_df, path)
    return path


def test_initial_load_fails_on_existing_table_without_modifying_it(spark, table):
    mtimes_before = get_file_mtimes(table)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        tables.write_partitioned(create_small_df(spark, [("x", FRIDAY)], SCHEMA), table)
    assert get_file_mtimes(table) == mtimes_before


def test_overwrite_replaces_only_partitions_present_in_input(spark, table):
    saturday_mtimes = get_file_mtimes(f"{table}/{LOAD_DATE}={SATURDAY}")
    tables.overwrite_partitions(create_small_df(spark, [("x", FRIDAY)], SCHEMA), table)
    tables.overwrite_partitions(create_small_df(spark, [], SCHEMA), table)
    assert rows(spark.read.parquet(table)) == [("c", SATURDAY), ("x", FRIDAY)]
    assert get_file_mtimes(f"{table}/{LOAD_DATE}={SATURDAY}") == saturday_mtimes


def test_append_does_not_commit_temp_files_from_interrupted_append(spark, table):
    partition_dir = f"{LOAD_DATE}={SATURDAY}"
    shutil.copytree(
        f"{table}/{partition_dir}",
        f"{table}/_temporary/0/task_1/{LOAD_DATE}=2022-01-09",
    )
    tables.append(create_small_df(spark, [("d", SATURDAY)], SCHEMA), table)
    assert rows(spark.read.parquet(table), "value") == [("a",), ("b",), ("c",), ("d",)]


def test_load_date_filter_prunes_partitions(spark, table):
    friday_df = tables.read_table(spark, table, SCHEMA).filter(
        F.col(LOAD_DATE).isin([FRIDAY])
    )
    assert "PartitionFilters: []" not in get_physical_plan(friday_df)
    assert friday_df.count() == 2


def test_with_load_date_replaces_existing_column_case_insensitively(spark):
    input_df = create_small_df(spark, [(1, "x")], "DATA_ATUALIZACAO int, a string")
    dated_df = with_load_date(input_df, FRIDAY)
    assert with_load_date(dated_df, "8/1/2022").first().asDict() == {
        "a": "x",
        LOAD_DATE: SATURDAY,
    }


def test_compaction_interrupted_during_commit_loses_no_rows(spark, table, monkeypatch):
    expected = rows(spark.read.parquet(table))

    def delete_partition_and_crash(*_):
        shutil.rmtree(f"{table}/{LOAD_DATE}={FRIDAY}")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "_overwrite", delete_partition_and_crash)
        layout.compact_partitions(spark, table)
    assert rows(layout.compact_partitions(spark, table), "files_after") == [(1,), (1,)]
    assert rows(spark.read.parquet(table)) == expected

    tables.overwrite_partitions(
        create_small_df(spark, [("new", FRIDAY)], SCHEMA), table
    )
    tables.recover_rewrites(spark, table)
    assert rows(spark.read.parquet(table), "value") == [("c",), ("new",)]


def test_rewrite_recovery_does_not_revert_later_warehouse_load(spark, tmp_path):
    def simulate_crash(*_):
        raise InterruptedError

    warehouse = Warehouse(str(tmp_path))
    old_df = create_small_df(spark, [("old", FRIDAY), ("old", SATURDAY)], SCHEMA)
    with pytest.raises(InterruptedError):
        tables.rewrite_partitions(old_df, warehouse.path("a/b"), arrange=simulate_crash)
    new_df = create_small_df(
        spark, [("a/b", "new", FRIDAY)], f"{TABLE} string, {SCHEMA}"
    )
    warehouse.overwrite_days(new_df)
    tables.recover_rewrites(spark, warehouse.path("a/b"))
    assert rows(spark.read.parquet(warehouse.path("a/b"))) == [
        ("new", FRIDAY),
        ("old", SATURDAY),
    ]


def test_compaction_splits_large_partitions_and_skips_compacted_ones(spark, tmp_path):
    path = str(tmp_path / "table")
    values_df = spark.range(0, 20_000, numPartitions=40).select(
        F.sha1(F.col("id").cast("string"))
    )
    tables.write_partitioned(with_load_date(values_df.toDF("value"), FRIDAY), path)
    expected = rows(spark.read.parquet(path))
    report = layout.compact_partitions(spark, path, target_bytes=200_000).first()
    assert report.files_before == 40 and 3 <= report.files_after <= 6
    assert rows(spark.read.parquet(path)) == expected
    mtimes_before = get_file_mtimes(path)
    layout.compact_partitions(spark, path, target_bytes=200_000)
    assert get_file_mtimes(path) == mtimes_before


def test_compaction_and_read_preserve_columns_and_values_under_schema_drift(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    columns_by_date = {
        FRIDAY: "9007199254740993 AS n, array(named_struct('a', 1)) AS list",
        SATURDAY: "0.5D AS n, array(named_struct('a', 'x', 'b', true)) AS list, 'new' AS added",
    }
    for load_date, columns in columns_by_date.items():
        two_row_df = spark.sql(f"SELECT {columns} FROM range(0, 2, 1, 2)")
        tables.overwrite_partitions(with_load_date(two_row_df, load_date), path)
    layout.compact_partitions(spark, path)
    mtimes_before = get_file_mtimes(path)
    json_df = (
        read_with_merged_schema(spark, path)
        .drop(LOAD_DATE)
        .select(F.to_json(F.struct("*")))
    )
    assert rows(json_df) == [
        *[('{"added":"new","list":[{"a":"x","b":true}],"n":0.5}',)] * 2,
        *[('{"list":[{"a":1}],"n":9007199254740993}',)] * 2,
    ]
    pruned_plan = get_physical_plan(
        read_with_merged_schema(spark, path).filter("added = 'new'").select("added")
    )
    assert (
        "EqualTo(added,new)" in pruned_plan
        and "ReadSchema: struct<added:string>" in pruned_plan
    )
    assert get_file_mtimes(path) == mtimes_before


BATCHES = [
    [("a", 1, FRIDAY), ("b", 1, FRIDAY), ("b", 2, FRIDAY)],
    [("b", 3, SATURDAY), ("c", 1, SATURDAY)],
    [("c", 0, FRIDAY), (None, 1, SATURDAY)],
]


def upsert_batch(spark, batch, path) -> None:
    updates_df = create_small_df(spark, batch, "key string, version int, since date")
    merge_into(
        updates_df,
        str(path),
        ["key"],
        ["version"],
        F.col("since"),
        keep_least=["since"],
    )


@pytest.mark.parametrize("batches", list(itertools.permutations(BATCHES)))
def test_merge_result_is_independent_of_batch_order(spark, tmp_path, batches):
    for batch in batches:
        upsert_batch(spark, batch, tmp_path)
    assert rows(spark.read.parquet(str(tmp_path)), "key", "version", "since") == [
        (None, 1, SATURDAY),
        ("a", 1, FRIDAY),
        ("b", 3, FRIDAY),
        ("c", 1, FRIDAY),
    ]


def test_merge_rewrites_only_changed_partitions(spark, tmp_path):
    upsert_batch(spark, BATCHES[0] + BATCHES[1], tmp_path)
    mtimes_before = get_file_mtimes(tmp_path)
    upsert_batch(spark, BATCHES[1], tmp_path)
    assert get_file_mtimes(tmp_path) == mtimes_before
    friday_mtimes = get_file_mtimes(tmp_path / f"cohort={FRIDAY}")
    upsert_batch(spark, [("c", 2, SATURDAY)], tmp_path)
    assert get_file_mtimes(tmp_path / f"cohort={FRIDAY}") == friday_mtimes != {}
    upsert_batch(spark, [("new", 1, FRIDAY)], tmp_path)
    assert (
        get_file_mtimes(tmp_path / f"cohort={FRIDAY}").items() > friday_mtimes.items()
    )


def test_late_rows_are_added_to_business_date_partition_without_rewrite(
    spark, tmp_path
):
    schema = f"event_time string, {LOAD_DATE} date"
    path = str(tmp_path)
    on_time_df = create_small_df(spark, [("2022-01-07 12:00:00", FRIDAY)], schema)
    layout.partition_by_business_date(on_time_df, path)
    mtimes_before = get_file_mtimes(path, "*.parquet")
    late_df = create_small_df(
        spark, [("2022-01-08 02:00:00", SATURDAY), ("?", SATURDAY)], schema
    )
    layout.partition_by_business_date(late_df, path)
    layout.partition_by_business_date(late_df, path)
    assert rows(spark.read.parquet(path), "business_date") == [
        (None,),
        (FRIDAY,),
        (FRIDAY,),
    ]
    assert mtimes_before.items() <= get_file_mtimes(path, "*.parquet").items()


def test_rows_are_routed_to_tables_by_path(spark, tmp_path):
    paths = [f"{tmp_path}/one", f"{tmp_path}/deeper/two"]
    routed_rows = [(path, path, FRIDAY) for path in paths]
    TablePaths().overwrite_days(
        create_small_df(spark, routed_rows, f"{TABLE} string, {SCHEMA}")
    )
    for path in paths:
        assert rows(spark.read.parquet(path)) == [(path, FRIDAY)]


def test_warehouse_tables_are_independently_readable(spark, tmp_path):
    names = [
        "plain",
        "../up",
        "s3://b/t",
        "é {x}*",
        "".join(map(chr, range(1, 48))),
        "[\\]^|~\x7f",
    ]
    warehouse = Warehouse(str(tmp_path / "warehouse"))
    routed_df = create_small_df(
        spark, [(name, name) for name in names], f"{TABLE} string, value string"
    )
    assert warehouse.replace_day(routed_df, FRIDAY) == dict.fromkeys(names, 1)
    for name in names:
        assert rows(tables.read_table(spark, warehouse.path(name), SCHEMA)) == [
            (name, FRIDAY)
        ]
    assert [path.name for path in tmp_path.iterdir()] == ["warehouse"]


def test_reload_removes_stale_rows_from_business_date_partitions(spark, tmp_path):
    schema = f"event_time string, {LOAD_DATE} date"
    initial_events = [
        ("2022-01-01 12:00:00", FRIDAY),
        (None, FRIDAY),
        ("2022-01-01 12:00:00", SATURDAY),
    ]
    for events in (initial_events, [("2022-01-07 12:00:00", FRIDAY)]):
        layout.partition_by_business_date(
            create_small_df(spark, events, schema), str(tmp_path)
        )
    stored_rows = rows(spark.read.parquet(str(tmp_path)), LOAD_DATE, "business_date")
    assert stored_rows == [(FRIDAY, FRIDAY), (SATURDAY, date(2022, 1, 1))]
