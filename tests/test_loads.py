"""Tests for daily loads, backfills and curation jobs. Malformed files are synthetic."""

import gzip
from datetime import date
from pathlib import Path

import pytest

from daylake.jobs import backfills, curation, daily_loads
from daylake.runtime import create_small_df
from daylake.schemas import LOAD_DATE, SOURCE_FILE
from daylake.sources import tables
from daylake.sources.landing import LandingZone, list_quarantined_files
from daylake.sources.warehouse import Warehouse
from tests.support import get_file_mtimes, get_physical_plan, rows, write_files

SCHEMA = "a string, b string"
JAN = {day: date(2022, 1, day) for day in range(1, 10)}


@pytest.fixture
def table(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def land(tmp_path):
    def write_landing_files(files: dict) -> str:
        write_files(tmp_path / "landing", files)
        return f"{tmp_path}/landing/{{day}}"

    return write_landing_files


def test_row_count_lists_only_loaded_partitions(spark, land, table):
    template = land({f"2022010{n}/x": f"h\n{n}" for n in (1, 2, 3)})
    # Partition discovery over the whole table would fail on this directory.
    write_files(Path(table), {f"{LOAD_DATE}={JAN[9]}/other=1/x.parquet": "not read"})
    summary = backfills.backfill(spark, "csv", template, table, JAN[1], JAN[3], SCHEMA)
    assert rows(summary, "n_rows") == [(1,)] * 3


def test_daily_load_ingests_previous_day_and_is_idempotent(spark, land, table):
    template = land(
        {"20220107/x.csv": "h\n1,2", "20220108/x.csv.gz": gzip.compress(b"h\n3,4")}
    )
    for run_date in ("8/1/2022", JAN[9], "08/01/2022"):
        summary = daily_loads.ingest_csv_daily(spark, template, table, run_date, SCHEMA)
    assert rows(summary) == [(table, JAN[7], "replaced", 1, 0, 1)]
    assert rows(spark.read.parquet(table)) == [("1", "2", JAN[7]), ("3", "4", JAN[8])]


@pytest.mark.parametrize(
    ("ingest", "full", "empty"),
    [
        (daily_loads.ingest_csv_daily, "h\n1", "h\n"),
        (daily_loads.ingest_json_daily, '{"a": "1"}', "[]"),
        (daily_loads.ingest_json_daily, '{"a": "1"}', ""),
    ],
)
def test_empty_input_preserves_partition_and_can_raise(
    spark, land, table, ingest, full, empty
):
    ingest(spark, land({"20220107/x": full}), table, JAN[8], SCHEMA)
    template = land({"20220107/x": empty})
    summary = ingest(spark, template, table, [JAN[8], JAN[9]], SCHEMA)
    assert rows(summary, "outcome", "n_files", "n_rows") == [
        ("kept_empty", 1, 0),
        ("no_files", 0, 0),
    ]
    with pytest.raises(daily_loads.EmptyDayError):
        ingest(spark, template, table, JAN[8], SCHEMA, on_empty="error")
    assert rows(spark.read.parquet(table), "a") == [("1",)]


@pytest.mark.parametrize(("fmt", "body"), [("csv", "h\n1"), ("json", '{"a": "1"}')])
def test_daily_load_has_no_shuffle_or_python_udf(
    spark, land, table, monkeypatch, fmt, body
):
    plans, overwrite = [], tables.overwrite_partitions

    def overwrite_spy(df, path):
        plans.append(get_physical_plan(df))
        overwrite(df, path)

    monkeypatch.setattr(tables, "overwrite_partitions", overwrite_spy)
    backfills.backfill(
        spark, fmt, land({"20220107/x": body}), table, JAN[7], JAN[7], SCHEMA
    )
    assert len(plans) == 1
    assert not any(node in plans[0] for node in ("Exchange", "Python", "Arrow"))


def test_malformed_json_is_quarantined_unchanged(spark, land, table, tmp_path):
    template = land(
        {"20220107/good.json": '[{"a": {"b": [1]}}]', "20220107/é +%.json": '[{"a":'}
    )
    summary = daily_loads.ingest_json_daily(spark, template, table, JAN[8])
    assert rows(summary, "outcome", "n_files", "n_malformed", "n_rows") == [
        ("replaced", 2, 1, 1)
    ]
    assert rows(spark.read.parquet(table), "a.b", SOURCE_FILE) == [([1], "good.json")]
    assert (tmp_path / "table/_quarantine/20220107/é +%.json").read_text() == '[{"a":'
    quarantine_df = list_quarantined_files(
        spark, daily_loads.get_quarantine_path(table)
    )
    assert rows(quarantine_df) == [(JAN[7], "é +%.json", 6)]


def test_validated_reload_skips_days_with_malformed_files(spark, land, table, tmp_path):
    template = land({"20220107/x": '{"a": "old"}', "20220108/x": '{"a": "old"}'})
    backfills.backfill(spark, "json", template, table, JAN[7], JAN[8])
    land(
        {
            "20220107/x": '{"a": "new"}',
            "20220107/y": "<html>",
            "20220108/x": '{"a": "new"}',
        }
    )
    files_df = LandingZone(spark, template).whole_files([JAN[7], JAN[8]])
    summary = daily_loads.reload_valid_days(
        files_df, table, rejects_path=f"{tmp_path}/rejects"
    )
    assert rows(summary, LOAD_DATE, "outcome") == [
        (JAN[7], "rejected"),
        (JAN[8], "replaced"),
    ]
    assert rows(spark.read.parquet(table), LOAD_DATE, "a") == [
        (JAN[7], "old"),
        (JAN[8], "new"),
    ]
    assert rows(list_quarantined_files(spark, f"{tmp_path}/rejects"), SOURCE_FILE) == [
        ("y",)
    ]


@pytest.mark.parametrize(
    ("template", "name"),
    [
        ("20211231/{day}", "20211231/{day}/20200101.csv"),
        ("shop 12{day}.csv", "shop 12{day}.csv"),
        ("*/day={day}/*.csv", "19990101/day={day}/x.csv"),
    ],
)
def test_backfill_extracts_load_date_using_path_template(
    spark, tmp_path, template, name
):
    write_files(
        tmp_path / "in",
        {name.format(day=20220100 + n): f"h\n{n}" for n in (1, 2, 4, 9)},
    )
    path = str(tmp_path / "table")
    backfills.backfill(
        spark, "csv", f"{tmp_path}/in/{template}", path, JAN[2], JAN[5], SCHEMA
    )
    assert rows(spark.read.parquet(path), "a", LOAD_DATE) == [
        ("2", JAN[2]),
        ("4", JAN[4]),
    ]


def test_crashed_backfill_resumes_without_rewriting(
    spark, land, table, tmp_path, monkeypatch
):
    template = land({f"2022010{n}/x": f'{{"a": "{n}"}}' for n in (1, 2, 3, 4)})
    job_args = (
        spark,
        "json",
        template,
        table,
        JAN[1],
        JAN[4],
        SCHEMA,
        str(tmp_path / "progress"),
    )

    def fail_before_day_three_checkpoint(zone, path, days, schema):
        loads = daily_loads.load_json_days(zone, path, days, schema)
        if JAN[3] in days:
            raise InterruptedError
        return loads

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(backfills.LOADERS, "json", fail_before_day_three_checkpoint)
        backfills.resumable_backfill(*job_args, days_per_step=2)
    mtimes_before = get_file_mtimes(f"{table}/{LOAD_DATE}={JAN[2]}")
    report = backfills.resumable_backfill(*job_args)
    pass_by_day = {
        day.day: pass_no for day, pass_no in rows(report, LOAD_DATE, "pass_no")
    }
    assert pass_by_day == {1: 1, 2: 1, 3: 2, 4: 2} and report.count() == 4
    assert rows(spark.read.parquet(table), "a") == [("1",), ("2",), ("3",), ("4",)]
    assert get_file_mtimes(f"{table}/{LOAD_DATE}={JAN[2]}") == mtimes_before


def test_reloads_only_days_with_changed_files(spark, land, table, tmp_path):
    template = land({f"2022010{n}/x": f"h\n{n}" for n in (1, 2, 3)})
    job_args = (
        spark,
        "csv",
        template,
        table,
        JAN[1],
        JAN[4],
        SCHEMA,
        str(tmp_path / "progress"),
    )
    assert backfills.reload_changed_days(*job_args).count() == 3
    land({"20220102/x": "h\nredelivered", "20220103/y": "h\nlate"})
    assert rows(backfills.reload_changed_days(*job_args), LOAD_DATE) == [
        (JAN[2],),
        (JAN[3],),
    ]
    mtimes_before = get_file_mtimes(table)
    assert (
        backfills.reload_changed_days(*job_args).isEmpty()
        and get_file_mtimes(table) == mtimes_before
    )
    assert rows(spark.read.parquet(table), "a") == [
        ("1",),
        ("3",),
        ("late",),
        ("redelivered",),
    ]


def test_load_by_header_quarantines_files_with_wrong_header(
    spark, land, table, tmp_path
):
    template = land(
        {"20220107/x": ' B ,c,A\r\n"1\r\n2",-,3\r\n4', "20220107/y": "Quota used up"}
    )
    files_df = LandingZone(spark, template).whole_files([JAN[7]])
    quarantine_path = str(tmp_path / "bad")
    curation.load_csv_by_header(files_df, ["a", "b"], "a", table, quarantine_path)
    assert rows(spark.read.parquet(table), "a", "b") == [(None, "4"), ("3", "1\n2")]
    assert rows(list_quarantined_files(spark, quarantine_path), SOURCE_FILE) == [("y",)]


def test_invalid_csv_lines_are_quarantined_unchanged(spark, land, tmp_path):
    template = land({"20220107/x": '\ufeffa,b\n1,2\na,b\n1,"2\n 1 \n'})
    files_df = LandingZone(spark, template).whole_files([JAN[7]])
    warehouse = Warehouse(f"{tmp_path}/warehouse")
    curation.load_valid_csv_lines(files_df, SCHEMA, warehouse, "t")
    assert rows(spark.read.parquet(warehouse.path("t")), "a", "b") == [("1", "2")]
    quarantine_df = spark.read.parquet(warehouse.path("t_quarantine"))
    assert rows(quarantine_df, SOURCE_FILE, "record_no", "line", "reason") == [
        ("x", 2, "a,b", "repeated_header"),
        ("x", 3, '1,"2', "open_quote"),
        ("x", 4, " 1 ", "wrong_width"),
    ]

    corrected_df = LandingZone(spark, land({"20220107/x": "a,b\n1,2"})).whole_files(
        [JAN[7]]
    )
    curation.load_valid_csv_lines(corrected_df, SCHEMA, warehouse, "t")
    assert spark.read.parquet(warehouse.path("t_quarantine")).isEmpty()


def test_validation_quarantines_malformed_files_and_detects_trailing_text(
    spark, tmp_path
):
    bodies = {
        "a": "[{}] x",
        "b": "{} {}",
        "c": '{"data": [{}]}\n{}',
        "d": '{"data": []}',
    }
    schema = f"{SOURCE_FILE} string, body string, {LOAD_DATE} date"
    files_df = create_small_df(
        spark, [(*item, JAN[7]) for item in bodies.items()], schema
    )
    report = curation.validate_json_files(files_df, "id", str(tmp_path))
    expected_shapes = {
        "a": "malformed",
        "b": "malformed",
        "c": "json_lines",
        "d": "envelope",
    }
    assert dict(rows(report, SOURCE_FILE, "shape")) == expected_shapes
    quarantined = {
        path.name: path.read_text() for path in (tmp_path / "20220107").iterdir()
    }
    assert quarantined == {"a": "[{}] x", "b": "{} {}"}


def test_invoices_without_id_are_quarantined_once(spark, table, tmp_path):
    body = '[{"invoice_id": "A", "status": "paid"}, {"status": "lost"}, {"invoice_id": "A"}]'
    schema = "file_id long, store string, extract_day date, landed_at long, body string"
    files_df = create_small_df(spark, [(1, "S", JAN[7], 0, body)], schema)
    for _ in range(2):
        curation.upsert_invoices(files_df, table, str(tmp_path / "bad"))
    assert rows(spark.read.parquet(table), "invoice_id", "status") == [("A", None)]
    assert rows(spark.read.parquet(str(tmp_path / "bad")), "status", "record_no") == [
        ("lost", 2)
    ]

    corrected_df = create_small_df(
        spark, [(2, "S", JAN[7], 1, '{"invoice_id": "B"}')], schema
    )
    curation.upsert_invoices(corrected_df, table, str(tmp_path / "bad"))
    assert spark.read.parquet(str(tmp_path / "bad")).isEmpty()
