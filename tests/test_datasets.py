"""Tests for manifest loads, snapshots and raw-to-trusted jobs, including synthetic bad input."""

import json
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from daylake.jobs import daily_loads, manifest_loads, snapshots, trusted
from daylake.operators.documents import VERSION_SCHEMA
from daylake.operators.rules import INVOICE_RULES
from daylake.plans import datasets, invoices, invoices_sql
from daylake.runtime import create_small_df
from daylake.schemas import LOAD_DATE
from daylake.sources.datasets import SeparateSource, SharedSource, Sources
from daylake.sources.manifest import (
    Dataset,
    ManifestError,
    parse_manifest,
    read_manifest,
)
from daylake.sources.warehouse import Warehouse
from tests.odd_tables import write_tables
from tests.support import get_file_mtimes, rows, run_sql, write_files

FRIDAY = date(2022, 1, 7)
SATURDAY = date(2022, 1, 8)
SOURCE_TABLES = [("app_events", "app_id"), ("document_versions", "collection_name")]


@pytest.fixture
def warehouse(tmp_path) -> Warehouse:
    return Warehouse(str(tmp_path / "trusted"))


@pytest.fixture
def manifest_of(tmp_path):
    def write_manifest(names: str, **kinds) -> str:
        entries = {name: [name.upper(), "@daily", kinds.get(name)] for name in names}
        write_files(tmp_path, {"dev.json": json.dumps(entries)})
        return f"{tmp_path}/{{env}}.json"

    return write_manifest


@pytest.fixture
def sources(spark, tmp_path) -> Sources:
    write_files(tmp_path, {"collections/m/x.json": '{"n": 7}'})
    source_rows = [(name, n) for name in "abcdef" for n in (1, 2)]
    shared = SharedSource(
        create_small_df(spark, source_rows, "dataset string, n int"), "dataset"
    )
    separate = SeparateSource("json", {"path": f"{tmp_path}/collections/{{name}}"})
    return Sources(shared, {"Mongo": separate})


def explode_on_executors(df):
    return df.withColumn("n", F.raise_error("made-up failure").cast("int"))


def test_parses_manifest_entries():
    text = '{"b": ["old", "", ""], "a": [1.50, null, "Mongo", 4], "b": ["J"], "c": 1}'
    assert parse_manifest(text) == [
        Dataset("a", "1.50", None, "Mongo"),
        Dataset("b", "J", None, None, is_valid=False),
        Dataset("c", None, None, None, is_valid=False),
    ]


def test_datasets_with_colliding_table_names_load_separately(spark, tmp_path):
    manifest = '{"b_c": ["a", "", "Mongo"], "c": ["a_b", "", "Mongo"]}'
    written_at = datetime(2022, 1, 1)
    versions = [
        (n, name, n, written_at, written_at, "{}")
        for n, name in enumerate(["b_c", "c", "c"])
    ]
    tables = {
        "manifests": [("prd", manifest), ("dev", manifest)],
        "document_versions": versions,
    }
    data_dir = write_tables(tmp_path, tables)
    for plan in (datasets.load_datasets, datasets.load_datasets_stop_on_failure):
        assert rows(
            plan(spark, data_dir), "name", "table_name", "outcome", "n_rows"
        ) == [
            ("b_c", "a_b_c_trusted", "loaded", 1),
            ("c", "a_b_c_trusted", "loaded", 2),
        ]
    stored = rows(
        datasets.load_document_snapshots(spark, data_dir), "document_id", "table_name"
    )
    assert stored == [(n, "a_b_c_trusted") for n in range(3)]


def test_loads_single_dataset_by_name(spark, manifest_of, sources, warehouse):
    job_args = (spark, "dev", FRIDAY, manifest_of("abc"), sources, warehouse)
    assert rows(
        manifest_loads.load_datasets(*job_args, names=["b"]), "name", "n_rows"
    ) == [("b", 2)]
    assert all(
        "B_b_trusted" in name for name in get_file_mtimes(warehouse.root, "*.parquet")
    )
    with pytest.raises(ManifestError, match="no dataset typo"):
        manifest_loads.load_datasets(*job_args, names=["typo"])


def test_shared_source_is_scanned_once(
    spark, manifest_of, sources, warehouse, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)
    source_df = sources.default.table

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    spy_sources = Sources(
        SharedSource(source_df.mapInArrow(count_rows, source_df.schema), "dataset")
    )
    job_args = (spark, "dev", FRIDAY, manifest_of("abcdef"), spy_sources)
    manifest_loads.load_until_failure(*job_args, warehouse, f"{tmp_path}/progress")
    assert rows_read.value == source_df.count()
    rules = {
        job_id: {"require": {job_id: f"n > {n}"}} for n, job_id in enumerate("ABC")
    }
    report = trusted.promote_datasets(*job_args, trusted.RuleBook(rules), warehouse)
    assert rows_read.value == 2 * source_df.count()
    assert rows(report, "name", "n_rejected", "n_rows")[:3] == [
        ("a", 0, 2),
        ("b", 1, 1),
        ("c", 2, 0),
    ]
    assert spark.read.parquet(warehouse.path("C_c_trusted")).isEmpty()


def test_rejects_invalid_manifests_and_environments(spark, manifest_of):
    for text in ("", "[]", '{"a": [NaN]}'):
        with pytest.raises(ManifestError):
            parse_manifest(text)
    with pytest.raises(ManifestError):
        read_manifest(spark, manifest_of("a"), "prd")
    with pytest.raises(ValueError, match="environment"):
        read_manifest(spark, manifest_of("a"), "production")


def test_failures_do_not_stop_other_datasets(spark, manifest_of, sources, warehouse):
    transforms = dict.fromkeys("CDEY", lambda df: df.filter("n = 2")) | {
        "B": explode_on_executors
    }
    manifest = manifest_of("abcdemxyz", m="Mongo", x="Mongo")
    report = manifest_loads.load_datasets(
        spark, "dev", "8/1/2022", manifest, sources, warehouse, transforms
    )
    assert rows(report, "name", "outcome", "n_rows") == [
        ("a", "loaded", 2),
        ("b", "failed", 0),
        *((name, "loaded", 1) for name in "cdem"),
        ("x", "failed", 0),
        ("y", "no_source", 0),
        ("z", "no_source", 0),
    ]
    assert rows(spark.read.parquet(warehouse.path("C_c_trusted"))) == [
        ("c", 2, SATURDAY)
    ]
    assert rows(spark.read.parquet(warehouse.path("M_m_trusted"))) == [(7, SATURDAY)]


def test_shared_scan_failure_is_isolated_to_failing_dataset(
    spark, manifest_of, warehouse
):
    dataset_col = F.when(F.col("id") == 0, "a").otherwise("b")
    source_df = spark.range(2).select(
        dataset_col.alias("dataset"), (1 / F.col("id")).alias("n")
    )
    manifest = manifest_of("ab")
    sources = Sources(SharedSource(source_df, "dataset"))
    report = manifest_loads.load_datasets(
        spark, "dev", FRIDAY, manifest, sources, warehouse
    )
    assert rows(report, "name", "outcome") == [("a", "failed"), ("b", "loaded")]


def test_overwrites_only_run_date_partition(spark, manifest_of, sources, warehouse):
    for run_date in (FRIDAY, SATURDAY, SATURDAY):
        manifest_loads.load_datasets(
            spark, "dev", run_date, manifest_of("a"), sources, warehouse
        )
    trusted_df = spark.read.parquet(warehouse.path("A_a_trusted"))
    assert rows(trusted_df) == [
        ("a", n, day) for n in (1, 2) for day in (FRIDAY, SATURDAY)
    ]


def test_restart_resumes_after_failed_dataset(
    spark, manifest_of, sources, warehouse, tmp_path
):
    job_args = (
        spark,
        "dev",
        FRIDAY,
        manifest_of("abcd"),
        sources,
        warehouse,
        f"{tmp_path}/progress",
    )
    transforms = {"B": explode_on_executors}
    state = manifest_loads.load_until_failure(*job_args, transforms)
    outcomes = [outcome for _, outcome in rows(state, "name", "outcome")]
    assert outcomes == ["loaded", "failed", "cancelled", "cancelled"]
    mtimes_before = get_file_mtimes(warehouse.root, "*.parquet")
    assert all("A_a_trusted" in name for name in mtimes_before)
    state = manifest_loads.load_until_failure(*job_args, transforms)
    assert rows(state, "name", "pass_no", "n_cancelled", "outcome") == [
        ("a", 1, 0, "loaded"),
        ("b", 1, 2, "failed"),
        ("c", 2, 0, "loaded"),
        ("d", 2, 0, "loaded"),
    ]
    assert mtimes_before.items() <= get_file_mtimes(warehouse.root, "*.parquet").items()


def test_reprocessing_snapshots_overwrites_only_requested_dates(spark, warehouse):
    first_version = ("c", 1, 1, datetime(2022, 1, 1), "v1")
    late_version = ("c", 1, 2, datetime(2022, 1, 8, 2, 59), "v2")
    initial_log_df = create_small_df(spark, [first_version], VERSION_SCHEMA)
    full_log_df = create_small_df(spark, [first_version, late_version], VERSION_SCHEMA)
    snapshots.reprocess_snapshots(initial_log_df, "6/1/2022", "8/1/2022", warehouse)
    for _ in range(2):
        snapshots.reprocess_snapshots(full_log_df, "6/1/2022", "7/1/2022", warehouse)
    stored = rows(spark.read.parquet(warehouse.path("c_trusted")), LOAD_DATE, "body")
    assert [body for _, body in stored] == ["v1", "v2", "v1"]

    tombstone_log_df = create_small_df(
        spark, [first_version, (*late_version[:-1], None)], VERSION_SCHEMA
    )
    snapshots.reprocess_snapshots(tombstone_log_df, "6/1/2022", "7/1/2022", warehouse)
    stored = rows(spark.read.parquet(warehouse.path("c_trusted")), LOAD_DATE)
    assert stored == [(date(2022, 1, 6),), (SATURDAY,)]


def test_applies_rules_per_job(spark, manifest_of, sources, warehouse):
    rule_book = trusted.RuleBook(
        {
            "A": {"columns": {"twice": "2 * n"}, "require": {"is_large": "twice > 2"}},
            "B": {"key": ["dataset"], "order": ["n"]},
            "C": {"require": {"typo": "no_such_column > 0"}},
        }
    )
    manifest = manifest_of("abcdm", m="Mongo")
    report = trusted.promote_datasets(
        spark, "dev", FRIDAY, manifest, sources, rule_book, warehouse
    )
    assert rows(
        report, "name", "outcome", "n_source", "n_rejected", "n_superseded", "n_rows"
    ) == [
        ("a", "loaded", 2, 1, 0, 1),
        ("b", "loaded", 2, 0, 1, 1),
        ("c", "failed", 0, 0, 0, 0),
        ("d", "loaded", 2, 0, 0, 2),
        ("m", "loaded", 1, 0, 0, 1),
    ]
    assert rows(spark.read.parquet(warehouse.path("A_a_trusted")), "twice") == [(4,)]
    rejected_df = spark.read.parquet(warehouse.path(trusted.rejects_of("A_a_trusted")))
    assert rows(rejected_df, "n", "broken_rules") == [(1, "is_large")]


def test_trusted_rules_row_counts_reconcile_with_source(spark, any_data_dir):
    def query(sql: str) -> list[tuple]:
        return run_sql(sql, any_data_dir)[1]

    def build_expected_row(dataset: Dataset) -> tuple:
        if not dataset.is_valid:
            return dataset.name, "bad_entry", 0, 0, 0, 0
        predicates = [
            f"({expr})" for job_id, _, expr in rules if job_id == dataset.job_id
        ]
        table, key = SOURCE_TABLES[dataset.kind == "Mongo"]
        valid_count_sql = f"count(*) FILTER ({' AND '.join(['true', *predicates])})"
        try:
            ((n, n_valid),) = query(
                f"SELECT count(*), {valid_count_sql} FROM {table} WHERE {key} = '{dataset.name}'"
            )
        except (duckdb.ParserException, duckdb.BinderException):
            return dataset.name, "failed", 0, 0, 0, 0
        return dataset.name, "loaded" if n else "no_source", n, n - n_valid, 0, n_valid

    rules, manifests = query("FROM trusted_rules"), dict(query("FROM manifests"))
    report = datasets.apply_trusted_rules(spark, any_data_dir).drop(
        "table_name", "error", LOAD_DATE
    )
    assert rows(report) == list(
        map(build_expected_row, parse_manifest(manifests.get("prd", "{}")))
    )


def test_promotes_daily_invoices_from_raw_to_trusted(spark, tmp_path):
    invoice = {
        "invoice_id": "A",
        "issued_at": "2022-01-07T23:30:00-03:00",
        "total": 1.5,
    }
    records = [
        invoice | {"status": "open"},
        invoice
        | {"status": " PAID", "total": "2.50", "items": [{"sku": "P", "price": 2.5}]},
        invoice | {"invoice_id": "B", "total": "2,50"},
        {"total": 1},
    ]
    write_files(
        tmp_path, {"20220107/x": json.dumps(records), "20220108/x": json.dumps(invoice)}
    )
    raw_path, trusted_path, rejects_path = (
        str(tmp_path / name) for name in ("raw", "good", "bad")
    )
    daily_loads.ingest_json_daily(
        spark, f"{tmp_path}/{{day}}", raw_path, ["8/1/2022", "9/1/2022"]
    )
    for _ in range(2):
        trusted.promote_day(
            spark, raw_path, trusted_path, rejects_path, "8/1/2022", INVOICE_RULES
        )
    columns = (
        "status",
        "total_cents",
        "items.price_cents",
        "issued_at_utc",
        "business_date",
    )
    assert rows(spark.read.parquet(trusted_path), *columns, LOAD_DATE) == [
        ("paid", 250, [250], datetime(2022, 1, 8, 2, 30), FRIDAY, FRIDAY)
    ]
    assert rows(spark.read.parquet(rejects_path), "record_no", "broken_rules") == [
        (3, "total_is_an_amount"),
        (4, "has_invoice_id,has_issue_time"),
    ]


def test_trusted_invoice_plan_deduplicates_valid_invoices(spark, data_dir):
    sql = f"""
        SELECT DISTINCT invoice_id FROM ({invoices_sql.LOADED_INVOICES})
        WHERE data_atualizacao = '{FRIDAY}' AND invoice_id <> '' AND total_cents IS NOT NULL
        ORDER BY 1"""
    result = rows(invoices.invoices_raw_to_trusted(spark, data_dir), "invoice_id")
    assert result == run_sql(sql, data_dir)[1] != []
