"""Curation jobs that validate records and repair, quarantine or merge them without data loss.

``files_df`` holds the load date, ``source_file`` and ``body``, as returned by a landing zone. The
CSV loads do not shuffle it; call :func:`daylake.sources.tables.rebalance` first if there are many
small files. A rerun fully replaces a day's output, so corrected rows are removed from quarantine.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.functions import csv_text
from daylake.functions.amounts import parse_json_cents
from daylake.operators import csv_files, events, json_files
from daylake.operators.invoices import DELIVERY_ORDER
from daylake.runtime import Schema, as_struct, materialize
from daylake.schemas import INVOICE_SCHEMA, LOAD_DATE
from daylake.sources import folders, tables
from daylake.sources.landing import quarantine_files
from daylake.sources.merge import merge_into
from daylake.sources.warehouse import TABLE, Warehouse


def load_csv_by_header(
    files_df: DataFrame,
    fields: Sequence[str],
    required_column: str,
    table_path: str,
    quarantine_path: str,
) -> None:
    """Load CSV files into a common schema, matching columns by header name.

    A file whose header lacks ``required_column`` does not belong to this feed. It is copied to
    and listed in ``quarantine_path``.
    """
    is_valid = csv_files.has_column(required_column)
    quarantine_files(files_df.filter(~is_valid), quarantine_path)
    records_df = csv_files.parse_records_by_header(files_df.filter(is_valid), fields)
    tables.overwrite_partitions(records_df, table_path)


def load_valid_csv_lines(
    files_df: DataFrame, schema: Schema, warehouse: Warehouse, table_name: str
) -> None:
    """Load the well-formed lines of CSV files into ``table_name``.

    The same pass writes each invalid ``line`` and its ``reason`` to ``<table_name>_quarantine``.
    """
    lines_df = csv_files.check_lines(files_df, len(as_struct(schema)))
    is_valid, line = F.isnull("reason"), F.col("line")
    fields = F.when(is_valid, csv_text.parse_line(line, schema))
    parsed_df = lines_df.withColumns(
        {"_fields": fields, "line": F.when(~is_valid, line)}
    )
    _write_with_quarantine(
        parsed_df.select("_fields.*", *lines_df.columns),
        is_valid,
        warehouse,
        table_name,
        files_df,
    )


def validate_json_files(
    files_df: DataFrame, id_field: str, quarantine_path: str
) -> DataFrame:
    """Report the shape and record counts of JSON files, and quarantine the malformed ones."""
    is_malformed = F.col("shape") == "malformed"
    checked_df = json_files.check_files(files_df, id_field)
    report_df = materialize(
        checked_df.withColumn("body", F.when(is_malformed, F.col("body"))), "shapes"
    )
    quarantine_files(report_df.filter(is_malformed), quarantine_path)
    return report_df.drop("body")


def recover_json_records(files_df: DataFrame, table_path: str) -> None:
    """Write the full text of every JSON record that the daily load skips."""
    _rebuild_partitions(json_files.find_skipped_records(files_df), table_path, files_df)


def load_typed_events(raw_df: DataFrame, warehouse: Warehouse, table_name: str) -> None:
    """Write events to ``table_name``, with typed columns alongside the raw ones.

    The same pass routes events with ``problems`` to ``<table_name>_quarantine`` instead.
    """
    _write_with_quarantine(
        events.cast_event_fields(raw_df),
        F.isnull("problems"),
        warehouse,
        table_name,
        raw_df,
    )


def load_deduplicated_events(raw_df: DataFrame, table_path: str) -> None:
    """Deduplicate events and write each to the partition of its earliest load date."""
    _rebuild_partitions(events.dedupe_events(raw_df), table_path, raw_df)


def upsert_invoices(
    deliveries_df: DataFrame, table_path: str, quarantine_path: str
) -> None:
    """Upsert full days of deliveries into a table holding the latest version of each invoice.

    Extract windows overlap, so an invoice can be redelivered, sometimes with changes. The latest
    record by day, delivery and position is kept, regardless of merge order. Invoices without an
    id are quarantined.
    """
    source_df = deliveries_df.withColumnRenamed("extract_day", LOAD_DATE)
    lineage_columns = ["store", *DELIVERY_ORDER, LOAD_DATE]
    invoices_df = json_files.explode_records(source_df, INVOICE_SCHEMA, lineage_columns)
    has_id = F.isnotnull("invoice_id")
    day = F.col(LOAD_DATE)
    _rebuild_partitions(invoices_df.filter(~has_id), quarantine_path, source_df)
    derived_columns = {
        "total_cents": parse_json_cents("total"),
        "first_day": day,
        "last_day": day,
    }
    merge_into(
        invoices_df.filter(has_id).withColumns(derived_columns).drop(LOAD_DATE),
        table_path,
        keys=["invoice_id"],
        order=["last_day", *DELIVERY_ORDER, "record_no"],
        cohort=F.col("first_day"),
        keep_least=["first_day"],
    )


def _write_with_quarantine(
    df: DataFrame,
    is_valid: Column,
    warehouse: Warehouse,
    table_name: str,
    source_df: DataFrame,
) -> None:
    table_names = table_name, f"{table_name}_quarantine"
    routed_df = df.withColumn(
        TABLE, F.when(is_valid, table_names[0]).otherwise(table_names[1])
    )
    warehouse.rebuild_days(
        routed_df, table_names, _days_to_rebuild(source_df, warehouse.root)
    )


def _rebuild_partitions(df: DataFrame, path: str, source_df: DataFrame) -> None:
    tables.rebuild_days(tables.rebalance(df), path, _days_to_rebuild(source_df, path))


def _days_to_rebuild(source_df: DataFrame, path: str) -> list[date]:
    return (
        tables.collect_distinct_dates(source_df)
        if folders.exists(source_df.sparkSession, path)
        else []
    )
