"""Tests that JSON loads preserve all values at any file size. Malformed files are synthetic."""

import gzip
import json
from datetime import date, datetime

import pytest
from daylake.plans import invoices
from tests.odd_tables import write_tables
from tests.support import rows

LONG_ID = "123456789012345678"
ACCESS_KEY = "770000002021122900000027"


def write_invoice_tables(output_dir, *files: tuple[str, int, str]) -> str:
    """Write input tables with only the given invoice files, each a (store, January day, body)."""
    file_rows = [
        (file_id, store, date(2022, 1, day), datetime(2022, 2, 1), body)
        for file_id, (store, day, body) in enumerate(files)
    ]
    return write_tables(output_dir, {"invoice_files": file_rows})


def test_preserves_integer_precision_when_mixed_with_floats(spark, tmp_path):
    data_dir = write_invoice_tables(
        tmp_path,
        (
            "A",
            7,
            f'{{"invoice_id": {LONG_ID}, "access_key": {ACCESS_KEY}, "coupon": 7}}',
        ),
        ("B", 7, '{"invoice_id": 1.5, "access_key": 7.7e23, "coupon": 0.5}'),
        ("A", 8, '﻿[{"invoice_id": 0.12345678901234567891, "coupon": 7}]'),
    )
    ids = ["0.12345678901234567891", "1.5", LONG_ID]
    scanned = rows(
        invoices.scan_json_multiline(spark, data_dir), "invoice_id", "access_key"
    )
    assert scanned == list(zip(ids, [None, "7.7E23", ACCESS_KEY]))
    assert rows(invoices.ingest_json_daily(spark, data_dir), "invoice_id") == list(
        zip(ids)
    )
    merged = rows(
        invoices.read_drifted_partitions(spark, data_dir), "invoice_id", "coupon"
    )
    assert merged == list(zip(ids, ["7", "0.5", "7"]))


DUPLICATE_KEYS_JSON = """[
    {"invoice_id": "top", "note": "x", "note": "y", "status": "paid", "total": 1.5,
     "customer": {"id": "C", "tier": "gold"}, "items": [{"price": 1}]},
    {"invoice_id": "item", "total": "2.50", "items": [{"sku": "a", "sku": "b", "price": 2}, {}]}]"""


@pytest.mark.parametrize(
    ("plan", "columns", "expected"),
    [
        (
            invoices.ingest_json_daily,
            "customer_id total_cents n_items",
            [(None, 250, 2), ("C", 150, 1)],
        ),
        (
            invoices.scan_json_multiline,
            "customer_tier n_items",
            [(None, 2)] * 2 + [("gold", 1)],
        ),
        (invoices.daily_invoice_summary, "n_items total_cents", [(3, 400)]),
        (
            invoices.flatten_invoice_items,
            "item_no price_cents",
            [(1, 100), (1, 200), (2, None)],
        ),
        (invoices.redelivery_diff, "n_kept n_added n_removed", [(1, 1, 0)]),
        (
            invoices.json_schema_drift,
            "field_type",
            [("array",), *[("string",)] * 4, ("struct",)],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_duplicate_keys_do_not_null_other_fields(
    spark, tmp_path, plan, columns, expected
):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    previous_body = '{"invoice_id": "item", "total": 2.5, "items": [{}, {}]}'
    data_dir = write_invoice_tables(
        tmp_path, ("A", 7, previous_body), ("A", 7, DUPLICATE_KEYS_JSON)
    )
    assert rows(plan(spark, data_dir), *columns.split()) == expected
