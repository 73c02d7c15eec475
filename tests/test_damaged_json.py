"""Fuzz tests comparing parsing of truncated and corrupted JSON against Python's json module."""

import json
import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from daylake.functions import json_text
from daylake.jobs.daily_loads import load_json_files
from daylake.operators.json_files import with_shape
from daylake.runtime import create_small_df
from daylake.schemas import LOAD_DATE, SOURCE_FILE
from daylake.sources.drifted import read_with_merged_schema
from tests.support import rows

JSON_SCALARS = [
    None,
    True,
    0,
    -7,
    2**63,
    10**23,
    0.25,
    -1.5e-7,
    3e30,
    "",
    "1",
    'é\n"',
    "[{}]",
]


def generate_value(rng: random.Random, depth: int):
    kind = rng.choice(["leaf", "leaf", "array", "object"]) if depth else "leaf"
    if kind == "array":
        return [generate_value(rng, depth - 1) for _ in range(rng.randint(0, 2))]
    return (
        generate_record(rng, depth - 1)
        if kind == "object"
        else rng.choice(JSON_SCALARS)
    )


def generate_record(rng: random.Random, depth: int = 2) -> dict:
    field_names = rng.sample(["a", "b.c", "d `e", "data"], rng.randint(0, 3))
    return {name: generate_value(rng, depth) for name in field_names}


@pytest.fixture(scope="module")
def bodies() -> set[str]:
    rng, samples = random.Random(0), set()
    while len(samples) < 5000:
        records = [generate_record(rng) for _ in range(rng.randint(1, 3))]
        layouts = [records, records[0], {"data": records}]
        body = rng.choice(
            [*map(json.dumps, layouts), "\n".join(map(json.dumps, records))]
        )
        offset = rng.randint(0, len(body))
        noise = rng.choice(["", "", *"{}[],:\"'\\ \n\t0-.ex"])
        samples |= {
            body,
            body[:offset] + noise + body[offset + rng.choice([0, 1, len(body)]) :],
        }
    return samples


def as_record_list(value) -> list | None:
    is_record_list = isinstance(value, list) and all(
        isinstance(item, dict) for item in value
    )
    return value if is_record_list else None


def as_double(text: str) -> float | str:
    """Parse a float to match Spark's JSON output, where double overflow becomes a string."""
    return float(text) if math.isfinite(float(text)) else json.dumps(float(text))


def parsed(text: str):
    try:
        return json.loads(text, parse_float=as_double)
    except ValueError:
        return None


def parse_expected_records(body: str) -> list | None:
    try:
        first_value, _ = json.JSONDecoder().raw_decode(body.strip() or "[]")
    except ValueError:
        return None
    return as_record_list(
        [first_value] if isinstance(first_value, dict) else first_value
    )


def count_expected_records(body: str) -> int | None:
    records = parse_expected_records(body)
    return None if records is None else len(records)


def detect_expected_shape(body: str) -> tuple[str, list]:
    document = parsed(body)
    lines = [parsed(line) for line in body.split("\n") if line.strip()]
    if not lines:
        return "blank", []
    if as_record_list(document) is not None:
        return "array" if document else "empty", document
    if isinstance(document, dict):
        records = as_record_list(document.get("data"))
        return ("object", [document]) if records is None else ("envelope", records)
    return ("json_lines", lines) if as_record_list(lines) else ("malformed", [])


def test_record_counts(spark, bodies):
    files_df = create_small_df(spark, [(body,) for body in bodies], "body string")
    counts = rows(files_df.select("body", json_text.record_count("body")))
    assert [(body, n) for body, n in counts if n != count_expected_records(body)] == []


def test_detects_shape_and_extracts_records(spark, bodies):
    result = with_shape(
        create_small_df(spark, [(body,) for body in bodies], "body string")
    ).collect()
    actual = {
        body: (shape, [*map(parsed, raw_records)])
        for body, shape, raw_records in result
    }
    assert [
        body for body in bodies if actual[body] != detect_expected_shape(body)
    ] == []


def is_same(stored, original) -> bool:
    """Compare types and values recursively, treating missing fields as null as a table does."""
    if isinstance(stored, dict) and isinstance(original, dict):
        return all(
            is_same(stored.get(name), original.get(name))
            for name in {*stored, *original}
        )
    if isinstance(stored, list) and isinstance(original, list):
        return len(stored) == len(original) and all(map(is_same, stored, original))
    return type(stored) is type(original) and stored == original


@pytest.mark.parametrize("seed", range(3))
def test_records_round_trip_with_schema_drift(spark, tmp_path, seed):
    rng = random.Random(seed)
    records_by_day = {
        date(2022, 1, n): [generate_record(rng) for _ in range(n % 7 + 1)]
        for n in range(1, 25)
    }
    file_rows = [
        (day, "x", json.dumps(records)) for day, records in records_by_day.items()
    ]
    files_df = create_small_df(
        spark, file_rows, f"{LOAD_DATE} date, {SOURCE_FILE} string, body string"
    )
    load_json_files(files_df, str(tmp_path))
    merged_df = read_with_merged_schema(spark, str(tmp_path))
    record_json = F.to_json(
        F.struct("*").dropFields(LOAD_DATE, SOURCE_FILE, "record_no")
    )
    stored = rows(merged_df.select(LOAD_DATE, "record_no", record_json))
    originals = [record for records in records_by_day.values() for record in records]
    for (_, _, text), original in zip(stored, originals, strict=True):
        assert is_same(json.loads(text), original)
