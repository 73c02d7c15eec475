"""Shared test helpers."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from daylake.plans.inputs import TABLES

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert ``df`` matches the query's schema and rows, counting duplicates and ignoring row order."""

    def to_multiset(records) -> Counter:
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in records
        )

    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    actual = to_multiset(df.collect())
    expected = to_multiset(expected_rows)
    differences = {
        "unexpected": list(actual - expected)[:3],
        "missing": list(expected - actual)[:3],
    }
    assert not any(differences.values()), repr(differences)[:3000]


def write_files(root: Path, files: dict[str, str | bytes]) -> None:
    """Write files under ``root`` in binary mode to preserve their exact contents."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def get_file_mtimes(root: Path | str, pattern: str = "*") -> dict[str, int]:
    """Map relative file paths under ``root`` to modification times, for detecting changes."""
    file_paths = (path for path in Path(root).rglob(pattern) if path.is_file())
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in file_paths}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, it reflects adaptive query execution."""
    return df._jdf.queryExecution().executedPlan().toString()
