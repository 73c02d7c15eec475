"""Validate and repair CSV extracts. The input has one row per file, with its text in ``body``.

Each file is processed within its own row, so no shuffle is needed. Other columns are preserved.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.functions import csv_text

# Reasons for rejecting a line, in order of precedence.
REJECT_REASONS = ("repeated_header", "open_quote", "wrong_width")


def check_headers(files: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Compare each file's header with the expected columns to see if it can be loaded by position.

    Positional loading is safe for the verdicts ``ok`` and ``extra`` (extra trailing columns), and
    unsafe for ``missing`` and ``reordered``. ``no_header`` means that the file is blank.
    """
    expected_names = F.lit(list(expected))
    actual_names = F.col("_names")
    lines = F.col("_lines")
    missing_names = F.array_except(expected_names, actual_names)
    verdict = (
        F.when(F.size(lines) == 0, "no_header")
        .when(actual_names == expected_names, "ok")
        .when(F.slice(actual_names, 1, len(expected)) == expected_names, "extra")
        .when(F.size(missing_names) > 0, "missing")
        .otherwise("reordered")
    )
    return (
        files.withColumn("_lines", csv_text.lines("body"))
        .withColumn(
            "_names", F.coalesce(csv_text.header_names(F.get(lines, 0)), F.array())
        )
        .select(
            *_non_body_columns(files),
            verdict.alias("verdict"),
            F.size(actual_names).alias("n_fields"),
            F.array_join(missing_names, ",").alias("missing_names"),
            F.greatest(F.size(lines) - 1, F.lit(0)).cast("long").alias("n_records"),
        )
    )


def check_lines(files: DataFrame, n_fields: int) -> DataFrame:
    """Return each data ``line`` with its ``record_no`` and, if invalid, a reject ``reason``."""
    line = F.col("line")
    reject_conditions = (
        csv_text.without_byte_order_mark(line) == F.col("_header"),
        csv_text.ends_inside_quotes(line),
        ~csv_text.has_width(line, n_fields),
    )
    reason = F.coalesce(
        *(
            F.when(condition, name)
            for condition, name in zip(reject_conditions, REJECT_REASONS)
        )
    )
    passthrough_cols = _non_body_columns(files)
    records = csv_text.after_header("_lines")
    return (
        files.withColumn("_lines", csv_text.lines("body"))
        .withColumn("_header", csv_text.without_byte_order_mark(F.get("_lines", 0)))
        .select(*passthrough_cols, "_header", F.posexplode(records).alias("_n", "line"))
        .select(
            *passthrough_cols,
            (F.col("_n") + 1).alias("record_no"),
            line,
            reason.alias("reason"),
        )
    )


def has_records() -> Column:
    """Check whether ``body`` has any lines after the header."""
    return F.size(csv_text.lines("body")) > 1


def has_column(name: str) -> Column:
    """Check whether the header in ``body`` contains the given column."""
    header = csv_text.first_multiline_record("body")
    return F.array_contains(csv_text.header_names(header), name).eqNullSafe(True)


def parse_records_by_header(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse files into one row per record, resolving ``fields`` by name against each file's header.

    Matching ignores case and surrounding spaces, and uses the first of any duplicate names. A field
    is null if the column is missing, the record is too short or the value is empty. Quoted line
    breaks are preserved. Positions are resolved once per file, so a single scan handles any number
    of layouts.
    """
    passthrough_cols = _non_body_columns(files)
    positions = F.transform(
        F.lit(list(fields)), lambda name: F.array_position("_names", name) - 1
    )
    field_cols = [
        F.get("_values", F.get("_positions", i)).alias(name)
        for i, name in enumerate(fields)
    ]
    return (
        files.withColumn("_all", csv_text.multiline_records("body"))
        .withColumn("_names", csv_text.header_names(F.get("_all", 0)))
        .withColumn("_positions", positions.cast("array<int>"))
        .select(
            *passthrough_cols,
            "_positions",
            F.explode(csv_text.after_header("_all")).alias("_record"),
        )
        .withColumn("_values", csv_text.fields("_record"))
        .select(*passthrough_cols, *field_cols)
        .replace("", None, list(fields))
    )


def _non_body_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "body"]
