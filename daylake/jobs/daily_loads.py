"""Load landed files into a raw table partitioned by day. A rerun overwrites the day's partition.

The jobs return a summary with one row per day: ``table_path``, the load date, ``outcome``,
``n_files``, ``n_malformed`` and ``n_rows`` written. Only the ``replaced`` outcome modifies a
partition; ``no_files``, ``kept_empty`` and ``rejected`` leave the existing rows in place.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daylake.functions import dates, json_schema, json_text
from daylake.operators.json_files import (
    profile_files,
    explode_records,
    has_malformed_file_name,
)
from daylake.runtime import Schema, run_concurrently, create_small_df
from daylake.schemas import LOAD_DATE, SOURCE_FILE
from daylake.sources import readers, tables
from daylake.sources.landing import LandingZone, quarantine_files

RunDates = date | str | Sequence[date | str]

DAY_LOAD_SCHEMA = (
    f"{LOAD_DATE} date, outcome string, n_files long, n_malformed long, n_rows long"
)

log = logging.getLogger(__name__)


class DayLoadResult(NamedTuple):
    """Outcome and counts for a single load date."""

    day: date
    outcome: str = "no_files"
    n_files: int = 0
    n_malformed: int = 0
    n_rows: int = 0


class EmptyDayError(ValueError):
    """A day had nothing to load, and its old rows were left in place."""


def ingest_csv_daily(
    spark: SparkSession,
    path_template: str,
    table_path: str,
    run_date: RunDates,
    schema: Schema,
    on_empty: str = "keep",
    **options,
) -> DataFrame:
    """Load the CSV files for the day before ``run_date`` (a date or a day/month/year string).

    Multiple run dates share one scan and one write. With ``on_empty="error"``, a day without
    records raises :class:`EmptyDayError` after the other days are loaded. ``options`` are passed
    to :func:`load_csv_days`.
    """
    zone = LandingZone(spark, path_template)
    results = load_csv_days(
        zone, table_path, _resolve_load_dates(run_date, on_empty), schema, **options
    )
    return summarize_loads(spark, table_path, results, on_empty)


def ingest_json_daily(
    spark: SparkSession,
    path_template: str,
    table_path: str,
    run_date: RunDates,
    schema: Schema | None = None,
    on_empty: str = "keep",
    **options,
) -> DataFrame:
    """Load whole-file JSON for the day before ``run_date``; see :func:`ingest_csv_daily`.

    Files can be any size. Without a ``schema``, each day's schema is inferred from all its records.
    Malformed files are copied to the table's quarantine folder (:func:`get_quarantine_path`). The
    day's remaining files are loaded unless ``all_or_nothing`` is set, which rejects the whole day
    as in :func:`reload_valid_days`. ``options`` are passed to :func:`load_json_files`.
    """
    zone = LandingZone(spark, path_template)
    days = _resolve_load_dates(run_date, on_empty)
    results = load_json_days(zone, table_path, days, schema, **options)
    return summarize_loads(spark, table_path, results, on_empty)


def reload_valid_days(
    files_df: DataFrame,
    table_path: str,
    schema: Schema | None = None,
    *,
    rejects_path: str,
) -> DataFrame:
    """Reload only the days in ``files_df`` whose JSON files are all valid.

    One malformed file rejects the whole day, since loading the rest would silently drop that
    file's previously loaded rows. Malformed files are copied to and listed in ``rejects_path``.
    """
    results = load_json_files(
        files_df, table_path, schema, rejects_path, all_or_nothing=True
    )
    return summarize_loads(files_df.sparkSession, table_path, results)


def get_quarantine_path(table_path: str) -> str:
    """Return the folder for a table's malformed files. It is ignored when the table is read."""
    return f"{table_path}/_quarantine"


def load_csv_days(
    zone: LandingZone,
    table_path: str,
    days: Sequence[date],
    schema: Schema,
    merge_small_files: bool = False,
    every_line: bool = False,
) -> list[DayLoadResult]:
    """Overwrite the partitions for ``days`` from their CSV files in a single scan.

    There is no shuffle unless ``merge_small_files`` is set to write fewer files per day, which pays
    off for many days of small files. ``every_line`` reads with ``readers.scan_csv_lines``.
    """
    if not schema:
        raise ValueError("CSV files are read by position, so they need a schema")
    spark = zone.spark
    file_counts = zone.file_counts(days)
    row_counts = {}
    if file_counts:
        paths = [zone.path(day) for day in file_counts]
        load_date = F.lit(*file_counts) if len(file_counts) == 1 else zone.day_of()
        if every_line:
            df = readers.scan_csv_lines(spark, paths, schema, load_date.alias("_day"))
            df = df.withColumn(LOAD_DATE, F.col("_day")).drop("_day")
        else:
            df = readers.scan_csv_declared(spark, paths, schema).withColumn(
                LOAD_DATE, load_date
            )
        row_counts = _overwrite_partitions(
            tables.rebalance(df) if merge_small_files else df, table_path
        )
    return [
        (
            DayLoadResult(
                day,
                _get_outcome(row_counts.get(day)),
                file_counts[day],
                n_rows=row_counts.get(day, 0),
            )
            if day in file_counts
            else DayLoadResult(day)
        )
        for day in days
    ]


def load_json_days(
    zone: LandingZone,
    table_path: str,
    days: Sequence[date],
    schema: Schema | None,
    **options,
) -> list[DayLoadResult]:
    """Overwrite the partitions for ``days`` from their JSON files; see :func:`load_json_files`."""
    file_counts = zone.file_counts(days)
    results_by_day = {day: DayLoadResult(day, "kept_empty") for day in file_counts}
    if file_counts:
        results = load_json_files(
            zone.json_bodies(file_counts), table_path, schema, **options
        )
        results_by_day |= {result.day: result for result in results}
    return [
        (
            results_by_day[day]._replace(n_files=file_counts[day])
            if day in results_by_day
            else DayLoadResult(day)
        )
        for day in days
    ]


def load_json_files(
    files_df: DataFrame,
    table_path: str,
    schema: Schema | None = None,
    quarantine_path: str | None = None,
    all_or_nothing: bool = False,
    merge_small_files: bool = False,
) -> list[DayLoadResult]:
    """Overwrite daily partitions from ``files_df`` (load date, ``source_file`` and ``body``).

    A first pass validates every file and infers each day's schema before any partition is modified,
    collecting one row per day to the driver. Days with the same schema are then written together.
    The write does not shuffle unless ``merge_small_files`` is set to produce fewer files per day.
    """
    profiles = sorted(
        profile_files(files_df, [LOAD_DATE], SOURCE_FILE, infer=not schema).collect()
    )
    results, days_by_schema = [], defaultdict(list)
    for profile in profiles:
        result = DayLoadResult(
            profile[LOAD_DATE],
            _get_outcome(profile.n_rows),
            profile.n_files,
            len(profile.malformed),
        )
        if all_or_nothing and profile.malformed:
            result = result._replace(outcome="rejected")
        elif profile.n_rows:
            result = result._replace(n_rows=profile.n_rows)
            days_by_schema[
                schema or json_schema.record_schema(profile.inferred)
            ].append(result.day)
        results.append(result)
    maybe_malformed = has_malformed_file_name(SOURCE_FILE, profiles)

    def write_schema_group(group_schema: Schema) -> None:
        group_df = files_df.filter(F.col(LOAD_DATE).isin(days_by_schema[group_schema]))
        if merge_small_files:
            group_df = tables.rebalance(group_df)
        records_df = explode_records(
            group_df,
            group_schema,
            [SOURCE_FILE, LOAD_DATE],
            known_sound=~maybe_malformed,
        )
        tables.overwrite_partitions(records_df, table_path)

    if any(result.n_malformed for result in results):
        malformed_df = files_df.filter(maybe_malformed).filter(
            json_text.record_count("body").isNull()
        )
        quarantine_files(
            malformed_df, quarantine_path or get_quarantine_path(table_path)
        )
    tables.recover_rewrites(files_df.sparkSession, table_path)
    run_concurrently(files_df.sparkSession, write_schema_group, days_by_schema)
    return results


def summarize_loads(
    spark: SparkSession,
    table_path: str,
    results: Sequence[DayLoadResult],
    on_empty: str = "keep",
) -> DataFrame:
    """Log each day's load result and return a summary DataFrame."""
    for result in results:
        log.info(
            "%s %s: %s, %d rows", table_path, result.day, result.outcome, result.n_rows
        )
    empty_days = [str(result.day) for result in results if not result.n_rows]
    if empty_days and on_empty == "error":
        raise EmptyDayError(
            f"nothing to load into {table_path} for {', '.join(empty_days)}"
        )
    rows = [(table_path, *result) for result in results]
    return create_small_df(spark, rows, f"table_path string, {DAY_LOAD_SCHEMA}")


def _overwrite_partitions(df: DataFrame, table_path: str) -> dict[date, int]:
    """Overwrite partitions and return row counts per day, without scanning other partitions."""
    observation = Observation()
    observed_df = df.observe(
        observation, F.collect_set(LOAD_DATE).alias("days"), F.count("*").alias("n")
    )
    tables.overwrite_partitions(observed_df, table_path)
    days = observation.get["days"]
    if len(days) <= 1:
        return dict.fromkeys(days, observation.get["n"])
    return tables.count_rows_per_day(df.sparkSession, table_path, days)


def _get_outcome(n_rows: int | None) -> str:
    return "replaced" if n_rows else "kept_empty"


def _resolve_load_dates(run_date: RunDates, on_empty: str) -> list[date]:
    if on_empty not in ("keep", "error"):
        raise ValueError(f"on_empty must be 'keep' or 'error', not {on_empty!r}")
    run_dates = [run_date] if isinstance(run_date, (date, str)) else run_date
    return sorted({dates.get_load_date(value) for value in run_dates})
