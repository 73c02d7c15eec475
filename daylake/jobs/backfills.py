"""Backfill a range of load dates. The result matches running the daily load for each date."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daylake.functions import dates
from daylake.jobs.daily_loads import (
    DAY_LOAD_SCHEMA,
    DayLoadResult,
    load_csv_days,
    load_json_days,
    summarize_loads,
)
from daylake.runtime import Schema, create_small_df
from daylake.sources.landing import LandingZone
from daylake.sources.progress import ProgressLog, next_pass_number

LOADERS = {"csv": load_csv_days, "json": load_json_days}


def backfill(
    spark: SparkSession,
    fmt: str,
    path_template: str,
    table_path: str,
    first_day: date | str,
    last_day: date | str,
    schema: Schema | None = None,
    **options,
) -> DataFrame:
    """Reload an inclusive date range in one batch, deriving each load date from the file path.

    Days with no data are reported and keep their existing rows. CSV requires a ``schema``.
    ``options``, such as ``merge_small_files``, are passed to the format's daily loader.
    """
    zone = LandingZone(spark, path_template)
    days = dates.days_between(first_day, last_day)
    return summarize_loads(
        spark, table_path, _get_loader(fmt)(zone, table_path, days, schema, **options)
    )


def resumable_backfill(
    spark: SparkSession,
    fmt: str,
    path_template: str,
    table_path: str,
    first_day: date | str,
    last_day: date | str,
    schema: Schema | None,
    progress_path: str,
    days_per_step: int = 16,
    stop_after: date | None = None,
    **options,
) -> DataFrame:
    """Run a backfill that can be interrupted at any point and resumed with the same arguments.

    Days are loaded in batches and checkpointed in ``progress_path`` once written, so a restart
    skips completed days. ``stop_after`` ends the pass at that date, for example to fit a
    maintenance window. Returns all days completed so far, each with its ``pass_no``.
    """
    zone = LandingZone(spark, path_template)
    loader = _get_loader(fmt)
    progress = ProgressLog(spark, progress_path)
    entries = progress.entries()
    completed_days = {entry["day"] for entry in entries}
    pass_no = next_pass_number(entries)
    pending_days = [
        day
        for day in dates.days_between(first_day, last_day)
        if day.isoformat() not in completed_days and day <= (stop_after or date.max)
    ]
    for start in range(0, len(pending_days), days_per_step):
        results = loader(
            zone,
            table_path,
            pending_days[start : start + days_per_step],
            schema,
            **options,
        )
        new_entries = [
            {**result._asdict(), "day": str(result.day), "pass_no": pass_no}
            for result in results
        ]
        progress.append(new_entries)
        entries += new_entries
    rows = [
        (
            entry["pass_no"],
            date.fromisoformat(entry["day"]),
            *map(entry.get, DayLoadResult._fields[1:]),
        )
        for entry in entries
    ]
    return create_small_df(spark, rows, f"pass_no int, {DAY_LOAD_SCHEMA}")


def reload_changed_days(
    spark: SparkSession,
    fmt: str,
    path_template: str,
    table_path: str,
    first_day: date | str,
    last_day: date | str,
    schema: Schema | None,
    progress_path: str,
    **options,
) -> DataFrame:
    """Reload the days in a range whose landed files changed since this job last processed them.

    A daily run misses files that arrive after it. Schedule this job over the last few weeks to
    pick up late-arriving and redelivered files. Files for unchanged days are not read.
    """
    zone = LandingZone(spark, path_template)
    progress = ProgressLog(spark, progress_path)
    previous = {entry["day"]: entry["fingerprint"] for entry in progress.entries()}
    # Fingerprint before loading, so files that arrive mid-load count as changes on the next run.
    current = zone.fingerprints(dates.days_between(first_day, last_day))
    changed_days = [
        day for day in sorted(current) if previous.get(str(day)) != current[day]
    ]
    results = _get_loader(fmt)(zone, table_path, changed_days, schema, **options)
    if changed_days:
        progress.append(
            [{"day": str(day), "fingerprint": current[day]} for day in changed_days]
        )
    return summarize_loads(spark, table_path, results)


def _get_loader(fmt: str) -> Callable[..., list[DayLoadResult]]:
    if fmt not in LOADERS:
        raise ValueError(f"the format must be one of {', '.join(LOADERS)}, not {fmt!r}")
    return LOADERS[fmt]
