"""Helpers for run dates, business dates and durations.

Timestamps are ``timestamp_ntz`` values in UTC, so nothing here depends on the session time zone.
Parsers validate the format before casting, so invalid values return null under any parser policy.
"""

import re
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from daylake.functions.text import ColumnOrName, column, matches

# The business day ends at 03:00 UTC; BUSINESS_ZONE is the business's local time zone.
BUSINESS_OFFSET_HOURS = -3
BUSINESS_ZONE = "America/Sao_Paulo"

_RUN_DATE_PATTERN = "([0-9]{1,2})/([0-9]{1,2})/(19[0-9]{2}|[2-9][0-9]{3})"
_UTC_TIME_PATTERN = (
    "(?:19[7-9][0-9]|[2-9][0-9]{3})-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
)


def as_run_date(value: date | str) -> date:
    """Normalize a date or a day/month/year string such as ``8/1/2022`` to a ``date``."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    match = re.fullmatch(_RUN_DATE_PATTERN, value)
    if not match:
        raise ValueError(f"{value!r} is not a date written day/month/year")
    day, month, year = map(int, match.groups())
    return date(year, month, day)


def get_load_date(run_date: date | str) -> date:
    """Return the load date, which is the day before the run date."""
    return as_run_date(run_date) - timedelta(days=1)


def days_between(first_day: date | str, last_day: date | str) -> list[date]:
    """Return all dates in an inclusive range, or an empty list if the range is reversed."""
    start = as_run_date(first_day)
    end = as_run_date(last_day)
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def date_array(days: Iterable[date]) -> Column:
    """Build an array literal from the given dates."""
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return F.expr(f"CAST(array({literals}) AS array<date>)")


def parse_run_date(text: ColumnOrName) -> Column:
    """Parse a day/month/year date with optional zero padding; null if invalid or before 1900."""
    iso = F.regexp_replace(text, _RUN_DATE_PATTERN, "$3-$2-$1")
    return F.when(matches(text, _RUN_DATE_PATTERN), iso.try_cast("date"))


def run_date_or_yesterday(text: ColumnOrName, now: ColumnOrName) -> Column:
    """Parse the run date, defaulting to the day before ``now``. Invalid dates return null."""
    yesterday = F.date_sub(column(now).cast("date"), 1)
    return F.when(column(text).isNull(), yesterday).otherwise(parse_run_date(text))


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` string; null if it is not a valid date."""
    return F.regexp_replace(
        text, "([0-9]{4})([0-9]{2})([0-9]{2})", "$1-$2-$3"
    ).try_cast("date")


def format_compact_date(day: ColumnOrName) -> Column:
    """Format a date as ``yyyyMMdd``, as used in landing folder names."""
    return F.replace(column(day).cast("string"), F.lit("-"), F.lit(""))


def format_run_date(day: ColumnOrName) -> Column:
    """Format a date as ``dd/MM/yyyy``, as used in job arguments and step names."""
    iso = column(day).cast("string")
    return F.concat(
        iso.substr(9, 2), F.lit("/"), iso.substr(6, 2), F.lit("/"), iso.substr(1, 4)
    )


def parse_utc_time(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp; null if invalid or before 1970."""
    return F.when(
        matches(text, _UTC_TIME_PATTERN), column(text).try_cast("timestamp_ntz")
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC timestamp."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + micros * F.lit(
        timedelta(microseconds=1)
    )


def as_instant(utc_time: ColumnOrName) -> Column:
    """Convert a UTC time to a time-zone-aware timestamp, the only type watermarks accept."""
    return F.concat(column(utc_time).cast("string"), F.lit("Z")).cast("timestamp")


def hours(n_hours: int) -> Column:
    """Return an interval literal of ``n_hours`` hours."""
    return F.lit(timedelta(hours=n_hours))


def business_date(
    utc_time: ColumnOrName, offset_hours: int = BUSINESS_OFFSET_HOURS
) -> Column:
    """Return the date of a timestamp at a fixed UTC offset."""
    return (column(utc_time) + hours(offset_hours)).cast("date")


def business_day_end(day: date) -> Column:
    """Return the exclusive end of a business date as a UTC timestamp."""
    return F.lit(day).cast("timestamp_ntz") + hours(24 - BUSINESS_OFFSET_HOURS)


def zone_date(utc_time: ColumnOrName, time_zone: str = BUSINESS_ZONE) -> Column:
    """Return the date in ``time_zone``, which can differ from the fixed-offset date during DST."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time).cast("date")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.floor(seconds_between(start, end)).cast("long")
