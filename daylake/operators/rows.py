"""Row-level operators shared by all loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.functions import dates
from daylake.functions.text import ColumnOrName
from daylake.schemas import LOAD_DATE


def with_load_date(
    df: DataFrame, load_date: date | str, name: str = LOAD_DATE
) -> DataFrame:
    """Add the load date column, replacing any column of the same name (case-insensitive)."""
    existing_columns = [
        column for column in df.columns if column.lower() == name.lower()
    ]
    return df.drop(*existing_columns).withColumn(
        name, F.lit(dates.as_run_date(load_date))
    )


def with_business_date(
    df: DataFrame,
    utc_time: ColumnOrName,
    offset_hours: int = dates.BUSINESS_OFFSET_HOURS,
    zone: str | None = None,
    name: str = "business_date",
) -> DataFrame:
    """Add the local date of a UTC timestamp, using time ``zone`` if given or else the offset."""
    day = (
        dates.zone_date(utc_time, zone)
        if zone
        else dates.business_date(utc_time, offset_hours)
    )
    return df.withColumn(name, day)


def preview(
    df: DataFrame, n: int = 20, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the first ``n`` rows. With ``order_by``, each task keeps only its own top ``n``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def with_error(df: DataFrame, error: Column | None = None) -> DataFrame:
    """Record ``error`` in the ``error`` column, keeping only the first error for each row."""
    error = F.lit(None).cast("string") if error is None else error
    return df.withColumn(
        "error", F.coalesce("error", error) if "error" in df.columns else error
    )
