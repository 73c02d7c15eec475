"""Build snapshots of a document store from its change log. A null ``body`` is a tombstone."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daylake.functions import dates
from daylake.operators.keyed import latest_per_key
from daylake.schemas import LOAD_DATE

DOCUMENT_KEY = ("collection_name", "document_id")
VERSION_ORDER = ("written_at", "version_id")
VERSION_COLUMNS = (*DOCUMENT_KEY, "version_id", "written_at", "body")
VERSION_SCHEMA = (
    "collection_name string, document_id long, version_id long, written_at timestamp_ntz, "
    "body string"
)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each document, including tombstones."""
    return latest_per_key(versions, DOCUMENT_KEY, VERSION_ORDER)


def drop_deleted(versions: DataFrame) -> DataFrame:
    """Filter out tombstones (versions with a null body)."""
    return versions.filter(F.col("body").isNotNull())


def snapshot(versions: DataFrame, day: date) -> DataFrame:
    """Return the documents as of the end of a business date."""
    return drop_deleted(latest_versions(_versions_as_of(versions, day)))


def daily_snapshots(versions: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Build a snapshot for every business date in a range in a single pass over the log.

    Versions are first deduplicated to the latest per document and day, with all earlier history
    assigned to the first day. Each window partition therefore has at most one row per day,
    regardless of write frequency. Versions are exploded over their validity ranges before the final
    shuffle, so Spark sizes tasks by their output rows, however long the date range is.
    """
    valid_from = F.greatest(dates.business_date("written_at"), F.lit(first_day))
    dated_versions = _versions_as_of(versions, last_day).withColumn("since", valid_from)
    latest_per_day = latest_per_key(
        dated_versions, [*DOCUMENT_KEY, "since"], VERSION_ORDER
    )
    next_change = F.lead("since").over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("since")
    )
    validity_ranges = latest_per_day.withColumn(
        "until", F.coalesce(F.date_sub(next_change, 1), F.lit(last_day))
    )
    return (
        drop_deleted(validity_ranges)
        .filter(F.col("since") <= F.col("until"))
        .select(
            *VERSION_COLUMNS, F.explode(F.sequence("since", "until")).alias(LOAD_DATE)
        )
        .hint("rebalance", "collection_name", LOAD_DATE)
    )


def _versions_as_of(versions: DataFrame, day: date) -> DataFrame:
    is_before_cutoff = F.col("written_at") < dates.business_day_end(day)
    return versions.filter(is_before_cutoff).select(*VERSION_COLUMNS)
