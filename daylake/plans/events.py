"""Plans for the raw event table, ``app_events``."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions import dates
from daylake.jobs import curation, layout
from daylake.operators import events, profiling, rows, sketches
from daylake.plans.inputs import RUN_DATE, create_warehouse, table
from daylake.runtime import new_scratch_path
from daylake.schemas import EVENT_FIELDS, LOAD_DATE, RAW_EVENT_SCHEMA
from daylake.sources import tables

# Column order for sorting and hashing rows: event_id, then the remaining event fields.
_FIELDS_ID_FIRST = (
    "event_id",
    *(field for field in EVENT_FIELDS if field != "event_id"),
)


def stamp_load_date(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Replace each event's load date with the one derived from ``run_date``."""
    return rows.with_load_date(
        table(spark, data_dir, "app_events"), dates.get_load_date(run_date)
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 events in a deterministic order, latest load date first."""
    sort_cols = [F.desc(LOAD_DATE), *map(F.asc_nulls_last, _FIELDS_ID_FIRST)]
    return rows.preview(table(spark, data_dir, "app_events"), order_by=sort_cols)


def business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's business date (also in run-date format) and local calendar date."""
    raw_df = table(spark, data_dir, "app_events")
    dated_df = rows.with_business_date(
        raw_df.withColumn("ts", dates.parse_utc_time("event_time")), "ts"
    )
    dated_df = rows.with_business_date(
        dated_df, "ts", zone=dates.BUSINESS_ZONE, name="zone_date"
    )
    run_date = dates.format_run_date("business_date").alias("run_date")
    return dated_df.select(
        "event_id", "event_time", "business_date", run_date, "zone_date"
    )


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events to a new table, verify that a second write fails and return the table."""
    raw_df = table(spark, data_dir, "app_events")
    path = new_scratch_path(spark, "events")
    tables.write_partitioned(raw_df, path)
    try:
        tables.write_partitioned(raw_df, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
    else:
        raise RuntimeError(f"a second first load into {path} was not refused")
    return tables.read_table(spark, path, RAW_EVENT_SCHEMA)


def dedupe_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the deduplicated event table."""
    path = new_scratch_path(spark, "unique-events")
    curation.load_deduplicated_events(table(spark, data_dir, "app_events"), path)
    deduped_df = tables.read_table(
        spark, path, f"{RAW_EVENT_SCHEMA}, n_copies long, last_loaded date"
    )
    return deduped_df.select(*EVENT_FIELDS, LOAD_DATE, "n_copies", "last_loaded")


def type_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's typed values and parse errors from the typed and quarantine tables."""
    raw_df = table(spark, data_dir, "app_events")
    warehouse = create_warehouse(spark)
    curation.load_typed_events(raw_df, warehouse, "events")
    schema = """
        event_id string, limits_tracking boolean, event_ts timestamp_ntz, revenue_cents long,
        problems string"""
    typed_df = warehouse.read_all(spark, schema).withColumnRenamed(
        "limits_tracking", "is_lat"
    )
    return typed_df.select(
        "event_id", LOAD_DATE, "is_lat", "event_ts", "revenue_cents", "problems"
    )


def repartition_by_business_date(
    spark: SparkSession, data_dir: str, later_from: str = RUN_DATE
) -> DataFrame:
    """Summarize each business date after loading the earlier batch once and the later one twice."""
    raw_df = table(spark, data_dir, "app_events")
    path = new_scratch_path(spark, "by-business-date")
    is_earlier = F.col(LOAD_DATE) < dates.as_run_date(later_from)
    for batch_filter in (is_earlier, ~is_earlier, ~is_earlier):
        layout.partition_by_business_date(raw_df.filter(batch_filter), path)
    return (
        tables.read_table(spark, path, f"business_date date, {LOAD_DATE} date")
        .groupBy("business_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(LOAD_DATE).alias("n_load_dates"),
            F.min(LOAD_DATE).alias("first_loaded"),
            F.max(LOAD_DATE).alias("last_loaded"),
        )
    )


def daily_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event, device and customer counts and revenue per load date and event name."""
    return events.daily_summary(table(spark, data_dir, "app_events"))


def lat_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of events with limited ad tracking per load date, app and platform."""
    return events.limited_tracking_share(table(spark, data_dir, "app_events"))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event lateness per load date, which determines the lookback window for reloads."""
    return events.lateness_distribution(table(spark, data_dir, "app_events"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event column per load date."""
    return profiling.profile_columns(table(spark, data_dir, "app_events"), EVENT_FIELDS)


def partition_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksum each load date to verify that a reload, copy or compaction preserved the data."""
    return profiling.compute_partition_checksums(
        table(spark, data_dir, "app_events"), _FIELDS_ID_FIRST
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in each app's daily volume, using the previous week as the baseline."""
    return profiling.detect_volume_anomalies(
        table(spark, data_dir, "app_events"), "app_id"
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active devices per app from stored daily HLL sketches."""
    raw_df = table(spark, data_dir, "app_events")
    path = new_scratch_path(spark, "device-sketches")
    daily_sketches_df = sketches.build_hll_sketches(raw_df, ["app_id"], "device_id")
    tables.overwrite_partitions(daily_sketches_df, path)
    stored_sketches_df = tables.read_table(spark, path, daily_sketches_df.schema)
    estimates_df = sketches.estimate_rolling_distinct(
        stored_sketches_df, ["app_id"], days=7
    )
    return estimates_df.withColumnsRenamed(
        {"on_day": "devices_1d", "in_window": "devices_7d"}
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each column's heavy hitters (frequency of 1% or more), which would cause key skew."""
    return sketches.find_heavy_hitters(
        table(spark, data_dir, "app_events"), EVENT_FIELDS
    )
