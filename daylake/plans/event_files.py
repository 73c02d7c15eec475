"""Plans for ``event_files``, the CSV extracts of the app-event feed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions import dates
from daylake.jobs import backfills, curation, daily_loads
from daylake.operators import csv_files
from daylake.plans import inputs
from daylake.plans.inputs import REPROCESS_FROM, RUN_DATE, table
from daylake.runtime import new_scratch_path, create_small_df
from daylake.schemas import (
    EVENT_FIELDS,
    EVENT_SCHEMA,
    LAT_SCHEMA,
    LOAD_DATE,
    RAW_EVENT_SCHEMA,
    SOURCE_FILE,
)
from daylake.sources import readers, tables


def scan_csv_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first field of each CSV record as ``is_lat`` using a single-column schema."""
    files_df = table(spark, data_dir, "event_files")
    paths = map(
        inputs.land_files(files_df, "csv").path, inputs.list_extract_days(files_df)
    )
    file_id = inputs.parse_file_id("_metadata.file_name")
    return readers.scan_csv_lines(spark, list(paths), LAT_SCHEMA, file_id).select(
        "file_id", "is_lat"
    )


def ingest_csv_daily(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Run every daily load, rerun the one for ``run_date`` and return the raw table."""
    files_df = table(spark, data_dir, "event_files")
    path = new_scratch_path(spark, "events")
    template = inputs.land_files(files_df, "csv").template
    run_dates = [day + timedelta(days=1) for day in inputs.list_extract_days(files_df)]
    daily_loads.ingest_csv_daily(
        spark, template, path, run_dates, EVENT_SCHEMA, merge_small_files=True
    )
    daily_loads.ingest_csv_daily(spark, template, path, run_date, EVENT_SCHEMA)
    return tables.read_table(spark, path, RAW_EVENT_SCHEMA)


def overwrite_partitions(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return the raw table after reloading one partition and applying an empty overwrite."""
    raw_df = table(spark, data_dir, "app_events")
    path = new_scratch_path(spark, "events")
    tables.write_partitioned(raw_df, path)
    files_df = table(spark, data_dir, "event_files")
    zone = inputs.land_files(
        files_df.filter(F.col("extract_day") == dates.get_load_date(run_date)), "csv"
    )
    daily_loads.ingest_csv_daily(
        spark, zone.template, path, run_date, EVENT_SCHEMA, every_line=True
    )
    tables.overwrite_partitions(create_small_df(spark, [], RAW_EVENT_SCHEMA), path)
    return tables.read_table(spark, path, RAW_EVENT_SCHEMA)


def backfill(
    spark: SparkSession, data_dir: str, first_day: str = REPROCESS_FROM
) -> DataFrame:
    """Backfill the raw table from the CSV files and return daily row counts before and after."""
    files_df = table(spark, data_dir, "event_files")
    path = new_scratch_path(spark, "events")
    tables.write_partitioned(table(spark, data_dir, "app_events"), path)
    counts_before = tables.count_rows_per_day(spark, path)
    last_day = max(inputs.list_extract_days(files_df), default=date.min)
    template = inputs.land_files(files_df, "csv").template
    job_args = (spark, "csv", template, path, first_day, last_day, EVENT_SCHEMA)
    report_df = backfills.backfill(*job_args, merge_small_files=True, every_line=True)
    counts = [
        (day, counts_before.get(day), n)
        for day, n in tables.count_rows_per_day(spark, path).items()
    ]
    return (
        create_small_df(spark, counts, f"{LOAD_DATE} date, n_before long, n_rows long")
        .join(
            report_df.select(LOAD_DATE, F.col("n_rows").alias("n_loaded")),
            LOAD_DATE,
            "full",
        )
        .select(LOAD_DATE, "n_before", "n_loaded", "n_rows")
        .fillna(0)
    )


def reload_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload days with files that landed after their run date and return old and new row counts."""
    files_df = inputs.as_files(table(spark, data_dir, "event_files"), "csv")
    zone = inputs.create_landing_zone(spark)
    load_dates = tables.collect_distinct_dates(files_df)
    path = new_scratch_path(spark, "events")
    progress_path = new_scratch_path(spark, "progress")
    date_range = min(load_dates, default=date.max), max(load_dates, default=date.min)

    def land_and_reload(batch_df: DataFrame) -> DataFrame:
        zone.land(batch_df, LOAD_DATE, F.col(SOURCE_FILE), "body")
        job_args = (
            spark,
            "csv",
            zone.template,
            path,
            *date_range,
            EVENT_SCHEMA,
            progress_path,
        )
        return backfills.reload_changed_days(*job_args, merge_small_files=True)

    is_late = dates.business_date("landed_at") > F.date_add(LOAD_DATE, 1)
    initial_report_df = land_and_reload(files_df.filter(~is_late))
    counts_before_df = initial_report_df.select(
        LOAD_DATE, F.col("n_rows").alias("n_before")
    )
    reload_report_df = land_and_reload(files_df.filter(is_late)).join(
        counts_before_df, LOAD_DATE, "left"
    )
    return reload_report_df.select(LOAD_DATE, "n_files", "n_before", "n_rows").fillna(0)


def validate_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file's header lists the event fields in the expected order."""
    files_df = table(spark, data_dir, "event_files").select("file_id", "body")
    return csv_files.check_headers(files_df, EVENT_FIELDS)


def load_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table, mapping columns by header name and preserving quoted line breaks."""
    path = new_scratch_path(spark, "events")
    quarantine_path = new_scratch_path(spark, "quarantine")
    files_df = _read_landed_files(spark, data_dir)
    curation.load_csv_by_header(
        files_df, EVENT_FIELDS, "event_id", path, quarantine_path
    )
    loaded_df = tables.read_table(
        spark, path, f"{SOURCE_FILE} string, {RAW_EVENT_SCHEMA}"
    )
    return loaded_df.select(inputs.parse_file_id(SOURCE_FILE), *EVENT_FIELDS, LOAD_DATE)


def quarantine_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file counts of loaded records and of quarantined records by reject reason."""
    warehouse = inputs.create_warehouse(spark)
    reason = F.col("reason")
    curation.load_valid_csv_lines(
        _read_landed_files(spark, data_dir), EVENT_SCHEMA, warehouse, "events"
    )
    outcome_counts_df = (
        warehouse.read_all(spark, f"{SOURCE_FILE} string, reason string")
        .groupBy(inputs.parse_file_id(SOURCE_FILE))
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(reason.isNull()).alias("n_loaded"),
            *(
                F.count_if(reason == name).alias(f"n_{name}")
                for name in csv_files.REJECT_REASONS
            ),
        )
    )
    file_ids_df = table(spark, data_dir, "event_files").select("file_id")
    return file_ids_df.join(outcome_counts_df, "file_id", "left").fillna(0)


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files_df = table(spark, data_dir, "event_files")
    return tables.rebalance(
        inputs.land_files(files_df, "csv").whole_files(
            inputs.list_extract_days(files_df)
        )
    )
