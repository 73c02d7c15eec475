"""Plans over the JSON extracts of the invoice feed, ``invoice_files``."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions import dates, variants
from daylake.functions.amounts import parse_json_cents
from daylake.functions.variants import as_text, column_as_variant
from daylake.jobs import backfills, curation, daily_loads, trusted
from daylake.operators import invoices, json_files
from daylake.operators.rules import INVOICE_RULES
from daylake.plans import inputs
from daylake.plans.inputs import REPROCESS_FROM, RUN_DATE, table
from daylake.runtime import new_scratch_path, create_small_df
from daylake.schemas import INVOICE_SCHEMA, LOAD_DATE, SOURCE_FILE
from daylake.sources import readers, tables
from daylake.sources.drifted import read_with_merged_schema
from daylake.sources.landing import file_name
from daylake.sources.merge import COHORT


def scan_json_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all deliveries with schema inference, emitting one row for each corrupt file."""
    files = table(spark, data_dir, "invoice_files")
    paths = map(inputs.land_files(files, "json").path, inputs.list_extract_days(files))
    records = readers.scan_json_multiline(spark, list(paths))
    text_columns = ("invoice_id", "access_key", "issued_at")
    return records.select(
        inputs.parse_file_id(file_name("path")),
        F.isnotnull(readers.CORRUPT_RECORD).alias("is_corrupt"),
        *(
            as_text(column_as_variant(records, name)).alias(name)
            for name in text_columns
        ),
        as_text(column_as_variant(records, "customer"), "$.tier").alias(
            "customer_tier"
        ),
        variants.length(column_as_variant(records, "items")).alias("n_items"),
        variants.length(column_as_variant(records, "data")).alias("n_wrapped"),
    )


def ingest_json_daily(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Run every daily load, rerun ``run_date``, and return the invoices in the raw table."""
    files = table(spark, data_dir, "invoice_files")
    path = new_scratch_path(spark, "invoices")
    template = inputs.land_files(invoices.latest_deliveries(files), "json").template
    run_dates = [day + timedelta(days=1) for day in inputs.list_extract_days(files)]
    daily_loads.ingest_json_daily(
        spark, template, path, run_dates, merge_small_files=True
    )
    daily_loads.ingest_json_daily(spark, template, path, run_date)
    raw = read_with_merged_schema(spark, path)
    return raw.select(
        LOAD_DATE,
        *(
            as_text(column_as_variant(raw, name)).alias(name)
            for name in ("invoice_id", "status")
        ),
        as_text(column_as_variant(raw, "customer"), "$.id").alias("customer_id"),
        parse_json_cents(column_as_variant(raw, "total")).alias("total_cents"),
        variants.length(column_as_variant(raw, "items")).alias("n_items"),
    )


def read_drifted_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice fields affected by schema drift across daily partitions."""
    path = new_scratch_path(spark, "invoices")
    daily_loads.load_json_files(_get_latest_files(spark, data_dir), path)
    raw = read_with_merged_schema(spark, path)
    return raw.select(
        LOAD_DATE,
        *(
            as_text(column_as_variant(raw, name)).alias(name)
            for name in ("invoice_id", "channel", "coupon")
        ),
        *(
            parse_json_cents(column_as_variant(raw, name)).alias(f"{name}_cents")
            for name in ("discount", "total")
        ),
    )


def resume_invoice_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: str = REPROCESS_FROM,
    stop_after: str = RUN_DATE,
) -> DataFrame:
    """Stop a backfill partway, resume it, and return the load statistics for each day."""
    files = table(spark, data_dir, "invoice_files")
    path = new_scratch_path(spark, "invoices")
    progress_path = new_scratch_path(spark, "progress")
    template = inputs.land_files(invoices.latest_deliveries(files), "json").template
    last_day = max(inputs.list_extract_days(files), default=date.min)

    def run_backfill(stop_date: date | None) -> DataFrame:
        return backfills.resumable_backfill(
            spark,
            "json",
            template,
            path,
            first_day,
            last_day,
            INVOICE_SCHEMA,
            progress_path,
            stop_after=stop_date,
            merge_small_files=True,
        )

    run_backfill(dates.as_run_date(stop_after))
    daily_stats = run_backfill(None).select(
        LOAD_DATE, "pass_no", "n_files", "n_malformed"
    )
    return daily_stats.join(
        _count_stored_rows(spark, path, "n_rows"), LOAD_DATE, "left"
    ).fillna(0)


def guarded_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first deliveries, reload from the latest ones, and return each day's outcome."""
    path = new_scratch_path(spark, "invoices")
    rejects_path = new_scratch_path(spark, "rejects")
    first_deliveries = invoices.first_deliveries(
        table(spark, data_dir, "invoice_files")
    )
    daily_loads.load_json_files(
        inputs.as_files(first_deliveries, "json"), path, INVOICE_SCHEMA
    )
    counts_before = _count_stored_rows(spark, path, "n_before")
    latest_files = _get_latest_files(spark, data_dir)
    return (
        daily_loads.reload_valid_days(
            latest_files, path, INVOICE_SCHEMA, rejects_path=rejects_path
        )
        .select(LOAD_DATE, "outcome", "n_malformed")
        .join(counts_before, LOAD_DATE, "left")
        .join(_count_stored_rows(spark, path, "n_rows"), LOAD_DATE, "left")
        .fillna(0)
    )


def upsert_invoices(
    spark: SparkSession, data_dir: str, later_from: str = RUN_DATE
) -> DataFrame:
    """Upsert invoices in two batches, replay the first, and return each invoice's latest state."""
    latest_deliveries = invoices.latest_deliveries(
        table(spark, data_dir, "invoice_files")
    )
    path = new_scratch_path(spark, "invoices")
    quarantine_path = new_scratch_path(spark, "quarantine")
    is_before_cutoff = F.col("extract_day") < dates.as_run_date(later_from)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff, is_before_cutoff):
        curation.upsert_invoices(
            latest_deliveries.filter(batch_filter), path, quarantine_path
        )
    schema = """
        invoice_id string, store string, status string, total_cents long, first_day date,
        last_day date"""
    return tables.read_table(spark, path, schema).drop(COHORT)


def invoices_raw_to_trusted(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return the trusted invoices for one run date: typed, validated and deduplicated."""
    raw_path, trusted_path, rejects_path = (
        new_scratch_path(spark, name) for name in ("raw", "trusted", "rejects")
    )
    daily_loads.load_json_files(
        _get_latest_files(spark, data_dir), raw_path, INVOICE_SCHEMA
    )
    trusted.promote_day(
        spark, raw_path, trusted_path, rejects_path, run_date, INVOICE_RULES
    )
    raw_schema = (
        f"{INVOICE_SCHEMA}, record_no int, {SOURCE_FILE} string, {LOAD_DATE} date"
    )
    empty_trusted_df, _ = INVOICE_RULES.apply(create_small_df(spark, [], raw_schema))
    trusted_df = tables.read_table(spark, trusted_path, empty_trusted_df.schema)
    return trusted_df.withColumn("n_items", F.array_size("items")).drop("items")


def validate_json_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's JSON shape and how many records a standard load would drop."""
    files = inputs.as_files(table(spark, data_dir, "invoice_files"), "json")
    report = curation.validate_json_files(
        files, "invoice_id", new_scratch_path(spark, "quarantine")
    )
    return report.select("file_id", "shape", "n_records", "n_lost", "n_without_id")


def recover_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the invoices that the daily load misses in envelope and JSON Lines files."""
    path = new_scratch_path(spark, "recovered")
    files = _get_latest_files(spark, data_dir).select(
        "file_id", "store", LOAD_DATE, "body"
    )
    curation.recover_json_records(files, path)
    variants.allow_duplicate_keys(spark)
    schema = (
        f"file_id long, record_no int, shape string, record string, {LOAD_DATE} date"
    )
    return (
        tables.read_table(spark, path, schema)
        .withColumn(
            "invoice", F.from_json("record", "invoice_id string, total variant")
        )
        .select(
            "*",
            "invoice.invoice_id",
            parse_json_cents("invoice.total").alias("total_cents"),
        )
        .drop("record", "invoice")
    )


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report day-to-day changes in invoice fields and their types."""
    return json_files.detect_schema_drift(_get_latest_files(spark, data_dir))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each redelivered file changes against the one it overwrites."""
    return invoices.redelivery_diff(table(spark, data_dir, "invoice_files"))


def daily_invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for the invoice load per day and store."""
    latest_deliveries = invoices.latest_deliveries(
        table(spark, data_dir, "invoice_files")
    )
    return invoices.control_totals(latest_deliveries)


def flatten_invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten invoice line items into a partitioned table and read it back."""
    latest_deliveries = invoices.latest_deliveries(
        table(spark, data_dir, "invoice_files")
    )
    items = invoices.flatten_items(tables.rebalance(latest_deliveries, "extract_day"))
    path = new_scratch_path(spark, "invoice-items")
    tables.overwrite_partitions(items, path)
    return tables.read_table(spark, path, items.schema).select(items.columns)


def _get_latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_deliveries = invoices.latest_deliveries(
        table(spark, data_dir, "invoice_files")
    )
    return inputs.as_files(latest_deliveries, "json")


def _count_stored_rows(spark: SparkSession, path: str, name: str) -> DataFrame:
    counts = tables.count_rows_per_day(spark, path).items()
    return create_small_df(spark, counts, f"{LOAD_DATE} date, {name} long")
