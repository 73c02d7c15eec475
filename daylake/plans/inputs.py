"""Schemas and helpers for the plans' input tables, exported to ``<data_dir>/<name>.parquet``."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.jobs.feeds import RUN_SCHEMA
from daylake.operators.inventory import build_inventory
from daylake.runtime import new_scratch_path
from daylake.schemas import LOAD_DATE, RAW_EVENT_SCHEMA, SOURCE_FILE
from daylake.sources import folders, tables
from daylake.sources.api import RecordedApi
from daylake.sources.landing import LandingZone
from daylake.sources.object_store import ObjectStore
from daylake.sources.warehouse import Warehouse

# Defaults for the run date that plans simulate and the first load date that they reprocess.
RUN_DATE = "08/01/2022"
REPROCESS_FROM = "01/01/2022"

TABLES = {
    "app_events": RAW_EVENT_SCHEMA,
    "event_files": "file_id long, extract_day date, landed_at timestamp_ntz, body string",
    "invoice_files": """
        file_id long, store string, extract_day date, landed_at timestamp_ntz, body string""",
    "extract_runs": RUN_SCHEMA,
    "extract_requests": """
        request_id long, requested_at timestamp_ntz, bucket string, file_path string,
        api_url string""",
    "api_responses": "url string, attempt int, http_status int, latency_ms int, body binary",
    "lake_objects": "object_key string, bucket string, modified_at timestamp_ntz, content binary",
    "copy_requests": """
        copy_id long, requested_at timestamp_ntz, src_bucket string, src_key string,
        dst_bucket string, dst_key string""",
    "manifests": "env string, body string",
    "document_versions": """
        version_id long, collection_name string, document_id long, written_at timestamp_ntz,
        exported_at timestamp_ntz, body string""",
    "step_submissions": """
        step_id long, run_id long, step_no int, step_name string, cluster_name string,
        action_on_failure string, args array<string>, submitted_at timestamp_ntz""",
    "step_polls": """
        poll_id long, step_id long, observed_at timestamp_ntz, state string,
        started_at timestamp_ntz, ended_at timestamp_ntz, failure_details string""",
    "trusted_rules": "job_id string, rule_name string, sql_condition string",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_step_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``step_submissions`` and ``step_polls`` tables."""
    return table(spark, data_dir, "step_submissions"), table(
        spark, data_dir, "step_polls"
    )


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory of the exported object store."""
    return build_inventory(table(spark, data_dir, "lake_objects"))


def load_recorded_api(spark: SparkSession, data_dir: str, **limits) -> RecordedApi:
    """Return an API client that replays recorded responses without making network calls."""
    return RecordedApi(table(spark, data_dir, "api_responses"), **limits)


def as_requests(requests_df: DataFrame) -> DataFrame:
    """Rename exported request columns to match the extractor's schema."""
    return requests_df.withColumnsRenamed({"api_url": "url", "file_path": "object_key"})


def as_files(files_df: DataFrame, extension: str) -> DataFrame:
    """Add the source file name and rename ``extract_day`` to match the load jobs' schema."""
    named_files_df = files_df.withColumn(
        SOURCE_FILE, F.concat("file_id", F.lit(f".{extension}"))
    )
    return named_files_df.withColumnRenamed("extract_day", LOAD_DATE)


def parse_file_id(file_name: Column | str) -> Column:
    """Extract the file ID from a file name generated by :func:`as_files`."""
    return F.substring_index(file_name, ".", 1).cast("long").alias("file_id")


def create_landing_zone(spark: SparkSession) -> LandingZone:
    """Create an empty landing zone that uses one directory per day."""
    return LandingZone(
        spark, folders.create(spark, new_scratch_path(spark, "landing")) + "/{day}"
    )


def land_files(files_df: DataFrame, extension: str) -> LandingZone:
    """Write the exported files byte for byte to a new landing zone and return it."""
    zone = create_landing_zone(files_df.sparkSession)
    zone.land(as_files(files_df, extension), LOAD_DATE, F.col(SOURCE_FILE), "body")
    return zone


def list_extract_days(files_df: DataFrame) -> list[date]:
    """Return the distinct extract dates of the exported files."""
    return tables.collect_distinct_dates(files_df, "extract_day")


def create_object_store(spark: SparkSession) -> ObjectStore:
    """Create an empty object store at a scratch path."""
    return ObjectStore.at(spark, new_scratch_path(spark, "store"))


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse at a scratch path."""
    return Warehouse(new_scratch_path(spark, "warehouse"))
