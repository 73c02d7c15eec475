"""Plans for the datasets listed in ``manifests``: app events and document collections."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions import dates
from daylake.jobs import manifest_loads, snapshots, trusted
from daylake.operators import job_health
from daylake.operators.documents import DOCUMENT_KEY, VERSION_SCHEMA
from daylake.plans.inputs import (
    REPROCESS_FROM,
    RUN_DATE,
    create_warehouse,
    read_step_logs,
    table,
)
from daylake.runtime import new_scratch_path
from daylake.schemas import LOAD_DATE
from daylake.sources import folders
from daylake.sources.datasets import SharedSource, Sources
from daylake.sources.manifest import (
    DOCUMENT_KIND,
    NUMBER_SIGN,
    ManifestError,
    parse_manifest,
    read_manifest,
)
from daylake.sources.warehouse import TABLE

REPROCESS_UNTIL = "23/01/2022"

log = logging.getLogger(__name__)


def load_datasets(
    spark: SparkSession, data_dir: str, env: str = "prd", run_date: str = RUN_DATE
) -> DataFrame:
    """Load all datasets in a manifest and return the outcome for each."""
    manifest_path = _write_manifest_file(spark, data_dir, env)
    sources = _build_sources(spark, data_dir)
    warehouse = create_warehouse(spark)
    report_df = manifest_loads.load_datasets(
        spark, env, run_date, manifest_path, sources, warehouse
    )
    return report_df.select("name", "table_name", "outcome", LOAD_DATE, "n_rows")


def load_datasets_stop_on_failure(
    spark: SparkSession, data_dir: str, env: str = "dev", run_date: str = RUN_DATE
) -> DataFrame:
    """Load a manifest's datasets with a fail-fast job, restarting until none remain cancelled."""
    manifest_path = _write_manifest_file(spark, data_dir, env)
    sources = _build_sources(spark, data_dir)
    warehouse = create_warehouse(spark)
    progress_path = new_scratch_path(spark, "progress")
    while True:
        status_df = manifest_loads.load_until_failure(
            spark, env, run_date, manifest_path, sources, warehouse, progress_path
        )
        if status_df.filter(F.col("outcome") == "cancelled").isEmpty():
            return status_df.select(
                "name", "table_name", "pass_no", "n_cancelled", "outcome", "n_rows"
            )


def apply_trusted_rules(
    spark: SparkSession, data_dir: str, env: str = "prd", run_date: str = RUN_DATE
) -> DataFrame:
    """Apply each job's ``trusted_rules`` to its dataset and report how the rows are routed."""
    manifest_path = _write_manifest_file(spark, data_dir, env)
    sources = _build_sources(spark, data_dir)
    rules = trusted.RuleBook.from_table(table(spark, data_dir, "trusted_rules"))
    return trusted.promote_datasets(
        spark, env, run_date, manifest_path, sources, rules, create_warehouse(spark)
    )


def load_document_snapshots(
    spark: SparkSession, data_dir: str, env: str = "prd", run_date: str = RUN_DATE
) -> DataFrame:
    """Snapshot a manifest's collections into trusted tables and return the stored documents."""
    versions_df = table(spark, data_dir, "document_versions")
    warehouse = create_warehouse(spark)
    manifest_path = _write_manifest_file(spark, data_dir, env)
    snapshots.load_snapshots(versions_df, env, run_date, manifest_path, warehouse)
    snapshots_df = warehouse.read_all(spark, VERSION_SCHEMA)
    table_name = F.regexp_replace(TABLE, f"{NUMBER_SIGN}[0-9]+$", "").alias(TABLE)
    return snapshots_df.select(
        *DOCUMENT_KEY, table_name, "version_id", "body", LOAD_DATE
    )


def reprocess_document_snapshots(
    spark: SparkSession,
    data_dir: str,
    first_day: str = REPROCESS_FROM,
    last_day: str = REPROCESS_UNTIL,
) -> DataFrame:
    """Rebuild snapshots for a date range and return their sizes per collection and load date."""
    versions_df = table(spark, data_dir, "document_versions")
    warehouse = create_warehouse(spark)
    snapshots.reprocess_snapshots(versions_df, first_day, last_day, warehouse)
    return (
        warehouse.read_all(spark, VERSION_SCHEMA)
        .groupBy("collection_name", LOAD_DATE)
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if(dates.business_date("written_at") == F.col(LOAD_DATE)).alias(
                "n_written"
            ),
            F.sum(F.octet_length("body")).alias("body_bytes"),
        )
    )


def dataset_freshness(
    spark: SparkSession, data_dir: str, env: str = "prd"
) -> DataFrame:
    """Return the freshness lag in days for each dataset in a manifest."""
    manifest = read_manifest(spark, _write_manifest_file(spark, data_dir, env), env)
    return job_health.check_freshness(manifest, *read_step_logs(spark, data_dir))


def _write_manifest_file(spark: SparkSession, data_dir: str, env: str) -> str:
    """Write the manifest for ``env`` (empty if missing or malformed) and return its path."""
    manifest_row = (
        table(spark, data_dir, "manifests").filter(F.col("env") == env).first()
    )
    manifest_json = manifest_row.body if manifest_row else ""
    try:
        parse_manifest(manifest_json)
    except ManifestError as error:
        log.warning("no datasets for %s: %s", env, error)
        manifest_json = "{}"
    path = f"{new_scratch_path(spark, 'manifest')}/{env}.json"
    folders.create_text_file(spark, path, manifest_json)
    return path


def _build_sources(spark: SparkSession, data_dir: str) -> Sources:
    document_source = SharedSource(
        table(spark, data_dir, "document_versions"), "collection_name"
    )
    event_source = SharedSource(table(spark, data_dir, "app_events"), "app_id")
    return Sources(default=event_source, by_kind={DOCUMENT_KIND: document_source})
