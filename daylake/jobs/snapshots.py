"""Jobs that write daily snapshots of the document store."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.functions.dates import as_run_date, days_between
from daylake.jobs.manifest_loads import DatasetLoader
from daylake.operators import documents
from daylake.sources.datasets import SharedSource, Sources
from daylake.sources.manifest import DOCUMENT_KIND, read_manifest
from daylake.sources.warehouse import TABLE, Warehouse


def load_snapshots(
    versions: DataFrame,
    env: str,
    run_date: date | str,
    manifest_path: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Write each collection in a manifest to its table, as of the end of the run date."""
    spark = versions.sparkSession
    day = as_run_date(run_date)
    manifest = read_manifest(spark, manifest_path, env)
    collections = [dataset for dataset in manifest if dataset.kind == DOCUMENT_KIND]
    source = SharedSource(documents.snapshot(versions, day), "collection_name")
    loader = DatasetLoader(spark, day, Sources(source), warehouse)
    return loader.report(loader.load_all(collections))


def reprocess_snapshots(
    versions: DataFrame,
    first_day: date | str,
    last_day: date | str,
    warehouse: Warehouse,
) -> None:
    """Rebuild snapshots for a date range, one table per collection, leaving other dates unchanged.

    If a collection has no documents on a date in the range, its rows for that date are deleted.
    """
    table = F.concat("collection_name", F.lit("_trusted"))
    names = [name for (name,) in versions.select(table).distinct().collect()]
    snapshots = documents.daily_snapshots(
        versions, as_run_date(first_day), as_run_date(last_day)
    )
    warehouse.rebuild_days(
        snapshots.withColumn(TABLE, table), names, days_between(first_day, last_day)
    )
