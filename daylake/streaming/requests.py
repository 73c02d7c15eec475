"""Run the extractor as a service over a stream of requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daylake.jobs.extractor import land_new_targets
from daylake.operators.extracts import check_requests
from daylake.runtime import as_struct, materialize
from daylake.schemas import OBJECT_COLUMNS
from daylake.sources import folders, tables
from daylake.sources.api import Api
from daylake.sources.object_store import ObjectStore
from daylake.streaming.batches import BatchTable, run_batches

_RECEIPT_SCHEMA = (
    "request_id long, bucket string, object_key string, outcome string, error string, "
    "n_bytes long, sha256 string"
)


def process_requests(
    requests_df: DataFrame,
    api: Api,
    store: ObjectStore,
    receipts_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Land each target once, from its first successful request, and write a receipt per request.

    Targets that already exist in the store are skipped. Each batch checks only its own targets
    and persists the result before writing any objects. A replay reuses that result, so it leaves
    the objects it already wrote unchanged and produces the same receipts.
    """
    receipts_table = BatchTable(receipts_path, _RECEIPT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(check_requests(batch_df), "requests")
        existing_targets_df = _find_existing_targets(
            validated_df, store, f"{receipts_path}/_taken/{batch_id}"
        )
        results_df = land_new_targets(validated_df, api, store, existing_targets_df)
        receipts_table.write(
            results_df.select(as_struct(_RECEIPT_SCHEMA).names), batch_id
        )

    return run_batches(requests_df, process_batch, checkpoint, every)


def read_request_receipts(spark: SparkSession, receipts_path: str) -> DataFrame:
    """Read all receipts, each with an outcome of ``landed``, ``failed`` or ``exists``."""
    return BatchTable(receipts_path, _RECEIPT_SCHEMA).read(spark)


def _find_existing_targets(
    requests_df: DataFrame, store: ObjectStore, snapshot_path: str
) -> DataFrame:
    spark = requests_df.sparkSession
    if not folders.exists(spark, f"{snapshot_path}/complete"):
        existing_targets_df = store.existing(requests_df.filter("error IS NULL"))
        existing_targets_df.write.mode("append").parquet(f"{snapshot_path}/targets")
        folders.create_text_file(spark, f"{snapshot_path}/complete", "")
    return tables.read_table(
        spark, f"{snapshot_path}/targets", requests_df.select(*OBJECT_COLUMNS).schema
    )
