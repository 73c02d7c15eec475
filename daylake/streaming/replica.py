"""Maintain a replica of the document store from its change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daylake.operators import documents
from daylake.streaming.batches import LayeredTable, run_batches


def replicate_documents(
    versions: DataFrame, table_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each batch of changes into the table read by :func:`read_current_documents`.

    Changes may be duplicated or arrive out of order. Deletes are retained as tombstones (rows
    without a body), so a late-arriving older write cannot restore a deleted document.
    """
    changes_df = versions.select(*documents.VERSION_COLUMNS)
    return run_batches(changes_df, _replica_table(table_path).write, checkpoint, every)


def read_current_documents(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the latest version of each document, excluding deleted documents."""
    return documents.drop_deleted(_replica_table(table_path).read(spark))


def _replica_table(path: str) -> LayeredTable:
    return LayeredTable(
        path, documents.VERSION_SCHEMA, documents.DOCUMENT_KEY, documents.VERSION_ORDER
    )
