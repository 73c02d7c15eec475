"""Write large numbers of small partitions, such as daily partitions for thousands of feeds.

Spark's writer stages every partition, and the driver then moves them into place sequentially.
That commit step is needed to replace files, but a new single-file partition can skip it.
"""

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from daylake.sources import folders, tables
from daylake.workers import files, partitions

# Metadata key Spark reads for types it cannot infer from the Parquet schema, such as variants.
_SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"


def overwrite_small_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Like ``tables.overwrite_partitions``, for partitions that each fit in task memory.

    Tasks write each new partition directly and atomically as one Snappy-compressed file. Spark's
    writer is the fallback for partitions that already contain files, and for file systems that
    only Spark can access. The partition columns ``by`` must be strings or dates.
    """
    root = folders.qualify_path(df.sparkSession, path)
    file_name = f"part-{uuid.uuid4().hex}.parquet"
    metadata = {_SPARK_SCHEMA_KEY: df.drop(*by).schema.json()}
    # Use positional aliases, since mapInArrow would treat a dotted column name as a nested field.
    column_names = df.columns
    aliases = [f"_{i}" for i in range(len(df.columns))]

    def write_new_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        renamed_batches = (batch.rename_columns(column_names) for batch in batches)
        for unwritten_batch in partitions.write_missing_partitions(
            renamed_batches, root, by, file_name, metadata
        ):
            yield unwritten_batch.rename_columns(aliases)

    if files.is_supported(root):
        sorted_df = df.repartition(*by).sortWithinPartitions(*by).toDF(*aliases)
        df = sorted_df.mapInArrow(write_new_partitions, sorted_df.schema).toDF(
            *column_names
        )
    tables.overwrite_partitions(df, path, by)
