"""Shared helpers for running streaming queries and persisting micro-batch output."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from daylake.operators.keyed import latest_per_key
from daylake.runtime import batched_listing, settings, task_count, temporary_scratch
from daylake.sources import tables

BATCH = "batch"

_SLOT = "turn"
_LEVEL = "level"
_BATCH_TIME = "_batch_time"

# State is unbounded without a watermark, so keep it on disk and use changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from ``checkpoint``.

    By default, block until all available data is processed, which suits scheduled jobs. With a
    trigger interval such as ``every="1 minute"``, return the running query without blocking.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    with settings(spark, _STATE_DEFAULTS, only_unset=True), batched_listing(spark):
        # State partitions are never coalesced as in a batch job, and each adds per-batch overhead.
        with settings(spark, {"spark.sql.shuffle.partitions": task_count(spark)}):
            query = writer.start()
        if not every:
            query.awaitTermination()
    return query


def run_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run an update-mode query that calls ``batch_handler`` with each micro-batch and its ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return run_stream(stream_df.sparkSession, writer, checkpoint, every)


def group_with_batch_time(stream_df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys``, adding the batch timestamp that :func:`first_seen_in_this_batch` needs."""
    return stream_df.withColumn(_BATCH_TIME, F.current_timestamp()).groupBy(*keys)


def first_seen_in_this_batch(condition: Column | None = None) -> Column:
    """Return an aggregate that is true if a key first matched ``condition`` in this batch.

    All rows in a batch share one timestamp, which is checkpointed and reused on replay. Filtering
    an update-mode aggregation on this emits each key once. Unlike ``dropDuplicates``, it can choose
    which row of the batch to keep, and it partially aggregates hot keys before the shuffle.
    """
    seen_at = (
        F.col(_BATCH_TIME)
        if condition is None
        else F.when(condition, F.col(_BATCH_TIME))
    )
    # Check both min and max, as the clock may have moved backwards since an earlier batch.
    now = F.current_timestamp()
    return F.min(seen_at).eqNullSafe(now) & F.max(seen_at).eqNullSafe(now)


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by micro-batch ID, so that replaying a batch is idempotent."""

    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the partition for ``batch_id``."""
        tables.overwrite_partitions(
            df.withColumn(BATCH, F.lit(batch_id)), self.path, BATCH
        )

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        df = tables.read_table(spark, self.path, f"{self.schema}, {BATCH} long")
        return (df if before is None else df.filter(F.col(BATCH) < before)).drop(BATCH)


@dataclass(frozen=True)
class RollingTable:
    """A small table where each micro-batch derives a new snapshot from the previous one.

    Writes alternate between two partitions, so snapshots do not accumulate and a replayed batch
    can still read the snapshot it started from.
    """

    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the snapshot for ``batch_id``."""
        metadata_cols = {
            BATCH: F.lit(batch_id).cast("long"),
            _SLOT: F.lit(batch_id % 2),
        }
        tables.overwrite_partitions(df.withColumns(metadata_cols), self.path, _SLOT)

    def read(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """Read the snapshot for ``batch_id``, or the latest snapshot by default."""
        snapshots_df = tables.read_table(
            spark, self.path, f"{self.schema}, {BATCH} long, {_SLOT} int"
        )
        if batch_id is None:
            batch_id = snapshots_df.select(F.max(BATCH)).first()[0] or 0
        is_requested_batch = (F.col(_SLOT) == batch_id % 2) & (F.col(BATCH) == batch_id)
        return snapshots_df.filter(is_requested_batch).drop(BATCH, _SLOT)


@dataclass(frozen=True)
class LayeredTable:
    """A merge-on-read table that keeps the latest row per key according to ``order``.

    Each batch is written as its own layer, so upsert cost scales with batch size, not table size.
    Every ``fan_in`` layers in a level are compacted into one layer of the next level, and their
    partitions are then reused. Each row is rewritten once per level, and a replayed batch only
    repeats its own writes. Layers are numbered by batch ID, so only one stream may write the table.
    """

    path: str
    schema: str
    keys: Sequence[str]
    order: Sequence[str]
    fan_in: int = 16

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, compacting any levels that become full."""
        level, layer = 0, batch_id
        while True:
            layer, slot = divmod(layer, self.fan_in)
            level_path = f"{self.path}/{_LEVEL}={level}"
            tables.overwrite_partitions(
                self._latest(df).withColumn(_SLOT, F.lit(slot)), level_path, _SLOT
            )
            if slot < self.fan_in - 1:
                return
            df = tables.read_table(df.sparkSession, level_path, self.schema)
            level = level + 1

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(tables.read_table(spark, self.path, self.schema))

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df.drop(_LEVEL, _SLOT), self.keys, self.order)
