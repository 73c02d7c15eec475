"""Helpers for materializing and joining a job's intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.runtime import materialize_at, new_scratch_path, settings
from daylake.sources import folders

MAX_BROADCAST_ROWS = 1_000_000

_STAGE_DEFAULTS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # Tasks process a few megabytes at a time, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage so it survives executor loss, and return it."""
    return store_at(df, new_scratch_path(df.sparkSession, label))


def store_at(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`store`, but write to a new directory at ``path``.

    Spark cleans up the upstream shuffle files immediately instead of at a later garbage collection.
    """
    with settings(df.sparkSession, _STAGE_DEFAULTS, only_unset=True):
        return materialize_at(df, path)


def resolve_output_dir(spark: SparkSession, path: str | None, label: str) -> str:
    """Return the fully qualified path of a new output directory: ``path`` or a scratch path."""
    if path and folders.exists(spark, path):
        raise FileExistsError(path)
    return folders.qualify_path(spark, path or new_scratch_path(spark, label))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    Expects a materialized DataFrame with a few numeric columns. Larger inputs are shuffled.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
