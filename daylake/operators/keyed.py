"""Per-key deduplication and join helpers that tolerate data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.functions.text import ColumnOrName
from daylake.runtime import materialize, task_count


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ``order``, with any additional per-key ``aggregates``.

    Uses an aggregation instead of a ranking window, so each task reduces its share of a hot key
    to one row before the shuffle.
    """
    return _select_row_per_key(df, keys, order, F.min_by, aggregates)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order``; see :func:`earliest_per_key`."""
    return _select_row_per_key(df, keys, order, F.max_by, aggregates)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key, splitting hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle, which is not the case when ``lookup_df`` was just grouped by the same keys. Null-safe
    equality gives the join its own partitioning, so the split applies. Spark still broadcasts
    ``lookup_df`` if its measured size is small. Null keys match each other.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join narrow rows to wide ones, such as bodies, using a salted :func:`lookup`.

    AQE measures a join's inputs, so it would not split a hot key that is large only in the output.
    The most frequent keys, at most one per task, are salted across the tasks, and their rows in
    ``lookup_df`` are replicated for each salt. Any other key is too rare to overload a task.
    """
    n_tasks = task_count(df.sparkSession)
    frequent_keys = (
        df.dropna(subset=key).groupBy(key).count().filter(F.col("count") > n_tasks)
    )
    hot_keys = [
        row[key] for row in frequent_keys.orderBy(F.desc("count")).take(n_tasks)
    ]
    if not hot_keys:
        return lookup(df, lookup_df, [key])
    n_salts = F.when(F.col(key).isin(hot_keys), n_tasks).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), n_salts))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return lookup(salted, replicated, [key, "_salt"]).drop("_salt")


def with_exists_flag(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Flag whether each row's key exists in ``lookup_df``, which must have one row per key."""
    existing_keys = lookup_df.select(*keys, F.lit(True).alias(flag_column))
    return lookup(df, existing_keys, keys).withColumn(
        flag_column, F.isnotnull(flag_column)
    )


def filter_by_ids(df: DataFrame, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the rows of ``df``, typically wide ones, whose unique id occurs in ``ids_df``.

    The ids are materialized first, so Spark knows their actual size. If they fit the broadcast
    threshold the rows are filtered without a shuffle; otherwise they are shuffled by id.
    """
    return df.join(materialize(ids_df.select(id_column), "ids"), id_column, "left_semi")


def rename_key_columns(
    df: DataFrame, old_names: Sequence[str], new_names: Sequence[str]
) -> DataFrame:
    """Rename a composite key, for example from object columns to copy source columns."""
    return df.withColumnsRenamed(dict(zip(old_names, new_names, strict=True)))


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_func: Callable[[Column, Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    row = F.struct(*(name for name in df.columns if name not in keys))
    grouped = df.groupBy(*keys).agg(
        agg_func(row, F.struct(*order)).alias("_row"), *aggregates
    )
    return grouped.select(
        *("_row.*" if name == "_row" else name for name in grouped.columns)
    )
