"""Upsert batches into keyed tables stored as plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.operators.keyed import latest_per_key, lookup
from daylake.runtime import materialize, temporary_scratch
from daylake.sources import tables

COHORT = "cohort"


def merge_into(
    batch_df: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[str],
    cohort: Column,
    keep_least: Sequence[str] = (),
) -> None:
    """Upsert a batch into a table, keeping the latest row per key according to ``order``.

    The ``keep_least`` columns retain the minimum value seen for each key. Batches can be merged
    in any order, and the merge is idempotent: replaying a batch writes nothing.

    The ``cohort`` date permanently assigns a key to a partition on insert, so updating recent
    rows does not rewrite historical partitions. The full-table scan reads only the key, order
    and ``keep_least`` columns, and shuffles them only if the batch is too large to broadcast.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        min_aliases = {f"_least_{name}": name for name in keep_least}
        min_exprs = [F.min(name).alias(alias) for alias, name in min_aliases.items()]
        latest_df = latest_per_key(df, keys, order, *min_exprs)
        return latest_df.drop(*keep_least).withColumnsRenamed(min_aliases)

    spark = batch_df.sparkSession
    tables.recover_rewrites(spark, path)
    source_df = deduplicate(batch_df).withColumn(COHORT, cohort)
    target_df = tables.read_table(spark, path, source_df.schema)
    if target_df.isEmpty():
        tables.append(tables.rebalance(source_df, COHORT), path, COHORT)
        return

    target_state = F.struct(F.struct(*order).alias("_turn"), COHORT, *keep_least).alias(
        "_known"
    )
    needs_upsert = F.isnull("_known") | (F.struct(*order) > F.col("_known._turn"))
    for name in keep_least:
        needs_upsert |= F.col(name) < F.col("_known")[name]
    with temporary_scratch(spark):
        source_df = materialize(source_df, "batch")
        changes_df = lookup(
            source_df,
            _semi_join(target_df, source_df, keys).select(*keys, target_state),
            keys,
        )
        changes_df = changes_df.filter(needs_upsert).withColumn(
            COHORT, F.coalesce(f"_known.{COHORT}", COHORT)
        )
        changes_df = materialize(changes_df, "news")
        inserts_df = changes_df.filter(F.isnull("_known")).drop("_known")
        updates_df = changes_df.filter(F.isnotnull("_known")).drop("_known")
        if affected_cohorts := tables.collect_distinct_dates(updates_df, COHORT):
            existing_df = target_df.filter(F.col(COHORT).isin(affected_cohorts))
            unchanged_df = lookup(
                existing_df, updates_df.select(*keys), keys, "left_anti"
            )
            merged_df = deduplicate(
                _semi_join(existing_df, updates_df, keys).unionByName(updates_df)
            )
            replacement_df = unchanged_df.unionByName(
                tables.rebalance(merged_df, COHORT)
            )
            tables.rewrite_partitions(replacement_df, path, COHORT)
        if not inserts_df.isEmpty():
            tables.append(tables.rebalance(inserts_df, COHORT), path, COHORT)


def _semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return lookup(left_df, right_df.select(*keys), keys, "left_semi")
