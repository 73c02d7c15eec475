"""Skew-aware exact deduplication that avoids shuffling heavily duplicated texts.

A Misra-Gries summary identifies candidate heavy-hitter digests. The candidates are counted exactly,
and the canonical row of each confirmed heavy hitter is broadcast so its duplicates are resolved
map-side. Only the remaining digests are shuffled. The implementation uses only the DataFrame API.

Texts are compared by SHA-256 digest, with null treated as an empty string. The row with the largest
id in each duplicate group is kept. Null ids rank last, and exactly one row is kept on a tie.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylake.llm.columns import text_or_empty
from daylake.llm.stages import store

COUNTERS = 1024

# Maximum number of summaries remaining after each level of the merge tree.
_SUMMARIES_PER_LEVEL = (256, 1)


def mark_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = COUNTERS,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    The text column is scanned once. Other columns are ignored. Empty input produces empty output.
    """
    digests = _materialize_digests(docs, id_col, text_col)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))
    infrequent = digests.join(heavy_hitters, "digest", "left_anti")
    marked = digests.join(heavy_hitters, "digest").unionByName(
        infrequent.join(_aggregate_by_digest(infrequent), "digest")
    )
    return marked.select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = COUNTERS,
) -> DataFrame:
    """Deduplicate rows by text, preserving all input columns regardless of their names."""
    heavy_hitters = F.broadcast(
        find_heavy_hitters(_materialize_digests(docs, id_col, text_col), counters)
    )
    hashed_docs = docs.select(
        F.col(id_col).alias("doc_id"),
        _digest(text_col),
        F.struct("*").alias("document"),
    )
    candidates = hashed_docs.join(heavy_hitters, "digest", "left").filter(
        F.col("winner").isNull() | F.col("doc_id").eqNullSafe(F.col("winner.doc_id"))
    )
    # Spark also applies the rank limit before the shuffle, so repeated canonical rows cause no skew.
    rank = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    )
    return candidates.withColumn("rank", rank).filter("rank = 1").select("document.*")


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the group size and canonical row of each heavy-hitter digest.

    A heavy hitter occurs in more than ``1 / (counters + 1)`` of the rows. There are at most
    ``counters`` of them, so the result is safe to broadcast.
    """
    item = F.xxhash64("digest")
    candidates = misra_gries(digests.select(item.alias("item")), counters)
    candidate_rows = digests.join(
        F.broadcast(candidates), item == F.col("item"), "left_semi"
    )
    threshold = max(1, digests.count() // (counters + 1))
    return store(
        _aggregate_by_digest(candidate_rows).filter(F.col("group_size") > threshold),
        "heavy-digests",
    )


def misra_gries(items: DataFrame, counters: int) -> DataFrame:
    """Summarise the ``item`` column as at most ``counters`` rows of ``item, weight``.

    A weight underestimates the item's count by at most ``rows / (counters + 1)``, so every item
    above that count is included. Each input partition is summarised, and the summaries are merged
    in a tree (Agarwal et al., "Mergeable Summaries", 2012): sum the counters, then subtract the
    ``counters + 1``-th largest from each.
    """
    if counters < 1:
        raise ValueError("counters must be at least 1")
    weight_window = (
        Window.partitionBy("summary")
        .orderBy(F.desc("weight"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = F.zeroifnull(F.nth_value("weight", counters + 1).over(weight_window))

    def merge_summaries(weighted: DataFrame, summary_id: Column) -> DataFrame:
        grouped = weighted.withColumn("summary", summary_id).groupBy("summary", "item")
        totals = grouped.agg(F.sum("weight").alias("weight"))
        return totals.withColumn("weight", F.col("weight") - decrement).filter(
            "weight > 0"
        )

    summaries = merge_summaries(
        items.withColumn("weight", F.lit(1)), F.spark_partition_id()
    )
    for n_summaries in _SUMMARIES_PER_LEVEL:
        summaries = merge_summaries(summaries, F.col("summary") % n_summaries)
    return summaries.drop("summary")


def _digest(text_col: str) -> Column:
    return F.sha2(text_or_empty(text_col), 256).alias("digest")


def _materialize_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    row_id = F.monotonically_increasing_id().alias("row")
    return store(
        docs.select(F.col(id_col).alias("doc_id"), _digest(text_col), row_id), "digests"
    )


def _aggregate_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("doc_id", "row")).alias("winner"),
    )
