"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.schemas import LOAD_DATE

# 2^14 registers take at most 16 KiB and give a standard error of 0.8 percent.
HLL_PRECISION = 14

# Per-task frequency sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 128


def build_hll_sketches(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the non-null values for each key and load date.

    Values are hashed first, because the sketch would otherwise ignore empty strings.
    """
    hashed = F.when(F.col(value_column).isNotNull(), F.xxhash64(value_column))
    return df.groupBy(*keys, LOAD_DATE).agg(
        F.hll_sketch_agg(hashed, HLL_PRECISION).alias("sketch")
    )


def estimate_rolling_distinct(
    sketches: DataFrame, keys: Sequence[str], days: int
) -> DataFrame:
    """Estimate distinct counts per day (``on_day``) and over a rolling window (``in_window``).

    The window covers ``days`` calendar days, up to and including that day.
    """
    window_ends = F.posexplode(
        F.sequence(F.col(LOAD_DATE), F.date_add(LOAD_DATE, days - 1))
    )
    return (
        sketches.select(*keys, "sketch", window_ends.alias("age", LOAD_DATE))
        .groupBy(*keys, LOAD_DATE)
        .agg(
            F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))).alias(
                "on_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("in_window"),
        )
        .filter(F.col("on_day").isNotNull())
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the non-null values of string columns that occur in at least ``min_share`` of the rows.

    One scan builds a frequent-items sketch per column, and only the sketches are shuffled. A
    sketch of ``m`` items has an error below ``3.5 / m`` of the rows, so with ``16 / min_share``
    items every estimate is within a quarter of ``min_share``. A threshold of three quarters of
    ``min_share`` then finds every heavy hitter, and no value below half of ``min_share``.
    """
    capacity = F.lit(math.ceil(16 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    partial_sketches = df.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.count("*").alias("_n_rows"),
        *(
            F.call_function("approx_top_k_accumulate", F.col(name), capacity).alias(
                name
            )
            for name in columns
        ),
    )
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), capacity)
    return (
        partial_sketches.unpivot("_n_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("_n_rows").alias("n_total"),
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
        )
        .select(
            "column_name", F.inline("top").alias("heavy_value", "est_rows"), "n_total"
        )
        .filter(F.col("heavy_value").isNotNull())
        .filter(F.col("est_rows") >= 0.75 * min_share * F.col("n_total"))
    )
