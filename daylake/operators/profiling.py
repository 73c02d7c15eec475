"""Exact data quality checks on loaded tables: column profiles, checksums and row volumes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daylake.schemas import LOAD_DATE

CHECKSUM_HEX_DIGITS = 15


def profile_columns(
    df: DataFrame, columns: Sequence[str], partition_column: str = LOAD_DATE
) -> DataFrame:
    """Profile string columns per partition: null, blank and distinct counts, max length and mode.

    One scan counts every value, with partial aggregation before the shuffle, and all metrics are
    derived from those counts. Ties for the mode go to the smallest value.
    """
    value, count = F.col("value"), F.col("count")
    value_counts = (
        df.unpivot(partition_column, list(columns), "column_name", "value")
        .groupBy(partition_column, "column_name", "value")
        .count()
    )
    top = F.min(F.when(value.isNotNull(), F.struct((-count).alias("rank"), value)))
    return value_counts.groupBy(partition_column, "column_name").agg(
        F.sum(count).alias("n_rows"),
        F.sum(F.when(value.isNull(), count).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.trim(value) == "", count).otherwise(0)).alias("n_blank"),
        F.count(value).alias("n_distinct"),
        F.max(F.length(value)).alias("max_length"),
        top["value"].alias("top_value"),
        F.zeroifnull(-top["rank"]).alias("top_count"),
    )


def compute_partition_checksums(
    df: DataFrame, columns: Sequence[str], partition_column: str = LOAD_DATE
) -> DataFrame:
    """Compute a 60-bit checksum per partition that is independent of row order and file layout.

    Row hashes are summed rather than XORed, so duplicate rows are detected. Values are
    length-prefixed, so moving text from one column to the next also changes the checksum.
    """
    parts = []
    for text in (F.col(name).cast("string") for name in columns):
        parts += [F.octet_length(text), F.when(text.isNull(), "-").otherwise(":"), text]
    digest = F.sha2(F.concat_ws("", *parts), 256)
    row_hash = F.conv(digest.substr(1, CHECKSUM_HEX_DIGITS), 16, 10).cast("long")
    hash_sum = F.sum(F.col("number").cast("decimal(28,0)"))
    return (
        df.select(partition_column, row_hash.alias("number"))
        .groupBy(partition_column)
        .agg(
            F.count("*").alias("n_rows"),
            (hash_sum % 16**CHECKSUM_HEX_DIGITS).cast("long").alias("checksum"),
        )
    )


def detect_volume_anomalies(
    df: DataFrame, source: str, baseline_days: int = 7, tolerance: float = 2
) -> DataFrame:
    """Compare the daily row count of each ``source`` with the median of its preceding days.

    A source is expected daily from its first load to the table's last one. The ``verdict`` is
    ``missing``, ``no_baseline``, ``low`` or ``high`` (off by more than a factor of
    ``tolerance``), or ``ok``. For an even number of days, the upper median is used.
    """
    counts = df.groupBy(source, LOAD_DATE).agg(F.count("*").alias("n_rows"))
    last_day = df.select(F.max(LOAD_DATE)).scalar()
    date_spine = (
        counts.filter(F.col(source).isNotNull())
        .withColumn(
            "next",
            F.lead(LOAD_DATE).over(Window.partitionBy(source).orderBy(LOAD_DATE)),
        )
        .withColumn("until", F.coalesce(F.date_sub("next", 1), last_day))
        .select(
            source,
            "n_rows",
            F.posexplode(F.sequence(LOAD_DATE, "until")).alias("gap", "day"),
        )
        .select(
            source,
            F.col("day").alias(LOAD_DATE),
            F.when(F.col("gap") == 0, F.col("n_rows")).otherwise(0).alias("n_rows"),
        )
    )
    baseline_window = (
        Window.partitionBy(source).orderBy(LOAD_DATE).rowsBetween(-baseline_days, -1)
    )
    history = F.sort_array(F.collect_list("n_rows").over(baseline_window))
    median = F.when(
        F.size(history) == baseline_days, F.get(history, baseline_days // 2)
    )
    n_rows = F.col("n_rows")
    baseline = F.col("baseline")
    return date_spine.withColumn("baseline", median).withColumn(
        "verdict",
        F.when(n_rows == 0, "missing")
        .when(baseline.isNull(), "no_baseline")
        .when(n_rows * tolerance < baseline, "low")
        .when(n_rows > baseline * tolerance, "high")
        .otherwise("ok"),
    )
