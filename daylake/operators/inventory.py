"""Reports on an inventory: one row per object with ``n_bytes``, ``modified_at`` and ``sha256``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daylake.functions.dates import parse_compact_date
from daylake.functions.text import byte_count, sha256
from daylake.operators.keyed import lookup
from daylake.runtime import materialize
from daylake.schemas import OBJECT_COLUMNS

# Matches <prefix>/<yyyyMMdd>/<name>, excluding marker and temporary files.
_EXTRACT_KEY_PATTERN = r"(?s)\A(.+)/(20[0-9]{6})/[^/._][^/]*\z"


def build_inventory(objects: DataFrame) -> DataFrame:
    """Replace each object's ``content`` with its size and hash, so content is never shuffled."""
    metadata_cols = {"n_bytes": byte_count("content"), "sha256": sha256("content")}
    return objects.withColumns(metadata_cols).drop("content")


def folder_totals(inventory: DataFrame) -> DataFrame:
    """Compute recursive object and byte totals per folder, with counts of empty and hidden objects.

    Objects are pre-aggregated by parent folder, and only those totals are rolled up to ancestors.
    """
    basename = F.substring_index("object_key", "/", -1)
    parent = F.left("object_key", F.length("object_key") - F.length(basename))
    parent_totals = inventory.groupBy("bucket", parent.alias("parent")).agg(
        F.count("*").alias("n_objects"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("n_bytes").alias("max_bytes"),
        F.count_if(F.col("n_bytes") == 0).alias("n_empty"),
        F.count_if(basename.startswith(".") | basename.startswith("_")).alias(
            "n_hidden"
        ),
        F.max("modified_at").alias("last_modified"),
    )
    path_segments = F.regexp_extract_all("parent", F.lit("[^/]*/"), 0)
    depths = F.sequence(F.lit(0), F.size("steps"))
    ancestors = F.transform(
        depths, lambda depth: F.array_join(F.slice("steps", 1, depth), "")
    )
    return (
        parent_totals.withColumn("steps", path_segments)
        .withColumn("folder", F.explode(ancestors))
        .groupBy("bucket", "folder")
        .agg(
            F.sum("n_objects").alias("n_objects"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max("max_bytes").alias("max_bytes"),
            F.sum("n_empty").alias("n_empty"),
            F.sum("n_hidden").alias("n_hidden"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def find_duplicate_objects(inventory: DataFrame) -> DataFrame:
    """Find non-empty duplicate objects by content hash, treating the oldest copy as the original.

    ``same_bucket`` indicates whether an older copy exists in the same bucket. Each object is joined
    to a single aggregate row, so heavily duplicated files do not cause a join explosion. Digests are
    materialized first to avoid reading content twice.
    """
    digests = materialize(inventory.filter(F.col("n_bytes") > 0), "digests")
    objects = digests.withColumn("age", F.struct("modified_at", *OBJECT_COLUMNS))
    oldest_per_bucket = objects.groupBy("sha256", "bucket").agg(
        F.min("age").alias("oldest_here")
    )
    originals = oldest_per_bucket.groupBy("sha256").agg(
        F.min("oldest_here").alias("original")
    )
    return (
        lookup(
            objects,
            lookup(oldest_per_bucket, originals, ["sha256"]),
            ["sha256", "bucket"],
        )
        .filter(F.col("age") != F.col("original"))
        .select(
            *OBJECT_COLUMNS,
            F.col("original.bucket").alias("original_bucket"),
            F.col("original.object_key").alias("original_key"),
            "n_bytes",
            "sha256",
            (F.col("age") != F.col("oldest_here")).alias("same_bucket"),
        )
    )


def find_landing_gaps(inventory: DataFrame) -> DataFrame:
    """Find missing date ranges between consecutive non-empty extracts of each feed.

    A feed is identified by its bucket and the prefix before its date folders. Each window partition
    has one row per day.
    """
    extracts = inventory.filter(F.col("n_bytes") > 0).select(
        "bucket",
        F.regexp_extract("object_key", _EXTRACT_KEY_PATTERN, 1).alias("prefix"),
        parse_compact_date(
            F.regexp_extract("object_key", _EXTRACT_KEY_PATTERN, 2)
        ).alias("day"),
    )
    feed_window = Window.partitionBy("bucket", "prefix").orderBy("day")
    return (
        extracts.filter(F.col("day").isNotNull())
        .distinct()
        .withColumn("next_day", F.lead("day").over(feed_window))
        .select(
            "bucket",
            "prefix",
            F.date_add("day", 1).alias("first_day"),
            F.date_sub("next_day", 1).alias("last_day"),
            (F.date_diff("next_day", "day") - 1).alias("n_days"),
        )
        .filter(F.col("n_days") > 0)
    )
