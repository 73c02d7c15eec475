"""Trace every location a stored object may have been copied to, for recalling a bad extract.

Traversing one edge per join takes as many joins as the longest chain, while repeated squaring of
the edge set would produce every pair of locations along a chain. However, most locations have a
single source and are reachable only through their nearest upstream *junction*: a stored object, or
a location with multiple sources. Pointer jumping finds that junction in a logarithmic number of
joins with one row per edge, so the search only has to traverse paths between junctions.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.operators.copies import is_usable
from daylake.operators.keyed import lookup, with_exists_flag
from daylake.runtime import (
    materialize,
    materialize_at,
    new_scratch_path,
    repartition_for_io,
)
from daylake.schemas import DESTINATION_COLUMNS, OBJECT_COLUMNS, SOURCE_COLUMNS
from daylake.sources import tables

PATHS_PER_ADJACENCY_LIST = 256


def reachable_copies(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return all other locations reachable from each stored object, with the minimum ``n_hops``.

    Every usable request is an edge regardless of its timestamp, because a recall should err on
    the side of false positives.
    """
    edges = requests.filter(is_usable()).select(
        _location_struct(SOURCE_COLUMNS, "start"),
        _location_struct(DESTINATION_COLUMNS, "end"),
    )
    stored_objects = inventory.select(_location_struct(OBJECT_COLUMNS, "start"))
    paths = _build_paths_from_junctions(
        materialize(edges.distinct(), "links"), stored_objects
    )
    origins = stored_objects.join(
        paths.select("start").distinct(), "start", "left_semi"
    )
    shortest_paths = _find_shortest_paths(
        materialize(origins, "origins"),
        _build_adjacency_lists(paths.filter("ends_at_junction")),
    )
    return (
        _extend_paths(
            shortest_paths, _build_adjacency_lists(paths.filter("not ends_at_junction"))
        )
        .union(shortest_paths.filter(F.col("n_hops") > 0))
        .select(
            F.col("origin.bucket").alias("origin_bucket"),
            F.col("origin.key").alias("origin_key"),
            F.col("start.bucket").alias("dst_bucket"),
            F.col("start.key").alias("dst_key"),
            "n_hops",
        )
    )


def _location_struct(names: tuple[str, str], alias: str) -> Column:
    return F.struct(
        F.col(names[0]).alias("bucket"), F.col(names[1]).alias("key")
    ).alias(alias)


def _build_paths_from_junctions(
    edges: DataFrame, stored_objects: DataFrame
) -> DataFrame:
    """Extend each edge back to its nearest upstream junction, tracking the path ``length``."""
    multi_source_nodes = (
        edges.groupBy(F.col("end").alias("start")).count().filter(F.col("count") > 1)
    )
    junctions = stored_objects.union(multi_source_nodes.select("start")).distinct()
    paths = edges.withColumn("length", F.lit(1))
    for endpoint_col, flag_col in (
        ("start", "is_anchored"),
        ("end", "ends_at_junction"),
    ):
        paths = with_exists_flag(
            paths, junctions.toDF(endpoint_col), [endpoint_col], flag_col
        )
    paths = materialize(paths, "paths")
    n_unanchored = paths.filter("not is_anchored").count()
    prev_n_unanchored = None
    # If an iteration anchors no new paths, the rest stem from cycles with no incoming edges.
    while n_unanchored not in (0, prev_n_unanchored):
        upstream_paths = paths.filter("not ends_at_junction").select(
            F.col("end").alias("start"),
            F.struct("start", "length", "is_anchored").alias("above"),
        )
        extended_paths = lookup(
            paths.filter("not is_anchored"), upstream_paths, ["start"], "inner"
        ).select(
            "above.start",
            "end",
            (F.col("length") + F.col("above.length")).alias("length"),
            "above.is_anchored",
            "ends_at_junction",
        )
        paths = materialize(
            paths.filter("is_anchored").unionByName(extended_paths), "paths"
        )
        n_unanchored, prev_n_unanchored = (
            paths.filter("not is_anchored").count(),
            n_unanchored,
        )
    return paths.filter("is_anchored")


def _find_shortest_paths(origins: DataFrame, adjacency_lists: DataFrame) -> DataFrame:
    """Return the minimum hops from each ``origin`` to each junction (``start``), including itself.

    Each iteration writes only new or shortened paths. An origin leaves the frontier as soon as it
    has no updates, so finished searches are not reprocessed while a few long ones continue.
    """
    spark = origins.sparkSession
    scratch_path = new_scratch_path(origins.sparkSession, "reached")
    updated_paths = origins.select(
        F.col("start").alias("origin"), "start", F.lit(0).alias("n_hops")
    )
    for iteration in count():
        frontier = materialize_at(updated_paths, f"{scratch_path}/pass={iteration}")
        visited = tables.read_table(spark, scratch_path, frontier.schema).drop("pass")
        if frontier.isEmpty():
            return visited.groupBy("origin", "start").agg(
                F.min("n_hops").alias("n_hops")
            )
        known_paths = lookup(
            visited, frontier.select("origin"), ["origin"], "left_semi"
        )
        updated_paths = (
            known_paths.withColumn("known", F.col("n_hops"))
            .unionByName(
                _extend_paths(frontier, adjacency_lists), allowMissingColumns=True
            )
            .groupBy("origin", "start")
            .agg(F.min("n_hops").alias("n_hops"), F.min("known").alias("known"))
            .filter(~F.col("n_hops").eqNullSafe(F.col("known")))
            .drop("known")
        )


def _build_adjacency_lists(paths: DataFrame) -> DataFrame:
    """Group the paths from each ``start`` into ``onward`` adjacency lists of bounded size."""
    n_lists = F.ceil(F.count("*") / PATHS_PER_ADJACENCY_LIST).alias("n_bundles")
    paths_with_counts = lookup(paths, paths.groupBy("start").agg(n_lists), ["start"])
    grouped_paths = paths_with_counts.groupBy(
        "start", F.pmod(F.xxhash64("end"), "n_bundles").alias("bundle")
    )
    return materialize(
        grouped_paths.agg(F.collect_list(F.struct("end", "length")).alias("onward")),
        "bundles",
    )


def _extend_paths(paths: DataFrame, adjacency_lists: DataFrame) -> DataFrame:
    """Follow all outgoing paths, repartitioning before exploding to limit junction fan-out skew."""
    repartitioned = repartition_for_io(
        paths.join(adjacency_lists, "start"), ["origin", "start", "bundle"]
    )
    return repartitioned.select("origin", "n_hops", F.inline("onward")).select(
        "origin",
        F.col("end").alias("start"),
        (F.col("n_hops") + F.col("length")).alias("n_hops"),
    )
