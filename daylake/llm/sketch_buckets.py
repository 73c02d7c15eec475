"""Candidate pair generation for the Jaccard join, using prefix filtering on parity sketches.

Segment frequencies are counted across the corpus. A set that can differ from a match by up to ``d``
shingles is indexed under its ``d + 1`` rarest segments. All sets use the same global segment order,
so the first segment shared by two matching sets is in both prefixes. As a result, boilerplate does
not generate candidates, and most sets have enough unique segments to be pruned immediately.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daylake.llm.arrays import hash_rows, iter_runs
from daylake.llm.columns import ceil_div
from daylake.llm.parity_sketch import Similarity, hamming_distances
from daylake.llm.stages import store
from daylake.operators.keyed import lookup

Tile = dict[str, np.ndarray]

_SAMPLE_ONE_IN = 64
_MAX_COMMON_SEGMENTS = 250_000
_SHUFFLE_PARTS = 2


def bucket_by_rarest_segments(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``key, node, band, oddity`` entries of buckets that contain multiple sets.

    ``oddity`` is an outlier score, lowest for the set most similar to the rest of its group.
    Buckets with identical members are deduplicated; otherwise two long texts would be compared once
    for every few words they contain.
    """
    ranked_segments = (
        _count_shared_segments(
            sketches.select("node", "band", F.explode("keys").alias("key"))
        )
        .groupBy("node", "band")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "key")))["key"].alias(
                "shared"
            ),
            F.sum("count").alias("agreement"),
        )
    )
    n_unique = F.col("n_keys") - F.size("shared")
    max_difference = F.expr(
        f"size * {100 - similarity.percent} div {similarity.percent}"
    )
    prefix_keys = F.slice(
        "shared", 1, F.greatest(max_difference + 1 - n_unique, F.lit(0)).cast("int")
    )
    outlier_score = F.struct(
        n_unique.alias("n_own"), (-F.col("agreement")).alias("dissent")
    )
    entries = (
        sketches.select("node", "band", "size", F.size("keys").alias("n_keys"))
        .join(ranked_segments, ["node", "band"])
        .select(
            F.explode(prefix_keys).alias("key"),
            "node",
            "band",
            outlier_score.alias("oddity"),
        )
    )
    entries = store(entries, "filed")

    membership = F.struct(F.min("node"), F.bit_xor(F.xxhash64("node"))).alias(
        "membership"
    )
    shared_buckets = (
        entries.groupBy("key").agg(F.count("*").alias("n"), membership).where("n > 1")
    )
    distinct_buckets = (
        shared_buckets.groupBy("membership")
        .agg(F.min("key").alias("key"))
        .drop("membership")
    )
    return lookup(entries, distinct_buckets, ["key"], "left_semi")


def pair_with_centres(entries: DataFrame) -> DataFrame:
    """Materialize pairs ``a, b`` of each node and the lowest-``oddity`` node across its buckets."""
    centres = entries.groupBy("key").agg(
        F.min(F.struct("oddity", "node")).alias("centre")
    )
    by_node = lookup(entries.select("key", "node"), centres, ["key"]).groupBy("node")
    pairs = by_node.agg(F.min("centre")["node"]).toDF("a", "b")
    return store(pairs.where("a != b"), "proposals")


def find_candidate_pairs(
    entries: DataFrame,
    parities: DataFrame,
    similarity: Similarity,
    sets_per_tile: int,
    limit: int | None,
) -> DataFrame:
    """Materialize candidate pairs ``a, b`` that are within the Hamming distance bound.

    The two nodes of a pair share a bucket but not a ``component``.

    If ``limit`` is set, each node emits at most that many nearest neighbours per tile. When a
    node's results are truncated, its pairs carry the bucket key in ``unfinished``. A pair may
    appear once for each such bucket.
    """
    schema = pa.schema(dict.fromkeys(["a", "b", "unfinished"], pa.int64()))

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _regroup_tiles(batches):
            if pairs := {
                pair
                for tile in tiles
                for pair in _compare_tile(tile, similarity, limit)
            }:
                yield pa.record_batch(list(map(list, zip(*pairs))), schema)

    tiled = _replicate_to_tiles(entries, sets_per_tile).join(parities, ["node", "band"])
    sorted_tiles = tiled.repartition("key", "tile").sortWithinPartitions("key", "tile")
    return store(
        sorted_tiles.mapInArrow(compare_tiles, from_arrow_schema(schema)).distinct(),
        "proposals",
    )


def _count_shared_segments(segments: DataFrame) -> DataFrame:
    """Return the segments that occur in multiple sketches, with their frequency as ``count``.

    Hot keys are counted separately over all sketches and salted to avoid skew. They are detected
    from a sample, which affects only the execution path and not the result. Segments are shuffled
    once, one part at a time, to limit disk usage.
    """
    sample_counts = (
        segments.where(F.xxhash64("node") % _SAMPLE_ONE_IN == 0).groupBy("key").count()
    )
    hot_keys = (
        sample_counts.where("count > 2")
        .orderBy(F.desc("count"))
        .limit(_MAX_COMMON_SEGMENTS)
    )
    flagged = segments.join(F.broadcast(hot_keys), "key", "left")
    totals = (
        flagged.groupBy(F.when(F.isnotnull("count"), F.col("key")))
        .count()
        .toDF("key", "total")
    )
    segments = segments.join(
        F.broadcast(store(totals, "common-segments")), "key", "left"
    )
    salted_window = Window.partitionBy(
        "key", F.when(F.isnotnull("total"), F.col("node"))
    )
    count = F.coalesce("total", F.count("*").over(salted_window))

    def count_shared_in_part(part: int) -> DataFrame:
        part_segments = segments.where(F.pmod("key", F.lit(_SHUFFLE_PARTS)) == part)
        return store(
            part_segments.withColumn("count", count).where("count > 1"),
            "shared-segments",
        )

    return reduce(DataFrame.union, map(count_shared_in_part, range(_SHUFFLE_PARTS)))


def _replicate_to_tiles(entries: DataFrame, sets_per_tile: int) -> DataFrame:
    """Replicate each entry to every ``tile`` where it is a query (``asks``) or a candidate.

    Sets outside a bucket's largest component (``host``) are flagged ``is_guest`` and act as
    queries. Queries are compared with all sets in the bucket, so sets in the largest component are
    never compared with each other. Both sides are split into chunks, and each pair of chunks forms
    a tile that can be processed independently.
    """
    component_sizes = entries.groupBy("key", "component").count()
    buckets = component_sizes.groupBy("key").agg(
        F.max(F.struct("count", "component"))["component"].alias("host"),
        ceil_div(F.sum("count") - F.max("count"), sets_per_tile).alias("n_rows"),
        ceil_div(F.sum("count"), sets_per_tile).alias("n_columns"),
    )
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    row, column = (F.pmod(F.xxhash64("node"), n) for n in (n_rows, n_columns))
    is_outside_largest = F.col("component") != F.col("host")

    def assign_tiles(
        n_tiles: Column, get_tile_id: Callable[[Column], Column], is_query: bool
    ) -> Column:
        return F.transform(
            F.sequence(F.lit(0), n_tiles - 1),
            lambda i: F.struct(
                get_tile_id(i).alias("tile"), F.lit(is_query).alias("asks")
            ),
        )

    candidate_tiles = assign_tiles(
        n_rows, lambda i: i * n_columns + column, is_query=False
    )
    query_tiles = assign_tiles(n_columns, lambda i: row * n_columns + i, is_query=True)
    assignments = F.inline(
        F.when(is_outside_largest, F.concat(candidate_tiles, query_tiles)).otherwise(
            candidate_tiles
        )
    )
    joined = lookup(entries, buckets.where("n_rows > 0"), ["key"], "inner")
    return joined.select(
        "key",
        assignments,
        "node",
        "band",
        "component",
        is_outside_largest.alias("is_guest"),
    )


def _regroup_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Tile]]:
    """Regroup sorted rows into tiles, buffering each batch's last tile in case it spans batches."""
    pending: list[Tile] = []
    for batch in batches:
        columns = {
            name: np.concatenate(
                [*(tile[name] for tile in pending), np.asarray(batch[name])]
            )
            for name in batch.schema.names
        }
        tiles = [
            _rows(columns, run)
            for _, run in iter_runs(hash_rows([columns["key"], columns["tile"]]))
        ]
        yield tiles[:-1]
        pending = tiles[-1:]
    yield pending


def _compare_tile(
    tile: Tile, similarity: Similarity, limit: int | None
) -> Iterator[tuple]:
    queries = _rows(tile, tile["asks"])
    candidates = _rows(tile, ~tile["asks"])
    parity = np.frombuffer(b"".join(tile["parity"]), np.uint64).reshape(
        len(tile["node"]), -1
    )
    distances = hamming_distances(parity[tile["asks"]], parity[~tile["asks"]])
    is_close = distances <= similarity.max_difference(
        queries["size"][:, None], candidates["size"]
    )
    is_close &= queries["component"][:, None] != candidates["component"]
    # Sets outside the largest component are compared in both directions, so keep only one.
    is_close &= ~candidates["is_guest"] | (
        queries["node"][:, None] > candidates["node"]
    )
    for query_idx in np.flatnonzero(is_close.any(axis=1)):
        neighbours = candidates["node"][is_close[query_idx]]
        nearest = neighbours[
            np.lexsort((neighbours, distances[query_idx][is_close[query_idx]]))
        ][:limit]
        truncated_bucket = (
            int(tile["key"][0]) if len(nearest) < len(neighbours) else None
        )
        for neighbour in nearest.tolist():
            yield *sorted(
                [int(queries["node"][query_idx]), neighbour]
            ), truncated_bucket


def _rows(tile: Tile, selector: np.ndarray | slice) -> Tile:
    return {name: values[selector] for name, values in tile.items()}
