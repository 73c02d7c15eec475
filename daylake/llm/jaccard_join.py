"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Sketch each text (see ``parity_sketch``). Identical shingle sets collapse into one node, so exact
   duplicates add no join cost.
2. Within each size band, join sketches on their segments (using the pigeonhole principle), then
   filter by Hamming distance (see ``sketch_buckets``).
3. Verify the candidate pairs against their full shingle sets.

No step introduces false negatives. Shingles are compared by 64-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.arrays import slice_by_bytes
from daylake.llm.components import connected_components, relabel
from daylake.llm.parity_sketch import Similarity
from daylake.llm.sketch_buckets import (
    find_candidate_pairs,
    bucket_by_rarest_segments,
    pair_with_centres,
)
from daylake.llm.stages import broadcast_if_small, store, store_at
from daylake.operators.keyed import lookup
from daylake.runtime import new_scratch_path, temporary_scratch

SETS_PER_TILE = 512

_SLICE_BYTES = 2 * 1024 * 1024
_INITIAL_CANDIDATE_LIMIT = 4
_CANDIDATE_LIMIT_GROWTH = 16


@dataclass(frozen=True)
class JaccardJoin:
    """Materialized self-join state, used to compute similar pairs and near-duplicate groups.

    All input rows are included, even duplicates and rows with null ids. Columns other than id and
    text are ignored regardless of their names. Empty input produces empty output.
    """

    docs: DataFrame
    """``doc_id, text_hash, text, document``, where ``document`` is the full input row."""
    members: DataFrame
    """``doc_id, text_hash, size, node`` for each input row. ``node`` identifies its shingle set."""
    entries: DataFrame
    """Bucket membership for buckets with more than one node."""
    parities: DataFrame
    """``node, band, size, parity`` for the nodes in ``entries``."""
    texts: DataFrame
    """``node, text`` for the nodes in ``entries``."""
    similarity: Similarity
    sets_per_tile: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        id_col: str = "doc_id",
        text_col: str = "text",
        sets_per_tile: int = SETS_PER_TILE,
    ) -> "JaccardJoin":
        """Sketch and bucket the documents. The text column is scanned twice."""
        docs = docs.select(
            F.col(id_col).alias("doc_id"),
            F.xxhash64(text_col).alias("text_hash"),
            F.col(text_col).alias("text"),
            F.struct("*").alias("document"),
        )
        state_path = new_scratch_path(docs.sparkSession, "jaccard-join")
        # Sketches use about as much storage as the texts and are only needed within this block.
        with temporary_scratch(docs.sparkSession):
            sketched = _build_sketches(docs, similarity)
            members = store_at(
                _assign_node_ids(sketched.drop("sketches")), f"{state_path}/members"
            )
            duplicates = broadcast_if_small(members.filter("row != node").select("row"))
            nodes = sketched.join(duplicates, "row", "left_anti").withColumnRenamed(
                "row", "node"
            )
            sketches = nodes.select("node", "size", F.inline("sketches"))
            entries = store_at(
                bucket_by_rarest_segments(sketches, similarity), f"{state_path}/buckets"
            )
            bucketed_nodes = broadcast_if_small(
                store(entries.select("node", "band").distinct(), "nodes")
            )
            parities = sketches.drop("keys").join(
                bucketed_nodes, ["node", "band"], "left_semi"
            )
            parities = store_at(parities, f"{state_path}/parities")

        candidates = members.filter("row = node").join(parities, "node", "left_semi")
        candidate_keys = store(
            candidates.select("doc_id", "text_hash", "node"), "contenders"
        )
        texts = (
            _join_rows(docs, candidate_keys, "inner")
            .groupBy("node")
            .agg(F.first("text").alias("text"))
        )
        texts = store(texts, "texts")
        return cls(docs, members, entries, parities, texts, similarity, sets_per_tile)

    def links(self) -> DataFrame:
        """Return ``left_id, right_id, jaccard`` for each similar pair of distinct shingle sets.

        A set is identified by its smallest document id (see :meth:`copies`). The number of pairs is
        quadratic in the size of a near-duplicate group; :meth:`groups` avoids enumerating them.
        """
        edges = self._verify(self._propose(self.entries))
        set_ids = self.members.groupBy("node").agg(F.min("doc_id"))
        edges_with_ids = lookup(
            lookup(edges, set_ids.toDF("a", "x"), ["a"]), set_ids.toDF("b", "y"), ["b"]
        )
        pair = F.sort_array(F.array("x", "y"))
        return edges_with_ids.select(
            pair[0].alias("left_id"), pair[1].alias("right_id"), "jaccard"
        )

    def copies(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``set_id``, the smallest id with the same shingles."""
        set_ids = self.members.groupBy("node").agg(F.min("doc_id").alias("set_id"))
        return lookup(self.members, set_ids, ["node"]).select("doc_id", "set_id")

    def groups(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, component_size`` for each input row.

        ``component_id`` is the smallest id in the row's connected component, including its own.
        """
        return self._grouped().select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
            "component_size",
        )

    def one_per_group(self) -> DataFrame:
        """Deduplicate the input, returning the row with the smallest id in each group unchanged.

        Null ids rank last, and ties are broken by text hash. Rows with the same id and text are
        indistinguishable, so they are either all kept or all dropped.
        """
        is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
            F.col("text_hash") == F.col("first.text_hash")
        )
        duplicates = self._grouped().filter(~is_canonical).select("doc_id", "text_hash")
        return _join_rows(self.docs, store(duplicates, "losers"), "left_anti").select(
            "document.*"
        )

    def _grouped(self) -> DataFrame:
        labelled = relabel(self.members, "node", broadcast_if_small(self._components()))
        sort_key = F.struct(F.isnull("doc_id").alias("is_null"), "doc_id", "text_hash")
        component_stats = labelled.groupBy("node").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("component_size")
        )
        return lookup(labelled, component_stats, ["node"])

    def _components(self) -> DataFrame:
        """Compute connected components, verifying about one pair per node at any group size.

        Each node is first compared with the centres of its buckets, which connects most of a group.
        Buckets that still span multiple components are then searched for cross-component edges. One
        edge is enough, so each node is limited to its few nearest candidates. Buckets where a node
        exceeded the limit are retried with a higher limit until none remain.
        """
        edges = self._verify(pair_with_centres(self.entries))
        components = connected_components(edges)
        entries = self.entries
        limit = _INITIAL_CANDIDATE_LIMIT
        while True:
            candidates = self._propose(entries, components, limit)
            n_candidates, n_unfinished = candidates.agg(
                F.count("*"), F.count("unfinished")
            ).first()
            if n_candidates:
                edges = edges.unionByName(self._verify(candidates))
                components = connected_components(edges)
            if not n_unfinished:
                return components
            unfinished_keys = candidates.select(
                F.col("unfinished").alias("key")
            ).dropna()
            entries = lookup(
                self.entries, unfinished_keys.distinct(), ["key"], "left_semi"
            )
            limit *= _CANDIDATE_LIMIT_GROWTH

    def _propose(
        self,
        entries: DataFrame,
        components: DataFrame | None = None,
        limit: int | None = None,
    ) -> DataFrame:
        """Generate candidate pairs, excluding those already in the same component."""
        entries = entries.withColumn("component", F.col("node"))
        if components:
            entries = relabel(entries, "component", broadcast_if_small(components))
        return find_candidate_pairs(
            entries, self.parities, self.similarity, self.sets_per_tile, limit
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return ``a, b, jaccard`` for the materialized pairs that meet the similarity threshold."""
        similarity = self.similarity

        def compute_overlaps(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slice_by_bytes(batch["left"], _SLICE_BYTES):
                    left = similarity.shingles(batch["left"][rows])
                    right = similarity.shingles(batch["right"][rows])
                    intersection_sizes = left.overlaps(right)
                    counts = {
                        "common": intersection_sizes,
                        "either": left.sizes + right.sizes - intersection_sizes,
                    }
                    yield pa.record_batch(
                        {"a": batch["a"][rows], "b": batch["b"][rows]} | counts
                    )

        distinct_pairs = broadcast_if_small(pairs.select("a", "b").distinct())
        right_texts = self.texts.toDF("b", "right").join(
            distinct_pairs, "b", "left_semi"
        )
        text_pairs = lookup(
            self.texts.toDF("a", "left").join(distinct_pairs, "a"),
            right_texts,
            ["b"],
            "inner",
        )
        overlaps = text_pairs.mapInArrow(
            compute_overlaps, "a long, b long, common long, either long"
        )
        edges = overlaps.filter(
            100 * F.col("common") >= similarity.percent * F.col("either")
        )
        jaccard = (F.col("common") / F.col("either")).alias("jaccard")
        return store(edges.select("a", "b", jaccard), "links")


def _build_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
                shingle_sets = similarity.shingles(batch["text"][rows])
                yield pa.record_batch(
                    {name: batch[name][rows] for name in ("doc_id", "text_hash")}
                    | {"size": shingle_sets.sizes, "digest": shingle_sets.digests()}
                    | {"sketches": similarity.sketches(shingle_sets)}
                )

    schema = f"""doc_id {docs.dtypes[0][1]}, text_hash long, size long, digest binary,
        sketches array<struct<band: int, parity: binary, keys: array<long>>>"""
    sketched = docs.drop("document").mapInArrow(sketch_batches, schema)
    return store(
        sketched.withColumn("row", F.monotonically_increasing_id()), "sketches"
    )


def _assign_node_ids(df: DataFrame) -> DataFrame:
    """Add ``node``: the smallest row id with the same set, or the row's own id for an empty set."""
    node_ids = df.filter("size > 0").groupBy("digest").agg(F.min("row").alias("node"))
    with_node_ids = lookup(df, node_ids, ["digest"])
    return with_node_ids.withColumn("node", F.coalesce("node", "row")).drop("digest")


def _join_rows(docs: DataFrame, materialized_df: DataFrame, how: str) -> DataFrame:
    """Join on id and text hash, broadcasting the right side if small to avoid shuffling texts."""
    return lookup(
        docs, broadcast_if_small(materialized_df), ["doc_id", "text_hash"], how
    )
