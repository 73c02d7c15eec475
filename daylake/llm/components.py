"""Connected components of a graph with integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.stages import store
from daylake.operators.keyed import lookup

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each ``node`` in materialized edges ``a, b`` with its ``component``, a member node id.

    Each pass contracts the graph: a node is labelled with the lowest-hash node among itself and its
    neighbours, and equal labels merge (Łącki et al., "Connected Components at Scale
    via Local Contractions", 2018). Even a long chain takes only logarithmically many passes, and no
    adjacency list is ever collected. A single task finishes once at most ``edges_per_task`` remain.
    """
    if edges.count() <= edges_per_task:
        components = edges.repartition(1).mapInArrow(
            _find_local_components, "node long, component long"
        )
        return store(components, "components")

    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    priorities = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("lot"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in "ab"
    )
    labels = endpoints.groupBy("node").agg(
        F.min(F.least(*priorities))["name"].alias("component")
    )
    labels = store(labels, "contraction")
    contracted = relabel(relabel(edges, "a", labels), "b", labels).filter("a != b")
    normalized = contracted.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    contracted_components = connected_components(
        store(normalized.distinct(), "edges"), edges_per_task, seed + 1
    )
    return store(relabel(labels, "component", contracted_components), "components")


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component. Unmatched nodes are left unchanged."""
    joined = lookup(
        df, components.select("node", "component").toDF(column, "_label"), [column]
    )
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find: link each root to its smallest adjacent root, compress paths and repeat."""
    pairs = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not pairs:
        return
    nodes, edges = np.unique(np.hstack(pairs), return_inverse=True)
    parent = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
