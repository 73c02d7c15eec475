"""Tests for the object store and its copy jobs."""

import hashlib
import os
import random
from collections import deque

import pytest
from hypothesis import strategies as st
from daylake.operators import lineage
from daylake.runtime import materialize, create_small_df
from daylake.workers import files
from tests.support import rows

OBJECT_NAME_SCHEMA = "bucket string, object_key string"
REQUEST_SCHEMA = """
    copy_id long, requested_at long, src_bucket string, src_key string, dst_bucket string,
    dst_key string"""

key_texts = st.lists(
    st.sampled_from(
        ["/", ".", "a", "+", "%2E", "é" * 40, "+.object", "+empty", "x" * 199, "\0"]
    )
).map("".join)


def make_requests_df(spark, edges):
    request_rows = [
        (n, 0, "b", str(src), "b", str(dst)) for n, (src, dst) in enumerate(edges)
    ]
    return create_small_df(spark, request_rows, REQUEST_SCHEMA)


def test_failed_write_preserves_existing_object_and_removes_temp_file(tmp_path):
    def fail_mid_stream():
        yield b"half"
        assert (tmp_path / "x").read_bytes() == b"old"
        raise OSError("disconnected")

    files.write(f"file://{tmp_path}/x", [b"old"])
    with pytest.raises(OSError, match="disconnected"):
        files.write(f"{tmp_path}/x", fail_mid_stream())
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "x": b"old"
    }


def generate_copy_graphs(seed: int) -> tuple[list[tuple], set[str]]:
    """Return the edges and existing object keys of small random copy graphs of varying density."""
    rng = random.Random(seed)
    edges = []
    existing_keys = set()
    for graph_id in range(60):
        keys = [f"{graph_id}-{n}" for n in range(rng.randint(2, 12))]
        edges += [tuple(rng.sample(keys, 2)) for _ in range(rng.randint(1, 40))]
        existing_keys.update(rng.sample(keys, rng.randint(0, 2)))
    return edges, existing_keys


@pytest.mark.parametrize("seed", [1, 2])
def test_lineage_matches_breadth_first_search(spark, seed):
    edges, existing_keys = generate_copy_graphs(seed)
    expected = []
    for origin in existing_keys:
        hops, queue = {origin: 0}, deque([origin])
        while queue:
            key = queue.popleft()
            for dst in {dst for src, dst in edges if src == key} - hops.keys():
                hops[dst] = hops[key] + 1
                queue.append(dst)
        expected += [(origin, key, n) for key, n in hops.items() if n]
    inventory_df = create_small_df(
        spark, [("b", key) for key in existing_keys], OBJECT_NAME_SCHEMA
    )
    reachable_df = lineage.reachable_copies(
        make_requests_df(spark, edges), inventory_df
    )
    assert rows(reachable_df, "origin_key", "dst_key", "n_hops") == sorted(expected)


@pytest.mark.parametrize(
    ("module", "job"),
    [(lineage, lineage.reachable_copies)],
)
def test_long_chain_converges_in_few_iterations(spark, monkeypatch, module, job):
    materialize_calls = []

    def materialize_spy(df, label):
        materialize_calls.append(label)
        return materialize(df, label)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    duplicated_edges = [(n, n + 1) for n in range(1000) for _ in range(2)]
    result = job(
        make_requests_df(spark, duplicated_edges),
        create_small_df(spark, [("b", "0")], OBJECT_NAME_SCHEMA),
    )
    assert rows(result, "n_hops", "dst_key") == [(n, str(n)) for n in range(1, 1001)]
    assert len(materialize_calls) <= 16
