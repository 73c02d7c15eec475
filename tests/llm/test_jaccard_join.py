"""Tests for the Jaccard similarity join and connected components against a brute-force baseline."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daylake.llm import plans
from daylake.llm.components import connected_components
from daylake.llm.jaccard_join import JaccardJoin
from daylake.llm.parity_sketch import Similarity, hamming_distances
from daylake.runtime import create_small_df
from tests.llm.corpus import (
    apply_random_edits,
    make_documents_df,
    generate_text,
    read_documents,
    split_words,
)
from tests.support import rows


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = split_words(text, lower=True)
    return set(zip(*(tokens[i:] for i in range(min(width, len(tokens))))))


def brute_force_similar_pairs(
    sets: list[set], threshold_pct: int
) -> dict[tuple[int, int], float]:
    similar_pairs = {}
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            overlap = len(a & b)
            if 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
                similar_pairs[i, j] = overlap / (len(a) + len(b) - overlap)
    return similar_pairs


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def make_adversarial_corpus(seed: int) -> list[str]:
    """Generate near-duplicates of varying similarity, edit chains, boilerplate and short texts."""
    rng, texts = random.Random(seed), []
    for size in (4, 12, 30, 70, 150, 400):
        original = generate_text(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + size // 25))
            for _ in range(40)
        ]
        for _ in range(15):
            texts.append(apply_random_edits(rng, texts[-1], 1 + size // 150))
    passage = generate_text(rng, 120)
    texts += [f"{passage} {generate_text(rng, rng.randint(0, 60))}" for _ in range(80)]
    texts += [" ".join(passage.split()[:n]) for n in range(60)]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(0, 14))) for _ in range(100)]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark, corpus_dir):
    docs = read_documents(corpus_dir)
    shingle_sets = [shingles(doc["text"], 3) for doc in docs]
    expected = Counter()
    for i, group in find_connected_components(
        range(len(docs)), brute_force_similar_pairs(shingle_sets, 90)
    ).items():
        ids = {docs[member]["doc_id"] for member in group} - {None}
        expected[
            docs[i]["doc_id"], len(shingle_sets[i]), min(ids, default=None), len(group)
        ] += 1
    assert Counter(rows(plans.similar_document_groups(spark, corpus_dir))) == expected


@pytest.mark.parametrize(
    "width, percent, tile", [(3, 90, 512), (5, 80, 7), (1, 50, 30), (2, 100, 512)]
)
def test_join_has_no_false_positives_or_negatives(
    spark, configure, width, percent, tile
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 101})
    texts = make_adversarial_corpus(percent)
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = brute_force_similar_pairs(shingle_sets, percent)
    join = JaccardJoin.of(
        make_documents_df(spark, texts), Similarity(width, percent), sets_per_tile=tile
    )

    groups = find_connected_components(range(len(texts)), pairs)
    assert rows(join.groups(), "doc_id", "component_id") == [
        (i, min(groups[i])) for i in groups
    ]
    canonical_ids = [
        shingle_sets.index(s) if s else i for i, s in enumerate(shingle_sets)
    ]
    assert rows(join.copies()) == list(enumerate(canonical_ids))
    assert rows(join.links()) == [
        (a, b, jaccard)
        for (a, b), jaccard in pairs.items()
        if canonical_ids[a] == a and canonical_ids[b] == b
    ]


def test_verification_count_is_linear_in_group_size(spark, monkeypatch):
    rng = random.Random(1)
    original = generate_text(rng, 200)
    boilerplate = generate_text(rng, 60)
    texts = [apply_random_edits(rng, original, 1) for _ in range(1500)] + [
        original
    ] * 1500
    texts += [f"{boilerplate} {generate_text(rng, 140)}" for _ in range(1500)]
    pair_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    sizes = Counter(
        rows(JaccardJoin.of(make_documents_df(spark, texts)).groups(), "component_size")
    )
    assert sizes == {(3000,): 3000, (1,): 1500}
    assert sum(pair_counts) < 2000


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 60), min_size=1), st.sets(st.integers(0, 60), max_size=12)
)
def test_sketches_never_overestimate_distance(tokens, symmetric_diff):
    similarity = Similarity(1, 70)
    pair = [tokens, tokens ^ symmetric_diff]
    shingle_sets = similarity.shingles(
        pa.array([" ".join(map(str, token_set)) for token_set in pair])
    )
    left, right = (
        {sketch["band"]: sketch for sketch in sketches}
        for sketches in similarity.sketches(shingle_sets).to_pylist()
    )
    bands = left.keys() & right.keys()
    for band in bands:
        bits = (
            np.frombuffer(side[band]["parity"], np.uint64)[None]
            for side in (left, right)
        )
        assert hamming_distances(*bits).item() <= len(symmetric_diff)
    if brute_force_similar_pairs(pair, 70):
        assert any(set(left[band]["keys"]) & set(right[band]["keys"]) for band in bands)


@pytest.mark.parametrize("edges_per_task", [10, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(200)] + [(999, n) for n in range(500, 800)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    actual = rows(
        connected_components(
            create_small_df(spark, edges, "a long, b long"), edges_per_task
        )
    )
    nodes = sorted({node for edge in edges for node in edge})
    assert [node for node, _ in actual] == nodes
    assert find_connected_components(nodes, actual) == find_connected_components(
        nodes, edges
    )
    assert len({component for _, component in actual}) == len(
        set(find_connected_components(nodes, edges).values())
    )


def test_deduplication_keeps_min_id_per_group_and_preserves_columns(cluttered_docs):
    deduped_df = JaccardJoin.of(cluttered_docs).one_per_group()
    assert deduped_df.columns == cluttered_docs.columns
    assert set(rows(deduped_df)) <= set(rows(cluttered_docs))
    assert [doc_id for (doc_id,) in rows(deduped_df, "doc_id")] == [
        None,
        None,
        -9,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        8,
        8,
    ]
