"""Tests for apportionment against sequential allocation and source mixing against target sizes."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daylake.llm import plans
from daylake.llm.mixing import (
    Recipe,
    capped_targets,
    mix_documents,
    plan_mix,
    sainte_lague,
)
from daylake.runtime import create_small_df
from tests.llm.corpus import read_documents, split_words
from tests.support import rows

RECIPE = Recipe({"hot": 1, "rare": 5, None: 3}, docs_per_shard=100)


@pytest.fixture
def skewed_docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 2400 + ["rare"] * 100 + [None] * 1000 + ["unwanted"] * 50
    records = [
        (doc_id, "w " * rng.randint(0, 60), source)
        for doc_id, source in enumerate(sources)
    ]
    return create_small_df(spark, records, "doc_id long, text string, source string")


@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=8).filter(any),
    st.integers(0, 120),
)
def test_sainte_lague_matches_sequential_allocation(votes, seats):
    allocation = [0] * len(votes)
    for _ in range(seats):
        allocation[
            max(
                range(len(votes)),
                key=lambda i: Fraction(votes[i], 2 * allocation[i] + 1),
            )
        ] += 1
    assert sainte_lague(np.array(votes), seats).tolist() == allocation


def test_sainte_lague_scales_to_large_totals():
    assert sainte_lague(np.array([5, 2, 1]), 8 * 10**12).tolist() == [5e12, 2e12, 1e12]


def test_excess_is_redistributed_until_no_source_exceeds_cap():
    targets = capped_targets(np.array([10, 100, 890]), np.array([5.0, 2, 1]), 1000, 3)
    assert targets.tolist() == [30, 300, 670]


def test_source_totals_match_targets_within_tolerance(spark, corpus_dir):
    docs = read_documents(corpus_dir)
    actual = plans.source_mix(spark, corpus_dir).collect()
    expected = [
        (doc["doc_id"], doc["source"], len(split_words(doc["text"]))) for doc in docs
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in actual) == Counter(
        expected
    )
    assert all(0 <= row.taken <= 3 * row.size for row in actual)

    sources = sorted(
        {row.source for row in actual}, key=lambda name: (name is None, name)
    )
    sizes = np.array(
        [
            sum(size for _, doc_source, size in expected if doc_source == name)
            for name in sources
        ]
    )
    targets = capped_targets(
        sizes, np.resize([5.0, 2, 1], len(sources)), sizes.sum(), 3
    )
    for source, size, target in zip(sources, sizes, targets):
        source_rows = [row for row in actual if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, target)
        }
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, rel=0.005, abs=1
        )


def test_sharded_plan_meets_targets_on_skewed_data_and_is_deterministic(skewed_docs):
    plan_df = plan_mix(skewed_docs, RECIPE)
    totals = rows(plan_df.groupBy("source", "target", "source_size").sum("taken"))
    assert all(
        sampled == pytest.approx(target, rel=0.005) for _, target, _, sampled in totals
    )
    assert {source: target / size for source, target, size, _ in totals[2:]} == {
        "rare": 3,
        "unwanted": 0,
    }
    assert rows(plan_df) == rows(plan_mix(skewed_docs.repartition(5), RECIPE))
    reseeded_recipe = Recipe(RECIPE.weights, docs_per_shard=100, seed=1)
    assert rows(plan_df) != rows(plan_mix(skewed_docs, reseeded_recipe))


def test_mix_matches_plan_rounded_to_whole_documents(skewed_docs):
    copy_counts = Counter(
        doc_id for (doc_id,) in rows(mix_documents(skewed_docs, RECIPE), "doc_id")
    )
    for doc_id, size, sampled in rows(
        plan_mix(skewed_docs, RECIPE), "doc_id", "size", "taken"
    ):
        assert copy_counts[doc_id] == (int(sampled / size + 0.5) if size else 0)


def test_mix_preserves_columns(cluttered_docs):
    mixed_df = mix_documents(cluttered_docs, plans.MIX)
    assert mixed_df.columns == cluttered_docs.columns
    assert set() < set(rows(mixed_df)) <= set(rows(cluttered_docs))


def test_rejects_negative_weights(odd_docs):
    with pytest.raises(ValueError, match="weights"):
        plan_mix(odd_docs, Recipe({"web": -1}))
