"""Test exact deduplication against reference SQL, and the Misra-Gries error bounds."""

import random
from collections import Counter

import duckdb
import pytest

from daylake.llm import plans, plans_sql
from daylake.llm.exact_dedup import (
    drop_duplicates,
    find_heavy_hitters,
    mark_duplicates,
    misra_gries,
)
from daylake.runtime import create_small_df
from tests.llm.corpus import make_documents_df
from tests.support import get_physical_plan, rows


def generate_skewed_keys(n: int) -> list[int]:
    rng = random.Random(1)
    return [
        rng.choice([0, 0, 0, 1, rng.randrange(40), rng.randrange(10**6)])
        for _ in range(n)
    ]


def test_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        expected = connection.sql(plans_sql.EXACT_DUPLICATES).fetchall()
    assert Counter(rows(plans.exact_duplicates(spark, corpus_dir))) == Counter(expected)


@pytest.mark.parametrize("counters", [1, 9])
def test_misra_gries_counts_are_within_error_bound(spark, counters):
    items = generate_skewed_keys(3000)
    items_df = create_small_df(spark, zip(items), "item long").repartition(7)
    summary = dict(misra_gries(items_df, counters).collect())
    assert len(summary) <= counters
    for item, count in Counter(items).items():
        assert count - len(items) / (counters + 1) <= summary.get(item, 0) <= count


def test_heavy_hitters_exclude_infrequent_digests(spark):
    items = generate_skewed_keys(3000)
    records = [(i, str(item), i) for i, item in enumerate(items)]
    heavy_hitters_df = find_heavy_hitters(
        create_small_df(spark, records, "doc_id long, digest string, row long"), 9
    )
    assert rows(heavy_hitters_df, "digest", "group_size") == [
        ("0", items.count(0)),
        ("1", items.count(1)),
    ]


@pytest.mark.parametrize("counters", [1, 9, 5000])
def test_deduplication_is_independent_of_heavy_hitter_threshold(spark, counters):
    texts = list(map(str, generate_skewed_keys(1000)))
    expected = sorted(
        (doc_id, text)
        for text, doc_id in {text: doc_id for doc_id, text in enumerate(texts)}.items()
    )
    docs_df = make_documents_df(spark, texts)
    assert rows(drop_duplicates(docs_df, counters=counters)) == expected
    marked_df = mark_duplicates(docs_df, counters=counters)
    assert rows(marked_df.filter("kept"), "doc_id", "group_size") == [
        (doc_id, texts.count(text)) for doc_id, text in expected
    ]


def test_keeps_one_row_per_text_and_preserves_columns(cluttered_docs):
    deduplicated_df = drop_duplicates(cluttered_docs)
    assert deduplicated_df.columns == cluttered_docs.columns
    assert set(rows(deduplicated_df)) <= set(rows(cluttered_docs))
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == [
        None,
        -9,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        2**62,
    ]
    assert rows(mark_duplicates(cluttered_docs).filter("kept"), "doc_id") == rows(
        deduplicated_df, "doc_id"
    )
    assert "Python" not in get_physical_plan(
        deduplicated_df
    ) and "Arrow" not in get_physical_plan(deduplicated_df)
