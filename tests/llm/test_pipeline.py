"""Stage-by-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from daylake.llm import plans
from daylake.runtime import materialize
from tests.llm.corpus import (
    apply_random_edits,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import rows


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = [
        (i, generate_text(rng, 100, lang), lang, "abc"[i % 3])
        for i, lang in enumerate(["aa", "bb"] * 150)
    ]
    unknown_lang_doc = (300, "это совсем другой язык " * 10, None, "a")
    duplicate = (-1, *clean_docs[0][1:])
    near_duplicate = (301, apply_random_edits(rng, clean_docs[2][1], 1), "aa", "a")
    data_dir = write_corpus(
        tmp_path, [*clean_docs, unknown_lang_doc, duplicate, near_duplicate]
    )
    results = [plans.table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    *doc_dfs, packed_df = results

    assert all(df.dtypes == doc_dfs[0].dtypes for df in doc_dfs)
    ids = [set(rows(df, "doc_id")) for df in doc_dfs]
    assert [before - after for before, after in zip(ids, ids[1:4])] == [
        {(300,)},
        {(-1,)},
        {(301,)},
    ]
    word_counts = Counter()
    for source, text in rows(doc_dfs[-1], "source", "text"):
        word_counts[source] += len(split_words(text))
    assert dict(word_counts) == pytest.approx(
        {"a": 18_750, "b": 7_500, "c": 3_750}, abs=110
    )
    assert rows(packed_df, "doc_id") == rows(doc_dfs[-1], "doc_id")


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, cluttered_docs, odd_dir
):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, cluttered_docs, odd_dir)
        assert result_df.columns == cluttered_docs.columns
        assert set() < set(rows(result_df)) <= set(rows(cluttered_docs))


def test_pipeline_runs_on_edge_case_and_empty_inputs(spark, odd_dir, empty_dir):
    assert {(-9,), (8,)} <= set(rows(corpus_pipeline.run(spark, odd_dir), "doc_id"))
    assert corpus_pipeline.run(spark, empty_dir).isEmpty()
