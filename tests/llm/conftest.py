"""Fixtures for corpus directories and document DataFrames."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_edge_case_documents, write_corpus

# Names that operators use for output or intermediate columns.
INTERNAL_COLUMN_NAMES = """bin bits component copies count digest document group heavy item kept key language
    log10 lot n_words node offset rank record row shard size text_hash verdict winner
    words""".split()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_docs(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet")


@pytest.fixture
def cluttered_docs(odd_docs):
    """Return the edge-case documents with extra columns, each containing its own name."""
    return odd_docs.withColumns(
        {name: F.lit(name) for name in [*INTERNAL_COLUMN_NAMES, "a.b c"]}
    )
