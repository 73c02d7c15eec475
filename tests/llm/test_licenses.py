"""Tests for license detection against a naive phrase search and on modified notices."""

import random
import re
from collections import Counter

import pytest

from daylake.llm import plans
from daylake.llm.license_templates import NOTICES, Template
from daylake.llm.licenses import find_licenses
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_documents,
    write_corpus,
)
from tests.support import get_physical_plan, rows

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}


def plain_search(doc: dict) -> tuple:
    text = (doc["text"] or "").encode().lower().decode()
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(tokens))
        if tokens[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc["doc_id"], len(tokens), len(matches), first, last, labels


def check_report(spark, data_dir):
    actual = rows(
        plans.license_report(spark, data_dir), *BASE_COLUMNS, "labels", "score"
    )
    assert Counter(row[:-2] for row in actual) == Counter(
        map(plain_search, read_documents(data_dir))
    )
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0.7 <= score <= 1 if labels else score == 0


def test_report_matches_naive_search(spark, corpus_dir):
    check_report(spark, corpus_dir)


def test_report_handles_adjacent_and_partial_phrases(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "under the",
        "MIT",
        "the mit license",
        "license",
        "cc by nc",
        "CC-by",
        "nc",
        "ncé",
    ]
    parts += ["Apache License,", "version 2.0", "version 20", "\n", "_"]
    texts = [" ".join(rng.choices(parts, k=n % 30)) for n in range(400)]
    check_report(spark, write_corpus(tmp_path, list(enumerate(texts))))


def test_notice_with_insertions_and_deletions_matches_as_one_span(spark):
    edited = NOTICE_TEXT_BY_LABEL["mit"].replace(
        "any person", "any natural or legal person"
    )
    edited = edited.replace("including without limitation", "including").upper()
    docs_df = make_documents_df(
        spark,
        [
            f"one two {edited} three",
            f"{edited} {generate_text(random.Random(1), 50)} {edited}",
        ],
    )
    n_words = len(re.findall(r"\w+", edited))
    actual = rows(
        find_licenses(docs_df), "doc_id", "label", "first_word", "last_word", "coverage"
    )
    assert [row[:4] for row in actual] == [
        (0, "mit", 2, n_words + 1),
        (1, "mit", 0, n_words - 1),
        (1, "mit", n_words + 50, 2 * n_words + 49),
    ]
    assert all(0.9 < row[4] < 1 for row in actual)


def test_ignores_fragments_scattered_phrases_and_other_versions(spark):
    tokens = NOTICE_TEXT_BY_LABEL["mit"].split()
    scattered = f" {'filler ' * 20}".join(
        " ".join(tokens[i : i + 8]) for i in range(0, len(tokens), 8)
    )
    texts = [
        " ".join(tokens[:20]),
        scattered,
        NOTICE_TEXT_BY_LABEL["gpl-2"],
        NOTICE_TEXT_BY_LABEL["gpl-2"].replace("2", "9"),
    ]
    assert rows(find_licenses(make_documents_df(spark, texts)), "doc_id", "label") == [
        (2, "gpl-2")
    ]


@pytest.mark.parametrize(
    "template", [Template("x", "too short"), Template("x", "a b c", "d")]
)
def test_rejects_invalid_templates(odd_docs, template):
    with pytest.raises(ValueError):
        find_licenses(odd_docs, [template])


def test_ignores_extra_columns_and_uses_no_python_udfs(cluttered_docs):
    matches_df = find_licenses(cluttered_docs)
    assert rows(matches_df, "doc_id", "label", "first_word") == [
        (-9, "cc-by-nc", 30_000)
    ]
    assert "Python" not in get_physical_plan(
        matches_df
    ) and "Arrow" not in get_physical_plan(matches_df)
