"""Tests for n-gram scoring against a reference model and language identification on unseen text."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from daylake.llm import plans
from daylake.llm.hash_arrays import HashReader
from daylake.llm.kneser_ney import FIRST_SYMBOL, START, ngrams
from daylake.llm.language_id import train_language_identifier
from daylake.llm.lm_scoring import LanguageModel
from daylake.runtime import create_small_df
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    read_documents,
    split_words,
)
from tests.support import get_physical_plan, rows


def tokenize(text: str | None) -> list:
    return [*split_words(text, lower=True), None]


def assign_fold(doc: dict, n_folds: int) -> int | None:
    return (
        None
        if doc["doc_id"] is None
        else zlib.crc32(str(doc["doc_id"]).encode()) % n_folds
    )


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            t = Counter(counts.values())
            self.discounts[n] = [0, 0.5, 1, 1.5]
            if t[1] and t[2] and t[3]:
                y = t[1] / (t[1] + 2 * t[2])
                estimated = [k - (k + 1) * y * t[k + 1] / t[k] for k in (1, 2, 3)]
                self.discounts[n] = (
                    [0, *estimated] if min(estimated) > 0 else self.discounts[n]
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(token_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(count, 3)]
                    for count in token_counts.values()
                ),
            )
            for context, token_counts in self.followers.items()
        }

    def grams(self, text: str | None) -> list[tuple]:
        padded = [0] * (self.order - 1) + tokenize(text)
        return list(zip(*(padded[i:] for i in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.probability(ngram[1:])
        if ngram[:-1] not in self.masses:
            return backoff_prob
        count, (total, backoff_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.masses[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + backoff_mass * backoff_prob
        ) / total

    def log10(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def test_scores_match_reference_model(spark, corpus_dir):
    docs = read_documents(corpus_dir)
    train_texts = [doc["text"] for doc in docs if assign_fold(doc, 7) != 2]
    model = ReferenceKneserNey(train_texts, 3)
    counts = Counter(token for text in train_texts for token in tokenize(text))
    n_train = counts.total()
    expected = []
    for doc in docs:
        token_counts = [counts[token] for token in tokenize(doc["text"])]
        baseline = sum(
            math.log10((count + 1) / (n_train + len(counts) + 1))
            for count in token_counts
        )
        token_stats = len(token_counts), sum(map(bool, token_counts)), n_train
        expected.append(
            (
                doc["doc_id"],
                assign_fold(doc, 7) == 2,
                *token_stats,
                baseline,
                model.log10(doc["text"]),
            )
        )
    expected.sort(key=lambda row: [(value is not None, value) for value in row])
    actual = rows(plans.language_model_scores(spark, corpus_dir).drop("perplexity"))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert np.allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-9
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_sharding_does_not_affect_scores(spark, order):
    rng = random.Random(order)
    texts = [generate_text(rng, rng.randint(0, 80)) for _ in range(120)]
    model = LanguageModel.fit(
        make_documents_df(spark, texts[:100]), order=order, entries_per_shard=500
    )
    assert model.vocabulary.table.n_shards > 1
    reference = ReferenceKneserNey(texts[:100], order)
    actual = rows(model.score(make_documents_df(spark, texts)), "doc_id", "log10")
    assert [score for _, score in actual] == pytest.approx(
        list(map(reference.log10, texts))
    )


def test_conditional_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    model = LanguageModel.fit(
        make_documents_df(spark, [generate_text(rng, 300) for _ in range(30)])
    )
    symbols = np.arange(START + 1, FIRST_SYMBOL + model.vocabulary.n_distinct_words)
    for context in ([START, START], [START, 3], [3, 4], [700, 5], [2, 2]):
        ngram_batch = np.array(
            [[0, *context, symbol] for symbol in symbols], np.uint32
        ).T
        assert (10 ** model.grams.scorer()(ngram_batch)).sum() == pytest.approx(1)


def test_saved_model_can_be_loaded_but_not_overwritten(spark, tmp_path):
    docs_df = make_documents_df(spark, ["a b a b c", "b c"])
    path = str(tmp_path / "model")
    scores = rows(LanguageModel.fit(docs_df, path, order=2).score(docs_df))
    assert rows(LanguageModel.load(spark, path).score(docs_df)) == scores
    with pytest.raises(FileExistsError):
        LanguageModel.fit(docs_df, path)


def test_scoring_preserves_extra_columns_without_shuffle(cluttered_docs):
    scored_df = LanguageModel.fit(cluttered_docs).score(cluttered_docs)
    assert len(set(scored_df.columns)) == len(scored_df.columns)
    assert all(
        value == "record" and score < 0
        for value, score in rows(scored_df, "record", "log10")
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_identifies_languages_of_held_out_documents(spark, corpus_dir):
    docs = read_documents(corpus_dir)
    actual = rows(
        plans.identify_languages(spark, corpus_dir),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    )
    assert Counter(
        (doc_id, held_out, lang == "und") for doc_id, held_out, lang, _ in actual
    ) == Counter(
        (
            doc["doc_id"],
            assign_fold(doc, 5) == 0,
            not any(map(str.isalpha, doc["text"] or "")),
        )
        for doc in docs
    )
    assert all(0 <= score <= 1 for *_, score in actual)
    labels = {
        doc["doc_id"]: doc["lang"] for doc in docs if len(split_words(doc["text"])) > 4
    }
    is_correct = [
        lang == labels[doc_id]
        for doc_id, held_out, lang, _ in actual
        if held_out and doc_id in labels
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct)


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(1)
    labelled = [
        (generate_text(rng, rng.randint(5, 120), lang), lang)
        for lang in list(SYLLABLES) * 200
    ]
    return train_language_identifier(
        create_small_df(spark, labelled, "text string, lang string")
    )


def test_accepts_unseen_text_in_known_languages(spark, identifier):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 100
    texts = [
        generate_text(rng, rng.randint(3, 200), lang).upper() for lang in languages
    ]
    actual = rows(
        identifier.identify(make_documents_df(spark, texts)),
        "doc_id",
        "lang_pred",
        "rejected",
    )
    assert actual == [(doc_id, lang, False) for doc_id, lang in enumerate(languages)]


def test_rejects_unknown_languages_and_gibberish(spark, identifier):
    noise = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz ", k=300))
    texts = [
        "это совсем другой язык",
        "the quick brown fox jumps over it",
        noise,
        "12 !",
        "́",
        None,
    ]
    actual = (
        identifier.identify(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert all(row.rejected for row in actual)
    assert [row.lang_pred == "und" for row in actual] == [False] * 3 + [True] * 3


def test_language_prediction_uses_full_text(spark, identifier):
    rng = random.Random(4)
    text = generate_text(rng, 100_000, "aa") + " " + generate_text(rng, 400_000, "bb")
    assert (
        identifier.identify(make_documents_df(spark, [text])).first().lang_pred == "bb"
    )


def test_ties_break_by_language_name_and_empty_model_accepts_text(spark):
    duplicate_text_df = create_small_df(
        spark, [("same words", "y"), ("same words", "x")], "text string, lang string"
    )
    assert (
        rows(
            train_language_identifier(duplicate_text_df).identify(duplicate_text_df),
            "lang_pred",
            "confidence",
        )
        == [("x", 0.5)] * 2
    )
    predictions_df = train_language_identifier(duplicate_text_df.limit(0)).identify(
        duplicate_text_df
    )
    assert rows(predictions_df, "lang_pred", "rejected") == [("und", False)] * 2


def test_handles_single_document_languages_and_non_alphabetic_training_text(spark):
    rng = random.Random(5)
    labelled = [(generate_text(rng, 40), f"only-{n}") for n in range(30)] + [
        ("123", "digits"),
        (None, "none"),
    ]
    docs_df = create_small_df(spark, labelled, "text string, lang string")
    actual = rows(
        train_language_identifier(docs_df).identify(docs_df),
        "lang",
        "lang_pred",
        "rejected",
    )
    assert actual[:2] == [("digits", "und", True), ("none", "und", True)]
    assert all(
        lang == predicted and not rejected for lang, predicted, rejected in actual[2:]
    )


def test_drop_rejected_preserves_accepted_rows(cluttered_docs, identifier):
    accepted_df = identifier.drop_rejected(cluttered_docs)
    assert accepted_df.columns == cluttered_docs.columns
    assert set(rows(accepted_df)) <= set(rows(cluttered_docs))
    assert [
        doc_id for (doc_id,) in rows(accepted_df.filter("n_chars > 3"), "doc_id")
    ] == [None, None, -9, 8, 8, 8, 2**62]
    assert get_physical_plan(accepted_df).count("ArrowEvalPython") == 1


def test_text_scorer_matches_ngram_scorer_with_one_lookup_per_table(spark, monkeypatch):
    texts = [("a b c a b d",), ("b",), ("",), ("a b c c",)]
    models = LanguageModel.fit(create_small_df(spark, texts, "text string")).grams
    symbols = np.random.default_rng(1).integers(1, 7, 200)
    lengths = np.array([1, 2, 97, 100])
    expected = models.scorer()(ngrams(symbols, lengths, models.order))
    lookup_calls = []
    original_lookup = HashReader.lookup_distinct

    def lookup_spy(reader, *args):
        lookup_calls.append(reader)
        return original_lookup(reader, *args)

    monkeypatch.setattr(HashReader, "lookup_distinct", lookup_spy)
    assert models.text_scorer()(symbols, lengths) == pytest.approx(expected, rel=1e-12)
    assert len(lookup_calls) == len(models.tables)
