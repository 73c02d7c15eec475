"""Quality filtering based on text statistics and a likelihood ratio against trusted documents.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
fitted on trusted documents and another on the full raw corpus (as in Xie et al., "Data Selection
for Language Models via Importance Resampling", 2023). A document's score is the mean log ratio of
the two over its n-grams. Everything uses the DataFrame API, and scoring requires no shuffle.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.llm.columns import (
    WORD,
    evaluate_once,
    text_or_empty,
    expand_struct,
    word_count,
    words,
)

BUCKETS = 2**16
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# Log ratios are stored as fixed-point integers (thousandths), so sums are exact in any order.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.1
    """In nats per n-gram. At 0, a document is equally likely under both models."""


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log ratios of the trusted probability to the raw probability."""

    weights: Sequence[int]

    @classmethod
    def fit(
        cls,
        trusted_docs: DataFrame,
        raw_docs: DataFrame,
        text_col: str = "text",
        n_buckets: int = BUCKETS,
        smoothing: float = 10.0,
    ) -> "LikelihoodRatio":
        """Fit the model on all n-grams of both DataFrames, collecting only one row per bucket.

        Each trusted bucket gets ``smoothing`` pseudocounts, and each raw bucket gets the same
        amount scaled to the raw total, so rare buckets have small weights. Without this, documents
        in a small corpus would be penalized just for being in the raw set but not the trusted set.
        If either DataFrame has no words, all weights are 0.
        """
        trusted_counts, raw_counts = (
            _bucket_counts(docs, text_col, n_buckets)
            for docs in (trusted_docs, raw_docs)
        )
        if not trusted_counts or not raw_counts:
            return cls([0] * n_buckets)
        scale = sum(trusted_counts.values()) / sum(raw_counts.values())
        ratios = (
            (trusted_counts.get(bucket, 0) + smoothing)
            / (raw_counts.get(bucket, 0) * scale + smoothing)
            for bucket in range(n_buckets)
        )
        return cls([round(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios])

    def score(self, tokens: Column) -> Column:
        """Return the mean log ratio over the n-grams of a word array, or 0 if it is empty."""
        # Catalyst constant-folds this into a single array literal.
        weights = F.from_json(F.lit(json.dumps(list(self.weights))), "array<int>")

        def add_weights(acc: Column, bigram: Column) -> Column:
            unigram_bucket, bigram_bucket = _hash_to_buckets(bigram, len(self.weights))
            return acc + weights[unigram_bucket] + weights[bigram_bucket]

        total = F.aggregate(_bigrams(tokens), F.lit(0).cast("long"), add_weights)
        return (
            total
            / _UNITS_PER_NAT
            / F.greatest(2 * F.size(tokens).cast("long"), F.lit(1))
        )


def assess_quality(
    docs: DataFrame,
    model: LikelihoodRatio,
    thresholds: Thresholds = Thresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add quality statistics and a keep/drop decision, overwriting columns with the same names.

    - ``n_words``; ``word_chars``: code points in words; ``n_symbols``: matches of ``SYMBOL``
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text
    - ``base_failed``: the text has too few words or too many repeated words
    - ``log_ratio``: the model score; ``kept``: the base checks and the score threshold both pass

    Each row is evaluated independently on its full text, so duplicate rows get identical results.
    A null or empty text has all counts 0 and fails the minimum word count.
    """
    text = text_or_empty(text_col)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_stats(tokens: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": word_count(text, SYMBOL),
            "n_dup_lines": evaluate_once(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        fields = (count.cast("long").alias(name) for name, count in counts.items())
        return F.struct(*fields, model.score(tokens).alias("log_ratio"))

    # Emit the statistics from a generator so they are computed once, even with a downstream filter.
    docs_with_stats = expand_struct(
        docs, F.explode_outer(F.transform(F.array(words(text)), compute_stats))
    )
    base_failed = (F.col("n_words") < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col("n_words")
    )
    passes_filter = ~base_failed & (F.col("log_ratio") >= thresholds.min_log_ratio)
    return docs_with_stats.withColumns(
        {"base_failed": base_failed, "kept": passes_filter}
    )


def _bigrams(tokens: Column) -> Column:
    """Pair each word with the next one, or with null at the end of the text."""
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    return F.arrays_zip(tokens.alias("word"), next_tokens.alias("next"))


def _hash_to_buckets(bigram: Column, n_buckets: int) -> list[Column]:
    hashes = F.xxhash64(bigram["word"]), F.xxhash64(
        bigram["word"], F.lit(" "), bigram["next"]
    )
    return [F.pmod(value, F.lit(n_buckets)).cast("int") for value in hashes]


def _bucket_counts(docs: DataFrame, text_col: str, n_buckets: int) -> dict[int, int]:
    tokens = docs.select(words(text_or_empty(text_col)).alias("tokens"))
    bigrams = tokens.select(F.explode(_bigrams(F.col("tokens"))).alias("pair"))
    ngram_buckets = bigrams.select(
        F.explode(F.array(*_hash_to_buckets(F.col("pair"), n_buckets))).alias("bucket")
    )
    return dict(ngram_buckets.groupBy("bucket").count().collect())


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once.

    Sorting makes equal windows adjacent. Sorting strings is slow, so the windows are first sorted
    as packed integers, with a hash in the high bits and the position in the low bits. Only windows
    with a duplicate hash are then compared as strings.
    """
    n_windows = F.size(tokens) - (REPEAT_WINDOW - 1)

    def get_window(start: Column) -> Column:
        return F.slice(tokens, start + 1, REPEAT_WINDOW)

    def find_candidate_starts(low_mask: Column) -> Column:
        high_mask = F.bitwise_not(low_mask)
        packed_keys = F.transform(
            F.sequence(F.lit(0), n_windows - 1),
            lambda start: F.xxhash64(get_window(start)).bitwiseAND(high_mask) + start,
        )
        candidates = _find_duplicates(
            packed_keys, lambda key: key.bitwiseAND(high_mask)
        )
        return F.transform(candidates, lambda key: key.bitwiseAND(low_mask).cast("int"))

    position_mask = F.pow(F.lit(2), F.length(F.bin(n_windows))).cast("long") - 1
    candidate_windows = F.transform(
        evaluate_once(position_mask, find_candidate_starts),
        lambda start: F.struct(
            F.concat_ws(" ", get_window(start)).alias("text"), start.alias("start")
        ),
    )
    covered_positions = F.transform(
        _find_duplicates(candidate_windows, lambda window: window["text"]),
        lambda window: F.sequence(
            window["start"], window["start"] + (REPEAT_WINDOW - 1)
        ),
    )
    return F.when(
        n_windows > 1, F.size(F.array_distinct(F.flatten(covered_positions)))
    ).otherwise(0)


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all elements with a duplicate ``key``, which must be their leading sort key."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(F.get(sorted_values, i - 1)))
            | (key(value) == key(F.get(sorted_values, i + 1))),
        )

    return evaluate_once(F.sort_array(values), filter_adjacent_duplicates)
