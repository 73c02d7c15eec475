"""Document scoring with a word n-gram language model trained on the corpus.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending one end token.
The vocabulary and Kneser-Ney tables are built in Spark, written by tasks as sorted hash arrays, and
memory-mapped by the workers for scoring.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.arrays import (
    downcast_unsigned,
    lengths_to_offsets,
    slice_by_bytes,
    split_words,
    sum_by_run,
)
from daylake.llm.columns import expand_struct
from daylake.llm.hash_arrays import (
    ENTRIES_PER_SHARD,
    HashReader,
    HashTable,
    compute_shard_count,
)
from daylake.llm.kneser_ney import (
    END,
    FIRST_SYMBOL,
    UNKNOWN,
    NgramModels,
    train_ngram_models,
    ngrams,
)
from daylake.llm.stages import resolve_output_dir, store
from daylake.runtime import evaluate, temporary_scratch
from daylake.sources import folders

_SCORING_SLICE_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class Vocabulary:
    """Maps the hash of each training word to its count and symbol ID."""

    table: HashTable
    n_texts: int
    n_words: int
    n_distinct_words: int

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including one end token per text."""
        return self.n_words + self.n_texts

    @property
    def n_distinct_tokens(self) -> int:
        """The number of distinct training tokens, including the end token."""
        return self.n_distinct_words + bool(self.n_texts)

    def encode(self, reader: HashReader, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each token's symbol ID and training count, and the number of tokens per text."""
        tokenized = split_words(texts, lower=True)
        counts, symbols = reader.lookup(tokenized.distinct_hashes())
        symbols = downcast_unsigned(np.where(counts > 0, symbols, UNKNOWN))
        end_offsets = lengths_to_offsets(tokenized.counts)[1:]
        return (
            np.insert(symbols[tokenized.codes], end_offsets, END),
            np.insert(counts[tokenized.codes], end_offsets, self.n_texts),
            tokenized.counts + 1,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Handle to a persisted model. It stays lightweight regardless of model size."""

    vocabulary: Vocabulary
    grams: NgramModels

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        path: str | None = None,
        order: int = 3,
        text_col: str = "text",
        entries_per_shard: int = ENTRIES_PER_SHARD,
    ) -> "LanguageModel":
        """Train on all tokens and save to the new directory ``path`` (default: scratch space).

        Store large models on a file system mounted on the executors so they can be memory-mapped.
        Null texts are treated as empty, and rows are not deduplicated. A model trained on no rows
        contains only the unknown token, with probability 1.
        """
        path = resolve_output_dir(docs.sparkSession, path, "language-model")
        texts = docs.select(F.col(text_col).alias("text"))
        with temporary_scratch(docs.sparkSession):
            vocabulary = _count_vocabulary(
                texts, f"{path}/vocabulary", entries_per_shard
            )

        def extract_grams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            reader = HashReader(vocabulary.table)
            for batch in batches:
                for row_slice in slice_by_bytes(batch["text"]):
                    symbols, _, lengths = vocabulary.encode(
                        reader, batch["text"][row_slice]
                    )
                    yield ngrams(symbols, lengths, order), np.ones(
                        len(symbols), np.uint8
                    )

        n_shards = compute_shard_count(vocabulary.n_tokens, entries_per_shard)
        models = train_ngram_models(
            texts, extract_grams, path, order, 1, n_shards, entries_per_shard
        )
        sizes = [vocabulary.n_texts, vocabulary.n_words, vocabulary.n_distinct_words]
        metadata = {
            "n_shards": vocabulary.table.n_shards,
            "sizes": sizes,
            "grams": models.description(),
        }
        folders.create_text_file(
            docs.sparkSession, f"{path}/model.json", json.dumps(metadata)
        )
        return cls(vocabulary, models)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model saved to ``path`` by :meth:`fit` in any session."""
        path = folders.qualify_path(spark, path)
        metadata = json.loads(folders.read_text(spark, f"{path}/model.json"))
        vocab_table = HashTable(f"{path}/vocabulary", metadata["n_shards"], width=2)
        return cls(
            Vocabulary(vocab_table, *metadata["sizes"]),
            NgramModels.at(path, **metadata["grams"]),
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add score columns, overwriting input columns with the same names. Requires no shuffle.

        - ``n_tokens``: the token count; ``n_known``: the number of in-vocabulary tokens
        - ``unigram_log10``: baseline log probability under an add-one smoothed unigram model
        - ``log10``: log probability under this model; ``perplexity``: per-token perplexity

        Null and empty texts are scored as a single end token. Long texts are not truncated.
        """
        vocabulary, models = self.vocabulary, self.grams
        add_one_total = vocabulary.n_tokens + vocabulary.n_distinct_tokens + 1
        field_names = ["n_tokens", "n_known", "unigram_log10", "log10", "perplexity"]

        @F.arrow_udf(
            "n_tokens long, n_known long, unigram_log10 double, log10 double, perplexity double"
        )
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            reader = HashReader(vocabulary.table)
            score_symbols = models.text_scorer()
            for texts in batches:
                for row_slice in slice_by_bytes(texts, _SCORING_SLICE_BYTES):
                    symbols, counts, lengths = vocabulary.encode(
                        reader, texts[row_slice]
                    )
                    log10_probs = sum_by_run(score_symbols(symbols, lengths), lengths)
                    columns = [
                        lengths,
                        sum_by_run(counts > 0, lengths, np.int64),
                        sum_by_run(np.log10((counts + 1) / add_one_total), lengths),
                        log10_probs,
                        10 ** (-log10_probs / lengths),
                    ]
                    yield pa.StructArray.from_arrays(columns, field_names)

        return expand_struct(docs, score_texts.asNondeterministic()(text_col))


def _count_vocabulary(
    texts: DataFrame, path: str, entries_per_shard: int
) -> Vocabulary:
    """Build the vocabulary of the ``text`` column and write it to the new directory ``path``."""
    partial_counts = texts.mapInArrow(_count_words, "hash long, count long")
    counts = store(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count")), "words"
    )
    n_distinct, n_words = counts.agg(F.count("*"), F.zeroifnull(F.sum("count"))).first()
    table = HashTable(path, compute_shard_count(n_distinct, entries_per_shard), width=2)

    def write_shard(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        entries = entries.drop_null()
        hashes = entries["hash"].to_numpy().view(np.uint64)
        hashes, word_counts = (
            np.sort(hashes),
            entries["count"].to_numpy()[hashes.argsort()],
        )
        # Assign small symbol IDs to frequent words to reduce the n-gram shuffle size.
        rank = np.argsort(-word_counts, kind="stable").argsort()
        symbols = FIRST_SYMBOL + rank * table.n_shards + shard
        table.write_shard(shard, hashes, np.stack([word_counts, symbols]))
        return pa.table({"shard": [shard]})

    shard = F.shiftright(F.shiftrightunsigned("hash", 32) * table.n_shards, 32)
    all_shards = texts.sparkSession.range(0, table.n_shards, 1, 1).toDF("shard")
    sharded = counts.withColumn("shard", shard).unionByName(
        all_shards, allowMissingColumns=True
    )
    evaluate(sharded.groupBy("shard").applyInArrow(write_shard, "shard long"))
    return Vocabulary(table, texts.count(), n_words, n_distinct)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            tokenized = split_words(batch["text"][row_slice], lower=True)
            hashes = tokenized.distinct_hashes().view(np.int64)
            yield pa.record_batch(
                {"hash": hashes, "count": np.bincount(tokenized.codes)}
            )
