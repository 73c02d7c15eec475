"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from daylake.llm.arrays import (
    EncodedWords,
    as_bytes,
    lengths_to_offsets,
    positions_in_runs,
    slice_by_bytes,
    split_words,
    sum_by_run,
)
from daylake.sources.folders import read_text

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_MAX_CACHED_WORDS = 750_000
_WORDS_PER_CALL = 256
_WHOLE_TEXT_BYTES_PER_CALL = 256 * 1024


@dataclass(frozen=True)
class Tokenization:
    """Tokenization settings: a ``tokenizers`` definition, end token id and maximum piece length."""

    tokenizer: Broadcast
    end_id: int
    max_tokens: int

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator["Pieces"]:
        """Tokenize ``doc_id, text`` rows inside a task, yielding pieces in size-bounded batches.

        Only documents longer than ``max_tokens`` are split, and only the last piece can be shorter
        than that. Null or empty text produces only the end token.
        """
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache.
        worker_state = self.tokenizer.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _Encoder(worker_state["definition"])
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                ids, lengths = worker_state["encoder"].encode(batch["text"][row_slice])
                ids = np.insert(ids, lengths_to_offsets(lengths)[1:], self.end_id)
                yield self._cut(batch["doc_id"][row_slice], ids, lengths + 1)

    def _cut(
        self, doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray
    ) -> "Pieces":
        n_pieces = -(-doc_lengths // self.max_tokens)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
        piece_indices = positions_in_runs(n_pieces)
        starts = piece_indices * self.max_tokens
        piece_lengths = np.minimum(doc_lengths[doc_indices] - starts, self.max_tokens)
        piece_tokens = np.split(
            ids.astype("<u4", copy=False), lengths_to_offsets(piece_lengths)[1:-1]
        )
        columns = {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": piece_lengths,
            "ids_crc32": np.fromiter(
                map(zlib.crc32, piece_tokens), np.int64, len(piece_tokens)
            ),
        }
        return Pieces(pa.record_batch(columns), ids)


def load_tokenization(
    spark: SparkSession, end_id: int, max_tokens: int, path: str | None = None
) -> Tokenization:
    """Load a tokenizer file, defaulting to the word BPE in ``$TOKENIZER_DIR``.

    The definition is broadcast, so executors do not need access to the file. The broadcast size
    depends only on the vocabulary.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
    )
    tokenizer = spark.sparkContext.broadcast({"definition": read_text(spark, path)})
    return Tokenization(tokenizer, end_id, max_tokens)


class Pieces(NamedTuple):
    """One metadata row per piece, plus the pieces' concatenated token ids."""

    rows: pa.RecordBatch
    ids: np.ndarray


def piece_schema(id_type: str) -> str:
    """Return the schema of ``Pieces.rows``. The checksum covers the ids as little-endian uint32."""
    return f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"


class _Encoder:
    """Text encoder that caches token ids per word if the tokenizer only splits on whitespace."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = _WordCache(_MAX_CACHED_WORDS)
        probe = b" The cat's  12 hats,\tor\n\nnot?\r\n\x0b\x0c(Yes) . ! "
        self._is_wordwise = (
            b"".join(self._ids_of(probe.split())) == self._ids_of([probe])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        if not self._is_wordwise:
            batches = (
                as_bytes(texts[row_slice])
                for row_slice in slice_by_bytes(texts, _WHOLE_TEXT_BYTES_PER_CALL)
            )
            id_lists = _as_lists(
                [ids for batch in batches for ids in self._ids_of(batch)]
            )
            return id_lists.values.to_numpy(), id_lists.value_lengths().to_numpy()
        words = split_words(texts, lower=False)
        id_lists = self._cache.recall(words, self._ids_of).take(words.codes)
        return id_lists.values.to_numpy(), sum_by_run(
            id_lists.value_lengths().to_numpy(), words.counts
        )

    def _ids_of(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


class _WordCache:
    """Per-word token id cache backed by flat arrays, which use far less memory than Python objects.

    The most frequent words tend to appear first, so a full cache stops accepting new entries.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        # Sentinel that keeps hash searches in bounds. It never matches because no word is empty.
        self._words = pa.array([b""], pa.large_binary())
        self._ids = _as_lists([b""])
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def recall(
        self, input_words: EncodedWords, encode_fn: Callable[[list[bytes]], list[bytes]]
    ) -> pa.LargeListArray:
        """Return the token ids of each distinct word, calling ``encode_fn`` only on cache misses."""
        words = pa.array(input_words.distinct, pa.large_binary())
        hashes = input_words.distinct_hashes()
        row_indices = np.empty(len(words), np.int32)
        hash_order = hashes.argsort()
        row_indices[hash_order] = self._rows[
            self._hashes.searchsorted(hashes[hash_order])
        ]
        miss_indices = np.flatnonzero(
            pc.not_equal(self._words.take(row_indices), words)
        )
        new_words = [input_words.distinct[i] for i in miss_indices.tolist()]
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = _as_lists([ids for batch in batches for ids in encode_fn(batch)])
        all_ids = pa.concat_arrays([self._ids, new_ids])
        row_indices[miss_indices] = np.arange(len(self._ids), len(all_ids))

        if len(to_cache := miss_indices[: self._capacity + 1 - len(self._words)]):
            self._words = pa.concat_arrays([self._words, words.take(to_cache)])
            self._ids = all_ids[: len(self._words)]
            to_cache = to_cache[hashes[to_cache].argsort()]
            insert_positions = self._hashes.searchsorted(hashes[to_cache])
            self._hashes = np.insert(self._hashes, insert_positions, hashes[to_cache])
            self._rows = np.insert(self._rows, insert_positions, row_indices[to_cache])
        return all_ids.take(row_indices)


def _as_lists(packed_ids: list[bytes]) -> pa.LargeListArray:
    ids = np.frombuffer(b"".join(packed_ids), np.uint32)
    n_bytes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(n_bytes // ids.itemsize), ids
    )
