"""NumPy and Arrow helpers that process one batch of text at a time on the executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 * 1024 * 1024

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """The dictionary-encoded words of a batch of texts."""

    distinct: list[bytes]
    codes: np.ndarray
    """The index into ``distinct`` of every word in every text."""
    counts: np.ndarray
    """The number of words in each text."""

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        hashes = map(xxhash.xxh3_64_intdigest, self.distinct)
        return np.fromiter(hashes, np.uint64, len(self.distinct))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``max_bytes``, to bound memory use."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    for _, row_slice in iter_runs(lengths_to_offsets(sizes)[:-1] // max_bytes):
        yield row_slice


def batch_by_size(items: Iterable, size_of: Callable, min_size: int) -> Iterator[list]:
    """Yield batches with a total size of at least ``min_size``. The last may be smaller."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        if (size := size + size_of(item)) >= min_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def split_words(texts: pa.Array, lower: bool) -> EncodedWords:
    """Split on ASCII whitespace, optionally lowercasing ASCII letters. Nulls produce no words."""
    texts = texts.fill_null("")
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    counts = sum_by_run(is_word, token_lists.value_lengths().to_numpy(), np.int64)
    return EncodedWords(
        as_bytes(encoded.dictionary), encoded.indices.to_numpy(), counts
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to bytes (empty for null). Going through NumPy is many times faster."""
    return np.asarray(texts.cast(pa.large_binary()).fill_null(b"")).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the value and slice of each run of equal values."""
    starts = run_starts(values).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield int(values[start]), slice(start, end)


def sum_by_run(values: np.ndarray, lengths: np.ndarray, dtype=None) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(lengths), dtype or values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values, using the SplitMix64 constants."""
    mixed = values + _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each row of integer columns. The hash depends on column order."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        np.bitwise_xor(hashes, column, out=hashes, dtype=np.uint64, casting="unsafe")
        hashes *= _GOLDEN_RATIO
        hashes ^= hashes >> np.uint64(32)
    return mix64(hashes)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)
