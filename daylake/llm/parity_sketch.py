"""Parity sketches of shingle sets, used to cheaply prune pairs that cannot be similar.

A sketch is an array of segments. Each shingle is hashed to one segment, where it flips one of 16
parity bits and is XORed into a 64-bit checksum. Shingles common to both sets cancel out, so:

- the Hamming distance of the parity bits is at most the size of the symmetric difference;
- if that size is at most ``d``, at most ``d`` segments differ. By the pigeonhole principle, any
  ``d + 1`` segments of one sketch include at least one that matches the other sketch.

The number of segments must scale with the set size, so sizes are bucketed into bands and sketches
are only compared within a band. Each set is sketched in its own band and in every lower band that
could contain a similar set. This code runs on the executors.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from daylake.llm.arrays import (
    lengths_to_offsets,
    positions_in_runs,
    mix64,
    split_words,
    sum_by_run,
)

_BAND_GROWTH = 1.5

# Allocate more segments than the pigeonhole principle requires, so a set can skip frequent ones.
_SEGMENTS_PER_DIFFERENCE = 1.5
_SPARE_SEGMENTS = 8
_SEGMENTS_PER_WORD = 4

# Above this limit, segments share parity bits. The distance is then a looser but still valid bound.
_MAX_PARITY_FIELDS = 2048


class ShingleSets(NamedTuple):
    """The sorted, distinct 64-bit shingle hashes of each text, concatenated into one array."""

    hashes: np.ndarray
    sizes: np.ndarray

    def split(self) -> list[np.ndarray]:
        """Split the hashes into one array per text."""
        return np.split(self.hashes, lengths_to_offsets(self.sizes)[1:-1])

    def overlaps(self, other: "ShingleSets") -> np.ndarray:
        """Return the intersection size of each set with the corresponding set in ``other``."""
        pairs = zip(self.split(), other.split())
        return np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )

    def digests(self) -> pa.Array:
        """Return a 16-byte digest per text that identifies its shingle set."""
        halves = [
            sum_by_run(values, self.sizes)
            for values in (self.hashes, mix64(self.hashes))
        ]
        return _as_binary(np.stack(halves, axis=1), np.full(len(self.sizes), 16))


@dataclass(frozen=True)
class Similarity:
    """Jaccard threshold: texts match if their word shingle sets are at least ``percent``% similar.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle
    uses its whole word sequence as a single shingle. A text that is null or has no words has no
    shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def max_difference(self, size_a, size_b):
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (size_a + size_b) * (100 - self.percent) // (100 + self.percent)

    def reach(self, size):
        """Return the largest symmetric difference between a set of this size and any match."""
        return size * (100 - self.percent) // self.percent

    def shingles(self, texts: pa.Array) -> ShingleSets:
        """Compute the shingle set of each text."""
        tokens = split_words(texts, lower=True)
        word_hashes = tokens.distinct_hashes()[tokens.codes]
        positions = positions_in_runs(tokens.counts)
        words_left = np.repeat(tokens.counts, tokens.counts) - positions
        rolling_hashes = np.zeros(len(word_hashes), np.uint64)
        for offset in range(self.shingle_words):
            rolling_hashes = mix64(
                rolling_hashes ^ np.roll(word_hashes, -offset) * (words_left > offset)
            )
        sizes = np.where(
            tokens.counts > 0, np.maximum(tokens.counts - self.shingle_words + 1, 1), 0
        )
        sets = ShingleSets(
            rolling_hashes[(words_left >= self.shingle_words) | (positions == 0)], sizes
        )
        for hashes in sets.split():
            hashes.sort()
        is_first_occurrence = (sets.hashes != np.roll(sets.hashes, 1)) | (
            positions_in_runs(sizes) == 0
        )
        return ShingleSets(
            sets.hashes[is_first_occurrence],
            sum_by_run(is_first_occurrence, sizes, np.int64),
        )

    def sketches(self, sets: ShingleSets) -> pa.ListArray:
        """Build a list of ``band, parity, keys`` sketches for each set.

        A key identifies a segment's content. Empty segments carry no information about a set, so
        they only get keys when there are too few non-empty segments.
        """
        upper_bounds = self._band_tops(int(sets.sizes.max(initial=0)))
        min_band = upper_bounds.searchsorted(-(-sets.sizes * self.percent // 100))
        n_bands = np.where(
            sets.sizes > 0, upper_bounds.searchsorted(sets.sizes) - min_band + 1, 0
        )
        set_idx = np.repeat(np.arange(len(sets.sizes)), n_bands)
        band = min_band[set_idx] + positions_in_runs(n_bands)
        size = sets.sizes[set_idx]
        min_segments = (
            _SEGMENTS_PER_DIFFERENCE * self.reach(upper_bounds[band]) + _SPARE_SEGMENTS
        )
        n_segments = (
            np.ceil(min_segments / _SEGMENTS_PER_WORD).astype(np.int64)
            * _SEGMENTS_PER_WORD
        )

        hashes = sets.hashes[
            np.repeat(lengths_to_offsets(sets.sizes)[set_idx], size)
            + positions_in_runs(size)
        ]
        segment_idx = (hashes >> np.uint64(33)).astype(np.int64) * np.repeat(
            n_segments, size
        ) >> 31
        checksums = _scatter_xor(n_segments, size, segment_idx, mix64(hashes))
        n_fields = np.minimum(n_segments, _MAX_PARITY_FIELDS)
        bit_masks = np.uint16(1) << (hashes & np.uint64(15)).astype(np.uint16)
        parity = _scatter_xor(
            n_fields, size, segment_idx % _MAX_PARITY_FIELDS, bit_masks
        )

        has_key = checksums != 0
        n_missing_keys = (
            self.reach(size) + 1 - sum_by_run(has_key, n_segments, np.int64)
        )
        offsets = lengths_to_offsets(n_segments)
        for sketch_idx in np.flatnonzero(n_missing_keys > 0):
            empty_idx = np.flatnonzero(
                ~has_key[offsets[sketch_idx] : offsets[sketch_idx + 1]]
            )
            empty_idx = empty_idx[: n_missing_keys[sketch_idx]]
            checksums[offsets[sketch_idx] + empty_idx] = empty_idx
            has_key[offsets[sketch_idx] + empty_idx] = True
        keys = (checksums ^ np.repeat(mix64(band.astype(np.uint64)), n_segments))[
            has_key
        ]
        n_keys = sum_by_run(has_key, n_segments, np.int64)

        fields = [
            pa.array(band, pa.int32()),
            _as_binary(parity, n_fields * parity.itemsize),
            pa.ListArray.from_arrays(lengths_to_offsets(n_keys), keys.view(np.int64)),
        ]
        records = pa.StructArray.from_arrays(fields, ["band", "parity", "keys"])
        return pa.ListArray.from_arrays(lengths_to_offsets(n_bands), records)

    def _band_tops(self, max_size: int) -> np.ndarray:
        upper_bounds = [1]
        while upper_bounds[-1] < max_size:
            upper_bounds.append(math.ceil(upper_bounds[-1] * _BAND_GROWTH))
        return np.array(upper_bounds)


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Hamming distances between the rows of two matrices of 64-bit words."""
    distances = np.empty((len(left), len(right)), np.int64)
    for row, words in zip(distances, left):
        np.bitwise_count(words ^ right).sum(axis=1, out=row)
    return distances


def _scatter_xor(
    widths: np.ndarray, sizes: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """XOR ``values`` into a flattened array of rows at the given row-relative ``indices``.

    Row ``i`` has ``widths[i]`` fields and receives the next ``sizes[i]`` values.
    """
    fields = np.zeros(widths.sum(), values.dtype)
    np.bitwise_xor.at(
        fields, np.repeat(lengths_to_offsets(widths)[:-1], sizes) + indices, values
    )
    return fields


def _as_binary(values: np.ndarray, n_bytes: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(n_bytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(n_bytes), buffers)
