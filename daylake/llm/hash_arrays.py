"""Count tables keyed by 64-bit hash, stored as sorted arrays for in-place binary search.

A table is a directory of Arrow files, range-partitioned by hash. Tasks write and read the files
directly, so no single machine handles all of them. Files on a mounted file system are
memory-mapped, which lets workers on the same machine share pages. Other storage backends do not
support memory mapping, so their files are read in full.
"""

from collections import OrderedDict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from daylake.llm.arrays import hash_rows, downcast_unsigned, iter_runs
from daylake.workers import files

ENTRIES_PER_SHARD = 1_000_000

# Shard cache limits per reader: a process has limited memory maps and limited memory for copies.
_MAX_OPEN_SHARDS = 8192
_MAX_COPIED_BYTES = 128 * 1024 * 1024


def compute_shard_count(
    n_entries: int, entries_per_shard: int = ENTRIES_PER_SHARD
) -> int:
    """Return the shard count, rounded up to a power of two so adjacent shards can be merged."""
    return 1 << (max(n_entries - 1, 0) // entries_per_shard).bit_length()


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each hash. The mapping is monotonically non-decreasing."""
    return (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)


@dataclass(frozen=True)
class HashTable:
    """A sharded table, described by its path, shard count and number of counts per hash."""

    path: str
    n_shards: int
    width: int

    def file(self, shard: int) -> str:
        """Return the file path of a shard."""
        return f"{self.path}/shard-{shard:07d}.arrow"

    def write_shard(self, shard: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Write sorted, distinct hashes with ``width`` rows of counts. The write is idempotent.

        Counts are dictionary-encoded because few distinct combinations occur.
        """
        codes = pa.array(hash_rows(counts)).dictionary_encode()
        representative_indices = np.zeros(len(codes.dictionary), np.int64)
        representative_indices[codes.indices.to_numpy()] = np.arange(len(keys))
        dictionary = pa.FixedSizeListArray.from_arrays(
            downcast_unsigned(counts[:, representative_indices].T).ravel(), self.width
        )
        encoded = pa.DictionaryArray.from_arrays(
            downcast_unsigned(codes.indices.to_numpy()), dictionary
        )
        batch = pa.record_batch({"hash": keys, "counts": encoded})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        files.write(self.file(shard), [sink.getvalue()])


class HashReader:
    """Looks up hashes in a table, lazily opening and caching its shards."""

    def __init__(self, table: HashTable):
        self._table = table
        self._open: OrderedDict[int, pa.RecordBatch] = OrderedDict()
        self._is_mapped = isinstance(files.resolve(table.path)[0], fs.LocalFileSystem)

    def lookup(self, keys: np.ndarray, width: int | None = None) -> np.ndarray:
        """Return an array with one row per count and one column per key.

        If ``width`` is set, only the first ``width`` counts are returned. Missing keys get zeros.
        """
        counts, inverse_indices = self.lookup_distinct(keys, width)
        return counts.T.take(inverse_indices, axis=0).T

    def lookup_distinct(
        self, keys: np.ndarray, width: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the :meth:`lookup` result for the distinct keys, plus each key's index into it."""
        width = width or self._table.width
        distinct_keys, inverse_indices = np.unique(keys, return_inverse=True)
        result = np.zeros((len(distinct_keys), width), np.int64)
        for shard, key_range in iter_runs(
            assign_shards(distinct_keys, self._table.n_shards)
        ):
            hashes, counts = self._shard(shard).columns
            if len(hashes):
                shard_keys = hashes.to_numpy()
                positions = np.minimum(
                    shard_keys.searchsorted(distinct_keys[key_range]),
                    len(shard_keys) - 1,
                )
                dictionary = counts.dictionary.values.to_numpy().reshape(
                    -1, self._table.width
                )
                candidate_counts = dictionary.take(
                    counts.indices.to_numpy()[positions], axis=0
                )[:, :width]
                result[key_range] = (
                    candidate_counts
                    * (shard_keys[positions] == distinct_keys[key_range])[:, np.newaxis]
                )
        return result.T, inverse_indices

    def _shard(self, shard: int) -> pa.RecordBatch:
        if shard not in self._open:
            while self._is_full():
                # Evict the most recently opened shard: access is cyclic, so it is reused last.
                self._open.popitem()
            file_system, path = files.resolve(self._table.file(shard))
            opener = pa.memory_map if self._is_mapped else file_system.open_input_file
            with opener(path) as source:
                self._open[shard] = pa.ipc.open_file(source).get_batch(0)
        return self._open[shard]

    def _is_full(self) -> bool:
        if self._is_mapped:
            return len(self._open) >= _MAX_OPEN_SHARDS
        return sum(batch.nbytes for batch in self._open.values()) > _MAX_COPIED_BYTES
