"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998) over integer symbol IDs.

Multiple models, such as one per language, are trained and stored together. A *grams* array has one
column per n-gram: the first row holds the model ID, and the remaining rows hold the symbols.

Training takes one shuffle per order. Tasks pre-aggregate n-gram counts and shuffle them in
compressed blocks, sharded by the hash of the full n-gram to avoid skew from frequent words or
contexts. Each shard emits continuation counts for its suffixes and follower counts for its contexts
to the next lower order, and is then written as a sorted hash array. No pruning is applied.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daylake.llm.arrays import (
    as_bytes,
    batch_by_size,
    hash_rows,
    downcast_unsigned,
    positions_in_runs,
    run_starts,
    iter_runs,
)
from daylake.llm.hash_arrays import (
    ENTRIES_PER_SHARD,
    HashReader,
    HashTable,
    assign_shards,
    compute_shard_count,
)
from daylake.llm.stages import store
from daylake.runtime import temporary_scratch

# Reserved symbols for start padding, end of text and out-of-vocabulary tokens.
START, END, UNKNOWN = 0, 1, 2
FIRST_SYMBOL = 3

# Values stored per n-gram: its own count, the total count of the n-grams that extend it, and how
# many of those have a count of 1, 2 and 3+.
_COUNT, _TOTAL, _FOLLOWERS = 0, 1, slice(2, 5)
_WIDTH = 5

# Default discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Number of n-grams a task buffers before flushing (map side) and before merging (reduce side).
_FLUSH_THRESHOLD = 500_000
_MERGE_THRESHOLD = 1_500_000

_BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int64(), "n_grams": pa.int64(), "block": pa.binary()}
)


@dataclass(frozen=True)
class NgramModels:
    """Persisted models: one table per order from 0 up, and discounts by order, model and count."""

    tables: tuple[HashTable, ...]
    discounts: np.ndarray

    @classmethod
    def at(
        cls, path: str, n_shards: Sequence[int], discounts: Sequence
    ) -> "NgramModels":
        """Open the models at ``path`` using the metadata from :meth:`description`."""
        tables = (
            _table(path, order, shard_count)
            for order, shard_count in enumerate(n_shards)
        )
        return cls(tuple(tables), np.array(discounts))

    def description(self) -> dict:
        """Return the JSON-serializable metadata needed to reopen the tables."""
        n_shards = [table.n_shards for table in self.tables]
        return {"n_shards": n_shards, "discounts": self.discounts.tolist()}

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.tables) - 1

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes the log10 probability of each n-gram's last symbol.

        Call this inside a task. The lowest order is interpolated with a uniform distribution over
        the model's symbols plus one unknown symbol.
        """
        readers = [HashReader(table) for table in self.tables]

        def score_ngrams(grams: np.ndarray) -> np.ndarray:
            model_ids = grams[0]
            for n in range(1, self.order + 1):
                context = readers[n - 1].lookup(hash_rows([model_ids, *grams[-n:-1]]))
                count = readers[n].lookup(hash_rows([model_ids, *grams[-n:]]), width=1)[
                    _COUNT
                ]
                if n == 1:
                    probs = 1 / (context[_FOLLOWERS].sum(axis=0) + 1)
                discounts = self.discounts[n]
                discounted = count - discounts[model_ids, np.minimum(count, 3)]
                backoff_mass = np.einsum(
                    "ij,ji->i", discounts[model_ids, 1:], context[_FOLLOWERS]
                )
                total = context[_TOTAL]
                np.divide(
                    discounted + backoff_mass * probs, total, out=probs, where=total > 0
                )
            return np.log10(probs)

        return score_ngrams

    def text_scorer(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Like :meth:`scorer` for model 0, but over concatenated texts and their ``lengths``.

        In contiguous text, an n-gram's context is the (n-1)-gram ending one symbol earlier. Its
        lookup result is reused, so each table is searched once instead of twice.
        """
        readers = [HashReader(table) for table in self.tables]

        def score_symbols(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            # Append an all-START n-gram to serve as the context of each text's first symbol.
            padded = np.pad(symbols, (0, 1), constant_values=START)
            grams = ngrams(padded, np.append(lengths, 1), self.order)
            prev_idx = (
                np.where(positions_in_runs(lengths) > 0, np.arange(len(symbols)), 0) - 1
            )
            contexts = readers[0].lookup(hash_rows(grams[:1, :1]))
            context_idx = 0
            probs = np.full(len(symbols), 1 / (contexts[_FOLLOWERS].sum() + 1))
            for n in range(1, self.order + 1):
                keys = hash_rows([grams[0], *grams[-n:]])
                width = 1 if n == self.order else None
                entries, entry_idx = readers[n].lookup_distinct(keys, width)
                count = entries[_COUNT]
                discounts = self.discounts[n, 0]
                discounted = (count - discounts[np.minimum(count, 3)])[entry_idx[:-1]]
                backoff_mass = np.einsum(
                    "i,ij->j", discounts[1:], contexts[_FOLLOWERS]
                )[context_idx]
                total = contexts[_TOTAL][context_idx]
                np.divide(
                    discounted + backoff_mass * probs, total, out=probs, where=total > 0
                )
                contexts = entries
                context_idx = entry_idx[prev_idx]
            return np.log10(probs)

        return score_symbols


def train_ngram_models(
    df: DataFrame,
    extract_grams: Callable[
        [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
    ],
    path: str,
    order: int,
    n_models: int,
    n_shards: int,
    entries_per_shard: int = ENTRIES_PER_SHARD,
) -> NgramModels:
    """Train models on the ``(grams, counts)`` that ``extract_grams`` yields for ``df``.

    The tables are written to the new directory ``path``. Counts are aggregated in at least
    ``n_shards`` shards, which are coalesced if few distinct n-grams remain.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    n_shards = compute_shard_count(n_shards, 1)

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in batch_by_size(
            extract_grams(batches), lambda chunk: len(chunk[1]), _FLUSH_THRESHOLD
        ):
            grams, counts = map(np.hstack, zip(*chunks))
            yield _to_shards(grams, counts[np.newaxis], n_shards)

    blocks = df.mapInArrow(emit_blocks, from_arrow_schema(_BLOCK_SCHEMA))
    tables, count_stats = _build_tables(
        blocks, path, order, n_shards, entries_per_shard
    )
    discounts = np.tile([0, *_FALLBACK_DISCOUNTS], (order + 1, n_models, 1))
    for n, model_id, *counts_of_counts in count_stats:
        discounts[n, model_id, 1:] = modified_discounts(*counts_of_counts)
    return NgramModels(tuple(tables), discounts)


def ngrams(symbols: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram (model 0) ending at each symbol, for concatenated texts of ``lengths``."""
    grams = np.zeros((order + 1, len(symbols)), symbols.dtype)
    positions = positions_in_runs(lengths)
    for lag in range(order):
        grams[order - lag] = np.where(positions >= lag, np.roll(symbols, lag), START)
    return grams


def modified_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    if not (n1 and n2 and n3):
        return _FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _build_tables(
    blocks: DataFrame, path: str, order: int, n_shards: int, entries_per_shard: int
) -> tuple[list[HashTable], list[Row]]:
    """Build the tables for this and all lower orders, and return them with their counts of counts.

    The aggregated counts are stored, compressed, only until their table is written. Lower orders
    are written first, so that the largest table and the shuffle files never occupy disk together.
    """
    with temporary_scratch(blocks.sparkSession):
        aggregated = _reduce_by_shard(blocks, order, n_shards)
        target_shards = compute_shard_count(
            aggregated.agg(F.sum("n_grams")).first()[0], entries_per_shard
        )
        if (coalesce_factor := n_shards // target_shards) > 2:
            coalesced = aggregated.withColumn(
                "shard", F.floor(F.col("shard") / coalesce_factor)
            )
            aggregated, n_shards = (
                _reduce_by_shard(coalesced, order, target_shards),
                target_shards,
            )
        tables, count_stats = [], []
        if order:
            lower_blocks = _derive_lower_order(aggregated, order, n_shards)
            tables, count_stats = _build_tables(
                lower_blocks, path, order - 1, n_shards, entries_per_shard
            )
        table = _table(path, order, n_shards)
        return [*tables, table], count_stats + _write_table(aggregated, order, table)


def _table(path: str, order: int, n_shards: int) -> HashTable:
    return HashTable(f"{path}/order-{order}", n_shards, _WIDTH)


def _reduce_by_shard(blocks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Reduce to one block per shard, even if empty, so that a missing file is always an error."""

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_blocks = (
            block for batch in batches for block in as_bytes(batch["block"]) if block
        )
        yield pa.RecordBatch.from_pylist(
            [_make_block(key[0].as_py(), _merge_blocks(shard_blocks, order))],
            _BLOCK_SCHEMA,
        )

    all_shards = blocks.sparkSession.range(0, n_shards, 1, 1).toDF("shard")
    padded_blocks = blocks.unionByName(all_shards, allowMissingColumns=True)
    return store(
        padded_blocks.groupBy("shard").applyInArrow(merge_shard, blocks.schema),
        "gram-counts",
    )


def _derive_lower_order(aggregated: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Derive the suffix and context blocks of the next lower order."""

    def emit_lower_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, grams, counts in _iter_shards(batches, order):
            # All-START n-grams appear only as contexts and have no count of their own.
            is_observed = counts[_COUNT] > 0
            grams = grams.compress(is_observed, axis=1)
            count = counts[_COUNT][is_observed]
            continuation_counts = np.ones((1, len(count)), np.uint8)
            context_counts = np.stack(
                [np.zeros_like(count), count, count == 1, count == 2, count > 2]
            )
            yield _to_shards(np.delete(grams, 1, axis=0), continuation_counts, n_shards)
            yield _to_shards(grams[:-1], context_counts, n_shards)

    return aggregated.mapInArrow(emit_lower_order, aggregated.schema)


def _write_table(aggregated: DataFrame, order: int, table: HashTable) -> list[Row]:
    """Write the table and return counts of counts as ``(order, model, n1, n2, n3, n4)`` rows."""

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grams, counts in _iter_shards(batches, order):
            table.write_shard(shard, hash_rows(grams), counts)
            n_models = int(grams[0].max()) + 1 if grams.size else 0
            counts_of_counts = {
                f"n{n}": np.bincount(
                    grams[0][counts[_COUNT] == n].astype(int), minlength=n_models
                )
                for n in range(1, 5)
            }
            yield pa.record_batch({"model": np.arange(n_models), **counts_of_counts})

    count_stats = aggregated.mapInArrow(
        write_shards, "model long, n1 long, n2 long, n3 long, n4 long"
    )
    by_model = count_stats.withColumn("order", F.lit(order)).groupBy("order", "model")
    return by_model.sum("n1", "n2", "n3", "n4").collect()


def _iter_shards(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[tuple]:
    """Yield ``(shard ID, grams, counts)`` for each aggregated shard."""
    for batch in batches:
        for shard, block in zip(batch["shard"], batch["block"]):
            yield shard.as_py(), *np.split(_unpack(block.as_py(), order), [order + 1])


def _aggregate_counts(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by n-gram and return the sorted hashes, distinct n-grams and summed counts."""
    keys = hash_rows(grams)
    sort_idx = keys.argsort()
    starts = run_starts(keys[sort_idx])
    sums = [
        downcast_unsigned(np.add.reduceat(row[sort_idx], starts, dtype=np.int64))
        for row in counts
    ]
    return keys[sort_idx[starts]], grams.take(sort_idx[starts], axis=1), np.stack(sums)


def _to_shards(grams: np.ndarray, counts: np.ndarray, n_shards: int) -> pa.RecordBatch:
    keys, grams, counts = _aggregate_counts(grams, counts)
    shard_runs = iter_runs(assign_shards(keys, n_shards))
    blocks = [
        _make_block(shard, [*grams[:, run], *counts[:, run]])
        for shard, run in shard_runs
    ]
    return pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def _merge_blocks(blocks: Iterable[bytes], order: int) -> np.ndarray:
    """Merge blocks incrementally, so memory scales with distinct n-grams rather than input size."""
    pending, n_pending = [np.zeros((order + 1 + _WIDTH, 0), np.uint8)], 0

    def merge_pending() -> np.ndarray:
        return np.vstack(
            _aggregate_counts(*np.split(np.hstack(pending), [order + 1]))[1:]
        )

    for block in blocks:
        pending.append(_unpack(block, order))
        n_pending += pending[-1].shape[1]
        if n_pending > max(_MERGE_THRESHOLD, pending[0].shape[1]):
            pending, n_pending = [merge_pending()], 0
    return merge_pending()


def _make_block(shard: int, rows: Sequence[np.ndarray]) -> dict:
    return {"shard": shard, "n_grams": len(rows[0]), "block": _pack(rows)}


def _pack(rows: Sequence[np.ndarray]) -> bytes:
    """Serialize rows of small integers, split into byte planes for better compression."""
    widths = [(int(row.max(initial=0)).bit_length() + 7) // 8 for row in rows]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(widths) * len(rows[0])
    )
    chunks = [bytes([len(rows), *widths])]
    for row, width in zip(rows, widths):
        for byte_idx in range(width):
            chunks.append(compressor.compress((row >> 8 * byte_idx).astype(np.uint8)))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def _unpack(block: bytes, order: int) -> np.ndarray:
    """Deserialize a block into n-gram rows followed by count rows. Omitted counts default to 0."""
    widths = block[1 : 1 + block[0]]
    payload = np.frombuffer(zstandard.decompress(block[1 + block[0] :]), np.uint8)
    planes = payload.reshape(sum(widths), len(payload) // max(sum(widths), 1))
    dtype = np.min_scalar_type(256 ** max(widths) - 1)
    rows = np.zeros((order + 1 + _WIDTH, planes.shape[1]), dtype)
    targets = (
        (row, byte_idx) for row, width in zip(rows, widths) for byte_idx in range(width)
    )
    for (row, byte_idx), plane in zip(targets, planes):
        row |= plane.astype(dtype) << 8 * byte_idx
    return rows
