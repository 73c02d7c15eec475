"""Training-ready binary shards of token ids.

Each task tokenizes its documents, packs the resulting pieces into rows of ``max_tokens`` using
best-fit-decreasing, and writes a shard once it has buffered enough tokens. Token data is never
shuffled. A shard is a directory of three NumPy files that a trainer can memory-map:

- ``input_ids.npy``: the token id matrix, one right-padded row per sequence
- ``cu_seqlens.npy``: cumulative segment lengths over the flattened matrix, starting at 0, as
  expected by variable-length attention. A row's padding is a separate segment.
- ``position_resets.npy``: one bit per token, set at the start of each piece, where positions reset
  to 0. A segment without that bit is padding.
"""

import hashlib
import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.arrays import batch_by_size, lengths_to_offsets, positions_in_runs
from daylake.llm.best_fit import best_fit_decreasing
from daylake.llm.stages import resolve_output_dir
from daylake.llm.tokens import Pieces, Tokenization, piece_schema
from daylake.runtime import materialize_at
from daylake.workers import files

TOKENS_PER_SHARD = 8 * 1024 * 1024


class TokenShard(NamedTuple):
    """The arrays that make up one shard."""

    input_ids: np.ndarray
    cu_seqlens: np.ndarray
    position_resets: np.ndarray

    @classmethod
    def read(cls, shard_dir: str) -> "TokenShard":
        """Load a shard from a directory referenced by the index."""
        contents = (
            b"".join(files.read_chunks(f"{shard_dir}/{name}.npy"))
            for name in cls._fields
        )
        return cls(*(np.load(io.BytesIO(content)) for content in contents))

    def write(self, shard_dir: str) -> None:
        """Write each array atomically to its own file."""
        for name, array in zip(self._fields, self):
            buffer = io.BytesIO()
            np.save(buffer, array)
            files.write(f"{shard_dir}/{name}.npy", [buffer.getbuffer()])

    def position_ids(self) -> np.ndarray:
        """Return each token's position in its piece (-1 for padding), shaped like ``input_ids``."""
        is_piece_start = np.unpackbits(
            self.position_resets, axis=1, count=self.input_ids.shape[1]
        )
        lengths = np.diff(self.cu_seqlens)
        token_mask = np.repeat(is_piece_start.ravel()[self.cu_seqlens[:-1]], lengths)
        return np.where(token_mask, positions_in_runs(lengths), -1).reshape(
            self.input_ids.shape
        )


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenization: Tokenization,
    id_col: str = "doc_id",
    text_col: str = "text",
    pad_id: int = 0,
    dtype: str = "<u2",
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Write shards to the new directory ``path`` and return their index, saved at ``<path>/index``.

    The index has one row per piece: ``doc_id, piece, start, length, ids_crc32, shard, row, offset``.
    Concatenating a document's pieces in order reproduces its token ids. Only shards listed in the
    index are valid. Shard names include a content hash, so task retries cannot corrupt them.

    Each input row is a separate document, even if it is a duplicate or has a null id. Null or empty
    text produces only the end token. Other columns are ignored, and empty input produces no shards.
    A token id that overflows ``dtype`` raises an error.
    """
    path = resolve_output_dir(docs.sparkSession, path, "token-shards")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_batches = batch_by_size(
            tokenization.pieces(batches), lambda part: len(part.ids), tokens_per_shard
        )
        for shard_idx, parts in enumerate(shard_batches):
            metadata, ids = zip(*parts)
            pieces = Pieces(pa.concat_batches(metadata), np.concatenate(ids))
            lengths = pieces.rows["length"].to_numpy()
            row_indices, offsets = best_fit_decreasing(lengths, tokenization.max_tokens)
            matrix = np.full(
                (row_indices.max() + 1, tokenization.max_tokens), pad_id, dtype
            )
            shard = _fill_shard(
                matrix,
                pieces.ids,
                lengths,
                row_indices * tokenization.max_tokens + offsets,
            )
            digest = hashlib.sha256(shard.input_ids)
            digest.update(shard.cu_seqlens)
            shard_name = f"shard-{TaskContext.get().partitionId():06d}-{shard_idx}-{digest.hexdigest()[:16]}"
            shard.write(f"{path}/{shard_name}")
            location_cols = {
                "shard": pa.repeat(shard_name, len(row_indices)),
                "row": row_indices,
                "offset": offsets,
            }
            yield pa.record_batch(
                dict(zip(pieces.rows.schema.names, pieces.rows.columns)) | location_cols
            )

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"{piece_schema(texts.dtypes[0][1])}, shard string, row long, offset long"
    return materialize_at(texts.mapInArrow(write_partition, schema), f"{path}/index")


def _fill_shard(
    matrix: np.ndarray, ids: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
) -> TokenShard:
    """Build a shard by copying each piece to its offset in the flattened matrix."""
    if ids.max() > np.iinfo(matrix.dtype).max:
        raise ValueError(f"token id {ids.max()} does not fit {matrix.dtype}")
    flat = matrix.reshape(-1)
    for start, piece in zip(
        offsets.tolist(), np.split(ids, lengths_to_offsets(lengths)[1:-1])
    ):
        flat[start : start + len(piece)] = piece
    resets = np.zeros(matrix.shape, bool)
    resets.reshape(-1)[offsets] = True
    cu_seqlens = np.unique(np.concatenate([offsets, offsets + lengths, [matrix.size]]))
    return TokenShard(matrix, cu_seqlens.astype("<i4"), np.packbits(resets, axis=1))
