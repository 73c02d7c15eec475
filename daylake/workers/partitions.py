"""Name and write the Hive-style partition directories of a Parquet table."""

import re
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from daylake.workers import files

# Characters that Spark percent-encodes in partition directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def folder_name(column: str, value: str | date | None) -> str:
    """Return the directory name that Spark uses for a partition value."""
    encoded = _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", str(value or _HIVE_DEFAULT_PARTITION)
    )
    return f"{column}={encoded}"


def write_missing_partitions(
    batches: Iterator[pa.RecordBatch],
    table_path: str,
    partition_cols: Sequence[str],
    file_name: str,
    metadata: Mapping[str, str],
) -> Iterator[pa.RecordBatch]:
    """Write missing partitions and yield the batches that belong to existing ones.

    The input must be sorted by partition. A directory containing only ``file_name`` is treated as
    missing, so task retries are idempotent.
    """
    for partition_values, group in groupby(
        _split_by_partition(map(_fill_null_variants, batches), partition_cols),
        lambda item: item[0],
    ):
        partition_dir = "/".join(
            [table_path, *map(folder_name, partition_cols, partition_values)]
        )
        partition_batches = (batch for _, batch in group)
        if any(
            name != file_name
            for name, _ in files.entries(partition_dir, recursive=False)
        ):
            yield from partition_batches
        else:
            table = pa.Table.from_batches(partition_batches).drop_columns(
                list(partition_cols)
            )
            buffer = pa.BufferOutputStream()
            pq.write_table(
                table.replace_schema_metadata(metadata), buffer, compression="snappy"
            )
            files.write(f"{partition_dir}/{file_name}", [buffer.getvalue()])


def _split_by_partition(
    batches: Iterator[pa.RecordBatch], partition_cols: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches at partition boundaries, yielding (partition values, slice) pairs."""
    for batch in filter(len, batches):
        keys = [
            batch[name].dictionary_encode("encode").indices.to_numpy()
            for name in partition_cols
        ]
        boundaries = np.flatnonzero(np.diff(keys).any(axis=0)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield tuple(batch[name][start].as_py() for name in partition_cols), batch[
                start:end
            ]


def _fill_null_variants(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Fill the non-nullable binary fields of null variants with empty bytes, as Parquet requires."""

    def fill_nulls(array: pa.Array, field: pa.Field) -> pa.Array:
        data_type = field.type
        if pa.types.is_struct(data_type):
            children = [
                fill_nulls(array.field(i), child_field)
                for i, child_field in enumerate(data_type)
            ]
            null_mask = array.is_null() if array.null_count else None
            return pa.StructArray.from_arrays(
                children, fields=list(data_type), mask=null_mask
            )
        if pa.types.is_nested(data_type):
            parent_buffers = array.buffers()[:2]
            elements = [fill_nulls(array.values, data_type.field(0))]
            return pa.Array.from_buffers(
                data_type, len(array), parent_buffers, -1, array.offset, elements
            )
        is_binary = data_type in (pa.binary(), pa.large_binary())
        return array.fill_null(b"") if is_binary and not field.nullable else array

    return pa.record_batch(
        list(map(fill_nulls, batch.columns, batch.schema)), batch.schema
    )
