"""Apply a function with side effects, such as a file write, to every row of a DataFrame."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daylake.functions.text import ColumnOrName, column
from daylake.runtime import as_struct

BATCH_BYTES = 32 * 1024 * 1024


def for_each_row(
    df: DataFrame,
    action: Callable[..., tuple],
    input_cols: Sequence[ColumnOrName],
    result_schema: str,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Call ``action`` on each row's ``input_cols``; return ``passthrough_cols`` and the results.

    Rows with a null input are skipped and get null results. Rows are processed in Arrow batches,
    and output batches are split by size to limit task memory when results are large. Evaluation
    is lazy, and ``action`` runs again whenever its task is retried or recomputed.
    """
    passthrough_fields = [df.schema[name] for name in passthrough_cols]
    result_struct = as_struct(result_schema)
    result_type = pa.struct(to_arrow_schema(result_struct))
    n_passthrough = len(passthrough_cols)
    null_result = (None,) * len(result_struct)

    def build_output_batch(
        batch: pa.RecordBatch, end: int, results: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = batch.slice(end - len(results), len(results)).columns[
            :n_passthrough
        ]
        result_arrays = pa.array(results, result_type).flatten()
        return pa.record_batch(
            [*passthrough_arrays, *result_arrays],
            names=[*passthrough_cols, *result_struct.names],
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, n_bytes = [], 0
            inputs = (array.to_pylist() for array in batch.columns[n_passthrough:])
            for end, row in enumerate(zip(*inputs), start=1):
                results.append(null_result if None in row else action(*row))
                n_bytes += sum(
                    len(value) for value in results[-1] if isinstance(value, bytes)
                )
                if n_bytes >= BATCH_BYTES or end == batch.num_rows:
                    yield build_output_batch(batch, end, results)
                    results, n_bytes = [], 0

    aliased_cols = [
        column(col).alias(f"_argument_{i}") for i, col in enumerate(input_cols)
    ]
    return df.select(*passthrough_cols, *aliased_cols).mapInArrow(
        process_batches, StructType([*passthrough_fields, *result_struct])
    )
