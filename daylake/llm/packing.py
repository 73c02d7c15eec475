"""Pack documents into training sequences using hierarchical residual bin packing.

Document pieces are hash-partitioned into groups of bounded size, and each group is packed with
best-fit decreasing. Nearly full bins are final. Underfull bins become the items of the next level,
which merges several groups so that residuals from different groups can be packed together. Only
lengths are shuffled, never tokens.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.best_fit import best_fit_decreasing
from daylake.llm.stages import store
from daylake.llm.tokens import Tokenization, piece_schema

ITEMS_PER_GROUP = 50_000
FAN_IN = 16
NEARLY_FULL = 0.99


def pack_documents(
    docs: DataFrame,
    tokenization: Tokenization,
    id_col: str = "doc_id",
    text_col: str = "text",
    items_per_group: int = ITEMS_PER_GROUP,
) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Each sequence holds at most ``tokenization.max_tokens`` tokens, contiguous from offset 0. Every
    input row is treated as a separate document, including duplicates and rows with null ids. A null
    or empty text yields one single-token piece. Other columns are ignored, and empty input produces
    empty output.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = texts.mapInArrow(
        lambda batches: (
            piece_batch.rows for piece_batch in tokenization.pieces(batches)
        ),
        piece_schema(texts.dtypes[0][1]),
    )
    stored_pieces = store(
        pieces.withColumn("item", F.monotonically_increasing_id()), "pieces"
    )
    assignments = pack_items(
        stored_pieces.select("item", "length"), tokenization.max_tokens, items_per_group
    )
    return (
        stored_pieces.join(assignments, "item")
        .drop("item")
        .withColumnRenamed("bin", "sequence_id")
    )


def pack_items(
    items: DataFrame,
    capacity: int,
    items_per_group: int = ITEMS_PER_GROUP,
    nearly_full: float = NEARLY_FULL,
) -> DataFrame:
    """Pack items into bins and return ``item, bin, offset``.

    ``items`` must be materialized and have a unique numeric ``item`` id and a ``length``.

    Each bin takes the id of its first item. Merging stops when one group remains, or when there are
    too many underfull bins to reduce the group count (e.g. when very few of them fit together).
    """
    levels: list[DataFrame] = []
    n_groups = max(1, math.ceil(items.count() / items_per_group))
    while True:
        group_id = F.pmod(F.xxhash64("item", F.lit(len(levels))), F.lit(n_groups))
        packed = (
            items.withColumn("group", group_id)
            .groupBy("group")
            .applyInArrow(
                _make_group_packer(capacity),
                "item long, bin long, offset long, load long",
            )
        )
        levels.append(store(packed, "bins"))
        if n_groups == 1:
            break
        is_underfull = (F.col("offset") == 0) & (F.col("load") < nearly_full * capacity)
        items = (
            levels[-1]
            .filter(is_underfull)
            .select("item", F.col("load").alias("length"))
        )
        next_n_groups = max(
            math.ceil(n_groups / FAN_IN), math.ceil(items.count() / items_per_group)
        )
        if next_n_groups >= n_groups:
            break
        n_groups = next_n_groups

    assignments = levels.pop().drop("load")
    for level in reversed(levels):
        assignments = level.join(
            assignments.toDF("bin", "outer_bin", "shift"), "bin", "left"
        ).select(
            "item",
            F.coalesce("outer_bin", "bin").alias("bin"),
            (F.col("offset") + F.zeroifnull("shift")).alias("offset"),
        )
    return assignments


def _make_group_packer(capacity: int) -> Callable[[pa.Table], pa.Table]:
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("item")
        item_ids = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        loads = np.bincount(bins, lengths).astype(np.int64)
        first_items = np.zeros(len(loads), np.int64)
        first_items[bins[offsets == 0]] = item_ids[offsets == 0]
        return pa.table(
            {
                "item": item_ids,
                "bin": first_items[bins],
                "offset": offsets,
                "load": loads[bins],
            }
        )

    return pack_group
