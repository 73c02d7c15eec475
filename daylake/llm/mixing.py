"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

1. Convert the weights to a target word count per source, subject to a cap on repetition.
2. Split the word budget into fixed-size blocks and apportion them across the sources.
3. Hash-partition each source into shards and apportion its blocks across them in the same way.
4. Sort each shard's documents in seeded order and fill its quota with full passes over the shard,
   followed by a contiguous range of blocks starting at a seeded offset.

No task processes more than one shard of documents at a time, regardless of source size.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylake.llm.columns import ceil_div, text_or_empty, word_count
from daylake.runtime import materialize, create_small_df

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

MAX_SOURCES = 100_000

# The block size is reduced until the smallest target spans this many blocks, which bounds its
# rounding error.
_MIN_BLOCKS = 500


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix."""

    weights: Weights
    """A mapping from source to weight, or a function that builds one from the sources (sorted by
    code point, nulls last). Null is a valid source. Sources without a weight are excluded."""
    share: float = 1.0
    """Size of the mix as a fraction of the total word count."""
    max_epochs: int = 3
    """Maximum number of times a word can be sampled. A source's shortfall is redistributed to the
    other sources by weight."""
    block_words: int = 1024
    docs_per_shard: int = 4096
    seed: int = 0


def plan_mix(
    docs: DataFrame,
    recipe: Recipe,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the sampling plan for the mix, with one row per input row.

    The columns are ``doc_id, size, source_size, target, taken, source, copies, extra_from,
    extra_to``. The mix includes ``copies`` full copies of the document plus the word range
    ``[extra_from, extra_to)``, for a total of ``taken`` words. At most two documents per shard are
    partially sampled.

    Null or empty texts have size 0 and are never sampled. Duplicate rows and rows with null ids are
    treated as ordinary documents. Other columns are ignored. The result does not depend on the
    input partitioning.
    """
    return _build_selection(docs, recipe, id_col, text_col, source_col).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (
            F.col("copies") * F.col("size") + F.col("extra_to") - F.col("extra_from")
        ).alias("taken"),
        "source",
        "copies",
        "extra_from",
        "extra_to",
    )


def mix_documents(
    docs: DataFrame,
    recipe: Recipe,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each input row unchanged, repeated as many times as :func:`plan_mix` samples it.

    Texts are never truncated: a partial copy is rounded up to a full copy if it covers at least
    half of the document, and is dropped otherwise.
    """
    rounds_up = 2 * (F.col("extra_to") - F.col("extra_from")) >= F.col("size")
    copies = (F.col("copies") + rounds_up.cast("int")).cast("int")
    selected = _build_selection(docs, recipe, id_col, text_col, source_col).filter(
        "size > 0"
    )
    return selected.select(
        "document", F.explode(F.array_repeat(F.lit(0), copies))
    ).select("document.*")


def capped_targets(
    sizes: np.ndarray, weights: np.ndarray, budget: float, cap: float
) -> np.ndarray:
    """Allocate ``budget`` by weight, limiting each source to ``cap`` times its size."""
    targets = np.zeros(len(sizes))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (budget - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = is_active & (targets > cap * sizes)
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = cap * sizes[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def sainte_lague(votes: np.ndarray, seats: int) -> np.ndarray:
    """Apportion ``seats`` to the highest quotients ``votes / 1, votes / 3, votes / 5, ...``.

    Ties go to the party with the lower index. Guaranteed seats are assigned without enumerating
    their quotients, so the cost does not grow with the number of seats.
    """
    if not votes.any():
        return np.zeros(len(votes), np.int64)
    shares = votes / votes.sum()
    min_seats, max_seats = (
        np.floor(shares * max(total_seats, 0) + 0.5).astype(np.int64)
        for total_seats in (seats - len(votes), seats + len(votes))
    )
    party_idx = np.repeat(np.arange(len(votes)), max_seats - min_seats)
    prior_seats = (
        min_seats[party_idx]
        + np.arange(len(party_idx))
        - np.searchsorted(party_idx, party_idx)
    )
    ranking = np.argsort(-votes[party_idx] / (2 * prior_seats + 1), kind="stable")
    return min_seats + np.bincount(
        party_idx[ranking[: seats - min_seats.sum()]], minlength=len(votes)
    )


def _build_selection(
    docs: DataFrame, recipe: Recipe, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    prepared_docs = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        word_count(text_or_empty(text_col)).alias("size"),
        F.xxhash64(F.lit(recipe.seed), id_col, text_col).alias("lot"),
        F.struct("*").alias("document"),
    )
    sources, sharded = _shard(prepared_docs, recipe.docs_per_shard)
    shard_sizes = sharded.groupBy("source_no", "shard").agg(
        F.sum("size").alias("shard_size")
    )
    quotas = _compute_quotas(materialize(shard_sizes, "shard-sizes"), sources, recipe)

    shard_window = Window.partitionBy("source_no", "shard").orderBy("lot", "doc_id")
    doc_start = F.zeroifnull(
        F.sum("size").over(shard_window.rowsBetween(Window.unboundedPreceding, -1))
    )

    def to_doc_offset(offset_col: str) -> Column:
        return F.least(
            F.greatest(F.col(offset_col) - doc_start, F.lit(0)), F.col("size")
        )

    return sharded.join(
        quotas.hint("shuffle_hash"), ["source_no", "shard"]
    ).withColumns(
        {
            "copies": F.when(F.col("size") > 0, F.col("passes")).otherwise(0),
            "extra_from": to_doc_offset("run_start"),
            "extra_to": to_doc_offset("run_end"),
        }
    )


def _shard(docs: DataFrame, docs_per_shard: int) -> tuple[list[Source], DataFrame]:
    """Return the sorted sources, and the documents with ``source_no`` and ``shard`` assigned."""
    shard_counts = docs.groupBy("source").agg(ceil_div(F.count("*"), docs_per_shard))
    source_rows = (
        shard_counts.orderBy(F.asc_nulls_last("source"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    source_lookup = create_small_df(
        docs.sparkSession,
        [(source_no, *row) for source_no, row in enumerate(source_rows)],
        "source_no int, name string, n_shards long",
    )
    sharded = docs.join(
        F.broadcast(source_lookup), F.col("source").eqNullSafe(F.col("name"))
    )
    # Keep the join key non-nullable so later joins don't add a null filter that rehashes the text.
    shard = F.zeroifnull(F.pmod("lot", "n_shards"))
    return [row.source for row in source_rows], sharded.withColumn("shard", shard)


def _compute_quotas(
    shard_sizes: DataFrame, sources: list[Source], recipe: Recipe
) -> DataFrame:
    """Compute each shard's number of full ``passes`` and the extra word range to sample."""
    source_weights = (
        recipe.weights(sources) if callable(recipe.weights) else recipe.weights
    )
    weights = np.array([source_weights.get(source, 0) for source in sources], float)
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    totals = dict(shard_sizes.groupBy("source_no").agg(F.sum("shard_size")).collect())
    sizes = np.array([totals[source_no] for source_no in range(len(sources))], np.int64)
    targets = capped_targets(
        sizes, weights, recipe.share * sizes.sum(), recipe.max_epochs
    )
    min_target = min(targets[targets > 0], default=0)
    block_size = int(np.clip(min_target // _MIN_BLOCKS, 1, recipe.block_words))
    block_counts = sainte_lague(targets, round(targets.sum() / block_size))
    source_quotas = create_small_df(
        shard_sizes.sparkSession,
        zip(
            range(len(sources)), sizes.tolist(), targets.tolist(), block_counts.tolist()
        ),
        "source_no int, source_size long, target double, seats long",
    )

    def apportion_to_shards(source_shards: pa.Table) -> pa.Table:
        source_shards = source_shards.sort_by("shard")
        quota = sainte_lague(
            source_shards["shard_size"].to_numpy(), source_shards["seats"][0].as_py()
        )
        return source_shards.append_column("quota", pa.array(quota))

    joined = shard_sizes.join(F.broadcast(source_quotas), "source_no")
    schema = ", ".join(map(" ".join, [*joined.dtypes, ("quota", "long")]))
    shard_words = F.greatest("shard_size", F.lit(1))
    target_words = F.least(
        F.col("quota") * block_size, recipe.max_epochs * F.col("shard_size")
    )
    extra_words = target_words % shard_words
    n_offsets = F.call_function("div", shard_words - extra_words, F.lit(block_size)) + 1
    start = block_size * F.pmod(
        F.xxhash64(F.lit(recipe.seed), "source_no", "shard"), n_offsets
    )
    return (
        joined.groupBy("source_no")
        .applyInArrow(apportion_to_shards, schema)
        .withColumn("passes", F.call_function("div", target_words, shard_words))
        .withColumns({"run_start": start, "run_end": start + extra_words})
    )
