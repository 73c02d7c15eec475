"""Tests that sequence packing and token shards preserve each document's token IDs."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daylake.llm import plans
from daylake.llm.best_fit import best_fit_decreasing
from daylake.llm.packing import pack_documents, pack_items
from daylake.llm.token_shards import TokenShard, write_token_shards
from daylake.llm.tokens import load_tokenization
from daylake.runtime import create_small_df
from tests.llm.corpus import make_documents_df, read_documents
from tests.support import rows

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def compute_expected_pieces(
    docs: list[dict], seq_len: int = 4096, tokenizer_file: str = "word_bpe_49k.json"
) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    pieces = Counter()
    for doc in docs:
        token_ids = [
            *tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        for start in range(0, len(token_ids), seq_len):
            piece_ids = np.array(token_ids[start : start + seq_len], "<u4")
            pieces[
                doc["doc_id"],
                start // seq_len,
                start,
                len(piece_ids),
                zlib.crc32(piece_ids),
            ] += 1
    return pieces


def check_contiguous_and_get_loads(placements: list[tuple], capacity: int) -> list[int]:
    """Assert sorted (bin, offset, length) rows are contiguous and fit capacity; return bin loads."""
    loads = defaultdict(int)
    for *bin_key, offset, length in placements:
        assert offset == loads[tuple(bin_key)]
        loads[tuple(bin_key)] += length
    assert all(load <= capacity for load in loads.values())
    return list(loads.values())


@given(
    st.integers(1, 33).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    bins, offsets = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    assert sorted(
        check_contiguous_and_get_loads(sorted(zip(bins, offsets, sizes)), capacity)
    ) == sorted(loads)


def test_sequences_contain_all_pieces_with_little_padding(spark, corpus_dir):
    packed_df = plans.packed_sequences(spark, corpus_dir)
    assert Counter(rows(packed_df, *PIECE_COLUMNS)) == compute_expected_pieces(
        read_documents(corpus_dir)
    )
    loads = check_contiguous_and_get_loads(
        rows(packed_df, "sequence_id", "offset", "length"), 4096
    )
    assert len(loads) <= math.ceil(1.01 * sum(loads) / 4096) + 1


def test_merging_underfilled_bins_reduces_bin_count(spark):
    rng = random.Random(1)
    sizes = [rng.randint(1, 300) for _ in range(4000)]
    items_df = create_small_df(spark, enumerate(sizes), "item long, length long")

    def count_bins(fill_threshold: float) -> int:
        placements_df = pack_items(
            items_df, 1000, items_per_group=40, nearly_full=fill_threshold
        )
        loads = check_contiguous_and_get_loads(
            rows(placements_df.join(items_df, "item"), "bin", "offset", "length"), 1000
        )
        assert sum(loads) == sum(sizes)
        return len(loads)

    n_bins_merged = count_bins(0.97)
    n_bins_unmerged = count_bins(0)
    assert n_bins_merged < 1.02 * sum(sizes) / 1000 < 0.97 * n_bins_unmerged


def test_merging_terminates_when_no_bins_can_be_combined(spark):
    items_df = create_small_df(spark, enumerate([6] * 100), "item long, length long")
    assert rows(pack_items(items_df, 10, items_per_group=10)) == [
        (i, i, 0) for i in range(100)
    ]


def test_packing_ignores_extra_columns(spark, cluttered_docs, odd_dir):
    packed_df = pack_documents(cluttered_docs, plans.tokenization(spark))
    assert Counter(rows(packed_df, *PIECE_COLUMNS)) == compute_expected_pieces(
        read_documents(odd_dir)
    )


def test_shard_index_lists_all_pieces(spark, corpus_dir):
    index_df = plans.export_token_shards(spark, corpus_dir)
    assert Counter(rows(index_df, *PIECE_COLUMNS)) == compute_expected_pieces(
        read_documents(corpus_dir)
    )
    check_contiguous_and_get_loads(
        rows(index_df, "shard", "row", "offset", "length"), 4096
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_shards_round_trip_token_ids_segments_and_positions(
    spark, cluttered_docs, odd_dir, tmp_path, name
):
    tokenization = load_tokenization(spark, 1, 100, tokenizer_path(name))
    index_df = write_token_shards(
        cluttered_docs.repartition(2), f"{tmp_path}/out", tokenization
    )
    assert Counter(rows(index_df, *PIECE_COLUMNS)) == compute_expected_pieces(
        read_documents(odd_dir), 100, name
    )
    for (shard_dir,) in set(rows(index_df, "shard")):
        shard = TokenShard.read(f"{tmp_path}/out/{shard_dir}")
        positions = np.full(shard.input_ids.shape, -1)
        bounds = {shard.input_ids.size}
        for piece in index_df.filter(index_df.shard == shard_dir).collect():
            span = piece.row, slice(piece.offset, piece.offset + piece.length)
            assert zlib.crc32(shard.input_ids[span].astype("<u4")) == piece.ids_crc32
            positions[span] = range(piece.length)
            bounds |= {100 * piece.row + span[1].start, 100 * piece.row + span[1].stop}
        assert (shard.position_ids() == positions).all()
        assert not shard.input_ids[positions < 0].any()
        assert shard.cu_seqlens.tolist() == sorted(bounds)


def test_rejects_existing_output_dir_and_dtype_overflow(spark, tmp_path):
    docs_df = make_documents_df(spark, ["some words"])
    tokenization = plans.tokenization(spark)
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, str(tmp_path), tokenization)
    with pytest.raises(Exception, match="does not fit uint8"):
        write_token_shards(docs_df, f"{tmp_path}/out", tokenization, dtype="u1")
