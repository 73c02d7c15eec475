"""Correctness and memory tests for the per-worker word encoding cache, using synthetic words."""

import tracemalloc

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from daylake.llm import plans, tokens


@pytest.fixture
def definition(spark) -> str:
    return plans.tokenization(spark).tokenizer.value["definition"]


def test_cache_uses_under_80_bytes_per_word(definition):
    encoder = tokens._Encoder(definition)
    texts = pa.array([" ".join(f"w{n}" for n in range(20_000))])
    encoder.encode(pa.array(["first"]))
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode(texts)
    python_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert python_bytes + pa.total_allocated_bytes() - arrow_bytes_before < 80 * 20_000


def test_full_cache_and_hash_collisions_do_not_affect_token_ids(
    definition, monkeypatch
):
    monkeypatch.setattr(tokens, "_MAX_CACHED_WORDS", 4)
    monkeypatch.setattr("xxhash.xxh3_64_intdigest", len)
    encoder = tokens._Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    for text in [
        "",
        "the cat sat",
        "a hat on the mat",
        "the cat sat on a long mat",
    ] * 2:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text]))[0].tolist() == expected
