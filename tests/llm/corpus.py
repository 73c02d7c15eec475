"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from daylake.runtime import create_small_df

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": "ka lo mi ta ne su ri pa".split(),
    "bb": "sch en ung ver ig keit bau zu".split(),
    "cc": "é eau oi que ment ç ou gn".split(),
}


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly delete words or replace them with one or two copies of a random token."""
    tokens = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = [f"x{rng.randrange(10**6)}"] * rng.randint(
            len(tokens) == 1, 2
        )
    return " ".join(tokens)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def make_edge_case_documents() -> list[tuple]:
    """Build ``documents`` rows covering nulls, duplicates, ties, and empty and very long texts."""
    rng = random.Random(3)
    duplicate_text = generate_text(rng, 80)
    long_text = generate_text(rng, 30_000, "bb")
    rows = [
        (1, None, "aa", "web"),
        (2, "", None, "web"),
        (3, " \t\n\x0b\x0c\r", "aa", None),
        (4, "one", "aa", "Web"),
        (5, "ONE", None, None),
        (6, "12 34 !!", "bb", "é"),
        (7, "Éa b   😀#\x00 K İ <|endoftext|>\r\nline\nline\n\n\nline\r\n", "cc", "é"),
        (8, duplicate_text, "aa", "books"),
        (8, duplicate_text, "aa", "books"),
        (8, generate_text(rng, 60), "aa", "books"),
        (None, duplicate_text, "aa", "books"),
        (None, generate_text(rng, 70, "cc"), "cc", None),
        (None, None, None, None),
        (-9, long_text + " CC-BY-NC", "bb", "web"),
        (2**62, long_text, "bb", "web"),
    ]
    return [(*row, row[1] and len(row[1]) or None) for row in rows]


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], n_partitions: int = 3
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with sequential IDs starting at 0."""
    return create_small_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(n_partitions)


def write_corpus(output_dir: Path, documents: list[tuple]) -> str:
    """Write ``documents`` to Parquet, along with a positive quality label and a page for each."""
    docs = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in documents], DOCUMENTS_SCHEMA
    )
    quality_labels = pa.array([1] * len(docs), pa.int64())
    labels = {
        "doc_id": docs["doc_id"],
        "quality": quality_labels,
        "toxic": pa.nulls(len(docs), pa.int64()),
    }
    pages = {"page_id": docs["doc_id"], "url": docs["source"], "html": docs["text"]}
    for name, table in (("documents", docs), ("labels", labels), ("pages", pages)):
        pq.write_table(pa.table(table), output_dir / f"{name}.parquet")
    return str(output_dir)


def read_documents(data_dir: str) -> list[dict]:
    """Read the ``documents`` table as a list of dicts."""
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
