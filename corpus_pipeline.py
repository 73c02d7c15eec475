"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return rows of ``documents``. Each stage's output is materialized before the next one
starts, so losing an executor only requires recomputing tasks from a single stage.
"""

from pyspark.sql import DataFrame, SparkSession

from daylake.llm import plans
from daylake.llm.exact_dedup import drop_duplicates
from daylake.llm.jaccard_join import JaccardJoin
from daylake.llm.language_id import train_language_identifier
from daylake.llm.mixing import mix_documents
from daylake.llm.packing import pack_documents
from daylake.llm.parity_sketch import Similarity
from daylake.llm.stages import store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labels and drop documents in unknown languages."""
    return train_language_identifier(docs).drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% Jaccard similarity on 5-word shingles)."""
    return JaccardJoin.of(docs, Similarity(shingle_words=5, percent=80)).one_per_group()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to reach each source's target share of words."""
    return mix_documents(docs, plans.MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks, including upsampled copies, into training sequences."""
    return pack_documents(docs, plans.tokenization(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = plans.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
