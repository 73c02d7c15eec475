"""Run the corpus operators with production settings on a directory of exported tables."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.columns import text_or_empty, word_count
from daylake.llm.exact_dedup import mark_duplicates
from daylake.llm.html_text import extract_main_text
from daylake.llm.jaccard_join import JaccardJoin
from daylake.llm.language_id import train_language_identifier
from daylake.llm.licenses import LICENSE_WORD, find_licenses
from daylake.llm.lm_scoring import LanguageModel
from daylake.llm.mixing import Recipe, Source, plan_mix
from daylake.llm.packing import pack_documents
from daylake.llm.parity_sketch import Similarity
from daylake.llm.quality import LikelihoodRatio, assess_quality
from daylake.llm.stages import broadcast_if_small
from daylake.llm.token_shards import write_token_shards
from daylake.llm.tokens import Tokenization, load_tokenization
from daylake.operators.keyed import lookup
from daylake.runtime import new_scratch_path

SEQUENCE_TOKENS = 4096
END_ID = 1

# License statements that the license report also counts separately.
BASE_STATEMENTS = ("under the MIT License", "Apache License, Version 2", "CC BY-NC")


def rotating_weights(sources: list[Source]) -> dict[Source, float]:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return dict(zip(sources, cycle((5, 2, 1))))


MIX = Recipe(rotating_weights, share=1.0, max_epochs=3)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenization(spark: SparkSession) -> Tokenization:
    """Load the tokenizer with the end token id and sequence length used for training."""
    return load_tokenization(spark, END_ID, SEQUENCE_TOKENS)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    docs = table(spark, data_dir, "documents")
    return JaccardJoin.of(docs, Similarity(shingle_words=3, percent=90)).groups()


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% and holding out the rest for testing."""
    docs = table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    identifier = train_language_identifier(docs.filter("NOT held_out"))
    return identifier.identify(docs).select(
        "doc_id",
        "held_out",
        "lang_pred",
        F.col("confidence").alias("score"),
        "bits",
        "rejected",
    )


def export_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token shards and return the location of each piece."""
    docs = table(spark, data_dir, "documents")
    return write_token_shards(
        docs, new_scratch_path(spark, "token-shards"), tokenization(spark)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, with the count and positions of the base statements.

    The score is the highest coverage of any template, or 0 if none matched.
    """
    docs = table(spark, data_dir, "documents")
    is_base = F.col("wording").isin(*BASE_STATEMENTS)
    license_stats = (
        find_licenses(docs)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("first_word"))).alias("first_word"),
            F.max(F.when(is_base, F.col("first_word"))).alias("last_word"),
            F.collect_set(F.when(is_base, F.col("label"))).alias("base_labels"),
            F.collect_set("label").alias("labels"),
            F.max("coverage").alias("score"),
        )
    )
    word_counts = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        word_count(text_or_empty("text"), LICENSE_WORD).alias("n_words"),
    )
    return lookup(word_counts, license_stats, ["doc_id", "text_hash"]).select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_base").alias("n_base"),
        "first_word",
        "last_word",
        *(
            F.concat_ws(",", F.sort_array(name)).alias(name)
            for name in ("base_labels", "labels")
        ),
        F.zeroifnull("score").alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document sampling plan for the training mix."""
    return plan_mix(table(spark, data_dir, "documents"), MIX)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on six of seven folds."""
    docs = table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(7) == 2
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10").alias("base_score"),
        F.col("log10").alias("score"),
        "perplexity",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece to a training sequence and offset."""
    return pack_documents(table(spark, data_dir, "documents"), tokenization(spark))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality statistics and a keep/drop decision for each document.

    The trusted set consists of the documents labelled good and not labelled toxic.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_labels = table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    trusted_docs = docs.join(
        broadcast_if_small(trusted_labels.select("doc_id")), "doc_id", "left_semi"
    )
    return assess_quality(docs, LikelihoodRatio.fit(trusted_docs, docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    return mark_duplicates(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def _assign_fold(n_folds: int) -> Column:
    """Return a document's zero-based fold. Null ids map to -1, so they are never held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % n_folds, F.lit(-1))
