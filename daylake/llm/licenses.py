"""License detection by diagonal voting, implemented entirely with the DataFrame API.

Each word trigram in a document is hashed and joined to the template trigrams. A match votes for its
diagonal: its position in the document minus its position in the template. An exact copy puts all
its votes on one diagonal; each inserted or deleted word shifts subsequent votes to an adjacent one.
Nearby diagonals are therefore merged, and the merged span is accepted if its matches cover enough
of the template.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.llm.columns import ascii_lower, text_or_empty, words
from daylake.llm.license_templates import TEMPLATES, Template
from daylake.runtime import create_small_df

# Matches runs of ASCII letters, digits and any non-ASCII characters.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM_WORDS = 3
MAX_TEMPLATE_WORDS = 1_000_000

_GRAM_COLUMNS = [f"word_{n}" for n in range(GRAM_WORDS)]
_DOC_TEMPLATE_KEY = ["doc_id", "text_hash", "template"]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
    max_shift: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per occurrence of a license template in a document.

    The columns are ``doc_id, text_hash, label, wording, first_word, last_word, coverage``. Word
    positions are zero-based, and ``coverage`` is the fraction of template words matched.
    Fuzzy-matched templates allow up to ``max_shift`` consecutive inserted or deleted words.

    ``text_hash`` (``xxhash64`` of the text) distinguishes texts that share an ID, even a null one.
    Rows with the same ID and text produce their spans only once. Null and empty texts have no
    spans, long texts are not truncated, and other input columns are ignored.
    """
    template_metadata, template_grams = _build_template_tables(
        docs.sparkSession, templates, max_shift
    )
    diagonals = (
        _match_grams(docs, template_grams, id_col, text_col)
        .groupBy(
            *_DOC_TEMPLATE_KEY,
            "max_shift",
            (F.col("at") - F.col("offset")).alias("diagonal"),
        )
        .agg(F.collect_set("offset").alias("votes"))
    )
    spans = _merge_nearby_diagonals(diagonals).join(
        F.broadcast(template_metadata), "template"
    )
    coverage = F.size("found") / F.col("n_words")
    is_match = (coverage >= min_coverage) & (
        F.size(F.array_except("required", "found")) == 0
    )
    return spans.filter(is_match).select(
        "doc_id",
        "text_hash",
        "label",
        "wording",
        F.col("first_word").cast("long"),
        F.col("last_word").cast("long"),
        coverage.alias("coverage"),
    )


def _match_grams(
    docs: DataFrame, template_grams: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Join document and template n-grams on hash, then compare words to rule out collisions."""
    tokenized = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
        words(ascii_lower(text_or_empty(text_col)), LICENSE_WORD).alias("words"),
    )
    n_grams = F.greatest(F.size("words") - (GRAM_WORDS - 1), F.lit(0))
    shifted = (
        F.slice("words", n + 1, n_grams).alias(name)
        for n, name in enumerate(_GRAM_COLUMNS)
    )
    doc_grams = tokenized.select(
        "doc_id", "text_hash", F.posexplode(F.arrays_zip(*shifted)).alias("at", "gram")
    )
    word_cols = [F.col("gram")[name] for name in _GRAM_COLUMNS]
    hashed = doc_grams.withColumn("hash", F.xxhash64(*word_cols))
    # An equality check would become part of the join key, building the string for every n-gram.
    words_match = F.startswith(F.concat_ws(" ", *word_cols, F.lit("")), "spelling")
    return hashed.join(F.broadcast(template_grams), "hash").filter(words_match)


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals into spans, with their bounds and the template positions ``found``."""
    window = Window.partitionBy(*_DOC_TEMPLATE_KEY).orderBy("diagonal")
    starts_new_span = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "max_shift"
    )
    with_span_id = diagonals.withColumn("is_far", starts_new_span).withColumn(
        "span", F.count_if("is_far").over(window)
    )
    covered = F.transform(
        "votes", lambda offset: F.sequence(offset, offset + (GRAM_WORDS - 1))
    )
    doc_position = F.col("diagonal") + F.col("word")
    return (
        with_span_id.withColumn("word", F.explode(F.array_distinct(F.flatten(covered))))
        .groupBy(*_DOC_TEMPLATE_KEY, "span")
        .agg(
            F.min(doc_position).alias("first_word"),
            F.max(doc_position).alias("last_word"),
            F.collect_set("word").alias("found"),
        )
    )


def _build_template_tables(
    spark: SparkSession, templates: Sequence[Template], max_shift: int
) -> tuple[DataFrame, DataFrame]:
    """Build two lookup tables: one with a row per template, one with a row per template n-gram."""
    if (
        sum(len(_tokenize(template.text)) for template in templates)
        > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates are broadcast, so {MAX_TEMPLATE_WORDS} words are the most"
        )
    template_rows, gram_rows = [], []
    for template_id, template in enumerate(templates):
        tokens = _tokenize(template.text)
        if len(tokens) < GRAM_WORDS:
            raise ValueError(f"a template needs {GRAM_WORDS} words: {template.text!r}")
        required = _locate_phrase(_tokenize(template.mark or template.text), tokens)
        template_rows.append(
            (template_id, template.label, template.text, len(tokens), required)
        )
        gram_rows += [
            (
                template_id,
                max_shift if template.mark else 0,
                pos,
                tokens[pos : pos + GRAM_WORDS],
            )
            for pos in range(len(tokens) - GRAM_WORDS + 1)
        ]
    word_cols = [F.col("words")[n] for n in range(GRAM_WORDS)]
    schema = (
        "template int, label string, wording string, n_words int, required array<int>"
    )
    return (
        create_small_df(spark, template_rows, schema),
        create_small_df(
            spark,
            gram_rows,
            "template int, max_shift int, offset int, words array<string>",
        )
        .withColumns(
            {
                "hash": F.xxhash64(*word_cols),
                "spelling": F.concat_ws(" ", *word_cols, F.lit("")),
            }
        )
        .drop("words"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(LICENSE_WORD, text.encode().lower().decode())


def _locate_phrase(phrase: list[str], tokens: list[str]) -> list[int]:
    for start in range(len(tokens)):
        if tokens[start : start + len(phrase)] == phrase:
            return list(range(start, start + len(phrase)))
    raise ValueError(f"the mark {' '.join(phrase)!r} is not in its template")
