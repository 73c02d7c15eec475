"""Language identification with one Kneser-Ney character model per language.

Each text is normalized to lowercase letters, with runs of other characters collapsed to one space.
The predicted language is the one whose model gives the lowest per-character cross-entropy. A text
is rejected if that score is higher than for nearly all texts in the language, as is the case for
gibberish and for languages missing from the training data.

The rejection threshold is calibrated on held-out data: a second model per language is trained
without a tenth of the texts and then evaluated on them.
"""

import json
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.arrays import (
    as_bytes,
    hash_rows,
    lengths_to_offsets,
    slice_by_bytes,
    sum_by_run,
)
from daylake.llm.columns import unique_column_name, expand_struct
from daylake.llm.kneser_ney import NgramModels, train_ngram_models, ngrams
from daylake.llm.stages import resolve_output_dir
from daylake.runtime import task_count
from daylake.sources import folders

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_SPACE = ord(" ")
_SLICE_BYTES = 1024 * 1024
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 5
_BITS_PER_DIGIT = np.log2(10)
_STEPS_PER_BIT = 100

# Length in characters at which sampling noise and style add equal variance to the cross-entropy.
_NOISY_LENGTH = 400


@dataclass(frozen=True)
class LanguageIdentifier:
    """Handle to persisted models. With ``n`` languages, model ``n + i`` calibrates model ``i``."""

    languages: Sequence[str]
    models: NgramModels
    typical_bits: Sequence[float]
    """Typical held-out cross-entropy per language; infinite if too few texts were held out."""
    max_excess_bits: float
    """Maximum excess over ``typical_bits`` for long texts. Short texts get a wider tolerance."""

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add prediction columns to every row, overwriting input columns with the same names.

        - ``lang_pred``: the most likely language, with ties broken by name
        - ``confidence``: its likelihood normalized over all languages, from 0 to 1
        - ``bits``: its per-character cross-entropy; ``rejected``: whether that is too high

        Uses only the text column, without truncation, and requires no shuffle. Texts that are null
        or have no letters are ``und`` and rejected, with confidence 0. If no languages were
        trained, all texts are ``und``, but those containing a letter are not rejected.
        """
        return expand_struct(docs, self._verdict(text_col))

    def drop_rejected(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter out the rows that :meth:`identify` rejects, leaving the rest unchanged."""
        prediction_col = unique_column_name(docs, "verdict")
        classified = docs.withColumn(prediction_col, self._verdict(text_col))
        return classified.filter(~F.col(prediction_col).rejected).drop(prediction_col)

    def _verdict(self, text_col: str) -> Column:
        @F.arrow_udf(
            "lang_pred string, confidence double, bits double, rejected boolean"
        )
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score_ngrams = self.models.scorer()
            for texts in batches:
                for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
                    yield self._judge(texts[row_slice], score_ngrams)

        # Nondeterministic so the optimizer does not duplicate the UDF in filters on its result.
        return predict_language.asNondeterministic()(text_col)

    def _judge(self, texts: pa.Array, score_ngrams: Callable) -> pa.StructArray:
        symbols, lengths = _to_code_points(texts)
        grams, codes = _unique_grams(ngrams(symbols, lengths, self.models.order))
        bits = np.full((len(self.languages) + 1, len(texts)), np.inf)
        for lang_id in range(len(self.languages)):
            grams[0] = lang_id
            bits[lang_id] = _cross_entropy(score_ngrams(grams)[codes], lengths)
        # The last row represents UNDETERMINED, selected only when no model has a finite score.
        is_known = np.isfinite(bits).any(axis=0)
        bits[-1, ~is_known] = 0
        best_idx = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        # Overlapping n-grams are not independent, so scale the log-likelihood by 1 / order.
        odds = np.exp2((min_bits - bits) * np.maximum(lengths, 1) / self.models.order)
        excess = _excess_entropy(
            min_bits, np.append(self.typical_bits, np.inf)[best_idx], lengths
        )
        fields = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            "confidence": is_known / odds.sum(axis=0),
            "bits": pa.array(min_bits, mask=~is_known),
            "rejected": (lengths == 0) | (excess > self.max_excess_bits),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def train_language_identifier(
    docs: DataFrame,
    path: str | None = None,
    order: int = 4,
    false_rejection_rate: float = 0.002,
    min_excess_bits: float = 0.5,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageIdentifier:
    """Train on the full text of every labelled row and save to the new directory ``path``.

    The threshold rejects at most ``false_rejection_rate`` of the calibration texts and is never
    below ``min_excess_bits``. Texts without letters contribute no n-grams. Languages with too few
    held-out texts for calibration never reject a text.
    """
    spark = docs.sparkSession
    lang = F.col(lang_col).cast("string")
    path = resolve_output_dir(spark, path, "language-models")
    labelled = docs.filter(lang.isNotNull())
    languages = sorted(
        name for (name,) in labelled.select(lang).distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} languages")
    examples = labelled.select(
        F.col(text_col).alias("text"),
        F.xxhash64(text_col).alias("text_hash"),
        (F.array_position(F.lit(languages).cast("array<string>"), lang) - 1).alias(
            "language"
        ),
    ).withColumn("is_spared", F.col("text_hash") % _CALIBRATION_FOLDS == 0)
    models = train_ngram_models(
        examples,
        _make_gram_extractor(len(languages), order),
        path,
        order,
        n_models=2 * len(languages),
        n_shards=task_count(spark),
    )
    typical_bits, threshold = _calibrate(
        examples.filter("is_spared"), models, len(languages), false_rejection_rate
    )
    metadata = {
        "languages": languages,
        "models": models.description(),
        "typical_bits": typical_bits.tolist(),
        "max_excess_bits": max(threshold, min_excess_bits),
    }
    folders.create_text_file(spark, f"{path}/model.json", json.dumps(metadata))
    return load_language_identifier(spark, path)


def load_language_identifier(spark: SparkSession, path: str) -> LanguageIdentifier:
    """Load an identifier saved to ``path`` by :func:`train_language_identifier` in any session."""
    metadata = json.loads(folders.read_text(spark, f"{path}/model.json"))
    models = NgramModels.at(folders.qualify_path(spark, path), **metadata.pop("models"))
    return LanguageIdentifier(models=models, **metadata)


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points and their count per text (0 for texts without letters)."""
    decoded = [raw.decode(errors="replace") + " " for raw in as_bytes(texts)]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, decoded), np.int64, len(decoded))

    alphabet = np.flatnonzero(np.bincount(code_points))
    char_map = np.full(alphabet[-1] + 1, _SPACE, np.uint32)
    is_letter = np.zeros(len(char_map), bool)
    for cp in alphabet.tolist():
        # Combining marks are part of words in many scripts, but are not letters on their own.
        if (category := unicodedata.category(chr(cp))[0]) in "LM":
            char_map[cp], is_letter[cp] = ord(chr(cp).lower()[0]), category == "L"

    symbols = char_map[code_points]
    in_word = symbols != _SPACE
    has_letter = np.logical_or.reduceat(
        is_letter[code_points], lengths_to_offsets(lengths)[:-1]
    )
    keep_mask = (in_word | np.roll(in_word, 1)) & np.repeat(has_letter, lengths)
    return symbols[keep_mask], sum_by_run(keep_mask, lengths, np.int64)


def _unique_grams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams (few, for character models) and the inverse indices."""
    encoded = pa.array(hash_rows(grams)).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    unique_idx = np.zeros(len(encoded.dictionary), np.intp)
    unique_idx[codes] = np.arange(len(codes))
    return grams.take(unique_idx, axis=1), codes


def _grams_by_language(batch: pa.RecordBatch, order: int) -> tuple[np.ndarray, ...]:
    """Like :func:`_unique_grams`, but keyed by each text's language. Also returns text lengths."""
    symbols, lengths = _to_code_points(batch["text"])
    grams = ngrams(symbols, lengths, order)
    grams[0] = np.repeat(batch["language"].to_numpy().astype(np.uint32), lengths)
    return *_unique_grams(grams), lengths


def _make_gram_extractor(n_languages: int, order: int) -> Callable:
    def extract_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                grams, codes, lengths = _grams_by_language(batch[row_slice], order)
                is_held_out = np.repeat(
                    np.asarray(batch["is_spared"][row_slice]), lengths
                )
                counts = np.bincount(codes)
                train_counts = counts - np.bincount(
                    codes[is_held_out], minlength=len(counts)
                )
                train_grams = grams[:, train_counts > 0]
                train_grams[0] += n_languages
                yield np.hstack([grams, train_grams]), np.hstack(
                    [counts, train_counts[train_counts > 0]]
                )

    return extract_grams


def _calibrate(
    held_out: DataFrame,
    models: NgramModels,
    n_languages: int,
    false_rejection_rate: float,
) -> tuple[np.ndarray, float]:
    """Estimate each language's typical cross-entropy and the rejection threshold.

    The threshold is the excess entropy exceeded by at most ``false_rejection_rate`` of the texts.
    Duplicate texts count once. Only a histogram by language, cross-entropy and power-of-two length
    bucket is collected to the driver.
    """

    def score_held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_ngrams = models.scorer()
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                grams, codes, lengths = _grams_by_language(
                    batch[row_slice], models.order
                )
                grams[0] += n_languages
                bits = _cross_entropy(score_ngrams(grams)[codes], lengths)
                yield pa.record_batch(
                    {
                        "text_hash": batch["text_hash"][row_slice],
                        "language": batch["language"][row_slice],
                        "bits": np.ceil(bits * _STEPS_PER_BIT) / _STEPS_PER_BIT,
                        "length": np.exp2(np.ceil(np.log2(np.maximum(lengths, 1)))),
                    }
                ).filter(np.isfinite(bits))

    schema = "text_hash long, language long, bits double, length double"
    scored = held_out.mapInArrow(score_held_out, schema).distinct()
    histogram = scored.groupBy("language", "bits", "length").count().toArrow()
    lang_ids, bits, lengths, counts = (
        column.to_numpy() for column in histogram.columns
    )
    typical_bits = np.full(n_languages, np.inf)
    for lang_id in np.unique(lang_ids):
        mask = lang_ids == lang_id
        if (n_texts := counts[mask].sum()) >= _MIN_CALIBRATION_TEXTS:
            # Two standard errors above the median, so a few low-entropy texts cannot bias it low.
            typical_bits[lang_id] = _weighted_quantile(
                bits[mask], counts[mask], 0.5 + n_texts**-0.5
            )
    excess = _excess_entropy(bits, typical_bits[lang_ids], lengths)
    return typical_bits, (
        _weighted_quantile(excess, counts, 1 - false_rejection_rate)
        if len(histogram)
        else 0.0
    )


def _cross_entropy(log10_probs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return bits per character, or infinity for an empty text or a model with no training data."""
    bits = -_BITS_PER_DIGIT * sum_by_run(log10_probs, lengths) / np.maximum(lengths, 1)
    return np.where(bits > 0, bits, np.inf)


def _excess_entropy(
    bits: np.ndarray, typical_bits: np.ndarray | float, lengths: np.ndarray
) -> np.ndarray:
    return (bits - typical_bits) / np.sqrt(1 + _NOISY_LENGTH / np.maximum(lengths, 1))


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantile: float
) -> float:
    return float(np.quantile(values, quantile, weights=weights, method="inverted_cdf"))
