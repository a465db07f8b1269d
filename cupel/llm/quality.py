"""Document quality classifier using gradient-boosted trees on character, word and line statistics."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from cupel.llm.batches import (
    Parts,
    iter_chunks,
    code_points,
    split_words,
    unicode_categories,
)
from cupel.llm.boosting import BoostingConfig, Forest, fit_forest
from cupel.llm.expressions import sanitize_text
from cupel.llm.frames import fetch_sample
from cupel.sources.shipping import distribute_library

_CHARACTER_RATIO_FEATURES = (
    "symbols",
    "small_letters",
    "capitals",
    "digits",
    "spaces",
    "punctuation",
)
FEATURE_NAMES = (
    "log_characters",
    *_CHARACTER_RATIO_FEATURES,
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "plain_words",
    "distinct_words",
    "commonest_word",
    "word_entropy",
    "doubled_words",
    "log_lines",
    "line_length",
    "distinct_lines",
    "finished_lines",
)

# Sentence terminators and other punctuation common in prose.
_SENTENCE_TERMINATORS = ".!?…。！？"
_PUNCTUATION = _SENTENCE_TERMINATORS + ",;:'\"()-–—‘’“”«»¿¡、，"
_CHUNK_BYTES = 2**20


def with_statistics(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add `statistics`, the features of each full text in FEATURE_NAMES order. Null or empty texts get all zeros."""
    distribute_library(docs.sparkSession)

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = np.concatenate(
            [
                compute_text_statistics(texts[chunk])
                for chunk in iter_chunks(texts, _CHUNK_BYTES)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURE_NAMES), features.ravel()
        )

    return docs.withColumn("statistics", extract_features(sanitize_text(text_col)))


def fit_quality_model(
    examples: DataFrame,
    *,
    label_col: str = "quality",
    max_rows: int = 100_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a binary classifier on the `statistics` of a deterministic sample of at most `max_rows` distinct examples.

    Rows whose label is null or not 0 or 1 are ignored. Examples are deduplicated so that a large group of duplicates
    cannot dominate the sample. With no examples, the model scores every document 0.5.
    """
    labelled = examples.select(
        "statistics", col(label_col).try_cast("double").alias("label")
    )
    deduplicated = labelled.filter("label IN (0, 1)").distinct()
    sample = fetch_sample(deduplicated, "statistics", max_rows, deduplicated.count())
    return fit_forest(
        _as_matrix(sample["statistics"].combine_chunks()),
        sample["label"].to_numpy(),
        boosting,
    )


def with_quality_score(features: DataFrame, model: Forest) -> DataFrame:
    """Add `score`, the probability of label 1, based on the `statistics` column. Identical texts get the same score.

    Each row is scored independently, including duplicates, and other columns pass through.
    """

    @arrow_udf("double")
    def predict_score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.predict(_as_matrix(statistics)))

    distribute_library(features.sparkSession)
    return features.withColumn("score", predict_score("statistics"))


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in FEATURE_NAMES order."""
    features = (
        _compute_character_statistics(texts)
        | _compute_word_statistics(split_words(texts))
        | _compute_line_statistics(Parts.of(pc.split_pattern(texts, "\n")))
    )
    return np.column_stack([features[name] for name in FEATURE_NAMES]).astype(
        np.float32
    )


def _compute_character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    classes = _build_character_class_table()
    num_classes = len(_CHARACTER_RATIO_FEATURES)
    counts = np.stack(
        [
            np.bincount(classes[code_points(text)], minlength=num_classes)
            for text in texts.to_pylist()
        ]
    )
    lengths = counts.sum(axis=1)
    ratios = dict(
        zip(_CHARACTER_RATIO_FEATURES, counts.T / np.maximum(lengths, 1), strict=True)
    )
    return {"log_characters": np.log1p(lengths), **ratios}


def _compute_word_statistics(words: Parts) -> dict[str, np.ndarray]:
    rows, counts = words.rows, words.counts
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    is_alpha = pc.utf8_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)[
        words.codes
    ]
    text_indices, frequencies = _relative_frequencies(words)
    max_frequencies = np.zeros(len(counts))
    np.maximum.at(max_frequencies, text_indices, frequencies)
    return {
        "log_words": np.log1p(counts),
        "word_length": _mean_per_text(rows, lengths, counts),
        "short_words": _mean_per_text(rows, is_alpha & (lengths <= 3), counts),
        "long_words": _mean_per_text(rows, lengths > 15, counts),
        "plain_words": _mean_per_text(rows, is_alpha, counts),
        "distinct_words": _mean_per_text(text_indices, None, counts),
        "commonest_word": max_frequencies,
        "word_entropy": np.bincount(
            text_indices, frequencies * np.log2(1 / frequencies), len(counts)
        ),
        "doubled_words": _mean_per_text(
            rows[1:], (np.diff(words.codes) == 0) & (np.diff(rows) == 0), counts
        ),
    }


def _compute_line_statistics(lines: Parts) -> dict[str, np.ndarray]:
    rows, counts = lines.rows, lines.counts
    last_chars = pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(lines.vocabulary), -1)
    has_terminator = pc.is_in(
        last_chars, pa.array(list(_SENTENCE_TERMINATORS))
    ).to_numpy(zero_copy_only=False)
    return {
        "log_lines": np.log1p(counts),
        "line_length": _mean_per_text(
            rows, pc.utf8_length(lines.vocabulary).to_numpy()[lines.codes], counts
        ),
        "distinct_lines": _mean_per_text(_relative_frequencies(lines)[0], None, counts),
        "finished_lines": _mean_per_text(rows, has_terminator[lines.codes], counts),
    }


def _relative_frequencies(parts: Parts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and within-text relative frequency of each distinct (text, part) pair."""
    pairs, occurrences = np.unique(parts.rows << 32 | parts.codes, return_counts=True)
    return pairs >> 32, occurrences / parts.counts[pairs >> 32]


def _mean_per_text(
    text_indices: np.ndarray, values: np.ndarray | None, counts: np.ndarray
) -> np.ndarray:
    """Sum `values` (or ones, if None) per text and divide by that text's count."""
    return np.bincount(text_indices, values, len(counts)) / np.maximum(counts, 1)


@cache
def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from each code point to the index of its class in _CHARACTER_RATIO_FEATURES."""
    categories = unicode_categories()
    class_index = _CHARACTER_RATIO_FEATURES.index
    major_categories = categories.astype("S1")
    classes = np.full(len(categories), class_index("symbols"), np.uint8)
    classes[(major_categories == b"L") | (major_categories == b"M")] = class_index(
        "small_letters"
    )
    classes[categories == b"Lu"] = class_index("capitals")
    classes[major_categories == b"N"] = class_index("digits")
    classes[major_categories == b"Z"] = classes[code_points("\t\n\v\f\r")] = (
        class_index("spaces")
    )
    classes[code_points(_PUNCTUATION)] = class_index("punctuation")
    return classes


def _as_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
