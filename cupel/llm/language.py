"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character 1- to 3-grams in lower-cased words, treating word boundaries as characters.
A text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, pmod, row_number, xxhash64

from cupel.llm.batches import iter_chunks, code_points, run_starts, unicode_categories
from cupel.llm.expressions import sanitize_text
from cupel.llm.frames import working_name
from cupel.sources.shipping import distribute_library

UNDETERMINED = "und"

_WORD_BOUNDARY = ord(" ")
_BITS_PER_CHARACTER = 21
_CHUNK_BYTES = 2**17
_RANKING_SHARDS = 32


class LanguageProfiles:
    """Ranked n-grams for each language. An n-gram missing from a profile incurs the maximum distance, `size`."""

    def __init__(self, profiles: Mapping[str, Sequence[int]], size: int):
        self.languages, self.size = sorted(profiles), size
        # The last row is a sentinel for out-of-vocabulary n-grams.
        self._ngrams = np.array(
            sorted({np.iinfo(np.int64).max}.union(*profiles.values())), np.int64
        )
        self._ranks = np.full((len(self._ngrams), len(profiles)), -size, np.int32)
        for column, language in enumerate(self.languages):
            self._ranks[np.searchsorted(self._ngrams, profiles[language]), column] = (
                np.arange(len(profiles[language]))
            )

    def identify(self, text: str, document_size: int) -> tuple[str, float]:
        """Return the nearest language and its score: 1 - out-of-place distance / maximum possible distance."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text)
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[:document_size]]
        indices = np.searchsorted(self._ngrams, top_ngrams)
        ranks = self._ranks[np.where(self._ngrams[indices] == top_ngrams, indices, -1)]
        distances = np.minimum(
            np.abs(ranks.T - np.arange(len(top_ngrams))), self.size
        ).sum(axis=1)
        nearest = distances.argmin()
        return self.languages[nearest], 1 - distances[nearest] / (
            len(top_ngrams) * self.size
        )


def fit_language_profiles(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", size: int = 1000
) -> LanguageProfiles:
    """Rank the `size` most frequent n-grams of each language across its texts, breaking ties by encoded n-gram.

    Rows with a null language or no letters are ignored. N-grams are ranked in shards so that a dominant language does
    not cause skew, and at most a fixed multiple of `size` rows per language is collected to the driver.
    """
    distribute_library(docs.sparkSession)
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    partial = labelled.filter("lang IS NOT NULL").mapInArrow(
        _count_by_language, "lang string, ngram long, count long"
    )
    counts = partial.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    shard_window = Window.partitionBy(
        "lang", pmod(xxhash64("ngram"), lit(_RANKING_SHARDS))
    )
    ranked = counts.withColumn(
        "rank", row_number().over(shard_window.orderBy(desc("count"), "ngram"))
    )
    top_rows = (
        ranked.filter(col("rank") <= size)
        .toArrow()
        .sort_by([("count", "descending"), ("ngram", "ascending")])
    )

    profiles = defaultdict(list)
    for language, ngram in zip(
        top_rows["lang"].to_pylist(), top_rows["ngram"].to_pylist(), strict=True
    ):
        profiles[language].append(ngram)
    return LanguageProfiles(
        {language: ngrams[:size] for language, ngrams in profiles.items()}, size
    )


def with_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    text_col: str = "text",
    document_size: int = 300,
) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1), based on the `document_size` most frequent n-grams of each full text.

    Null texts and texts without letters get `und` and 0, as do all texts if `profiles` has no languages. Ties are
    broken alphabetically. Each row is classified independently, including duplicates, and there is no shuffle.
    Other columns pass through.
    """
    distribute_library(docs.sparkSession)
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    @arrow_udf("language string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        predictions = [
            broadcast_profiles.value.identify(text.as_py(), document_size)
            for text in texts
        ]
        return pa.array(
            predictions, pa.struct({"language": pa.string(), "score": pa.float64()})
        )

    # Marked nondeterministic only to stop Spark evaluating the UDF twice when a later filter uses the prediction.
    pred = working_name("verdict")
    scored = docs.withColumn(
        pred, identify.asNondeterministic()(sanitize_text(text_col))
    )
    return scored.withColumns(
        {"lang_pred": col(pred)["language"], "score": col(pred)["score"]}
    ).drop(pred)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted distinct n-grams, each with its code points packed into one integer, and their counts."""
    characters = _build_case_fold_table()[code_points(f" {text} ")].astype(np.int64)
    in_word = characters != _WORD_BOUNDARY
    bigrams = characters[:-1] << _BITS_PER_CHARACTER | characters[1:]
    trigrams = bigrams[:-1] << _BITS_PER_CHARACTER | characters[2:]
    ngrams = np.concatenate(
        [
            characters[in_word],
            bigrams[in_word[:-1] | in_word[1:]],
            trigrams[in_word[1:-1]],
        ]
    )
    ngrams.sort()
    starts = run_starts(ngrams)
    return ngrams[starts], np.append(starts[1:], len(ngrams)) - starts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = (
                count_ngrams(" ".join(texts[chunk].to_pylist()))
                for chunk in iter_chunks(texts, _CHUNK_BYTES)
            )
            partial = pa.concat_tables(
                pa.table(list(columns), ["ngram", "count"]) for columns in counts
            )
            sums = partial.group_by("ngram", use_threads=False).aggregate(
                [("count", "sum")]
            )
            columns = {
                "lang": pa.repeat(language, len(sums)),
                "ngram": sums["ngram"],
                "count": sums["count_sum"],
            }
            yield from pa.table(columns).to_batches()


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that lower-cases letters and combining marks and maps all else to the word boundary."""
    major_categories = unicode_categories().astype("S1")
    word_code_points = np.flatnonzero(
        (major_categories == b"L") | (major_categories == b"M")
    )
    table = np.full(len(major_categories), _WORD_BOUNDARY, np.int32)
    table[word_code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in word_code_points.tolist()
    ]
    return table
