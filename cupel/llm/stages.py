"""Pipeline stages that transform raw documents into training sequences.

Each stage takes (spark, docs, sf_dir), and all except packing return the input columns. Empty input stays empty, and
extra columns pass through unchanged, regardless of their names.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, max_by, struct

from cupel.llm.domains import fit_domain_classifier
from cupel.llm.frames import working_name
from cupel.llm.jaccard import jaccard_join
from cupel.llm.language import UNDETERMINED, fit_language_profiles, with_language
from cupel.llm.mixing import sample_mix, fit_mix
from cupel.llm.packing import bucket_by_length, tokenize_and_split
from cupel.llm.pii import pseudonymize_pii
from cupel.llm.tokens import Vocabulary
from cupel.sources.scratch import keep

# Spark config key for the secret used to generate PII surrogates. The default is public, so use it only for demos.
SURROGATE_KEY = "spark.cupel.surrogateSecret"
_DEMO_KEY = "cupel trial key"

MIN_LANGUAGE_SCORE = 0.3


def get_surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY, _DEMO_KEY)


def load_training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary.from_file(path, end_id=2, drops_white_space=True)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on the labelled documents, set `lang` to the prediction, and drop unidentified texts.

    A text is unidentified if it is null or empty, has no letters, or scores too low against every profile. If no
    document has a language label, there are no profiles and all documents are dropped.
    """
    scored_df = with_language(_wrap_documents(docs), fit_language_profiles(docs))
    identified_df = scored_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return _unwrap_documents(identified_df, "lang", "lang_pred")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the minimum id in each cluster linked by a Jaccard similarity of at least 0.8 on five-word shingles.

    Texts without words belong to no cluster and are kept, as are rows with a null id. Rows with the same id are
    deduplicated to one with the greatest text.
    """
    dup_id = working_name("copy")
    duplicates = keep(
        jaccard_join(docs, words=5, threshold=0.8)
        .filter("NOT kept")
        .select(col("doc_id").alias(dup_id))
    )
    # Avoid a broadcast: the duplicate ids grow with the corpus and compress so well that file size is a poor estimate.
    return _deduplicate_by_id(docs).join(
        duplicates.rows.hint("shuffle_hash"), col("doc_id") == col(dup_id), "left_anti"
    )


def replace_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars`. All rows are kept, and null text stays null."""
    pseudonymized_df = _unwrap_documents(
        pseudonymize_pii(_wrap_documents(docs), get_surrogate_key(spark)),
        "text",
        "text",
    )
    return pseudonymized_df.withColumn("n_chars", length("text").cast("long"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large languages so that each one's share of words is proportional to the square root of its size.

    Documents are never upsampled, since the corpus has just been deduplicated. Texts without words or a label are
    classified like any other, and rows with the same id are kept or dropped together.
    """
    classifier = fit_domain_classifier(docs, "lang")
    return sample_mix(
        docs,
        fit_mix(classifier.posteriors(docs), classifier.domains, max_rate=1.0).rates,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence of up to 4096 token ids. A null or empty text becomes a single EOS token."""
    return bucket_by_length(tokenize_and_split(docs, load_training_vocabulary()))


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the row in a `document` struct so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("document")).withColumn(
        "document", col("document").withField("text", lit(""))
    )


def _unwrap_documents(wrapped_df: DataFrame, field: str, source_col: str) -> DataFrame:
    document = (
        col("document").withField("text", col("text")).withField(field, col(source_col))
    )
    return wrapped_df.select(document.alias("document")).select("document.*")


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    keyed_df = docs.filter("doc_id IS NOT NULL")
    if keyed_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    max_text_row = max_by(struct("*"), coalesce("text", lit(""))).alias("document")
    return (
        keyed_df.groupBy("doc_id")
        .agg(max_text_row)
        .select("document.*")
        .union(docs.filter("doc_id IS NULL"))
    )
