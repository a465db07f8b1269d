"""Queries that run each operator on a corpus directory of Parquet tables: `documents`, `labels` and `embeddings`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cupel.llm.domains import fit_domain_classifier
from cupel.llm.expressions import collection_literal
from cupel.llm.fingerprints import with_fingerprint
from cupel.llm.jaccard import jaccard_join
from cupel.llm.language import fit_language_profiles, with_language
from cupel.llm.mixing import fit_mix, with_copies
from cupel.llm.packing import bucket_by_length, tokenize_and_split
from cupel.llm.pii import pseudonymize_pii
from cupel.llm.quality import fit_quality_model, with_quality_score, with_statistics
from cupel.llm.range_join import cosine_range_join
from cupel.llm.secret_scan import BASE_DETECTORS, EXAMPLE, LIVE, scan_secrets
from cupel.llm.sharding import assign_shards
from cupel.llm.stages import get_surrogate_key, load_training_vocabulary
from cupel.sources.location import Location
from cupel.sources.scratch import keep

_RECORD_OVERHEAD_BYTES = 16
_SMALL_FILE_BYTES = 128 * 2**20


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet((Location(spark, sf_dir) / f"{name}.parquet").pattern)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table. A single small file is repartitioned, as it would otherwise run in one task."""
    docs = read_table(spark, sf_dir, "documents")
    file = Location(spark, sf_dir).find("documents.parquet")
    if file and file.size <= _SMALL_FILE_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training.

    The result is null for a null id, so such documents are also excluded from training.
    """
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the labels that are not held out.

    Labels are deduplicated so that an id repeated in both tables does not fan out in the join.
    """
    features = keep(
        with_statistics(read_documents(spark, sf_dir)).select("doc_id", "statistics")
    ).rows
    labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", "quality")
        .distinct()
    )
    scored = with_quality_score(
        features, fit_quality_model(features.join(labels, "doc_id"))
    )
    predicted = (col("score") >= 0.3).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def pii_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with the surrogates' spans."""
    pseudonymized = pseudonymize_pii(
        read_documents(spark, sf_dir), get_surrogate_key(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("entities").cast("long").alias("n_entities"),
        "entities",
    )


def power_of_two_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packing layout for unpadded sequences of up to 4096 tokens, with a checksum of each segment's ids."""
    segments = tokenize_and_split(
        read_documents(spark, sf_dir), load_training_vocabulary(), max_length=4096
    )
    sequences = bucket_by_length(
        segments.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return sequences.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "slot",
    )


def merkle_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and Merkle tree, for comparison with later versions."""
    return with_fingerprint(read_documents(spark, sf_dir)).select(
        "doc_id", "fingerprint", "tree"
    )


def embedding_range_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.95, and flag the one to keep in each cluster."""
    return cosine_range_join(read_table(spark, sf_dir, "embeddings"), threshold=0.95)


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    components = jaccard_join(read_documents(spark, sf_dir), words=3, threshold=0.9)
    return components.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


def soft_membership_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit document sampling rates that make each domain's word count proportional to the square root of its size.

    Languages serve as the domains, since they are the only provenance label that can be inferred from the text.
    `domains` and `target_tokens` are the same in all rows; the sum of rate * tokens * posterior meets the targets.
    """
    docs = read_documents(spark, sf_dir)
    classifier = fit_domain_classifier(docs, "lang")
    mix = fit_mix(classifier.posteriors(docs), classifier.domains)
    domains = collection_literal(list(mix.targets), "array<string>").alias("domains")
    targets = collection_literal(list(mix.targets.values()), "array<double>").alias(
        "target_tokens"
    )
    return with_copies(mix.rates).select(
        "doc_id", "tokens", "rate", "copies", domains, "posterior", targets
    )


def secret_ownership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans: base detector matches, plus a `live` span per single-owner credential.

    A base span covers the full match, so for an assignment it starts at the name. A `live` span covers the value.

    Each document is treated as a repository, and its source as the owner. Every row gets the spans of its own text,
    even if its id is null or duplicated.
    """
    docs = read_documents(spark, sf_dir).withColumn(
        "version", struct("doc_id", xxhash64("text").alias("text"))
    )
    findings = scan_secrets(
        docs, id_col="version", repository_col="doc_id", owner_col="source"
    )
    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    kind_order = collection_literal([*base_kinds, LIVE], "array<string>")

    def collect_spans(
        condition: Column, kind_col: str, start_col: str = "start"
    ) -> Column:
        kind_rank = array_position(kind_order, col(kind_col)).alias("order")
        span = struct(
            col(start_col).alias("start"), kind_rank, "end", col(kind_col).alias("kind")
        )
        return collect_set(when(condition, span))

    def serialize_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return concat_ws(":", span["kind"], span["start"], span["end"])

        return array_join(transform(sort_array(spans), format_span), ",")

    base_spans = collect_spans(col("kind").isin(base_kinds), "kind", "match_start")
    spans_by_verdict = {
        verdict: collect_spans(col("verdict") == verdict, "verdict")
        for verdict in (LIVE, EXAMPLE)
    }
    spans_by_category = {
        kind: collect_spans(col("kind") == kind, "kind") for kind in base_kinds
    } | spans_by_verdict
    summaries = findings.groupBy("version").agg(
        *(
            F.size(spans).cast("long").alias(f"n_{name}")
            for name, spans in spans_by_category.items()
        ),
        serialize_spans(base_spans).alias("base"),
        serialize_spans(concat(base_spans, spans_by_verdict[LIVE])).alias("spans"),
    )
    joined = docs.select("doc_id", "version").join(summaries, "version", "left")
    filled = joined.fillna(
        {"base": "", "spans": ""} | {f"n_{name}": 0 for name in spans_by_category}
    )
    digest = sha2("base", 256).alias("base_sha256")
    return filled.select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        digest,
        "spans",
        "n_live",
        "n_example",
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the documents that are not held out."""
    docs = read_documents(spark, sf_dir)
    predictions = with_language(
        docs, fit_language_profiles(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def bounded_ring_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a manifest that assigns all documents to 40 shards whose row counts differ by at most one."""
    content = coalesce("text", lit("")).cast("binary")
    size = octet_length(content).cast("long") + _RECORD_OVERHEAD_BYTES
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        size.alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(records, 40).withColumn("grown_shard", lit(None).cast("int"))
