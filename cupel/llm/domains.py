"""A naive Bayes domain classifier for text, trained and applied using only DataFrame operations."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode_outer,
    lit,
    log,
    lower,
    pmod,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from cupel.llm.expressions import collection_literal, let, total, uniform
from cupel.sources.scratch import keep

UNKNOWN_DOMAIN = "unknown"

_WORD_BUCKETS = 2**16
_SMOOTHING = 0.5
_MAX_BROADCAST_WEIGHTS = 2**22


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model. `weights` has one row per word hash bucket, with its log likelihood under each of `domains`."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame

    def posteriors(
        self, docs_df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return one row per id with its total word count (`tokens`) and its `posterior` over the domains.

        Words are far from independent, so the log likelihood of n words is divided by sqrt(n), which avoids
        overconfident posteriors for short and mixed texts. Null or empty texts get the priors. Rows with the same id,
        including null, are treated as one document.
        """
        can_broadcast = len(self.domains) * _WORD_BUCKETS <= _MAX_BROADCAST_WEIGHTS
        words_df = _hash_words(
            docs_df.select(col(id_col).alias("id"), col(text_col).alias("text"))
        )
        weighted_df = words_df.join(
            broadcast(self.weights) if can_broadcast else self.weights, "bucket", "left"
        )
        token_count = F.count("bucket")
        scores = (
            log_prior
            + coalesce(
                try_divide(F.sum(col("weights")[i]), sqrt(token_count)), lit(0.0)
            )
            for i, log_prior in enumerate(self.log_priors)
        )
        scored_df = weighted_df.groupBy("id").agg(
            token_count.alias("tokens"), array(*scores).alias("scores")
        )
        return scored_df.select(
            col("id").alias(id_col),
            "tokens",
            _softmax(col("scores")).alias("posterior"),
        )


def fit_domain_classifier(
    labeled_df: DataFrame,
    domain_col: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    rows_per_domain: int = 5000,
) -> DomainClassifier:
    """Fit on a deterministic stratified sample of about `rows_per_domain` rows per domain, or all rows if fewer.

    Rows with a null domain are ignored. If no row has a domain, all documents are assigned to the domain `unknown`.
    """
    domain = col(domain_col).cast("string").alias("domain")
    examples_df = labeled_df.select(
        domain, uniform(id_col).alias("draw"), col(text_col).alias("text")
    )
    examples_df = examples_df.filter("domain IS NOT NULL")
    domain_sizes = dict(examples_df.groupBy("domain").count().collect()) or {
        UNKNOWN_DOMAIN: 1
    }
    domains = tuple(sorted(domain_sizes))
    sample_fractions = collection_literal(
        {name: rows_per_domain / size for name, size in domain_sizes.items()},
        "map<string, double>",
    )
    words_df = _hash_words(
        examples_df.filter(col("draw") < sample_fractions[col("domain")])
    ).dropna(subset="bucket")

    counts_by_domain = array(
        *(count_if(col("domain") == name) for name in domains)
    ).alias("counts")
    total_exprs = {
        f"words_{i}": F.sum(col("counts")[i] + _SMOOTHING) for i in range(len(domains))
    }
    bucket_counts = keep(
        words_df.groupBy("bucket").agg(counts_by_domain), **total_exprs
    )
    domain_totals = collection_literal(
        [bucket_counts.measures[name] for name in total_exprs], "array<double>"
    )
    weights = zip_with(
        "counts",
        domain_totals,
        lambda count, domain_total: log((count + _SMOOTHING) / domain_total),
    )
    log_priors = tuple(
        math.log(domain_sizes[name] / sum(domain_sizes.values())) for name in domains
    )
    return DomainClassifier(
        domains,
        log_priors,
        bucket_counts.rows.select("bucket", weights.alias("weights")),
    )


def _hash_words(texts_df: DataFrame) -> DataFrame:
    """Explode `text` into one row per word with its hash `bucket`. Texts without words are kept with a null bucket."""
    words_df = texts_df.withColumn("word", explode_outer(split(lower("text"), r"\s+")))
    bucket = when(col("word") != "", pmod(xxhash64("word"), lit(_WORD_BUCKETS)))
    return words_df.withColumn("bucket", bucket).drop("text", "word")


def _softmax(scores: Column) -> Column:
    exp_scores = let(
        array_max(scores),
        lambda max_score: transform(scores, lambda score: exp(score - max_score)),
    )
    return let(
        exp_scores,
        lambda exps: let(
            total(exps), lambda exp_sum: transform(exps, lambda x: x / exp_sum)
        ),
    )
