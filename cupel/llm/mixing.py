"""Resample a corpus to target domain weights when documents have soft domain memberships.

A document with t tokens and posterior p, sampled at rate r, contributes an expected r * t * p[d] tokens to domain d.
Per-domain rates cannot control these totals, so each document gets its own sampling rate, fitted by projected gradient
descent on the squared distance between the expected totals and their targets.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    zip_with,
)

from cupel.llm.expressions import collection_literal, total, uniform
from cupel.llm.frames import working_name
from cupel.sources.scratch import keep

_log = logging.getLogger(__name__)

_STEPS_PER_CHECKPOINT = 12
# The default budget leaves this fraction of the scarcest domain unused, as soft members cannot all be at `max_rate`.
_HEADROOM = 0.1


@dataclass(frozen=True)
class Mix:
    """A fitted mix. `rates` is the memberships plus a `rate` column; `targets` and `expected` are tokens per domain."""

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]
    steps: int


def fit_mix(
    memberships: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float] | None = None,
    *,
    temperature: float = 2.0,
    budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Mix:
    """Fit a sampling rate in [0, `max_rate`] for each row of `memberships`, which must have `tokens` and `posterior`.

    The targets split `budget` tokens in proportion to `weights`; a domain without a weight has a target of zero. The
    weights default to the current domain sizes raised to the power 1 / `temperature`. The budget defaults to the corpus
    size, capped at what the scarcest domain allows.

    Each step runs one aggregation over the memberships and collects only one total per domain. The distance metric is
    the inverse of the domain overlap matrix and steps are normalized per token, so the largest safe step size is 1.
    The fit converges once every total is within `tolerance` times the budget of its target. If the targets are
    infeasible, it stops at the closest mix and logs a warning. Empty input returns empty rates and zero totals.
    """
    if weights is not None and (
        set(weights) - set(domains) or min(weights.values(), default=-1) < 0
    ):
        raise ValueError(
            f"weights must not be negative, and must name some of the domains {list(domains)}"
        )
    materialized = keep(memberships.drop("rate")).rows
    overlap = _overlap_matrix(materialized, len(domains))
    sizes = overlap.sum(axis=1)
    inverse_overlap = np.linalg.pinv(overlap, 1e-10, hermitian=True)
    raw_weights = (
        sizes ** (1 / temperature)
        if weights is None
        else np.array([weights.get(d, 0.0) for d in domains])
    )
    proportions = raw_weights / (raw_weights.sum() or 1)
    if budget is None:
        is_upsampled = proportions * sizes.sum() > sizes * (1 + tolerance)
        budget_limits = (
            (1 - _HEADROOM) * max_rate * sizes[is_upsampled] / proportions[is_upsampled]
        )
        budget = budget_limits.min(initial=min(max_rate, 1) * sizes.sum())
    targets = budget * proportions

    initial_rate = float(min(budget / (sizes.sum() or 1), max_rate))
    checkpoint = rates = materialized.withColumn("rate", lit(initial_rate))
    expected, previous, pending_gradients, steps = initial_rate * sizes, np.inf, [], 0
    while (max_error := np.abs(expected - targets).max()) > tolerance * budget:
        if (
            steps == max_steps
            or np.abs(expected - previous).max() <= tolerance * max_error
        ):
            _log.warning(
                "the mix stays %.0f tokens from a target after %d steps",
                max_error,
                steps,
            )
            break
        if len(pending_gradients) == _STEPS_PER_CHECKPOINT:
            checkpoint = keep(rates).rows
            pending_gradients = []
        pending_gradients.append((inverse_overlap @ (expected - targets)).tolist())
        rates = checkpoint.withColumn(
            "rate", _apply_gradient_steps(pending_gradients, max_rate)
        )
        expected, previous, steps = (
            _expected_tokens(rates, len(domains)),
            expected,
            steps + 1,
        )
    return Mix(
        rates,
        *(
            dict(zip(domains, totals.tolist(), strict=True))
            for totals in (targets, expected)
        ),
        steps,
    )


def with_copies(
    rates: DataFrame, *, id_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `copies` by stochastically rounding the rate, seeded by the id, so that its expected value is the rate."""
    return rates.withColumn(
        "copies", floor(col("rate") + uniform(lit(seed), id_col)).cast("int")
    )


def sample_mix(
    docs: DataFrame, rates: DataFrame, *, id_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Return each row of `docs`, unchanged, repeated the number of times that `with_copies` assigns to its id."""
    join_key = working_name("key")
    copies = working_name("copies")
    counts = (
        with_copies(rates, id_col=id_col, seed=seed)
        .filter("copies > 0")
        .select(id_col, "copies")
        .toDF(join_key, copies)
    )
    sampled = docs.join(
        counts.hint("shuffle_hash"), col(id_col).eqNullSafe(col(join_key))
    )
    return sampled.withColumn(copies, explode(sequence(lit(1), copies))).drop(
        join_key, copies
    )


def _apply_gradient_steps(gradients: list[list[float]], max_rate: float) -> Column:
    """Return the rate after one descent step per gradient, clipping to [0, `max_rate`] after each step."""

    def apply_step(rate: Column, gradient: Column) -> Column:
        slope = total(
            zip_with(
                "posterior",
                gradient,
                lambda membership, residual: membership * residual,
            )
        )
        return least(greatest(rate - slope, lit(0.0)), lit(float(max_rate)))

    return aggregate(
        collection_literal(gradients, "array<array<double>>"), col("rate"), apply_step
    )


def _expected_tokens(rates: DataFrame, num_domains: int) -> np.ndarray:
    weighted = rates.selectExpr("rate * tokens AS tokens", "posterior")
    return np.array(weighted.agg(*_sum_by_domain(col("tokens"), num_domains)).first())


def _overlap_matrix(memberships: DataFrame, num_domains: int) -> np.ndarray:
    """Sum tokens * posterior[i] * posterior[j] over all documents, for each pair of domains (i, j)."""
    exploded = memberships.select(
        "tokens", "posterior", posexplode("posterior").alias("domain", "share")
    )
    matrix = np.zeros((num_domains, num_domains))
    for domain, *sums in (
        exploded.groupBy("domain")
        .agg(*_sum_by_domain(col("tokens") * col("share"), num_domains))
        .collect()
    ):
        matrix[domain] = sums
    return matrix


def _sum_by_domain(tokens: Column, num_domains: int) -> list[Column]:
    return [
        coalesce(F.sum(tokens * col("posterior")[index]), lit(0.0))
        for index in range(num_domains)
    ]
