"""Resample a corpus to match target token proportions per domain.

Domain membership is soft: a document counts towards each domain by its posterior. Its *sampling
rate* is its expected number of copies. Projected gradient descent fits the rates, starting from 1,
to minimize the sum over domains of (expected tokens - target tokens)**2 / current tokens.

Each step subtracts the dot product of a document's posteriors and a small step vector from its
rate, then clips at 0. The vector comes from a single aggregation over all documents that evaluates
several step sizes at once. Only these vectors are stored; any task can recompute a rate from them.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.llm.columns import typed_literal, text_or_empty, array_sum, expand_struct
from claimtide.llm.domains import DomainClassifier
from claimtide.session import materialize_as_table

log = logging.getLogger(__name__)

# The problem's curvature is at most 1, so step size 1 is always safe. A rare domain needs larger
# steps, as most of its current tokens come from small posteriors of other domains' documents.
_STEP_SIZES = [4.0**n for n in range(8)]


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the expected and target token counts per domain."""

    classifier: DomainClassifier
    steps: list[list[float]]
    max_rate: float | None
    expected_tokens: dict[str, float]
    target_tokens: dict[str, float]


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    tokens: int | None = None,
    max_rate: float | None = None,
    text: str = "text",
    tolerance: float = 5e-4,
    max_steps: int | None = None,
) -> Mixture:
    """Fit nonnegative sampling rates that allocate `tokens` (default: corpus size) by `weights`.

    A domain without a weight has a target of 0, and weights for domains unknown to the classifier
    are redistributed to the others. If no weights or no tokens remain, all rates are 1. Rates and
    the number of steps are unbounded unless `max_rate` or `max_steps` is given.

    Fitting stops when every domain total is within `tolerance` (a fraction of all tokens) of its
    target, or when the best step changes no total by more than that. A warning is logged if any
    total is still outside the tolerance.
    """
    if not all(0 <= amount < np.inf for amount in (*weights.values(), tokens or 0)):
        raise ValueError("Weights and tokens must be finite and not negative")
    if tolerance <= 0 or (max_rate is not None and max_rate < 1):
        raise ValueError(
            "The tolerance must be positive, and max_rate must be at least 1"
        )
    domains = classifier.domains
    classified = docs.select(classifier.memberships(text_or_empty(text)).alias("own"))
    memberships = materialize_as_table(classified, "memberships").select("own.*")

    def compute_totals(steps: list[list[float]], candidates: np.ndarray) -> np.ndarray:
        """Return expected tokens per domain after `steps` plus one more, one row per candidate."""
        posteriors = F.col("posteriors")
        with_rate = expand_struct(
            memberships,
            F.struct(_compute_sampling_rate(posteriors, steps, max_rate).alias("rate")),
        )
        doc_tokens = F.transform(
            typed_literal(candidates.tolist(), "array<array<double>>"),
            lambda step: F.col("n_tokens")
            * _apply_gradient_step(F.col("rate"), posteriors, step, max_rate),
        )
        sums = (
            F.sum(F.col("used")[k] * posteriors[i])
            for k, i in np.ndindex(candidates.shape)
        )
        with_tokens = expand_struct(with_rate, F.struct(doc_tokens.alias("used")))
        (row,) = with_tokens.agg(F.array(F.count("*"), *sums)).first()
        return np.reshape([value or 0.0 for value in row[1:]], candidates.shape)

    steps: list[list[float]] = []
    current = expected = targets = compute_totals(steps, np.zeros((1, len(domains))))[0]
    shares = np.array([weights.get(domain, 0.0) for domain in domains])
    if shares.sum() > 0 and current.sum() > 0:
        targets = shares / shares.sum() * (current.sum() if tokens is None else tokens)
        scale = np.maximum(current, 1.0)
        while max_steps is None or len(steps) < max_steps:
            candidates = np.outer(_STEP_SIZES, (expected - targets) / scale)
            totals = compute_totals(steps, candidates)
            best = ((totals - targets) ** 2 / scale).sum(axis=1).argmin()
            steps.append(candidates[best].tolist())
            max_change, expected = np.abs(totals[best] - expected).max(), totals[best]
            if (
                min(max_change, np.abs(expected - targets).max())
                <= tolerance * targets.sum()
            ):
                break
    expected_tokens, target_tokens = (
        dict(zip(domains, x.tolist())) for x in (expected, targets)
    )
    log.info("Expecting %s for the targets %s", expected_tokens, target_tokens)
    max_error = np.abs(expected - targets).max(initial=0.0)
    if max_error > tolerance * targets.sum():
        log.warning(
            "A target is missed by %.0f tokens: %s instead of %s",
            max_error,
            expected_tokens,
            target_tokens,
        )
    return Mixture(classifier, steps, max_rate, expected_tokens, target_tokens)


def with_sampling_rates(
    docs: DataFrame,
    mixture: Mixture,
    text: str = "text",
    doc_id: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add `n_tokens`, domain `posteriors`, the sampling `rate` and the sampled number of `copies`.

    `copies` is the rate stochastically rounded using a hash of the ID, text and `seed`, so it is
    identical across runs and duplicate rows, and allows null IDs. Null and empty texts have zero
    tokens and uniform posteriors. Empty input produces empty output, and output columns overwrite
    input columns of the same name. There is no shuffle, so a source or domain can be of any size.
    """
    classified = expand_struct(
        docs, mixture.classifier.memberships(text_or_empty(text))
    )
    rate = _compute_sampling_rate(F.col("posteriors"), mixture.steps, mixture.max_rate)
    uniform_draw = F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(1 << 30)) / (
        1 << 30
    )
    domains = typed_literal(mixture.classifier.domains, "array<string>")
    return expand_struct(classified, F.struct(rate.alias("rate"))).withColumns(
        {
            "posteriors": F.map_from_arrays(domains, F.col("posteriors")),
            "copies": F.floor(F.col("rate") + uniform_draw).cast("int"),
        }
    )


def resample_corpus(
    docs: DataFrame,
    mixture: Mixture,
    text: str = "text",
    doc_id: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of `with_sampling_rates` `copies` times, with a zero-based `copy` index."""
    sampled = with_sampling_rates(docs, mixture, text, doc_id, seed).where(
        F.col("copies") > 0
    )
    return sampled.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _compute_sampling_rate(
    posteriors: Column, steps: list[list[float]], max_rate: float | None
) -> Column:
    return F.aggregate(
        typed_literal(steps, "array<array<double>>"),
        F.lit(1.0),
        lambda rate, step: _apply_gradient_step(rate, posteriors, step, max_rate),
    )


def _apply_gradient_step(
    rate: Column, posteriors: Column, step: Column, max_rate: float | None
) -> Column:
    gradient = array_sum(
        F.zip_with(posteriors, step, lambda posterior, delta: posterior * delta)
    )
    updated_rate = F.greatest(rate - gradient, F.lit(0.0))
    return (
        updated_rate
        if max_rate is None
        else F.least(updated_rate, F.lit(float(max_rate)))
    )
