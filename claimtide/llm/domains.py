"""A classifier that estimates the probability that a text belongs to each domain."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from claimtide.llm.batches import get_bytes_and_offsets, make_text_udf
from claimtide.llm.examples import sample_labelled_examples
from claimtide.operators.versions import first_per_group

_FEATURE_BITS = 9
_HASH_MULTIPLIER = np.uint16(40503)
_RIDGE, _ITERATIONS = 0.02, 80


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on hashed byte bigrams. `weights` has one column for each of `domains`."""

    domains: list[str]
    weights: np.ndarray

    def memberships(self, text: Column) -> Column:
        """Return a struct of `n_tokens` (word count) and domain `posteriors` for non-null text."""

        def classify(texts: pa.Array) -> pa.Array:
            columns = [
                _count_words(texts),
                _to_list_array(_softmax(_extract_features(texts) @ self.weights)),
            ]
            return pa.StructArray.from_arrays(columns, ["n_tokens", "posteriors"])

        result_type = "struct<n_tokens: long, posteriors: array<double>>"
        return make_text_udf(lambda: classify, result_type)(text)


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domain: str = "domain",
    max_examples: int = 10_000,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DomainClassifier:
    """Fit a classifier to the `domain` column of `labels`, using at most `max_examples` documents.

    Each example becomes a 2 KB feature vector, regardless of text length. With no examples, the
    classifier has no domains.
    """
    examples = sample_labelled_examples(
        docs, labels, domain, max_examples, text, doc_id
    )
    featurize = make_text_udf(
        lambda: lambda texts: _to_list_array(_extract_features(texts)), "array<float>"
    )
    featurized = examples.select("id", "label", featurize("text").alias("features"))
    sample = first_per_group(featurized, ["id"], ["features"]).toArrow().sort_by("id")
    domains, classes = np.unique(sample["label"].to_numpy(), return_inverse=True)
    features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, 1 << _FEATURE_BITS)
    )

    # Newton steps with a fixed bound on the Hessian never overshoot (Böhning, 1992).
    inv_hessian = np.linalg.inv(
        features.T @ features / 2 + _RIDGE * np.eye(features.shape[1])
    )
    one_hot = np.eye(len(domains))[classes]
    weights = np.zeros((features.shape[1], len(domains)))
    for _ in range(_ITERATIONS):
        errors = _softmax(features @ weights.astype(np.float32)) - one_hot
        weights -= inv_hessian @ (
            features.T @ errors.astype(np.float32) + _RIDGE * weights
        )
    return DomainClassifier([str(name) for name in domains], weights)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return square roots of each text's relative byte bigram frequencies, giving unit L2 norm."""
    data, offsets = get_bytes_and_offsets(texts)
    bigrams = data[:-1].astype(np.uint16) << 8 | data[1:]
    bins = bigrams * _HASH_MULTIPLIER >> 16 - _FEATURE_BITS
    counts = np.zeros((len(texts), 1 << _FEATURE_BITS), np.float32)
    for row, start, end in zip(counts, offsets, offsets[1:]):
        row[:] = np.bincount(bins[start : max(start, end - 1)], minlength=len(row))
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _count_words(texts: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    prev_in_word = np.concatenate(([False], in_word))
    prev_in_word[offsets] = False
    return pa.array(
        np.diff(np.flatnonzero(in_word & ~prev_in_word[:-1]).searchsorted(offsets))
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _to_list_array(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )
