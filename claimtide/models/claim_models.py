"""Linear models for a claim's denial probability and expected amount.

Claims are represented by feature hashing of terms such as "payer_id=731" or "procedure=99213". A
ridge penalty that does not scale with the dataset shrinks the coefficients of rare terms towards
zero. Training sums gradients over partitions and scoring is a projection, so claims are never
shuffled and skew does not matter.

To reuse a model for scoring, save its `stages` and load them like any other `PipelineModel`.
"""

import logging
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizer,
    ElementwiseProduct,
    HashingTF,
    SQLTransformer,
)
from pyspark.ml.linalg import Vector, Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.claims import MAX_AMOUNT, has_status
from claimtide.functions.text import normalize_codes
from claimtide.session import cached

log = logging.getLogger(__name__)

# This many hash slots per term keeps collisions rare. Once the slot limit is reached, collisions
# increase but no term is dropped.
_SLOTS_PER_TERM, _MAX_SLOTS = 32, 1 << 22
# Ridge penalties: the noise variance divided by the prior variance of a coefficient.
_DENIAL_PENALTY, _PRICE_PENALTY = 8.0, 2.0
# Total term frequency split across a claim's procedures. Divides evenly for up to three procedures.
_PROCEDURE_SHARES = 6
_LEAST_PROBABILITY, _LEAST_AMOUNT = 1e-6, 0.01


@dataclass(frozen=True)
class DenialModel:
    """Logistic regression on a claim's payer, provider, type, codes and amount."""

    stages: PipelineModel

    @classmethod
    def fit(cls, claims: DataFrame) -> Self:
        """Fit the model on paid and denied claims only."""
        adjudicated = cls._with_terms(claims.where(has_status("paid", "denied")))
        examples = adjudicated.select(
            "terms", has_status("denied").cast("double").alias("label")
        )
        return cls(
            _fit_term_regression(examples, LogisticRegression(), _DENIAL_PENALTY)
        )

    def score(self, claims: DataFrame) -> DataFrame:
        """Add `denial_probability`, which lies strictly between 0 and 1."""
        logistic = 1 / (1 + F.exp(-_linear_predictor()))
        probability = _clamp(logistic, _LEAST_PROBABILITY, 1 - _LEAST_PROBABILITY)
        transformed = self.stages.transform(self._with_terms(claims))
        return transformed.select(
            *claims.columns, probability.alias("denial_probability")
        )

    @staticmethod
    def _with_terms(claims: DataFrame) -> DataFrame:
        # Encode the amount as cumulative log2 bins, so similar amounts share most terms.
        amount_bins = F.sequence(F.lit(0), F.floor(F.log2(1 + F.col("claim_amount"))))
        terms = F.concat(
            _party_terms(),
            F.array(_count_term("diagnoses"), _count_term("procedures")),
            F.transform("diagnoses", lambda code: _term("diagnosis", code)),
            F.transform("procedures", lambda code: _term("procedure", code)),
            F.transform(amount_bins, lambda bin_index: _term("amount", bin_index)),
        )
        return _with_normalized_codes(claims).withColumn("terms", terms)


@dataclass(frozen=True)
class PriceModel:
    """Linear regression of the log amount on a claim's payer, provider, type and procedures.

    Multiple procedures are represented by their mean effect and their count, because prices are
    additive but log prices are not.
    """

    stages: PipelineModel

    @classmethod
    def fit(cls, claims: DataFrame) -> Self:
        """Fit the model on all claims, regardless of status."""
        examples = cls._with_terms(claims).select(
            "terms", F.log("claim_amount").alias("label")
        )
        return cls(
            _fit_term_regression(
                examples, LinearRegression(solver="l-bfgs"), _PRICE_PENALTY
            )
        )

    def score(self, claims: DataFrame) -> DataFrame:
        """Add `expected_amount`, which does not depend on the claim's own amount."""
        amount = _clamp(F.exp(_linear_predictor()), _LEAST_AMOUNT, MAX_AMOUNT)
        transformed = self.stages.transform(self._with_terms(claims))
        return transformed.select(*claims.columns, amount.alias("expected_amount"))

    @staticmethod
    def _with_terms(claims: DataFrame) -> DataFrame:
        freq = F.ceil(
            F.try_divide(F.lit(_PROCEDURE_SHARES), F.size("procedures"))
        ).cast("int")
        repeated = F.transform(
            "procedures", lambda c: F.array_repeat(_term("procedure", c), freq)
        )
        terms = F.concat(
            _party_terms(), F.array(_count_term("procedures")), F.flatten(repeated)
        )
        return _with_normalized_codes(claims).withColumn("terms", terms)


def _fit_term_regression(
    examples: DataFrame, estimator: Estimator, penalty: float
) -> PipelineModel:
    """Fit a regression of `label` on the term frequencies of `terms`.

    The returned pipeline adds `intercept` and `parts` (per-term contributions). The fitted Spark
    model is discarded because its training summary references the session, which cannot always be
    serialized to executors.
    """
    columns = {"inputCol": "terms", "outputCol": "features"}
    with cached(examples):
        n_examples = examples.count()
        if not n_examples:
            log.warning(
                "There are no claims to train on, so all claims will get the same score"
            )
            return _build_pipeline_model(
                HashingTF(numFeatures=1, **columns), Vectors.dense([0.0]), 0.0
            )
        terms = examples.select(F.explode("terms").alias("term"))
        (n_distinct,) = terms.agg(F.approx_count_distinct("term")).first()
        hashing_tf = HashingTF(
            numFeatures=min(n_distinct * _SLOTS_PER_TERM, _MAX_SLOTS), **columns
        )
        estimator.setParams(
            regParam=penalty / n_examples, standardization=False, tol=1e-4
        )
        weights, intercept = _fit_active_features(examples, hashing_tf, estimator)
    return _build_pipeline_model(hashing_tf, weights, intercept)


def _fit_active_features(
    examples: DataFrame, hashing_tf: HashingTF, estimator: Estimator
) -> tuple[Vector, float]:
    """Fit the estimator and return the weight of each hash slot, and the intercept.

    Every iteration sends a dense gradient to the driver. Most slots are empty and keep a zero
    weight, so only the active slots are fitted, after reindexing them contiguously.
    """
    features = F.unwrap_udt("features")
    occurrences = F.zip_with(
        features["indices"],
        features["values"],
        lambda slot, freq: F.array_repeat(slot.cast("string"), freq.cast("int")),
    )
    hashed = hashing_tf.transform(examples).select(
        F.flatten(occurrences).alias("slots"), "label"
    )
    vectorizer = CountVectorizer(
        inputCol="slots", outputCol="features", vocabSize=_MAX_SLOTS
    )
    vectorizer_model = vectorizer.fit(hashed)
    model = estimator.fit(vectorizer_model.transform(hashed))
    slots = np.array(vectorizer_model.vocabulary, dtype=np.int32)
    order = slots.argsort()
    weights = model.coefficients.toArray()
    sparse_weights = Vectors.sparse(
        hashing_tf.getNumFeatures(), slots[order], weights[order]
    )
    return sparse_weights, model.intercept


def _build_pipeline_model(
    hashing_tf: HashingTF, weights: Vector, intercept: float
) -> PipelineModel:
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="features", outputCol="parts"
    )
    intercept_sql = f"SELECT *, double('{intercept!r}') AS intercept FROM __THIS__"
    return PipelineModel([hashing_tf, scaler, SQLTransformer(statement=intercept_sql)])


def _linear_predictor() -> Column:
    contributions = F.unwrap_udt("parts")["values"]
    return F.aggregate(contributions, F.col("intercept"), lambda acc, x: acc + x)


def _with_normalized_codes(claims: DataFrame) -> DataFrame:
    code_cols = {"diagnoses": "diagnosis_codes", "procedures": "procedure_codes"}
    return claims.withColumns(
        {
            name: F.coalesce(normalize_codes(source), F.array())
            for name, source in code_cols.items()
        }
    )


def _party_terms() -> Column:
    categorical_cols = ("payer_id", "claim_type", "provider_npi")
    return F.array(*(_term(name, F.col(name)) for name in categorical_cols))


def _count_term(column: str) -> Column:
    """Bin the code count into a term, with four bins per doubling so small counts stay distinct."""
    return _term(column, F.round(4 * F.log2(1 + F.size(column))))


def _term(name: str, value: Column) -> Column:
    return F.concat_ws("=", F.lit(name), value.cast("string"))


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
