"""Tests for model accuracy on held-out claims and for data leakage."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from claimtide.functions.calendar import instant
from claimtide.models import queries
from claimtide.models.anomalies import claim_anomaly_scores
from claimtide.models.claim_models import DenialModel, PriceModel
from claimtide.models.segments import provider_segments
from claimtide.models.spend_forecast import forecast_spend
from claimtide.sources import extracts
from tests.builders import claim, silver
from tests.comparison import assert_same_rows, rows_of

UNSEEN_CATEGORIES = {
    "payer_id": "?",
    "provider_npi": "?",
    "diagnosis_codes": "?",
    "procedure_codes": "|",
}
NULL_FEATURES = {"provider_npi": None, "diagnosis_codes": None, "procedure_codes": None}


def record_coefficient_counts(monkeypatch, estimator_cls: type) -> list[int]:
    """Patch `fit` to record each model's coefficient count (gradient size) in the returned list."""
    coefficient_counts = []
    original_fit = estimator_cls.fit

    def fit_and_record(estimator, training_df):
        fitted_model = original_fit(estimator, training_df)
        coefficient_counts.append(fitted_model.numFeatures)
        return fitted_model

    monkeypatch.setattr(estimator_cls, "fit", fit_and_record)
    return coefficient_counts


def test_denial_model_ranks_holdout_claims_and_beats_constant_baseline(
    spark, medium_extract
):
    scored_pdf = queries.denial_risk_model(spark, medium_extract).toPandas()
    assert (
        scored_pdf.claim_id.is_unique
        and scored_pdf.denial_probability.between(0, 1, "neither").all()
    )
    labeled_pdf = scored_pdf.dropna()
    denied = labeled_pdf.was_denied.to_numpy(bool)
    risk = labeled_pdf.denial_probability.to_numpy()

    def log_loss(probability) -> float:
        return -np.log(np.where(denied, probability, 1 - probability)).mean()

    assert (risk[denied, None] > risk[~denied]).mean() >= 0.65
    assert log_loss(risk) < log_loss(denied.mean())


def test_price_model_beats_claim_type_mean_baseline(spark, medium_extract):
    predictions_pdf = (
        queries.expected_claim_amount(spark, medium_extract)
        .toPandas()
        .set_index("claim_id")
    )
    claims_pdf = extracts.silver(spark, medium_extract).toPandas().set_index("claim_id")
    training_pdf = claims_pdf[claims_pdf.service_date_dt < queries.TRAIN_CUTOFF.date()]
    geometric_means = np.exp(
        np.log(training_pdf.claim_amount).groupby(training_pdf.claim_type).mean()
    )
    assert sorted([*training_pdf.index, *predictions_pdf.index]) == sorted(
        claims_pdf.index
    )
    assert np.allclose(
        predictions_pdf.baseline_amount,
        geometric_means[claims_pdf.claim_type[predictions_pdf.index]],
    )
    errors = (
        np.log(predictions_pdf.div(predictions_pdf.claim_amount, axis=0)).abs().mean()
    )
    assert errors.expected_amount <= 0.6 * errors.baseline_amount


@pytest.mark.parametrize(
    ("model", "score", "hidden"),
    [
        (DenialModel, "denial_probability", {"status": "denied", "received_at": None}),
        (PriceModel, "expected_amount", {"claim_amount": 9_999.0}),
    ],
)
def test_scoring_ignores_target_and_handles_unseen_or_null_features(
    spark, small_extract, caplog, model, score, hidden
):
    claims_df = silver(
        spark,
        claim("a"),
        claim("b", **hidden),
        claim("c", **UNSEEN_CATEGORIES),
        claim("d", **NULL_FEATURES),
    )
    single_claim_df = silver(spark, claim(status="paid"))
    for training_df in (
        extracts.silver(spark, small_extract),
        single_claim_df,
        silver(spark),
    ):
        scores = dict(
            rows_of(model.fit(training_df).score(claims_df), "claim_id", score)
        )
        assert scores["a"] == scores["b"]
        assert all(
            0 < value < (1 if model is DenialModel else 1e7)
            for value in scores.values()
        )
    assert caplog.text.count("no claims to train on") == 1


def test_denial_model_coefficient_count_is_bounded_by_feature_count(spark, monkeypatch):
    coefficient_counts = record_coefficient_counts(monkeypatch, LogisticRegression)
    rows = [
        claim(f"C{n}", provider_npi=f"N{n % 4}", status="paid" if n % 4 else "denied")
        for n in range(400)
    ]
    claims_df = silver(spark, *rows)
    high_risk_df = (
        DenialModel.fit(claims_df).score(claims_df).where("denial_probability > 0.5")
    )
    assert rows_of(high_risk_df, "provider_npi") == [("N0",)] * 100
    # Features: 4 providers, 1 payer, 1 claim type, 2 codes, 2 code counts and 7 log2 amount steps.
    assert len(coefficient_counts) == 1 and coefficient_counts[0] <= 17


def test_price_model_coefficient_count_is_bounded_by_feature_count(spark, monkeypatch):
    coefficient_counts = record_coefficient_counts(monkeypatch, LinearRegression)
    prices = {"N0": 50.0, "N1": 400.0}
    rows = [
        claim(f"C{provider}{n}", provider_npi=provider, claim_amount=price)
        for provider, price in prices.items()
        for n in range(200)
    ]
    claims_df = silver(spark, *rows)
    predictions = rows_of(
        PriceModel.fit(claims_df).score(claims_df), "provider_npi", "expected_amount"
    )
    assert dict(predictions) == pytest.approx(prices, rel=0.02)
    # Features: 2 providers, 1 payer, 1 claim type, 1 procedure code and 1 procedure count.
    assert len(coefficient_counts) == 1 and coefficient_counts[0] <= 6


def test_reloaded_model_produces_same_scores(spark, small_extract, tmp_path):
    claims_df = extracts.silver(spark, small_extract)
    model = PriceModel.fit(claims_df)
    model.stages.save(str(tmp_path / "model"))
    loaded_model = PriceModel(PipelineModel.load(str(tmp_path / "model")))
    assert rows_of(loaded_model.score(claims_df)) == rows_of(model.score(claims_df))


def test_spend_forecast_ranks_members_and_approximates_total(spark, medium_extract):
    forecast_pdf = queries.member_spend_forecast(spark, medium_extract).toPandas()
    assert (
        forecast_pdf.member_id.is_unique and (forecast_pdf.predicted_spend >= 0).all()
    )
    assert (
        forecast_pdf.predicted_spend.rank().corr(forecast_pdf.actual_spend.rank())
        >= 0.35
    )
    assert (
        0.5 <= forecast_pdf.predicted_spend.sum() / forecast_pdf.actual_spend.sum() <= 2
    )


def test_future_claims_do_not_leak_into_forecast(spark, small_extract):
    claims_df = extracts.silver(spark, small_extract)
    forecast_start = queries.FORECAST_START
    history_df = claims_df.where(F.col("service_date") < instant(forecast_start))
    forecast_dfs = (
        forecast_spend(df, forecast_start).drop("actual_spend")
        for df in (claims_df, history_df)
    )
    assert_same_rows(*map(rows_of, forecast_dfs))


def test_forecast_extrapolates_constant_monthly_spend(spark):
    monthly_claims = [
        claim(f"C{month}", service_date=datetime(2024, month, 1))
        for month in range(1, 11)
    ]
    forecast_df = forecast_spend(silver(spark, *monthly_claims), datetime(2024, 7, 1))
    assert rows_of(forecast_df) == [("M1", 6, 600.0, 300.0, pytest.approx(300.0))]
    inactive_forecast_df = forecast_spend(
        silver(spark, *monthly_claims), datetime(2030, 1, 1)
    )
    assert rows_of(inactive_forecast_df) == [("M1", 10, 1_000.0, 0.0, 0.0)]


def test_segments_are_compact(spark, medium_extract):
    providers_pdf = queries.provider_segments(spark, medium_extract).toPandas()
    features = providers_pdf[["denial_rate", "adjustment_rate"]].join(
        np.log(providers_pdf[["total_claims", "avg_claim_amount"]])
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(providers_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == providers_pdf.segment).mean() >= 0.9
    assert (
        squared_distances[providers_pdf.index, providers_pdf.segment].sum()
        <= 0.6 * features.size
    )


def test_identical_providers_share_a_segment(spark):
    uniform_claims = [
        claim(f"C{n}", provider_npi=f"N{n}", claim_amount=0.1) for n in range(7)
    ]
    assert (
        rows_of(provider_segments(silver(spark, *uniform_claims)), "segment")
        == [(0,)] * 7
    )
    mixed_claims_df = silver(
        spark, *uniform_claims, claim("C9", provider_npi="N9"), claim(provider_npi=None)
    )
    assert rows_of(provider_segments(mixed_claims_df), "segment") == [(0,)] * 7 + [(1,)]


@pytest.mark.usefixtures("tiny_hot_keys")
def test_injected_anomalies_are_queued_with_expected_reason(spark):
    rng = random.Random(0)
    start_date = datetime(2024, 1, 1)
    normal_claims = [
        claim(
            f"C{n}",
            member_id=f"M{n % 40}",
            service_date=start_date + timedelta(days=n // 40),
            claim_amount=rng.uniform(80, 120),
        )
        for n in range(4_000)
    ]
    anomalous_claims = [
        claim("amount", claim_amount=5_000.0, member_id="M2"),
        claim(
            "codes",
            diagnosis_codes="|".join(f"D{n}" for n in range(1, 60)),
            member_id="M3",
        ),
        claim("provider", claim_type="DENTAL", member_id="M4"),
        *(claim(f"member {n}") for n in range(12)),
    ]
    null_feature_claim = claim("blank", member_id="", **NULL_FEATURES)
    scores_df = claim_anomaly_scores(
        silver(spark, *normal_claims, *anomalous_claims, null_feature_claim)
    )
    rows = rows_of(scores_df, "claim_id", "anomaly_score", "queued", "main_reason")
    assert len(rows) == 4_016 and all(
        0 <= score < float("inf") for _, score, *_ in rows
    )
    assert {claim_id: reason for claim_id, _, queued, reason in rows if queued} == {
        row["claim_id"]: row["claim_id"].split()[0] for row in anomalous_claims
    }


def test_rare_code_is_flagged_regardless_of_position(spark):
    def make_claim_with_codes(claim_id: str, diagnoses: str, procedures: str) -> dict:
        return claim(
            claim_id,
            member_id=claim_id,
            diagnosis_codes=diagnoses,
            procedure_codes=procedures,
        )

    normal_claims = [
        make_claim_with_codes(f"C{n}", "D1|D2", "X1|X2") for n in range(4_000)
    ]
    anomalous_claims = [
        make_claim_with_codes("first", "D8|D1", "X1|X2"),
        make_claim_with_codes("second", "D1|D9", "X2|X1"),
    ]
    queued_df = claim_anomaly_scores(
        silver(spark, *normal_claims, *anomalous_claims)
    ).where("queued")
    first, second = rows_of(queued_df, "claim_id", "main_reason", "anomaly_score")
    assert first[:2] == ("first", "codes") and second == ("second", *first[1:])
