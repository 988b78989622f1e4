"""Tests for domain posteriors and the sampling rates fitted to token targets."""

import random

import numpy as np
import pytest

from claimtide.llm import queries
from claimtide.llm.domains import fit_domain_classifier
from claimtide.llm.mixing import fit_mixture, resample_corpus, with_sampling_rates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    records,
    stored,
    with_conflicting_columns,
)

DOMAIN_ALPHABETS = {"code": "{};=xyz", "figures": "0123456", "prose": "aeinrst"}
DOMAINS = ["prose"] * 420 + ["code"] * 120 + ["figures"] * 60


def text(rng: random.Random, domain: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(DOMAIN_ALPHABETS[domain], k=4)) for _ in range(n_words)
    )


def expected_tokens(rows: list[dict], weight_col: str = "rate") -> dict[str, float]:
    posteriors = np.array([[prob for _, prob in row["posteriors"]] for row in rows])
    weighted_tokens = np.array([row["n_tokens"] * row[weight_col] for row in rows])
    return dict(zip(dict(rows[0]["posteriors"]), weighted_tokens @ posteriors))


@pytest.fixture(scope="module")
def corpus(spark):
    """Return single-domain (half labelled) and mixed prose/code documents, plus a fitted classifier."""
    rng = random.Random(23)
    texts = [text(rng, domain, rng.randrange(20, 100)) for domain in DOMAINS]
    texts += [text(rng, "prose", 30) + " " + text(rng, "code", 35) for _ in range(40)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame(
        list(enumerate(DOMAINS))[::2], "doc_id long, domain string"
    )
    return docs, fit_domain_classifier(docs, labels, max_examples=250)


def test_sampling_rates_meet_token_targets(corpus):
    docs, classifier = corpus
    weights = {"code": 2, "figures": 1, "prose": 1, "absent": 5}
    mixture = fit_mixture(docs, classifier, weights, tokens=20_000)
    rows = records(with_sampling_rates(docs, mixture))
    posteriors = [dict(row["posteriors"]) for row in rows]
    assert [
        max(probs, key=probs.get) for probs in posteriors[: len(DOMAINS)]
    ] == DOMAINS
    assert all(
        min(probs["code"], probs["prose"]) > 0.1 for probs in posteriors[len(DOMAINS) :]
    )

    targets = {"code": 10_000, "figures": 5000, "prose": 5000}
    assert expected_tokens(rows) == pytest.approx(targets, rel=0.005)
    assert expected_tokens(rows) == pytest.approx(mixture.expected_tokens)
    assert expected_tokens(rows, "copies") == pytest.approx(targets, rel=0.25)
    assert all(abs(row["copies"] - row["rate"]) < 1 for row in rows)
    resampled = [
        (row["doc_id"], row["copy"])
        for row in records(resample_corpus(docs, mixture), "doc_id", "copy")
    ]
    assert resampled == [
        (row["doc_id"], copy) for row in rows for copy in range(row["copies"])
    ]


def test_rates_stay_within_bounds_for_infeasible_targets(corpus):
    docs, classifier = corpus
    mixture = fit_mixture(docs, classifier, {"figures": 1}, max_rate=2)
    rows = records(with_sampling_rates(docs, mixture))
    rates = np.array([row["rate"] for row in rows])
    assert rates.min() == np.median(rates[:540]) == 0 and set(rates[540:600]) == {2.0}
    assert mixture.expected_tokens["figures"] < mixture.target_tokens["figures"]

    posteriors = np.array([[prob for _, prob in row["posteriors"]] for row in rows])
    tokens = posteriors * [[row["n_tokens"]] for row in rows]
    targets = np.array(list(mixture.target_tokens.values()))
    available = tokens.sum(axis=0)
    optimal_rates = np.ones(len(rows))
    for _ in range(5000):
        optimal_rates = np.clip(
            optimal_rates
            - posteriors @ ((optimal_rates @ tokens - targets) / available),
            0,
            2,
        )
    loss, optimal_loss = (
        ((r @ tokens - targets) ** 2 / available).sum() for r in (rates, optimal_rates)
    )
    assert loss == pytest.approx(optimal_loss, rel=1e-3)
    with pytest.raises(ValueError):
        fit_mixture(docs, classifier, {"code": -1})


@pytest.mark.parametrize(
    "n_words", [50, 5000], ids=["2 in 100 tokens", "2 in 10000 tokens"]
)
def test_upsamples_rare_domains_to_meet_targets(spark, corpus, caplog, n_words):
    rng = random.Random(24)
    texts = [text(rng, "prose", n_words) for _ in range(192)]
    texts += [text(rng, domain, 50) for domain in ["code", "figures"] * 4]
    docs = documents(spark, texts)
    weights = {"code": 0.3, "figures": 0.2, "prose": 0.5}
    mixture = fit_mixture(docs, corpus[1], weights)
    rows = records(with_sampling_rates(docs, mixture))
    total_tokens = sum(row["n_tokens"] for row in rows)
    shares = {domain: n / total_tokens for domain, n in expected_tokens(rows).items()}
    assert shares == pytest.approx(weights, abs=5e-4)
    assert all(abs(row["copies"] - row["rate"]) < 1 for row in rows)
    assert resample_corpus(docs, mixture).count() == sum(row["copies"] for row in rows)
    assert "missed" not in caplog.text


@pytest.mark.parametrize("limit", [{"max_rate": 2}, {"max_steps": 0}])
def test_logs_warning_when_target_is_missed(corpus, caplog, limit):
    fit_mixture(*corpus, {"figures": 1, "prose": 1}, **limit)
    assert [r.levelname for r in caplog.records if "missed" in r.getMessage()] == [
        "WARNING"
    ]


def test_handles_edge_case_inputs(spark, corpus):
    texts = ["ab cd", "ab cd", "rest " * 200_000, *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        documents(spark, texts, [0, 0, *range(1, len(texts) - 2), None])
    )
    labels = spark.createDataFrame(
        [(0, None), (None, "code")], "doc_id long, domain string"
    )
    untrained = fit_domain_classifier(docs, labels)
    for classifier in (corpus[1], untrained):
        rows = records(
            with_sampling_rates(docs, fit_mixture(docs, classifier, {"prose": 1}))
        )
        assert [r["n_tokens"] for r in rows] == [
            len((t or "").encode().split()) for t in texts
        ]
        assert rows[0] == rows[1] and all(0 <= row["rate"] <= 4 for row in rows)
    assert {row["copies"] for row in rows} == {1}
    empty_docs = documents(spark, [])
    assert (
        resample_corpus(
            empty_docs, fit_mixture(empty_docs, corpus[1], {"prose": 1})
        ).count()
        == 0
    )


def test_query_matches_domain_weights_on_sample(spark, medium_extract):
    result = queries.source_mixing(spark, medium_extract)
    assert "Exchange" not in get_executed_plan(result)
    rows = records(result)
    assert len(rows) == len(stored(medium_extract, "documents"))
    total_tokens = sum(row["n_tokens"] for row in rows)
    shares = {domain: n / total_tokens for domain, n in expected_tokens(rows).items()}
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.02)
