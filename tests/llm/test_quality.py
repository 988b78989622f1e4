"""Tests for text quality metrics and filtering. The low-quality texts are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from claimtide.llm import queries
from claimtide.llm.quality import (
    assess_quality,
    fit_references,
    jensen_shannon_distance,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udf_or_shuffle,
    documents,
    records,
    stored,
    with_conflicting_columns,
)

STOP_WORDS = {
    "en": "the of and to a in is".split(),
    "de": "der die und den von zu das".split(),
}


def random_sentence(rng: random.Random, language: str, n_words: int) -> list[str]:
    rare_words = ("".join(rng.choices("aeinrstlo", k=7)) for _ in range(n_words))
    return [
        rng.choice(STOP_WORDS[language]) if rng.random() < 0.35 else word
        for word in rare_words
    ]


def test_metrics_match_brute_force(spark):
    rng = random.Random(5)
    fragments = ["a ", "a ", "b ", "b\n", "😀#\t", " \n", "<|>\r\n"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += ["x " * 8, "x " * 9, " ".join(random_sentence(rng, "en", 40_000) * 2)]
    docs = documents(spark, texts)
    for row, text in zip(
        records(assess_quality(docs, fit_references(docs))), texts, strict=True
    ):
        assert brute_force.text_measures(text).items() <= row.items()
        assert row["kept"] is not None and not (row["kept"] and row["base_failed"])


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = spark.range(1).select(
        *(jensen_shannon_distance(*map(F.lit, pair)) for pair in pairs)
    )
    assert list(distances.first()) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_rejects_low_quality_text_and_keeps_prose_regardless_of_language_tag(spark):
    rng = random.Random(6)
    corpus = documents(
        spark,
        [" ".join(random_sentence(rng, lang, 200)) for lang in [*STOP_WORDS] * 20],
    )
    lang_tag = F.when(F.col("doc_id") % 2 == 0, "en").otherwise("de")
    references = fit_references(corpus.withColumn("lang", lang_tag), common_words=7)
    assert [{*ref.words[-7:]} for ref in references] == [
        {*STOP_WORDS["de"]},
        {*STOP_WORDS["en"]},
    ]

    words = random_sentence(rng, "de", 200)
    keywords = [word for word in words if len(word) == 7]
    texts = [
        " ".join(words),
        " ".join(keywords[:25]),
        " ".join(keywords),
        " ".join(word.upper() if len(word) == 7 else word for word in words),
        " ".join(word for word in words[:50] for _ in range(4)),
    ]
    rows = records(assess_quality(documents(spark, texts), references))
    assert not any(row["base_failed"] for row in rows)
    assert [row["kept"] for row in rows] == [True, True, False, False, False]
    assert rows[0]["nearest_language"] == "de"


def test_handles_edge_case_inputs(spark):
    text = " ".join(random_sentence(random.Random(7), "en", 100))
    docs = with_conflicting_columns(
        documents(spark, [text, text, None, text], [1, 1, 2, None])
    )
    for references in (fit_references(docs), []):
        rows = records(assess_quality(docs, references))
        assert [row["kept"] for row in rows] == [True, True, False, True]
    empty_docs = documents(spark, [])
    assert assess_quality(empty_docs, fit_references(empty_docs)).count() == 0


def test_query_agrees_with_quality_labels_on_sample(spark, medium_extract):
    result = queries.quality_rules(spark, medium_extract)
    assert_no_python_udf_or_shuffle(result)
    rows = records(result)
    for row, doc in zip(rows, stored(medium_extract, "documents"), strict=True):
        assert brute_force.text_measures(doc["text"]).items() <= row.items()
    labelled = [
        (rows[label["doc_id"]], label["quality"])
        for label in stored(medium_extract, "labels")
    ]
    is_correct = [
        row["kept"] == bool(quality)
        for row, quality in labelled
        if not row["base_failed"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
