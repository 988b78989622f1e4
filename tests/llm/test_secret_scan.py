"""Tests for secret scanning. All keys and passwords are synthetic."""

import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimtide.llm import queries
from claimtide.llm.secret_scan import ALLOWLIST_PATTERNS, find_secrets, peak_entropy
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udf_or_shuffle,
    documents,
    records,
    stored,
    with_conflicting_columns,
)

FRAGMENTS = (
    *"==::  \"'\n.-😀",
    *("password", "PassWd", "token", "toKen", "API_KEY", "apikey", "secret"),
    *("AKIA", "Q7ZP2M4X", "abc", "0f3e9a7c51d2", "hunter22"),
)


def entropy(text: str) -> float:
    return -sum(
        n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
    )


def test_known_secret_formats_match_reference_regexes(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    texts += ["AKIA" + "Z" * 15, "AKIA" + "Z" * 16, "f" * 23, "f" * 24]
    texts += ["secret=token:abcdefg", "token=12345", "token=123456"]
    for row, text in zip(
        records(find_secrets(documents(spark, texts))), texts, strict=True
    ):
        pattern_spans = [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["kind"] != "entropy"
        ]
        assert pattern_spans == brute_force.spans(
            text, brute_force.SECRET_PATTERNS
        ), text


def test_incremental_peak_entropy_matches_brute_force(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("abZ09+/_"[:n], k=rng.randrange(6, 60)))
        for n in [1, 2, 5, 8] * 9
    ]
    docs = documents(spark, texts).withColumn("peak", peak_entropy(F.col("text"), 8))
    for row, text in zip(records(docs), texts):
        window_entropies = [
            entropy(text[start : start + 8]) for start in range(len(text) - 7)
        ]
        assert row["peak"] == pytest.approx(
            max(window_entropies, default=None), abs=1e-9
        )


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + "0123456789+/",
    ],
)
def test_detects_random_keys_in_each_alphabet(spark, alphabet):
    rng = random.Random(4)
    texts = [f"é use {''.join(rng.choices(alphabet, k=40))} here" for _ in range(200)]
    rows = records(find_secrets(documents(spark, texts)))
    assert sum(row["redacted"] == "é use [ENTROPY] here" for row in rows) >= 196


@pytest.mark.parametrize(
    "alphabet",
    ["0123456789ABCDEF", "0123456789abcdef", string.ascii_lowercase + string.digits],
)
def test_detects_keys_with_prefix_or_suffix(spark, alphabet):
    rng = random.Random(5)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(200)]
    templates = ["{}", "key_{}", "sk-{}", "liveKey{}", "{}_Prod"]
    texts = [template.format(key) for template in templates for key in keys]
    detected = {
        row["text"][span["start"] : span["end"]]
        for row in records(find_secrets(documents(spark, texts)))
        for span in row["spans"]
        if span["kind"] == "entropy"
    }
    detected_keys = detected.intersection(keys)
    assert len(detected_keys) >= 196
    assert {
        template.format(key) for template in templates for key in detected_keys
    } <= detected


def test_detects_padded_key_and_ignores_non_secrets(spark):
    key = "q8Zr2LmX0vTb7KdW4nYc9HsE"
    non_secrets = [
        "getElementsByClassNameQuickly",
        "src/main/java/org/quickbrown/fox_jumps",
        "3f2504e0-4f89-41d3-9a0c-0305e82c3301",
        f"sha512-{key}",
        f"{key}EXAMPLE",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0a1b",
        "x1" * 30,
        f"public_{key}",
    ]
    texts = ["A" * 60_000 + key + "A" * 100, *non_secrets]
    rows = records(
        find_secrets(documents(spark, texts), allowed=[*ALLOWLIST_PATTERNS, "^public_"])
    )
    assert [row["redacted"] for row in rows] == ["[ENTROPY]", *non_secrets]


def test_handles_edge_case_inputs(spark):
    docs = with_conflicting_columns(
        documents(spark, ["token: abcdef"] * 2 + [None, ""], [1, 1, 2, None])
    )
    assert [row["redacted"] for row in records(find_secrets(docs))] == [
        "[ASSIGN]"
    ] * 2 + [None, ""]
    assert find_secrets(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample(spark, medium_extract):
    result = queries.secret_scan(spark, medium_extract)
    assert_no_python_udf_or_shuffle(result)
    rows = records(result)
    for row, doc in zip(rows, stored(medium_extract, "documents"), strict=True):
        assert (
            brute_force.span_report(doc["text"], brute_force.SECRET_PATTERNS).items()
            <= row.items()
        )
        assert bool(row["spans"]) == bool(
            brute_force.spans(doc["text"], brute_force.SECRET_PATTERNS)
        )
    assert any("entropy" in row["spans"] for row in rows)
