"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random

from claimtide.llm import queries
from claimtide.llm.personal_data import find_personal_data, redact_personal_data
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
    *"..--  @@++()\n_a0😀é",
    *(
        "a@b.c",
        "x.y@mail.example.org",
        "10.0.0.1",
        "1.2.3.256",
        "0001.2.3.0000000000004",
    ),
    *("4111 1111 1111 1111", "4111111111111112", "30569309025904", "+1 (555) 010-2030"),
    *(" version ", " order "),
)


def test_pattern_based_pii_matches_reference_regexes(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    for row, text in zip(
        records(find_personal_data(documents(spark, texts))), texts, strict=True
    ):
        spans = [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        pattern_spans = [span for span in spans if span[0] in brute_force.PII_PATTERNS]
        assert pattern_spans == brute_force.spans(text, brute_force.PII_PATTERNS), text


def test_validates_matches_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "pay DE89370400440532013000.": "pay [IBAN].",
        "pay GB83WEST12345698765431 now": None,
        "NPI 1234567893 billed": "NPI [NPI] billed",
        "NPI 1234567890 billed": None,
        "lot 1234567893 sold": None,
        "she has 219-09-9999": "she has [SSN]",
        "order 219-09-9999": None,
        "ssn 666-09-9999": None,
        "call (555) 010-2030 or not": "call [LOCAL_PHONE] or not",
        "sizes 555 010 2030": None,
        "😀 a@b.org, +44 4111 1111 1111 1111@c.org!": "😀 [EMAIL], +44 4111 1111 1111 [EMAIL]!",
        "é 4111111111111111@c.org 1.1.1.1": "é [EMAIL] [IP]",
    }
    redacted = [
        row["text"] for row in records(redact_personal_data(documents(spark, cases)))
    ]
    assert redacted == [after or before for before, after in cases.items()]


def test_context_words_adjust_score(spark):
    texts = ["version 1.2.3.4", "see 1.2.3.4", "host 1.2.3.4"]
    rows = records(find_personal_data(documents(spark, texts)))
    assert [row["spans"][0]["score"] for row in rows] == [0.55, 0.75, 1.0]


def test_context_window_extends_past_adjacent_matches(spark):
    phones = "555-010-2030 or 555-010-2031"
    tags = "[LOCAL_PHONE] or [LOCAL_PHONE]"
    cases = {
        f"call {phones}": f"call {tags}",
        f"{phones} fax": f"{tags} fax",
        f"{phones}  fax": "555-010-2030 or [LOCAL_PHONE]  fax",
        f"call {'😀' * 18} {phones}": f"call {'😀' * 18} {tags}",
        f"call {'😀' * 19} {phones}": f"call {'😀' * 19} [LOCAL_PHONE] or 555-010-2031",
        "NPI 1234567893, 1234567893, 1234567893": "NPI [NPI], [NPI], [NPI]",
    }
    redacted = [
        row["text"] for row in records(redact_personal_data(documents(spark, cases)))
    ]
    assert redacted == list(cases.values())


def test_long_and_adversarial_texts_take_linear_time(spark):
    texts = [
        "7" * 500_000,
        "1 " * 250_000,
        "a" * 500_000 + " @",
        "a@b" + ".c" * 200_000,
    ]
    texts.append("é a@b.org " * 30_000)
    rows = records(redact_personal_data(documents(spark, texts)))
    assert [row["text"] for row in rows] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL] " * 30_000,
    ]


def test_handles_edge_case_inputs(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a@b.org", "a@b.org", None, ""], [1, 1, 2, None])
    )
    rows = records(redact_personal_data(docs))
    assert [(row["text"], len(row["spans"]), row["score"]) for row in rows] == [
        ("[EMAIL]", 1, "unrelated"),
        ("[EMAIL]", 1, "unrelated"),
        (None, 0, "unrelated"),
        ("", 0, "unrelated"),
    ]
    assert redact_personal_data(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample(spark, medium_extract):
    result = queries.personal_data(spark, medium_extract)
    assert_no_python_udf_or_shuffle(result)
    rows = records(result)
    for row, doc in zip(rows, stored(medium_extract, "documents"), strict=True):
        assert (
            brute_force.span_report(doc["text"], brute_force.PII_PATTERNS).items()
            <= row.items()
        )
    assert all(
        any(row[f"n_{kind}"] for row in rows) for kind in brute_force.PII_PATTERNS
    )
