"""Tests for random sampling and masked extracts. All secrets are dummy test values."""

import hmac
import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimtide.analytics.compliance import mask_claims, publish_masked_claims
from claimtide.analytics.queries import MASKING_SECRET_CONF, masked_claims_extract
from claimtide.operators.sampling import bounded_sample
from claimtide.quality.queries import dq_sample
from claimtide.sources import extracts
from tests.builders import claim, silver
from tests.comparison import rows_of

SECRET = "made-up secret"


def token(field: str, value: str) -> str:
    key = hmac.digest(SECRET.encode(), field.encode(), "sha256")
    return hmac.digest(key, value.encode(), "sha256").hex()


def test_dq_samples_are_bounded_unbiased_and_deterministic(spark, medium_extract):
    samples = dq_sample(spark, medium_extract)
    columns = samples.columns[1:]
    population = rows_of(extracts.bronze(spark, medium_extract), *columns)
    full_sample = rows_of(samples.where("target_rows = 500000"), *columns)
    sample = rows_of(samples.where("target_rows = 2000"), *columns)
    assert repr(full_sample) == repr(population)
    assert abs(len(sample) - 2_000) <= 5 * math.sqrt(2_000)
    assert Counter(map(repr, sample)) <= Counter(map(repr, population))
    for column_index in map(columns.index, ("payer_id", "status")):
        sample_counts = Counter(row[column_index] for row in sample)
        for value, count in Counter(row[column_index] for row in population).items():
            expected = count * 2_000 / len(population)
            assert abs(sample_counts[value] - expected) <= 5 * math.sqrt(expected) + 3
    assert repr(rows_of(dq_sample(spark, medium_extract, [2_000]), *columns)) == repr(
        sample
    )
    assert repr(
        rows_of(dq_sample(spark, medium_extract, [2_000], seed=1), *columns)
    ) != repr(sample)


def test_duplicate_rows_are_sampled_independently(spark):
    duplicates_df = spark.range(50_000).select(F.lit("same"))
    assert abs(bounded_sample(duplicates_df, 400).count() - 400) <= 100


def test_sampling_by_key_is_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(5_000).repartition(n), 50, 7, ["id"]) for n in (1, 5)
    ]
    assert rows_of(samples[0]) == rows_of(samples[1]) != []


def test_tokens_are_per_field_hmacs_of_raw_values(spark):
    claims = silver(
        spark,
        claim("C1", member_id="é1", provider_npi="é1")
        | {"diagnosis_codes": ["B", "", None, " b"]},
        claim("C2", provider_npi=None, diagnosis_codes=None),
    )
    code_tokens = [token("diagnosis_codes", code) for code in ("B", "", " b")]
    code_tokens.insert(2, None)
    columns = (
        "claim_id",
        "member_token",
        "provider_token",
        "diagnosis_tokens",
        "diagnosis_count",
    )
    assert rows_of(mask_claims(claims, SECRET), *columns) == [
        ("C1", token("member_id", "é1"), token("provider_npi", "é1"), code_tokens, 4),
        ("C2", token("member_id", "M1"), None, None, None),
    ]


def test_masking_does_not_leak_keys_or_plaintext_to_plan_or_files(
    spark, small_extract, tmp_path, capsys, set_option
):
    mask_claims(extracts.silver(spark, small_extract), SECRET).explain(extended=True)
    plan = capsys.readouterr().out
    assert SECRET not in plan and "0x" not in plan

    set_option("spark.sql.parquet.compression.codec", "none")
    sensitive_fields = dict.fromkeys(
        ["member_id", "provider_npi", "diagnosis_codes"], "private"
    )
    publish_masked_claims(
        silver(spark, claim("public", **sensitive_fields)), str(tmp_path), SECRET
    )
    written = b"".join(file.read_bytes() for file in Path(tmp_path).rglob("part-*"))
    assert (
        b"public" in written
        and b"private" not in written
        and SECRET.encode() not in written
    )


def test_masked_extract_requires_configured_secret(spark, small_extract, set_option):
    with pytest.raises(ValueError, match="secret"):
        masked_claims_extract(spark, small_extract)
    set_option(MASKING_SECRET_CONF, SECRET)
    members = rows_of(extracts.silver(spark, small_extract), "claim_id", "member_id")
    assert rows_of(
        masked_claims_extract(spark, small_extract), "claim_id", "member_token"
    ) == [(claim_id, token("member_id", member)) for claim_id, member in members]
