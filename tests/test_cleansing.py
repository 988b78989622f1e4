"""Tests for claim cleansing, deduplication and validation."""

from datetime import date, datetime
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from claimtide import claims
from claimtide.functions.calendar import month_number, month_start
from claimtide.functions.money import sum_dollars
from claimtide.operators.versions import latest_per_key, upsert_latest
from claimtide.plans.refine import cleanse_and_validate
from tests.builders import at, bronze, event, table
from tests.comparison import rows_of


def cleanse_values(
    spark, column: str, values: list, output_column: str | None = None
) -> list:
    """Cleanse one event per value and return the values of `output_column` (default: `column`)."""
    events_df = bronze(
        spark, *(event(f"{n:03}", **{column: value}) for n, value in enumerate(values))
    )
    return [
        value
        for _, value in rows_of(
            claims.cleanse(events_df), "claim_id", output_column or column
        )
    ]


def test_claim_types_are_normalized_or_default_to_other(spark):
    expected = {
        "medical": "MEDICAL",
        "  pharmacy  ": "PHARMACY",
        "radiology": "OTHER",
        "\tDENTAL": "OTHER",
        "VISION\N{NO-BREAK SPACE}": "OTHER",
        "": "OTHER",
        None: "OTHER",
    }
    assert cleanse_values(spark, "claim_type", list(expected)) == list(
        expected.values()
    )


@pytest.mark.parametrize("column", claims.RAW_CODE_COLUMNS)
def test_code_lists_are_deduplicated_in_order_and_raw_values_preserved(spark, column):
    expected = {
        "K21.0|E11.9|I10": ["K21.0", "E11.9", "I10"],
        "B|A|B": ["B", "A"],
        " A| B |a ": ["A", " B ", "a"],
        "A||B|": ["A", "", "B"],
        "": [""],
        None: None,
    }
    assert cleanse_values(spark, column, list(expected)) == list(expected.values())
    assert cleanse_values(
        spark, column, list(expected), claims.RAW_CODE_COLUMNS[column]
    ) == list(expected)


def test_service_date_and_claim_month_are_derived_in_utc(spark):
    timestamps = [
        datetime(2024, 2, 1, 4, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        None,
    ]
    expected_dates = [date(2024, 2, 1), date(1969, 12, 31), None]
    expected_months = [datetime(2024, 2, 1), datetime(1969, 12, 1), None]
    assert (
        cleanse_values(spark, "service_date", timestamps, "service_date_dt")
        == expected_dates
    )
    assert (
        cleanse_values(spark, "service_date", timestamps, "claim_month")
        == expected_months
    )


def test_month_number_arithmetic_crosses_year_boundary(spark):
    df = table(spark, "moment timestamp", (datetime(2024, 12, 31, 23),))
    next_month = month_start(month_number("moment") + 1)
    assert rows_of(df.select(next_month)) == [(datetime(2025, 1, 1),)]


def test_sum_dollars_is_exact_regardless_of_partitioning(spark):
    amounts_df = spark.range(30_000).select(
        ((F.col("id") % 3 + 1) / 10).alias("amount")
    )
    for num_partitions in (1, 7):
        assert amounts_df.repartition(num_partitions).agg(
            sum_dollars("amount")
        ).first() == (6_000.0,)


def test_sum_dollars_preserves_sub_cent_precision(spark):
    amounts_df = table(spark, "amount double", (0.00125,), (10_000_000.0,))
    assert amounts_df.agg(sum_dollars("amount")).first() == (10_000_000.00125,)


def test_latest_per_key_keeps_most_recently_received_version(spark):
    events_df = bronze(
        spark,
        event("C1", received_at=at(8), claim_amount=500.0),
        event("C1", received_at=at(9), claim_amount=550.0),
        event("C1", received_at=None, claim_amount=1.0),
        event("c1", received_at=None, claim_amount=2.0),
    )
    latest_df = latest_per_key(events_df, "claim_id", claims.EVENT_ORDER)
    assert rows_of(latest_df, "claim_id", "claim_amount") == [
        ("C1", 550.0),
        ("c1", 2.0),
    ]


def test_ties_are_broken_by_earliest_enqueue_time_then_lowest_values(spark):
    tied_rows = [
        {"enqueued_at": at(14), "member_id": "A", "status": "enqueued later"},
        {"enqueued_at": at(13), "payer_id": "A", "status": "greater payer"},
        {"enqueued_at": at(13), "payer_id": None, "status": "winner"},
    ]
    events = [
        event(f"C{n}", **row)
        for n, order in enumerate(permutations(tied_rows))
        for row in order
    ]
    assert (
        rows_of(claims.get_latest_events(bronze(spark, *events)), "status")
        == [("winner",)] * 6
    )


def test_rows_with_null_keys_are_not_deduplicated(spark):
    events_df = bronze(spark, event(None), event(None))
    assert latest_per_key(events_df, "claim_id", claims.EVENT_ORDER).count() == 2


def test_validation_reports_all_failure_reasons_in_rule_order(spark):
    too_low = "invalid:claim_amount_not_positive"
    too_high = "suspect:claim_amount_exceeds_10M"
    valid_df, rejected_df = cleanse_and_validate(
        bronze(
            spark,
            event(
                "cent",
                claim_amount=0.01,
                received_at=None,
                provider_npi=None,
                claim_type=None,
            ),
            event("limit", claim_amount=10_000_000.0),
            event(None),
            event("above", claim_amount=10_000_000.01),
            event("both", payer_id=None, claim_amount=-50.0),
            event("nan", claim_amount=float("nan")),
            event("null", claim_amount=None),
            event("rest", member_id=None, service_date=None, status=None),
            event("zero", claim_amount=0.0),
        )
    )
    assert rows_of(valid_df, "claim_id") == [("cent",), ("limit",)]
    assert rows_of(rejected_df, "claim_id", "_failure_reasons") == [
        (None, ["null:claim_id"]),
        ("above", [too_high]),
        ("both", ["null:payer_id", too_low]),
        ("nan", [too_high]),
        ("null", ["null:claim_amount"]),
        ("rest", ["null:member_id", "null:service_date", "null:status"]),
        ("zero", [too_low]),
    ]


def test_upsert_replaces_only_strictly_older_rows(spark):
    schema = "key string, received_at timestamp, side string"
    timestamps = {
        "both undated": (None, None),
        "equal": (at(9), at(9)),
        "incoming undated": (at(9), None),
        "newer": (at(9), at(10)),
        "older": (at(9), at(8)),
        "stored undated": (None, at(1)),
    }
    stored = [(key, old, "stored") for key, (old, _) in timestamps.items()] + [
        ("kept", None, "stored")
    ]
    incoming = [(key, new, None) for key, (_, new) in timestamps.items()] + [
        ("new", None, None)
    ]
    merged_df = upsert_latest(
        table(spark, schema, *stored),
        table(spark, schema, *incoming),
        "key",
        claims.MERGE_ORDER,
    )
    assert merged_df.count() == 8
    upserted_df = merged_df.where("side IS NULL")
    assert rows_of(upserted_df, "key") == [("new",), ("newer",), ("stored undated",)]
