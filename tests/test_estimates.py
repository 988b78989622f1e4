"""Tests that sketch-based reports match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

import pytest

from claimtide.analytics import queries
from claimtide.analytics.estimates import PROBABILITIES, SPAN_MONTHS
from claimtide.analytics.feed_health import ID_COLUMNS
from claimtide.claims import EVENT_FIELDS
from claimtide.sources import extracts
from tests.comparison import rows_of


@pytest.fixture(params=["awkward_extract", "large_extract"])
def extract(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_approx_member_reach_is_within_error_bounds(spark, extract):
    ids_by_group = defaultdict(list)
    columns = ("payer_id", "claim_month", "member_id", "provider_npi")
    for payer, month, *ids in rows_of(extracts.silver(spark, extract), *columns):
        ids_by_group[payer, month].append(ids)

    def compute_reach(payer, end_month, window_months):
        window_ids = [
            ids
            for (group_payer, month), rows in ids_by_group.items()
            if group_payer == payer
            and 0
            <= (end_month.year - month.year) * 12 + end_month.month - month.month
            < window_months
            for ids in rows
        ]
        distinct_counts = (
            approx_count(len(set(values) - {None}))
            for values in zip(*window_ids, strict=True)
        )
        return payer, end_month, window_months, len(window_ids), *distinct_counts

    expected = [
        compute_reach(*group, window_months)
        for group in sorted(ids_by_group)
        for window_months in SPAN_MONTHS
    ]
    assert rows_of(queries.approx_member_reach(spark, extract)) == expected


def test_approx_amount_quantiles_are_within_error_bounds(spark, extract):
    amounts_by_type = defaultdict(list)
    claims_df = extracts.silver(spark, extract)
    for claim_type, amount in rows_of(claims_df, "claim_type", "claim_amount"):
        amounts_by_type[claim_type].append(amount)
        amounts_by_type["ALL"].append(amount)
    estimates = rows_of(queries.approx_amount_quantiles(spark, extract))
    assert [row[:2] for row in estimates] == list(
        product(sorted(amounts_by_type), PROBABILITIES)
    )
    for claim_type, probability, count, amount in estimates:
        sorted_amounts = sorted(amounts_by_type[claim_type])
        min_rank = bisect_left(sorted_amounts, amount) + 1
        max_rank = bisect_right(sorted_amounts, amount)
        assert count == len(sorted_amounts) and min_rank <= max_rank
        assert (
            min_rank - count / 5_000
            <= math.ceil(probability * count)
            <= max_rank + count / 5_000
        )


def test_approx_bronze_profile_is_within_error_bounds(spark, extract):
    field_values = defaultdict(list)
    events_df = extracts.bronze(spark, extract)
    for ingested_at, *values in rows_of(events_df, "_ingested_at", *EVENT_FIELDS):
        month = ingested_at.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        for name, value in zip(EVENT_FIELDS, values, strict=True):
            field_values[month, name].append(value)

    def compute_metrics(values):
        strings = [value for value in values if isinstance(value, str)]
        empty_count = sum(not text.strip(" ") for text in strings)
        padded_count = sum(text.strip(" ") not in ("", text) for text in strings)
        distinct_values = {repr(value) for value in values if value is not None}
        return (
            len(values),
            values.count(None),
            empty_count,
            padded_count,
            approx_count(len(distinct_values)),
        )

    expected = [
        (*key, *compute_metrics(field_values[key])) for key in sorted(field_values)
    ]
    assert rows_of(queries.approx_bronze_profile(spark, extract)) == expected


def test_approx_heavy_keys_are_within_error_bounds(spark, extract):
    rows = rows_of(extracts.bronze(spark, extract), *ID_COLUMNS)
    column_value_pairs = (
        pair for row in rows for pair in zip(ID_COLUMNS, row, strict=True)
    )
    exact_counts = Counter(pair for pair in column_value_pairs if pair[1] is not None)
    actual = rows_of(queries.approx_heavy_keys(spark, extract))
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.003 * len(rows)
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual}
    for column, value, estimate, total in actual:
        assert total == len(rows) and exact_counts[column, value] >= 0.002 * total
        assert abs(estimate - exact_counts[column, value]) <= total / 1_000
