"""Tests that incremental runs match full runs without rescanning previously processed rows."""

from dataclasses import replace
from datetime import timedelta

import pytest

from claimtide.plans.refine import refine
from claimtide.plans.running_check import check_new_bronze
from claimtide.quality.expectations import NotNull, Unique
from claimtide.quality.gate import check_layer
from claimtide.quality.history import layer_results_table
from claimtide.sources.files import Journal
from claimtide.sources.tables import Table
from tests.builders import NOON, at, bronze, crash, event, make_df
from tests.comparison import rows_of
from tests.unreadable import unreadable


def ingest(lake, day_offset, *events, batch="0"):
    ingested_at = NOON + timedelta(day_offset)
    metadata = {
        "_ingested_at": ingested_at,
        "ingest_date": ingested_at.date(),
        "ingest_batch": batch,
    }
    lake.bronze.append(
        make_df(lake.spark, [row | metadata for row in events], lake.bronze.schema)
    )


def test_incremental_check_matches_full_check_after_crash_and_replay(
    lake, tmp_path, monkeypatch
):
    lake.bronze.create()
    assert check_new_bronze(lake).total_records == 0
    ingest(lake, 0, event(), event(payer_id=None))
    ingest(lake, 2, event())
    assert check_new_bronze(lake).failed_columns == ["payer_id"]

    ingest(lake, 3, event(status="pended"))
    ingest(lake, 1, event(claim_amount=None, _source="replay:unwrap"), batch="replay")
    with unreadable(tmp_path / "bronze" / f"ingest_date={NOON.date()}"):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(Journal, "append", crash)
            check_new_bronze(lake)
        incremental_result = check_new_bronze(lake)
    history_count = layer_results_table(lake).read().count()
    assert (
        replace(check_layer(lake, "bronze"), run_time=incremental_result.run_time)
        == incremental_result
    )
    assert (
        incremental_result.total_records,
        layer_results_table(lake).read().count(),
    ) == (5, history_count)


def test_new_expectation_suite_starts_with_full_scan(lake):
    ingest(lake, 0, event(provider_npi=None))
    assert check_new_bronze(lake).passed
    for _ in range(2):
        result = check_new_bronze(
            lake, suite=[NotNull("provider_npi"), NotNull("absent")]
        )
        assert (result.total_records, result.failed_columns) == (
            1,
            ["absent", "provider_npi"],
        )
    with pytest.raises(ValueError, match="Uniqueness"):
        check_new_bronze(lake, suite=[Unique("claim_id")])


def test_quarantine_deduplication_scans_only_candidate_duplicates(
    spark, lake, monkeypatch
):
    enqueue_times = {
        "before": at(1),
        "again": at(2),
        "new": at(3),
        "after": at(4),
        "untimed": None,
    }
    invalid = {
        name: event(name, status=None, enqueued_at=time)
        for name, time in enqueue_times.items()
    }
    refine(
        bronze(
            spark,
            invalid["before"],
            invalid["again"],
            invalid["after"],
            invalid["untimed"],
        ),
        lake,
    )
    scanned_rows = []
    original_append_new = Table.append_new

    def spy_append_new(table, rows, identity, among):
        scanned_rows.extend(rows_of(table.read().where(among), "claim_id"))
        return original_append_new(table, rows, identity, among)

    monkeypatch.setattr(Table, "append_new", spy_append_new)
    assert (
        refine(
            bronze(spark, invalid["again"], invalid["new"], invalid["untimed"]), lake
        ).new_rejects
        == 1
    )
    assert scanned_rows == [("again",), ("untimed",)]
