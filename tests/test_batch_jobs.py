"""Tests for the refine and aggregate jobs and the end-to-end pipeline."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimtide.catalog import run_report
from claimtide.claims import TEXT, build_schema
from claimtide.plans import aggregate, end_to_end
from claimtide.plans.refine import RefineReport, refine, refine_new_events, release
from claimtide.plans.summaries import (
    DAILY_SUMMARY,
    MEMBER_SUMMARY,
    PROVIDER_SUMMARY,
    SUMMARIES,
)
from claimtide.quality.gate import QualityError, check_layer
from claimtide.quality.gold import gate_gold
from claimtide.quality.history import layer_results_table
from claimtide.sources.staging import UnfinishedChangeError
from claimtide.sources.tables import Table
from tests.builders import (
    RUN_ONCE_SETTINGS,
    at,
    body,
    bronze,
    claim,
    crash,
    event,
    make_feed,
    make_messages_df,
    silver,
)
from tests.comparison import rows_of

MARCH, APRIL, MAY = (datetime(2024, month, 1) for month in (3, 4, 5))


def list_partition_columns(path: str, depth: int) -> set[tuple[str, ...]]:
    """Return a table's partition column names, inferred from its directory layout."""
    data_files = Path(path).glob("/".join(["*=*"] * depth + ["part-*"]))
    return {
        tuple(part.split("=")[0] for part in file.parts[-depth - 1 : -1])
        for file in data_files
    }


def test_first_run_creates_silver_and_quarantine_tables(spark, lake):
    events_df = bronze(
        spark, event("good"), event("bad", claim_amount=0.0), event(None)
    )
    assert refine(events_df, lake, loaded_at=at(18)) == RefineReport(
        inserted=1, new_rejects=2
    )
    assert rows_of(lake.silver.read(), "claim_id", "_silver_loaded_at") == [
        ("good", at(18))
    ]
    assert list_partition_columns(lake.silver_path, 2) == {
        ("claim_month", "claim_type")
    }
    assert lake.quarantine.path == lake.silver_path + "_quarantine"
    expected_columns = [
        *lake.silver.schema.names,
        "_raw_claim_type",
        "_failure_reasons",
    ]
    assert lake.quarantine.read().columns == expected_columns


def test_refine_is_idempotent_and_timestamps_only_upserted_rows(spark, lake):
    refine(bronze(spark, event("same"), event("amended")), lake, loaded_at=at(13))
    events_df = bronze(
        spark,
        event("same", claim_amount=1.0),
        event("amended", received_at=at(14), provider_npi=None),
        event("bad", claim_amount=float("nan")),
    )
    assert refine(events_df, lake, loaded_at=at(15)) == RefineReport(
        replaced=1, new_rejects=1
    )
    assert refine(events_df, lake, loaded_at=at(16)) == RefineReport()
    assert rows_of(
        lake.silver.read(), "claim_id", "provider_npi", "_silver_loaded_at"
    ) == [
        ("amended", None, at(15)),
        ("same", "N1", at(13)),
    ]


def test_invalid_amendment_supersedes_same_batch_versions_but_not_stored_version(
    spark, lake
):
    refine(bronze(spark, event("stored")), lake)
    invalid_fields = {"received_at": at(14), "status": None}
    refine(
        bronze(
            spark,
            event("stored", **invalid_fields),
            event("new"),
            event("new", **invalid_fields),
        ),
        lake,
    )
    assert rows_of(lake.silver.read(), "claim_id", "status") == [
        ("stored", "submitted")
    ]
    assert rows_of(lake.quarantine.read(), "claim_id") == [("new",), ("stored",)]


def test_quarantine_deduplicates_on_raw_payload_and_enqueue_time(spark, lake):
    runs = [{}, {"_ingested_at": at(20), "_source": "again"}, {"claim_type": "medical"}]
    reports = [
        refine(bronze(spark, event(status=None, **overrides)), lake)
        for overrides in runs
    ]
    assert [report.new_rejects for report in reports] == [1, 0, 1]


def test_failed_incremental_run_is_retried_over_its_original_range(
    spark, lake, monkeypatch
):
    first_event = event(_ingested_at=at(1))
    later_event = event(_ingested_at=at(2), received_at=at(14), status=None)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Table, "_write", crash)
        refine_new_events(bronze(spark, first_event), lake)
    events_df = bronze(spark, first_event, later_event)
    assert refine_new_events(events_df, lake) == RefineReport(inserted=1, new_rejects=1)
    assert refine_new_events(events_df, lake) == RefineReport()
    assert rows_of(lake.silver.read(), "status") == [("submitted",)]


@pytest.mark.parametrize(
    ("quick", "slow"), [("replay:array", "feed"), ("feed", "replay:array")]
)
def test_incremental_refine_handles_out_of_order_commits_across_bronze_writers(
    spark, lake, quick, slow
):
    committed_first = event("C1", _ingested_at=at(2), _source=quick)
    ingested_first = event("C2", _ingested_at=at(1), _source=slow)
    refine_new_events(bronze(spark, committed_first), lake)
    assert (
        refine_new_events(bronze(spark, committed_first, ingested_first), lake).inserted
        == 1
    )


def test_gold_summary_metrics(spark):
    statuses = ["denied", "DENIED", "adjusted", "voided"]
    claims_df = silver(
        spark,
        *(
            claim(f"C{n}", claim_amount=n + 1.0, status=status, member_id=f"M{n % 2}")
            for n, status in enumerate(statuses)
        ),
    )
    assert rows_of(DAILY_SUMMARY.build(claims_df).drop(*DAILY_SUMMARY.keys)) == [
        (4, 2, 10.0, 2.5, 2.0, 4.0, 1, 0.25, "claims_daily_summary")
    ]
    assert rows_of(PROVIDER_SUMMARY.build(claims_df).drop(*PROVIDER_SUMMARY.keys)) == [
        (4, 2, 10.0, 2.5, 2.0, 1, 1, 0.25, 0.25, "provider_scorecard")
    ]


def test_provider_scorecard_excludes_claims_with_null_provider(spark):
    claims_df = silver(spark, claim(provider_npi=None))
    assert rows_of(
        MEMBER_SUMMARY.build(claims_df), "claim_count", "distinct_providers"
    ) == [(1, 0)]
    assert PROVIDER_SUMMARY.build(claims_df).count() == 0


@pytest.mark.parametrize("size", [4_999, 300_000])
def test_gold_quantiles_are_within_rank_error_bound(spark, size):
    template = silver(spark, claim()).drop("claim_amount").first()
    amount_col = ((F.col("id") * 7_919) % size + 1.0).alias("claim_amount")
    literal_cols = (
        F.lit(value).alias(name) for name, value in template.asDict().items()
    )
    claims_df = spark.range(size, numPartitions=40).select(amount_col, *literal_cols)
    summary = DAILY_SUMMARY.build(claims_df).first()
    assert abs(summary.median_claim_amount - -(-size // 2)) <= size / 5_000
    assert abs(summary.p95_claim_amount - -(-size * 95 // 100)) <= size / 5_000


def test_full_gold_rebuild_removes_stale_rows(spark, lake):
    aggregate.write_gold(
        silver(spark, claim(payer_id="old"), claim("C2", service_date=MAY)), lake
    )
    aggregate.write_gold(silver(spark, claim(payer_id="007")), lake, loaded_at=at(18))
    for summary in SUMMARIES:
        table = aggregate.gold_table(lake, summary)
        actual = rows_of(table.read(), "payer_id", "_gold_table", "_gold_loaded_at")
        assert actual == [("007", summary.name, at(18))]
        assert list_partition_columns(table.path, len(summary.partition_by)) == {
            summary.partition_by
        }


def test_incremental_refresh_drops_emptied_partitions_and_recovers_from_crash(
    spark, lake, monkeypatch
):
    events_df = bronze(
        spark, event("moves", service_date=MARCH), event("rests", service_date=MAY)
    )
    refine(events_df, lake)
    aggregate.run_aggregate(lake, incremental=True, loaded_at=at(13))
    unchanged_files = set(Path(lake.gold_path).glob("*/claim_month=2024-05*/**/part-*"))
    refine(bronze(spark, event("moves", service_date=APRIL, received_at=at(14))), lake)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Table, "_empty_partition", crash)
        aggregate.run_aggregate(lake, incremental=True)
    aggregate.run_aggregate(lake, incremental=True, loaded_at=at(15))
    aggregate.run_aggregate(lake, incremental=True, loaded_at=at(16))

    for summary in SUMMARIES:
        gold_df = aggregate.gold_table(lake, summary).read()
        assert rows_of(gold_df, "claim_month", "_gold_loaded_at") == [
            (APRIL, at(15)),
            (MAY, at(13)),
        ]
    assert len(unchanged_files) == 3 and all(file.exists() for file in unchanged_files)
    assert not list(Path(lake.gold_path).glob("*/claim_month=2024-03*"))


def test_incomplete_silver_merge_blocks_downstream_jobs(spark, lake, monkeypatch):
    refine(bronze(spark, event()), lake)
    aggregate.run_aggregate(lake)
    gold_paths = set(Path(lake.gold_path).rglob("*"))
    amendment_df = bronze(spark, event(received_at=at(14)))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Table, "replace", crash)
        refine(amendment_df, lake)
    readers = (
        aggregate.run_aggregate,
        gate_gold,
        lambda source_lake: check_layer(source_lake, "silver"),
    )
    for reader in (
        *readers,
        lambda source_lake: run_report("daily_trend", source_lake),
    ):
        with pytest.raises(UnfinishedChangeError):
            reader(lake)
    assert set(Path(lake.gold_path).rglob("*")) == gold_paths
    refine(amendment_df, lake)
    assert check_layer(lake, "silver").passed


def test_amendment_rewrites_one_bucket_and_gold_tables_refresh_independently(
    spark, lake
):
    lake = replace(lake, silver_buckets=16)
    refine(bronze(spark, *(event(f"C{n}") for n in range(400))), lake)
    aggregate.run_aggregate(lake)
    files_before = set(lake.silver.read().inputFiles())
    refine(
        bronze(spark, event("C7", received_at=at(14)), *map(event, "abcdefgh")), lake
    )
    assert (
        len(files_before) == 16
        and len(files_before - set(lake.silver.read().inputFiles())) == 1
    )

    for summary, expected_counts in (
        (MEMBER_SUMMARY, [400, 408, 400]),
        (DAILY_SUMMARY, [408, 408, 400]),
    ):
        aggregate.run_aggregate(lake, incremental=True, summaries=[summary])
        totals = rows_of(
            aggregate.compute_control_totals(lake), "gold_table", "claim_count"
        )
        assert [count for _, count in totals] == expected_counts


def test_quarantine_release_upserts_newly_valid_rows_idempotently(spark, lake):
    rejected_events = event("free", claim_amount=0.0), event(
        "outdated", claim_amount=2e7
    )
    refine(bronze(spark, *rejected_events), lake)
    overrides = {"received_at": at(14)}
    refine(
        bronze(
            spark,
            event("free", status=None, **overrides),
            event("outdated", **overrides),
        ),
        lake,
    )
    reports = [release(lake, 5e7, allow_zero=True) for _ in range(2)]
    assert reports == [RefineReport(inserted=1), RefineReport()]
    amounts = rows_of(lake.silver.read(), "claim_id", "claim_amount")
    assert (
        amounts == [("free", 0.0), ("outdated", 100.0)]
        and lake.quarantine.read().count() == 3
    )


def test_pipeline_recovers_from_crash_at_each_stage(spark, lake, tmp_path, monkeypatch):
    lake = replace(lake, extra_fields=build_schema(ward=TEXT))
    feed = make_feed(
        tmp_path,
        make_messages_df(spark, body(ward="3B"), body("C2", payer_id=None), "noise"),
    )
    for stage in ("check_layer", "run_refine", "run_aggregate"):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(end_to_end, stage, crash)
            end_to_end.run_all(feed, lake, incremental=True)
    report = end_to_end.run_all(feed, lake, incremental=True)

    assert (report.bronze.passed, report.silver.passed) == (False, True)
    tables = (
        lake.bronze,
        lake.dead_letters,
        lake.quarantine,
        layer_results_table(lake),
    )
    assert [table.read().count() for table in tables] == [2, 1, 1, 7 + 11]
    assert rows_of(lake.silver.read(), "claim_id", "ward") == [("C1", "3B")]
    totals_df = aggregate.compute_control_totals(lake)
    assert rows_of(totals_df, "claim_count", "total_amount") == [(1, 100.0)] * 3
    gate_gold(lake)


def test_halt_on_failure_stops_pipeline_after_failed_quality_check(
    spark, lake, tmp_path
):
    feed = make_feed(tmp_path, make_messages_df(spark, body(payer_id=None)))
    with pytest.raises(QualityError):
        end_to_end.run_all(feed, lake, RUN_ONCE_SETTINGS, halt_on_failure=True)
    assert not lake.silver.exists()


def test_pipeline_handles_empty_feed(spark, lake, tmp_path):
    feed = make_feed(tmp_path, make_messages_df(spark))
    report = end_to_end.run_all(
        feed, lake, replace(RUN_ONCE_SETTINGS, from_latest=True), incremental=True
    )
    assert report.bronze.passed and report.silver.passed
    assert aggregate.compute_control_totals(lake).count() == 0
    feed.publish(make_messages_df(spark, body()))
    end_to_end.run_all(feed, lake, RUN_ONCE_SETTINGS, incremental=True)
    assert rows_of(aggregate.compute_control_totals(lake), "claim_count") == [(1,)] * 3
