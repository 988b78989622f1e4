"""Tests for physical plan properties that query results on small tables cannot reveal."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from claimtide import claims
from claimtide.catalog import get_named_queries, get_named_reports
from claimtide.functions.sketches import MAX_SKETCH_PARTITIONS
from claimtide.plans.summaries import MEMBER_SUMMARY, SUMMARIES
from claimtide.session import run_concurrently
from claimtide.sources import extracts
from claimtide.streaming.ingest import is_accepted, route_messages
from tests.builders import claim, silver

ITERATIVE_QUERIES = {
    "comorbidity_sets",
    "provider_networks",
    "provider_referral_rank",
    "provider_segments",
}


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("name", sorted(set(get_named_reports()) - ITERATIVE_QUERIES))
def test_reports_avoid_python_udfs_cartesian_joins_and_unpartitioned_windows(
    spark, small_extract, monkeypatch, plan_of, name
):
    # Disable checkpointing so the full lineage appears in a single plan.
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    plan = plan_of(get_named_queries()[name](spark, small_extract))
    assert "Scan parquet" in plan
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|BroadcastNestedLoopJoin", plan
    )
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


def test_latest_events_prunes_old_versions_before_single_shuffle(
    spark, small_extract, plan_of
):
    plan = plan_of(claims.get_latest_events(extracts.bronze(spark, small_extract)))
    assert "row_number(), 1, Partial" in plan
    assert plan.count("hashpartitioning") == 1


def test_filtering_routed_messages_does_not_reparse_json(spark, small_extract, plan_of):
    routed_df = route_messages(extracts.messages(spark, small_extract))
    filtered_df = routed_df.where(is_accepted() & claims.is_valid())
    assert (
        plan_of(filtered_df).count("from_json")
        == plan_of(routed_df).count("from_json")
        > 0
    )


def test_gold_prunes_unused_columns(spark, small_extract, plan_of):
    for summary in SUMMARIES:
        plan = plan_of(summary.build(extracts.silver(spark, small_extract)))
        assert "_codes" not in plan and "claim_id" not in plan and "Expand" not in plan


def test_month_refresh_uses_partition_pruning(spark, lake, plan_of):
    lake.silver.append(
        silver(spark, claim(), claim("C2", service_date=datetime(2024, 5, 1)))
    )
    may_df = lake.silver.read_partitions([("2024-05-01 00:00:00",)])
    (partition_filters,) = re.findall(
        r"PartitionFilters: .*2024-0.*", plan_of(MEMBER_SUMMARY.build(may_df))
    )
    assert "json" not in partition_filters.lower() and len(may_df.inputFiles()) == 1


def test_multi_partition_filter_is_thread_safe(spark, lake):
    months = [datetime(2000 + n // 12, 1 + n % 12, 1) for n in range(100)]
    rows = (
        claim(service_date=m, claim_type=claim_type)
        for m in months
        for claim_type in claims.CLAIM_TYPES
    )
    partitions = sorted(lake.silver.overwrite_partitions(silver(spark, *rows)))
    shared_df = lake.silver.read().where(lake.silver.within(partitions[::60]))
    for _ in range(20):
        assert run_concurrently(spark, *[shared_df.count] * 3) == [10] * 3


@pytest.mark.parametrize("name", ["approx_heavy_keys", "approx_amount_quantiles"])
def test_number_of_merged_sketches_is_bounded(spark, small_extract, plan_of, name):
    plan = plan_of(get_named_queries()[name](spark, small_extract))
    assert re.search(rf"Coalesce\n.*\nArguments: {MAX_SKETCH_PARTITIONS}", plan)
