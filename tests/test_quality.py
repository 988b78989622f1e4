"""Tests for expectations, the quality gate, result history and Gold reconciliation."""

import logging
from datetime import date

import pytest
from pyspark.sql import functions as F

from claimtide.plans.aggregate import write_gold
from claimtide.plans.summaries import MEMBER_SUMMARY
from claimtide.quality import history, suites
from claimtide.quality.expectations import (
    Between,
    Exists,
    InSet,
    NotNull,
    Unique,
    evaluate,
)
from claimtide.quality.gate import (
    QualityError,
    check_layer,
    enforce_quality_gate,
    run_suite,
)
from claimtide.quality.gold import reconcile, gate_gold
from claimtide.quality.row_quarantine import quarantine_failed_rows
from claimtide.quality.suites import BRONZE_SUITE, SILVER_SUITE
from claimtide.sources import extracts
from tests.builders import at, bronze, claim, event, silver, table
from tests.comparison import rows_of


def evaluate_outcomes(df, *suite) -> list[tuple]:
    columns = ("position", "evaluated_count", "unexpected_count", "success")
    return [row[1:] for row in rows_of(evaluate(df, suite), *columns)]


def test_mostly_threshold_is_inclusive(spark):
    id_col = F.col("id")
    df = spark.range(100).select(
        *(F.when(id_col < n, id_col).alias(f"in_{n}") for n in (95, 94))
    )
    assert evaluate_outcomes(
        df, NotNull("in_95", mostly=0.95), NotNull("in_94", mostly=0.95)
    ) == [
        (100, 5, True),
        (100, 6, False),
    ]


def test_only_not_null_evaluates_nulls(spark):
    nan = float("nan")
    df = table(
        spark, "t string, n double", ("a", 0.0), ("a", 5.0), ("b", nan), (None, None)
    )
    suite = [
        Unique("t"),
        InSet("t", ("a", "b")),
        InSet("t"),
        Between("n", 0, 5),
        Between("n", 1),
    ]
    assert evaluate_outcomes(df, *suite) == [
        (3, 2, False),
        (3, 0, True),
        (3, 3, False),
        (3, 1, False),
        (3, 2, False),
    ]


def test_empty_table_passes_quality_gate(spark):
    assert (
        enforce_quality_gate(silver(spark), "silver", SILVER_SUITE).passed_expectations
        == 11
    )


def test_invalid_rule_fails_without_affecting_other_rules(spark):
    df = table(spark, "`a.b` string", ("x",))
    invalid_rules = [NotNull("A.B"), Exists("c"), Unique("c"), Between("a.b", 0, 1)]
    assert evaluate_outcomes(df, *invalid_rules, Unique("a.b")) == [
        (None, None, False)
    ] * 4 + [(1, 0, True)]


def test_quality_gate_reports_rate_and_columns_without_leaking_values(spark, caplog):
    sensitive_values = {
        "member_id": "M-private",
        "provider_npi": "N-private",
        "status": "D-private",
    }
    df = bronze(spark, event(payer_id=None, **sensitive_values))
    with caplog.at_level(logging.INFO, "claimtide"):
        assert enforce_quality_gate(df, "bronze", BRONZE_SUITE, threshold=2 / 7).passed
        with pytest.raises(
            QualityError, match=r"2 of 7 .*28\.6%.* payer_id, status"
        ) as error:
            enforce_quality_gate(df, "bronze", BRONZE_SUITE)
    assert "bronze passed at 2" in caplog.text and "bronze failed at 2" in caplog.text
    assert "private" not in caplog.text + str(error.value)


def test_detects_column_missing_from_stored_files(spark, lake):
    stored_df = silver(spark, claim()).drop("service_date_dt")
    lake.table(lake.silver_path, stored_df.schema, lake.silver.partition_by).append(
        stored_df
    )
    assert check_layer(lake, "silver").failed_columns == ["service_date_dt"]


def test_sampling_does_not_hide_duplicate_keys(spark):
    df = spark.range(10_000).union(spark.range(1))
    results_df = run_suite(df, "any", [NotNull("id"), Unique("id")], sample_rows=100)
    sampled_result, full_scan_result = rows_of(
        results_df, "rule", "evaluated_count", "unexpected_count"
    )
    assert 50 <= sampled_result[1] <= 150
    assert full_scan_result == ("unique", 10_001, 2)


def test_daily_checks_rerun_only_for_days_with_new_rows(spark, lake):
    partial_day_df = bronze(spark, event())
    full_day_df = bronze(spark, event(), event(payer_id=None))
    assert history.run_daily_checks(partial_day_df, lake, before=date(2025, 1, 15)) == 0
    assert (
        history.run_daily_checks(
            partial_day_df, lake, since=date(2025, 1, 15), run_time=at(13)
        )
        == 7
    )
    assert history.run_daily_checks(partial_day_df, lake, run_time=at(14)) == 0
    assert history.run_daily_checks(full_day_df, lake, run_time=at(23)) == 7
    assert history.daily_results_table(lake).read().count() == 14
    report_df = history.daily_report(lake)
    assert (
        rows_of(report_df, "layer", "total_records", "run_time")
        == [("bronze", 2, at(23))] * 7
    )


def test_quarantines_failed_rows_and_overwrites_output_on_rerun(spark, lake):
    undated_event = event("undated", received_at=None, claim_amount=0.0)
    df = bronze(
        spark, event("twin"), event("twin", status="Paid"), undated_event, undated_event
    )
    valid_df, rejected_df = quarantine_failed_rows(df, lake, "monday")
    assert valid_df.columns == df.columns
    assert rows_of(valid_df, "claim_id") == [("undated",)] * 2
    assert rows_of(rejected_df, "failed_rules") == [
        (["in_set:status", "unique:version"],),
        (["unique:version"],),
    ]
    assert [
        output_df.count()
        for output_df in quarantine_failed_rows(bronze(spark, event()), lake, "monday")
    ] == [1, 0]


def test_gold_reconciliation_counts_each_discrepancy_type(spark):
    def make_claims_df(**amounts: float):
        return silver(
            spark, *(claim(m, member_id=m, claim_amount=a) for m, a in amounts.items())
        )

    silver_df = make_claims_df(
        close=10.0, off=10.0, twice=10.0, missing=10.0, blank=10.0
    )
    gold_df = MEMBER_SUMMARY.build(
        make_claims_df(close=10.005, off=10.006, twice=10.0, extra=1.0, blank=10.0)
    )
    gold_df = gold_df.union(gold_df.where("member_id = 'twice'")).withColumn(
        "total_spend", F.when(F.col("member_id") != "blank", F.col("total_spend"))
    )
    assert reconcile(silver_df, gold_df, MEMBER_SUMMARY).first().asDict() == {
        "gold_table": "member_monthly_utilization",
        "gold_rows": 6,
        "repeated_keys": 1,
        "missing_rows": 1,
        "extra_rows": 1,
        "differing_rows": 2,
        "success": False,
    }


def test_gold_gate_reports_counts_only(spark, lake):
    write_gold(silver(spark, claim(member_id="M-private")), lake)
    lake.silver.append(silver(spark, claim(member_id="M-private", claim_amount=1.0)))
    with pytest.raises(QualityError, match="'differing_rows': 1") as error:
        gate_gold(lake)
    assert "private" not in str(error.value)


def test_history_deduplicates_only_consecutive_identical_results(spark, lake):
    for hour, payer in enumerate(["P1", None, "P1", "P1"]):
        results_df = run_suite(
            bronze(spark, event(payer_id=payer)), "bronze", [NotNull("payer_id")]
        )
        history.record_results(results_df, lake, at(hour))
    stored_results = rows_of(
        history.layer_results_table(lake).read(), "run_time", "success"
    )
    assert stored_results == [(at(0), True), (at(1), False), (at(2), True)]


def test_multi_pass_rule_evaluation_matches_single_pass(
    spark, small_extract, monkeypatch
):
    rules_df = extracts.read_with_inferred_schema(spark, small_extract, "quality_rules")
    layers = {"bronze": bronze(spark, event(), event(payer_id=None))}
    single_pass_results = rows_of(suites.evaluate_configured(rules_df, layers))
    monkeypatch.setattr(suites, "RULES_PER_PASS", 10)
    assert rows_of(suites.evaluate_configured(rules_df, layers)) == single_pass_results
    assert len(single_pass_results) == rules_df.count() > 20
