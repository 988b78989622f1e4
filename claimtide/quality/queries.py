"""Data quality jobs that take a session and an extract directory (see `sources.extracts`).

Tables are validated with the schema inferred from their files, so missing columns are detected.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.lake import Lake
from claimtide.operators.sampling import bounded_sample
from claimtide.quality import history
from claimtide.quality.expectations import (
    Between,
    Exists,
    Expectation,
    InSet,
    NotNull,
    Unique,
)
from claimtide.quality.gate import (
    DEFAULT_SAMPLE_ROWS,
    DEFAULT_THRESHOLD,
    log_verdicts,
    run_suite,
    summarize,
)
from claimtide.quality.row_quarantine import quarantine_failed_rows
from claimtide.quality.suites import SUITES, evaluate_configured
from claimtide.session import materialize
from claimtide.sources import extracts

_EVENT_COLUMNS = (
    "claim_id",
    "member_id",
    "payer_id",
    "claim_type",
    "claim_amount",
    "received_at",
    "status",
    "enqueued_at",
)


def dq_gate(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Log and return the quality gate results for Bronze and Silver.

    Unlike `gate.enforce_quality_gate`, this does not raise when a layer fails.
    """
    summary = materialize(
        summarize(_evaluate_layers(spark, data_dir, list(SUITES)), threshold)
    )
    log_verdicts(summary)
    return summary


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rule pass/fail counts and failing columns per layer, without the gate result."""
    return summarize(_evaluate_layers(spark, data_dir, list(SUITES))).drop("passed")


def dq_bronze_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and result of each Bronze expectation."""
    return _format_rule_results(_evaluate_layers(spark, data_dir, ["bronze"]))


def dq_silver_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and result of each Silver expectation."""
    return _format_rule_results(_evaluate_layers(spark, data_dir, ["silver"]))


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the not-null expectations on both layers."""
    return _format_rule_results(
        _evaluate_layers(spark, data_dir, list(SUITES), NotNull)
    )


def dq_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the numeric range expectations on both layers."""
    return _format_rule_results(
        _evaluate_layers(spark, data_dir, list(SUITES), Between)
    )


def dq_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the allowed-value expectations on both layers."""
    return _format_rule_results(_evaluate_layers(spark, data_dir, list(SUITES), InSet))


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that Silver has no duplicate claims."""
    return _format_rule_results(_evaluate_layers(spark, data_dir, ["silver"], Unique))


def dq_column_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that Silver has its derived columns, and report the number of rows checked."""
    results = _evaluate_layers(spark, data_dir, ["silver"], Exists)
    return results.select("layer", "column_name", "total_records", "success")


def dq_configured_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule configured in the `quality_rules` table."""
    layers = {layer: _read_layer(spark, data_dir, layer) for layer in SUITES}
    return evaluate_configured(
        extracts.read_with_inferred_schema(spark, data_dir, "quality_rules"), layers
    )


def dq_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid Bronze rows and return them with their failed rules."""
    _, quarantined_df = quarantine_failed_rows(
        extracts.bronze(spark, data_dir), Lake.fresh(spark), run_id="extract"
    )
    return quarantined_df.select(*_EVENT_COLUMNS, "failed_rules")


def dq_report(
    spark: SparkSession, data_dir: str, first_run_on: date = date(2025, 3, 1)
) -> DataFrame:
    """Return the stored daily Bronze results after a backfill, an incremental run and a rerun."""
    lake = Lake.fresh(spark)
    bronze = extracts.bronze(spark, data_dir)
    history.run_daily_checks(bronze, lake, before=first_run_on)
    for _ in range(2):
        history.run_daily_checks(bronze, lake, since=first_run_on)
    return history.daily_report(lake).select(
        "ingest_date",
        "rule",
        "column_name",
        "evaluated_count",
        "unexpected_count",
        "success",
    )


def dq_sample(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (DEFAULT_SAMPLE_ROWS, 2_000),
    seed: int = 0,
) -> DataFrame:
    """Return reproducible random samples of Bronze, each tagged with its `target_rows`."""
    bronze = extracts.bronze(spark, data_dir)
    identity_columns = ["_metadata.file_name", "_metadata.row_index", "claim_id"]
    samples = (
        bounded_sample(bronze, size, seed, identity=identity_columns).select(
            F.lit(size).cast("long").alias("target_rows"), *_EVENT_COLUMNS
        )
        for size in sizes
    )
    return reduce(DataFrame.union, samples)


def _read_layer(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    return extracts.read_with_inferred_schema(spark, data_dir, f"{layer}_claims")


def _evaluate_layers(
    spark: SparkSession,
    data_dir: str,
    layers: Sequence[str],
    rule_type: type[Expectation] = Expectation,
) -> DataFrame:
    def evaluate_layer(layer: str) -> DataFrame:
        suite = [rule for rule in SUITES[layer] if isinstance(rule, rule_type)]
        return run_suite(_read_layer(spark, data_dir, layer), layer, suite)

    return reduce(DataFrame.union, map(evaluate_layer, layers))


def _format_rule_results(results: DataFrame) -> DataFrame:
    """Format results for reporting. Schema rules count no rows, so their metrics are null."""
    is_row_level = F.col("rule") != Exists.rule
    metric_names = ("evaluated_count", "unexpected_count", "success_ratio", "mostly")
    metric_columns = (
        F.when(is_row_level, F.col(name)).alias(name) for name in metric_names
    )
    return results.select("layer", "rule", "column_name", *metric_columns, "success")
