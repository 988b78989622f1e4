"""The quality gate: run a layer's expectation suite and pass or fail the layer.

Logs and errors contain only counts and column names, never member, provider or diagnosis values.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.lake import Lake
from claimtide.operators.sampling import bounded_sample
from claimtide.quality.expectations import Expectation, Unique, evaluate
from claimtide.quality.history import record_results
from claimtide.quality.suites import SUITES
from claimtide.session import cached

log = logging.getLogger(__name__)

DEFAULT_THRESHOLD = 0.01
DEFAULT_SAMPLE_ROWS = 500_000


class QualityError(RuntimeError):
    """Raised when a layer fails its quality check."""


@dataclass(frozen=True)
class Verdict:
    """The outcome of a suite run. `failure_rate` is the fraction of failed rules, not of rows."""

    layer: str
    run_time: datetime
    total_records: int
    passed_expectations: int
    failed_expectations: int
    failure_rate: float
    failed_columns: list[str]
    passed: bool

    def __str__(self) -> str:
        status = "passed" if self.passed else "failed"
        rule_count = self.passed_expectations + self.failed_expectations
        columns_suffix = (
            f" on {', '.join(self.failed_columns)}" if self.failed_columns else ""
        )
        return (
            f"{self.layer} {status} at {self.run_time:%Y-%m-%d %H:%M:%S %Z}: over"
            f" {self.total_records} rows, {self.failed_expectations} of {rule_count} expectations"
            f" ({self.failure_rate:.1%}) were not met{columns_suffix}"
        )

    def enforce(self) -> Self:
        """Raise `QualityError` unless the layer passed."""
        if not self.passed:
            raise QualityError(str(self))
        return self


def enforce_quality_gate(
    df: DataFrame,
    layer: str,
    suite: Sequence[Expectation],
    threshold: float = DEFAULT_THRESHOLD,
) -> Verdict:
    """Validate `df` and raise `QualityError` if the rule failure rate exceeds `threshold`."""
    (verdict,) = log_verdicts(summarize(run_suite(df, layer, suite), threshold))
    return verdict.enforce()


def check_layer(
    lake: Lake,
    layer: str,
    threshold: float = DEFAULT_THRESHOLD,
    sample_rows: int | None = None,
) -> Verdict:
    """Check the lake's "bronze" or "silver" table and record the result of each rule."""
    df = (
        lake.silver_by_claim.settled() if layer == "silver" else lake.bronze
    ).read_as_stored()
    with cached(run_suite(df, layer, SUITES[layer], sample_rows)) as results_df:
        (verdict,) = log_verdicts(summarize(results_df, threshold))
        record_results(results_df, lake, verdict.run_time)
    return verdict


def run_suite(
    df: DataFrame,
    layer: str,
    suite: Sequence[Expectation],
    sample_rows: int | None = None,
) -> DataFrame:
    """Evaluate `suite` and tag the results with `layer`.

    If `sample_rows` is set, row-level rules run on a sample of about that size. Uniqueness is
    always checked on the full table, since a sample rarely contains both rows of a duplicate pair.
    """
    sampled_rules = [
        rule for rule in suite if sample_rows and not isinstance(rule, Unique)
    ]
    full_scan_rules = [rule for rule in suite if rule not in sampled_rules]
    partial_results = (
        [evaluate(df, full_scan_rules)] if full_scan_rules or not sampled_rules else []
    )
    if sampled_rules:
        partial_results.append(evaluate(bounded_sample(df, sample_rows), sampled_rules))
    results_df = reduce(DataFrame.union, partial_results)
    return results_df.drop("position").withColumn("layer", F.lit(layer))


def summarize(results_df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Aggregate results to one row per layer, with every `Verdict` field except `run_time`."""
    is_failure = ~F.col("success")
    failure_rate = F.count_if(is_failure) / F.count("*")
    return results_df.groupBy("layer").agg(
        F.max("total_records").alias("total_records"),
        F.count_if("success").alias("passed_expectations"),
        F.count_if(is_failure).alias("failed_expectations"),
        failure_rate.alias("failure_rate"),
        F.sort_array(F.collect_set(F.when(is_failure, F.col("column_name")))).alias(
            "failed_columns"
        ),
        (failure_rate <= threshold).alias("passed"),
    )


def log_verdicts(summary_df: DataFrame) -> list[Verdict]:
    """Log and return a verdict for each layer in the output of `summarize`."""
    run_time = datetime.now(UTC)
    verdicts = [
        Verdict(run_time=run_time, **row.asDict()) for row in summary_df.collect()
    ]
    for verdict in verdicts:
        log.log(
            logging.INFO if verdict.passed else logging.ERROR,
            "Quality check: %s",
            verdict,
        )
    return verdicts
