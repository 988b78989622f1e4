"""Incremental quality check that covers all of Bronze while reading only new rows.

Bronze is append-only and row-level rule counts are additive. Each check therefore adds the counts
for the new rows to the stored running totals and evaluates the rules against those totals.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import functions as F

from claimtide.lake import Lake
from claimtide.plans.refine import Bookmark
from claimtide.quality.expectations import (
    Expectation,
    Unique,
    evaluate,
    with_success_columns,
)
from claimtide.quality.gate import DEFAULT_THRESHOLD, Verdict, log_verdicts, summarize
from claimtide.quality.history import record_results
from claimtide.quality.suites import BRONZE_SUITE
from claimtide.session import cached

_COUNT_COLUMNS = ("total_records", "evaluated_count", "unexpected_count")


def check_new_bronze(
    lake: Lake,
    threshold: float = DEFAULT_THRESHOLD,
    suite: Sequence[Expectation] = BRONZE_SUITE,
) -> Verdict:
    """Check rows ingested since the last incremental check and return a verdict for all of Bronze.

    The running totals and bookmark are committed atomically, so an interrupted run cannot
    double-count rows. The first check, and the first after `suite` changes, does a full scan.
    """
    if any(isinstance(rule, Unique) for rule in suite):
        raise ValueError("Uniqueness cannot be told from new rows alone")
    journal = lake.journal("check_bronze")
    suite_signature = list(map(repr, suite))
    checkpoint = journal.latest()
    if checkpoint.get("rules") != suite_signature:
        checkpoint = {"done": {}, "sums": {}}
    start = Bookmark(**checkpoint["done"])
    events_df = start.open_days(lake)
    end = start.past(events_df)

    counts_df = evaluate(events_df.where(start.is_ahead() & ~end.is_ahead()), suite)
    for name, previous_totals in checkpoint["sums"].items():
        previous_total = F.lit(previous_totals).cast("array<long>")[F.col("position")]
        counts_df = counts_df.withColumn(name, F.col(name) + previous_total)
    with cached(
        with_success_columns(counts_df).withColumn("layer", F.lit("bronze"))
    ) as results_df:
        (verdict,) = log_verdicts(summarize(results_df, threshold))
        record_results(results_df, lake, verdict.run_time)
        rule_counts = sorted(results_df.select("position", *_COUNT_COLUMNS).collect())
    running_totals = {
        name: [row[name] for row in rule_counts] for name in _COUNT_COLUMNS
    }
    journal.append(rules=suite_signature, done=asdict(end), sums=running_totals)
    return verdict
