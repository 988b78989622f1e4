"""Reconcile the stored Gold tables with Silver. Results contain counts, never key values."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.functions.money import cents
from claimtide.lake import Lake
from claimtide.plans.aggregate import gold_table
from claimtide.plans.summaries import SUMMARIES, Summary
from claimtide.quality.gate import QualityError

_TOLERANCE_CENTS = 0.5


def gate_gold(lake: Lake) -> None:
    """Raise `QualityError` unless every Gold table reconciles with the lake's Silver table."""
    silver_df = lake.silver_by_claim.settled().read()
    failures = (
        check_gold(silver_df, lake).where(~F.col("success")).drop("success").collect()
    )
    if failures:
        raise QualityError(
            f"gold disagrees with silver: {[row.asDict() for row in failures]}"
        )


def check_gold(silver_df: DataFrame, lake: Lake) -> DataFrame:
    """Run `reconcile` on each stored Gold table and return one result row per table."""
    result_dfs = (
        reconcile(silver_df, gold_table(lake, summary).read(), summary)
        for summary in SUMMARIES
    )
    return reduce(DataFrame.union, result_dfs)


def reconcile(silver_df: DataFrame, gold_df: DataFrame, summary: Summary) -> DataFrame:
    """Count the Gold keys that are duplicated, missing, extra, or whose totals differ from Silver.

    Both sides are unioned and grouped by key, which needs a single shuffle and no join.
    """
    expected_df = summary.claims_in(silver_df).select(
        *summary.keys, cents("claim_amount").alias("cents")
    )
    # Fill null totals with a sentinel that cannot occur in Silver, so they count as mismatches.
    actual_df = gold_df.fillna(
        -1, [summary.count_column, summary.amount_column]
    ).select(
        *summary.keys,
        F.col(summary.count_column).alias("stored_claims"),
        cents(summary.amount_column).alias("stored_cents"),
    )
    gold_row_count = F.count("stored_claims")
    claim_count = F.count("cents")
    totals_match = F.lit(True)
    for agg_func in (F.min, F.max):
        totals_match &= agg_func("stored_claims") == claim_count
        totals_match &= (
            F.abs(agg_func("stored_cents") - F.sum("cents")) <= _TOLERANCE_CENTS
        )
    per_key_df = (
        expected_df.unionByName(actual_df, allowMissingColumns=True)
        .groupBy(*summary.keys)
        .agg(
            gold_row_count.alias("copies"),
            (claim_count > 0).alias("expected"),
            totals_match.alias("agrees"),
        )
    )

    gold_row_count = F.col("copies")
    is_expected = F.col("expected")
    discrepancies = {
        "repeated_keys": F.count_if(gold_row_count > 1),
        "missing_rows": F.count_if(gold_row_count == 0),
        "extra_rows": F.count_if(~is_expected),
        "differing_rows": F.count_if(
            (gold_row_count > 0) & is_expected & ~F.col("agrees")
        ),
    }
    return per_key_df.agg(
        F.lit(summary.name).alias("gold_table"),
        F.zeroifnull(F.sum(gold_row_count)).alias("gold_rows"),
        *(count.alias(name) for name, count in discrepancies.items()),
        (sum(discrepancies.values()) == 0).alias("success"),
    )
