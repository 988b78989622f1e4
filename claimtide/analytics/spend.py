"""Claim volume and spend per payer over time: subtotals, trends and unreported claim estimates.

Claims are pre-aggregated by payer and day or month. Payer window partitions are therefore bounded
by the date range rather than claim volume, so large payers do not cause skew.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide.claims import has_status
from claimtide.functions.calendar import month_number
from claimtide.functions.money import sum_cents, to_dollars

DIMENSIONS = ("payer_id", "claim_type", "claim_month")
WEEK_DAYS, BASELINE_DAYS = 7, 28
DEVELOPMENT_MONTHS = 12


def claims_rollup(silver: DataFrame) -> DataFrame:
    """Compute totals and exact distinct counts over a cube of payer, claim type and month.

    `rollup_level` is a bitmask of the rolled-up dimensions: payer (4), type (2) and month (1). Each
    measure is pre-aggregated to the finest grain before the cube expands the rows eightfold.
    """
    level = F.grouping_id().cast("int").alias("rollup_level")
    additive_measures = {
        "claims": F.count("*"),
        "cents": sum_cents("claim_amount"),
        "denied": F.count_if(has_status("denied")),
    }
    totals_df = (
        silver.groupBy(*DIMENSIONS)
        .agg(*(measure.alias(name) for name, measure in additive_measures.items()))
        .cube(*DIMENSIONS)
        .agg(level, *(F.sum(name).alias(name) for name in additive_measures))
    )

    def count_distinct(column: str) -> DataFrame:
        distinct_df = silver.select(*DIMENSIONS, column).distinct()
        return distinct_df.cube(*DIMENSIONS).agg(
            level, F.count_distinct(column).alias(column)
        )

    # Spark's cube omits the grand total for empty input, so always add one with zero counts.
    zeros = (
        F.count("*").alias(name) for name in ("claims", "member_id", "provider_npi")
    )
    zero_df = silver.limit(0).agg(
        F.lit(2 ** len(DIMENSIONS) - 1).alias("rollup_level"), *zeros
    )
    measure_dfs = (
        totals_df,
        count_distinct("member_id"),
        count_distinct("provider_npi"),
        zero_df,
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), measure_dfs
        )
        .groupBy("rollup_level", *DIMENSIONS)
        .agg(
            F.sum("claims").alias("claim_count"),
            F.sum("member_id").alias("unique_members"),
            F.sum("provider_npi").alias("unique_providers"),
            to_dollars(F.sum("cents")).alias("total_claim_amount"),
            F.try_divide(F.sum("denied"), F.sum("claims")).alias("denial_rate"),
        )
    )


def daily_trend(silver: DataFrame) -> DataFrame:
    """Compute rolling 7-day metrics per payer and service date, with a prior 28-day baseline.

    Each member is counted once per window, at their last visit in it. A visit is the last one in
    windows that end before the member's next visit, so distinct counts can be computed as sums.
    """
    day = F.unix_date("service_date_dt")
    next_visit = F.lead(day).over(
        Window.partitionBy("payer_id", "member_id").orderBy(day)
    )
    last_visit_counts = [
        F.count_if(F.col("pause") > day_offset) for day_offset in range(WEEK_DAYS)
    ]
    daily_df = (
        silver.groupBy("payer_id", "member_id", "service_date_dt")
        .agg(
            F.count("*").alias("claims"),
            sum_cents("claim_amount").alias("cents"),
            F.count_if(has_status("denied")).alias("denied"),
        )
        .withColumn("pause", F.least(next_visit - day, F.lit(WEEK_DAYS)))
        .groupBy("payer_id", "service_date_dt")
        .agg(
            *(F.sum(name).alias(name) for name in ("claims", "cents", "denied")),
            F.array(*last_visit_counts).alias("still_last"),
        )
    )
    payer_window = Window.partitionBy("payer_id").orderBy(day)
    week_window = payer_window.rangeBetween(1 - WEEK_DAYS, 0)
    baseline_window = payer_window.rangeBetween(
        1 - WEEK_DAYS - BASELINE_DAYS, -WEEK_DAYS
    )
    member_count = sum(
        F.zeroifnull(
            F.sum(F.col("still_last")[n]).over(payer_window.rangeBetween(-n, -n))
        )
        for n in range(WEEK_DAYS)
    )
    return daily_df.select(
        "payer_id",
        "service_date_dt",
        F.col("claims").alias("claim_count"),
        F.sum("claims").over(week_window).alias("week_claims"),
        member_count.alias("week_members"),
        to_dollars(F.sum("cents").over(week_window)).alias("week_amount"),
        *(
            (F.sum("denied").over(window) / F.sum("claims").over(window)).alias(name)
            for name, window in (
                ("week_denial_rate", week_window),
                ("baseline_denial_rate", baseline_window),
            )
        ),
    )


def claim_lag_triangle(silver: DataFrame) -> DataFrame:
    """Build a lag triangle of claim counts and spend by payer, service month and reporting lag."""
    month_window = Window.partitionBy("payer_id", "claim_month")
    cumulative_cents = F.sum("cents").over(month_window.orderBy("lag_months"))
    return _aggregate_by_reporting_lag(silver).select(
        "payer_id",
        "claim_month",
        "lag_months",
        "claim_count",
        to_dollars("cents").alias("lag_amount"),
        to_dollars(cumulative_cents).alias("cumulative_amount"),
        F.try_divide(cumulative_cents, F.sum("cents").over(month_window)).alias(
            "reported_share"
        ),
    )


def unreported_claims_estimate(silver: DataFrame) -> DataFrame:
    """Estimate ultimate spend per payer and service month using the chain-ladder method.

    Age-to-age factors are derived from service months that are mature enough to cover both lags.
    Each month's reported spend is then multiplied by the factors for its remaining lags.
    """
    latest_month = silver.select(month_number(F.max("received_at"))).scalar()
    age = F.col("age_months")
    payer_window = Window.partitionBy("payer_id")
    cumulative_cents = [
        F.sum(F.when(F.col("lag_months") <= lag, F.col("cents")))
        for lag in range(DEVELOPMENT_MONTHS + 1)
    ]
    monthly_df = (
        _aggregate_by_reporting_lag(silver)
        .groupBy("payer_id", "claim_month")
        .agg(
            to_dollars(F.sum("cents")).alias("reported_amount"),
            F.array(*cumulative_cents).alias("within"),
        )
        .withColumn("age_months", latest_month - month_number("claim_month"))
        .where(age >= 0)
    )

    def get_age_to_age_factor(lag: int) -> Column:
        next_total, current_total = (
            F.sum(F.when(age > lag, F.col("within")[n])).over(payer_window)
            for n in (lag + 1, lag)
        )
        return F.coalesce(
            F.when(age <= lag, F.try_divide(next_total, current_total)), F.lit(1.0)
        )

    factor = math.prod(get_age_to_age_factor(lag) for lag in range(DEVELOPMENT_MONTHS))
    return monthly_df.select(
        "payer_id",
        "claim_month",
        age,
        "reported_amount",
        factor.alias("development_factor"),
    ).withColumn(
        "ultimate_amount", F.col("reported_amount") * F.col("development_factor")
    )


def _aggregate_by_reporting_lag(silver: DataFrame) -> DataFrame:
    lag = F.greatest(
        month_number("received_at") - month_number("claim_month"), F.lit(0)
    )
    return (
        silver.where(F.col("received_at").isNotNull())
        .groupBy("payer_id", "claim_month", lag.alias("lag_months"))
        .agg(
            F.count("*").alias("claim_count"), sum_cents("claim_amount").alias("cents")
        )
    )
