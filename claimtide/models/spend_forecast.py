"""Forecast each member's spend as claim frequency times claim severity.

Both are credibility estimates (Buhlmann and Straub, 1970): a weighted average of the member's
experience and the population mean. The member's weight grows with their exposure and with the
between-member variance.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.functions.calendar import instant, month_number
from claimtide.functions.money import sum_dollars
from claimtide.session import materialize


def forecast_spend(
    silver: DataFrame,
    start: datetime,
    horizon_months: int = 3,
    lookback_months: int = 12,
) -> DataFrame:
    """Forecast spend per member for `horizon_months`, beginning with the month of `start`.

    Only members with claims before that month are included, and `predicted_spend` uses only those
    claims. `actual_spend` is the spend recorded in Silver for the forecast period, for backtesting.
    """
    amount = F.col("claim_amount")
    month_offset = month_number("claim_month") - month_number(instant(start))
    is_prior = month_offset < 0
    is_recent = month_offset.between(-lookback_months, -1)
    members = materialize(
        silver.where(month_offset < horizon_months)
        .groupBy("member_id")
        .agg(
            F.count_if(is_prior).alias("prior_claims"),
            sum_dollars(F.when(is_prior, amount)).alias("prior_spend"),
            sum_dollars(F.when(~is_prior, amount)).alias("actual_spend"),
            F.count_if(is_recent).cast("double").alias("claims"),
            sum_dollars(F.when(is_recent, amount)).alias("spend"),
            F.var_pop(F.when(is_recent, amount)).alias("spread"),
        )
        .where(F.col("prior_claims") > 0)
    )
    # Weight months by claim volume, so a month with only a few claims adds little exposure.
    volume = F.col("count").cast("double")
    monthly_counts = silver.where(is_recent).groupBy("claim_month").count()
    (observed_months,) = monthly_counts.agg(
        F.sum(volume) ** 2 / F.sum(volume**2)
    ).first()

    frequency, severity = _credibility_estimates(members)
    forecast = (
        frequency
        * severity
        * (horizon_months / observed_months if observed_months else 0.0)
    )
    return members.withColumn("predicted_spend", forecast).drop(
        "claims", "spend", "spread"
    )


def _credibility_estimates(members: DataFrame) -> tuple[Column, Column]:
    """Return each member's expected claim count over the observed months and expected severity."""
    claims, spend = F.col("claims"), F.col("spend")
    num_claimants = F.count_if(claims > 0)
    total_claims = F.sum(claims)
    within_variance = F.try_divide(
        F.sum(claims * F.col("spread")), total_claims - num_claimants
    )
    mean_severity = F.try_divide(F.sum(spend), total_claims)
    between_sum_squares = (
        F.sum(F.try_divide(spend**2, claims)) - total_claims * mean_severity**2
    )
    moments = {
        "frequency": F.avg(claims),
        # Subtract the Poisson process variance, which equals the mean.
        "frequency_between": F.var_pop(claims) - F.avg(claims),
        "size": mean_severity,
        "size_within": within_variance,
        "size_between": F.try_divide(
            between_sum_squares - (num_claimants - 1) * within_variance,
            total_claims - F.try_divide(F.sum(claims**2), total_claims),
        ),
    }
    pooled = members.agg(
        *(
            F.greatest(moment, F.lit(0.0)).alias(name)
            for name, moment in moments.items()
        )
    ).first()
    member_severity = F.try_divide(spend, claims)
    return (
        _credibility_weighted_mean(
            claims, F.lit(pooled.frequency_between), pooled.frequency, pooled.frequency
        ),
        _credibility_weighted_mean(
            member_severity,
            claims * pooled.size_between,
            pooled.size,
            pooled.size_within,
        ),
    )


def _credibility_weighted_mean(
    observed: Column, signal: Column, pooled_mean: float, noise: float
) -> Column:
    credibility = F.try_divide(signal, signal + noise)
    return pooled_mean + F.zeroifnull(credibility * (observed - pooled_mean))
