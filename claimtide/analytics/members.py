"""Member spend reports: high-cost members, running totals and episodes of care."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtide.claims import has_status
from claimtide.functions.money import cents, sum_cents, to_dollars
from claimtide.operators.sequences import Sequences, position, lag, running_sum, total
from claimtide.session import materialize


def high_cost_members(silver: DataFrame, top_share: float = 0.05) -> DataFrame:
    """Return the `top_share` of members by spend per payer and year, with their spend shares."""
    spend, rank = F.col("cents"), F.col("spend_rank")
    member_spend = materialize(
        silver.withColumn("service_year", F.year("service_date_dt"))
        .groupBy("payer_id", "service_year", "member_id")
        .agg(
            F.count("*").alias("claim_count"),
            # The inner round removes floating-point error that could flip half-cent rounding.
            F.round(F.round(sum_cents("claim_amount"), 6)).alias("cents"),
        )
    )
    ranked = Sequences.of(
        member_spend, ["payer_id", "service_year"], [-spend, "member_id"]
    ).scan(
        spend_rank=position(),
        member_count=total(F.lit(1)),
        cents_so_far=running_sum(spend),
        all_cents=total(spend),
    )
    rank_cutoff = F.ceil(F.col("member_count") * Decimal(str(top_share)))
    return ranked.rows.where(rank <= rank_cutoff).select(
        "payer_id",
        "service_year",
        "member_id",
        rank,
        "claim_count",
        to_dollars(spend).alias("total_spend"),
        F.try_divide(spend, "all_cents").alias("spend_share"),
        F.try_divide("cents_so_far", "all_cents").alias("cumulative_share"),
    )


def member_running_spend(silver: DataFrame) -> DataFrame:
    """Compute year-to-date claim count and spend per member and payer, as of each claim.

    Denied and voided claims are excluded.
    """
    partition_keys = ["member_id", "payer_id", "service_year"]
    day = F.col("service_date_dt")
    active = silver.where(~has_status("denied", "voided")).withColumn(
        "service_year", F.year(day)
    )
    return (
        Sequences.of(active, partition_keys, ["service_date", "claim_id"])
        .scan(
            claim_number=position(),
            cents_to_date=running_sum(cents("claim_amount")),
            previous_day=lag(day),
        )
        .rows.select(
            "claim_id",
            *partition_keys,
            "claim_number",
            to_dollars("cents_to_date").alias("spend_to_date"),
            F.datediff(day, "previous_day").alias("days_since_previous"),
        )
    )


def care_episodes(silver: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each member's non-voided claims into episodes of care, across payers.

    A gap of more than `max_gap_days` starts a new episode. The window runs over distinct service
    dates, so it stays small even for a placeholder member ID with many claims.
    """
    day = F.col("service_date_dt")
    visits = (
        silver.where(~has_status("voided"))
        .groupBy("member_id", day, "provider_npi")
        .agg(F.count("*").alias("claims"), sum_cents("claim_amount").alias("cents"))
    )
    window = Window.partitionBy("member_id").orderBy(day)
    is_new_episode = F.datediff(day, F.lag(day).over(window)) > max_gap_days
    episodes = (
        visits.select("member_id", day)
        .distinct()
        .withColumn("episode_number", 1 + F.count_if(is_new_episode).over(window))
    )
    return (
        visits.join(episodes, ["member_id", "service_date_dt"])
        .groupBy("member_id", "episode_number")
        .agg(
            F.min(day).alias("start_date"),
            F.max(day).alias("end_date"),
            F.sum("claims").alias("claim_count"),
            F.count_distinct("provider_npi").alias("provider_count"),
            to_dollars(F.sum("cents")).alias("total_amount"),
        )
    )
