"""Sketch-based approximations of metrics that are too expensive to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from claimtide.claims import COUNT, TEXT, TIME, build_schema
from claimtide.functions.calendar import month_number
from claimtide.functions.sketches import (
    QUANTILE_ACCURACY,
    distinct_sketch,
    coalesce_for_sketch,
)
from claimtide.lake import Lake
from claimtide.sources.tables import Table

PROBABILITIES = (0.25, 0.5, 0.75, 0.95, 0.99, 0.999)
SPAN_MONTHS = (1, 3, 12)
_REACH_SUMMARY_SCHEMA = build_schema(
    payer_id=TEXT,
    claim_month=TIME,
    claim_count=COUNT,
    members=BinaryType(),
    providers=BinaryType(),
)


def approx_amount_quantiles(
    silver: DataFrame, probabilities: Sequence[float] = PROBABILITIES
) -> DataFrame:
    """Estimate claim amount quantiles per claim type and across all types (labelled "ALL")."""
    quantiles = F.percentile_approx(
        "claim_amount", list(probabilities), QUANTILE_ACCURACY
    )
    return (
        coalesce_for_sketch(silver)
        .rollup("claim_type")
        .agg(F.count("*").alias("claim_count"), quantiles.alias("amounts"))
        .select(
            "claim_type",
            "claim_count",
            F.posexplode("amounts").alias("n", "approx_amount"),
        )
        .select(
            F.coalesce("claim_type", F.lit("ALL")).alias("claim_type"),
            F.get(F.lit(list(probabilities)), "n").alias("probability"),
            "claim_count",
            "approx_amount",
        )
    )


def reach_summaries(lake: Lake) -> Table:
    """Return the Gold table of member and provider HLL sketches per payer and month."""
    return lake.table(
        f"{lake.gold_path}/reach_summaries", _REACH_SUMMARY_SCHEMA, ("claim_month",)
    )


def store_reach_summaries(silver: DataFrame, lake: Lake) -> None:
    """Overwrite the reach summary partitions for the months in `silver`.

    `silver` must contain complete months. Other partitions are left unchanged.
    """
    summaries = silver.groupBy("payer_id", "claim_month").agg(
        F.count("*").alias("claim_count"),
        distinct_sketch(F.col("member_id")).alias("members"),
        distinct_sketch(F.col("provider_npi")).alias("providers"),
    )
    reach_summaries(lake).overwrite_partitions(summaries)


def member_reach(
    summaries: DataFrame, span_months: Sequence[int] = SPAN_MONTHS
) -> DataFrame:
    """Estimate distinct members and providers per payer over trailing windows of `span_months`."""
    month_offset = F.explode(F.sequence(F.lit(0), F.col("span_months") - 1))
    return (
        summaries.withColumn("span_months", F.explode(F.lit(list(span_months))))
        .withColumn("ahead", month_offset)
        .groupBy(
            "payer_id", "span_months", month_number("claim_month") + F.col("ahead")
        )
        .agg(
            F.max(F.when(F.col("ahead") == 0, F.col("claim_month"))).alias(
                "last_month"
            ),
            F.sum("claim_count").alias("claim_count"),
            F.hll_sketch_estimate(F.hll_union_agg("members")).alias("approx_members"),
            F.hll_sketch_estimate(F.hll_union_agg("providers")).alias(
                "approx_providers"
            ),
        )
        .where(F.col("last_month").isNotNull())
        .select(
            "payer_id",
            F.col("last_month").alias("claim_month"),
            "span_months",
            "claim_count",
            "approx_members",
            "approx_providers",
        )
    )
