"""Model entry points that take a Spark session and an extract directory (see `sources.extracts`).

Predictive models are trained on claims with a service date before a cutoff and score the rest,
so their results reflect out-of-sample performance.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.claims import has_status
from claimtide.functions.calendar import instant
from claimtide.models import anomalies, segments
from claimtide.models.claim_models import DenialModel, PriceModel
from claimtide.models.spend_forecast import forecast_spend
from claimtide.sources.extracts import repartition_if_small, silver

TRAIN_CUTOFF = datetime(2024, 10, 1)
FORECAST_START = datetime(2024, 7, 1)


def denial_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Return each test claim's denial probability and, if adjudicated, its actual outcome."""
    train_df, test_df = _split_train_test(
        repartition_if_small(silver(spark, data_dir)), cutoff
    )
    was_denied = F.when(has_status("paid", "denied"), has_status("denied")).alias(
        "was_denied"
    )
    scored = DenialModel.fit(train_df).score(test_df)
    return scored.select("claim_id", "denial_probability", was_denied)


def expected_claim_amount(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Return each test claim's expected, actual and baseline (per-type geometric mean) amounts."""
    train_df, test_df = _split_train_test(
        repartition_if_small(silver(spark, data_dir)), cutoff
    )
    baseline = F.exp(F.avg(F.log("claim_amount"))).alias("baseline_amount")
    # One entry for each of the six claim types.
    baselines = train_df.groupBy("claim_type").agg(baseline)
    baseline_by_type = baselines.select(
        F.map_from_entries(F.collect_list(F.struct("*")))
    ).scalar()
    return (
        PriceModel.fit(train_df)
        .score(test_df)
        .withColumn(
            "baseline_amount", F.try_element_at(baseline_by_type, F.col("claim_type"))
        )
        .select("claim_id", "claim_amount", "baseline_amount", "expected_amount")
    )


def member_spend_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Return each member's predicted and actual spend for the quarter beginning at `start`."""
    return forecast_spend(silver(spark, data_dir), start)


def provider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment providers into five peer groups by volume, price level, denials and adjustments."""
    return segments.provider_segments(silver(spark, data_dir))


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each claim for anomalies in its amount, codes, provider and member history."""
    return anomalies.claim_anomaly_scores(silver(spark, data_dir))


def _split_train_test(
    claims: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("service_date") < instant(cutoff)
    return claims.where(is_before_cutoff), claims.where(~is_before_cutoff)
