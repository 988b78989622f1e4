"""Batch jobs and their individual steps, as queries taking a SparkSession and an extract directory.

Each job runs against a new lake in the session's shared directory and returns a table read back
from it. Load timestamps are excluded from the results so that runs are comparable.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide import claims
from claimtide.functions.calendar import instant, utc_date
from claimtide.functions.money import sum_dollars
from claimtide.lake import Lake
from claimtide.operators import rules, versions
from claimtide.plans import aggregate
from claimtide.plans.end_to_end import run_all
from claimtide.plans.refine import (
    refine,
    refine_new_events,
    release,
    cleanse_and_validate,
)
from claimtide.plans.summaries import (
    DAILY_SUMMARY,
    MEMBER_SUMMARY,
    PROVIDER_SUMMARY,
    SUMMARIES,
    Summary,
)
from claimtide.session import run_concurrently
from claimtide.sources.extracts import (
    bronze,
    create_lake_with_silver,
    message_feed,
    silver,
)
from claimtide.streaming.ingest import IngestSettings


def silver_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load from Bronze and return the resulting Silver table."""
    lake = Lake.fresh(spark)
    refine(bronze(spark, data_dir), lake)
    return lake.silver.read().drop("_silver_loaded_at")


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Bronze into the existing Silver table and return the result."""
    lake = create_lake_with_silver(spark, data_dir)
    refine(bronze(spark, data_dir), lake)
    return lake.silver.read().drop("_silver_loaded_at")


def quarantine_append(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Return the quarantine table, duplicate-free after partial, full and repeated refine runs."""
    lake = Lake.fresh(spark)
    events_df = bronze(spark, data_dir)
    for batch_df in (
        events_df.where(F.col("_ingested_at") < instant(first_run_at)),
        events_df,
        events_df,
    ):
        refine(batch_df, lake)
    return lake.quarantine.read().select(
        "claim_id",
        "member_id",
        "payer_id",
        "claim_amount",
        "service_date",
        "received_at",
        "status",
        "enqueued_at",
        "_failure_reasons",
    )


def quarantine_release(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2025, 3, 1),
    max_amount: float = 50_000_000,
) -> DataFrame:
    """Return Silver after two refine runs and two releases of amounts from 0 to `max_amount`."""
    lake = create_lake_with_silver(spark, data_dir)
    events_df = bronze(spark, data_dir)
    for batch_df in (
        events_df.where(F.col("_ingested_at") < instant(first_run_at)),
        events_df,
    ):
        refine(batch_df, lake)
    released_at = datetime.now(UTC)
    for _ in range(2):
        release(lake, max_amount, allow_zero=True, loaded_at=released_at)
    is_released = F.col("_silver_loaded_at") == instant(released_at)
    return (
        lake.silver.read().withColumn("released", is_released).drop("_silver_loaded_at")
    )


def silver_incremental_runs(
    spark: SparkSession,
    data_dir: str,
    earlier_runs_at: Sequence[datetime] = (datetime(2025, 2, 1), datetime(2025, 3, 15)),
) -> DataFrame:
    """Return Silver after a series of incremental runs, with the run that last wrote each row."""
    lake = create_lake_with_silver(spark, data_dir)
    run_timestamps = []
    for cutoff in (*earlier_runs_at, None):
        run_timestamps.append(datetime.now(UTC))
        refine_new_events(
            bronze(spark, data_dir), lake, cutoff, loaded_at=run_timestamps[-1]
        )
    return lake.silver.read().select(
        "claim_id",
        "member_id",
        "payer_id",
        "provider_npi",
        "claim_amount",
        "received_at",
        "status",
        "claim_month",
        _run_number("_silver_loaded_at", run_timestamps).alias("last_run"),
    )


def claims_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims, members, spend, quantiles and denial rate by payer, claim type and day."""
    return DAILY_SUMMARY.build(silver(spark, data_dir))


def member_monthly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims, spend, service types and providers by member, payer and month."""
    return MEMBER_SUMMARY.build(silver(spark, data_dir))


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, patients, billing, denials and adjustments by provider, payer and month."""
    return PROVIDER_SUMMARY.build(silver(spark, data_dir))


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three Gold tables from Silver and return their control totals."""
    lake = Lake.fresh(spark)
    aggregate.write_gold(silver(spark, data_dir), lake)
    return aggregate.compute_control_totals(lake)


def partition_overwrite(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2024, 12, 1)
) -> DataFrame:
    """Return the daily summary after a second run overwrites only partitions with new claims."""
    lake, run_timestamps = Lake.fresh(spark), []
    silver_df = silver(spark, data_dir)
    is_new = F.col("_silver_loaded_at") >= instant(first_run_at)
    for snapshot_df, is_changed in (
        (silver_df.where(~is_new), F.lit(True)),
        (silver_df, is_new),
    ):
        run_timestamps.append(datetime.now(UTC))
        aggregate.refresh_partitions(
            snapshot_df, lake, DAILY_SUMMARY, is_changed, loaded_at=run_timestamps[-1]
        )
    run_number = _run_number("_gold_loaded_at", run_timestamps).alias("written_by_run")
    daily_df = aggregate.gold_table(lake, DAILY_SUMMARY).read()
    return daily_df.select(
        *DAILY_SUMMARY.keys,
        "claim_count",
        "unique_members",
        "total_claim_amount",
        run_number,
    )


def gold_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member summary after a Silver merge and a refresh of only the affected months."""
    lake = create_lake_with_silver(spark, data_dir)
    aggregate.run_aggregate(lake)
    refine(bronze(spark, data_dir), lake)
    refreshed_at = datetime.now(UTC)
    aggregate.run_aggregate(lake, incremental=True, loaded_at=refreshed_at)
    is_refreshed = (F.col("_gold_loaded_at") == instant(refreshed_at)).alias(
        "refreshed"
    )
    members_df = aggregate.gold_table(lake, MEMBER_SUMMARY).read()
    return members_df.select(
        *MEMBER_SUMMARY.keys, "claim_count", "total_spend", is_refreshed
    )


def gold_table_refresh(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2025, 4, 30)
) -> DataFrame:
    """Return totals for Gold tables refreshed on independent schedules across two refine runs."""
    lake = create_lake_with_silver(spark, data_dir)
    run_timestamps = []
    aggregate.run_aggregate(lake)
    for cutoff, summaries in (
        (first_run_at, (DAILY_SUMMARY, PROVIDER_SUMMARY)),
        (None, (DAILY_SUMMARY, MEMBER_SUMMARY)),
    ):
        refine_new_events(bronze(spark, data_dir), lake, cutoff)
        run_timestamps.append(datetime.now(UTC))
        aggregate.run_aggregate(
            lake, incremental=True, loaded_at=run_timestamps[-1], summaries=summaries
        )

    def compute_totals(summary: Summary) -> DataFrame:
        gold_df = aggregate.gold_table(lake, summary).read()
        return gold_df.groupBy(
            gold_df._gold_table.alias("gold_table"), "claim_month", "payer_id"
        ).agg(
            F.count("*").alias("row_count"),
            F.sum(summary.count_column).alias("claim_count"),
            sum_dollars(summary.amount_column).alias("total_amount"),
            F.max(_run_number("_gold_loaded_at", run_timestamps)).alias(
                "refreshed_after_run"
            ),
        )

    return reduce(DataFrame.union, map(compute_totals, SUMMARIES))


def messages_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all jobs on the extract's Bronze, Silver and messages, and return the daily summary."""
    lake = Lake.fresh(spark)
    ingest_metadata = {
        "message_id": F.lit(None).cast(claims.COUNT),
        "ingest_date": utc_date("_ingested_at"),
        "ingest_batch": F.lit("extract"),
    }
    run_concurrently(
        spark,
        lambda: lake.bronze.overwrite_partitions(
            bronze(spark, data_dir).withColumns(ingest_metadata)
        ),
        lambda: lake.silver.overwrite_partitions(silver(spark, data_dir)),
    )
    run_all(message_feed(spark, data_dir), lake, IngestSettings(events_per_batch=None))
    daily_df = aggregate.gold_table(lake, DAILY_SUMMARY).read()
    return daily_df.select(
        *DAILY_SUMMARY.keys,
        "claim_count",
        "unique_members",
        "total_claim_amount",
        "denied_count",
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Silver with its declared schema."""
    return silver(spark, data_dir)


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze events by raw and normalized claim type."""
    events_df = claims.cleanse(
        bronze(spark, data_dir).withColumn("sent_type", F.col("claim_type"))
    )
    return events_df.groupBy("sent_type", "claim_type").agg(
        F.count("*").alias("event_count")
    )


def split_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's code lists as raw strings and as parsed arrays."""
    events_df = claims.cleanse(bronze(spark, data_dir))
    return events_df.select(
        "claim_id", *claims.RAW_CODE_COLUMNS.values(), *claims.RAW_CODE_COLUMNS
    )


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's service timestamp with its UTC date and month."""
    events_df = claims.cleanse(bronze(spark, data_dir))
    return events_df.select(
        "claim_id", "service_date", "service_date_dt", "claim_month"
    )


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the validation rules it fails, if any."""
    reasons = rules.failure_reasons(claims.validation_rules()).alias("_failure_reasons")
    return bronze(spark, data_dir).select(
        "claim_id", "received_at", "enqueued_at", reasons
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each claim."""
    return versions.latest_per_key(
        bronze(spark, data_dir), "claim_id", claims.EVENT_ORDER
    )


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed, valid claims that a refine run would try to upsert into Silver."""
    valid_df, _ = cleanse_and_validate(latest_per_key(spark, data_dir))
    return valid_df


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed claims that a refine run would reject, with their failure reasons."""
    _, rejected_df = cleanse_and_validate(latest_per_key(spark, data_dir))
    return rejected_df.drop("_raw_claim_type")


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contents of Silver after a refine run, without writing anything."""
    silver_df = silver(spark, data_dir).drop("_silver_loaded_at")
    valid_df, _ = cleanse_and_validate(
        claims.get_latest_events(bronze(spark, data_dir))
    )
    return versions.upsert_latest(silver_df, valid_df, "claim_id", claims.MERGE_ORDER)


def _run_number(timestamp_column: str, run_timestamps: Sequence[datetime]) -> Column:
    """Return the 1-based number of the run matching a row's load timestamp, or 0 if none does."""
    return F.array_position(
        F.array(*map(instant, run_timestamps)), F.col(timestamp_column)
    ).cast("int")
