"""Streaming jobs and their steps, exposed as functions of a session and an extract directory.

Each job streams one of the extract's tables into a new lake in the session's shared directory
and returns the stored output once all available input has been processed.
"""

import math
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.claims import EVENT_FIELDS, EVENT_SCHEMA, REPLAY
from claimtide.functions.calendar import instant
from claimtide.lake import Lake
from claimtide.operators.decode import MISTYPED_FIELDS, decode_json
from claimtide.sources import extracts
from claimtide.sources.feeds import FolderFeed
from claimtide.streaming.current_claims import (
    EventDeduplicator,
    LiveTotals,
    run_silver_upsert,
)
from claimtide.streaming.dead_letters import run_replay, triage
from claimtide.streaming.ingest import (
    OUTPUTS,
    SOURCE,
    IngestSettings,
    daily_intake,
    is_accepted,
    route_messages,
    run_ingest,
    with_audit_columns,
    read_stored_messages,
)
from claimtide.streaming.monitors import DenialMonitor, IntakeMonitor, OverdueMonitor

BACKFILL_SETTINGS = IngestSettings(trigger_interval=None, events_per_batch=None)
REPLAY_BATCHES = 3


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw messages and return the Bronze table."""
    return (
        _ingest_into_new_lake(spark, data_dir)
        .bronze.read()
        .select(*EVENT_FIELDS, "enqueued_at", "_source")
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that ingestion could not identify, with their raw bodies."""
    dead_letters_df = _ingest_into_new_lake(spark, data_dir).dead_letters.read()
    return dead_letters_df.select("raw_body", "enqueued_at", "_failure_reason")


def strict_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's sink and failure reason when type mismatches are rejected."""
    return read_stored_messages(
        _ingest_into_new_lake(spark, data_dir, strict=True)
    ).select(
        "message_id",
        "sink",
        F.col("_failure_reason").alias("failure_reason"),
        F.coalesce(MISTYPED_FIELDS, F.array()).alias("mistyped_fields"),
    )


def stream_rate_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest in rate-limited micro-batches and return daily accepted and dead-letter counts."""
    lake = Lake.fresh(spark)
    feed, settings = _prepare_replay(extracts.messages(spark, data_dir))
    run_ingest(feed, lake, settings)
    return daily_intake(lake)


def stream_backlog_drain(
    spark: SparkSession, data_dir: str, min_batches: int = 4
) -> DataFrame:
    """Drain one backlog into each sink in turn and return each message's sink and batch number."""
    lake = Lake.fresh(spark)
    message_count = extracts.messages(spark, data_dir).count()
    batch_limit = min(
        IngestSettings.events_per_batch, max(1, math.ceil(message_count / min_batches))
    )
    feed = extracts.message_feed(spark, data_dir)
    for output in OUTPUTS:
        run_ingest(
            feed,
            lake,
            replace(BACKFILL_SETTINGS, events_per_batch=batch_limit),
            only=output,
        )
    batch_number = (
        F.substring_index("ingest_batch", "-", -1).cast("long").alias("batch_number")
    )
    return read_stored_messages(lake).select(
        "message_id", "sink", "claim_id", "enqueued_at", batch_number
    )


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dead letter's cause, whether its claim arrived later, and its likely member."""
    return triage(_read_messages(spark, data_dir), extracts.bronze(spark, data_dir))


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dead letters twice and return the events recovered into Bronze."""
    lake = _ingest_into_new_lake(spark, data_dir)
    for _ in range(2):
        run_replay(lake)
    return (
        lake.bronze.read()
        .where(F.col("ingest_batch") == REPLAY)
        .select(
            "message_id",
            F.substring_index("_source", ":", -1).alias("repair"),
            "claim_id",
            "member_id",
            "payer_id",
            "claim_amount",
            "status",
            "enqueued_at",
        )
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Bronze events into Silver in micro-batches and return the Silver table."""
    lake = extracts.create_lake_with_silver(spark, data_dir)
    feed, settings = _prepare_replay(extracts.bronze(spark, data_dir))
    run_silver_upsert(feed, lake, settings)
    silver_df = lake.silver.read().select(*EVENT_FIELDS, "enqueued_at", "claim_month")
    return silver_df.drop("diagnosis_codes", "procedure_codes")


def stream_gold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals per payer and month, counting each amended claim once."""
    totals = LiveTotals(Lake.fresh(spark))
    totals.run(*_prepare_replay(extracts.messages(spark, data_dir)))
    return totals.read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate claim events, regardless of how many batches apart the duplicates arrive."""
    deduplicator = EventDeduplicator(Lake.fresh(spark))
    deduplicator.run(*_prepare_replay(extracts.bronze(spark, data_dir)))
    return deduplicator.read()


def stream_intake_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, byte count and dead-letter rate per hour."""
    monitor = IntakeMonitor(Lake.fresh(spark))
    monitor.run(extracts.message_feed(spark, data_dir), BACKFILL_SETTINGS)
    return monitor.read()


def stream_denial_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's denial rate over sliding three-day windows, with surges flagged."""
    monitor = DenialMonitor(Lake.fresh(spark))
    monitor.run(extracts.bronze_feed(data_dir), BACKFILL_SETTINGS)
    return monitor.read()


def stream_overdue_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions that received no response within 30 days."""
    monitor = OverdueMonitor(Lake.fresh(spark))
    monitor.run(extracts.bronze_feed(data_dir), BACKFILL_SETTINGS)
    return monitor.read()


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into typed claim fields, all null if the body is not a JSON object."""
    messages_df = _read_messages(spark, data_dir)
    decoded_df = decode_json(messages_df, F.col("body").cast("string"), EVENT_SCHEMA)
    return decoded_df.select("message_id", *EVENT_FIELDS, "enqueued_at")


def bronze_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that ingestion would accept, without writing anything."""
    accepted_df = route_messages(_read_messages(spark, data_dir)).where(is_accepted())
    return accepted_df.select(
        *EVENT_FIELDS, "enqueued_at", F.lit(SOURCE).alias("_source")
    )


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that ingestion would reject, without writing anything."""
    rejected_df = route_messages(_read_messages(spark, data_dir)).where(~is_accepted())
    return rejected_df.select("raw_body", "enqueued_at", "_failure_reason")


def audit_columns(
    spark: SparkSession, data_dir: str, ingested_at: datetime = datetime(2025, 5, 15)
) -> DataFrame:
    """Return the audit columns that accepted messages would get if ingested at `ingested_at`."""
    accepted_df = route_messages(_read_messages(spark, data_dir)).where(is_accepted())
    audited_df = with_audit_columns(accepted_df, instant(ingested_at), SOURCE)
    return audited_df.select(
        "message_id", "enqueued_at", "_ingested_at", "ingest_date", "_source"
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.repartition_if_small(extracts.messages(spark, data_dir))


def _ingest_into_new_lake(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> Lake:
    lake = Lake.fresh(spark)
    run_ingest(
        extracts.message_feed(spark, data_dir),
        lake,
        replace(BACKFILL_SETTINGS, strict=strict),
    )
    return lake


def _prepare_replay(events_df: DataFrame) -> tuple[FolderFeed, IngestSettings]:
    """Publish `events_df` to a feed and return it with settings that read it in several batches."""
    feed = extracts.create_replay_feed(events_df)
    feed.publish(events_df)
    batch_limit = feed.batch_limit(events_df.sparkSession, REPLAY_BATCHES)
    return feed, replace(BACKFILL_SETTINGS, events_per_batch=batch_limit)
