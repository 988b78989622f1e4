"""Ingest job that writes each message exactly once to Bronze or the dead-letter table.

By default, one streaming query writes both tables. Each message is read and parsed once, the two
sinks share a checkpoint, and a failure in either stops both. Alternatively, each table can be
written by a separate job with its own trigger interval.
"""

import logging
import uuid
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtide import claims
from claimtide.functions.calendar import utc_date
from claimtide.lake import Lake
from claimtide.operators.decode import MISTYPED_FIELDS, decode_json
from claimtide.operators.rules import violates_any_rule
from claimtide.session import cached, run_concurrently
from claimtide.sources import files
from claimtide.sources.feeds import Feed
from claimtide.sources.tables import Table
from claimtide.streaming.consumer import StreamSettings, consume

log = logging.getLogger(__name__)

# The default `_source` label and the two `_failure_reason` values.
SOURCE = "event_hubs"
MISSING_ID_REASON = "schema_validation_failure"
MISTYPED_FIELD_REASON = "mistyped_field"
OUTPUTS = ("bronze", "dead_letters")


@dataclass(frozen=True, kw_only=True)
class IngestSettings(StreamSettings):
    """Settings for the ingest job.

    `from_latest` makes a new consumer skip the backlog; restarts always resume from the checkpoint.
    `strict` dead-letters a message with a mistyped field instead of storing the field as null.
    `dead_letter_interval` is the trigger interval of a job that writes only the dead letters.
    """

    from_latest: bool = False
    strict: bool = False
    source: str = SOURCE
    dead_letter_interval: str = "5 minutes"


def run_ingest(
    feed: Feed,
    lake: Lake,
    settings: IngestSettings = IngestSettings(),
    only: str | None = None,
) -> None:
    """Stream `feed` into the lake's Bronze and dead-letter tables, or `only` one of the `OUTPUTS`.

    The combined job and the two single-sink jobs each have their own checkpoint, so a lake must
    use either the combined job or the single-sink jobs.
    """
    job_name = f"ingest_{only}" if only else "ingest"
    conflicting_jobs = (
        ["ingest"] if only else [f"ingest_{output}" for output in OUTPUTS]
    )
    if any(lake.journal(other_job).size() for other_job in conflicting_jobs):
        raise ValueError(
            "Feeding a lake both jointly and by single outputs would repeat messages"
        )
    if only and (only not in OUTPUTS or settings.from_latest):
        raise ValueError(
            f"A single output is one of {OUTPUTS} and reads the feed from its start"
        )
    if only == "dead_letters" and settings.trigger_interval:
        settings = replace(settings, trigger_interval=settings.dead_letter_interval)

    consumer_id = _register_consumer(job_name, feed, lake, settings.from_latest)
    messages_df = feed.open(lake.spark, settings.events_per_batch, settings.from_latest)
    # In a stream, current_timestamp() is the checkpointed batch time, so it is stable on retry.
    routed_df = with_audit_columns(
        route_messages(messages_df, lake.event_schema, settings.strict),
        F.current_timestamp(),
        settings.source,
    )
    if only:
        routed_df = _select_sink_columns(getattr(lake, only), routed_df)
    # Skip caching for bounded batches (already cached or staged) and single sinks (read once).
    maybe_cached = (
        nullcontext if only or settings.events_per_batch is not None else cached
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_name = f"{consumer_id}-{batch_id}"
        outputs = [only] if only else OUTPUTS
        with maybe_cached(batch.withColumn("ingest_batch", F.lit(batch_name))) as rows:
            if (first_row := rows.select("ingest_date").first()) is None:
                return
            output_dfs = dict(
                zip(OUTPUTS, (rows.where(is_accepted()), rows.where(~is_accepted())))
            )
            writes = (
                partial(
                    _store, getattr(lake, o), output_dfs[o], first_row[0], batch_name
                )
                for o in outputs
            )
            counts = dict(
                zip(outputs, run_concurrently(lake.spark, *writes), strict=True)
            )
        log.info("Ingest batch %d: %s", batch_id, counts)

    consume(job_name, routed_df, write_batch, lake, settings)


def route_messages(
    messages_df: DataFrame,
    schema: StructType = claims.EVENT_SCHEMA,
    strict: bool = False,
) -> DataFrame:
    """Decode and validate each `body`. `_failure_reason` is null for accepted messages.

    Only dead letters retain their payload, as `raw_body`.
    """
    decoded_df = decode_json(messages_df, F.col("body").cast("string"), schema)
    reason = F.when(is_missing_required_id(), MISSING_ID_REASON)
    if strict:
        reason = reason.when(F.size(MISTYPED_FIELDS) > 0, MISTYPED_FIELD_REASON)
    rejected_body = F.when(~is_accepted(), F.col("body"))
    rejected_text = rejected_body.cast("string")
    return (
        decoded_df.withColumn("_failure_reason", reason)
        .withColumns(
            {
                MISTYPED_FIELDS: F.when(is_missing_required_id(), F.array()).otherwise(
                    F.col(MISTYPED_FIELDS)
                ),
                "raw_body": F.make_valid_utf8(rejected_text),
                "_raw_bytes": F.when(~F.is_valid_utf8(rejected_text), rejected_body),
            }
        )
        .drop("body")
    )


def is_missing_required_id() -> Column:
    """Return whether a decoded message is missing any required id."""
    return violates_any_rule(
        {name: F.col(name).isNull() for name in claims.IDENTITY_FIELDS}
    )


def is_accepted() -> Column:
    """Return whether a routed message belongs in Bronze."""
    return F.col("_failure_reason").isNull()


def with_audit_columns(rows: DataFrame, ingested_at: Column, source: str) -> DataFrame:
    """Add the ingestion timestamp, source and ingestion date columns."""
    return rows.withColumns(
        {
            "_ingested_at": ingested_at,
            "_source": F.lit(source),
            "ingest_date": utc_date(ingested_at),
        }
    )


def read_stored_messages(lake: Lake) -> DataFrame:
    """Union Bronze and the dead letters into one row per ingested message, with its `sink`."""
    bronze_df = lake.bronze.read_or_empty().withColumn("sink", F.lit("bronze"))
    dead_letters_df = lake.dead_letters.read_or_empty().withColumn(
        "sink", F.lit("dead_letter")
    )
    return bronze_df.unionByName(dead_letters_df, allowMissingColumns=True)


def daily_intake(lake: Lake) -> DataFrame:
    """Count stored messages per enqueue date, for reconciliation with the broker's counts."""
    return (
        read_stored_messages(lake)
        .groupBy(utc_date("enqueued_at").alias("enqueued_date"))
        .agg(
            F.count_if(is_accepted()).alias("accepted"),
            F.count_if(~is_accepted()).alias("dead_letters"),
        )
    )


def _select_sink_columns(table: Table, routed_df: DataFrame) -> DataFrame:
    """Prune columns that only the other sink needs, to avoid converting them. Keeps all rows."""
    required_columns = {*table.schema.names, "_failure_reason"}
    df = routed_df.withColumn(
        MISTYPED_FIELDS, F.when(~is_accepted(), F.col(MISTYPED_FIELDS))
    )
    return df.select(*(name for name in routed_df.columns if name in required_columns))


def _store(table: Table, rows: DataFrame, day: date, batch: str) -> int:
    """Write a batch to its partition and return the row count.

    Skips the write if an earlier attempt completed it, because readers may be using those files.
    """
    partition_path = f"{table.path}/ingest_date={day}/ingest_batch={batch}"
    if not files.exists(table.spark, partition_path):
        return table.overwrite_one_partition(rows)
    if table.read_folders([partition_path]).count() != (row_count := rows.count()):
        table.replace(rows, [(str(day), batch)])
    return row_count


def _register_consumer(job_name: str, feed: Feed, lake: Lake, from_latest: bool) -> str:
    """Initialize the starting offsets if the consumer is new, and return the consumer id.

    Every consumer numbers its batches from zero, so the id prevents collisions between consumers
    that write to the same tables.
    """
    journal = lake.journal(job_name)
    if not journal.size():
        lake.bronze.create()
        lake.dead_letters.create()
        if from_latest:
            # A no-op sink advances the checkpoint without reading any data.
            backlog_df = feed.open(lake.spark, None, from_latest)
            run_once_settings = StreamSettings(
                trigger_interval=None, events_per_batch=None
            )
            consume(job_name, backlog_df, lambda *_: None, lake, run_once_settings)
        journal.append(consumer=uuid.uuid4().hex[:12])
    return journal.latest()["consumer"]
