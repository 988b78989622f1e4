"""Streaming monitors for feed health, denial rate spikes and overdue claims.

Claim events can arrive months late and must still be counted, so these streams use no watermark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from claimtide.claims import (
    COUNT,
    IDENTITY_FIELDS,
    TEXT,
    TIME,
    has_status,
    build_schema,
)
from claimtide.functions.calendar import MICROS_PER_HOUR
from claimtide.lake import Lake
from claimtide.operators.decode import decode_json
from claimtide.operators.sequences import Sequences, running_min
from claimtide.session import cached
from claimtide.sources.feeds import Feed
from claimtide.streaming.consumer import StreamSettings, consume
from claimtide.streaming.ingest import is_missing_required_id
from claimtide.streaming.state import CompactedBatchLog, LiveTable, deduplicate_stream

_RESPONSE_STATUSES = ("paid", "denied", "voided")
_WINDOW_SCHEMA = build_schema(window_start=TIME, window_end=TIME)


class IntakeMonitor:
    """Tracks message, byte and dead-letter counts in hourly windows of enqueue time."""

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        metrics_schema = build_schema(
            *_WINDOW_SCHEMA,
            message_count=COUNT,
            dead_letters=COUNT,
            total_bytes=COUNT,
            max_bytes=COUNT,
        )
        self._hours = LiveTable(
            lake, f"{lake.gold_path}/intake_windows", metrics_schema
        )

    def run(
        self, message_feed: Feed, settings: StreamSettings = StreamSettings()
    ) -> None:
        """Update the stored metrics after every batch of raw messages."""
        stream_df = message_feed.open(self._lake.spark, settings.events_per_batch)
        id_schema = build_schema(**dict.fromkeys(IDENTITY_FIELDS, TEXT))
        body_size = F.coalesce(F.octet_length("body"), F.lit(0)).cast(COUNT)
        hourly_df = (
            decode_json(stream_df, F.col("body").cast("string"), id_schema)
            .groupBy(F.window("enqueued_at", "1 hour"))
            .agg(
                F.count("*").alias("message_count"),
                F.count_if(is_missing_required_id()).alias("dead_letters"),
                F.sum(body_size).alias("total_bytes"),
                F.max(body_size).alias("max_bytes"),
            )
            .withColumns(_window_bounds())
        )
        consume(
            "intake_windows",
            hourly_df,
            self._hours.write,
            self._lake,
            settings,
            "complete",
        )

    def read(self) -> DataFrame:
        """Return one row per hourly window that has messages."""
        rate = (F.col("dead_letters") / F.col("message_count")).alias(
            "dead_letter_rate"
        )
        return self._hours.read().select(
            *_WINDOW_SCHEMA.names,
            "message_count",
            "dead_letters",
            rate,
            "total_bytes",
            "max_bytes",
        )


class DenialMonitor:
    """Tracks denial rates per payer in sliding windows of `window_days`, one per UTC midnight.

    `alert` is set when a window has at least `min_decisions` and its rate reaches `alert_rate`.
    """

    def __init__(
        self,
        lake: Lake,
        window_days: int = 3,
        min_decisions: int = 20,
        alert_rate: float = 0.3,
    ) -> None:
        self._lake, self._window_days = lake, window_days
        self._min_decisions = min_decisions
        self._alert_rate = alert_rate
        self._keys = build_schema(payer_id=TEXT, window_start=TIME, window_end=TIME)
        counts_schema = build_schema(
            *self._keys, decision_count=COUNT, denied_count=COUNT
        )
        self._windows = LiveTable(
            lake, f"{lake.gold_path}/denial_windows", counts_schema
        )

    def run(
        self, event_feed: Feed, settings: StreamSettings = StreamSettings()
    ) -> None:
        """Deduplicate and count the decisions in a Bronze feed as they arrive."""
        key_columns = ["claim_id", "payer_id", "received_at", "status"]
        stream_df = event_feed.open(self._lake.spark, settings.events_per_batch)
        decisions_df = deduplicate_stream(
            stream_df.where(has_status("paid", "denied")).dropna(subset=key_columns),
            key_columns,
        )
        consume(
            "denial_windows",
            decisions_df,
            self._write_batch,
            self._lake,
            settings,
            "update",
        )

    def read(self) -> DataFrame:
        """Return one row per payer and window that has decisions."""
        decision_count = F.col("decision_count")
        rate = F.col("denied_count") / decision_count
        alert = (decision_count >= self._min_decisions) & (rate >= self._alert_rate)
        return self._windows.read().withColumns({"denial_rate": rate, "alert": alert})

    def _write_batch(self, decisions_df: DataFrame, batch_id: int) -> None:
        increments_df = decisions_df.select(
            "payer_id",
            F.window("received_at", f"{self._window_days} days", "1 day"),
            F.lit(1).cast(COUNT).alias("decision_count"),
            has_status("denied").cast(COUNT).alias("denied_count"),
        )
        self._windows.add(
            increments_df.withColumns(_window_bounds()), self._keys.names, batch_id
        )


class OverdueMonitor:
    """Tracks submissions that received no response within `due_hours`.

    Each batch drops submissions with a timely response in the same batch and logs the rest, without
    reading earlier batches. Responses are logged too, as they can arrive before or after their
    submission. Events are matched across batches when the log is compacted or read.
    """

    def __init__(self, lake: Lake, due_hours: int = 720) -> None:
        self._lake, self._due_hours = lake, due_hours
        event_schema = build_schema(
            claim_id=TEXT, received_at=TIME, is_answer=BooleanType()
        )
        log_path = f"{lake.progress_path}/overdue_claims/steps"
        self._steps = CompactedBatchLog(lake, log_path, event_schema, self._unsettled)

    def run(
        self, event_feed: Feed, settings: StreamSettings = StreamSettings()
    ) -> None:
        """Match submissions to responses in a Bronze feed."""
        # Events that are neither submissions nor responses still advance event time.
        is_response = F.when(
            has_status("submitted", *_RESPONSE_STATUSES),
            has_status(*_RESPONSE_STATUSES),
        )
        stream_df = event_feed.open(self._lake.spark, settings.events_per_batch)
        events_df = stream_df.where(F.col("received_at").isNotNull()).select(
            "claim_id", "received_at", is_response.alias("is_answer")
        )
        consume("overdue_claims", events_df, self._write_batch, self._lake, settings)

    def read(self) -> DataFrame:
        """Return submissions whose response deadline was missed, as of the latest `received_at`."""
        events_df = self._steps.read()
        max_event_time = events_df.select(F.max("received_at")).scalar()
        return (
            self._matched(events_df)
            .where(F.col("is_open") & (F.col("due_at") < max_event_time))
            .select(
                "claim_id",
                F.col("received_at").alias("submitted_at"),
                "due_at",
                "answered_at",
            )
        )

    def _write_batch(self, events_df: DataFrame, batch_id: int) -> None:
        with cached(events_df.distinct()) as distinct_df:
            self._steps.write(self._unsettled(distinct_df), batch_id)

    def _unsettled(self, events_df: DataFrame) -> DataFrame:
        """Compact events to responses, open submissions and a row with the latest event time."""
        retained_df = self._matched(events_df).where(
            F.col("is_answer") | F.col("is_open")
        )
        max_time_df = events_df.select(F.max("received_at").alias("received_at"))
        return retained_df.select(*events_df.columns).unionByName(
            max_time_df, allowMissingColumns=True
        )

    def _matched(self, events_df: DataFrame) -> DataFrame:
        """Return distinct submissions and responses with `due_at`, `answered_at` and `is_open`."""
        is_response = F.col("is_answer")
        answered_at = F.col("answered_at")
        history_df = events_df.where(is_response.isNotNull()).distinct()
        # In descending time order, the running minimum gives each submission's next response time.
        latest_first = [-F.unix_micros("received_at"), ~is_response]
        matched = Sequences.of(history_df, ["claim_id"], latest_first).scan(
            answered_at=running_min(F.when(is_response, F.col("received_at")))
        )
        due_at = F.timestamp_micros(
            F.unix_micros("received_at") + self._due_hours * MICROS_PER_HOUR
        )
        is_open = ~is_response & (answered_at.isNull() | (answered_at > due_at))
        return matched.rows.withColumns({"due_at": due_at, "is_open": is_open})


def _window_bounds() -> dict[str, Column]:
    return {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
