"""Streaming jobs that track each claim's current version despite late or duplicate events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide import claims
from claimtide.claims import COUNT, NUMBER, TEXT, TIME, build_schema
from claimtide.functions.calendar import utc_month
from claimtide.functions.money import cents, to_dollars
from claimtide.lake import Lake
from claimtide.operators.versions import VersionOrder, first_per_group
from claimtide.plans.refine import cleanse_and_validate, merge_and_quarantine
from claimtide.session import cached
from claimtide.sources.feeds import Feed
from claimtide.streaming.consumer import StreamSettings, consume
from claimtide.streaming.ingest import route_messages
from claimtide.streaming.state import (
    BatchLog,
    LiveTable,
    deduplicate_stream,
    track_max_per_key,
)

# Unlike a scheduled merge, a stream must not break ties by arrival order. Existing rows and
# incoming events are therefore ranked by the same total order.
_SILVER_ORDER = VersionOrder(
    "received_at",
    (
        "enqueued_at",
        "member_id",
        "payer_id",
        "provider_npi",
        "claim_type",
        "claim_amount",
        "service_date",
        "status",
        *claims.RAW_CODE_COLUMNS.values(),
        "_ingested_at",
        "_source",
    ),
)

_GROUP_SCHEMA = build_schema(payer_id=TEXT, claim_month=TIME)
_MEASURES_SCHEMA = build_schema(claim_count=COUNT, cents=NUMBER, denied_count=COUNT)
_CONTRIBUTION_SCHEMA = build_schema(payer=TEXT, month=COUNT, cents=NUMBER, denied=COUNT)


def run_silver_upsert(
    event_feed: Feed, lake: Lake, settings: StreamSettings = StreamSettings()
) -> None:
    """Upsert Bronze events into Silver as they arrive, instead of on a schedule.

    Each event is validated independently, so the result does not depend on batch boundaries.
    """
    stream_df = event_feed.open(lake.spark, settings.events_per_batch)

    def write_batch(batch: DataFrame, _: int) -> None:
        valid_df, rejected_df = cleanse_and_validate(batch)
        with cached(
            first_per_group(valid_df, ["claim_id"], _SILVER_ORDER.best_first())
        ) as latest_df:
            merge_and_quarantine(latest_df, rejected_df, lake, _SILVER_ORDER)

    timestamped_df = stream_df.withColumn("_silver_loaded_at", F.current_timestamp())
    consume("silver_upsert", timestamped_df, write_batch, lake, settings)


class EventDeduplicator:
    """Deduplicates claim events, dropping resent events and keeping amendments."""

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        self._log = BatchLog(
            lake, f"{lake.bronze_path.rstrip('/')}_distinct", claims.EVENT_SCHEMA
        )

    def run(
        self, event_feed: Feed, settings: StreamSettings = StreamSettings()
    ) -> None:
        """Append the first occurrence of each event in a Bronze feed."""
        stream_df = event_feed.open(self._lake.spark, settings.events_per_batch)
        distinct_df = deduplicate_stream(stream_df, claims.EVENT_FIELDS)
        consume(
            "distinct_events",
            distinct_df,
            self._log.write,
            self._lake,
            settings,
            "update",
        )

    def read(self) -> DataFrame:
        """Return the deduplicated events written so far."""
        return self._log.read()


class LiveTotals:
    """Maintains claim counts, spend and denials per payer and month directly from raw messages.

    Streaming state tracks each claim's current version. Each batch adds the new versions to the
    totals and retracts the ones they supersede, so it never reads other claims.
    """

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        totals_schema = build_schema(*_GROUP_SCHEMA, *_MEASURES_SCHEMA)
        self._totals = LiveTable(lake, f"{lake.gold_path}/live_totals", totals_schema)

    def run(
        self, message_feed: Feed, settings: StreamSettings = StreamSettings()
    ) -> None:
        """Update the stored totals after every batch of raw messages."""
        valid_df = route_messages(
            message_feed.open(self._lake.spark, settings.events_per_batch)
        ).where(claims.is_valid())
        changes_df = track_max_per_key(valid_df, F.col("claim_id"), _encode_version())
        consume(
            "live_totals", changes_df, self._write_batch, self._lake, settings, "update"
        )

    def read(self) -> DataFrame:
        """Return the current totals for groups with at least one claim."""
        return (
            self._totals.read()
            .where(F.col("claim_count") > 0)
            .withColumn("cents", to_dollars("cents"))
            .withColumnRenamed("cents", "total_claim_amount")
        )

    def _write_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        deltas = F.array(
            _signed_contribution(F.col("value"), 1),
            _signed_contribution(F.col("displaced"), -1),
        )
        self._totals.add(
            changes_df.select(F.inline(F.array_compact(deltas))),
            _GROUP_SCHEMA.names,
            batch_id,
        )


def _encode_version() -> Column:
    """Encode a version as a string: its sort key followed by its contribution to the totals.

    The maximum string is the current version: latest `received_at`, then earliest `enqueued_at`,
    then lowest `message_id`.
    """
    sort_key = (
        _to_sortable_string(F.unix_micros("received_at")),
        _to_sortable_string(F.bitwise_not(F.unix_micros("enqueued_at"))),
        _to_sortable_string(F.bitwise_not("message_id")),
    )
    contribution = F.struct(
        F.col("payer_id"),
        F.unix_micros(utc_month("service_date")),
        cents("claim_amount"),
        claims.has_status("denied"),
    )
    return F.concat_ws(
        " ", *sort_key, F.to_json(contribution.cast(_CONTRIBUTION_SCHEMA))
    )


def _to_sortable_string(number: Column) -> Column:
    """Encode a long as an order-preserving string, with nulls sorting first."""
    return F.coalesce(F.lpad(F.hex(number.bitwiseXOR(-(1 << 63))), 16, "0"), F.lit(""))


def _signed_contribution(version: Column, sign: int) -> Column:
    """Decode an `_encode_version` string into a signed delta for its group. Null stays null."""
    contribution = F.from_json(F.split(version, " ", 4)[3], _CONTRIBUTION_SCHEMA)
    group_key = contribution["payer"], F.timestamp_micros(contribution["month"])
    delta = F.struct(
        *group_key,
        F.lit(sign),
        contribution["cents"] * sign,
        contribution["denied"] * sign,
    )
    return F.when(
        version.isNotNull(), delta.cast(build_schema(*_GROUP_SCHEMA, *_MEASURES_SCHEMA))
    )
