"""The refine job: upsert Bronze events into Silver, one row per claim, and quarantine invalid ones.

Deduplication runs before validation. An invalid amendment therefore supersedes older versions in
the same run, which prevents a stale version from being loaded as the claim's current state.
"""

import logging
from dataclasses import asdict, astuple, dataclass
from datetime import UTC, date, datetime
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide import claims
from claimtide.functions.calendar import instant, load_timestamp
from claimtide.lake import Lake
from claimtide.operators.rules import violates_any_rule, split_by_rules
from claimtide.operators.versions import VersionOrder, first_per_group
from claimtide.session import cached, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefineReport:
    """Run metrics: claims inserted and replaced in Silver, and versions newly quarantined."""

    inserted: int = 0
    replaced: int = 0
    new_rejects: int = 0

    def __add__(self, other: "RefineReport") -> "RefineReport":
        return RefineReport(*map(add, astuple(self), astuple(other)))


@dataclass(frozen=True)
class Bookmark:
    """The `_ingested_at` high-water mark for each of Bronze's two writers, in epoch microseconds.

    Each writer's rows become visible in timestamp order, but there is no ordering across writers.
    """

    stream: int | None = None
    replay: int | None = None

    def is_ahead(self) -> Column:
        """Return a predicate matching events ingested after the bookmark."""

        def is_after(micros: int | None) -> Column:
            if micros is None:
                return F.lit(True)
            return F.col("_ingested_at") > F.timestamp_micros(F.lit(micros))

        return (~_is_replayed() & is_after(self.stream)) | (
            _is_replayed() & is_after(self.replay)
        )

    def past(self, events_df: DataFrame) -> "Bookmark":
        """Return a new bookmark advanced past `events_df`."""

        def get_high_water_mark(
            writer_filter: Column, previous_micros: int | None
        ) -> Column:
            latest_micros = F.max(F.when(writer_filter, F.unix_micros("_ingested_at")))
            return F.coalesce(latest_micros, F.lit(previous_micros))

        high_water_marks = get_high_water_mark(
            ~_is_replayed(), self.stream
        ), get_high_water_mark(_is_replayed(), self.replay)
        return Bookmark(
            *events_df.where(self.is_ahead()).agg(*high_water_marks).first()
        )

    def open_days(self, lake: Lake) -> DataFrame:
        """Read Bronze partitions that may have new rows, from each writer's bookmark date on."""
        stream_date, replay_date = (
            (
                None
                if micros is None
                else datetime.fromtimestamp(micros // 1_000_000, UTC).date()
            )
            for micros in astuple(self)
        )
        earlier_replays_df = lake.replays_between(
            replay_date or date.min, stream_date or date.min
        )
        return lake.bronze_since(stream_date).union(earlier_replays_df)


def run_refine(lake: Lake, incremental: bool = False) -> RefineReport:
    """Refine the lake's Bronze table, either in full or incrementally since the last run."""
    if not incremental:
        return refine(lake.bronze.read(), lake)
    committed = Bookmark(**lake.journal("refine").latest().get("done", {}))
    return refine_new_events(committed.open_days(lake), lake)


def refine(
    events_df: DataFrame, lake: Lake, loaded_at: datetime | None = None
) -> RefineReport:
    """Upsert the latest version of each claim into Silver if it is valid, otherwise quarantine it.

    Silver is created on the first run. Reruns are idempotent, even after an interrupted run.
    """
    load_time = load_timestamp(loaded_at)
    null_id_df = events_df.where(F.col("claim_id").isNull())
    with cached(claims.get_latest_events(events_df)) as latest_df:
        valid_df, rejected_df = cleanse_and_validate(
            latest_df.withColumn("_silver_loaded_at", load_time)
        )
        _, rejected_null_id_df = cleanse_and_validate(
            null_id_df.withColumn("_silver_loaded_at", load_time)
        )
        return merge_and_quarantine(
            valid_df,
            rejected_df.unionByName(rejected_null_id_df),
            lake,
            claims.MERGE_ORDER,
        )


def refine_new_events(
    events_df: DataFrame,
    lake: Lake,
    before: datetime | None = None,
    loaded_at: datetime | None = None,
) -> RefineReport:
    """Refine the events ingested since the last completed run, and earlier than `before` if given.

    The bookmark tracks the last `_ingested_at` read rather than wall-clock time, so an in-flight
    ingest batch is picked up by the next run. Each run journals its planned range before starting.
    If it is interrupted, the next run first retries that exact range, so a failure never changes
    which versions are deduplicated together.
    """
    journal = lake.journal("refine")
    report = RefineReport()
    checkpoint = journal.latest()
    committed = Bookmark(**checkpoint.get("done", {}))

    def refine_range(start: Bookmark, end: Bookmark) -> RefineReport:
        range_report = refine(
            events_df.where(start.is_ahead() & ~end.is_ahead()), lake, loaded_at
        )
        journal.append(done=asdict(end))
        return range_report

    if "planned" in checkpoint:
        pending = Bookmark(**checkpoint["planned"])
        report = refine_range(committed, pending)
        committed = pending
    eligible_df = (
        events_df
        if before is None
        else events_df.where(F.col("_ingested_at") < instant(before))
    )
    planned = committed.past(eligible_df)
    if planned == committed:
        lake.silver.create()
        return report
    journal.append(done=asdict(committed), planned=asdict(planned))
    return report + refine_range(committed, planned)


def release(
    lake: Lake,
    max_amount: float,
    allow_zero: bool = False,
    loaded_at: datetime | None = None,
) -> RefineReport:
    """Upsert into Silver each claim's latest quarantined version that is valid under these limits.

    As in any upsert, the version must be newer than the stored one, so a release is idempotent.
    The quarantine table retains all its rows and their original failure reasons for auditing.
    """
    rules = claims.validation_rules(max_amount, allow_zero)
    valid_df = lake.quarantine.read().where(~violates_any_rule(rules))
    tie_breakers = (
        claims.RAW_CODE_COLUMNS.get(name, name)
        for name in claims.EVENT_ORDER.tie_breakers
    )
    order = VersionOrder("received_at", tuple(tie_breakers))
    latest_df = first_per_group(valid_df, ["claim_id"], order.best_first())
    with cached(
        latest_df.withColumn("_silver_loaded_at", load_timestamp(loaded_at))
    ) as updates_df:
        merge_result = lake.silver_by_claim.upsert(updates_df, claims.MERGE_ORDER)
    log.info("Released from quarantine: %s", merge_result)
    return RefineReport(merge_result.inserted, merge_result.replaced)


def cleanse_and_validate(events_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleanse events and split them into valid rows and rejected rows with `_failure_reasons`.

    Rejected rows also keep `_raw_claim_type`, so the original input is fully preserved.
    """
    cleansed_df = claims.cleanse(
        events_df.withColumn("_raw_claim_type", F.col("claim_type"))
    )
    valid_df, rejected_df = split_by_rules(
        cleansed_df, claims.validation_rules(), "_failure_reasons"
    )
    return valid_df.drop("_raw_claim_type"), rejected_df


def merge_and_quarantine(
    valid_df: DataFrame, rejected_df: DataFrame, lake: Lake, order: VersionOrder
) -> RefineReport:
    """Upsert one valid row per claim into Silver and append new rejected rows to quarantine."""
    merge_result, new_reject_count = run_concurrently(
        lake.spark,
        lambda: lake.silver_by_claim.upsert(valid_df, order),
        lambda: _quarantine(rejected_df, lake),
    )
    report = RefineReport(
        merge_result.inserted, merge_result.replaced, new_reject_count
    )
    log.log(
        logging.WARNING if new_reject_count else logging.INFO, "Refined: %s", report
    )
    return report


def _quarantine(rejected_df: DataFrame, lake: Lake) -> int:
    """Append the rejected rows that are not already quarantined and return their count.

    Duplicates share an `enqueued_at`, so the lookup skips files outside the batch's time range.
    """
    raw_columns = {**claims.RAW_CODE_COLUMNS, "claim_type": "_raw_claim_type"}
    dedup_keys = [
        raw_columns.get(name, name) for name in (*claims.EVENT_FIELDS, "enqueued_at")
    ]
    if not lake.quarantine.exists():
        return lake.quarantine.append_new(rejected_df, dedup_keys)
    enqueued_at = F.col("enqueued_at")
    bounds = rejected_df.agg(
        F.unix_micros(F.min(enqueued_at)), F.unix_micros(F.max(enqueued_at))
    ).first()
    in_range = enqueued_at.between(
        *(F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds)
    )
    return lake.quarantine.append_new(
        rejected_df, dedup_keys, among=in_range | enqueued_at.isNull()
    )


def _is_replayed() -> Column:
    return F.col("_source").startswith(f"{claims.REPLAY}:")
