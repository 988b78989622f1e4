"""Triage dead letters and replay the recoverable ones."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtide import claims
from claimtide.claims import REPLAY
from claimtide.functions import json
from claimtide.functions.calendar import load_timestamp
from claimtide.lake import Lake
from claimtide.operators.decode import decode_json
from claimtide.operators.skew import salted_lookup_join, prefilter_by_keys
from claimtide.operators.versions import first_per_group
from claimtide.session import materialize
from claimtide.streaming.ingest import (
    MISSING_ID_REASON,
    is_accepted,
    is_missing_required_id,
    route_messages,
    with_audit_columns,
)

log = logging.getLogger(__name__)

# Offsets reset when a topic is recreated, so the message key includes the enqueue time.
_MESSAGE_KEY = ["message_id", "enqueued_at"]


def triage(messages_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Return the failure `cause` for each message that is missing a required id.

    Two hints apply when only `member_id` is missing. `arrived_later` means the claim was accepted
    afterwards, so action may not be needed. `suggested_member_id` is the claim's member id if all
    of its events agree on one.
    """
    claim_id = F.col("claim_id")
    member_id = F.col("member_id")
    classified_df = materialize(
        route_messages(messages_df).select(
            *_MESSAGE_KEY,
            claim_id,
            member_id,
            F.when(~is_accepted(), _failure_cause()).alias("cause")
        )
    )
    dead_letters_df = classified_df.where(F.col("cause").isNotNull())
    accepted_df = classified_df.where(F.col("cause").isNull()).select(
        claim_id, member_id, "enqueued_at"
    )
    events_df = accepted_df.unionByName(
        bronze_df.select(claim_id, member_id), allowMissingColumns=True
    )
    claim_lookup_df = (
        prefilter_by_keys(events_df, dead_letters_df, "claim_id")
        .groupBy(claim_id)
        .agg(
            F.max("enqueued_at").alias("last_accepted"),
            F.when(F.min(member_id) == F.max(member_id), F.min(member_id)).alias(
                "suggested_member_id"
            ),
        )
    )
    arrived_later = F.coalesce(
        F.col("last_accepted") > F.col("enqueued_at"), F.lit(False)
    )
    return salted_lookup_join(dead_letters_df, claim_lookup_df, ["claim_id"]).select(
        "message_id",
        "cause",
        claim_id,
        arrived_later.alias("arrived_later"),
        "suggested_member_id",
    )


def run_replay(lake: Lake, replayed_at: datetime | None = None) -> int:
    """Idempotently append recoverable dead letters to Bronze and return the number added.

    Their `_source` is "replay:<repair>". The original dead letters are retained for auditing.
    """
    recovered_df = recover(lake.dead_letters.read(), lake.event_schema)
    events_df = with_audit_columns(
        recovered_df, load_timestamp(replayed_at), REPLAY
    ).withColumns(
        {
            "_source": F.concat_ws(":", "_source", "repair"),
            "ingest_batch": F.lit(REPLAY),
        }
    )
    replayed_count = lake.bronze.append_new(
        events_df, _MESSAGE_KEY, among=F.col("ingest_batch") == REPLAY
    )
    log.info("Replayed %d dead letters into Bronze", replayed_count)
    return replayed_count


def recover(
    dead_letters_df: DataFrame, schema: StructType = claims.EVENT_SCHEMA
) -> DataFrame:
    """Recover events from dead letters using the first `repair` that succeeds on its own.

    `array` unwraps a single-element array, `envelope` unwraps a single-key object, and `key_case`
    lowercases an object's keys. Bodies that are not valid JSON are not repaired.
    """
    candidates_df = dead_letters_df.where(
        F.col("_failure_reason") == MISSING_ID_REASON
    ).select(
        *_MESSAGE_KEY,
        _readable_body().alias("text"),
        json.members(_readable_body()).alias("members")
    )
    repairs = {
        "array": F.regexp_extract("text", r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z", 1),
        "envelope": F.when(
            F.size("members") == 1, json.member_json(F.get("members", 0))
        ),
        "key_case": _with_lower_case_keys(F.col("members")),
    }
    attempts_df = candidates_df.select(
        *_MESSAGE_KEY,
        F.posexplode(F.array(*repairs.values())).alias("attempt", "repaired")
    )
    events_df = decode_json(attempts_df, F.col("repaired"), schema).where(
        ~is_missing_required_id()
    )
    return first_per_group(events_df, _MESSAGE_KEY, ["attempt"]).select(
        *_MESSAGE_KEY,
        F.get(F.lit(list(repairs)), "attempt").alias("repair"),
        *schema.names
    )


def _readable_body() -> Column:
    return F.when(F.col("_raw_bytes").isNull(), F.col("raw_body"))


def _failure_cause() -> Column:
    missing_claim_id = F.col("claim_id").isNull()
    missing_member_id = F.col("member_id").isNull()
    return (
        F.when(F.coalesce("raw_body", F.lit("")) == "", "empty")
        .when(~json.is_well_formed(_readable_body()), "malformed")
        .when(~F.col("raw_body").rlike(r"\A\s*\{"), "not_object")
        .when(missing_claim_id & missing_member_id, "no_ids")
        .when(missing_claim_id, "no_claim_id")
        .otherwise("no_member_id")
    )


def _with_lower_case_keys(members: Column) -> Column:
    """Serialize a JSON object with lowercased keys, or return null if any keys collide."""
    keys = F.transform(members, lambda member: F.lower(json.member_key(member)))
    pairs = F.zip_with(
        keys,
        members,
        lambda key, m: F.concat_ws(":", json.quote(key), json.member_json(m)),
    )
    json_text = F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), json_text)
