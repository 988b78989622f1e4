"""Dry-run audit reports for the Bronze-to-Silver merge. No tables are written."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide import claims
from claimtide.functions.calendar import month_number, month_start, utc_date, utc_month
from claimtide.functions.money import cents, sum_cents, sum_dollars, to_dollars
from claimtide.operators.rules import failure_reasons
from claimtide.operators.versions import STORED_COLUMN, first_per_group, with_stored_row
from claimtide.session import materialize

_OUTCOME_BY_ACTION = {
    "quarantine": "quarantined",
    "insert": "inserted",
    "update": "updated",
    "ignore": "stale",
}


def silver_change_feed(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each incoming claim's merge `action` and its Silver values before and after refine."""
    tracked_columns = {
        "status": "status",
        "amount": "claim_amount",
        "month": "claim_month",
    }
    change_columns = []
    for label, name in tracked_columns.items():
        old = F.col(STORED_COLUMN)[name]
        new = F.when(_is_upsert(), F.col(name)).otherwise(old)
        change_columns += [old.alias(f"old_{label}"), new.alias(f"new_{label}")]
    actions = _classify_merge_actions(bronze, silver, *tracked_columns.values())
    return actions.select("claim_id", "action", *change_columns)


def layer_reconciliation(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile Bronze row counts and amounts by merge `outcome`, per ingest date and payer.

    A claim's latest row is inserted, updated, stale or quarantined. Other rows received at the same
    time are duplicates, and the rest are superseded. Only amounts in the valid range are summed.
    """
    group_keys = ["ingest_date", "payer_id"]
    events = bronze.withColumns(
        {
            "ingest_date": utc_date("_ingested_at"),
            "version": F.struct("claim_id", "received_at"),
            "cents": F.zeroifnull(cents(claims.valid_amount())),
        }
    )
    latest_events = materialize(
        _classify_merge_actions(events, silver)
        .replace(_OUTCOME_BY_ACTION, subset=["action"])
        .select("version", *group_keys, "action", "cents")
    )
    duplicate_outcome = F.lit("duplicate").alias("outcome")
    # Pre-aggregate duplicates and join on the version to avoid skew from claims with many events.
    totals = (
        events.groupBy("version", *group_keys)
        .agg(F.count("*").alias("rows"), F.sum("cents").alias("cents"))
        .join(latest_events.select("version", duplicate_outcome), "version", "left")
        .select(*group_keys, "outcome", "rows", "cents")
        .fillna({"outcome": "superseded"})
    )
    # The latest rows were counted as duplicates above; reassign them to their actual outcome.
    return (
        totals.union(
            latest_events.select(
                *group_keys, duplicate_outcome, F.lit(-1), -F.col("cents")
            )
        )
        .union(latest_events.select(*group_keys, "action", F.lit(1), "cents"))
        .groupBy(*group_keys, "outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            to_dollars(F.sum("cents")).alias("total_amount"),
        )
        .where(F.col("row_count") > 0)
    )


def gold_restatement(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Report how late-arriving claims and amendments restate monthly counts and spend per payer."""
    group_keys = ["payer_id", "claim_month"]
    old = F.col(STORED_COLUMN)
    new = F.struct("received_at", *group_keys, "claim_amount")
    key_changed = F.struct(*group_keys) != F.struct(
        *(old[name].alias(name) for name in group_keys)
    )
    changes = (
        _classify_merge_actions(bronze, silver, *group_keys, "claim_amount")
        .where(_is_upsert())
        .select(
            "action",
            (old.isNotNull() & key_changed).alias("moved"),
            F.stack(F.lit(2), F.lit("new"), new, F.lit("replaced"), old).alias(
                "side", "claim"
            ),
        )
        .where(F.col("claim").isNotNull())
        .select("action", "moved", "side", "claim.*")
    )
    baseline = silver.select(*group_keys, "claim_amount", F.lit("before").alias("side"))
    is_baseline, is_new, is_old = (
        F.col("side") == side for side in ("before", "new", "replaced")
    )
    sign = F.when(is_old, -1).otherwise(1)
    return (
        baseline.unionByName(changes, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.count_if(is_baseline).alias("claims_before"),
            F.count_if(F.col("action") == "insert").alias("claims_added"),
            F.count_if(is_new & F.col("moved")).alias("claims_moved_in"),
            F.count_if(is_old & F.col("moved")).alias("claims_moved_out"),
            F.sum(sign).alias("claims_after"),
            sum_dollars(F.when(is_baseline, F.col("claim_amount"))).alias(
                "amount_before"
            ),
            sum_dollars(sign * F.col("claim_amount")).alias("amount_after"),
        )
    )


def hidden_valid_versions(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Find claims whose latest event is invalid and supersedes a valid one.

    `silver_state` compares Silver with the latest valid event: missing, behind or current.
    """
    order_by = claims.EVENT_ORDER.best_first()
    latest_invalid = first_per_group(
        bronze.where(~claims.is_valid()), ["claim_id"], order_by
    )
    latest_valid = first_per_group(
        bronze.where(claims.is_valid()), ["claim_id"], order_by
    ).select("claim_id", F.struct(*claims.EVENT_ORDER.columns).alias("valid"))
    superseded_valid = (
        latest_invalid.join(latest_valid, "claim_id")
        .where(claims.EVENT_ORDER.beats(F.col("valid")))
        .select(
            "claim_id", F.col("received_at").alias("rejected_received_at"), "valid.*"
        )
    )
    silver_state = (
        F.when(F.col(STORED_COLUMN).isNull(), "missing")
        .when(claims.MERGE_ORDER.beats(F.col(STORED_COLUMN)), "behind")
        .otherwise("current")
    )
    return with_stored_row(
        superseded_valid, silver, "claim_id", ["received_at"]
    ).select(
        "claim_id",
        "rejected_received_at",
        F.col("received_at").alias("valid_received_at"),
        F.col("claim_amount").alias("valid_amount"),
        F.col("status").alias("valid_status"),
        silver_state.alias("silver_state"),
    )


def rejection_report(bronze: DataFrame) -> DataFrame:
    """Count invalid events, affected claims and claims repaired later, per payer and reason."""
    reason = F.explode(failure_reasons(claims.validation_rules())).alias("reason")
    failures = (
        bronze.where(~claims.is_valid())
        .select("payer_id", "claim_id", "enqueued_at", reason)
        .groupBy("payer_id", "reason", "claim_id")
        .agg(F.count("*").alias("rows"), F.max("enqueued_at").alias("last_failure"))
    )
    latest_valid = (
        bronze.where(claims.is_valid())
        .groupBy("claim_id")
        .agg(F.max("enqueued_at").alias("last_valid"))
    )
    return (
        failures.join(latest_valid, "claim_id", "left")
        .groupBy("payer_id", "reason")
        .agg(
            F.sum("rows").alias("failed_rows"),
            F.count("*").alias("failed_claims"),
            F.count_if(F.col("last_valid") > F.col("last_failure")).alias(
                "repaired_claims"
            ),
        )
    )


def claims_as_of(bronze: DataFrame) -> DataFrame:
    """Compute point-in-time payer totals, as if a full refine ran at the end of each ingest month.

    A claim's latest event in an ingest month applies until the month in which it is superseded.
    Totals are pre-aggregated per validity period to avoid exploding each event per month end.
    """
    events = bronze.withColumn("month", month_number("_ingested_at"))
    order_by = claims.EVENT_ORDER.best_first()
    window = Window.partitionBy("claim_id").orderBy(*order_by)
    newer_events_window = window.rowsBetween(Window.unboundedPreceding, -1)
    periods = (
        first_per_group(events, ["claim_id", "month"], order_by)
        .withColumn("until", F.min("month").over(newer_events_window))
        .where(claims.is_valid())
        .groupBy("payer_id", "month", "until")
        .agg(
            F.count("*").alias("claims"),
            sum_cents("claim_amount").alias("cents"),
            F.count_if(claims.has_status("denied")).alias("denied"),
            F.count_if(claims.has_status("submitted")).alias("pending"),
        )
    )
    cutoff = F.col("ended")
    return (
        periods.withColumn("months", events.select(F.collect_set("month")).scalar())
        .withColumn("ended", F.explode("months"))
        .where(
            (cutoff >= F.col("month"))
            & (F.col("until").isNull() | (cutoff < F.col("until")))
        )
        .groupBy(month_start(cutoff + 1).alias("as_of"), "payer_id")
        .agg(
            F.sum("claims").alias("claim_count"),
            to_dollars(F.sum("cents")).alias("total_amount"),
            F.sum("denied").alias("denied_count"),
            F.sum("pending").alias("pending_count"),
        )
    )


def _classify_merge_actions(
    bronze: DataFrame, silver: DataFrame, *stored_columns: str
) -> DataFrame:
    """Join each claim's latest event to its stored Silver row and add the merge `action`."""
    latest = claims.get_latest_events(bronze).withColumn(
        "claim_month", utc_month("service_date")
    )
    action = (
        F.when(~claims.is_valid(), "quarantine")
        .when(F.col(STORED_COLUMN).isNull(), "insert")
        .when(claims.MERGE_ORDER.beats(F.col(STORED_COLUMN)), "update")
        .otherwise("ignore")
    )
    joined = with_stored_row(
        latest, silver, "claim_id", ["received_at", *stored_columns]
    )
    return joined.withColumn("action", action)


def _is_upsert() -> Column:
    return F.col("action").isin("insert", "update")
