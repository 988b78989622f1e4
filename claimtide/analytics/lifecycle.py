"""Claim lifecycle reports, built from Bronze because Silver does not retain version history.

A claim's versions are its events ordered by `received_at`. Events with a null `received_at` are
excluded, and events with the same timestamp are deduplicated using the refine step's tie-breakers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide import claims
from claimtide.claims import has_status
from claimtide.functions.calendar import hours_between, utc_date, utc_month
from claimtide.functions.money import sum_dollars
from claimtide.operators.quantiles import exact_quantiles
from claimtide.operators.sequences import Sequences, lead, position, lag, running_min
from claimtide.operators.versions import first_per_group
from claimtide.session import materialize

TRACKED_FIELDS = ("member_id", "payer_id", "claim_amount", "service_date", "status")
AMENDABLE_FIELDS = tuple(
    f for f in claims.EVENT_FIELDS if f not in ("claim_id", "received_at")
)


def claim_version_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each claim's tracked fields, with validity periods."""
    state = F.struct(*TRACKED_FIELDS)
    return (
        _get_claim_versions(bronze)
        .scan(state_before=lag(state))
        .where(~state.eqNullSafe(F.col("state_before")))
        .scan(version_number=position(), valid_to=lead(F.col("received_at")))
        .rows.select(
            "claim_id",
            "version_number",
            *TRACKED_FIELDS,
            F.col("received_at").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def amendment_changes(bronze: DataFrame) -> DataFrame:
    """Count amendments that change, fill in or clear a raw value, per payer and field."""
    pairs = (
        _get_claim_versions(bronze)
        .scan(before=lag(F.struct(*AMENDABLE_FIELDS)))
        .rows.where(F.col("before").isNotNull())
    )

    def count_changes(field: str) -> Column:
        old, new = F.col("before")[field], F.col(field)
        return F.struct(
            F.lit(field).alias("field_name"),
            F.count("*").alias("pair_count"),
            F.count_if(old != new).alias("changed"),
            F.count_if(old.isNull() & new.isNotNull()).alias("filled"),
            F.count_if(old.isNotNull() & new.isNull()).alias("cleared"),
        )

    counts = pairs.groupBy("payer_id").agg(
        F.array(*map(count_changes, AMENDABLE_FIELDS)).alias("fields")
    )
    return counts.select("payer_id", F.inline("fields"))


def status_transitions(bronze: DataFrame) -> DataFrame:
    """Count status transitions and compute the mean hours spent in the previous status."""
    status = F.col("status")
    transitions = (
        _get_claim_versions(bronze)
        .where(status.isNotNull())
        .scan(from_status=lag(status))
        .where(~status.eqNullSafe(F.col("from_status")))
        .scan(stay_began=lag(F.col("received_at")))
        .rows.where(F.col("from_status").isNotNull())
    )
    count = F.col("transition_count")
    share = count / F.sum(count).over(Window.partitionBy("from_status"))
    return (
        transitions.groupBy("from_status", status.alias("to_status"))
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("claim_id").alias("claim_count"),
            F.avg(hours_between("stay_began", "received_at")).alias("mean_hours"),
        )
        .withColumn("share", share)
        .select("from_status", "to_status", count, "claim_count", "share", "mean_hours")
    )


def adjudication_turnaround(bronze: DataFrame) -> DataFrame:
    """Summarise hours from first submission to first decision, per payer and submission month."""
    is_decision = F.col("is_decision")
    events = (
        bronze.where(
            F.col("received_at").isNotNull() & has_status("submitted", "paid", "denied")
        )
        .groupBy(
            "claim_id", "received_at", has_status("paid", "denied").alias("is_decision")
        )
        .agg(F.min("payer_id").alias("payer_id"))
    )
    submission = F.when(~is_decision, F.struct("received_at", "payer_id"))
    submitted_at = F.col("submission.received_at")
    cohort = F.struct(
        "submission.payer_id", utc_month(submitted_at).alias("submitted_month")
    )
    turnarounds = materialize(
        Sequences.of(events, ["claim_id"], ["received_at", "is_decision"])
        .scan(submission=running_min(submission))
        .rows.where(F.col("submission").isNotNull())
        .groupBy("claim_id", "submission")
        .agg(F.min(F.when(is_decision, F.col("received_at"))).alias("decided_at"))
        .select(
            cohort.alias("cohort"),
            hours_between(submitted_at, "decided_at").alias("hours"),
        )
    )
    quantiles = {"median_hours": 0.5, "p95_hours": 0.95}
    return (
        turnarounds.groupBy("cohort")
        .agg(
            F.count("*").alias("submitted_claims"),
            F.count("hours").alias("decided_claims"),
            F.avg("hours").alias("mean_hours"),
        )
        .join(
            exact_quantiles(turnarounds, ["cohort"], "hours", quantiles),
            "cohort",
            "left",
        )
        .select(
            "cohort.*", "submitted_claims", "decided_claims", "mean_hours", *quantiles
        )
    )


def denial_overturns(bronze: DataFrame) -> DataFrame:
    """Count denied claims that were later resubmitted or paid, per provider.

    Silver stores an overturned denial as paid, so denial rates based on Silver omit these claims.
    """
    denial = F.when(has_status("denied"), F.struct("received_at", "provider_npi"))
    paid_at = F.when(has_status("paid"), F.col("received_at"))
    provider = F.col("first_denial.provider_npi")
    denied_claims = (
        _get_claim_versions(bronze)
        .scan(first_denial=running_min(denial))
        .rows.where(provider.isNotNull())
        .groupBy("claim_id", provider.alias("provider_npi"))
        .agg(
            F.bool_or(has_status("submitted")).alias("resubmitted"),
            F.bool_or(has_status("paid")).alias("overturned"),
            F.min_by(claims.valid_amount(), paid_at).alias("recovered"),
        )
    )
    return denied_claims.groupBy("provider_npi").agg(
        F.count("*").alias("denied_claims"),
        F.count_if("resubmitted").alias("resubmitted_claims"),
        F.count_if("overturned").alias("overturned_claims"),
        (F.count_if("overturned") / F.count("*")).alias("overturn_rate"),
        sum_dollars("recovered").alias("recovered_amount"),
    )


def pending_backlog(bronze: DataFrame) -> DataFrame:
    """Compute each payer's daily backlog of submissions not yet superseded by a later version."""
    submissions = (
        _get_claim_versions(bronze)
        .scan(closed_at=lead(F.col("received_at")))
        .rows.where(has_status("submitted"))
    )
    open_close_dates = F.posexplode(
        F.array(utc_date("received_at"), utc_date("closed_at"))
    )
    daily_counts = (
        submissions.select("payer_id", open_close_dates.alias("end", "backlog_date"))
        .where(F.col("backlog_date").isNotNull())
        .groupBy("payer_id", "backlog_date")
        .agg(
            F.count_if(F.col("end") == 0).alias("opened"),
            F.count_if(F.col("end") == 1).alias("closed"),
        )
    )
    window = Window.partitionBy("payer_id").orderBy("backlog_date")
    return daily_counts.withColumn(
        "pending", F.sum(F.col("opened") - F.col("closed")).over(window)
    )


def _get_claim_versions(bronze: DataFrame) -> Sequences:
    events = bronze.where(F.col("received_at").isNotNull())
    versions = first_per_group(
        events, ["claim_id", "received_at"], claims.EVENT_ORDER.tie_breakers
    )
    return Sequences.of(versions, ["claim_id"], ["received_at"])
