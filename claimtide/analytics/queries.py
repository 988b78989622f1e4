"""Report entry points that take a Spark session and extract directory (see `sources.extracts`)."""

from pyspark.sql import DataFrame, SparkSession

from claimtide.analytics import (
    codes,
    compliance,
    coverage,
    estimates,
    feed_health,
    lifecycle,
    members,
    merge_audit,
    providers,
    spend,
)
from claimtide.lake import Lake
from claimtide.session import new_work_dir
from claimtide.sources import extracts
from claimtide.sources.extracts import bronze, repartition_if_small, silver

MASKING_SECRET_CONF = "spark.claimtide.masking.secret"


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge action for each incoming claim, with before and after values."""
    return merge_audit.silver_change_feed(
        bronze(spark, data_dir), silver(spark, data_dir)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze with Silver to verify that no rows are silently dropped."""
    return merge_audit.layer_reconciliation(
        bronze(spark, data_dir), silver(spark, data_dir)
    )


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how a merge restates previously reported monthly metrics."""
    return merge_audit.gold_restatement(
        bronze(spark, data_dir), silver(spark, data_dir)
    )


def hidden_valid_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose invalid latest version keeps a valid version out of Silver."""
    return merge_audit.hidden_valid_versions(
        bronze(spark, data_dir), silver(spark, data_dir)
    )


def rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation rule violations and corrected claims per payer."""
    return merge_audit.rejection_report(bronze(spark, data_dir))


def claims_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time totals per payer at each month end."""
    return merge_audit.claims_as_of(bronze(spark, data_dir))


def claim_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim version with its validity interval."""
    return lifecycle.claim_version_history(bronze(spark, data_dir))


def amendment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fields that amendments update, populate or clear, per payer."""
    return lifecycle.amendment_changes(bronze(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claim status transitions and their durations."""
    return lifecycle.status_transitions(bronze(spark, data_dir))


def adjudication_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from first submission to first decision, per payer."""
    return lifecycle.adjudication_turnaround(bronze(spark, data_dir))


def denial_overturns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize denied claims that were resubmitted or later paid, per provider."""
    return lifecycle.denial_overturns(bronze(spark, data_dir))


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payer's daily backlog of claims pending adjudication."""
    return lifecycle.pending_backlog(bronze(spark, data_dir))


def claims_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subtotals and exact distinct counts over a cube of payer, claim type and month."""
    return spend.claims_rollup(silver(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payer's rolling 7-day window with the preceding 28 days."""
    return spend.daily_trend(silver(spark, data_dir))


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim counts and spend by service month and reporting lag."""
    return spend.claim_lag_triangle(silver(spark, data_dir))


def unreported_claims_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incurred but not reported (IBNR) spend using the chain-ladder method."""
    return spend.unreported_claims_estimate(silver(spark, data_dir))


def high_cost_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5% of members by cost for each payer and year."""
    return members.high_cost_members(silver(spark, data_dir))


def member_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's year-to-date claim count and spend as of every claim."""
    return members.member_running_spend(silver(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each member's claims into episodes of care and compute their cost."""
    return members.care_episodes(silver(spark, data_dir))


def coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge eligibility records into continuous coverage spans."""
    return coverage.coverage_spans(extracts.coverage(spark, data_dir))


def claim_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each claim against the member's coverage on the service date."""
    return coverage.claim_eligibility(
        silver(spark, data_dir), extracts.coverage(spark, data_dir)
    )


def member_month_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost per enrolled member per month (PMPM)."""
    return coverage.member_month_cost(
        silver(spark, data_dir), extracts.coverage(spark, data_dir)
    )


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent diagnoses per payer and month."""
    return codes.top_diagnoses(silver(spark, data_dir))


def diagnosis_procedure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring diagnosis and procedure pairs with their denial rates."""
    return codes.diagnosis_procedure_pairs(silver(spark, data_dir))


def comorbidity_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to three diagnoses across members."""
    return codes.comorbidity_sets(silver(spark, data_dir))


def provider_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's denials and billing with mix-adjusted peer benchmarks."""
    return providers.provider_peer_comparison(silver(spark, data_dir))


def provider_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into networks connected by patient transitions."""
    return providers.provider_networks(silver(spark, data_dir))


def provider_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's PageRank in the patient transition graph."""
    return providers.provider_referral_rank(silver(spark, data_dir))


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services billed more than once under different claim IDs."""
    return compliance.duplicate_billing(silver(spark, data_dir))


def procedure_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims billed far above the typical amount for their procedure."""
    return compliance.procedure_price_outliers(silver(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible weighted sample of paid claims for auditing."""
    return compliance.audit_sample(silver(spark, data_dir))


def masked_claims_extract(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Publish Silver claims with tokenized member, provider and diagnosis values.

    The secret defaults to the session's `spark.claimtide.masking.secret`.
    """
    secret = secret or spark.conf.get(MASKING_SECRET_CONF, "")
    path = new_work_dir(spark, "masked-claims")
    return compliance.publish_masked_claims(
        silver(spark, data_dir), path, secret
    ).read()


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and first occurrence of each JSON payload key and value type."""
    return feed_health.payload_key_drift(
        repartition_if_small(extracts.messages(spark, data_dir))
    )


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily Bronze and Silver load latency with the 30-minute delivery target."""
    return feed_health.load_latency(bronze(spark, data_dir), silver(spark, data_dir))


def approx_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each claim field by month to detect drift and tune data quality thresholds."""
    return feed_health.approx_bronze_profile(bronze(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among the feed's claim, member and provider IDs."""
    return feed_health.approx_heavy_keys(bronze(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate claim amount quantiles, including the extreme tail, per claim type and overall."""
    return estimates.approx_amount_quantiles(silver(spark, data_dir))


def approx_member_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct members and providers over rolling months from stored sketches."""
    lake = Lake.fresh(spark)
    estimates.store_reach_summaries(silver(spark, data_dir), lake)
    return estimates.member_reach(estimates.reach_summaries(lake).read())
