"""Provider peer comparison and network analysis based on patient transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.claims import has_status
from claimtide.functions.money import sum_cents
from claimtide.operators.graphs import connected_components, page_rank
from claimtide.operators.sequences import Sequences, lag
from claimtide.operators.skew import salted_lookup_join
from claimtide.session import materialize


def provider_peer_comparison(
    silver: DataFrame, min_claims: int = 30, max_z: float = 3.0
) -> DataFrame:
    """Compare each provider's denials and billing to peers, adjusted for payer and claim type mix.

    An outlier has at least `min_claims` claims and a denial z-score above `max_z`.
    """
    peer_keys = ["payer_id", "claim_type"]
    claims = F.col("claims")
    denied = F.col("denied")
    rate = F.col("peer_denial_rate")
    provider_stats_df = silver.groupBy("provider_npi", *peer_keys).agg(
        F.count("*").alias("claims"),
        F.count_if(has_status("denied")).alias("denied"),
        sum_cents("claim_amount").alias("cents"),
    )
    peer_stats_df = provider_stats_df.groupBy(*peer_keys).agg(
        (F.sum(denied) / F.sum(claims)).alias("peer_denial_rate"),
        (F.sum("cents") / F.sum(claims)).alias("peer_cents"),
    )
    expected = F.sum(claims * rate)
    variance = F.sum(claims * rate * (1 - rate))
    expected_cents = F.sum(claims * F.col("peer_cents"))
    is_outlier = (F.col("total_claims") >= min_claims) & (F.col("denial_z") > max_z)
    return (
        provider_stats_df.where(F.col("provider_npi").isNotNull())
        .join(peer_stats_df, peer_keys)
        .groupBy("provider_npi")
        .agg(
            F.sum(claims).alias("total_claims"),
            F.sum(denied).alias("denied_claims"),
            expected.alias("expected_denials"),
            F.round(F.try_divide(F.sum(denied) - expected, F.sqrt(variance)), 9).alias(
                "denial_z"
            ),
            F.try_divide(F.sum("cents"), expected_cents).alias("billing_ratio"),
        )
        .withColumn("is_outlier", F.coalesce(is_outlier, F.lit(False)))
    )


def provider_networks(silver: DataFrame, min_members: int = 3) -> DataFrame:
    """Group medical providers into networks using connected components.

    Two providers share an edge if at least `min_members` members transitioned between them, in
    either direction. The network ID is the smallest provider NPI in the component.
    """
    medical_df = _drop_null_providers(silver).where(F.col("claim_type") == "MEDICAL")
    edges_df = materialize(
        get_provider_transitions(medical_df)
        .groupBy(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        .agg(F.count_distinct("member_id").alias("members"))
        .where(F.col("members") >= min_members)
    )
    degrees_df = (
        edges_df.select(F.explode(F.array("source", "target")).alias("provider_npi"))
        .groupBy("provider_npi")
        .agg(F.count("*").alias("link_count"))
    )
    providers_df = materialize(
        medical_df.select("provider_npi")
        .distinct()
        .join(degrees_df, "provider_npi", "left")
        .join(
            connected_components(edges_df),
            F.col("provider_npi") == F.col("node"),
            "left",
        )
        .select(
            "provider_npi",
            F.coalesce("component", "provider_npi").alias("network_id"),
            F.zeroifnull("link_count").alias("link_count"),
        )
    )
    network_sizes_df = providers_df.groupBy("network_id").agg(
        F.count("*").alias("network_size")
    )
    return salted_lookup_join(providers_df, network_sizes_df, ["network_id"]).select(
        "provider_npi", "network_id", "network_size", "link_count"
    )


def provider_referral_rank(silver: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each provider's transition counts and PageRank in the patient transition graph."""
    claims_df = _drop_null_providers(silver)
    edges_df = materialize(
        get_provider_transitions(claims_df)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    zero = F.lit(0)
    providers_df = materialize(
        claims_df.select("provider_npi", zero.alias("incoming"), zero.alias("outgoing"))
        .union(edges_df.select("target", "weight", zero))
        .union(edges_df.select("source", zero, "weight"))
        .groupBy(F.col("provider_npi").alias("node"))
        .agg(
            F.sum("incoming").alias("handovers_in"),
            F.sum("outgoing").alias("handovers_out"),
        )
    )
    scores_df = page_rank(providers_df, edges_df, damping)
    return providers_df.join(scores_df, "node").withColumnRenamed(
        "node", "provider_npi"
    )


def get_provider_transitions(claims_df: DataFrame) -> DataFrame:
    """Return a `source` to `target` edge whenever a member's next claim has another provider."""
    provider = F.col("provider_npi")
    return (
        Sequences.of(claims_df, ["member_id"], ["service_date", "claim_id"])
        .scan(source=lag(provider))
        .rows.where(F.col("source") != provider)
        .select("member_id", "source", provider.alias("target"))
    )


def _drop_null_providers(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("provider_npi").isNotNull())
