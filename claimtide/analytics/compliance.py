"""Payment integrity and privacy: duplicate billing, price outliers, audit samples and masking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.claims import has_status
from claimtide.functions.money import cents, sum_cents, to_dollars
from claimtide.functions.text import normalize_codes, trim_codes
from claimtide.operators.masking import tokenize
from claimtide.operators.quantiles import exact_quantiles
from claimtide.operators.sampling import stratified_sample
from claimtide.operators.skew import salted_lookup_join
from claimtide.session import materialize
from claimtide.sources.tables import Table

_AMOUNT_TOLERANCE = 0.005
_UNMASKED_COLUMNS = (
    "claim_id",
    "payer_id",
    "claim_type",
    "claim_month",
    "claim_amount",
    "status",
)
_TOKEN_COLUMNS = {
    "member_id": "member_token",
    "provider_npi": "provider_token",
    "diagnosis_codes": "diagnosis_tokens",
}


def duplicate_billing(silver: DataFrame) -> DataFrame:
    """Find services billed under multiple claim IDs, across all payers.

    A service is identified by member, provider, date and set of procedures. Denied and voided
    claims are excluded. `excess_amount` sums every claim except the first one received.
    """
    service_keys = ["member_id", "provider_npi", "service_date_dt", "procedures"]
    is_undated = F.col("received_at").isNull()
    first_claim = F.min(F.struct(is_undated, "received_at", "claim_id", "claim_amount"))
    total_cents = sum_cents("claim_amount")
    return (
        silver.where(
            F.col("provider_npi").isNotNull() & ~has_status("voided", "denied")
        )
        .withColumn("procedures", F.sort_array(trim_codes("procedure_codes")))
        .groupBy(*service_keys)
        .agg(
            first_claim["claim_id"].alias("first_claim_id"),
            F.count("*").alias("claim_count"),
            F.count_distinct("payer_id").alias("payer_count"),
            to_dollars(total_cents).alias("total_amount"),
            to_dollars(total_cents - cents(first_claim["claim_amount"])).alias(
                "excess_amount"
            ),
        )
        .where((F.col("claim_count") > 1) & (F.size("procedures") > 0))
        .select(
            "first_claim_id",
            *service_keys,
            "claim_count",
            "payer_count",
            "total_amount",
            "excess_amount",
        )
    )


def procedure_price_outliers(
    silver: DataFrame, min_peers: int = 20, iqr_factor: float = 3.0
) -> DataFrame:
    """Return single-procedure claims with their procedure's exact quartiles and an outlier flag.

    The claim amount is a procedure's price only on single-procedure claims. A claim is an outlier
    if its procedure has at least `min_peers` such claims and its amount is more than `iqr_factor`
    interquartile ranges above the third quartile.
    """
    codes = F.col("codes")
    amount = F.col("claim_amount")
    prices = materialize(
        silver.withColumn("codes", normalize_codes("procedure_codes"))
        .where(F.size(codes) == 1)
        .select("claim_id", F.get(codes, 0).alias("procedure_code"), amount)
    )
    quartiles = {"q1_amount": 0.25, "median_amount": 0.5, "q3_amount": 0.75}
    price_stats = exact_quantiles(prices, ["procedure_code"], "claim_amount", quartiles)
    peers = F.col("value_count")
    q1 = F.col("q1_amount")
    q3 = F.col("q3_amount")
    is_outlier = (peers >= min_peers) & (
        amount - (q3 + iqr_factor * (q3 - q1)) > _AMOUNT_TOLERANCE
    )
    return salted_lookup_join(prices, price_stats, ["procedure_code"]).select(
        *prices.columns,
        peers.alias("peer_claims"),
        *quartiles,
        is_outlier.alias("is_outlier"),
    )


def audit_sample(
    silver: DataFrame, per_stratum: int = 30, seed: str = "audit1"
) -> DataFrame:
    """Draw a reproducible sample of paid claims, stratified by payer and type, with weights."""
    strata = ["payer_id", "claim_type"]
    paid_claims = silver.where(has_status("paid")).select(
        "claim_id", *strata, "claim_amount"
    )
    sample = stratified_sample(paid_claims, strata, "claim_id", per_stratum, seed)
    return sample.withColumnRenamed("stratum_rows", "stratum_claims")


def mask_claims(silver: DataFrame, secret: str) -> DataFrame:
    """Tokenize member, provider and diagnosis values deterministically, so they stay joinable."""
    count = F.array_size("diagnosis_codes").alias("diagnosis_count")
    return tokenize(
        silver.select(*_UNMASKED_COLUMNS, *_TOKEN_COLUMNS, count),
        _TOKEN_COLUMNS,
        secret,
    )


def publish_masked_claims(silver: DataFrame, path: str, secret: str) -> Table:
    """Write masked claims to a table partitioned by month, overwriting any previous extract."""
    masked = mask_claims(silver, secret)
    table = Table(silver.sparkSession, path, masked.schema, ("claim_month",))
    table.replace(masked)
    return table
