"""Score claims for anomalies to queue possible fraud and abuse for compliance review.

No labels are available, so each claim is compared with its peers in four ways. Each comparison
gives a surprisal in nats, roughly the negative log-likelihood relative to a typical claim. The
components can therefore be summed, and the largest gives the main reason for review.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide.functions.text import normalize_codes
from claimtide.operators.skew import find_hot_keys, salted_lookup_join
from claimtide.session import materialize

# Pseudo-count for shrinking a procedure's price statistics towards those of its claim type.
_PRIOR_CLAIMS = 2
# Variance floor for every peer group, in squared log units.
_MIN_VARIANCE = 0.01
_REASONS = ("amount", "codes", "provider", "member")


def claim_anomaly_scores(silver: DataFrame, review_threshold: float = 8.0) -> DataFrame:
    """Return each claim's `anomaly_score`, `main_reason` and whether it is `queued` for review.

    The score is the sum of these components:

    - `amount_score`: billed above peer claims for each of its procedures;
    - `codes_score`: far more codes than usual, or any diagnosis that is rare for any procedure;
    - `provider_score`: a claim type that the provider rarely bills;
    - `member_score`: far more claims on one day than the member usually has.
    """
    diagnoses = normalize_codes("diagnosis_codes")
    procedures = normalize_codes("procedure_codes")
    claims = materialize(
        silver.withColumns({"diagnoses": diagnoses, "procedures": procedures}).select(
            "claim_id",
            "member_id",
            "provider_npi",
            "claim_type",
            "service_date_dt",
            _fill_empty_codes("diagnoses"),
            _fill_empty_codes("procedures"),
            _count_codes("procedures").alias("procedure_count"),
            F.log1p(_count_codes("diagnoses") + _count_codes("procedures")).alias(
                "log_codes"
            ),
            F.log("claim_amount").alias("log_amount"),
        )
    )
    visit_keys = ["member_id", "service_date_dt"]
    lookups = (
        (
            ["provider_npi", "claim_type"],
            _compute_rarity_scores(claims, "provider_npi", "claim_type"),
        ),
        (visit_keys, _compute_burst_scores(claims, visit_keys)),
    )
    enriched = claims
    for keys, lookup in lookups:
        enriched = salted_lookup_join(
            enriched, lookup, keys, hot=find_hot_keys(claims, keys)
        )
    enriched = enriched.join(_compute_code_scores(claims), "claim_id")

    components = {
        "amount_score": F.col("amount_score"),
        "codes_score": F.col("rare_diagnosis") + F.col("many_codes"),
        "provider_score": F.zeroifnull("rare_claim_type"),
        "member_score": F.col("burst"),
    }
    score = sum(map(F.col, components))
    top_component = F.greatest(
        *(
            F.struct(F.col(f"{r}_score").alias("score"), F.lit(r).alias("reason"))
            for r in _REASONS
        )
    )
    return enriched.withColumns(components).select(
        "claim_id",
        score.alias("anomaly_score"),
        *components,
        F.when(score > 0, top_component["reason"]).alias("main_reason"),
        (score > review_threshold).alias("queued"),
    )


def _compute_code_scores(claims: DataFrame) -> DataFrame:
    """Score each claim's amount, code count and diagnosis rarity, regardless of code order."""
    peer_keys = ["claim_type", "procedure", "procedure_count"]
    pair_keys = ["procedure", "diagnosis"]
    services = claims.withColumn("procedure", F.explode("procedures"))
    pairs = services.select(
        "claim_id", "procedure", F.explode("diagnoses").alias("diagnosis")
    )
    count_score = _upper_tail_score(
        F.col("log_codes"), F.col("usual_codes"), F.col("codes_variance")
    )
    with_stats = salted_lookup_join(
        services, _compute_peer_stats(claims, services, peer_keys), peer_keys
    )
    with_rarity = salted_lookup_join(
        pairs, _compute_rarity_scores(pairs, *pair_keys), pair_keys
    )
    max_rarity = with_rarity.groupBy("claim_id").agg(
        F.max("rare_diagnosis").alias("rare_diagnosis")
    )
    return (
        with_stats.groupBy("claim_id")
        .agg(
            F.min(_price_anomaly_score()).alias("amount_score"),
            F.max(count_score).alias("many_codes"),
        )
        .join(max_rarity, "claim_id")
    )


def _fill_empty_codes(column: str) -> Column:
    return (
        F.when(_count_codes(column) > 0, F.col(column))
        .otherwise(F.lit([""]))
        .alias(column)
    )


def _count_codes(column: str) -> Column:
    return F.zeroifnull(F.array_size(column))


def _compute_peer_stats(
    claims: DataFrame, services: DataFrame, peer_keys: list[str]
) -> DataFrame:
    """Aggregate log amounts per peer group and join the statistics for its claim type."""
    log_amount = F.col("log_amount")
    peer_stats = services.groupBy(*peer_keys).agg(
        F.count("*").alias("peers"),
        F.sum(log_amount).alias("amounts"),
        F.sum(log_amount**2).alias("squares"),
    )
    type_stats = claims.groupBy("claim_type").agg(
        F.avg(log_amount).alias("type_amount"),
        F.avg(log_amount**2).alias("type_square"),
        F.avg("log_codes").alias("usual_codes"),
        F.var_pop("log_codes").alias("codes_variance"),
    )
    return peer_stats.join(type_stats, "claim_type")


def _price_anomaly_score() -> Column:
    """Score the amount with leave-one-out statistics, so a rare service is not its own baseline."""
    log_amount = F.col("log_amount")
    weight = F.col("peers") - 1 + _PRIOR_CLAIMS
    mean = (
        F.col("amounts") - log_amount + _PRIOR_CLAIMS * F.col("type_amount")
    ) / weight
    mean_square = (
        F.col("squares") - log_amount**2 + _PRIOR_CLAIMS * F.col("type_square")
    ) / weight
    return _upper_tail_score(log_amount, mean, mean_square - mean**2)


def _upper_tail_score(value: Column, mean: Column, variance: Column) -> Column:
    excess = F.greatest(value - mean, F.lit(0.0))
    return excess**2 / (2 * F.greatest(variance, F.lit(_MIN_VARIANCE)))


def _compute_rarity_scores(claims: DataFrame, key: str, value: str) -> DataFrame:
    """Compute each value's surprisal above the mean for its `key` group, floored at zero."""
    window = Window.partitionBy(key)
    count = F.col("count")
    mean_log_count = F.sum(count * F.log(count)).over(window) / F.sum(count).over(
        window
    )
    rarity = F.greatest(mean_log_count - F.log(count), F.lit(0.0))
    return (
        claims.groupBy(key, value)
        .count()
        .select(key, value, rarity.alias(f"rare_{value}"))
    )


def _compute_burst_scores(claims: DataFrame, visit_keys: list[str]) -> DataFrame:
    """Score daily claim counts by Poisson log-likelihood ratio against the member's other days."""
    window = Window.partitionBy("member_id")
    count = F.col("count")
    rate = (F.sum(count).over(window) - count + 1) / F.count("*").over(window)
    burst = F.when(
        count > rate, count * F.log(count / rate) - (count - rate)
    ).otherwise(0.0)
    return claims.groupBy(*visit_keys).count().select(*visit_keys, burst.alias("burst"))
