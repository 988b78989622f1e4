"""Diagnosis and procedure reports. Codes are trimmed, upper-cased and deduplicated per claim."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.claims import has_status
from claimtide.functions.money import sum_dollars
from claimtide.functions.text import normalize_codes
from claimtide.operators.itemsets import find_frequent_itemsets
from claimtide.operators.versions import top_n_per_group
from claimtide.session import materialize


def top_diagnoses(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most frequent diagnoses per payer and month.

    A claim with several diagnoses contributes its full amount to each of them.
    """
    group_keys = ["payer_id", "claim_month"]
    code_stats = (
        silver.withColumn(
            "diagnosis_code", F.explode(normalize_codes("diagnosis_codes"))
        )
        .groupBy(*group_keys, "diagnosis_code")
        .agg(
            F.count("*").alias("claim_count"),
            F.count_distinct("member_id").alias("unique_members"),
            sum_dollars("claim_amount").alias("total_amount"),
        )
    )
    order_by = [F.desc("claim_count"), "diagnosis_code"]
    return (
        top_n_per_group(code_stats, group_keys, order_by, top_n, "code_rank")
        .join(silver.groupBy(*group_keys).count(), group_keys)
        .select(
            *group_keys,
            "code_rank",
            "diagnosis_code",
            "claim_count",
            "unique_members",
            "total_amount",
            (F.col("claim_count") / F.col("count")).alias("claim_share"),
        )
    )


def diagnosis_procedure_pairs(silver: DataFrame, min_claims: int = 5) -> DataFrame:
    """Return diagnosis-procedure pairs billed together, with confidence, lift and denial rate.

    Pairs are generated from each claim's two code arrays and pre-aggregated before the shuffle.
    A null appended to each array acts as a wildcard, so the same pass yields all marginal counts.
    """

    def explode_with_wildcard(codes_col: str) -> Column:
        return F.explode(F.array_append(codes_col, F.lit(None)))

    claim_codes = silver.select(
        has_status("denied").alias("denied"),
        normalize_codes("diagnosis_codes").alias("diagnoses"),
        normalize_codes("procedure_codes").alias("procedures"),
    )
    counts = materialize(
        claim_codes.where((F.size("diagnoses") > 0) & (F.size("procedures") > 0))
        .withColumn("diagnosis_code", explode_with_wildcard("diagnoses"))
        .withColumn("procedure_code", explode_with_wildcard("procedures"))
        .groupBy("diagnosis_code", "procedure_code")
        .agg(F.count("*").alias("claim_count"), F.count_if("denied").alias("denied"))
    )
    diagnosis, procedure, n_claims = map(
        F.col, ("diagnosis_code", "procedure_code", "claim_count")
    )
    per_diagnosis = counts.where(procedure.isNull()).select(
        diagnosis, n_claims.alias("diagnosed")
    )
    per_procedure = counts.where(diagnosis.isNull()).select(
        procedure, n_claims.alias("treated")
    )
    total_claims = counts.select(F.max(n_claims)).scalar()
    confidence = n_claims / F.col("diagnosed")
    return (
        counts.where(n_claims >= min_claims)
        .join(per_diagnosis, "diagnosis_code")
        .join(per_procedure, "procedure_code")
        .select(
            diagnosis,
            procedure,
            n_claims,
            confidence.alias("confidence"),
            (confidence / (F.col("treated") / total_claims)).alias("lift"),
            (F.col("denied") / n_claims).alias("denial_rate"),
        )
    )


def comorbidity_sets(
    silver: DataFrame,
    min_support: float = 0.02,
    min_members: int = 5,
    max_size: int = 3,
) -> DataFrame:
    """Find frequent diagnosis itemsets across each member's claims, with exact member counts.

    `lift` is an itemset's support divided by the support expected for independent diagnoses.
    """
    code = F.explode(normalize_codes("diagnosis_codes")).alias("item")
    diagnoses = materialize(
        silver.select(F.col("member_id").alias("basket"), code).distinct()
    )
    total_members = diagnoses.select("basket").distinct().count()
    min_count = max(min_members, math.ceil(Fraction(str(min_support)) * total_members))
    itemsets = find_frequent_itemsets(
        diagnoses, total_members, min_count, max_size
    ).withColumn("support", F.col("baskets") / total_members)
    item_support = itemsets.where(F.size("items") == 1).select(
        F.get("items", 0).alias("item"), F.col("support").alias("alone")
    )
    return (
        itemsets.withColumn("item", F.explode("items"))
        .join(item_support, "item")
        .groupBy(
            F.array_join("items", "|").alias("code_set"),
            F.size("items").alias("set_size"),
            F.col("baskets").alias("member_count"),
            "support",
        )
        .agg((F.col("support") / F.product("alone")).alias("lift"))
    )
