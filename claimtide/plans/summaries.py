"""The three Gold tables, defined as aggregations of Silver. Claims of all statuses are included."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.claims import CLAIM_TYPES, has_status
from claimtide.functions.money import sum_dollars
from claimtide.functions.sketches import QUANTILE_ACCURACY


@dataclass(frozen=True)
class AmountQuantile:
    """The `claim_amount` at ascending rank ceil(probability * n), from a bounded-size sketch."""

    probability: float


Measures = dict[str, Column | AmountQuantile]


@dataclass(frozen=True)
class Summary:
    """A Gold table definition: grain, partitioning, measures and columns reconciled with Silver."""

    name: str
    keys: tuple[str, ...]
    partition_by: tuple[str, ...]
    measures: Callable[[], Measures]
    count_column: str
    amount_column: str
    denied_column: str | None = None
    required: tuple[str, ...] = ()

    def claims_in(self, silver_df: DataFrame) -> DataFrame:
        """Return the claims with no nulls in this table's required columns."""
        return silver_df.dropna(subset=self.required) if self.required else silver_df

    def build(self, silver_df: DataFrame) -> DataFrame:
        """Aggregate Silver to this table's grain and tag each row with the table name.

        Quantiles are aggregated separately. Combined with a distinct count, Spark would build one
        sketch per distinct value and merge them sequentially, which is very slow for large groups.
        """
        grouped = self.claims_in(silver_df).groupBy(*self.keys)
        measures = self.measures()
        quantiles = {
            name: m.probability
            for name, m in measures.items()
            if isinstance(m, AmountQuantile)
        }
        summary_df = grouped.agg(
            *(m.alias(name) for name, m in measures.items() if name not in quantiles)
        )
        if quantiles:
            quantile_values = F.percentile_approx(
                "claim_amount", [*quantiles.values()], QUANTILE_ACCURACY
            )
            quantiles_df = grouped.agg(
                *(quantile_values[i].alias(name) for i, name in enumerate(quantiles))
            )
            summary_df = summary_df.join(quantiles_df, list(self.keys))
        return summary_df.select(
            *self.keys, *measures, F.lit(self.name).alias("_gold_table")
        )


def _daily_measures() -> Measures:
    claim_count = F.count("*")
    total_amount = sum_dollars("claim_amount")
    denied_count = F.count_if(has_status("denied"))
    return {
        "claim_count": claim_count,
        "unique_members": F.count_distinct("member_id"),
        "total_claim_amount": total_amount,
        "avg_claim_amount": total_amount / claim_count,
        "median_claim_amount": AmountQuantile(0.5),
        "p95_claim_amount": AmountQuantile(0.95),
        "denied_count": denied_count,
        "denial_rate": denied_count / claim_count,
    }


def _member_measures() -> Measures:
    claim_count = F.count("*")
    total_amount = sum_dollars("claim_amount")
    counts_by_type = {
        name: F.count_if(F.col("claim_type") == name) for name in CLAIM_TYPES
    }
    return {
        "claim_count": claim_count,
        "total_spend": total_amount,
        # Silver has only these types. A second distinct count would triple the shuffled rows.
        "distinct_service_types": sum(
            (count > 0).cast("long") for count in counts_by_type.values()
        ),
        "distinct_providers": F.count_distinct("provider_npi"),
        "pharmacy_claim_count": counts_by_type["PHARMACY"],
        "medical_claim_count": counts_by_type["MEDICAL"],
        "avg_spend_per_claim": total_amount / claim_count,
    }


def _provider_measures() -> Measures:
    claim_count = F.count("*")
    total_amount = sum_dollars("claim_amount")
    denied_count = F.count_if(has_status("denied"))
    adjusted_count = F.count_if(has_status("adjusted"))
    return {
        "total_claims": claim_count,
        "unique_patients": F.count_distinct("member_id"),
        "total_billed": total_amount,
        "avg_claim_amount": total_amount / claim_count,
        "median_claim_amount": AmountQuantile(0.5),
        "denied_claims": denied_count,
        "adjusted_claims": adjusted_count,
        "denial_rate": denied_count / claim_count,
        "adjustment_rate": adjusted_count / claim_count,
    }


DAILY_SUMMARY = Summary(
    name="claims_daily_summary",
    keys=("payer_id", "claim_type", "service_date_dt", "claim_month"),
    partition_by=("claim_month", "payer_id", "claim_type"),
    measures=_daily_measures,
    count_column="claim_count",
    amount_column="total_claim_amount",
    denied_column="denied_count",
)
MEMBER_SUMMARY = Summary(
    name="member_monthly_utilization",
    keys=("member_id", "payer_id", "claim_month"),
    partition_by=("claim_month", "payer_id"),
    measures=_member_measures,
    count_column="claim_count",
    amount_column="total_spend",
)
PROVIDER_SUMMARY = Summary(
    name="provider_scorecard",
    keys=("provider_npi", "payer_id", "claim_month"),
    partition_by=("claim_month", "payer_id"),
    measures=_provider_measures,
    count_column="total_claims",
    amount_column="total_billed",
    denied_column="denied_claims",
    required=("provider_npi",),
)
SUMMARIES = (DAILY_SUMMARY, MEMBER_SUMMARY, PROVIDER_SUMMARY)
