"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.operators.sequences import Sequences, running_sum, total


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's `value_count` (n) and one quantile column per named probability.

    Quantile p is the value at ascending rank ceil(p * n), ignoring nulls. Spark's exact percentile
    holds all values of a group in one task's memory; this builds a histogram first and ranks the
    distinct values with a sliced running sum.
    """
    frequency = F.col("count")
    histogram = df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    ranked = Sequences.of(histogram, keys, [value_col]).scan(
        last_rank=running_sum(frequency), value_count=total(frequency)
    )

    def quantile(probability: float) -> Column:
        target_rank = F.lit(Decimal(str(probability))) * F.col("value_count")
        return F.min(F.when(F.col("last_rank") >= target_rank, F.col(value_col)))

    return ranked.rows.groupBy(*keys, "value_count").agg(
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
