"""Deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.operators.versions import top_n_per_group


def bounded_sample(
    df: DataFrame,
    target_rows: int,
    seed: int = 0,
    identity: Sequence[Column | str] = (),
) -> DataFrame:
    """Return a uniform sample of about `target_rows` rows, or all of `df` if it is smaller.

    Sampling needs no shuffle. The result is reproducible for the same seed and partitioning. If
    `identity` uniquely identifies each row, it is also independent of partitioning.
    """
    row_count = df.count()
    if row_count <= target_rows:
        return df
    fraction = target_rows / row_count
    if not identity:
        return df.sample(fraction, seed=seed)
    normalized_hash = F.xxhash64(F.lit(seed), *identity) / 2.0**64 + 0.5
    return df.where(normalized_hash < fraction)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, rows_per_stratum: int, seed: str
) -> DataFrame:
    """Sample the rows with the smallest SHA-256 digests of "<seed>:<key>" from each stratum.

    Given the seed, the sample can be reproduced in any tool. Adds `draw_number`, `stratum_rows`
    and `weight`, the number of rows that each sampled row represents.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)
    sampled = top_n_per_group(
        df, strata, [digest, key], rows_per_stratum, "draw_number"
    )
    sizes = df.groupBy(*strata).count()
    sizes = sizes.select(
        F.struct(*strata).alias("_stratum"), F.col("count").alias("stratum_rows")
    )
    return (
        sampled.join(sizes, F.struct(*strata) == F.col("_stratum"))
        .withColumn(
            "weight",
            F.col("stratum_rows") / F.least("stratum_rows", F.lit(rows_per_stratum)),
        )
        .drop("_stratum")
    )
