"""Settings and helpers for mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank error is at most about n / accuracy, so quantiles are exact for groups of a few thousand rows.
QUANTILE_ACCURACY = 10_000
# 2**14 buckets: 16 KB at most, with a standard error below 1%.
_HLL_LG_CONFIG_K = 14
# Maximum number of partial sketches that a single task has to merge.
MAX_SKETCH_PARTITIONS = 2048


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Coalesce `df` without a shuffle to limit partial sketches when they are large and groups few."""
    return df.coalesce(MAX_SKETCH_PARTITIONS)


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of non-null values of any type, including empty strings."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_LG_CONFIG_K
    )
