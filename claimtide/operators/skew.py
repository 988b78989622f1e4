"""Detect hot keys and mitigate data skew in joins.

Placeholder IDs and stuck producers can concentrate much of a table under one key. Hot keys are
detected from a small sample, which affects only how work is distributed, never the results.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_ROWS_CONF = "spark.claimtide.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
# Expected number of sampled rows for a key at the hot-key threshold.
PROBES = 16
MAX_BROADCAST_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 16
# In a Bloom filter of 64-bit words, these give a false positive rate of about 3%.
_KEYS_PER_WORD, _BITS_PER_KEY = 8, 4
MAX_FILTER_WORDS = 1 << 19


@dataclass(frozen=True)
class HotKeys:
    """A table's most frequent keys, stored as estimated row counts by key hash."""

    keys: tuple[str, ...]
    sizes: Mapping[int, int]
    rows_per_task: int

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def contains_row(self) -> Column:
        """Return whether a row has a hot key."""
        return F.xxhash64(*self.keys).isin(*self.sizes)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def downsample(
    df: DataFrame, stride: int, identity: Sequence[Column | str] = ()
) -> DataFrame:
    """Sample about one in `stride` rows.

    If given, `identity` must uniquely identify each row. The sample is then a filter on its hash,
    which Spark can push below an upstream shuffle.
    """
    if identity:
        return df.where(F.pmod(F.xxhash64(*identity), F.lit(stride)) == 0)
    return df.sample(1 / stride, seed=0)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], identity: Sequence[Column | str] = ()
) -> HotKeys:
    """Find keys estimated to have at least `spark.claimtide.hotKeyRows` rows.

    The number of keys is capped at the shuffle partition count: any further key is smaller than an
    average partition and so cannot cause a straggler task.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    stride = max(1, threshold // PROBES)
    num_tasks = shuffle_partitions(spark)
    top_keys = (
        downsample(df, stride, identity)
        .groupBy(F.xxhash64(*keys))
        .agg((F.count("*") * stride).alias("size"))
        .where(F.col("size") >= threshold)
        .orderBy(F.desc("size"))
        .limit(num_tasks)
    )
    sizes = dict(top_keys.collect())
    return HotKeys(
        tuple(keys),
        sizes,
        max(1, threshold // 4, sum(sizes.values()) // (4 * num_tasks)),
    )


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left- or inner-join `df` to a `lookup` that has one row per join key.

    Hot-key rows are salted by input partition ID, which spreads even duplicate rows and is stable
    across task retries. Only the lookup rows for hot keys are replicated per salt. Pass `hot` to
    reuse previously detected hot keys.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.join(lookup, list(keys), how)
    num_salts = F.when(
        hot.contains_row(), math.ceil(max(hot.sizes.values()) / hot.rows_per_task)
    ).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Reduce a later shuffle with a best-effort filter to rows whose `key` occurs in `keys_df`.

    If the keys' estimated size fits the broadcast limit, a broadcast semi join drops unmatched rows
    during the scan. Otherwise `df` is returned unchanged, as a shuffled semi join saves nothing.
    """
    keys = keys_df.select(key).where(F.col(key).isNotNull())
    row_bytes = F.octet_length(F.col(key).cast("string")) + _ROW_OVERHEAD_BYTES
    (size_bytes,) = keys.agg(F.zeroifnull(F.sum(row_bytes))).first()
    return (
        df.join(F.broadcast(keys), key, "left_semi")
        if size_bytes <= MAX_BROADCAST_BYTES
        else df
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may occur in `keys_df` and rows whose `key` does not.

    `df` is not shuffled: the keys are broadcast as a Bloom filter sized for `count` keys, up to a
    fixed limit. Exceeding its capacity only increases the false positive rate.
    """
    num_words = min(count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = F.xxhash64(F.col(key).cast("string"))
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )
