"""Exact frequent itemset mining with a maximum itemset size.

MLlib's FP-growth cannot limit itemset size, and enumerating each basket's combinations is too
expensive for large baskets. Instead, baskets are hash-partitioned into blocks of bounded size. A
task builds one bitmap per item in its block and counts support for the next level's candidates by
intersecting bitmaps (Zaki, "Scalable Algorithms for Association Mining", 2000). Spark then sums
the per-block counts.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.operators.skew import salted_lookup_join, shuffle_partitions
from claimtide.session import materialize

BASKETS_PER_BLOCK = 65_536
# Every block evaluates every candidate, so the overhead of tiny blocks outweighs their parallelism.
_MIN_BASKETS_PER_BLOCK = 2_048


def find_frequent_itemsets(
    basket_items: DataFrame,
    basket_count: int,
    min_support_count: int,
    max_size: int,
    baskets_per_block: int = BASKETS_PER_BLOCK,
) -> DataFrame:
    """Return itemsets of up to `max_size` items that occur in at least `min_support_count` baskets.

    `basket_items` must have distinct (`basket`, `item`) rows for `basket_count` baskets, with
    string items, and is read several times. The result has `items`, sorted ascending, and their
    support count in `baskets`.
    """
    parallelism = min(
        shuffle_partitions(basket_items.sparkSession),
        basket_count // _MIN_BASKETS_PER_BLOCK,
    )
    num_blocks = max(1, parallelism, math.ceil(basket_count / baskets_per_block))
    is_frequent = F.col("baskets") >= min_support_count
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .where(is_frequent)
    )
    block_items = salted_lookup_join(
        basket_items, frequent_items.select("item"), ["item"], "inner"
    ).withColumn("block", F.pmod(F.xxhash64("basket"), F.lit(num_blocks)).cast("int"))
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("block")

    item_cols, level = ["item_1"], frequent_items.withColumnRenamed("item", "item_1")
    result = level.select(F.array(*item_cols).alias("items"), "baskets")
    for size in range(2, max_size + 1):
        previous_level = level.select(*item_cols, block_ids)
        item_cols = [*item_cols, f"item_{size}"]
        schema = ", ".join([*(f"{name} string" for name in item_cols), "baskets long"])
        counts = (
            block_items.groupBy("block")
            .cogroup(previous_level.groupBy("block"))
            .applyInPandas(_make_block_counter(item_cols), schema)
        )
        level = materialize(
            counts.groupBy(*item_cols)
            .agg(F.sum("baskets").alias("baskets"))
            .where(is_frequent)
        )
        result = result.union(level.select(F.array(*item_cols), "baskets"))
    return result


def _make_block_counter(
    item_cols: list[str],
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Return a function that counts candidate support within one block.

    Each candidate is the union of two frequent itemsets that differ only in their last item.
    """

    def count_support(
        block_items: pd.DataFrame, previous_level: pd.DataFrame
    ) -> pd.DataFrame:
        item_codes, items = pd.factorize(block_items["item"], sort=True)
        basket_codes, baskets = pd.factorize(block_items["basket"])
        bitmaps = np.zeros((len(items), math.ceil(len(baskets) / 64)), np.uint64)
        bits = np.uint64(1) << (basket_codes % 64).astype(np.uint64)
        np.bitwise_or.at(bitmaps, (item_codes, basket_codes // 64), bits)

        itemsets = np.column_stack(
            [items.get_indexer(previous_level[name]) for name in item_cols[:-1]]
        )
        itemsets = np.unique(itemsets[(itemsets >= 0).all(axis=1)], axis=0)
        prefix_starts = (
            np.flatnonzero((itemsets[1:, :-1] != itemsets[:-1, :-1]).any(axis=1)) + 1
        )
        chunks = [np.empty((0, len(item_cols) + 1), np.int64)]
        for prefix_group in np.split(itemsets, prefix_starts):
            itemset_bitmaps = np.bitwise_and.reduce(bitmaps[prefix_group], axis=1)
            for i in range(len(prefix_group) - 1):
                support = np.bitwise_count(
                    itemset_bitmaps[i] & itemset_bitmaps[i + 1 :]
                ).sum(axis=1, dtype=np.int64)
                base = np.tile(prefix_group[i], (len(support), 1))
                chunks.append(
                    np.column_stack([base, prefix_group[i + 1 :, -1], support])[
                        support > 0
                    ]
                )

        candidates = np.concatenate(chunks)
        columns = {name: items[candidates[:, i]] for i, name in enumerate(item_cols)}
        return pd.DataFrame({**columns, "baskets": candidates[:, -1]})

    return count_support
