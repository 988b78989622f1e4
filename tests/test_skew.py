"""Test that skew-handling operators match naive results and distribute hot keys across tasks."""

import math
import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from claimtide.operators import sequences
from claimtide.operators import skew
from claimtide.operators.quantiles import exact_quantiles
from claimtide.operators.sequences import Sequences
from claimtide.operators.skew import (
    HOT_KEY_ROWS_CONF,
    find_hot_keys,
    salted_lookup_join,
    prefilter_by_keys,
)
from tests.builders import table
from tests.comparison import assert_same_rows, rows_of


@pytest.fixture
def lopsided(spark, set_option):
    """Return 60,000 skewed rows (half with key 0), with auto-broadcast and AQE disabled."""
    set_option(HOT_KEY_ROWS_CONF, 2_000)
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.enabled", False)
    row_id = F.col("id")
    return spark.range(60_000, numPartitions=16).withColumn(
        "key", row_id % 2 * (row_id % 500)
    )


def largest_task_share(df) -> float:
    """Return the largest fraction of hot-key (key 0) rows in any single partition."""
    per_partition = df.groupBy(F.spark_partition_id()).agg(
        F.count_if("hot"), F.max(F.struct("*"))
    )
    counts = [row[1] for row in per_partition.collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("hot_key_rows", [1, 40, 10_000])
def test_scans_match_python_reference(spark, set_option, hot_key_rows):
    set_option(HOT_KEY_ROWS_CONF, hot_key_rows)
    rng = random.Random(hot_key_rows)
    keys = ["hot"] * 5 + [None] * 3 + ["", "a", "b"]
    rows = [
        (
            rng.choice(keys),
            n // 7,
            f"{n % 7}",
            rng.choice([None, rng.randrange(-n, 9)]),
            n % 9,
        )
        for n in range(500)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), lambda row: row[0]
    ):
        ordered = list(group)
        values, weights = [row[3] for row in ordered], [row[4] for row in ordered]
        for n, (row, running_sum) in enumerate(
            zip(ordered, accumulate(weights), strict=True)
        ):
            minimum = min(
                (value for value in values[: n + 1] if value is not None), default=None
            )
            lag_and_lead = [None, *values][n], [*values, None][n + 1]
            expected.append(
                (*row, n + 1, *lag_and_lead, minimum, running_sum, sum(weights))
            )

    rng.shuffle(rows)
    value, weight = F.col("value"), F.col("weight")
    df = table(
        spark, "key string, major int, minor string, value int, weight int", *rows
    )
    scanned = Sequences.of(df, ["key"], ["major", "minor"]).scan(
        position=sequences.position(),
        previous=sequences.lag(value),
        following=sequences.lead(value),
        least=sequences.running_min(value),
        so_far=sequences.running_sum(weight),
        total=sequences.total(weight),
    )
    assert_same_rows(rows_of(scanned.rows), expected)


def test_scan_carries_state_across_slices_emptied_by_filter(lopsided):
    endpoints = Sequences.of(lopsided, ["key"], ["id"]).where(
        F.col("id").isin(0, 59_998)
    )
    scanned = endpoints.scan(
        before=sequences.lag(F.col("id")), position=sequences.position()
    )
    assert rows_of(scanned.rows, "id", "before", "position") == [
        (0, None, 1),
        (59_998, 0, 2),
    ]


def test_find_hot_keys_returns_only_frequent_keys(lopsided):
    hot_keys = find_hot_keys(lopsided, ["key"])
    assert rows_of(
        lopsided.where(hot_keys.contains_row()).select("key").distinct()
    ) == [(0,)]
    assert not find_hot_keys(lopsided, ["id"])


def test_scan_distributes_hot_key_across_tasks(lopsided):
    scanned = (
        Sequences.of(lopsided, ["key"], ["id"]).scan(position=sequences.position()).rows
    )
    assert largest_task_share(scanned.withColumn("hot", F.col("key") == 0)) < 0.4


def test_salted_join_distributes_identical_hot_key_rows_across_tasks(spark, lopsided):
    lookup_df = spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") == 0).alias("hot")
    )
    salted_df = salted_lookup_join(lopsided.select("key"), lookup_df, ["key"])
    assert largest_task_share(salted_df) < 0.4
    expected_df = lopsided.select("key").join(lookup_df, "key", "left")
    assert rows_of(salted_df) == rows_of(expected_df)


def test_prefilter_broadcasts_only_small_key_sets(spark, lopsided):
    assert prefilter_by_keys(lopsided, spark.range(10), "id").count() == 10
    assert prefilter_by_keys(lopsided, spark.range(1_000_000), "id") is lopsided


@pytest.mark.parametrize(("words", "most"), [(1_000, 2_000), (1, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(skew, "MAX_FILTER_WORDS", words)
    splits = skew.split_by_bloom_filter(
        spark.range(20_000), spark.range(1_000), "id", 1_000
    )
    candidates, unmatched = map(rows_of, splits)
    assert sorted(candidates + unmatched) == [(n,) for n in range(20_000)]
    assert all(n >= 1_000 for (n,) in unmatched) and len(candidates) <= most


@pytest.mark.usefixtures("tiny_hot_keys")
def test_exact_quantiles_use_nearest_rank(spark):
    rng, percents = random.Random(0), (7, 50, 95, 100)
    groups = {
        size: sorted(rng.choices(range(size), k=size)) for size in (1, 2, 20, 100, 333)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    quantiles = exact_quantiles(
        table(spark, "size int, value int", *rows, (0, None)),
        ["size"],
        "value",
        {f"p{percent}": percent / 100 for percent in percents},
    )
    assert rows_of(quantiles) == [
        (
            size,
            size,
            *(values[math.ceil(percent * size / 100) - 1] for percent in percents),
        )
        for size, values in groups.items()
    ]
