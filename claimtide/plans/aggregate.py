"""The aggregate job: keep the Gold tables in sync with Silver.

Distinct counts and quantiles are non-additive, so a partition is always recomputed from Silver.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import datetime
from functools import cache, lru_cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtide.claims import SILVER_SCHEMA, TIME, build_schema
from claimtide.functions.calendar import load_timestamp
from claimtide.functions.money import sum_dollars
from claimtide.lake import Lake
from claimtide.plans.summaries import SUMMARIES, Summary
from claimtide.session import cached, run_concurrently
from claimtide.sources.tables import Partition, Table, empty

log = logging.getLogger(__name__)


def run_aggregate(
    lake: Lake,
    incremental: bool = False,
    loaded_at: datetime | None = None,
    summaries: Sequence[Summary] = SUMMARIES,
) -> None:
    """Rebuild Gold tables from Silver, or only the months changed by merges if `incremental`.

    Changed months include those that amended claims moved out of. Each table records its progress
    after its write completes, so tables can be scheduled independently and an interrupted refresh
    is redone. A table's first run is always a full refresh. Fails if a Silver merge is incomplete.
    """
    merges = lake.silver_by_claim
    stamp = load_timestamp(loaded_at)
    version = merges.version()
    silver = merges.settled()

    @cache
    def read_silver(months: frozenset[Partition] | None) -> DataFrame:
        return silver.read() if months is None else silver.read_partitions(months)

    def refresh_table(
        summary: Summary, df: DataFrame, months: frozenset[Partition] | None
    ) -> None:
        _write(summary, df, lake, months, stamp)
        lake.journal(f"aggregate/{summary.name}").append(silver_version=version)

    refresh_tasks = []
    for summary in summaries:
        last_version = (
            lake.journal(f"aggregate/{summary.name}").latest().get("silver_version")
        )
        months = None
        if incremental and last_version is not None and last_version <= version:
            months = frozenset(
                partition[:1] for partition in merges.changed_since(last_version)
            )
            log.info("%d month(s) of %s need a refresh", len(months), summary.name)
        if months is None or months:
            refresh_tasks.append(
                partial(refresh_table, summary, read_silver(months), months)
            )
    if refresh_tasks:
        run_concurrently(lake.spark, *refresh_tasks)


def write_gold(
    silver: DataFrame, lake: Lake, loaded_at: datetime | None = None
) -> None:
    """Overwrite the three Gold tables, clearing partitions that no longer contain any claims."""
    stamp = load_timestamp(loaded_at)
    run_concurrently(
        lake.spark, *(partial(_write, s, silver, lake, None, stamp) for s in SUMMARIES)
    )


def refresh_partitions(
    silver: DataFrame,
    lake: Lake,
    summary: Summary,
    is_new: Column,
    loaded_at: datetime | None = None,
) -> int:
    """Recompute a Gold table's partitions with claims matching `is_new`; return how many.

    This is more granular than a refresh by month, but does not detect claims that moved out of a
    partition, so it suits append-only loads.
    """
    partition_cols = list(summary.partition_by)
    month = F.unix_seconds("claim_month")
    with cached(silver.where(is_new).select(*partition_cols).distinct()) as partitions:
        (months,) = partitions.agg(F.collect_set(month)).first()
        affected = silver.where(month.isin(months)).join(
            partitions, partition_cols, "left_semi"
        )
        gold = summary.build(affected).withColumn(
            "_gold_loaded_at", load_timestamp(loaded_at)
        )
        return len(gold_table(lake, summary).overwrite_partitions(gold))


def gold_table(lake: Lake, summary: Summary) -> Table:
    """Return the Gold table for `summary`, with its path, schema and partitioning."""
    schema = build_schema(*_columns(lake.spark, summary), _gold_loaded_at=TIME)
    return lake.table(f"{lake.gold_path}/{summary.name}", schema, summary.partition_by)


def compute_control_totals(lake: Lake) -> DataFrame:
    """Return row, claim, amount and denial totals for each stored Gold table by month and payer."""

    def compute_table_totals(summary: Summary) -> DataFrame:
        denied_count = (
            F.sum(summary.denied_column) if summary.denied_column else F.lit(None)
        )
        return (
            gold_table(lake, summary)
            .read()
            .groupBy(
                F.col("_gold_table").alias("gold_table"), "claim_month", "payer_id"
            )
            .agg(
                F.count("*").alias("row_count"),
                F.sum(summary.count_column).alias("claim_count"),
                sum_dollars(summary.amount_column).alias("total_amount"),
                denied_count.cast("long").alias("denied_count"),
            )
        )

    return reduce(DataFrame.union, map(compute_table_totals, SUMMARIES))


def _write(
    summary: Summary,
    silver: DataFrame,
    lake: Lake,
    months: Collection[Partition] | None,
    stamp: Column,
) -> None:
    gold = summary.build(silver).withColumn("_gold_loaded_at", stamp)
    gold_table(lake, summary).replace(gold, months)
    log.info("Wrote %s", summary.name)


@lru_cache(maxsize=len(SUMMARIES))
def _columns(spark: SparkSession, summary: Summary) -> StructType:
    return summary.build(empty(spark, SILVER_SCHEMA)).schema
