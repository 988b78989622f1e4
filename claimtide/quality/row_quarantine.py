"""Quarantine rows that fail an expectation so that valid rows can continue downstream."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.lake import Lake
from claimtide.quality.expectations import Expectation, with_failed_rules
from claimtide.quality.suites import EVENT_SUITE
from claimtide.session import cached, run_concurrently

log = logging.getLogger(__name__)


def quarantine_failed_rows(
    df: DataFrame, lake: Lake, run_id: str, suite: Sequence[Expectation] = EVENT_SUITE
) -> tuple[DataFrame, DataFrame]:
    """Write and return the valid rows, and the quarantined rows with their `failed_rules`.

    The outputs use the Bronze path suffixed with `_passed` and `_quarantine`, partitioned by
    `run_id`. Rerunning with the same ID overwrites that run's output. Every failing row is
    quarantined, regardless of `mostly` thresholds.
    """

    def write_run_partition(output_df: DataFrame, suffix: str) -> DataFrame:
        tagged_df = output_df.withColumn("run_id", F.lit(run_id))
        table = lake.table(
            lake.bronze_path.rstrip("/") + suffix, tagged_df.schema, ("run_id",)
        )
        row_count = table.overwrite_one_partition(tagged_df)
        if not row_count:
            table.replace(tagged_df.limit(0), [(run_id,)])
        log.info("Wrote %d rows to %s", row_count, table.path)
        return table.read().where(F.col("run_id") == run_id).drop("run_id")

    is_valid = F.size("failed_rules") == 0
    with cached(with_failed_rules(df, suite)) as checked_df:
        valid_df, quarantined_df = run_concurrently(
            lake.spark,
            lambda: write_run_partition(
                checked_df.where(is_valid).drop("failed_rules"), "_passed"
            ),
            lambda: write_run_partition(checked_df.where(~is_valid), "_quarantine"),
        )
    return valid_df, quarantined_df
