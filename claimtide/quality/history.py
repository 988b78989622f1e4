"""Append-only history of data quality results. Results contain only counts and column names."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from claimtide.claims import COUNT, DATE, NUMBER, TEXT, TIME, build_schema
from claimtide.functions.calendar import load_timestamp, utc_date, utc_midnight
from claimtide.lake import Lake
from claimtide.operators.versions import first_per_group
from claimtide.quality.expectations import Expectation, evaluate
from claimtide.quality.suites import BRONZE_SUITE
from claimtide.sources.tables import Table

_RESULT_SCHEMA = build_schema(
    layer=TEXT,
    rule=TEXT,
    column_name=TEXT,
    mostly=NUMBER,
    total_records=COUNT,
    evaluated_count=COUNT,
    unexpected_count=COUNT,
    success=BooleanType(),
)


def layer_results_table(lake: Lake) -> Table:
    """Return the table of layer-level check results."""
    return lake.report("layers", build_schema(*_RESULT_SCHEMA, run_time=TIME))


def daily_results_table(lake: Lake) -> Table:
    """Return the table of check results per ingest date."""
    return lake.report(
        "days", build_schema(*_RESULT_SCHEMA, ingest_date=DATE, run_time=TIME)
    )


def record_results(
    results_df: DataFrame, lake: Lake, run_time: datetime | None = None
) -> int:
    """Append the layer-level results that have changed and return the number of rows written."""
    return _append_changed_results(results_df, layer_results_table(lake), run_time)


def run_daily_checks(
    bronze_df: DataFrame,
    lake: Lake,
    since: date | None = None,
    before: date | None = None,
    suite: Sequence[Expectation] = BRONZE_SUITE,
    run_time: datetime | None = None,
) -> int:
    """Check each ingest date in a range, append the changed results and return their count.

    Rechecking a date appends nothing unless it has received new rows since the last check.
    """
    if since:
        bronze_df = bronze_df.where(F.col("_ingested_at") >= utc_midnight(F.lit(since)))
    if before:
        bronze_df = bronze_df.where(F.col("_ingested_at") < utc_midnight(F.lit(before)))
    events_df = bronze_df.withColumn("ingest_date", utc_date("_ingested_at"))
    results_df = evaluate(events_df, suite, by=["ingest_date"]).withColumn(
        "layer", F.lit("bronze")
    )
    return _append_changed_results(results_df, daily_results_table(lake), run_time)


def daily_report(lake: Lake) -> DataFrame:
    """Return the latest stored result for each ingest date and rule."""
    key_columns = ["layer", "ingest_date", "rule", "column_name"]
    return first_per_group(
        daily_results_table(lake).read(), key_columns, [F.desc("run_time")]
    )


def _append_changed_results(
    results_df: DataFrame, table: Table, run_time: datetime | None
) -> int:
    """Append the results that differ from the latest stored result for the same rule."""
    result_columns = [name for name in table.schema.names if name != "run_time"]
    key_columns = [
        name
        for name in ("layer", "ingest_date", "rule", "column_name")
        if name in result_columns
    ]
    recency_rank = F.rank().over(
        Window.partitionBy(*key_columns).orderBy(F.desc("run_time"))
    )
    latest_df = (
        table.read_or_empty().withColumn("recency", recency_rank).where("recency = 1")
    )
    changed_df = results_df.select(*result_columns).subtract(
        latest_df.select(*result_columns)
    )
    return table.append(changed_df.withColumn("run_time", load_timestamp(run_time)))
