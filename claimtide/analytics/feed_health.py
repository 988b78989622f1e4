"""Feed health monitoring: schema drift, load latency, column profiling and heavy-hitter keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from claimtide import claims
from claimtide.functions import json
from claimtide.functions.calendar import seconds_between, utc_date, utc_month
from claimtide.functions.sketches import (
    QUANTILE_ACCURACY,
    distinct_sketch,
    coalesce_for_sketch,
)

DELIVERY_TARGET_SECONDS = 1_800
ID_COLUMNS = ("claim_id", "member_id", "provider_npi")
# A frequent-items sketch that tracks k values has a count error below 3.5 / k of all rows.
_TRACKED_VALUES = 10_000


def payload_key_drift(messages: DataFrame) -> DataFrame:
    """Count messages per top-level JSON key and value type, with first and last seen times."""
    entry = F.col("member")
    return (
        messages.withColumn(
            "member", F.explode(json.members(F.col("body").cast("string")))
        )
        .groupBy(
            json.member_key(entry).alias("json_key"),
            json.member_type(entry).alias("json_type"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.min("enqueued_at").alias("first_seen"),
            F.max("enqueued_at").alias("last_seen"),
        )
        .withColumn("declared", F.col("json_key").isin(*claims.EVENT_FIELDS))
    )


def load_latency(
    bronze: DataFrame,
    silver: DataFrame,
    target_seconds: float = DELIVERY_TARGET_SECONDS,
) -> DataFrame:
    """Compute load latency in seconds and the number of late rows per layer and enqueue date."""

    def compute_latencies(df: DataFrame, layer: str, loaded_at_col: str) -> DataFrame:
        return df.select(
            F.lit(layer).alias("layer"),
            utc_date("enqueued_at").alias("enqueued_date"),
            seconds_between("enqueued_at", loaded_at_col).alias("seconds"),
        )

    quantiles = F.percentile_approx("seconds", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        compute_latencies(bronze, "bronze", "_ingested_at")
        .union(compute_latencies(silver, "silver", "_silver_loaded_at"))
        .groupBy("layer", "enqueued_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("seconds") >= target_seconds).alias("late_rows"),
            F.avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
            quantiles[0].alias("median_seconds"),
            quantiles[1].alias("p95_seconds"),
        )
    )


def approx_bronze_profile(bronze: DataFrame) -> DataFrame:
    """Count null, blank, padded and approximate distinct values per ingest month and claim field.

    All fields are aggregated in a single pass; only the results are unpivoted into rows.
    """

    def profile_field(field: StructField) -> Column:
        value = F.col(field.name)
        is_empty = is_padded = F.lit(False)
        if isinstance(field.dataType, StringType):
            is_empty = F.trim(value) == ""
            is_padded = ~is_empty & (F.trim(value) != value)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(is_empty).alias("empty_count"),
            F.count_if(is_padded).alias("padded_count"),
            F.hll_sketch_estimate(distinct_sketch(value)).alias("approx_distinct"),
        )

    return (
        bronze.groupBy(utc_month("_ingested_at").alias("ingest_month"))
        .agg(F.array(*map(profile_field, claims.EVENT_SCHEMA)).alias("fields"))
        .select("ingest_month", F.inline("fields"))
    )


def approx_heavy_keys(
    bronze: DataFrame, columns: Sequence[str] = ID_COLUMNS, min_share: float = 0.0025
) -> DataFrame:
    """Find the values in each column whose estimated share of all rows is at least `min_share`.

    Uses a frequent-items sketch in a single pass, which avoids shuffling the keys.
    """
    if min_share < 10 / _TRACKED_VALUES:
        raise ValueError(
            "min_share is too close to the sketch's error to be told apart from it"
        )
    # Upper bound on the number of values that can reach min_share, plus one slot for null.
    max_candidates = int(2 / min_share) + 1
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.call_function(
                "approx_top_k",
                F.col(name),
                F.lit(max_candidates),
                F.lit(_TRACKED_VALUES),
            ).alias("top"),
        )
        for name in columns
    ]
    return (
        coalesce_for_sketch(bronze)
        .agg(F.count("*").alias("total_rows"), F.array(*sketches).alias("sketches"))
        .select("total_rows", F.inline("sketches"))
        .select(
            "column_name",
            F.inline("top").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .where(F.col("key_value").isNotNull())
        .where(F.col("approx_rows") >= min_share * F.col("total_rows"))
    )
