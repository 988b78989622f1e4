"""Read extracts: directories with one `<table>.parquet` file or subdirectory per table.

Each package's `queries` module uses an extract as read-only input for its jobs and reports.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimtide import claims
from claimtide.lake import Lake
from claimtide.session import new_work_dir
from claimtide.sources.feeds import FolderFeed

_FILES_PER_REPLAY = 24
_MAX_EVENTS_PER_FILE = 500_000


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted claim events."""
    return _read(spark, data_dir, "bronze_claims", claims.BRONZE_SCHEMA)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current version of each claim."""
    return _read(spark, data_dir, "silver_claims", claims.SILVER_SCHEMA)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages awaiting ingestion."""
    return _read(spark, data_dir, "claim_messages", claims.MESSAGE_SCHEMA)


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the member eligibility records."""
    return _read(spark, data_dir, "member_coverage", claims.COVERAGE_SCHEMA)


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake seeded with a copy of the extract's Silver table."""
    lake = Lake.fresh(spark)
    lake.silver.overwrite_partitions(silver(spark, data_dir))
    return lake


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work, such as parsing.

    Large inputs are returned unchanged.
    """
    num_partitions = _target_partition_count(df)
    return df.repartition(num_partitions) if num_partitions else df


def message_feed(spark: SparkSession, data_dir: str) -> FolderFeed:
    """Return a feed that streams raw messages directly from the extract."""
    feed = _extract_table_feed(data_dir, "claim_messages", claims.MESSAGE_SCHEMA)
    return replace(feed, tasks=_target_partition_count(messages(spark, data_dir)))


def bronze_feed(data_dir: str) -> FolderFeed:
    """Return a feed that streams claim events directly from the extract."""
    return _extract_table_feed(data_dir, "bronze_claims", claims.BRONZE_SCHEMA)


def create_replay_feed(events: DataFrame) -> FolderFeed:
    """Create an empty feed with files sized to replay `events` over several micro-batches."""
    events_per_file = min(
        math.ceil(events.count() / _FILES_PER_REPLAY), _MAX_EVENTS_PER_FILE
    )
    path = new_work_dir(events.sparkSession, "feed")
    return FolderFeed(path, events.schema, max(1, events_per_file))


def _read(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")


def _target_partition_count(df: DataFrame) -> int | None:
    """Return the default parallelism, or None if `df` already has more partitions than that.

    A scan with few input splits may consist of a single row group.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return parallelism if df.rdd.getNumPartitions() <= parallelism else None


def _extract_table_feed(data_dir: str, table: str, schema: StructType) -> FolderFeed:
    # A file stream needs a directory or a glob. The braces form a glob that also matches a file.
    return FolderFeed(f"{data_dir}/{{{table}.parquet}}", schema)
