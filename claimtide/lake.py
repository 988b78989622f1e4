"""Definitions of the data lake tables shared by the claims pipeline jobs."""

from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructType

from claimtide import claims
from claimtide.claims import COUNT, DATE, TEXT, TEXT_LIST, TIME, build_schema
from claimtide.session import new_work_dir
from claimtide.sources import files
from claimtide.sources.feeds import FolderFeed
from claimtide.sources.files import Journal
from claimtide.sources.merge import KeyedTable
from claimtide.sources.tables import Table

_INGEST_METADATA_SCHEMA = build_schema(
    message_id=COUNT, ingest_date=DATE, ingest_batch=TEXT
)
# Partition by date so scheduled runs prune old data, and by batch so retries find their output.
_INGEST_PARTITION_COLUMNS = ("ingest_date", "ingest_batch")
_BRONZE_FILE_ROWS = 10_000


@dataclass(frozen=True)
class Lake:
    """Storage locations and settings for the lake's tables and job progress.

    Dead letters default to the Bronze path plus `_dlq`, quarantine to the Silver path plus
    `_quarantine`, and quality reports to the Gold path plus `_quality`. `extra_fields` are event
    fields beyond the standard eleven. A field can be added at any time and is null in older rows;
    a field that is no longer listed is dropped from any Silver partition that a merge rewrites.

    With `silver_buckets`, each Silver month and type is subpartitioned by a hash of the claim ID,
    so an amendment rewrites only one bucket. Decide whether to use buckets before the first load.
    """

    spark: SparkSession
    bronze_path: str
    silver_path: str
    gold_path: str
    progress_path: str
    dead_letter_path: str | None = None
    quarantine_path: str | None = None
    report_path: str | None = None
    coverage_path: str | None = None
    extra_fields: StructType = field(default_factory=StructType)
    format: str = "parquet"
    silver_buckets: int | None = None

    @classmethod
    def under(cls, spark: SparkSession, root: str, **settings: Any) -> Self:
        """Create a lake with all tables under `root`, unless `settings` overrides their paths."""
        layers = ("bronze", "silver", "gold", "progress")
        return cls(
            spark,
            **({f"{layer}_path": f"{root}/{layer}" for layer in layers} | settings),
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the session's shared working directory."""
        return cls.under(spark, new_work_dir(spark, "lake"))

    @property
    def event_schema(self) -> StructType:
        """The schema used to parse messages during ingestion."""
        return build_schema(*claims.EVENT_SCHEMA, *self.extra_fields)

    @property
    def bronze(self) -> Table:
        """The Bronze table of all accepted raw events."""
        schema = build_schema(
            *claims.BRONZE_SCHEMA, *self.extra_fields, *_INGEST_METADATA_SCHEMA
        )
        table = self.table(self.bronze_path, schema, _INGEST_PARTITION_COLUMNS)
        return replace(table, file_rows=_BRONZE_FILE_ROWS)

    def bronze_since(self, start_date: date | None) -> DataFrame:
        """Read Bronze rows ingested on or after `start_date`. Older partitions add no cost."""
        if start_date is None:
            return self.bronze.read()
        return self.bronze.read_leading(
            lambda value: date.fromisoformat(value) >= start_date
        )

    def replays_between(self, start: date, end: date) -> DataFrame:
        """Read replayed events ingested in [`start`, `end`), without listing streamed files."""
        folders = files.glob_paths(
            self.spark, self.bronze_path, f"*=*/ingest_batch={claims.REPLAY}"
        )
        by_date = {
            date.fromisoformat(f.split("/")[-2].split("=")[1]): f for f in folders
        }
        return self.bronze.read_folders(
            [by_date[day] for day in by_date if start <= day < end]
        )

    @property
    def bronze_feed(self) -> FolderFeed:
        """Bronze as a streaming source. The stream fails if a file is deleted before it is read."""
        schema = build_schema(*claims.BRONZE_SCHEMA, *self.extra_fields)
        options = {"recursiveFileLookup": "true"}
        return FolderFeed(
            self.bronze_path, schema, _BRONZE_FILE_ROWS, self.format, options
        )

    @property
    def dead_letters(self) -> Table:
        """The table of rejected messages. `_raw_bytes` is set only if the body is invalid UTF-8."""
        schema = build_schema(
            raw_body=TEXT,
            enqueued_at=TIME,
            _ingested_at=TIME,
            _failure_reason=TEXT,
            _mistyped_fields=TEXT_LIST,
            _raw_bytes=BinaryType(),
        )
        path = self.dead_letter_path or _sibling_path(self.bronze_path, "_dlq")
        return self.table(
            path,
            build_schema(*schema, *_INGEST_METADATA_SCHEMA),
            _INGEST_PARTITION_COLUMNS,
        )

    @property
    def silver(self) -> Table:
        """The Silver table holding the current valid version of each claim."""
        schema = build_schema(*claims.SILVER_SCHEMA, *self.extra_fields)
        table = self.table(self.silver_path, schema, ("claim_month", "claim_type"))
        if not self.silver_buckets:
            return table
        return replace(
            table,
            schema=build_schema(*schema, claim_bucket=COUNT),
            partition_by=(*table.partition_by, "claim_bucket"),
            derived=(
                ("claim_bucket", f"pmod(xxhash64(claim_id), {self.silver_buckets:d})"),
            ),
        )

    @property
    def silver_by_claim(self) -> KeyedTable:
        """Silver as a merge target, keyed by `claim_id`."""
        return KeyedTable(self.silver, "claim_id")

    @property
    def quarantine(self) -> Table:
        """Cleansed claim versions that failed validation, with their failure reasons."""
        path = self.quarantine_path or _sibling_path(self.silver_path, "_quarantine")
        fields = (*claims.SILVER_SCHEMA, *self.extra_fields)
        return self.table(
            path,
            build_schema(*fields, _raw_claim_type=TEXT, _failure_reasons=TEXT_LIST),
        )

    @property
    def coverage(self) -> Table:
        """Externally managed eligibility records, which the pipeline only reads."""
        if self.coverage_path is None:
            raise ValueError("Reports on coverage need the lake's coverage_path")
        return self.table(self.coverage_path, claims.COVERAGE_SCHEMA)

    def report(
        self, name: str, schema: StructType, partition_by: tuple[str, ...] = ()
    ) -> Table:
        """Return the named data quality report table."""
        folder = self.report_path or _sibling_path(self.gold_path, "_quality")
        return self.table(f"{folder}/{name}", schema, partition_by)

    def journal(self, job: str) -> Journal:
        """Return the journal that records a job's progress."""
        return Journal(self.spark, f"{self.progress_path}/{job}/journal")

    def table(
        self, path: str, schema: StructType, partition_by: tuple[str, ...] = ()
    ) -> Table:
        """Return a table at `path` that uses this lake's Spark session and storage format."""
        return Table(self.spark, path, schema, partition_by, self.format)


def _sibling_path(path: str, suffix: str) -> str:
    return path.rstrip("/") + suffix
