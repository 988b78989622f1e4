"""Upserts into a partitioned, file-based table.

Spark has no MERGE for such tables. New rows are appended, and only partitions containing an
outdated row are rewritten; see `staging` for crash recovery.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtide.operators.skew import split_by_bloom_filter
from claimtide.operators.versions import STORED_COLUMN, VersionOrder, with_stored_row
from claimtide.sources.files import Journal
from claimtide.sources.staging import Plan, StagedChanges
from claimtide.sources.tables import collect_partitions

# A partition rewrite compacts files below this size and copies the rest without a shuffle.
SMALL_FILE_BYTES = 1 << 20


@dataclass(frozen=True)
class MergeCounts:
    """The number of rows inserted and replaced by a merge."""

    inserted: int
    replaced: int


@dataclass(frozen=True)
class KeyedTable(StagedChanges):
    """A partitioned `table` with one row per `key`. Concurrent writers are not supported."""

    key: str

    def upsert(self, source_df: DataFrame, order: VersionOrder) -> MergeCounts:
        """Insert new keys and replace rows whose source version ranks strictly higher in `order`.

        `source_df` must have one row per key and is read more than once. Insert-only partitions
        keep their files. Use a hash of the key as the last partition column to keep rewrites small.
        """
        if not self.table.exists():
            self._journal.append(state="loading")
            counts = MergeCounts(inserted=self.table.append(source_df), replaced=0)
            self._journal.append(state="published", partitions=[])
            return counts
        plan = self._change(
            lambda staging_dir: self._stage(source_df, order, staging_dir)
        )
        return MergeCounts(plan["inserted"], plan["replaced"])

    @property
    def _journal(self) -> Journal:
        return Journal(self.table.spark, f"{self.table.path}/_merges")

    def _stage(
        self, source_df: DataFrame, order: VersionOrder, staging_dir: str
    ) -> Plan:
        """Stage the rows to upsert and the unchanged rows of the partitions being rewritten."""
        table = self.table
        source_df = self.table.completed(source_df)
        target_df = table.read()
        target_row = F.col(STORED_COLUMN)
        candidates_df, _ = split_by_bloom_filter(
            target_df, source_df, self.key, source_df.count()
        )
        upserts_df = with_stored_row(
            source_df, candidates_df, self.key, [*order.columns, *table.partition_by]
        )
        upserts_df = upserts_df.where(order.beats(target_row)).select(
            *table.schema.names, STORED_COLUMN
        )

        old_partition = F.struct(
            *(target_row[name].alias(name) for name in table.partition_by)
        )
        observation = Observation()
        observed_df = upserts_df.observe(
            observation,
            collect_partitions(F.struct(*table.partition_by)).alias("entered"),
            collect_partitions(F.when(target_row.isNotNull(), old_partition)).alias(
                "left"
            ),
            F.count_if(target_row.isNull()).alias("inserted"),
            F.count(target_row).alias("replaced"),
        )
        flagged_df = observed_df.select(
            *table.schema.names, target_row.isNotNull().alias("_replaces")
        )
        flagged_df.write.parquet(f"{staging_dir}/winners", compression="zstd")
        metrics = observation.get

        upsert_partitions, rewrite_partitions = (
            set(map(tuple, metrics.pop(name))) for name in ("entered", "left")
        )
        if rewrite_partitions:
            staged_df = table.spark.read.schema(flagged_df.schema).parquet(
                f"{staging_dir}/winners"
            )
            replaced_keys = staged_df.where("_replaces").select(self.key)
            unchanged_df = self._without(
                target_df.where(table.within(rewrite_partitions)),
                replaced_keys,
                metrics["replaced"],
            )
            unchanged_df.write.parquet(f"{staging_dir}/kept", compression="zstd")
        return {
            "partitions": sorted(upsert_partitions | rewrite_partitions),
            "grown": sorted(upsert_partitions - rewrite_partitions),
            **metrics,
        }

    def _without(
        self, target_df: DataFrame, replaced_keys: DataFrame, key_count: int
    ) -> DataFrame:
        """Drop rows matching `replaced_keys`. `_clustered` flags unshuffled rows of large files."""
        flagged_df = target_df.withColumn(
            "_clustered", F.col("_metadata.file_size") >= SMALL_FILE_BYTES
        )
        candidates_df, unmatched_df = split_by_bloom_filter(
            flagged_df, replaced_keys, self.key, key_count
        )
        false_positives_df = candidates_df.join(replaced_keys, self.key, "left_anti")
        return unmatched_df.unionByName(
            false_positives_df.withColumn("_clustered", F.lit(False))
        )

    def _publish(self, staging_dir: str, plan: Plan, again: bool) -> None:
        table = self.table
        reader = self.table.spark.read.schema(self.table.schema)
        append_partitions = set(map(tuple, plan.get("grown", ())))
        rewrite_partitions = set(map(tuple, plan["partitions"])) - append_partitions
        upserts_df = reader.parquet(f"{staging_dir}/winners")
        is_append = table.within(append_partitions)
        if rewrite_partitions:
            staged_schema = StructType([*table.schema]).add("_clustered", "boolean")
            unchanged_df = table.spark.read.schema(staged_schema).parquet(
                f"{staging_dir}/kept"
            )
            is_clustered = F.col("_clustered").eqNullSafe(True)
            clustered_df = unchanged_df.where(is_clustered).drop("_clustered")
            unclustered_df = unchanged_df.where(~is_clustered).drop("_clustered")
            table.replace(
                unclustered_df.union(upserts_df.where(~is_append)),
                rewrite_partitions,
                clustered_df,
            )
        if append_partitions and again:
            table.append_new(upserts_df.where(is_append), [self.key], among=is_append)
        elif append_partitions:
            table.append(upserts_df.where(is_append))
