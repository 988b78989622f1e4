"""Compact the small files produced by streaming writes, without changing the table's data."""

from dataclasses import dataclass, replace

from pyspark.sql import functions as F

from claimtide.sources.files import Journal
from claimtide.sources.staging import Plan, StagedChanges
from claimtide.sources.tables import collect_partitions

# Each task writes about this many full files, plus a final file that may be small.
_FILES_PER_TASK = 20


@dataclass(frozen=True)
class TableCompactor(StagedChanges):
    """Compacts `table` to at most `file_rows` rows per file, targeting at least half on average."""

    file_rows: int = 50_000

    def run(self) -> int:
        """Rewrite the partitions that need compaction and return how many were rewritten.

        Partitions with the maximum value of the first partition column, such as the latest day, are
        assumed to still be receiving writes and are skipped. An interrupted run is safe to retry.
        """
        return len(self._change(self._stage)["partitions"])

    @property
    def _journal(self) -> Journal:
        return Journal(self.table.spark, f"{self.table.path}/_compactions")

    def _stage(self, staging_dir: str) -> Plan:
        df = self.table.read()
        partition_columns = self.table.partition_by
        file_stats = (
            df.withColumn("_file", F.input_file_name())
            .groupBy(*partition_columns, "_file")
            .count()
        )
        row_count = F.sum("count")
        is_closed = (
            F.col(partition_columns[0])
            < df.select(F.max(partition_columns[0])).scalar()
        )
        is_fragmented = F.count("*") > F.ceil(2 * row_count / self.file_rows)
        partition_stats = file_stats.groupBy(*partition_columns).agg(
            (is_fragmented | (F.max("count") > self.file_rows)).alias("_due"),
            F.ceil(row_count / (self.file_rows * _FILES_PER_TASK)).alias("_tasks"),
        )
        partition_stats.write.parquet(f"{staging_dir}/sizes")
        eligible_df = df.sparkSession.read.parquet(f"{staging_dir}/sizes").where(
            F.col("_due") & is_closed
        )
        (partitions,) = eligible_df.agg(
            collect_partitions(F.struct(*partition_columns))
        ).first()
        if partitions:
            rewrite_df = df.where(self.table.within(partitions)).join(
                eligible_df, list(partition_columns)
            )
            salt = F.pmod(
                F.monotonically_increasing_id() + F.spark_partition_id(),
                F.col("_tasks"),
            )
            rewrite_df.withColumn("_task", salt).write.parquet(f"{staging_dir}/rows")
        return {"partitions": sorted(partitions)}

    def _publish(self, staging_dir: str, plan: Plan, again: bool) -> None:
        table = replace(self.table, file_rows=self.file_rows)
        staged_df = table.spark.read.parquet(f"{staging_dir}/rows")
        table.overwrite_one_partition(
            staged_df.repartition(*table.partition_by, "_task")
        )
