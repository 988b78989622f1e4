"""File-based tables with an explicit read schema and idempotent write operations."""

import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType, TimestampType

from claimtide.session import preferring
from claimtide.sources import files

# Partition column values as formatted in directory names, e.g. ("2024-07-01 00:00:00", "DENTAL").
# A tuple with fewer values than partition columns matches every partition with that prefix.
Partition = tuple[str, ...]

_PARTITION_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Stop Hadoop from writing a checksum file per data file on local and mounted disks.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Keep write parallelism high for small results that span many partitions.
_MANY_WRITERS_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
# For unpartitioned tables, coalesce to the advisory partition size regardless of input layout.
_FEW_WRITERS_CONF = {
    "spark.sql.adaptive.localShuffleReader.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}
# Unlike INT96, this encoding has statistics, so timestamp filters can skip row groups.
_PARQUET_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


@dataclass(frozen=True)
class Table:
    """A table stored as a directory of Parquet or ORC files.

    Only one job at a time may append to the table or replace a partition. Partition columns must
    not contain nulls, because directory names cannot distinguish null from an empty string.
    `derived` holds SQL expressions for columns that are computed on write if missing.
    `file_rows` is the maximum number of rows per file, or 0 for no limit.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    derived: tuple[tuple[str, str], ...] = ()
    file_rows: int = 0

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return files.exists(self.spark, self.path)

    def create(self) -> None:
        """Create the directory if needed, so readers can tell an empty table from a wrong path."""
        files.make_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, raising an error if the table does not exist.

        Columns missing from older files are read as null. The explicit schema also prevents a
        partition value such as "00731" from being inferred as a number.
        """
        return self._load(self._reader(), [self.path])

    def leading_values(self) -> list[str]:
        """List the values of the first partition column as they appear in directory names."""
        prefix = f"{self.partition_by[0]}="
        names = files.list_names(self.spark, self.path) if self.exists() else []
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read_leading(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Read the top-level partitions whose `leading_values` entry satisfies `predicate`.

        Filtering `read` would prune the same partitions, but only after listing every file.
        """
        column = self.partition_by[0]
        paths = [
            f"{self.path}/{column}={v}" for v in self.leading_values() if predicate(v)
        ]
        return self.read_folders(paths)

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read `partitions` of equal depth, listing only their top-level directories."""
        top_level_values = {
            partition[0] or _HIVE_DEFAULT_PARTITION for partition in partitions
        }
        df = self.read_leading(
            lambda encoded_value: unquote(encoded_value) in top_level_values
        )
        return df.where(self.within(partitions))

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given partition directories of the table."""
        if not paths:
            return empty(self.spark, self.schema)
        return self._load(self._reader().option("basePath", self.path), list(paths))

    def read_or_empty(self) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist."""
        return self.read() if self.exists() else empty(self.spark, self.schema)

    def read_as_stored(self) -> DataFrame:
        """Like `read`, but omit columns absent from every file, so checks see them as missing."""
        try:
            stored_columns = (
                self._reader().option("mergeSchema", True).load(self.path).columns
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.read()
        return self.read().select(
            *(name for name in self.schema.names if name in stored_columns)
        )

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a partition-pruning predicate that matches `partitions` of equal depth."""
        if not partitions:
            return F.lit(False)
        names = self.partition_by[: max(map(len, partitions))]
        types = [self.schema[name].dataType for name in names]
        literals = (
            f"({', '.join(map(_to_sql_literal, partition, types))})"
            for partition in partitions
        )
        return F.expr(f"({', '.join(names)}) IN ({', '.join(literals)})")

    def completed(self, df: DataFrame) -> DataFrame:
        """Add any `derived` columns that are missing from `df`."""
        missing = {
            name: F.expr(sql) for name, sql in self.derived if name not in df.columns
        }
        return df.withColumns(missing) if missing else df

    def append(self, df: DataFrame) -> int:
        """Append `df` and return the number of rows written."""
        return self._write_clustered(df, "append", F.count("*"))

    def append_new(
        self, df: DataFrame, key_columns: Sequence[str], among: Column | None = None
    ) -> int:
        """Deduplicate on `key_columns`, append rows with new keys, and return the number written.

        Key comparison is null-safe. `among` limits the lookup to existing rows that could match.
        """
        new_df = df.dropDuplicates(list(key_columns))
        if self.exists():
            existing_df = self.read() if among is None else self.read().where(among)
            keys_df = existing_df.select(F.struct(*key_columns).alias("_known"))
            new_df = new_df.join(
                keys_df, F.struct(*key_columns) == F.col("_known"), "left_anti"
            )
        return self.append(new_df)

    def overwrite_partitions(
        self, df: DataFrame, preclustered_df: DataFrame | None = None
    ) -> set[Partition]:
        """Overwrite only the partitions present in the input, and return the partitions written.

        `preclustered_df` holds additional rows that skip the shuffle, because each task already
        has them clustered by partition.
        """
        partitions_agg = collect_partitions(F.struct(*self.partition_by))
        return set(
            map(
                tuple,
                self._write_clustered(df, "overwrite", partitions_agg, preclustered_df),
            )
        )

    def overwrite_one_partition(self, df: DataFrame) -> int:
        """Like `overwrite_partitions`, but without a shuffle, e.g. for a single partition.

        Returns the row count. A stream that writes one partition per batch can retry safely.
        """
        return self._write(df, "overwrite", F.count("*"))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        preclustered_df: DataFrame | None = None,
    ) -> None:
        """Replace the whole table, or the given `partitions` of equal depth, with `df`.

        Unlike `overwrite_partitions`, this also truncates target partitions that receive no rows.
        """
        existed = self.exists()
        written = self.overwrite_partitions(df, preclustered_df)
        unwritten = (
            {()} if partitions is None else set(map(tuple, partitions)) - written
        )
        if not existed or not unwritten:
            return
        stored = self._stored_partitions(
            None if partitions is None else {p[:1] for p in unwritten}
        )
        stale = {p for p in stored - written if unwritten.intersection(_prefixes(p))}
        in_use = {
            (),
            *(
                prefix
                for partition in stored - stale
                for prefix in _prefixes(partition)
            ),
        }
        # Truncate the highest-level directory holding only stale partitions in one operation.
        for stale_prefix in {
            next(f for f in _prefixes(p) if f not in in_use) for p in stale
        }:
            self._empty_partition(stale_prefix)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.format).options(
            **_PARTITION_TIMESTAMP_OPTIONS
        )

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        string_columns = [
            n
            for n in self.partition_by
            if isinstance(self.schema[n].dataType, StringType)
        ]
        df = reader.schema(self.schema).load(paths).select(*self.schema.names)
        return df.fillna("", subset=string_columns) if string_columns else df

    def _stored_partitions(self, among: Collection[Partition] | None) -> set[Partition]:
        if not self.exists():
            return set()
        existing_df = self.read() if among is None else self.read_partitions(among)
        distinct_df = existing_df.select(*self.partition_by).distinct()
        return {
            tuple(row[0])
            for row in distinct_df.select(_as_partition(F.struct("*"))).collect()
        }

    def _write_clustered(
        self,
        df: DataFrame,
        mode: str,
        metric: Column,
        preclustered_df: DataFrame | None = None,
    ) -> Any:
        """Rebalance and write few files per partition. AQE splits oversized partitions."""
        output_df = self.completed(df).hint("rebalance", *self.partition_by)
        if preclustered_df is not None:
            names = self.schema.names
            output_df = output_df.select(*names).union(
                self.completed(preclustered_df).select(*names)
            )
        with preferring(
            df.sparkSession,
            _MANY_WRITERS_CONF if self.partition_by else _FEW_WRITERS_CONF,
        ):
            return self._write(output_df, mode, metric)

    def _write(self, df: DataFrame, mode: str, metric: Column) -> Any:
        """Write `df` and return the aggregate `metric` observed during the write."""
        if mode == "overwrite" and not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to overwrite")
        observation = Observation()
        writer = (
            df.select(*self.schema.names)
            .observe(observation, metric.alias("measure"))
            .write.format(self.format)
            .options(
                **_PARTITION_TIMESTAMP_OPTIONS,
                **_NO_CHECKSUM_OPTIONS,
                partitionOverwriteMode="dynamic",
            )
            .options(
                **({"maxRecordsPerFile": self.file_rows} if self.file_rows else {})
            )
            # With the default attempt id, an append would also commit files left by a killed run.
            .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
            .partitionBy(*self.partition_by)
        )
        with preferring(df.sparkSession, _PARQUET_TIMESTAMP_CONF):
            writer.save(self.path, mode=mode)
        return observation.get["measure"]

    def _empty_partition(self, partition: Partition) -> None:
        values = dict(zip(self.partition_by, partition, strict=False))
        root, columns, schema = self.path, self.partition_by, self.schema
        if len(partition) > 1:
            # Spark lists the entire target, so use the top-level partition as the table root.
            first_column, *columns = columns
            first_value = values.pop(first_column) or _HIVE_DEFAULT_PARTITION
            encoded_value = next(
                name for name in self.leading_values() if unquote(name) == first_value
            )
            root = f"{root}/{first_column}={encoded_value}"
            schema = StructType(
                [field for field in schema if field.name != first_column]
            )
        spec = ", ".join(f"{n} = :{n}" if n in values else n for n in columns)
        reader = self._reader().option("partitionOverwriteMode", "static")
        target_df = reader.schema(schema).load(root)
        self.spark.sql(
            f"INSERT OVERWRITE {{target}} PARTITION ({spec}) SELECT * FROM {{nothing}}",
            args=values,
            target=target_df,
            nothing=empty(self.spark, target_df.schema).drop(*values),
        )


def collect_partitions(values: Column) -> Column:
    """Aggregate structs of partition column values into the distinct `Partition`s, as arrays."""
    return F.transform(F.collect_set(values), _as_partition)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def _to_sql_literal(value: str, data_type: DataType) -> str:
    """Render a partition value as a SQL literal, hex-encoded to avoid escaping."""
    text = f"{value}Z" if isinstance(data_type, TimestampType) else value
    return f"CAST(string(X'{text.encode().hex()}') AS {data_type.simpleString()})"


def _as_partition(values: Column) -> Column:
    return F.map_values(
        F.from_json(
            F.to_json(values, _PARTITION_TIMESTAMP_OPTIONS), "map<string, string>"
        )
    )


def _prefixes(partition: Partition) -> list[Partition]:
    """Return every prefix of `partition`, from the table root to the partition itself."""
    return [partition[:depth] for depth in range(len(partition) + 1)]
