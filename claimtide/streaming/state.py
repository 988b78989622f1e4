"""Streaming state that persists across micro-batches and stays correct when a batch is retried."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtide.claims import COUNT, build_schema
from claimtide.lake import Lake

# Part of the partition layout: it cannot be changed for a stream that has already run.
BATCHES_PER_EPOCH = 200


def deduplicate_stream(stream_df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Emit each distinct `identity` once, in the batch where it first occurs. Requires update mode.

    `dropDuplicates` would shuffle every duplicate of a hot key to one task, whereas an aggregation
    combines them before the shuffle. The state has no watermark, as a resend can be months late.
    """
    batch_time = F.col("_batch_time")
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*identity)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def track_max_per_key(stream_df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Emit each key's maximum string `value` when it increases, with the old one as `displaced`.

    Requires update mode. A running maximum loses its previous value, so Spark's state store holds
    a key's maximum for every batch that contained the key. A batch looks up only its own keys.
    Values are pre-aggregated before and after the shuffle, so a hot key neither skews one task nor
    adds one value per task to the state. Python processes whole Arrow batches, never single keys.
    """

    def partial_max_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maxima = (
                pa.table(batch)
                .group_by("key", use_threads=False)
                .aggregate([("value", "max")])
            )
            yield from pa.table(
                {"key": maxima["key"], "value": maxima["value_max"]}
            ).to_batches()

    def max_value_where(time_filter: Callable[[Column], Column]) -> Column:
        return F.array_max(
            F.filter("offers", lambda entry: time_filter(entry["time"]))["value"]
        )

    # In a streaming query, current_timestamp() is the micro-batch's checkpointed timestamp.
    batch_time = F.current_timestamp()
    schema = "key string, value string"
    return (
        stream_df.select(key.alias("key"), value.alias("value"))
        .mapInArrow(partial_max_by_key, schema)
        .repartition("key")
        .mapInArrow(partial_max_by_key, schema)
        .withColumn("time", batch_time)
        .groupBy("key")
        .agg(F.collect_list(F.struct("time", "value")).alias("offers"))
        .select(
            max_value_where(lambda time: time == batch_time).alias("value"),
            max_value_where(lambda time: time != batch_time).alias("displaced"),
        )
        .where(F.col("displaced").isNull() | (F.col("value") > F.col("displaced")))
    )


class BatchLog:
    """A log of rows appended by a stream, partitioned by `epoch` and `batch_id`."""

    def __init__(self, lake: Lake, path: str, schema: StructType) -> None:
        self._columns = schema.names
        table_schema = build_schema(*schema, epoch=COUNT, batch_id=COUNT)
        self._table = lake.table(path, table_schema, ("epoch", "batch_id"))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, overwriting any earlier attempt."""
        self._store(df, batch_id // BATCHES_PER_EPOCH, batch_id)

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self._table.read_or_empty().select(*self._columns)

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows of one batch."""
        return self._select(
            batch_id // BATCHES_PER_EPOCH, F.col("batch_id") == batch_id
        )

    def _store(self, df: DataFrame, epoch: int, batch_id: int) -> None:
        partition_df = df.withColumns(
            {"epoch": F.lit(epoch), "batch_id": F.lit(batch_id)}
        )
        self._table.overwrite_one_partition(partition_df)

    def _select(self, epoch: int, batch_filter: Column) -> DataFrame:
        epoch_df = self._table.read_leading(
            lambda partition_value: int(partition_value) == epoch
        )
        return epoch_df.where(batch_filter).select(*self._columns)


class CompactedBatchLog(BatchLog):
    """A batch log that is always read in full, compacted to bound the number of files read.

    Each epoch starts with the output of `compact_fn` on the previous epoch, and older epochs are
    never read again. Readers must tolerate duplicate and stale rows.
    """

    def __init__(
        self,
        lake: Lake,
        path: str,
        schema: StructType,
        compact_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(lake, path, schema)
        self._condense = compact_fn

    def write(self, df: DataFrame, batch_id: int) -> None:
        epoch, index_in_epoch = divmod(batch_id, BATCHES_PER_EPOCH)
        if epoch and not index_in_epoch:
            self._store(self._condense(self.before(batch_id)), epoch, batch_id - 1)
        super().write(df, batch_id)

    def read(self) -> DataFrame:
        # Read two epochs, as the latest one's compacted rows may not have been written yet.
        recent_epochs = sorted(self._table.leading_values(), key=int)[-2:]
        return self._table.read_leading(lambda epoch: epoch in recent_epochs).select(
            *self._columns
        )

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows retained from batches before `batch_id`."""
        return self._select(
            (batch_id - 1) // BATCHES_PER_EPOCH, F.col("batch_id") < batch_id
        )


class LiveTable:
    """A small result table that a stream rewrites after every batch.

    Writes alternate between two `slot` partitions (double buffering). The previous snapshot stays
    intact while the next is written, both for readers and for batch retries.
    """

    def __init__(self, lake: Lake, path: str, schema: StructType) -> None:
        self._columns = schema.names
        self._table = lake.table(
            path, build_schema(*schema, batch_id=COUNT, slot=COUNT), ("slot",)
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` as the snapshot for `batch_id`."""
        batch_id_col = F.lit(batch_id).cast(COUNT)
        partition_df = df.withColumns(
            {"batch_id": batch_id_col, "slot": batch_id_col % 2}
        )
        self._table.overwrite_one_partition(partition_df)

    def add(self, deltas_df: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Add `deltas_df` to the previous batch's snapshot, summing all columns except `keys`."""
        previous_df = self._table.read_or_empty().where(
            (F.col("slot") == (batch_id - 1) % 2) & (F.col("batch_id") == batch_id - 1)
        )
        sums = [F.sum(name).alias(name) for name in self._columns if name not in keys]
        combined_df = previous_df.select(*self._columns).union(
            deltas_df.select(*self._columns)
        )
        self.write(combined_df.groupBy(*keys).agg(*sums), batch_id)

    def read(self) -> DataFrame:
        """Return the latest snapshot."""
        df = self._table.read_or_empty()
        latest_batch_id = df.select(F.max("batch_id")).scalar()
        return df.where(F.col("batch_id") == latest_batch_id).select(*self._columns)
