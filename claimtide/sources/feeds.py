"""Streaming event sources: a landing directory or a Kafka topic."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A Kafka partition and offset are packed into one bigint, with the offset in the low 48 bits.
_OFFSET_BITS = 48
# By default Spark ignores files over a week older than the newest, which can skip backfills.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "365000d"}


class Feed(Protocol):
    """Interface for a streaming source."""

    def open(
        self,
        spark: SparkSession,
        events_per_batch: int | None,
        from_latest: bool = False,
    ) -> DataFrame:
        """Return a streaming DataFrame, limiting batch size unless `events_per_batch` is None.

        With `from_latest`, a broker consumer that has no checkpoint starts at the latest offsets.
        """


@dataclass(frozen=True)
class FolderFeed:
    """Streams files of any age from `path`, each holding about `events_per_file` events.

    Spark batches whole files, so `events_per_file` converts the event limit to a file limit;
    `consume` splits any batch that is still too large. Set `tasks` to repartition each batch when
    there are too few files to use all cores.
    """

    path: str
    schema: StructType
    events_per_file: int = 10_000
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    tasks: int | None = None

    def open(
        self,
        spark: SparkSession,
        events_per_batch: int | None,
        from_latest: bool = False,
    ) -> DataFrame:
        """See `Feed.open`. A directory has no offsets, so `from_latest` is ignored."""
        reader = spark.readStream.format(self.format).schema(self.schema)
        reader = reader.options(**_NO_FILE_AGE_LIMIT).options(**self.options)
        if events_per_batch is not None:
            max_files = max(1, events_per_batch // self.events_per_file)
            reader = reader.option("maxFilesPerTrigger", max_files)
        stream = reader.load(self.path)
        return stream.repartition(self.tasks) if self.tasks else stream

    def publish(self, events: DataFrame) -> None:
        """Append events to the feed, for example to backfill a consumer from a stored table."""
        writer = events.select(*self.schema.names).write.format(self.format)
        writer.option("maxRecordsPerFile", self.events_per_file).save(
            self.path, mode="append"
        )

    def batch_limit(self, spark: SparkSession, num_batches: int) -> int:
        """Return the `events_per_batch` to read existing files in about `num_batches` batches."""
        input_files = (
            spark.read.format(self.format)
            .schema(self.schema)
            .load(self.path)
            .inputFiles()
        )
        return max(1, math.ceil(len(input_files) / num_batches)) * self.events_per_file


@dataclass(frozen=True)
class KafkaFeed:
    """Streams messages from a topic on any Kafka-compatible broker.

    Requires Spark's Kafka connector on the classpath. `options`, such as `kafka.group.id` or the
    `kafka.sasl.*` credentials, are passed to the connector unchanged.
    """

    bootstrap_servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def open(
        self,
        spark: SparkSession,
        events_per_batch: int | None,
        from_latest: bool = False,
    ) -> DataFrame:
        """See `Feed.open`."""
        options = self.reader_options(events_per_batch, from_latest)
        return self.to_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def reader_options(
        self, events_per_batch: int | None, from_latest: bool
    ) -> dict[str, str]:
        """Build the Kafka connector options."""
        rate_limit = (
            {}
            if events_per_batch is None
            else {"maxOffsetsPerTrigger": str(events_per_batch)}
        )
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": "latest" if from_latest else "earliest",
            **rate_limit,
            **self.options,
        }

    @staticmethod
    def to_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to (`message_id`, `enqueued_at`, `body`) rows."""
        message_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
            "offset"
        )
        return records.select(
            message_id.alias("message_id"),
            F.col("timestamp").alias("enqueued_at"),
            F.col("value").alias("body"),
        )
