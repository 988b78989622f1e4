"""Run checkpointed streaming queries and restart them on failure."""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from time import sleep

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.lake import Lake
from claimtide.session import cached
from claimtide.sources.files import ScratchFolder, exists
from claimtide.sources.tables import empty

log = logging.getLogger(__name__)

# Slices are processed sequentially, so stage each as multiple files for read parallelism.
_SLICE_FILE_ROWS = 10_000


@dataclass(frozen=True, kw_only=True)
class StreamSettings:
    """Trigger, batch size and retry settings for a streaming job.

    If `trigger_interval` is None, the job processes the available data and returns. If
    `events_per_batch` is None, batch size is unbounded. `restart_waits` lists the delay in seconds
    before each retry. `after_batch` is called with the batch id once the batch's output is
    written; if it raises, the batch is not committed.
    """

    trigger_interval: str | None = "60 seconds"
    events_per_batch: int | None = 50_000
    restart_waits: tuple[float, ...] = (10, 20)
    after_batch: Callable[[int], None] | None = None


def consume(
    job_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    lake: Lake,
    settings: StreamSettings,
    output_mode: str = "append",
) -> None:
    """Call `write_batch` on each micro-batch, resuming from the checkpoint of `job_name`.

    An uncommitted batch is replayed with the same id and rows, so `write_batch` must be
    idempotent. The last error is raised once retries are exhausted. For stateless streams (those
    in append mode), batches larger than `events_per_batch` are split into slices.
    """
    cause = None

    def write_and_notify(df: DataFrame, output_batch_id: int) -> None:
        write_batch(df, output_batch_id)
        if settings.after_batch:
            settings.after_batch(output_batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal cause
        try:
            if output_mode == "append":
                _process_in_slices(
                    job_name,
                    batch,
                    batch_id,
                    write_and_notify,
                    lake,
                    settings.events_per_batch,
                )
            else:
                write_and_notify(batch, batch_id)
        except Exception as error:
            # Redact the message: Spark logs errors raised here, and it could contain claim data.
            cause = error
            raise RuntimeError(
                f"Batch {batch_id} raised {type(error).__name__}"
            ) from None

    def run_query() -> None:
        nonlocal cause
        cause, interval = None, settings.trigger_interval
        query = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{lake.progress_path}/{job_name}/stream")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            raise error from cause
        finally:
            query.stop()

    for retry_delay in settings.restart_waits:
        try:
            return run_query()
        except StreamingQueryException as error:
            error_type = type(cause or error).__name__
            log.warning(
                "%s failed (%s); restarting in %s s", job_name, error_type, retry_delay
            )
            sleep(retry_delay)
    return run_query()


def _process_in_slices(
    job_name: str,
    batch: DataFrame,
    batch_id: int,
    handler: Callable[[DataFrame, int], None],
    lake: Lake,
    max_rows: int | None,
) -> None:
    """Process a batch whole, or in slices of at most `max_rows` that each get their own batch id.

    The journal records how the latest oversized batch was split, how many slices are `done`, and
    the batch id offset (`shift`) caused by earlier slices. A restart follows the recorded plan
    even if `max_rows` has changed.
    """
    journal = lake.journal(f"{job_name}/slices")
    plan = journal.latest() or {"batch": -1, "slices": 1, "shift": 0}
    if plan["batch"] != batch_id:
        id_offset = plan["shift"] + plan["slices"] - 1
        if max_rows is None:
            return handler(batch, batch_id + id_offset)
        with cached(batch):
            if (slices := _required_slice_count(batch, max_rows)) == 1:
                return handler(batch, batch_id + id_offset)
            journal.append(batch=batch_id, slices=slices, shift=id_offset, done=0)
            return _process_in_slices(
                job_name, batch, batch_id, handler, lake, max_rows
            )

    # Stage the batch partitioned by slice to avoid rescanning it for every slice.
    staging_dir = f"{lake.progress_path}/{job_name}/slices"
    scratch = ScratchFolder(lake.spark, staging_dir)
    try:
        sliced_df = batch.withColumn("_slice", _slice_id(batch, plan["slices"]))
        writer = sliced_df.hint("rebalance", "_slice").write.partitionBy("_slice")
        writer.option("maxRecordsPerFile", _SLICE_FILE_ROWS)
        writer.parquet(f"{staging_dir}/{scratch.name}/rows")
        for slice_id in range(plan["done"], plan["slices"]):
            path, spark = (
                f"{staging_dir}/{scratch.name}/rows/_slice={slice_id}",
                batch.sparkSession,
            )
            df = empty(spark, batch.schema)
            if exists(spark, path):
                df = spark.read.schema(batch.schema).parquet(path)
            handler(df, batch_id + plan["shift"] + slice_id)
            journal.append(**plan | {"done": slice_id + 1})
    finally:
        scratch.remove()


def _required_slice_count(batch: DataFrame, max_rows: int) -> int:
    """Return a slice count that keeps every slice within `max_rows`.

    Duplicates of a message hash to the same slice and count once.
    """
    if (row_count := batch.count()) <= max_rows:
        return 1
    slices = math.ceil(row_count / max_rows * 1.1)
    distinct_df = batch.select(*_identity_columns(batch)).distinct()

    def exceeds_limit(df: DataFrame) -> bool:
        return (
            df.groupBy(_slice_id(batch, slices)).count().agg(F.max("count")).first()[0]
            > max_rows
        )

    # Deduplication needs a shuffle, so skip it if the slices fit with duplicates included.
    while exceeds_limit(batch) and exceeds_limit(distinct_df):
        slices = math.ceil(slices * 1.25)
    return slices


def _slice_id(batch: DataFrame, slices: int) -> Column:
    return F.pmod(F.xxhash64(*_identity_columns(batch)), F.lit(slices))


def _identity_columns(batch: DataFrame) -> list[str]:
    return (
        ["message_id", "enqueued_at"]
        if "message_id" in batch.columns
        else batch.columns
    )
