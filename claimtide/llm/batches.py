"""Pass text to NumPy in size-bounded batches, and shuffle small records in compressed blocks."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "bucket int, block binary"
SLICE_BYTES = 4 << 20
# Maximum number of blocks to partition records into per pass, so blocks stay worth compressing.
FAN_OUT = 2048


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices, each weighing under `limit` without its last item."""
    slice_ids = (np.cumsum(weights) - weights) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [
        slice(start, end) for start, end in zip(starts, [*starts[1:], len(weights)])
    ]


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about `limit` bytes each, without splitting any text."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), limit
    )


def make_text_udf(
    start: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that calls `start` once per task and maps its result over text slices."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = start()
        for texts in batches:
            for text_slice in slice_texts(texts, slice_bytes):
                yield func(texts[text_slice])

    return F.arrow_udf(apply, result_type)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets, including the end."""
    _, offsets, data = (values := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of `counts[i]` values that begin at `starts[i]` and increase by `step`."""
    offsets = lengths_to_offsets(counts)
    return (
        np.repeat(starts - offsets[:-1] * step, counts) + np.arange(offsets[-1]) * step
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def pack_blocks(records: pa.Table, n_buckets: int) -> pa.RecordBatch:
    """Pack records as `BLOCK_SCHEMA` for `map_buckets`. Each `bucket` must be below `n_buckets`."""
    return _pack(records, _plan_shuffle_spans(n_buckets)[0])


def map_buckets(
    blocks: DataFrame, n_buckets: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to all records of each bucket, with no ordering guarantee.

    With more than `FAN_OUT` buckets, records are radix-partitioned over several shuffles, one digit
    of the bucket ID at a time. In each shuffle, a task holds about one bucket's worth of data.
    """
    spans = _plan_shuffle_spans(n_buckets)
    for span, next_span in zip(spans, spans[1:]):
        salted = blocks.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(span)))
        blocks = salted.groupBy("bucket", "salt").applyInArrow(
            _make_repacker(next_span), BLOCK_SCHEMA
        )
    return blocks.groupBy("bucket").applyInArrow(
        lambda group: func(_unpack(group)), schema
    )


def _plan_shuffle_spans(n_buckets: int) -> list[int]:
    """Return the number of buckets per block for each shuffle stage."""
    spans = [1]
    while spans[0] * FAN_OUT < n_buckets:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def _make_repacker(span: int) -> Callable[[pa.Table], pa.Table]:
    return lambda blocks: pa.table(_pack(_unpack(blocks), span))


def _pack(records: pa.Table, span: int) -> pa.RecordBatch:
    block_ids = records["bucket"].to_numpy() // span
    order = np.argsort(block_ids, kind="stable")
    records = records.take(order).combine_chunks()
    block_ids = block_ids[order]
    starts = np.flatnonzero(run_start_mask(block_ids))
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    blocks = []
    for start, end in zip(starts, [*starts[1:], len(block_ids)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write(records[start:end])
        blocks.append(sink.getvalue().to_pybytes())
    columns = [pa.array(block_ids[starts], pa.int32()), pa.array(blocks, pa.binary())]
    return pa.record_batch(columns, ["bucket", "block"])


def _unpack(blocks: pa.Table) -> pa.Table:
    open_stream = partial(
        pa.ipc.open_stream, options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    tables = [open_stream(block.as_buffer()).read_all() for block in blocks["block"]]
    return pa.concat_tables(tables).combine_chunks()
