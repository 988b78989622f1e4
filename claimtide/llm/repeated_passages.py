"""Remove passages duplicated from an earlier document, using a depth-limited suffix sort.

No full suffix array is built. Suffixes are partitioned so that equal prefixes share a bucket, and
each bucket is radix-sorted on the first `min_bytes` bytes only; see `suffix_sort`. Hashes are used
only for partitioning. Every removed passage is verified byte by byte.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide.llm.batches import BLOCK_SCHEMA, map_buckets, pack_blocks, slice_texts
from claimtide.llm.columns import text_or_empty, expand_struct
from claimtide.llm.suffix_sort import BucketLayout, cut, repeats
from claimtide.session import materialize_as_table

_DOCUMENT_KEYS = ("id", "version")
# Skew threshold (a multiple of the mean bucket load), and bytes sampled per bucket to detect skew.
_CROWDED, _PROBE_BYTES = 3, 16_000


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    text: str = "text",
    doc_id: str = "doc_id",
    bucket_bytes: int = 6 << 20,
) -> DataFrame:
    """Remove substrings of at least `min_bytes` that also occur in a document with a smaller id.

    Returns one row per input row, with `doc_id`, `n_bytes`, `spans` (the maximal removed ranges as
    `start` and exclusive `end` in UTF-8 bytes), `kept` (the remaining bytes) and `kept_text` (those
    bytes decoded, with U+FFFD for any partially removed character). Other columns are ignored.

    Nothing is removed from null, empty or short texts. Rows with a null id are left intact and
    never cause removals elsewhere. Rows that share an id are not deduplicated against each other.
    Empty input yields no rows. Each task suffix-sorts about `bucket_bytes` of text at a time.
    """
    if not 8 <= min_bytes <= 2000:
        raise ValueError("min_bytes must be from 8 to 2000")
    texts = docs.select(
        F.col(doc_id).cast("long").alias("id"),
        text_or_empty(text).cast("binary").alias("content"),
    )
    total_bytes, has_id_conflicts = _get_corpus_stats(texts)
    # Hash to distinguish texts that share an id. Otherwise use a constant, which is free to shuffle.
    version = F.xxhash64("content") if has_id_conflicts else F.lit(0).cast("long")
    texts = texts.withColumn("version", version)
    keyed_df = texts.where(F.col("id").isNotNull())
    layout = _spread(
        keyed_df,
        BucketLayout(min_bytes, max(1, math.ceil(total_bytes / bucket_bytes))),
        bucket_bytes,
    )

    # Sort so that a retried task forms the same batches and resolves the same segments.
    sorted_df = keyed_df.sortWithinPartitions(*_DOCUMENT_KEYS)
    blocks_df = _map_segments(
        sorted_df,
        layout,
        lambda segments: pack_blocks(segments, layout.buckets),
        BLOCK_SCHEMA,
    )
    repeats_df = map_buckets(
        blocks_df,
        layout.buckets,
        lambda segments: repeats(segments, layout),
        "id long, version long, start int, end int",
    )
    spans_df = _merge_spans(materialize_as_table(repeats_df, "repeats"))
    joined_df = texts.join(spans_df, list(_DOCUMENT_KEYS), "left")
    joined_df = joined_df.withColumn("spans", F.coalesce("spans", F.array()))
    remaining_bytes = _without(F.col("content"), F.col("spans"))
    return expand_struct(joined_df, F.struct(remaining_bytes.alias("kept"))).select(
        F.col("id").alias(doc_id),
        F.length("content").cast("long").alias("n_bytes"),
        "spans",
        "kept",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )


def _get_corpus_stats(texts: DataFrame) -> tuple[int, bool]:
    """Return the total size in bytes and whether any id has multiple distinct texts."""
    hashed_df = texts.select(
        "id", F.length("content").alias("size"), F.xxhash64("content").alias("h")
    )
    id_stats_df = hashed_df.groupBy("id").agg(
        F.sum("size").alias("size"), (F.min("h") != F.max("h")).alias("shared")
    )
    total_bytes, has_id_conflicts = id_stats_df.agg(
        F.sum("size"), F.bool_or("shared")
    ).first()
    return total_bytes or 0, bool(has_id_conflicts)


def _spread(texts: DataFrame, layout: BucketLayout, bucket_bytes: int) -> BucketLayout:
    """Return `layout` with spare buckets for skewed anchors that have too many distinct contexts.

    Skew is estimated from a small sample, which affects only how the work is partitioned.
    """
    sample_df = texts.sample(min(1.0, _PROBE_BYTES / bucket_bytes), seed=0)
    loads_df = _map_segments(
        sample_df, layout, _to_content_batch, "bucket int, content binary"
    ).distinct()
    loads_df = materialize_as_table(loads_df.groupBy("bucket").count(), "bucket-loads")
    mean_load = (loads_df.agg(F.sum("count")).first()[0] or 0) / layout.regular
    skewed_buckets = dict(
        loads_df.where(F.col("count") > _CROWDED * mean_load).collect()
    )
    if not skewed_buckets:
        return layout
    n_spare = math.ceil(sum(skewed_buckets.values()) / mean_load * layout.reach / 2)
    return replace(layout, crowded=tuple(skewed_buckets), spare=n_spare)


def _to_content_batch(segments: pa.Table) -> pa.RecordBatch:
    buckets, contents = (
        segments[name].combine_chunks() for name in ("bucket", "content")
    )
    return pa.record_batch({"bucket": buckets, "content": contents.cast(pa.binary())})


def _map_segments(
    texts: DataFrame,
    layout: BucketLayout,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["content"]):
                yield func(cut(batch[row_slice], layout))

    return texts.mapInArrow(map_batches, schema)


def _merge_spans(intervals_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent intervals into a sorted `spans` array.

    A document has fewer intervals than bytes, so they fit in a single task.
    """
    window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = intervals_df.withColumn("apart", F.col("start") > prev_max_end)
    span_id = F.count_if("apart").over(window.rowsBetween(Window.unboundedPreceding, 0))
    merged_df = (
        flagged_df.withColumn("run", span_id)
        .groupBy(*_DOCUMENT_KEYS, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    spans_df = merged_df.groupBy(*_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    return materialize_as_table(spans_df, "spans")


def _without(content: Column, spans: Column) -> Column:
    def extract_gap(start: Column, end: Column) -> Column:
        return F.substring(content, start + 1, end - start).cast("string")

    gaps = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length(content)),
        extract_gap,
    )
    # `array_join` requires strings, and casts between binary and string preserve every byte.
    return F.array_join(gaps, "").cast("binary")
