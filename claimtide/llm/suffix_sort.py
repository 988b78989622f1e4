"""Task-level kernels for finding duplicate windows: text segmentation and per-bucket suffix sort.

A window's *anchor* is its minimizer: the `ANCHOR_BYTES`-long substring with the smallest hash.
Equal windows therefore have equal anchors regardless of position (Roberts et al., "Reducing storage
requirements for biological sequence comparison", 2004). Adjacent windows usually share an anchor
and are shuffled as one *segment*, which costs about 4 bytes per window instead of its full length.

Segment schema: `id` and `version` (the document), `start` and `count` (the first window and the
number of windows), `anchor` (its offset in the segment), `content` and `bucket`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from claimtide.llm.batches import (
    get_bytes_and_offsets,
    concat_ranges,
    run_start_mask,
    slice_by_weight,
)

ANCHOR_BYTES = 16
# Sentinel `anchor` for a segment already known to be a full duplicate, which needs no content.
_SETTLED = -1
# Windows processed per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2 * _CHUNK_SIZE - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BucketLayout:
    """Bucketing scheme for windows of `window` bytes.

    Each window is hashed by its anchor into one of `regular` buckets. If that bucket is skewed
    (listed in `crowded`), the full window is hashed into one of `spare` overflow buckets instead.
    """

    window: int
    regular: int
    crowded: tuple[int, ...] = ()
    spare: int = 0

    @property
    def buckets(self) -> int:
        """Total number of buckets."""
        return self.regular + self.spare

    @property
    def anchor(self) -> int:
        """Anchor length in bytes."""
        return min(ANCHOR_BYTES, self.window)

    @property
    def reach(self) -> int:
        """Maximum number of windows per segment."""
        return self.window - self.anchor + 1

    @property
    def width(self) -> int:
        """Maximum segment length in bytes. Shorter segments are zero-padded."""
        return self.window + self.reach - 1


def cut(docs: pa.RecordBatch, layout: BucketLayout) -> pa.Table:
    """Split documents (`id`, `version`, `content`) into segments that cover every window.

    Segments that also occur in an earlier document of the batch are marked as duplicates here, so
    the content of a passage shared by millions of documents is emitted only once per batch.
    """
    ids = docs["id"].to_numpy()
    versions = docs["version"].to_numpy()
    data, offsets = get_bytes_and_offsets(docs["content"])
    data = np.concatenate((data, np.zeros(layout.width + 8, np.uint8)))
    n_windows = np.maximum(np.diff(offsets) - layout.window + 1, 0)
    n_windows[~(run_start_mask(ids) | run_start_mask(versions))] = 0
    is_window_start = np.repeat(
        np.tile([True, False], len(ids)),
        np.ravel([n_windows, np.diff(offsets) - n_windows], "F"),
    )
    starts, counts, anchors, buckets = _partition_segments(
        _as_uint64_view(data), is_window_start, layout
    )
    doc_idx = np.searchsorted(offsets, starts, "right") - 1

    content = sliding_window_view(data, layout.width)[starts]
    content *= np.tri(layout.width, dtype=np.uint8)[counts + layout.window - 2]
    is_duplicate = _copies(content, counts, ids[doc_idx])

    extends_prev = np.zeros(len(starts), bool)
    extends_prev[1:] = (
        is_duplicate[1:] & is_duplicate[:-1] & (starts[1:] == (starts + counts)[:-1])
    )
    run_idx = np.flatnonzero(~extends_prev)
    resolved = is_duplicate[run_idx]
    doc_idx = doc_idx[run_idx]
    content = content[run_idx]
    content[resolved] = 0
    buckets = np.where(
        resolved, (ids[doc_idx] + starts[run_idx]) % layout.regular, buckets[run_idx]
    )
    return pa.table(
        {
            "id": ids[doc_idx],
            "version": versions[doc_idx],
            "start": (starts[run_idx] - offsets[doc_idx]).astype(np.int32),
            "count": np.add.reduceat(counts, run_idx).astype(np.int32),
            "anchor": np.where(resolved, _SETTLED, anchors[run_idx]).astype(np.int16),
            "content": _to_binary_array(content),
            "bucket": buckets.astype(np.int32),
        }
    )


def repeats(segments: pa.Table, layout: BucketLayout) -> pa.Table:
    """Return a bucket's byte ranges (`id`, `version`, `start`, `end`) seen in earlier documents."""
    ids, counts, anchors = (
        segments[name].to_numpy() for name in ("id", "count", "anchor")
    )
    content_buffer = segments["content"].chunk(0).buffers()[1]
    data = np.zeros(len(ids) * layout.width + 8, np.uint8)
    data[:-8] = np.frombuffer(content_buffer, np.uint8, len(data) - 8)
    words = _as_uint64_view(data)
    bases = np.arange(len(ids)) * layout.width

    pending = anchors != _SETTLED
    is_dup = ~pending | _copies(
        data[:-8].reshape(len(ids), -1), np.where(pending, counts, 0), ids
    )
    first = np.where(is_dup, 0, layout.width)
    last = np.where(is_dup, counts.astype(int) - 1, -1)

    rows = np.flatnonzero(~is_dup)
    shared, groups = _group_shared_keys(
        _hash(words, bases[rows] + anchors[rows], layout.anchor), ids[rows]
    )
    rows = rows[shared]
    bounds = np.append(np.flatnonzero(run_start_mask(groups)), len(shared))
    for chunk in slice_by_weight(np.diff(bounds), 2 * _CHUNK_SIZE // layout.reach):
        row_slice = slice(bounds[chunk.start], bounds[chunk.stop])
        idx = rows[row_slice]
        sizes = counts[rows[row_slice]]
        group_ids = np.cumsum(run_start_mask(groups[row_slice]))
        suffixes = (
            concat_ranges(bases[idx], sizes),
            np.repeat(group_ids, sizes),
            np.repeat(ids[idx], sizes),
        )
        row, offset = np.divmod(
            _radix_sort(words, *suffixes, layout.window), layout.width
        )
        np.minimum.at(first, row, offset)
        np.maximum.at(last, row, offset)

    # All windows in a segment overlap, so its duplicate windows form one contiguous range.
    starts = segments["start"].to_numpy()
    ranges = {
        "id": ids,
        "version": segments["version"],
        "start": (starts + first).astype(np.int32),
        "end": (starts + last + layout.window).astype(np.int32),
    }
    return pa.table(ranges).filter(last >= 0)


def _radix_sort(
    words: np.ndarray,
    suffixes: np.ndarray,
    groups: np.ndarray,
    ids: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Return the suffixes whose first `max_depth` bytes match a suffix with a smaller document id.

    Uses an MSD radix sort: each pass sorts every group by its next few bytes and splits it where
    they differ. Single-document groups are pruned. Groups left at `max_depth` are equal windows.
    """
    depth = 0
    while depth < max_depth and len(suffixes):
        size = min(max_depth - depth, (64 - int(groups[-1]).bit_length()) // 8)
        digits = words[suffixes + depth].byteswap() >> np.uint64(64 - 8 * size)
        shared, groups = _group_shared_keys(
            groups.astype(np.uint64) << np.uint64(8 * size) | digits, ids
        )
        suffixes = suffixes[shared]
        ids = ids[shared]
        depth = depth + size
    return suffixes[ids > _min_id_per_group(ids, groups)]


def _group_shared_keys(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and group numbers of keys shared by multiple ids, sorted by key."""
    order = np.argsort(keys)
    is_new_key = run_start_mask(keys[order])
    groups = np.cumsum(is_new_key)
    has_multiple_ids = np.zeros(len(keys) + 1, bool)
    has_multiple_ids[groups[run_start_mask(ids[order]) & ~is_new_key]] = True
    shared = np.flatnonzero(has_multiple_ids[groups])
    return order[shared], groups[shared]


def _min_id_per_group(ids: np.ndarray, groups: np.ndarray) -> np.ndarray:
    min_ids = np.full(groups.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return min_ids[groups]


def _copies(content: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Flag segments that duplicate the first occurrence of their content and have a larger id."""
    codes = _to_binary_array(content).dictionary_encode().indices.to_numpy()
    is_later = ids > _min_id_per_group(ids, codes)
    # Padding is indistinguishable from zero bytes in the text, so compare lengths as well.
    original_counts = np.zeros(len(codes), counts.dtype)
    original_counts[codes[~is_later]] = counts[~is_later]
    return is_later & (counts == original_counts[codes])


def _partition_segments(
    words: np.ndarray, is_window_start: np.ndarray, layout: BucketLayout
) -> tuple[np.ndarray, ...]:
    """Return each segment's start offset, window count, anchor offset and bucket."""
    chunks = [
        _find_segments(
            words[start:], is_window_start[start : start + _CHUNK_SIZE], layout
        )
        + [[start], [0], [0]]
        for start in range(0, len(is_window_start), _CHUNK_SIZE)
    ]
    starts, counts, anchors = np.concatenate(
        [np.empty((3, 0), np.int64), *chunks], axis=1
    )
    buckets = _hash_to_bucket(
        _hash(words, starts + anchors, layout.anchor), layout.regular
    )
    if layout.crowded:
        is_skewed = np.isin(buckets, layout.crowded)
        n_splits = np.where(is_skewed, counts, 1)
        starts = concat_ranges(starts, n_splits)
        is_split = np.repeat(is_skewed, n_splits)
        counts, anchors, buckets = np.repeat(
            [counts, anchors, buckets], n_splits, axis=1
        )
        counts[is_split], anchors[is_split] = 1, 0
        overflow = _hash_to_bucket(
            _hash(words, starts[is_split], layout.window), layout.spare
        )
        buckets[is_split] = layout.regular + overflow
    return starts, counts, anchors, buckets


def _find_segments(
    words: np.ndarray, is_window_start: np.ndarray, layout: BucketLayout
) -> np.ndarray:
    size = len(is_window_start)
    max_windows = layout.reach
    hashes = _hash(words, slice(size + max_windows - 1), layout.anchor)
    rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < max_windows:
        step = min(span, max_windows - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step
    anchors = (rolling_min & _POSITION_MASK).view(np.int64)

    bounds = np.flatnonzero(
        run_start_mask(hashes[anchors]) | run_start_mask(is_window_start)
    )
    is_valid = is_window_start[bounds]
    run_starts = bounds[is_valid]
    run_ends = np.append(bounds[1:], size)[is_valid]
    # Periodic text can keep the same anchor beyond the maximum segment length, so split long runs.
    n_splits = (run_ends - run_starts + max_windows - 1) // max_windows
    starts = concat_ranges(run_starts, n_splits, max_windows)
    counts = np.minimum(np.repeat(run_ends, n_splits) - starts, max_windows)
    return np.stack((starts, counts, anchors[starts] - starts))


def _as_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return an overlapping view of `data` with a little-endian uint64 at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def _hash(words: np.ndarray, starts: np.ndarray | slice, length: int) -> np.ndarray:
    hashes = np.uint64(length)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = hashes ^ words[offset:][starts]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes * _HASH_MULTIPLIER >> np.uint64(32)) % np.uint64(n_buckets)).astype(
        np.int64
    )


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
    )
