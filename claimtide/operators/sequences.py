"""Skew-tolerant window functions.

A standard window sorts all rows of a key in one task. Here each hot key is range-partitioned into
slices that run in separate tasks. One partial aggregate per slice, such as its sum or last value,
is shared with the other slices, so the result matches the standard window exactly. If there are no
hot keys, only the standard window runs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from claimtide.operators.skew import PROBES, HotKeys, find_hot_keys, downsample

_SLICE = "_slice"
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated per slice.

    `over` is applied to the rows within a slice, then across each key's per-slice `summary` values.
    `combine` merges the within-slice and cross-slice results; the latter is null for unsliced keys.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag(value: Column) -> SlicedWindowFunction:
    """Return `value` from the previous row, or null for the first row."""
    return _offset_function(value, F.lag, F.max_by)


def lead(value: Column) -> SlicedWindowFunction:
    """Return `value` from the next row, or null for the last row."""
    return _offset_function(value, F.lead, F.min_by)


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null `value`, including the current row."""
    return SlicedWindowFunction(
        value,
        lambda column, window: F.sum(column).over(_preceding_frame(window)),
        lambda column, _: F.sum(column),
        lambda in_slice, cross_slice: F.zeroifnull(cross_slice)
        + F.zeroifnull(in_slice)
        + value,
    )


def position() -> SlicedWindowFunction:
    """Return the 1-based row number within each key, as a bigint."""
    return running_sum(F.lit(1))


def running_min(value: Column) -> SlicedWindowFunction:
    """Return the minimum non-null `value` up to and including the current row."""
    return SlicedWindowFunction(
        value,
        lambda column, window: F.min(column).over(_preceding_frame(window)),
        lambda column, _: F.min(column),
        lambda in_slice, cross_slice: F.least(value, in_slice, cross_slice),
    )


def total(value: Column) -> SlicedWindowFunction:
    """Return the sum of `value` over all rows with the same key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedWindowFunction(
        value,
        lambda column, window: F.sum(column).over(window.rowsBetween(*unbounded_frame)),
        lambda column, _: F.sum(column),
        lambda in_slice, cross_slice: F.coalesce(cross_slice, in_slice),
    )


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key. Create with `of`, chain `scan` and `where`, then use `rows`."""

    _frame: DataFrame
    _order: tuple[Column | str, ...]
    _hot: HotKeys

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> Self:
        """Order `df` within `keys`. `order_by` is ascending and must be unique within each key."""
        hot_keys = find_hot_keys(df, keys, [*keys, *order_by])
        sliced = (
            df.withColumn(_SLICE, _slice_number(df, order_by, hot_keys))
            if hot_keys
            else df
        )
        return cls(sliced, tuple(order_by), hot_keys)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self._frame.drop(_SLICE)

    def where(self, condition: Column) -> Self:
        """Filter rows. Later scans see only the matching rows and need no additional shuffle."""
        return replace(self, _frame=self._frame.where(condition))

    def scan(self, **functions: SlicedWindowFunction) -> Self:
        """Add one column per named window function."""
        df, partition_cols = self._frame, self._hot.keys
        cross_slice = dict.fromkeys(functions, F.lit(None))
        if self._hot:
            partition_cols = (*partition_cols, _SLICE)
            # Safe to broadcast: one row per slice, and at most a few slices per shuffle partition.
            cross_slice_df = F.broadcast(self._from_other_slices(functions))
            df = df.join(
                cross_slice_df, F.struct(*partition_cols) == F.col("_group"), "left"
            )
            cross_slice = {name: F.col("_outside")[name] for name in functions}
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        results = {
            name: fn.combine(fn.over(fn.value, window), cross_slice[name])
            for name, fn in functions.items()
        }
        return replace(self, _frame=df.withColumns(results).drop("_group", "_outside"))

    def _from_other_slices(
        self, functions: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        keys = self._hot.keys
        sort_key = F.struct(*self._order)
        summaries = (
            self._frame.where(self._hot.contains_row())
            .groupBy(*keys, _SLICE)
            .agg(
                *(
                    fn.summary(fn.value, sort_key).alias(name)
                    for name, fn in functions.items()
                )
            )
        )
        window = Window.partitionBy(*keys).orderBy(_SLICE)
        cross_slice = [
            fn.over(F.col(name), window).alias(name) for name, fn in functions.items()
        ]
        return summaries.select(
            F.struct(*keys, _SLICE).alias("_group"),
            F.struct(*cross_slice).alias("_outside"),
        )


def _offset_function(
    value: Column, offset_fn: Callable, summary_fn: Callable
) -> SlicedWindowFunction:
    # Wrapping in a struct distinguishes a null value from a missing row at the slice boundary.
    return SlicedWindowFunction(
        F.struct(value.alias("value")),
        lambda column, window: offset_fn(column).over(window),
        summary_fn,
        lambda in_slice, cross_slice: F.coalesce(in_slice, cross_slice)["value"],
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _slice_number(
    df: DataFrame, order_by: Sequence[Column | str], hot_keys: HotKeys
) -> Column:
    """Return a slice ID, non-decreasing within a hot key, with about `rows_per_task` rows each."""
    sort_key = F.struct(F.xxhash64(*hot_keys.keys).alias("_key"), *order_by)
    stride = max(1, hot_keys.rows_per_task // PROBES)
    sample = downsample(
        df.where(hot_keys.contains_row()), stride, [*hot_keys.keys, *order_by]
    )
    sampled_keys = sample.select(sort_key.alias("place"))
    rank = F.row_number().over(Window.partitionBy("place._key").orderBy("place"))
    num_bounds, bounds_json = (
        sampled_keys.withColumn("rank", rank)
        .where(F.col("rank") % (hot_keys.rows_per_task // stride) == 0)
        .agg(
            F.count("*"),
            F.to_json(
                F.sort_array(F.collect_list("place")), _MICROSECOND_TIMESTAMP_OPTIONS
            ),
        )
        .first()
    )
    bounds = F.from_json(
        F.lit(bounds_json),
        ArrayType(sampled_keys.schema["place"].dataType),
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) < sort_key, index + step
        ).otherwise(index)

    # Binary search for the number of slice boundaries below the row's sort key.
    steps = F.lit([1 << bit for bit in range(num_bounds.bit_length(), -1, -1)])
    return F.when(
        hot_keys.contains_row(), F.aggregate(steps, F.lit(0), advance)
    ).otherwise(0)
