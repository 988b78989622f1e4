"""Deduplicate and upsert versioned records by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STORED_COLUMN = "_stored"


@dataclass(frozen=True)
class VersionOrder:
    """Record precedence: highest `version`, then lowest `tie_breakers`. Nulls compare lowest."""

    version: str
    tie_breakers: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns used for ordering."""
        return (self.version, *self.tie_breakers)

    def best_first(self) -> list[Column]:
        """Return sort keys that put the highest-precedence version first."""
        return [
            F.desc_nulls_last(self.version),
            *map(F.asc_nulls_first, self.tie_breakers),
        ]

    def beats(self, other: Column) -> Column:
        """Return whether a row strictly outranks the struct `other`. True if `other` is null."""
        version = F.col(self.version)
        other_version = other[self.version]
        outranks = other.isNull() | F.coalesce(
            version > other_version, version.isNotNull()
        )
        if self.tie_breakers:
            other_tie_breakers = F.struct(
                *(other[name].alias(name) for name in self.tie_breakers)
            )
            outranks |= version.eqNullSafe(other_version) & (
                F.struct(*self.tie_breakers) < other_tie_breakers
            )
        return outranks


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, adding a 1-based row number in `rank_col`.

    For `n` up to 1,000, Spark also applies the limit before the shuffle, so each input partition
    shuffles at most `n` rows of even the largest group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Null keys form their own group."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(df: DataFrame, key: str, order: VersionOrder) -> DataFrame:
    """Deduplicate to the latest version of each key. All rows with a null key are retained."""
    deduplicated = first_per_group(
        df.where(F.col(key).isNotNull()), [key], order.best_first()
    )
    return deduplicated.unionByName(df.where(F.col(key).isNull()))


def with_stored_row(
    incoming: DataFrame, stored: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Add a `_stored` struct with `columns` from the matching stored row, or null if unmatched."""
    stored_structs = stored.select(
        key, F.struct(*dict.fromkeys(columns)).alias(STORED_COLUMN)
    )
    return incoming.join(stored_structs, key, "left")


def upsert_latest(
    stored: DataFrame, incoming: DataFrame, key: str, order: VersionOrder
) -> DataFrame:
    """Upsert `incoming` into `stored`, replacing a whole row only if it is strictly outranked.

    Both inputs must have one row per key. The upsert is idempotent and never deletes rows.
    """
    stored_structs = stored.select(key, F.struct(*stored.columns).alias(STORED_COLUMN))
    joined = incoming.withColumn("_arrived", F.lit(True)).join(
        stored_structs, key, "full"
    )
    use_incoming = F.col("_arrived") & order.beats(F.col(STORED_COLUMN))
    latest_row = F.when(use_incoming, F.struct(*stored.columns)).otherwise(
        F.col(STORED_COLUMN)
    )
    return joined.select(latest_row.alias("kept")).select("kept.*")
