"""Data quality expectations, evaluated as aggregations over all rows of a table.

An expectation passes if the fraction of evaluated values that satisfy it is at least `mostly`, or
if there are no values to evaluate. Only `NotNull` evaluates nulls. An expectation whose column is
missing or has the wrong type fails without blocking the rest of the suite.
"""

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from functools import reduce
from operator import and_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from claimtide.operators.rules import failure_reasons
from claimtide.operators.skew import salted_lookup_join


@dataclass(frozen=True)
class Expectation:
    """A validation rule for one column. Column names are case-sensitive."""

    rule: ClassVar[str]
    column_type: ClassVar[type[DataType]] = DataType

    column: str
    _: KW_ONLY
    mostly: float = 1.0

    def fits(self, schema: StructType) -> bool:
        """Return whether the rule can be evaluated against `schema`."""
        return self.column in schema.names and isinstance(
            schema[self.column].dataType, self.column_type
        )

    def evaluates(self) -> Column:
        """Return a predicate matching the rows that the rule applies to."""
        return _quoted_column(self.column).isNotNull()

    def is_broken(self) -> Column:
        """Return a predicate that is true when an evaluated row violates the rule."""
        return F.lit(False)


@dataclass(frozen=True)
class NotNull(Expectation):
    """Expect values to be non-null."""

    rule = "not_null"

    def evaluates(self) -> Column:
        return F.lit(True)

    def is_broken(self) -> Column:
        return _quoted_column(self.column).isNull()


@dataclass(frozen=True)
class Between(Expectation):
    """Expect numbers to be within inclusive bounds. Both bounds are optional; NaN always fails."""

    rule = "between"
    column_type = NumericType

    low: float | None = None
    high: float | None = None

    def is_broken(self) -> Column:
        value = _quoted_column(self.column)
        return F.isnan(value) | (value < F.lit(self.low)) | (value > F.lit(self.high))


@dataclass(frozen=True)
class InSet(Expectation):
    """Expect strings to exactly match one of `values`."""

    rule = "in_set"
    column_type = StringType

    values: tuple[str, ...] = ()

    def is_broken(self) -> Column:
        return ~_quoted_column(self.column).isin(*self.values)


@dataclass(frozen=True)
class Exists(Expectation):
    """Expect the column to exist in the schema."""

    rule = "exists"

    def evaluates(self) -> Column:
        return F.lit(False)


@dataclass(frozen=True)
class Unique(Expectation):
    """Expect values to be unique. Every row with a duplicated value counts as a violation.

    If `made_of` is set, those columns form a composite key and `column` is only its label.
    """

    rule = "unique"

    made_of: tuple[str, ...] = ()

    @property
    def parts(self) -> list[str]:
        """The key columns checked for uniqueness."""
        return list(self.made_of or [self.column])

    def fits(self, schema: StructType) -> bool:
        return set(self.parts) <= set(schema.names)

    def evaluates(self) -> Column:
        return reduce(and_, (_quoted_column(name).isNotNull() for name in self.parts))

    def copies(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Count the occurrences of each key as `_copies`."""
        return df.groupBy(*by, *map(_quoted_column, self.parts)).agg(
            F.count("*").alias("_copies")
        )


@dataclass(frozen=True)
class Unsupported(Expectation):
    """Placeholder for a configured rule of an unrecognized type. It always fails."""

    rule = "unsupported"

    def fits(self, schema: StructType) -> bool:
        return False


def evaluate(
    df: DataFrame, suite: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate `suite` and return one row per expectation, or per expectation and `by` group.

    All row-level rules run in a single pass. Each `Unique` adds a shuffle of its key columns.
    Results contain only counts and column names, never values. `position` is the index in `suite`.
    """
    if not suite:
        raise ValueError("A suite needs at least one expectation")
    single_pass_aggs, count_dfs = [], []
    for position, expectation in enumerate(suite):
        if not expectation.fits(df.schema):
            single_pass_aggs.append(
                _counts(position, expectation, F.count("*"), F.lit(None), F.lit(None))
            )
        elif isinstance(expectation, Unique):
            count_dfs.append(_count_duplicates(df, position, expectation, by))
        else:
            evaluated = F.count_if(expectation.evaluates())
            unexpected = F.count_if(expectation.evaluates() & expectation.is_broken())
            single_pass_aggs.append(
                _counts(position, expectation, F.count("*"), evaluated, unexpected)
            )
    if single_pass_aggs:
        count_dfs.append(
            df.groupBy(*by).agg(F.array(*single_pass_aggs).alias("_counts"))
        )
    return with_success_columns(
        reduce(DataFrame.union, count_dfs).select(*by, F.inline("_counts"))
    )


def with_success_columns(results_df: DataFrame) -> DataFrame:
    """Add `success_ratio` and `success`, derived from the counts in `results_df`."""
    evaluated = F.col("evaluated_count")
    unexpected = F.col("unexpected_count")
    ratio = F.when(evaluated == 0, 1.0).otherwise(
        F.try_divide(evaluated - unexpected, evaluated)
    )
    success = F.coalesce(ratio >= F.col("mostly"), F.lit(False))
    return results_df.withColumns({"success_ratio": ratio, "success": success})


def with_failed_rules(df: DataFrame, suite: Sequence[Expectation]) -> DataFrame:
    """Add `failed_rules`, listing the expectations each row violates as "<rule>:<column>"."""
    flagged_df, rules = df, {}
    for position, expectation in enumerate(suite):
        name = f"{expectation.rule}:{expectation.column}"
        if not expectation.fits(df.schema):
            raise ValueError(f"{name} cannot be evaluated on this table")
        is_violation = expectation.is_broken()
        if isinstance(expectation, Unique):
            flag_column = f"_repeats_{position}"
            duplicates_df = expectation.copies(df).where(F.col("_copies") > 1)
            flagged_df = salted_lookup_join(
                flagged_df,
                duplicates_df.withColumnRenamed("_copies", flag_column),
                expectation.parts,
            )
            is_violation = F.col(flag_column).isNotNull()
        rules[name] = rules.get(name, F.lit(False)) | (
            expectation.evaluates() & is_violation
        )
    return flagged_df.select(
        *map(_quoted_column, df.columns), failure_reasons(rules).alias("failed_rules")
    )


def _count_duplicates(
    df: DataFrame, position: int, expectation: Unique, by: Sequence[str]
) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("_copies"))))

    counts = _counts(
        position,
        expectation,
        count_rows_where(F.lit(True)),
        count_rows_where(expectation.evaluates()),
        count_rows_where(expectation.evaluates() & (F.col("_copies") > 1)),
    )
    return expectation.copies(df, by).groupBy(*by).agg(F.array(counts).alias("_counts"))


def _counts(
    position: int,
    expectation: Expectation,
    total: Column,
    evaluated: Column,
    unexpected: Column,
) -> Column:
    return F.struct(
        F.lit(position).alias("position"),
        F.lit(expectation.rule).alias("rule"),
        F.lit(expectation.column).alias("column_name"),
        F.lit(float(expectation.mostly)).alias("mostly"),
        total.alias("total_records"),
        evaluated.cast("long").alias("evaluated_count"),
        unexpected.cast("long").alias("unexpected_count"),
    )


def _quoted_column(column: str) -> Column:
    """Return a quoted column reference, so dots and backticks in the name are taken literally."""
    return F.col("`" + column.replace("`", "``") + "`")
