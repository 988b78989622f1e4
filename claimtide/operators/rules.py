"""Row validation rules, each mapping a reason to its failure condition. Null conditions pass."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


def violates_any_rule(rules: Rules) -> Column:
    """Return whether a row violates at least one rule. Never null."""
    return F.coalesce(reduce(or_, rules.values(), F.lit(False)), F.lit(False))


def failure_reasons(rules: Rules) -> Column:
    """Return the failure reason for each rule a row violates, in rule order."""
    reasons = F.array(
        *(F.when(condition, reason) for reason, condition in rules.items())
    )
    return F.array_compact(reasons).cast("array<string>")


def split_by_rules(
    df: DataFrame, rules: Rules, reasons_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and invalid rows, adding `reasons_col` to the invalid ones."""
    is_invalid = violates_any_rule(rules)
    return df.where(~is_invalid), df.where(is_invalid).withColumn(
        reasons_col, failure_reasons(rules)
    )
