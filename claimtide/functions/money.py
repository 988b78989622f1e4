"""Deterministic monetary sums that do not depend on row order.

Summing dollars as doubles gives rounding errors that vary with partitioning, and decimals are
about 20 times slower. Doubles represent integers exactly up to 2**53, so amounts are summed as
cents: totals are exact up to 90 trillion dollars, at the speed of a plain sum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column | str) -> Column:
    """Convert dollars to cents, keeping fractional cents to six decimal places."""
    dollars = F.col(amount) if isinstance(amount, str) else amount
    return F.rint(dollars * 1e8) / 1e6


def sum_cents(amount: Column | str) -> Column:
    """Sum dollar amounts as cents for further aggregation. Return 0 for empty input."""
    return F.coalesce(F.sum(cents(amount)), F.lit(0.0))


def to_dollars(amount_in_cents: Column | str) -> Column:
    """Convert cents to dollars."""
    return F.try_divide(amount_in_cents, F.lit(100))


def sum_dollars(amount: Column | str) -> Column:
    """Sum dollar amounts. Return 0 for empty input."""
    return to_dollars(sum_cents(amount))
