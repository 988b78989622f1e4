"""Date, month and duration helpers that use UTC regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def instant(moment: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=UTC))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def utc_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC month."""
    return utc_midnight(F.trunc(utc_date(timestamp), "month"))


def month_number(timestamp: Column | str) -> Column:
    """Return the month index since year 0, for computing differences in calendar months."""
    date = utc_date(timestamp)
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Convert a `month_number` index to the timestamp at the start of that month."""
    return utc_midnight(
        F.add_months(F.make_date(F.lit(0), F.lit(1), F.lit(1)), month_index)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def load_timestamp(moment: datetime | None = None) -> Column:
    """Return a run's audit timestamp (default: now). Unlike `current_timestamp`, it's a literal."""
    return instant(moment or datetime.now(UTC))
