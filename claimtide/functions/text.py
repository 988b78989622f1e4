"""Normalize categories and code lists. Trimming removes only spaces, not other whitespace."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_category(
    text: Column | str, allowed: Sequence[str], fallback: str
) -> Column:
    """Trim and uppercase `text`, returning `fallback` if the result is null or not in `allowed`."""
    normalized = F.upper(F.trim(text))
    return F.when(normalized.isin(*allowed), normalized).otherwise(fallback)


def split_codes(text: Column | str, separator: str = "|") -> Column:
    """Split a delimited string into distinct, unnormalized tokens in order of appearance."""
    return F.array_distinct(F.split(F.trim(text), re.escape(separator)))


def trim_codes(codes: Column | str) -> Column:
    """Trim and deduplicate an array of codes, dropping null and empty values."""
    return _remove_blank_codes(F.transform(codes, lambda code: F.trim(code)))


def normalize_codes(codes: Column | str) -> Column:
    """Like `trim_codes`, but also uppercase the codes so deduplication is case-insensitive."""
    return _remove_blank_codes(F.transform(codes, lambda code: F.upper(F.trim(code))))


def _remove_blank_codes(codes: Column) -> Column:
    return F.array_except(codes, F.array(F.lit(""), F.lit(None)))
