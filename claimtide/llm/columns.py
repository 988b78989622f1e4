"""Column helpers for row-level operators, built on native Spark functions."""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Spark regexes, whitespace means the space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def text_or_empty(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def typed_literal(value: Any, schema: str) -> Column:
    """Convert nested Python data to a single literal with the given schema."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if it is used for each array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column, zero: float = 0.0) -> Column:
    """Sum the elements of an array. The result has the type of `zero`."""
    return F.aggregate(values, F.lit(zero), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum.

    Appending copies the array, which would be quadratic. Doubling the stride takes O(n log n).
    """

    def apply_stride(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        max_level = F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        strides = F.transform(
            F.sequence(F.lit(0), max_level), lambda n: F.pow(2, n).cast("int")
        )
        return F.aggregate(strides, items, apply_stride)

    return let(values, scan)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` to `df` as columns, replacing any of the same name.

    The struct goes through a generator so that predicate pushdown cannot duplicate its evaluation.
    """
    temp_col = f"_{uuid.uuid4().hex}"
    df = df.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
