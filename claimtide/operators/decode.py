"""Decode JSON text into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from claimtide.functions import json

MISTYPED_FIELDS = "_mistyped_fields"


def decode_json(df: DataFrame, json_col: Column, schema: StructType) -> DataFrame:
    """Add one column per field of `schema`, parsed from the top-level keys of `json_col`.

    Keys are case-sensitive, and duplicate keys resolve to the last value. String fields accept any
    value, keeping non-strings as JSON text. In other fields a type mismatch yields null and is
    listed in `_mistyped_fields`. All fields are null unless `json_col` is a well-formed object.
    """
    typed_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    raw_schema = StructType(
        [
            StructField(f.name, VariantType() if f in typed_fields else f.dataType)
            for f in schema
        ]
    )
    raw, verbatim = F.col("_sent"), F.col("_exact")
    string_field_names = [field.name for field in schema if field not in typed_fields]
    decoded_cols = [
        (
            json.convert(raw[f.name], f.dataType).alias(f.name)
            if f in typed_fields
            else F.coalesce(verbatim[f.name], raw[f.name]).alias(f.name)
        )
        for f in schema
    ]
    empty_array = F.array().cast("array<string>")
    type_mismatches = [
        F.when(
            F.col(f.name).isNull()
            & raw[f.name].isNotNull()
            & ~F.is_variant_null(raw[f.name]),
            F.array(F.lit(f.name)),
        ).otherwise(empty_array)
        for f in typed_fields
    ]
    # A generator blocks predicate pushdown, so downstream filters do not parse the JSON again.
    return (
        df.select(
            "*", F.explode(F.array(json.parse(json_col, raw_schema))).alias("_sent")
        )
        .select(
            "*",
            F.explode(
                F.array(json.extract_verbatim_fields(json_col, raw, string_field_names))
            ).alias("_exact"),
        )
        .select("*", *decoded_cols)
        .withColumn(MISTYPED_FIELDS, F.concat(empty_array, *type_mismatches))
        .drop("_sent", "_exact")
    )
