"""Mask sensitive values with deterministic keyed tokens that still support joins and counts."""

import hmac
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# The block size and the two pads of HMAC-SHA-256 (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_PADS = {"inner": 0x36, "outer": 0x5C}


def tokenize(df: DataFrame, renames: Mapping[str, str], secret: str) -> DataFrame:
    """Tokenize and rename each string or string-array column in `renames`.

    A token is the hex-encoded HMAC-SHA-256 of the value under a key derived from `secret` and the
    column name. Nulls are preserved. Keys are passed as data to keep them out of query plans.
    """
    if not secret:
        raise ValueError("Masking needs a non-empty secret")
    keys = pa.table(
        {"keys": [{name: _derive_padded_keys(secret, name) for name in renames}]}
    )
    keyed_df = df.withColumn("_keys", df.sparkSession.createDataFrame(keys).scalar())

    def tokenize_column(name: str) -> Column:
        key = F.col("_keys")[name]
        if isinstance(df.schema[name].dataType, ArrayType):
            return F.transform(name, lambda element: _hmac(key, element))
        return _hmac(key, F.col(name))

    return keyed_df.select(
        *(
            tokenize_column(name).alias(renames[name]) if name in renames else name
            for name in df.columns
        )
    )


def _derive_padded_keys(secret: str, column: str) -> dict[str, bytes]:
    key = hmac.digest(secret.encode(), column.encode(), "sha256").ljust(
        _HMAC_BLOCK_BYTES, b"\0"
    )
    return {name: bytes(byte ^ pad for byte in key) for name, pad in _HMAC_PADS.items()}


def _hmac(key: Column, value: Column) -> Column:
    inner_digest = F.unhex(F.sha2(F.concat(key["inner"], value.cast("binary")), 256))
    return F.sha2(F.concat(key["outer"], inner_digest), 256)
