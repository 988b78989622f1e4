"""Test data builders. All claims, members and providers are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimtide import claims
from claimtide.sources.feeds import FolderFeed
from claimtide.streaming.ingest import IngestSettings

NOON = datetime(2025, 1, 15, 12)
RUN_ONCE_SETTINGS = IngestSettings(trigger_interval=None, restart_waits=())


def at(hour: int) -> datetime:
    """Return the given hour on the same date as `NOON`."""
    return NOON.replace(hour=hour)


def event(claim_id: str | None = "C1", **changes) -> dict:
    """Build a Bronze row from valid defaults, overridden by `changes`."""
    return {
        "claim_id": claim_id,
        "member_id": "M1",
        "payer_id": "P1",
        "provider_npi": "N1",
        "claim_type": "MEDICAL",
        "claim_amount": 100.0,
        "service_date": datetime(2025, 1, 10),
        "received_at": NOON,
        "diagnosis_codes": "D1",
        "procedure_codes": "X1",
        "status": "submitted",
        "enqueued_at": NOON,
        "_ingested_at": NOON,
        "_source": "test",
    } | changes


def claim(claim_id: str = "C1", **changes) -> dict:
    """Build the Silver row for `event(claim_id, **changes)`."""
    row = {"_silver_loaded_at": NOON} | event(claim_id, **changes)
    for column, raw_column in claims.RAW_CODE_COLUMNS.items():
        row[raw_column] = text = row[column]
        row[column] = (
            None if text is None else list(dict.fromkeys(text.strip(" ").split("|")))
        )
    service_date = row["service_date"]
    return row | {
        "service_date_dt": service_date.date(),
        "claim_month": datetime(service_date.year, service_date.month, 1),
    }


def body(claim_id: str | None = "C1", **changes) -> str:
    """Build the JSON message body for `event(claim_id, **changes)`."""
    fields = {name: event(claim_id)[name] for name in claims.EVENT_FIELDS} | changes
    return json.dumps(fields, default=datetime.isoformat)


def make_message_rows(
    bodies: Iterable[str | bytes | None], first_id: int = 0
) -> list[dict]:
    """Build raw message rows with consecutive ids."""
    return [
        {
            "message_id": n,
            "enqueued_at": NOON,
            "body": b.encode() if isinstance(b, str) else b,
        }
        for n, b in enumerate(bodies, first_id)
    ]


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table, treating naive timestamps as UTC."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def table(spark: SparkSession, schema_ddl: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    return make_df(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )


def bronze(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, claims.BRONZE_SCHEMA)


def silver(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, claims.SILVER_SCHEMA)


def make_messages_df(
    spark: SparkSession, *bodies: str | bytes | None, first_id: int = 0
) -> DataFrame:
    return make_df(spark, make_message_rows(bodies, first_id), claims.MESSAGE_SCHEMA)


def make_feed(base_dir, df: DataFrame, events_per_file: int = 100) -> FolderFeed:
    """Create a feed containing `df` in as few files as `events_per_file` allows."""
    feed = FolderFeed(f"{base_dir}/feed", df.schema, events_per_file)
    feed.publish(df.coalesce(1))
    return feed


def crash(*_: object, **__: object) -> None:
    """Simulate a process crash in the step that this stub replaces."""
    raise RuntimeError("made-up crash")
