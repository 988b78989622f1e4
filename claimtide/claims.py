"""Claim schemas, allowed values, version ordering and validation rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from claimtide.functions.calendar import utc_date, utc_month
from claimtide.functions.text import normalize_category, split_codes
from claimtide.operators.rules import Rules, violates_any_rule
from claimtide.operators.versions import VersionOrder, first_per_group

TEXT = StringType()
TIME = TimestampType()
DATE = DateType()
NUMBER = DoubleType()
COUNT = LongType()
TEXT_LIST = ArrayType(StringType())


def build_schema(*base_fields: StructField, **new_fields: DataType) -> StructType:
    """Build a schema from existing fields followed by new nullable fields."""
    return StructType(
        [*base_fields, *(StructField(*field) for field in new_fields.items())]
    )


# Claim event schema, using the source systems' field names.
EVENT_SCHEMA = build_schema(
    claim_id=TEXT,
    member_id=TEXT,
    payer_id=TEXT,
    provider_npi=TEXT,
    claim_type=TEXT,
    claim_amount=NUMBER,
    service_date=TIME,
    received_at=TIME,
    diagnosis_codes=TEXT,
    procedure_codes=TEXT,
    status=TEXT,
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)
RAW_CODE_COLUMNS = {
    "diagnosis_codes": "_raw_diagnosis_codes",
    "procedure_codes": "_raw_procedure_codes",
}

MESSAGE_SCHEMA = build_schema(message_id=COUNT, enqueued_at=TIME, body=BinaryType())
BRONZE_SCHEMA = build_schema(
    *EVENT_SCHEMA, enqueued_at=TIME, _ingested_at=TIME, _source=TEXT
)
SILVER_SCHEMA = build_schema(
    **{
        RAW_CODE_COLUMNS.get(field.name, field.name): field.dataType
        for field in BRONZE_SCHEMA
    },
    diagnosis_codes=TEXT_LIST,
    procedure_codes=TEXT_LIST,
    service_date_dt=DATE,
    claim_month=TIME,
    _silver_loaded_at=TIME,
)
COVERAGE_SCHEMA = build_schema(
    member_id=TEXT, payer_id=TEXT, start_date=DATE, end_date=DATE
)

# Known claim types and statuses, required fields for messages and for valid claims,
# and the maximum plausible amount in dollars.
CLAIM_TYPES = ("MEDICAL", "PHARMACY", "DENTAL", "VISION", "BEHAVIORAL", "OTHER")
STATUSES = ("submitted", "adjusted", "denied", "paid", "voided")
IDENTITY_FIELDS = ("claim_id", "member_id")
REQUIRED_FIELDS = (
    "claim_id",
    "member_id",
    "payer_id",
    "claim_amount",
    "service_date",
    "status",
)
MAX_AMOUNT = 10_000_000

# Events recovered from dead letters have `_source` set to "replay:<repair>".
REPLAY = "replay"

# Deduplication keeps the latest `received_at`, then the earliest `enqueued_at`. The remaining
# columns break ties, so the result is deterministic regardless of row order.
EVENT_ORDER = VersionOrder(
    "received_at",
    (
        "enqueued_at",
        *(
            n
            for n in BRONZE_SCHEMA.names
            if n not in ("claim_id", "received_at", "enqueued_at")
        ),
    ),
)
# An upsert replaces an existing claim only if the incoming `received_at` is strictly later.
MERGE_ORDER = VersionOrder("received_at")


def validation_rules(max_amount: float = MAX_AMOUNT, allow_zero: bool = False) -> Rules:
    """Return Silver's rejection rules. NaN exceeds `max_amount` because Spark sorts it highest."""
    amount = F.col("claim_amount")
    return {
        **{f"null:{name}": F.col(name).isNull() for name in REQUIRED_FIELDS},
        "invalid:claim_amount_not_positive": amount < 0 if allow_zero else amount <= 0,
        f"suspect:claim_amount_exceeds_{max_amount / 1e6:g}M": amount > max_amount,
    }


def is_valid() -> Column:
    """Return whether a claim passes all `validation_rules`."""
    return ~violates_any_rule(validation_rules())


def valid_amount() -> Column:
    """Return `claim_amount` if it is within the valid range, otherwise null."""
    amount = F.col("claim_amount")
    return F.when((amount > 0) & (amount <= MAX_AMOUNT), amount)


def has_status(*statuses: str) -> Column:
    """Return whether `status` is in `statuses`. Matching is case- and whitespace-sensitive."""
    return F.col("status").isin(*statuses)


def get_latest_events(bronze: DataFrame) -> DataFrame:
    """Return the latest event for each claim, whether or not it is valid."""
    keyed_df = bronze.where(F.col("claim_id").isNotNull())
    return first_per_group(keyed_df, ["claim_id"], EVENT_ORDER.best_first())


def cleanse(events_df: DataFrame) -> DataFrame:
    """Normalize claim types, split codes into arrays and derive Silver's service date and month."""
    return events_df.withColumnsRenamed(RAW_CODE_COLUMNS).withColumns(
        {
            "claim_type": normalize_category(
                "claim_type", CLAIM_TYPES, fallback="OTHER"
            ),
            **{
                name: split_codes(raw_name)
                for name, raw_name in RAW_CODE_COLUMNS.items()
            },
            "service_date_dt": utc_date("service_date"),
            "claim_month": utc_month("service_date"),
        }
    )
