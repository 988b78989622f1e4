"""Generate a synthetic extract with a high density of edge cases.

Values are drawn from small domains, so ties, duplicates, nulls and boundary values are frequent.
Keys are skewed: one claim, member and provider each account for a third of the rows. The malformed
messages are intentional.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from claimtide import claims
from claimtide.claims import COUNT, NUMBER, TEXT, TEXT_LIST, build_schema
from tests.builders import make_arrow_table, claim

_PAYERS = ["007", "7", "A/B %41", ""]
_VALID_AMOUNTS = [0.01, 0.125, 1.005, 12.5, 12.5, 99.99, 250.0, 10_000_000.0]
_INVALID_AMOUNTS = [None, 0.0, -0.0, -3.0, 10_000_000.01, float("nan"), float("inf")]
_STATUSES = (
    ["submitted"] * 4
    + ["paid", "denied"] * 3
    + ["adjusted", "voided", "DENIED", "paid "]
)
_RULE_SCHEMA = build_schema(
    rule_id=COUNT,
    layer=TEXT,
    rule_type=TEXT,
    column_name=TEXT,
    min_value=NUMBER,
    max_value=NUMBER,
    value_set=TEXT_LIST,
    mostly=NUMBER,
)
_RULES = [
    ("bronze", "between", "claim_amount", None, None, None, 0.5),
    ("bronze", "between", "claim_amount", 0.0, None, None, None),
    ("bronze", "between", "received_at", 0.0, 1.0, None, 0.0),
    ("bronze", "in_set", "payer_id", None, None, ["7", None, "7", ""], 0.4),
    ("bronze", "in_set", "status", None, None, None, 0.0),
    ("bronze", "in_set", "claim_amount", None, None, ["12.5"], 0.0),
    ("bronze", "unique", "claim_amount", None, None, None, 0.0),
    ("bronze", "not_null", "CLAIM_ID", None, None, None, 0.0),
    ("bronze", "not_null", "no.such`column", None, None, None, 0.0),
    ("silver", "unique", "diagnosis_codes", None, None, None, 0.1),
    ("silver", "in_set", "diagnosis_codes", None, None, ["A"], 0.0),
    ("silver", "exists", "claim_month", None, None, None, None),
    ("silver", "exists", "Claim_Month", None, None, None, None),
    ("silver", "NOT_NULL", "claim_id", None, None, None, None),
    ("Silver", "not_null", "claim_id", None, None, None, None),
]


def write_edge_case_extract(output_dir: Path, seed: int = 0) -> None:
    """Write all five tables to `output_dir` as Parquet files."""
    rng = random.Random(seed)
    events = [_random_event(rng, datetime(2025, 1, 1), 119) for _ in range(360)]
    resends = [
        row | {"enqueued_at": _random_timestamp(rng, row["enqueued_at"], 40)}
        for row in rng.sample(events, 30)
    ]
    silver_rows = [_random_claim(rng, f"C{n}") for n in range(0, 480, 2)]
    silver_rows += [
        _duplicate_claim(rng, rng.choice(silver_rows[:25]), f"T{n}") for n in range(60)
    ]
    rules = [
        dict(zip(_RULE_SCHEMA.names, (n, *rule), strict=True))
        for n, rule in enumerate(_RULES)
    ]
    tables = {
        "bronze_claims": (
            events + resends + rng.sample(events, 30),
            claims.BRONZE_SCHEMA,
        ),
        "silver_claims": (silver_rows, claims.SILVER_SCHEMA),
        "claim_messages": (
            [_random_message(rng, n) for n in range(240)],
            claims.MESSAGE_SCHEMA,
        ),
        "member_coverage": (
            [_random_coverage(rng) for _ in range(150)],
            claims.COVERAGE_SCHEMA,
        ),
        "quality_rules": (rules, _RULE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")


def _skewed_id(rng: random.Random, prefix: str, cardinality: int) -> str:
    index = 0 if rng.random() < 1 / 3 else rng.randrange(cardinality)
    return "" if index == 1 else f"{prefix}{index}"


def _sometimes_null(rng: random.Random, value, null_probability: float = 0.06):
    return None if rng.random() < null_probability else value


def _random_timestamp(
    rng: random.Random, start: datetime, days: int, step: int = 1
) -> datetime:
    boundary_offset = rng.choice(
        [timedelta(0), timedelta(0), timedelta(days=1, microseconds=-1)]
    )
    return start + timedelta(days=rng.randrange(0, days, step)) + boundary_offset


def _codes(rng: random.Random) -> str | None:
    tokens = rng.choices(
        ["A", "a", " A", "B", "B", "C ", "D", "\tD", ""], k=rng.randrange(4)
    )
    return _sometimes_null(rng, "|".join(tokens))


def _random_event(rng: random.Random, start: datetime, days: int) -> dict:
    enqueued_at = _random_timestamp(rng, start, days, step=max(1, days // 8))
    amounts = _VALID_AMOUNTS if rng.random() < 0.85 else _INVALID_AMOUNTS
    return {
        "claim_id": _skewed_id(rng, "C", 70),
        "member_id": _skewed_id(rng, "M", 3),
        "payer_id": _sometimes_null(rng, rng.choice(_PAYERS)),
        "provider_npi": _sometimes_null(rng, _skewed_id(rng, "N", 9)),
        "claim_type": rng.choice(
            ["MEDICAL", " medical ", "\tMEDICAL", "Medical ", "", None]
        ),
        "claim_amount": rng.choice(amounts),
        "service_date": _sometimes_null(
            rng, _random_timestamp(rng, datetime(2024, 12, 30), 3)
        ),
        "received_at": _sometimes_null(
            rng, _random_timestamp(rng, datetime(2024, 12, 2), 150, step=30)
        ),
        "diagnosis_codes": _codes(rng),
        "procedure_codes": _codes(rng),
        "status": _sometimes_null(rng, rng.choice(_STATUSES)),
        "enqueued_at": enqueued_at,
        "_ingested_at": enqueued_at
        + timedelta(seconds=rng.choice([-5, 0.5, 1799.999, 1800])),
        "_source": rng.choice(["a", "b"]),
    }


def _random_claim(rng: random.Random, claim_id: str) -> dict:
    row = _random_event(rng, datetime(2024, 11, 1), 60)
    start_date = rng.choice([datetime(2024, 11, 20)] * 6 + [datetime(1969, 12, 29)])
    return claim(
        **row
        | {
            "claim_id": claim_id,
            "member_id": _skewed_id(rng, "M", 25),
            "payer_id": rng.choice(_PAYERS),
            "claim_type": rng.choice(["MEDICAL", "MEDICAL", "MEDICAL", "PHARMACY"]),
            "claim_amount": rng.choice(_VALID_AMOUNTS),
            "service_date": _random_timestamp(
                rng, start_date, 45 if start_date.year > 1970 else 3
            ),
            "status": rng.choice(_STATUSES),
            "_silver_loaded_at": row["_ingested_at"] + timedelta(minutes=1),
        }
    )


def _duplicate_claim(rng: random.Random, original: dict, claim_id: str) -> dict:
    other_claim = _random_claim(rng, claim_id)
    override_fields = ("claim_id", "payer_id", "claim_amount", "received_at", "status")
    return original | {name: other_claim[name] for name in override_fields}


def _random_message(rng: random.Random, index: int) -> dict:
    row = _random_event(rng, datetime(2025, 5, 1), 14)
    fields = {name: row[name] for name in claims.EVENT_FIELDS if rng.random() > 0.05}
    fields["claim_amount"] = rng.choice([*_VALID_AMOUNTS, 7, 0, "12.5", True, None])
    for name in ("service_date", "received_at"):
        fields[name] = _format_timestamp_randomly(rng, row[name])
    extras = {
        "provider_npi": 9,
        "place_of_service": 11,
        "allowed_amount": 3,
        "relay": {"a": [1]},
    }
    fields |= dict(rng.sample(sorted(extras.items()), rng.randrange(3)))
    text = json.dumps(fields, indent=rng.choice([None, 1]))
    uppercased = {name.upper(): value for name, value in fields.items()}
    malformed = [
        None,
        "",
        " ",
        "ping",
        '"ping"',
        "null",
        "{}",
        text[:-1],
        text + "}",
        f"[{text}]",
    ]
    malformed += [
        f"[{text},{text}]",
        f'{{"claim":{text}}}',
        json.dumps({"claim": text}),
    ]
    malformed += [
        json.dumps(uppercased),
        json.dumps(uppercased | {"Claim_Id": "C2"}),
        json.dumps([uppercased]),
    ]
    text = rng.choice(malformed) if rng.random() < 0.3 else text
    return {
        "message_id": index * 7 % 240,
        "enqueued_at": row["enqueued_at"],
        "body": None if text is None else text.encode(),
    }


def _format_timestamp_randomly(rng: random.Random, timestamp: datetime | None):
    if timestamp is None:
        return rng.choice([None, "unknown", "2025-02-30", 1.5, []])
    epoch_seconds = (timestamp - datetime(1970, 1, 1)) // timedelta(seconds=1)
    iso_strings = (
        timestamp.isoformat() + zone for zone in ("", "Z", "+05:30", "-05:00")
    )
    return rng.choice([epoch_seconds, timestamp.date().isoformat(), *iso_strings])


def _random_coverage(rng: random.Random) -> dict:
    start = date(2024, 11, 1) + timedelta(days=rng.randrange(0, 75, 5))
    durations = (timedelta(days=days) for days in (-1, 0, 3, 4, 4, 5, 29))
    return {
        "member_id": _skewed_id(rng, "M", 20),
        "payer_id": _sometimes_null(rng, rng.choice(_PAYERS)),
        "start_date": _sometimes_null(rng, start),
        "end_date": rng.choice(
            [None, date(9999, 12, 31), *(start + duration for duration in durations)]
        ),
    }
