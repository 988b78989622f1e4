"""Tests for JSON decoding. Message bodies are synthetic, and many are intentionally malformed."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtide.analytics.feed_health import payload_key_drift
from claimtide.operators.decode import MISTYPED_FIELDS, decode_json
from claimtide.streaming.dead_letters import recover, triage
from claimtide.streaming.ingest import is_accepted, route_messages
from tests.builders import bronze, make_messages_df
from tests.comparison import rows_of

ID_FIELDS_JSON = '"claim_id":"C1","member_id":"M1"'
# Malformed bodies that could parse as valid JSON by closing an enclosing array or object.
JSON_INJECTION_BODIES = [
    f'{{{ID_FIELDS_JSON}}}],"x":[1',
    f'{{{ID_FIELDS_JSON}}}],"closed":true}} junk',
    f'1],"values":[{{{ID_FIELDS_JSON}}}',
]


def decode_bodies(spark, bodies: list, *columns: str) -> list[tuple]:
    return [
        row[1:]
        for row in rows_of(
            route_messages(make_messages_df(spark, *bodies)), "message_id", *columns
        )
    ]


def decode_field_values(spark, field: str, json_values: list[str]) -> list:
    bodies = [
        f'{{{ID_FIELDS_JSON},"{field}":{json_value}}}' for json_value in json_values
    ]
    return [value for (value,) in decode_bodies(spark, bodies, field)]


def detect_ids_with_python(body: bytes) -> tuple[bool, bool]:
    """Return (has claim_id, has member_id) for a body, according to Python's JSON parser."""
    try:
        document = json.loads(body.decode(), parse_constant=int)
    except ValueError:
        return False, False
    fields = document if isinstance(document, dict) else {}
    return fields.get("claim_id") is not None, fields.get("member_id") is not None


def test_only_well_formed_objects_with_both_ids_are_accepted(spark):
    valid = [
        f" {{{ID_FIELDS_JSON}}}\r\n",
        '{"claim_id":"","member_id":""}',
        '{"claim_id":1,"member_id":[]}',
    ]
    invalid = [
        None,
        "",
        "null",
        "ping",
        f"{{{ID_FIELDS_JSON}",
        f"{{{ID_FIELDS_JSON},}}",
    ]
    invalid += [f"[{{{ID_FIELDS_JSON}}}]", f'{{"a":{{{ID_FIELDS_JSON}}}}}']
    invalid += [
        f"{{{ID_FIELDS_JSON}}}{suffix}"
        for suffix in (" x", "}", "]", "]}", "{}", ",{}", ",", "//")
    ]
    invalid += [
        f'{{{ID_FIELDS_JSON},"a":{value}}}'
        for value in ("NaN", "01", "'x'", '"\t"', '"\\q"', "[tru]")
    ]
    invalid += [
        f'{{{ID_FIELDS_JSON},"status":{{"a":tru}}}}',
        f"{{{ID_FIELDS_JSON.upper()}}}",
        f'{{{ID_FIELDS_JSON},"claim_id":null}}',
    ]
    invalid += [b'{"claim_id":"\xff","member_id":"M1"}']
    reasons = decode_bodies(spark, valid + invalid, "_failure_reason")
    assert reasons == [(None,)] * len(valid) + [("schema_validation_failure",)] * len(
        invalid
    )


def test_decoder_matches_python_parser_on_fuzzed_bodies(spark):
    rng = random.Random(1)
    valid_body = f'{{"x":[1,{{"y":"é\\""}}],{ID_FIELDS_JSON},"claim_amount":-1.5e2,"status":{{"a":[true]}}}}'
    bodies = []
    for _ in range(4_000):
        mutated = bytearray(valid_body.encode())
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(mutated) + 1)
            random_bytes = rng.choices(b'{}[]",:\\ 0-.enul\n\x00', k=rng.randrange(3))
            mutated[offset : offset + rng.randrange(3)] = random_bytes
        bodies.append(bytes(mutated))
    ids = decode_bodies(spark, bodies, "claim_id", "member_id")
    actual = [
        (claim_id is not None, member_id is not None) for claim_id, member_id in ids
    ]
    assert [
        body
        for body, ids in zip(bodies, actual, strict=True)
        if ids != detect_ids_with_python(body)
    ] == []


def test_json_injection_bodies_are_rejected(spark):
    rng, fragments = random.Random(2), [
        *"[]{},,:1",
        '"values":',
        '"value":',
        '"closed":true',
        '"x"',
    ]
    fragments += [
        f"{{{ID_FIELDS_JSON}}}",
        '],"closed":true}',
        '],"values":[',
        '],"x":[',
        ',"closed":true}',
    ]
    bodies = JSON_INJECTION_BODIES + [
        "".join(
            rng.choices(fragments, k=m)
            + [f"{{{ID_FIELDS_JSON}}}"]
            + rng.choices(fragments, k=n)
        )
        for m in range(3)
        for n in [0, 1, 2, 3] * 200
    ]
    actual = [
        claim_id is not None for (claim_id,) in decode_bodies(spark, bodies, "claim_id")
    ]
    assert actual == [detect_ids_with_python(body.encode())[0] for body in bodies]


def test_string_fields_preserve_original_number_formatting(spark):
    json_values = [
        "250.00",
        "1e3",
        "9000000001.0",
        "12345678901234567890.5",
        "-0",
        "1E+999",
        "0.10",
    ]
    json_values += ['[1.50,"n2.0","s\\"n1\\"",{"1":-2e0},null]']
    assert decode_field_values(spark, "diagnosis_codes", json_values) == json_values
    assert decode_field_values(spark, "status", ['"250.00"', '"[n"', '"0"']) == [
        "250.00",
        "[n",
        "0",
    ]
    dead_letters_df = route_messages(
        make_messages_df(spark, '{"a":{"claim_id":1.10,"member_id":"M1"}}')
    )
    assert rows_of(recover(dead_letters_df), "claim_id") == [("1.10",)]


def test_duplicate_json_key_uses_last_value(spark):
    body = f'{{"claim_id":"first","claim_amount":5,{ID_FIELDS_JSON},"claim_amount":"oops"}}'
    assert decode_bodies(spark, [body], "claim_id", "claim_amount") == [("C1", None)]


def test_string_fields_preserve_raw_json_of_non_string_values(spark):
    json_values = ["9000000001", "true", '{"a":[1]}', '" Padded "', "null"]
    expected = ["9000000001", "true", '{"a":[1]}', " Padded ", None]
    assert decode_field_values(spark, "provider_npi", json_values) == expected


def test_amounts_must_be_json_numbers(spark):
    valid = {
        "12": 12.0,
        "0.1": 0.1,
        "-1e2": -100.0,
        "1234567.89": 1234567.89,
        str(10**40): 1e40,
    }
    invalid = ['"12.5"', '"NaN"', "true", "[1]", '{"a":1,"a":2}', "null"]
    actual = decode_field_values(spark, "claim_amount", [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_timestamps_must_be_iso_8601_or_epoch_seconds(spark):
    valid = {
        '"2025-01-31T23:30:00.123456-05:00"': datetime(2025, 2, 1, 4, 30, 0, 123_456),
        '"2025-03-09T02:30:00"': datetime(2025, 3, 9, 2, 30),
        '"2025-01-31 23:30:00+0530"': datetime(2025, 1, 31, 18),
        '"2025-01-31T23:30Z"': datetime(2025, 1, 31, 23, 30),
        '"2025-01-31T23:30+01"': datetime(2025, 1, 31, 22, 30),
        '"2025-01-31T23:30"': datetime(2025, 1, 31, 23, 30),
        '"2024-02-29"': datetime(2024, 2, 29),
        '"20250501T100000Z"': datetime(2025, 5, 1, 10),
        '"20250501T1000-0130"': datetime(2025, 5, 1, 11, 30),
        '"20250501"': datetime(2025, 5, 1),
        "20250501": datetime(1970, 8, 23, 9, 8, 21),
        "86400": datetime(1970, 1, 2),
        "-1": datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid = [
        '"2025-02-29"',
        '"2025-01-31T25:00:00Z"',
        '"01/31/2025"',
        '"2025"',
        '"10:00:00"',
    ]
    invalid += [
        '"86400"',
        '"now"',
        '" 2025-01-31"',
        '""',
        "86400.5",
        "1738366200000",
        "true",
        "{}",
    ]
    actual = decode_field_values(spark, "received_at", [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_strict_routing_reports_mistyped_fields(spark):
    bodies = [
        f'{{{ID_FIELDS_JSON},"received_at":"soon","claim_amount":"1","service_date":null,"status":7}}',
        f'{{{ID_FIELDS_JSON},"claim_amount":null}}',
        '{"claim_amount":"1"}',
    ]
    routed_df = route_messages(make_messages_df(spark, *bodies), strict=True)
    assert rows_of(
        routed_df, "message_id", "_failure_reason", MISTYPED_FIELDS, "raw_body"
    ) == [
        (0, "mistyped_field", ["claim_amount", "received_at"], bodies[0]),
        (1, None, [], None),
        (2, "schema_validation_failure", [], bodies[2]),
    ]


def test_decodes_int_boolean_and_date_and_rejects_unsupported_types(spark):
    messages_df = make_messages_df(
        spark, '{"n":3,"b":true,"d":"2025-01-02"}', '{"n":3.5,"b":"true","d":20250102}'
    )
    json_col = F.col("body").cast("string")
    schema = StructType.fromDDL("n int, b boolean, d date")
    assert rows_of(
        decode_json(messages_df, json_col, schema), "n", "b", "d", MISTYPED_FIELDS
    ) == [
        (None, None, None, ["n", "b", "d"]),
        (3, True, date(2025, 1, 2), []),
    ]
    with pytest.raises(TypeError, match="cannot be decoded"):
        decode_json(messages_df, json_col, StructType.fromDDL("n binary"))


def test_schema_drift_counts_duplicate_key_once_using_last_type(spark):
    body = '{"a":1,"a":"1","b":{"c":1,"c":2},"":"{","s\\"q":[],"t":false,"status":null}'
    drift_df = payload_key_drift(
        make_messages_df(spark, body, body + "x", f"[{body}]", "{}")
    )
    assert rows_of(drift_df, "json_key", "json_type", "message_count", "declared") == [
        ("", "string", 1, False),
        ("a", "string", 1, False),
        ("b", "object", 1, False),
        ('s"q', "array", 1, False),
        ("status", "null", 1, True),
        ("t", "boolean", 1, False),
    ]


def test_triage_reports_first_matching_cause(spark):
    expected_causes = {
        None: "empty",
        "": "empty",
        " ": "malformed",
        "{} {}": "malformed",
        **dict.fromkeys(JSON_INJECTION_BODIES, "malformed"),
        b'"\xff"': "malformed",
        "null": "not_object",
        '"{}"': "not_object",
        "[]": "not_object",
        " {}": "no_ids",
        '{"member_id":""}': "no_claim_id",
        '{"claim_id":""}': "no_member_id",
    }
    actual = rows_of(
        triage(make_messages_df(spark, *expected_causes), bronze(spark)),
        "message_id",
        "cause",
    )
    assert actual == list(enumerate(expected_causes.values()))


def test_dead_letter_repairs_are_not_chained(spark):
    miscased_fields = (
        '"CLAIM_ID":"C\\"1\\u00e9","Member_Id":7,"STATUS":{"A":"s"},"CLAIM_AMOUNT":"5"'
    )
    recoverable = [
        f" [ {{{ID_FIELDS_JSON}}} ] ",
        f'{{"a":1,"a":{{{ID_FIELDS_JSON},"claim_amount":5}}}}',
        f"{{{miscased_fields}}}",
    ]
    unrecoverable = [
        f"[{{{ID_FIELDS_JSON}}},{{}}]",
        f"[[{{{ID_FIELDS_JSON}}}]]",
        f"[{{{miscased_fields}}}]",
        f'{{{miscased_fields},"status":1}}',
    ]
    unrecoverable += [
        f'{{"a":{{{ID_FIELDS_JSON}}},"b":1}}',
        json.dumps({"a": f"{{{ID_FIELDS_JSON}}}"}),
        f"[{{{ID_FIELDS_JSON}}}",
    ]
    unrecoverable += [b'{"claim_id":"\xff","member_id":"M1"}', None]
    dead_letters_df = route_messages(
        make_messages_df(spark, *recoverable, *unrecoverable)
    ).where(~is_accepted())
    columns = (
        "message_id",
        "repair",
        "claim_id",
        "member_id",
        "claim_amount",
        "status",
    )
    assert rows_of(recover(dead_letters_df), *columns) == [
        (0, "array", "C1", "M1", None, None),
        (1, "envelope", "C1", "M1", 5.0, None),
        (2, "key_case", 'C"1é', "7", None, '{"A":"s"}'),
    ]
