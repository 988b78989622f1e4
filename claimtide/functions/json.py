"""Strict JSON parsing.

By default, `from_json` accepts single quotes, ignores trailing content, returns partial results
for malformed input, and parses "2025" as a timestamp. That is too lenient for claims data, so these
expressions accept only well-formed JSON and cast a value only if it has the expected JSON type.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_STRING_CONTENT = r'((?:[^"\\]++|\\.)*+)'
_NUMBER = r"(?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
# Values Spark may have reformatted: floats, negative zero, and arrays or objects that may hold them.
_REFORMATTED_VALUE_PATTERN = r'(?m)^(?:-?\d+\.\d+(?:E-?\d+)?$|0$|"?-?Infinity|[\[{])'
_ISO_BASIC = r"\A(\d{4})(\d\d)(\d\d)(?=T|\z)"
_ISO_DATE = r"\A\d{4}-\d\d-\d\d"
_ISO_MINUTE = _ISO_DATE + r"[T ]\d\d:\d\d"
_ISO_SECONDS = r":\d\d(?:\.\d+)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
# Epoch seconds for the years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def parse(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`. Return null unless it is exactly one well-formed JSON value."""

    def unwrap(wrapper: Column) -> Column:
        # A parse error may only be a type mismatch, so recheck the syntax, but only after an error.
        is_valid = wrapper["unreadable"].isNull() | is_well_formed(text)
        return F.when(
            _is_single_value(text, wrapper) & is_valid, F.get(wrapper["values"], 0)
        )

    return _evaluate_once(_parse_wrapped(text, data_type), unwrap)


def is_well_formed(text: Column) -> Column:
    """Return whether `text` is exactly one JSON value of any type."""
    return _evaluate_once(
        _parse_wrapped(text, StringType()),
        lambda wrapper: _is_single_value(text, wrapper)
        & wrapper["unreadable"].isNull(),
    )


def extract_verbatim_fields(
    text: Column, parsed: Column, field_names: Sequence[str]
) -> Column:
    """Extract string fields from the JSON object in `text`, preserving number formatting.

    Spark parses 250.00 into a string field as 250.0, which is a different code. Return null if none
    of the fields in `parsed` can have been reformatted, which avoids reparsing nearly all objects.
    """

    def untag_fields(tagged: Column) -> Column:
        return F.struct(
            *(_strip_type_tags(tagged[f"s{name}"]).alias(name) for name in field_names)
        )

    schema = StructType([StructField(f"s{name}", StringType()) for name in field_names])
    needs_reparse = F.concat_ws("\n", *(parsed[name] for name in field_names)).rlike(
        _REFORMATTED_VALUE_PATTERN
    )
    return F.when(
        needs_reparse,
        _evaluate_once(F.from_json(_add_type_tags(text), schema), untag_fields),
    )


def convert(value: Column, data_type: DataType) -> Column:
    """Cast a variant to `data_type`. Return null on a JSON type mismatch, e.g. a quoted number."""
    variant_type = F.schema_of_variant(value)
    if isinstance(data_type, TimestampType):
        return _parse_timestamp(value)
    if isinstance(data_type, IntegralType):
        is_compatible = variant_type == "BIGINT"
    elif isinstance(data_type, FractionalType):
        is_compatible = variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    elif isinstance(data_type, BooleanType):
        is_compatible = variant_type == "BOOLEAN"
    elif isinstance(data_type, DateType):
        is_compatible = value.cast("string").rlike(_ISO_DATE + r"\z")
    else:
        raise TypeError(f"JSON fields cannot be decoded as {data_type.simpleString()}")
    return F.when(is_compatible, value.try_cast(data_type))


def members(text: Column) -> Column:
    """Return the top-level members of a JSON object, or null for any other input.

    Duplicate keys keep their last value. Access the elements with `member_key`,
    `member_type` and `member_json`.
    """

    def deduplicate_keys(json_map: Column) -> Column:
        keys = F.map_keys(json_map)
        entries = F.map_entries(json_map)
        return F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(
            F.filter(
                entries,
                lambda entry, i: ~F.array_contains(
                    F.slice(keys, i + 2, F.size(keys)), entry.key
                ),
            )
        )

    json_map = parse(_add_type_tags(text), MapType(StringType(), StringType()))
    return _evaluate_once(json_map, deduplicate_keys)


def member_key(member: Column) -> Column:
    """Return a member's key without its type tag."""
    return F.substr(member.key, F.lit(2))


def member_type(member: Column) -> Column:
    """Return the JSON type of a member's value: null, string, object, array, boolean or number."""
    first_char = F.left(member.value, F.lit(1))
    return (
        F.when(member.value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def member_json(member: Column) -> Column:
    """Return a member's value as JSON text."""
    return (
        F.when(member.value.isNull(), "null")
        .when(member.value.startswith("s"), quote(F.substr(member.value, F.lit(2))))
        .otherwise(_strip_type_tags(member.value))
    )


def quote(text: Column) -> Column:
    """Encode text as a JSON string literal."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _add_type_tags(text: Column) -> Column:
    """Prefix each JSON string with "s" and convert each number to a string prefixed with "n".

    Without tags, parsing as strings makes 12 and "12" indistinguishable and turns 1.50 into 1.5.
    """
    tagged_strings = F.regexp_replace(
        F.try_validate_utf8(text), f'"{_STRING_CONTENT}"', '"s$1"'
    )
    next_number_pattern = (
        rf'\G((?:[^"\d-]++|"{_STRING_CONTENT}")*+)({_NUMBER})(?!\s*+:)'
    )
    return F.regexp_replace(tagged_strings, next_number_pattern, '$1"n$3"')


def _strip_type_tags(tagged: Column) -> Column:
    """Undo `_add_type_tags` on a parsed value, returning a string's content or else JSON text."""
    untagged_numbers = F.regexp_replace(
        tagged, f'"n([^"]++)"|("s{_STRING_CONTENT}")', "$1$2"
    )
    untagged_json = F.regexp_replace(untagged_numbers, f'"s{_STRING_CONTENT}"', '"$1"')
    return F.when(tagged.rlike(r"\A[sn]"), F.substr(tagged, F.lit(2))).otherwise(
        untagged_json
    )


def _parse_wrapped(text: Column, data_type: DataType) -> Column:
    """Parse `text` inside a wrapper object whose `closed` sentinel detects trailing content."""
    wrapper_schema = (
        StructType()
        .add("values", ArrayType(data_type))
        .add("closed", BooleanType())
        .add("unreadable", StringType())
    )
    wrapped = F.concat(
        F.lit('{"values":['), F.try_validate_utf8(text), F.lit('],"closed":true}')
    )
    return F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)


def _is_single_value(text: Column, wrapper: Column) -> Column:
    """Return whether `text` is one value. A "]" could close the array, so also parse in an object.

    Only a single value is valid in both: extra values need keys in an object but not in an array.
    """
    object_json = F.concat(F.lit('{"value":'), text, F.lit(',"closed":true}'))
    parsed_object = F.from_json(
        object_json,
        "value string, closed boolean, unreadable string",
        _STRICT_JSON_OPTIONS,
    )
    valid_in_object = _evaluate_once(
        parsed_object, lambda obj: obj["closed"] & obj["unreadable"].isNull()
    )
    valid_in_array = wrapper["closed"] & (F.size(wrapper["values"]) == 1)
    return F.coalesce(
        valid_in_array & (~text.contains("]") | valid_in_object), F.lit(False)
    )


def _parse_timestamp(value: Column) -> Column:
    """Parse an ISO-8601 timestamp or date (UTC if it has no offset), or integer epoch seconds."""
    text = value.cast("string")
    seconds = convert(value, LongType())
    hyphenated = F.regexp_replace(text, _ISO_BASIC, "$1-$2-$3")
    extended = F.regexp_replace(hyphenated, r"(?<=T\d\d|T\d{4})(?=\d\d)", ":")
    is_basic = text.rlike(_ISO_BASIC) & (F.schema_of_variant(value) == "STRING")
    normalized = F.coalesce(
        _normalize_iso_timestamp(text),
        F.when(is_basic, _normalize_iso_timestamp(extended)),
    )
    from_epoch = F.when(seconds.between(*_EPOCH_RANGE), F.timestamp_seconds(seconds))
    return F.coalesce(normalized.try_cast(TimestampType()), from_epoch)


def _normalize_iso_timestamp(text: Column) -> Column:
    return (
        F.when(text.rlike(rf"{_ISO_MINUTE}{_ISO_SECONDS}{_ISO_ZONE}\z"), text)
        .when(text.rlike(rf"{_ISO_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(rf"{_ISO_MINUTE}{_ISO_SECONDS}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"{_ISO_MINUTE}\z"), F.concat(text, F.lit(":00Z")))
        # Spark parses a zone offset only if the seconds field is present.
        .when(
            text.rlike(rf"{_ISO_MINUTE}{_ISO_ZONE}\z"),
            F.overlay(text, F.lit(":00"), 17, 0),
        )
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating an expensive `expr` once however often it is referenced."""
    return F.get(F.transform(F.array(expr), func), 0)
