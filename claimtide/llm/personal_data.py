"""Detect and redact personal data (PII) using only built-in Spark functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their score. The patterns are possessive and anchored at the start of
a run, so a megabyte of digits or letters is scanned in linear time without overflowing the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.llm.columns import text_or_empty, array_sum, expand_struct
from claimtide.llm.spans import sort_spans, find_matches, redacted, span

SUPPORT, DOUBT = 0.4, 0.2
# Context words that suggest a number is not personal data.
NEGATIVE_CONTEXT_WORDS = "version|release|build|order|invoice|tracking|serial|sku|isbn"
# The card-issuer prefix prepended to a National Provider Identifier (NPI) for its Luhn check.
_NPI_PREFIX = "80840"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. `score` is a valid match's score without context words."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting_words: str


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        array_sum(F.transform(F.split(F.reverse(digits), ""), weight_digit), 0) % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN without spaces has valid ISO 13616 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & passes_luhn(
        _extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    compact = F.replace(value, F.lit(" "))
    return F.length(compact).between(15, 34) & passes_mod_97(compact)


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


def _is_npi(value: Column) -> Column:
    return passes_luhn(F.concat(F.lit(_NPI_PREFIX), value))


def _with_boundaries(pattern: str) -> str:
    return f"(?<![A-Za-z0-9+-]){pattern}(?![A-Za-z0-9]|-[0-9])"


# These formats are distinctive enough that context never lowers them below the default threshold.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.9,
        "e-?mail|contact|courriel|correo",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        0.75,
        "ip|host|client|login",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card,
        0.8,
        "card|visa|mastercard|amex|karte|carte|tarjeta",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone,
        0.75,
        "phone|tel|call|mobile|fax",
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        _with_boundaries(
            r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?(?![A-Z]{2})[A-Z0-9]{1,3})?"
        ),
        _is_iban,
        0.8,
        "iban|account|bank|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        _with_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _is_social_security_number,
        0.5,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "npi", _with_boundaries("[12][0-9]{9}"), _is_npi, 0.3, "npi|provider|prescriber"
    ),
    Recognizer(
        "local_phone",
        _with_boundaries(
            r"(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        ),
        _is_phone,
        0.3,
        "phone|tel|call|mobile|fax",
    ),
)


def find_personal_data_spans(
    text: Column,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return validated spans (`kind`, `start`, `end`, `score`), sorted by start, then recognizer."""

    def detect_spans(recognizer: Recognizer) -> Column:
        candidates = F.transform(
            find_matches(text, recognizer.pattern),
            lambda match: span(match, recognizer.kind, _score(match, recognizer)),
        )
        return F.filter(candidates, lambda candidate: candidate["score"] >= min_score)

    return sort_spans([detect_spans(recognizer) for recognizer in recognizers])


def find_personal_data(
    docs: DataFrame, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Add a `spans` column of personal data matches, scanning each text without truncation.

    Null and empty texts have no spans. Spans of different kinds may overlap. Rows are scanned
    independently, without a shuffle, so duplicate rows get identical spans and empty input returns
    no rows. An input column named `spans` is replaced.
    """
    # Prefilter: every pattern needs a digit or an at sign, and most prose has neither.
    spans = F.when(
        F.col(text).rlike("[0-9@]"),
        find_personal_data_spans(text_or_empty(text), min_score),
    )
    return expand_struct(docs, F.struct(spans.otherwise(F.array()).alias("spans")))


def redact_personal_data(
    docs: DataFrame, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Run `find_personal_data` and replace each span in `text` with a tag such as `[CARD]`.

    The `spans` refer to the original text. A null text stays null.
    """
    annotated = find_personal_data(docs, text, min_score)
    return annotated.withColumn(text, redacted(F.col(text), F.col("spans")))


def _score(match: Column, recognizer: Recognizer) -> Column:
    def context_contains(words: str) -> Column:
        return match["context"].rlike(rf"(?i)\b(?:{words})\b").cast("int")

    adjustment = SUPPORT * context_contains(
        recognizer.supporting_words
    ) - DOUBT * context_contains(NEGATIVE_CONTEXT_WORDS)
    adjusted_score = F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2)
    return F.when(recognizer.confirm(match["value"]), adjusted_score)
