"""Detect passwords, keys and tokens using only built-in Spark functions.

Three well-known patterns are always reported. Any other long run of key characters is a candidate.
A window slides over each character class's runs within the candidate, which is reported if some
window has high Shannon entropy for that class and the candidate matches no allowlist pattern.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.llm.columns import typed_literal, let, text_or_empty, expand_struct
from claimtide.llm.spans import sort_spans, find_matches, redacted, span

# Maps each kind to a search pattern and a validation pattern that each match must satisfy.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]+""",
        r"""^[^:=]++[:=] *+["']?+.{6}""",
    ),
    "access": ("AKIA[A-Z0-9]{16,}", "^"),
    "hex": ("[0-9a-f]{24,}", "^"),
}
# High-entropy false positives: identifiers and paths made of words, UUIDs, published
# digests, placeholders and sequential letters or digits.
ALLOWLIST_PATTERNS = (
    r"^(?:[A-Z]?[a-z]{2,}+|As|By|Id|In|Of|On|To|[A-Z]{2,}+(?![a-z])|[0-9]++(?![A-Za-z])|[/_+-])++$",
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(?:1|256|384|512)-",
    r"(?i)example|placeholder|changeme|dummy|xxxxx",
    r"(?i)abcdefgh|01234567|12345678",
)
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_ASCII_SIZE = 128


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet of `size` characters that match `pattern`."""

    pattern: str
    size: int

    def random_entropy(self, window: int) -> float:
        """Return the expected entropy, in bits, of `window` random characters from this class."""
        p = 1 / self.size
        pmf = {
            n: math.comb(window, n) * p**n * (1 - p) ** (window - n)
            for n in range(1, window + 1)
        }
        return self.size * sum(
            prob * n / window * math.log2(window / n) for n, prob in pmf.items()
        )


# Ordered from narrowest to widest: hexadecimal, single-case alphanumeric, base64.
CHARACTER_CLASSES = (
    CharacterClass("[0-9a-f]", 16),
    CharacterClass("[0-9A-F]", 16),
    CharacterClass("[0-9a-z]", 36),
    CharacterClass("[0-9A-Z]", 36),
    CharacterClass(_KEY_CHARACTER, 64),
)


def peak_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits, of any `window` consecutive ASCII characters.

    A window's entropy is log2(window) - sum(n log2 n) / window over its character counts n. Each
    step changes only two counts, so the sum is updated incrementally. Returns null for text
    shorter than the window.
    """
    n_log_n = typed_literal(
        [n * math.log2(n or 1) for n in range(window + 1)], "array<double>"
    )

    def make_state(counts: Column, running_sum: Column, min_sum: Column) -> Column:
        return F.struct(
            counts.alias("counts"), running_sum.alias("weight"), min_sum.alias("least")
        )

    def update_count(state: Column, code: Column, delta: int) -> Column:
        counts = state["counts"]
        old, new = counts[code], counts[code] + delta
        head = F.slice(counts, 1, code)
        tail = F.slice(counts, code + 2, _ASCII_SIZE)
        updated = F.concat(head, F.array(new), tail)
        return make_state(
            updated, state["weight"] + n_log_n[new] - n_log_n[old], state["least"]
        )

    def find_min_sum(codes: Column) -> Column:
        def advance_window(acc: Column, i: Column) -> Column:
            def update_min(state: Column) -> Column:
                min_sum = F.least(
                    state["least"], F.when(i >= window - 1, state["weight"])
                )
                return make_state(state["counts"], state["weight"], min_sum)

            trimmed = F.when(
                i >= window, update_count(acc, codes[i - window], -1)
            ).otherwise(acc)
            return let(
                let(trimmed, lambda state: update_count(state, codes[i], 1)), update_min
            )

        initial = make_state(
            F.array_repeat(F.lit(0), _ASCII_SIZE),
            F.lit(0.0),
            F.lit(None).cast("double"),
        )
        return F.aggregate(F.transform(codes, lambda _, i: i), initial, advance_window)[
            "least"
        ]

    codes = F.transform(F.split(candidate, ""), lambda char: F.ascii(char))
    return math.log2(window) - let(codes, find_min_sum) / window


def find_secret_spans(
    text: Column,
    window: int = 20,
    min_score: float = 0.9,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> Column:
    """Return secrets as spans (`kind`, `start`, `end`, `score`), ordered by start and then kind.

    Known patterns score 1. An `entropy` span covers a whole candidate and takes the highest score
    among its runs: the peak entropy relative to the expected entropy of random characters from the
    run's class. It may lie within a known-pattern match. Candidates that match any of the `allowed`
    patterns are excluded.
    """
    entropies = {
        char_class.pattern: char_class.random_entropy(window)
        for char_class in CHARACTER_CLASSES
    }

    def score_run(run: Column) -> Column:
        expected = F.coalesce(
            *(F.when(run.rlike(f"^{p}++$"), n) for p, n in entropies.items())
        )
        return F.least(peak_entropy(run, window) / expected, F.lit(1.0))

    def score_candidate(candidate: Column) -> Column:
        runs = (
            F.regexp_extract_all(candidate, F.lit(f"{p}{{{window},}}+"), 0)
            for p in entropies
        )
        scores = F.transform(F.array_distinct(F.concat(*runs)), score_run)
        is_allowlisted = F.lit(False)
        for pattern in allowed:
            is_allowlisted |= candidate.rlike(pattern)
        return F.when(~is_allowlisted, F.array_max(scores))

    def to_entropy_span(match: Column) -> Column:
        return span(
            match, "entropy", let(F.rtrim(match["value"], F.lit("=")), score_candidate)
        )

    def find_pattern_spans(kind: str) -> Column:
        pattern, validator = SECRET_PATTERNS[kind]
        valid_matches = F.filter(
            find_matches(text, pattern), lambda match: match["value"].rlike(validator)
        )
        return F.transform(valid_matches, lambda match: span(match, kind, F.lit(1.0)))

    candidates = find_matches(
        text, f"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{{window},}}+={{0,2}}"
    )
    entropy_spans = F.filter(
        F.transform(candidates, to_entropy_span), lambda s: s["score"] >= min_score
    )
    return sort_spans([*map(find_pattern_spans, SECRET_PATTERNS), entropy_spans])


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    window: int = 20,
    min_score: float = 0.9,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Scan each full text for secrets and add their `spans` and the `redacted` text to `docs`.

    Null and empty texts have no spans and are unchanged. Runtime is linear in text length.
    Rows are scanned independently, without a shuffle, so duplicate rows get identical spans and
    empty input yields no rows. Existing `spans` and `redacted` columns are replaced.
    """
    spans = find_secret_spans(text_or_empty(text), window, min_score, allowed)
    spans_df = expand_struct(docs, F.struct(spans.alias("spans")))
    return spans_df.withColumn("redacted", redacted(F.col(text), F.col("spans")))
