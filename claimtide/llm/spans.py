"""Find, format and redact text spans. Offsets are in code points; end offsets are exclusive."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimtide.llm.columns import let, prefix_scan

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20


def find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost, non-overlapping matches as structs of `start`, `end`, `value` and `context`.

    The context is the text on both sides of the match, including any other matches within it.
    """

    def build_matches(values: Column, gaps: Column, chars: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            start = end - F.length(values[i])
            before = _slice_text(
                chars, F.greatest(start - CONTEXT_BEFORE, F.lit(0)), start
            )
            after = _slice_text(chars, end, end + CONTEXT_AFTER)
            return F.struct(
                start.alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.concat_ws(" ", before, after).alias("context"),
            )

        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(offset_deltas, operator.add), build_match)

    def locate_matches(values: Column) -> Column:
        matches = let(
            F.split(text, pattern),
            lambda gaps: let(
                F.split(text, ""), lambda chars: build_matches(values, gaps, chars)
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def span(match: Column, kind: str, score: Column) -> Column:
    """Build a span struct from a match's offsets and the given `kind` and `score`."""
    return F.struct(
        F.lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        score.alias("score"),
    )


def sort_spans(span_lists: Sequence[Column]) -> Column:
    """Concatenate spans and sort them by start offset. Ties keep the order of `span_lists`."""
    return F.array_sort(
        F.concat(*span_lists), lambda left, right: left["start"] - right["start"]
    )


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose kind is in `kinds`."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end`."""
    items = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(items, ",")


def redacted(text: Column, spans: Column) -> Column:
    """Replace each of the sorted `spans` in `text` with a tag for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and tagged with the kind of the first.
    """

    def redact(chars: Column, prev_ends: Column) -> Column:
        def redact_span(current_span: Column, i: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(current_span["kind"]), F.lit("]"))
            start = current_span["start"]
            return F.when(
                start >= prev_ends[i],
                F.concat(_slice_text(chars, prev_ends[i], start), tag),
            )

        tail = _slice_text(chars, prev_ends[F.size(spans)], F.size(chars))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), tail)

    max_ends = prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
    redacted_text = let(
        F.split(text, ""), lambda chars: let(max_ends, lambda e: redact(chars, e))
    )
    return F.when(F.size(spans) > 0, redacted_text).otherwise(text)


def _slice_text(chars: Column, start: Column, end: Column) -> Column:
    # Array slicing seeks in constant time, whereas `substring` scans from the start on every call.
    return F.array_join(F.slice(chars, start + 1, end - start), "")
