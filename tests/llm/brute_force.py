"""Brute-force reference implementations that compute the operators' expected results."""

import hashlib
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def is_luhn_valid(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 14 <= len(_extract_digits(m)) <= 19
        and is_luhn_valid(_extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 10 <= len(_extract_digits(m)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def spans(text: str | None, patterns: dict) -> list[tuple[str, int, int]]:
    matched_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(matched_spans, key=lambda span: span[1])


def span_report(text: str | None, patterns: dict) -> dict:
    matched_spans = spans(text, patterns)
    serialized = ",".join(":".join(map(str, span)) for span in matched_spans)
    counts = {
        f"n_{kind}": sum(span[0] == kind for span in matched_spans) for kind in patterns
    }
    return counts | {"base_sha256": hashlib.sha256(serialized.encode()).hexdigest()}


def text_measures(text: str | None) -> dict:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def jaccard_groups(
    ids: list, texts: list, shingle_size: int, threshold: str
) -> list[tuple]:
    """Return (id, shingle count, connected component, degree) per row by comparing all pairs."""
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    components = [{row} for row in range(len(shingle_sets))]
    degrees = Counter()
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and denominator * overlap >= numerator * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update((a, b))
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    component_ids = [
        min((ids[r] for r in component if ids[r] is not None), default=None)
        for component in components
    ]
    return [
        (ids[row], len(shingle_sets[row]), component_ids[row], degrees[row])
        for row in range(len(shingle_sets))
    ]


def remove_repeats(ids: list, texts: list, window_size: int) -> list[tuple]:
    """Return (id, byte count, removed spans, kept bytes) per row using an index of all windows."""
    contents = [(text or "").encode() for text in texts]
    min_id_by_window = {}
    for doc_id, content in sorted(
        row for row in zip(ids, contents) if row[0] is not None
    ):
        for start in range(len(content) - window_size + 1):
            min_id_by_window.setdefault(content[start : start + window_size], doc_id)
    results = []
    for doc_id, content in zip(ids, contents):
        removal_mask = bytearray(len(content))
        for start in (
            range(len(content) - window_size + 1) if doc_id is not None else ()
        ):
            if min_id_by_window[content[start : start + window_size]] < doc_id:
                removal_mask[start : start + window_size] = b"\1" * window_size
        removed_spans = tuple(
            match.span() for match in re.finditer(b"\1+", removal_mask)
        )
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append((doc_id, len(content), removed_spans, kept_bytes))
    return results
