"""Filter out text that does not resemble natural language, using only built-in Spark functions.

Each document gets a character-class histogram and a common-word histogram. Both are compared with
per-language references by Jensen-Shannon distance, and the document is evaluated against the
nearest language, so a missing or incorrect language tag does not penalize it.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.llm.columns import (
    WORD_PATTERN,
    typed_literal,
    let,
    text_or_empty,
    array_sum,
    expand_struct,
    split_words,
)
from claimtide.operators.versions import top_n_per_group
from claimtide.session import materialize_as_table

REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
# The first class is lowercase letters, caseless letters and whitespace, which covers most prose.
# Java matches enumerated characters much faster than ranges, so strip the common ones first.
_USUAL = f"[{string.ascii_lowercase} \n]+"
_PLAIN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}\s]+"
# Uppercase, digits, separators, !/? marks, and quotes/brackets/dashes. The last class is the rest.
_MARKED_CLASSES = (
    r"\p{Lu}",
    r"\p{N}",
    "[.,;:。，]",
    "[!?¡¿]",
    r"""['"()\p{Pd}\p{Pi}\p{Pf}]""",
)
# Sentinel for a word that repeats the previous one. Real words never contain a space.
_REPEAT_MARKER = " "
# Tracked in every word histogram alongside the common words: repeats and menu/list separators.
_NOISE_TOKENS = (_REPEAT_MARKER, "|", "*", "•")
_REFERENCES_SCHEMA = (
    "array<struct<language: string, classes: array<double>,"
    " words: array<string>, shares: array<double>>>"
)


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over character classes and common `words` plus an "other" bin."""

    language: str | None
    classes: list[float]
    words: list[str]
    shares: list[float]


@dataclass(frozen=True)
class DistanceThreshold:
    """The maximum distance for a histogram of n items: sqrt(`distance`**2 + `noise` / n).

    Small histograms have more sampling noise. Those with fewer than `min_items` always pass.
    """

    distance: float
    noise: float
    min_items: int

    def allows(self, distance: Column, items: Column) -> Column:
        """Check whether `distance` is acceptable for a histogram with sample size `items`."""
        max_distance = F.sqrt(self.distance**2 + F.try_divide(F.lit(self.noise), items))
        return (items < max(1, self.min_items)) | (distance <= max_distance)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept."""

    min_words: int = 20
    max_repeat_percent: int = 30
    characters: DistanceThreshold = DistanceThreshold(0.3, 10.0, 60)
    words: DistanceThreshold = DistanceThreshold(0.3, 7.0, 30)


def fit_references(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    common_words: int = 24,
    min_documents: int = 10,
    max_languages: int = 200,
) -> list[LanguageReference]:
    """Compute each language's reference histograms over all of its documents.

    Untagged documents share one reference with languages that have fewer than `min_documents` or
    are not among the `max_languages` largest. Only these small histograms reach the driver.
    """
    doc_counts = (
        docs.where(F.col(language).isNotNull())
        .groupBy(language)
        .agg(F.count("*").alias("n"))
    )
    ranked_df = doc_counts.where(F.col("n") >= min_documents).orderBy(
        F.desc("n"), language
    )
    top_languages = [row[0] for row in ranked_df.limit(max_languages).collect()]
    texts = docs.select(
        F.when(F.col(language).isin(top_languages), F.col(language)).alias("language"),
        text_or_empty(text).alias("text"),
    )
    class_counts = expand_struct(
        texts, F.struct(_count_character_classes(F.col("text")).alias("counts"))
    )
    sum_exprs = (F.sum(F.col("counts")[i]) for i in range(len(_MARKED_CLASSES) + 2))
    totals = (
        class_counts.groupBy("language")
        .agg(F.count("*"), F.array(*sum_exprs))
        .collect()
    )
    word_histograms = _find_common_words(texts, common_words)
    return [
        LanguageReference(
            lang, [count / sum(counts) for count in counts], *word_histograms[lang]
        )
        for lang, n_docs, counts in sorted(
            totals, key=lambda row: (row[0] is None, row[0])
        )
        if lang in word_histograms
        and (n_docs >= min_documents or len(word_histograms) == 1)
    ]


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    text: str = "text",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add full-text quality metrics and a `kept` flag to `docs`, without a shuffle.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that contain a word
    and duplicate an earlier line) and `n_repeat_words` (words covered by a repeated 8-gram).
    `base_failed` flags texts that are too short or too repetitive, including null and empty ones.
    `char_distance` and `word_distance`, from 0 to 1, are measured to the `nearest_language` (the
    first on a tie). They are null without words or references, and then never cause a rejection.

    Duplicate rows get identical results. Input columns named like an output column are replaced.
    """
    content = text_or_empty(text)

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(content, F.lit(SYMBOLS)),
            "n_dup_lines": _count_duplicate_lines(content),
            "n_repeat_words": _count_repeated_words(words),
        }
        nearest = F.when(
            F.size(words) > 0, _find_nearest_reference(content, words, references)
        )
        return F.struct(
            F.struct(*(n.cast("long").alias(name) for name, n in counts.items())).alias(
                "counts"
            ),
            nearest.alias("nearest"),
        )

    def apply_rules(metrics: Column) -> Column:
        counts = metrics["counts"]
        nearest = metrics["nearest"]
        n_words = counts["n_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        char_distance_ok = rules.characters.allows(
            nearest["characters"], F.length(content)
        )
        distances_ok = char_distance_ok & rules.words.allows(nearest["words"], n_words)
        return (
            counts.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & F.coalesce(distances_ok, F.lit(True)))
            .withField("nearest_language", nearest["language"])
            .withField("char_distance", nearest["characters"])
            .withField("word_distance", nearest["words"])
        )

    return expand_struct(
        docs, let(let(split_words(content), compute_metrics), apply_rules)
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between probability arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    divergence = (
        array_sum(F.zip_with(first, second, lambda p, q: kl_term(p, q) + kl_term(q, p)))
        / 2
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _find_common_words(
    texts: DataFrame, top_n: int
) -> dict[str | None, tuple[list[str], list[float]]]:
    word = F.col("word")
    words_df = texts.select("language", split_words(F.col("text")).alias("words"))
    tokens_df = words_df.select("*", F.posexplode_outer("words").alias("place", "word"))
    marked_word = _mark_repeated_word(F.col("words"), word, F.col("place")).alias(
        "word"
    )
    counts_df = (
        tokens_df.where(word.isNotNull()).groupBy("language", marked_word).count()
    )
    counts_df = materialize_as_table(counts_df, "word-counts")

    eligible_df = counts_df.where(
        word.isin(*_NOISE_TOKENS) | word.rlike(r"^[\p{L}\p{M}]{1,30}\z")
    )
    order_by = [word.isin(*_NOISE_TOKENS).desc(), F.desc("count"), word]
    top_rows = top_n_per_group(
        eligible_df, ["language"], order_by, top_n + len(_NOISE_TOKENS), "rank"
    ).collect()
    histograms = {}
    for language, total_words in counts_df.groupBy("language").sum("count").collect():
        ranked = sorted(
            (row for row in top_rows if row.language == language),
            key=lambda row: row.rank,
        )
        word_counts = dict.fromkeys(_NOISE_TOKENS, 0) | {
            row["word"]: row["count"] for row in ranked
        }
        words = list(word_counts)[: top_n + len(_NOISE_TOKENS)]
        frequencies = [word_counts[word] / total_words for word in words]
        histograms[language] = (words, [*frequencies, max(0.0, 1 - sum(frequencies))])
    return histograms


def _mark_repeated_word(words: Column, word: Column, position: Column) -> Column:
    return F.when(word == F.get(words, position - 1), _REPEAT_MARKER).otherwise(word)


def _count_character_classes(text: Column) -> Column:
    def count_by_class(remaining: Column) -> Column:
        size = F.length(remaining)
        counts = F.array(
            *(F.regexp_count(remaining, F.lit(pattern)) for pattern in _MARKED_CLASSES)
        )
        plain_count = F.array(F.length(text) - size)
        return let(
            counts, lambda n: F.concat(plain_count, n, F.array(size - array_sum(n, 0)))
        )

    return let(
        F.regexp_replace(F.regexp_replace(text, _USUAL, ""), _PLAIN, ""), count_by_class
    )


def _count_occurrences(items: Column) -> Column:
    """Map each distinct item of a sorted array to its count."""
    boundaries = F.transform(
        items, lambda x, i: F.when(~x.eqNullSafe(F.get(items, i + 1)), i + 1)
    )

    def build_count_map(ends: Column) -> Column:
        counts = F.transform(
            ends, lambda end, i: end - F.zeroifnull(F.get(ends, i - 1))
        )
        return F.map_from_arrays(F.transform(ends, lambda end: items[end - 1]), counts)

    return let(
        F.filter(boundaries, lambda boundary: boundary.isNotNull()), build_count_map
    )


def _find_nearest_reference(
    text: Column, words: Column, references: Sequence[LanguageReference]
) -> Column:
    vocabulary = sorted({word for reference in references for word in reference.words})
    reference_array = typed_literal(
        [asdict(reference) for reference in references], _REFERENCES_SCHEMA
    )

    def normalize(counts: Column) -> Column:
        return let(
            array_sum(counts, 0), lambda n: F.transform(counts, lambda count: count / n)
        )

    def compare(doc_histograms: Column, reference: Column) -> Column:
        def to_word_distribution(counts: Column) -> Column:
            return let(
                F.array_append(counts, F.size(words) - array_sum(counts, 0)), normalize
            )

        counts = F.transform(
            reference["words"], lambda w: F.zeroifnull(doc_histograms["tally"][w])
        )
        return F.struct(
            jensen_shannon_distance(
                let(counts, to_word_distribution), reference["shares"]
            ).alias("words"),
            jensen_shannon_distance(
                doc_histograms["classes"], reference["classes"]
            ).alias("characters"),
            reference["language"].alias("language"),
        )

    marked_words = F.transform(
        words, lambda word, i: _mark_repeated_word(words, word, i)
    )
    vocab_words = F.sort_array(
        F.filter(marked_words, lambda word: word.isin(vocabulary))
    )
    histograms = F.struct(
        let(vocab_words, _count_occurrences).alias("tally"),
        let(_count_character_classes(text), normalize).alias("classes"),
    )
    return let(
        histograms,
        lambda h: F.array_min(F.transform(reference_array, lambda r: compare(h, r))),
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Candidates are found by hashing half of each n-gram's words, then verified word for word.
    """
    width, position_bits = F.lit(REPEAT_WINDOW), 32

    def build_key(i: Column) -> Column:
        partial_hash = F.hash(words[i], words[i + 2], words[i + 5], words[i + 7])
        return F.shiftleft(partial_hash.cast("long"), position_bits).bitwiseOR(i)

    def extract_ngram(key: Column) -> Column:
        start = key.bitwiseAND((1 << position_bits) - 1).cast("int")
        ngram = F.concat_ws(" ", F.slice(words, start + 1, width))
        return F.struct(ngram.alias("run"), start.alias("start"))

    def count_covered(starts: Column) -> Column:
        lengths = F.transform(
            starts, lambda s, i: F.least(F.get(starts, i + 1) - s, width)
        )
        return array_sum(lengths, 0)

    keys = F.transform(F.sequence(F.lit(0), F.size(words) - width), build_key)
    candidates = _find_prefix_duplicates(
        keys, lambda key: F.shiftright(key, position_bits)
    )
    repeated = _find_prefix_duplicates(
        F.transform(candidates, extract_ngram), lambda x: x["run"]
    )
    return F.when(
        F.size(words) > width, let(F.sort_array(repeated["start"]), count_covered)
    ).otherwise(0)


def _find_prefix_duplicates(
    items: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the items that share their sort-key prefix with another item."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, i: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(F.get(sorted_items, i + step)) for step in (-1, 1)
            )
            return (get_prefix(item) == prev_prefix) | (get_prefix(item) == next_prefix)

        return F.filter(sorted_items, has_duplicate)

    return let(F.sort_array(items), keep_duplicates)
