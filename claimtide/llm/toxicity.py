"""Score text toxicity by detecting abusive clauses.

`abuse_grammar` defines what makes a clause abusive. The insult lexicon is learned from labelled
documents, as is the mapping from a text's clauses and length to a probability.
"""

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.llm.abuse_grammar import CASCADE, LEXICON, Symbol, compose
from claimtide.llm.batches import make_text_udf
from claimtide.llm.columns import text_or_empty, expand_struct
from claimtide.llm.examples import sample_labelled_examples
from claimtide.session import materialize_as_table

_TOKEN_PATTERN = re.compile(r"\w+(?:'\w+)?|[.!?;\n]")
_MATCHES_SCHEMA = "struct<n_tokens: long, abuse: double, clauses: array<struct<words: string, weight: double>>>"
# Longer tokens are not words. Excluding them from the lexicon bounds its size in bytes.
_MAX_INSULT_LENGTH = 60
# A toxic example counts as covered once this many of its terms are selected as insults.
_EXPLAINED_THRESHOLD = 3
# Prefix length used for stemming. A stem match gets half the weight of a whole-word match.
_STEM_LENGTH = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Learned weights for `insults` (words, or stems like `idiot*`) and log-odds coefficients.

    The coefficients are for the intercept, an abuse indicator, log(1 + abuse) and log(1 + tokens).
    The untrained defaults flag a text with one insult that is neither negated nor reported speech.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-4.0, 1.0, 5.0, 0.0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 40_000,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents whose `label_col` in `labels` is 0 or 1.

    Null labels are ignored, and an id with conflicting labels counts as toxic. Returns the
    untrained model unless both classes are present.
    """
    int_labels = labels.withColumn(label_col, F.col(label_col).cast("int"))
    examples = sample_labelled_examples(
        docs, int_labels, label_col, max_examples, text_col, id_col
    )
    # Deduplicate by text so that repeated documents count as one example.
    deduped = examples.groupBy("text").agg(
        F.min("id").alias("id"), F.max("label").alias("label")
    )
    examples = materialize_as_table(deduped, "toxicity-examples")
    n_toxic, n_total = examples.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    if not 0 < n_toxic < n_total:
        return ToxicityModel()

    model = ToxicityModel(_learn_insults(examples, n_toxic / n_total))
    matched = expand_struct(examples, _match_abuse(F.col("text"), model))
    sample = matched.groupBy("id").agg(
        F.max(F.array("label", *_predictors())).alias("row")
    )
    rows = np.array(sample.toArrow().sort_by("id")["row"].to_pylist())
    return replace(
        model, coefficients=_calibrate(rows[:, 1:], rows[:, 0], model.coefficients)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 to `docs`, based only on each row's full text.

    Also adds `clauses` (the `words` and `weight` of each abusive clause), `abuse` (the sum of the
    weights) and `n_tokens`. Null and empty texts have no clauses and get a low score. Duplicate
    rows get identical scores, empty input gives empty output, and existing output columns are
    overwritten. Does not shuffle.
    """
    log_odds = sum(
        weight * value for weight, value in zip(model.coefficients, _predictors())
    )
    matched = expand_struct(docs, _match_abuse(text_or_empty(text_col), model))
    return matched.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def _predictors() -> list[Column]:
    abuse = F.col("abuse")
    # Length only applies when there is abuse: one insult is weaker evidence in a longer text.
    log_length = F.when(abuse > 0, F.log1p("n_tokens")).otherwise(0.0)
    return [F.lit(1.0), F.signum(abuse), F.log1p(abuse), log_length]


def _tokenize(texts: pa.Array) -> Iterator[list[str]]:
    for text in texts.cast(pa.binary()).to_pylist():
        yield _TOKEN_PATTERN.findall(
            text.decode(errors="replace").lower().replace("’", "'")
        )


def _match_abuse(text: Column, model: ToxicityModel) -> Column:
    transitions = compose(*CASCADE)
    other = (Symbol.OTHER.value, 1.0)
    end = Symbol.END.value
    insult = Symbol.INSULT.value
    learned = model.insults.items()
    stems = {
        word[:-1]: (insult, weight / 2) for word, weight in learned if word[-1] == "*"
    }
    lexicon = {word: (insult, weight) for word, weight in learned} | {"\n": (end, 1.0)}
    lexicon |= {
        word: (kind.value, 1.0)
        for kind, words in LEXICON.items()
        for word in words.split()
    }
    offensive = (Symbol.INSULT, Symbol.VIOLENCE)
    trigger_stems = {
        word[:_STEM_LENGTH]
        for word, (symbol, _) in lexicon.items()
        if symbol in offensive
    }

    def iter_abusive_clauses(tokens: list[str]) -> Iterator[tuple[str, float]]:
        state, start, abuse = 0, 0, 0.0
        for i, token in enumerate([*tokens, "\n"]):
            symbol, token_weight = lexicon.get(token) or stems.get(
                token[:_STEM_LENGTH], other
            )
            state, weight = transitions[state][symbol]
            abuse += weight * token_weight
            if symbol == end:
                if abuse:
                    yield " ".join(tokens[start:i]), abuse
                start, abuse = i + 1, 0.0

    def match_batch(texts: pa.Array) -> pa.Array:
        rows = []
        for tokens in _tokenize(texts):
            can_skip = trigger_stems.isdisjoint(
                [token[:_STEM_LENGTH] for token in tokens]
            )
            clauses = [] if can_skip else list(iter_abusive_clauses(tokens))
            rows.append(
                (len(tokens), math.fsum(weight for _, weight in clauses), clauses)
            )
        clause_type = pa.struct({"words": pa.string(), "weight": pa.float64()})
        fields = {
            "n_tokens": pa.int64(),
            "abuse": pa.float64(),
            "clauses": pa.list_(clause_type),
        }
        return pa.array(rows, pa.struct(fields))

    return make_text_udf(lambda: match_batch, _MATCHES_SCHEMA)(text)


def _learn_insults(examples: DataFrame, base_rate: float) -> dict[str, float]:
    """Select words and stems that occur mostly in toxic examples and are needed to cover them."""

    def extract_terms(tokens: list[str]) -> list[str]:
        words = set(tokens)
        stem_counts = Counter(word[:_STEM_LENGTH] for word in words)
        return [
            *words,
            *(f"{stem}*" for stem, count in stem_counts.items() if count > 1),
        ]

    def extract_batch_terms(texts: pa.Array) -> pa.Array:
        return pa.array(map(extract_terms, _tokenize(texts)), pa.list_(pa.string()))

    words = F.explode_outer(
        make_text_udf(lambda: extract_batch_terms, "array<string>")("text")
    )
    doc_terms = examples.select("id", "label", words.alias("word"))
    counts = doc_terms.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("all")
    )
    # Toxic fraction of the examples with the term, smoothed by one pseudo-count at the base rate.
    precision = (F.col("toxic") + base_rate) / (F.col("all") + 1)
    candidates = counts.withColumn("precision", precision).where(
        (F.col("toxic") > 1)
        & (precision > (1 + base_rate) / 2)
        & (F.length("word") <= _MAX_INSULT_LENGTH)
    )
    coverage = (
        doc_terms.where(F.col("label") == 1)
        .join(candidates, "word")
        .groupBy("word", "precision")
        .agg(F.collect_set("id"))
    )
    return _greedy_set_cover(coverage.collect())


def _greedy_set_cover(candidates: list[tuple[str, float, list]]) -> dict[str, float]:
    """Greedily select words by their precision-weighted count of uncovered toxic examples.

    A word must occur in at least two uncovered examples. This excludes rare words that only happen
    to appear in a toxic text and its near-duplicates.
    """
    cover_counts: Counter = Counter()
    heap = [
        (-precision * len(ids), word, precision, ids)
        for word, precision, ids in candidates
    ]
    heapq.heapify(heap)
    insults = {}
    while heap:
        _, word, precision, ids = heapq.heappop(heap)
        n_uncovered = sum(
            cover_counts[example_id] < _EXPLAINED_THRESHOLD for example_id in ids
        )
        if n_uncovered < 2:
            continue
        if heap and -precision * n_uncovered > heap[0][0]:
            heapq.heappush(heap, (-precision * n_uncovered, word, precision, ids))
            continue
        insults[word] = precision
        for example_id in ids:
            cover_counts[example_id] += 1
    return insults


def _calibrate(
    predictors: np.ndarray, labels: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit logistic regression coefficients with L2 regularization towards `prior`."""
    preconditioner = np.linalg.inv(predictors.T @ predictors / 4 + np.eye(len(prior)))
    coefficients = np.array(prior)
    for _ in range(500):
        errors = (1 + np.tanh(predictors @ coefficients / 2)) / 2 - labels
        coefficients -= preconditioner @ (predictors.T @ errors + coefficients - prior)
    return tuple(coefficients.tolist())
