"""Tests for the abuse grammar and the supervised toxicity model. All example texts are synthetic."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from claimtide.llm import queries
from claimtide.llm.abuse_grammar import CASCADE, Symbol, compose
from claimtide.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from claimtide.sources.extracts import read_with_inferred_schema
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    records,
    stored,
    with_conflicting_columns,
)


def test_composed_transducer_matches_sequential_application():
    rng, arcs = random.Random(21), compose(*CASCADE)
    alphabet = [symbol for symbol in Symbol if symbol not in (Symbol.END, Symbol.ABUSE)]
    for _ in range(2000):
        clause = rng.choices(alphabet, k=rng.randrange(15))
        symbols = list(clause)
        weights = [1.0] * len(clause)
        for transducer in CASCADE:
            state = 0
            for pos, symbol in enumerate(symbols):
                state, symbols[pos], factor = transducer(state, symbol)
                weights[pos] *= factor
        state = 0
        for input_symbol, output_symbol, weight in zip(clause, symbols, weights):
            state, actual_weight = arcs[state][input_symbol]
            assert actual_weight == pytest.approx(
                weight * (output_symbol == Symbol.ABUSE)
            )


def test_scores_clauses_rather_than_individual_words(spark):
    weights = {
        "What an idiot.": 1,
        "You are a total idiot!": 3,
        "You are not an idiot.": 0.1,
        "That is not it. Idiot!": 1,
        "She said that he is an idiot.": 0.05,
        "I will kill you": 3,
        "Je vais te tuer": 6,
        "I won’t hurt you": 0.075,
        "Kill the process, will you?": 0,
    }
    rows = records(score_toxicity(documents(spark, weights), ToxicityModel()))
    assert [row["abuse"] for row in rows] == pytest.approx(list(weights.values()))
    assert [row["score"] >= 0.3 for row in rows] == [
        weight >= 1 for weight in weights.values()
    ]
    assert rows[3]["clauses"] == [{"words": "idiot", "weight": 1.0}]


def test_learns_insults_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(22)
    insults = ["blorp", "snarf", "grelb", "vunk"]
    toxic = [prose(rng, 40, 200) + rng.sample(insults, 3) for _ in range(60)]
    toxic += [["bystander", "onlooker", f"copy{n}", *toxic[0]] for n in range(20)]
    texts = [
        " ".join(words) for words in toxic + [prose(rng, 40, 200) for _ in range(300)]
    ]
    docs = documents(spark, texts)
    model = fit_toxicity(docs, docs.withColumn("toxic", F.col("doc_id") < len(toxic)))
    unseen_texts = [
        "w1 snarf w2. vunk",
        "w1 bystander onlooker",
        "never a snarf. no vunk",
        "w1 " * 300_000,
    ]
    rows = records(score_toxicity(documents(spark, unseen_texts), model))
    assert [row["score"] >= 0.3 for row in rows] == [True, False, False, False]


def test_handles_edge_case_inputs(spark):
    texts = ["idiot", "idiot", *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        documents(spark, texts, [0, 0, *range(1, len(EDGE_CASE_TEXTS)), None])
    )
    label_rows = [(0, 1), (0, 0), (1, 0), (3, 0), (2, None), (None, 1), (99, 1)]
    labels = with_conflicting_columns(
        spark.createDataFrame(label_rows, "doc_id long, toxic int")
    )
    for model in (fit_toxicity(docs, labels), fit_toxicity(docs, labels.limit(0))):
        scores = [row["score"] for row in records(score_toxicity(docs, model))]
        assert 1 >= scores[0] == scores[1] >= 0.3 > max(scores[2:]) and min(scores) >= 0
    empty_docs = documents(spark, [])
    assert score_toxicity(empty_docs, fit_toxicity(empty_docs, labels)).count() == 0


def test_held_out_precision_and_recall_on_sample(spark, large_extract):
    rows = records(queries.toxicity(spark, large_extract))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2) for r in rows
    )
    labelled = [
        (rows[label["doc_id"]], label["toxic"])
        for label in stored(large_extract, "labels")
    ]
    outcomes = [(row["predicted"], toxic) for row, toxic in labelled if row["held_out"]]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((0, 1)))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))


def test_held_out_labels_do_not_leak_into_scores(spark, small_extract, tmp_path):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    flipped = F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_with_inferred_schema(spark, small_extract, "labels").withColumn(
        "toxic", flipped
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_with_inferred_schema(spark, small_extract, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        queries.toxicity(spark, path) for path in (small_extract, str(tmp_path))
    )
    assert records(before) == records(after)
