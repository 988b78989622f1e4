"""Tests for the corpus pipeline, checking each stage's output against its input."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from claimtide.llm.piece_model import load_model
from claimtide.llm.tokenization import decode_ids
from claimtide.session import materialize_as_table
from claimtide.sources.extracts import read_with_inferred_schema
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    with_conflicting_columns,
)


def test_each_stage_transforms_its_input(spark, small_extract):
    sample = read_with_inferred_schema(spark, small_extract, "documents")
    # The email address is synthetic.
    email_docs = sample.withColumn("text", F.concat("text", F.lit(" jo@example.org")))
    docs_without_id = email_docs.where("doc_id < 20").select("text")
    docs = (
        sample.where("doc_id >= 20")
        .unionByName(docs_without_id, allowMissingColumns=True)
        .unionByName(sample.where("doc_id between 20 and 30"))
        .unionByName(
            email_docs.where("doc_id > 180").withColumn("doc_id", -F.col("doc_id"))
        )
        .unionByName(documents(spark, EDGE_CASE_TEXTS), allowMissingColumns=True)
    )
    snapshots = [records(docs)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == sample.dtypes
        docs = materialize_as_table(
            stage(spark, with_conflicting_columns(docs), small_extract), name
        )
        snapshots.append(
            records(docs if "text" in docs.columns else decode_ids(docs, load_model()))
        )
    raw, filtered, deduplicated, redacted, resampled, decoded = (
        [(row["doc_id"], row["text"]) for row in rows] for rows in snapshots
    )

    assert 0.7 * len(raw) < len(filtered) and Counter(filtered) < Counter(raw)
    assert not any(
        brute_force.text_measures(text)["base_failed"] for _, text in filtered
    )
    groups = brute_force.jaccard_groups(
        range(len(filtered)), [text for _, text in filtered], 5, "0.8"
    )
    assert Counter(deduplicated) == Counter(
        filtered[index] for index in {row[2] for row in groups}
    )
    assert len(redacted) == len(deduplicated) and any(
        "[EMAIL]" in text for _, text in redacted
    )
    assert not any(
        brute_force.spans(text, brute_force.PII_PATTERNS) for _, text in redacted
    )
    assert all(row["n_chars"] == len(row["text"]) for row in snapshots[3])
    assert set(resampled) < set(redacted) and len(resampled) > len(set(resampled))
    assert Counter(decoded) == Counter(resampled)


def test_handles_empty_corpus(spark, small_extract, tmp_path):
    for table in ("documents", "labels"):
        read_with_inferred_schema(spark, small_extract, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result.columns and result.count() == 0
