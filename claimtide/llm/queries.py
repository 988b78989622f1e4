"""Run each operator with its production settings on the full tables of a corpus extract.

An extract contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic) for a subset of them, `embeddings` (vec_id, embedding) and `conversations` (conv_id, turn,
role, text).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.llm.chat import format_conversations
from claimtide.llm.domains import fit_domain_classifier
from claimtide.llm.mixing import Mixture, fit_mixture, with_sampling_rates
from claimtide.llm.near_duplicates import near_duplicate_groups
from claimtide.llm.neighbours import build_index, nearest_neighbours
from claimtide.llm.personal_data import HIGH_CONFIDENCE_RECOGNIZERS, find_personal_data
from claimtide.llm.piece_model import load_model
from claimtide.llm.quality import assess_quality, fit_references
from claimtide.llm.repeated_passages import remove_repeated_passages
from claimtide.llm.secret_scan import SECRET_PATTERNS, find_secrets
from claimtide.llm.spans import format_spans, filter_by_kind
from claimtide.llm.tokenization import encode_texts
from claimtide.llm.toxicity import fit_toxicity, score_toxicity
from claimtide.sources.extracts import read_with_inferred_schema

LOW_QUALITY = "low_quality"
# Target fraction of tokens for high-quality text in each language.
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14, LOW_QUALITY: 0.0}
TOXICITY_THRESHOLD = 0.3


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence kinds."""
    spans_df = find_personal_data(_read_documents(spark, data_dir))
    return _build_span_report(
        spans_df, [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distance to the nearest language and `kept` flag."""
    docs = _read_documents(spark, data_dir)
    return assess_quality(docs.select("doc_id", "text"), fit_references(docs)).drop(
        "text"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copies for `DOMAIN_WEIGHTS`."""
    docs = _read_documents(spark, data_dir)
    rates_df = with_sampling_rates(docs, target_mixture(spark, docs, data_dir))
    return rates_df.select(
        "doc_id", "source", "n_tokens", "posteriors", "rate", "copies"
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    texts = _read_documents(spark, data_dir).select("doc_id", "text")
    return encode_texts(texts, load_model()).drop("text")


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML with valid roles and report the repairs applied."""
    return format_conversations(
        read_with_inferred_schema(spark, data_dir, "conversations")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""
    return _build_span_report(
        find_secrets(_read_documents(spark, data_dir)), list(SECRET_PATTERNS)
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity(
        docs, read_with_inferred_schema(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    embeddings = read_with_inferred_schema(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.where(F.col("vec_id") % 100 == 0)
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.9 on three-word shingles."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def target_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> Mixture:
    """Fit sampling rates so `docs` matches `DOMAIN_WEIGHTS`, learning domains from the extract.

    A labelled document's domain is its language if it is high quality, and `LOW_QUALITY` otherwise.
    """
    training_docs = _read_documents(spark, data_dir)
    raw_labels = read_with_inferred_schema(spark, data_dir, "labels")
    quality = F.col("quality")
    min_quality_df = raw_labels.groupBy("doc_id").agg(F.min(quality).alias("quality"))
    labels = min_quality_df.join(
        training_docs.select("doc_id", "lang").distinct(), "doc_id"
    )
    domain = F.when(quality == 0, LOW_QUALITY).when(quality == 1, F.col("lang"))
    classifier = fit_domain_classifier(
        training_docs, labels.withColumn("domain", domain)
    )
    return fit_mixture(docs, classifier, DOMAIN_WEIGHTS)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents")


def _build_span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    spans = F.col("spans")
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(spans, *kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
