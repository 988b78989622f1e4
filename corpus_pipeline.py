"""Convert the documents of a corpus extract into token ids for training.

Each stage consumes the full output of the previous one. Outputs are materialized in the shared
directory, so losing an executor only recomputes its partitions of a single stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.llm.mixing import resample_corpus
from claimtide.llm.near_duplicates import drop_near_duplicates
from claimtide.llm.personal_data import redact_personal_data
from claimtide.llm.piece_model import load_model
from claimtide.llm.quality import assess_quality, fit_references
from claimtide.llm.queries import target_mixture
from claimtide.llm.tokenization import encode_texts
from claimtide.session import materialize_as_table
from claimtide.sources.extracts import read_with_inferred_schema

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or unlike any language in `docs`.

    Null and empty texts are dropped. Nulls in other columns are allowed, and duplicate rows are
    either all kept or all dropped.
    """
    return (
        assess_quality(docs, fit_references(docs))
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one document with the smallest id in each cluster.

    Documents are linked at 80% similarity of their five-word shingles. Duplicate rows collapse to
    one. Null and empty texts never match another document, and null ids sort last.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute `n_chars` for redacted rows. Other rows are unchanged."""
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return (
        redact_personal_data(docs)
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each domain gets its target share of the input tokens.

    Upsampled copies keep their id. Null and empty texts contribute no tokens to any domain.
    """
    return resample_corpus(docs, target_mixture(spark, docs, sf_dir)).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its `token_ids`. Null and empty texts produce no tokens."""
    return encode_texts(docs.select(*DOCUMENT_COLUMNS), load_model()).drop("text")


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact),
    ("source_mixing", mix_to_targets),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the extract's documents and return the result.

    Every stage accepts texts of any length, ignores extra columns and returns no rows for empty
    input.
    """
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir), name)
    return docs
