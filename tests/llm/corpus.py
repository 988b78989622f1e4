"""Helpers for building and inspecting small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "\x00\x00", "😀 é ß İ", "a\x0bb\x0cc\n\n"]
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id name key size row text_ spans kept score rate copies copy n_tokens token_ids n_words own"
    " version content part shard block rank language counts label word abuse redacted a.b"
).split()


def documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    """Create a multi-partition DataFrame of documents. Ids default to each text's index."""
    texts = pa.array(texts, pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"doc_id": ids, "text": texts, "lang": pa.nulls(len(texts), pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("unrelated") for name in CONFLICTING_COLUMNS})


def prose(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def records(df: DataFrame, *sort_columns: str) -> list[dict]:
    table = df.toArrow()
    return table.sort_by(
        [(name, "ascending") for name in sort_columns or ["doc_id"]]
    ).to_pylist()


def stored(extract_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{extract_dir}/{table_name}.parquet").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udf_or_shuffle(df: DataFrame) -> None:
    assert not any(
        keyword in get_executed_plan(df)
        for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
