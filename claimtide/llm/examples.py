"""Sample a bounded set of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.llm.columns import text_or_empty


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int,
    text: str,
    doc_id: str,
) -> DataFrame:
    """Return the `id`, `text` and `label` of at most `max_examples` IDs, sampled by hash.

    Labels with a null ID or value are ignored, and an ID with multiple labels gets the maximum. The
    sampled labels are small enough to broadcast, which avoids shuffling the text.
    """
    valid_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).alias("label")
    ).dropna()
    deduplicated_labels = valid_labels.groupBy("id").agg(F.max("label").alias("label"))
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64("id"), "id").limit(
        max_examples
    )
    texts = docs.select(F.col(doc_id).alias("id"), text_or_empty(text).alias("text"))
    return texts.join(F.broadcast(sampled_labels), "id")
