"""Tests for repeated passage removal, checked against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimtide.llm import batches, queries, repeated_passages
from claimtide.llm.repeated_passages import remove_repeated_passages
from claimtide.llm.suffix_sort import BucketLayout, cut
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    records,
    stored,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, texts, ids=None, min_bytes=50, **options):
    ids = list(range(len(texts))) if ids is None else ids
    docs = with_conflicting_columns(documents(spark, texts, ids))
    rows = records(remove_repeated_passages(docs, min_bytes, **options))
    actual = [
        (
            r["doc_id"],
            r["n_bytes"],
            tuple((s["start"], s["end"]) for s in r["spans"]),
            r["kept"],
        )
        for r in rows
    ]
    assert Counter(actual) == Counter(brute_force.remove_repeats(ids, texts, min_bytes))
    return rows


@pytest.mark.parametrize("min_bytes", [8, 21, 50, 130])
def test_texts_with_shared_substrings_match_brute_force(spark, min_bytes):
    rng = random.Random(min_bytes)
    source = "".join(rng.choices("ab é😀\0", k=1500)) + "\0" * 200 + "xy" * 150
    starts_per_doc = (
        rng.choices(range(len(source)), k=rng.randrange(8)) for _ in range(120)
    )
    texts = [
        "".join(source[s : s + rng.randrange(2 * min_bytes)] for s in starts)
        for starts in starts_per_doc
    ]
    ids = rng.sample(range(-500, 500), len(texts) + len(EDGE_CASE_TEXTS))
    assert_matches_brute_force(
        spark, texts + EDGE_CASE_TEXTS, ids, min_bytes, bucket_bytes=4000
    )


def test_keeps_repeats_below_threshold_or_within_one_document(spark):
    passage = "".join(random.Random(8).choices("abcdefgh", k=50))
    texts = [
        passage * 2,
        f"({passage[:49]})",
        f"<{passage}>",
        passage[:25],
        passage[25:],
    ]
    rows = assert_matches_brute_force(spark, texts)
    assert [row["kept_text"] for row in rows] == [
        texts[0],
        texts[1],
        "<>",
        texts[3],
        texts[4],
    ]


def test_handles_long_and_periodic_texts(spark):
    long_text = " ".join(prose(random.Random(9), 40_000))
    assert_matches_brute_force(
        spark, [long_text, "a" * 100_000, "!" + long_text[777:], "a" * 70_000 + "b"]
    )


def test_handles_edge_case_inputs(spark):
    first, second = (" ".join(prose(random.Random(seed), 40)) for seed in (1, 2))
    texts = [first, first, first + second, second + "!", second, first, None]
    assert_matches_brute_force(spark, texts, [1, 1, 2, 2, 3, None, None])
    assert_matches_brute_force(spark, EDGE_CASE_TEXTS)
    assert_matches_brute_force(spark, [])


def test_splits_skewed_bucket_and_shuffles_many_buckets_in_stages(spark, monkeypatch):
    rng = random.Random(10)
    layouts = []
    original_spread = repeated_passages._spread
    shared_line = (
        "this very line stands in every one of the documents, between other words"
    )
    texts = [
        " ".join([*prose(rng, 5, 9), shared_line, *prose(rng, 5, 9)])
        for _ in range(400)
    ]
    monkeypatch.setattr(batches, "FAN_OUT", 16)
    monkeypatch.setattr(
        repeated_passages,
        "_spread",
        lambda *args: layouts.append(original_spread(*args)) or layouts[0],
    )
    assert_matches_brute_force(spark, texts, bucket_bytes=1000)
    assert layouts[0].crowded and layouts[0].buckets > 16


def test_duplicate_content_is_emitted_once_per_batch():
    content = " ".join(prose(random.Random(11), 200)).encode()

    def count_segments(n: int) -> int:
        docs = {
            "id": np.arange(n),
            "version": np.zeros(n, int),
            "content": [content] * n,
        }
        return len(cut(pa.record_batch(docs), BucketLayout(50, 7)))

    assert count_segments(500) < count_segments(1) + 600


def test_query_matches_brute_force_on_sample(spark, small_extract):
    docs = stored(small_extract, "documents")
    expected = brute_force.remove_repeats(
        *zip(*((d["doc_id"], d["text"]) for d in docs)), 50
    )
    assert sorted(queries.repeated_passages(spark, small_extract).collect()) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in expected
    ]
