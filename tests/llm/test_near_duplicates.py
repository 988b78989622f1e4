"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from claimtide.llm import near_duplicates, queries
from claimtide.llm.cliques import near_the_centre
from claimtide.llm.near_duplicates import (
    MAX_LEVEL,
    choose_prefix_level,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    records,
    stored,
    with_conflicting_columns,
)


def make_near_duplicate_texts(
    rng: random.Random, cluster_sizes: list[int], vocab_size: int
) -> list[str]:
    """Generate clusters of texts by successive small edits, so that similarity links form chains."""
    texts = []
    for size in cluster_sizes:
        cluster = [prose(rng, rng.randrange(20, 160), vocab_size)]
        while len(cluster) < size:
            words = list(rng.choice(cluster))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randrange(2)] = prose(
                    rng, rng.randrange(2), vocab_size
                )
            cluster.append(words)
        texts += map(" ".join, cluster)
    return texts


def replace_random_words(rng: random.Random, original: list[str], n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    words = list(original)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


@pytest.fixture
def sets_in_tiles(spark, monkeypatch):
    """Return an accumulator counting the shingle sets passed to `link_tile`, once per tile."""
    counter = spark.sparkContext.accumulator(0)
    link_tile = near_duplicates.link_tile

    def link_tile_spy(tile, threshold):
        counter.add(len(tile))
        return link_tile(tile, threshold)

    monkeypatch.setattr(near_duplicates, "link_tile", link_tile_spy)
    return counter


def assert_matches_brute_force(spark, texts, ids, width, threshold, **options):
    docs = with_conflicting_columns(documents(spark, texts, ids))
    actual = near_duplicate_groups(docs, width, float(threshold), **options).collect()
    expected = brute_force.jaccard_groups(ids, texts, width, threshold)
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize(
    ("width", "threshold", "vocabulary"),
    [(3, "0.9", 7), (5, "0.8", 5000), (1, "0.5", 300)],
)
def test_near_duplicate_groups_match_brute_force(spark, width, threshold, vocabulary):
    rng = random.Random(width)
    texts = make_near_duplicate_texts(rng, [1] * 30 + [2, 3, 5, 9, 14, 70], vocabulary)
    assert_matches_brute_force(
        spark, texts, rng.sample(range(-999, 999), len(texts)), width, threshold
    )


def test_handles_large_cluster_across_tiles_with_hot_keys(spark, tiny_hot_keys):
    texts = make_near_duplicate_texts(random.Random(12), [150, 4], 5000)
    texts += texts[:1] * 80
    assert_matches_brute_force(
        spark, texts, list(range(len(texts))), 3, "0.9", slice_shingles=1500
    )


def test_link_counts_are_exact_for_large_clusters_of_mixed_similarity(
    spark, tiny_hot_keys
):
    rng = random.Random(15)
    base_words = prose(rng, 200)
    originals = [base_words, base_words[:190] + prose(rng, 10), prose(rng, 150)]
    texts = [
        replace_random_words(rng, words, rng.randrange(5))
        for words in originals
        for _ in range(70)
    ]
    texts += texts[::9]
    assert_matches_brute_force(
        spark, texts, rng.sample(range(999), len(texts)), 3, "0.9", slice_shingles=3000
    )


def test_dense_cluster_avoids_all_pairs_comparison(spark, sets_in_tiles):
    rng = random.Random(16)
    original = prose(rng, 200)
    texts = [replace_random_words(rng, original, 1) for _ in range(1500)] + [
        replace_random_words(rng, original, 2)
    ]
    groups = near_duplicate_groups(documents(spark, texts), 3, 0.9, slice_shingles=4000)
    assert {(row["component_id"], row["n_links"]) for row in records(groups)} == {
        (0, 1500)
    }
    # Tiling all pairs of the 75 slices would replicate each set 75 times.
    assert 0 < sets_in_tiles.value < 4 * len(texts)


def test_deduplicates_star_cluster_without_all_pairs_tiling(spark, sets_in_tiles):
    rng = random.Random(17)
    original = prose(rng, 200)
    texts = [replace_random_words(rng, original, 3) for _ in range(1500)] + [
        " ".join(original)
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, texts), 3, 0.9, slice_shingles=4000
    )
    assert [row["doc_id"] for row in records(deduplicated)] == [0]
    assert sets_in_tiles.value < 4 * len(texts)


def test_deduplicating_large_clusters_keeps_one_row_per_group(spark, tiny_hot_keys):
    rng = random.Random(18)
    original = prose(rng, 200)
    texts = make_near_duplicate_texts(rng, [90], 5000) + [
        replace_random_words(rng, original, rng.randrange(7)) for _ in range(90)
    ]
    ids = rng.sample(range(999), len(texts))
    deduplicated = drop_near_duplicates(
        documents(spark, texts, ids), slice_shingles=1500
    )
    groups = {
        group for _, _, group, _ in brute_force.jaccard_groups(ids, texts, 5, "0.8")
    }
    assert [row["doc_id"] for row in records(deduplicated)] == sorted(groups)


def test_clique_radius_is_exactly_half_the_max_distance(spark):
    sizes = [100, 100, 100, 95, 94]
    shingle_sets = spark.createDataFrame(
        [(0, list(range(n))) for n in sizes], ["clique", "shingles"]
    )
    members = near_the_centre(shingle_sets, Fraction(9, 10)).collect()
    assert sorted(len(row.shingles) for row in members) == [95, 100, 100, 100]


def test_handles_threshold_boundary_long_texts_and_edge_cases(spark):
    rng = random.Random(13)
    words = prose(rng, 102)
    long_doc = prose(rng, 60_000)
    texts = [
        " ".join(tokens)
        for tokens in (words, words[:92], words[11:], long_doc, long_doc[500:])
    ]
    texts += ["A  b", "a\tB\n", "a b c", "É", "é", "x", "x", "y", *EDGE_CASE_TEXTS]
    ids = [*range(10), 20, 20, 20, None, None, 30, None, 31, 32, 33]
    assert_matches_brute_force(spark, texts, ids, 3, "0.9")


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], [], 3, "0.9")


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(prose(random.Random(14), 100))
    texts = [text + " more", text, text, "other", None, "", "alone", text]
    docs = with_conflicting_columns(
        documents(spark, texts, [5, 3, 3, 3, 8, 9, None, None])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(
        (row["doc_id"], row["text"]) for row in records(deduplicated)
    ) == Counter([(3, text), (3, "other"), (8, None), (9, ""), (None, "alone")])


def test_prefix_grows_until_shingles_become_frequent(spark):
    cases = [[2] * 400, [2] * 43 + [9000] * 357, [2] * 41 + [9000] * 359]
    levels = spark.range(1).select(
        *(choose_prefix_level(F.lit(freqs), F.lit(40)) for freqs in cases)
    )
    assert list(levels.first()) == [MAX_LEVEL, 3, 1]


def test_query_matches_brute_force_on_sample(spark, small_extract):
    docs = stored(small_extract, "documents")
    expected = brute_force.jaccard_groups(
        *zip(*((d["doc_id"], d["text"]) for d in docs)), 3, "0.9"
    )
    assert sorted(queries.jaccard_join(spark, small_extract).collect()) == expected
