"""Tests for approximate nearest neighbour search, checked against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from claimtide.llm import queries
from claimtide.llm.neighbours import build_index, nearest_neighbours
from claimtide.llm.small_world import NO_NODE, Graph
from tests.llm.corpus import records, stored, with_conflicting_columns


def embeddings(spark, ids, vectors):
    vectors = pa.array(list(vectors), pa.list_(pa.float32()))
    table = pa.table({"vec_id": pa.array(ids, pa.int64()), "embedding": vectors})
    return with_conflicting_columns(spark.createDataFrame(table))


def recall(results: list[dict], vectors: np.ndarray, query_ids: range) -> float:
    """Return mean recall@10, asserting that ranks and scores are exact."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = [row for row in results if row["query_id"] == query_id]
        assert [row["rank"] for row in neighbours] == list(range(1, 11))
        assert neighbours == sorted(
            neighbours, key=lambda row: (row["score"], row["vec_id"])
        )
        neighbour_ids = [row["vec_id"] for row in neighbours]
        assert [row["score"] for row in neighbours] == pytest.approx(
            distances[neighbour_ids], rel=1e-12
        )
        hits += len(set(neighbour_ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / len(query_ids) / 10


@pytest.mark.parametrize("spread", [1.0, 0.01])
def test_recall_on_random_and_clustered_vectors_with_many_duplicates(spark, spread):
    rng = np.random.default_rng(15)
    centres = rng.normal(size=(12, 32))[rng.integers(12, size=6000)] * (spread < 1)
    vectors = (centres + spread * rng.normal(size=centres.shape)).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, range(len(vectors)), vectors)
    index = build_index(embeddings_df, shard_rows=2500)
    assert index.count() == 3
    result = nearest_neighbours(
        index, embeddings_df.where("vec_id % 50 = 0"), block_rows=50
    )
    assert (
        recall(records(result, "query_id", "rank"), vectors, range(0, 6000, 50)) >= 0.95
    )


def test_graph_has_shrinking_layers_of_bounded_degree():
    graph = Graph.build(
        np.random.default_rng(16).normal(size=(700, 8)), degree=8, beam=32
    )
    assert [layer.shape for layer in graph.layers] == [(700, 16), (87, 8), (10, 8)]
    for layer in graph.layers:
        for node, slots in enumerate(layer):
            links = slots[slots != NO_NODE]
            assert 0 < len(links) == len(set(links) - {node}) and links.max() < len(
                layer
            )


def test_handles_edge_case_inputs(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [1, 3]),
        (2, [1, -3]),
        (4, [1, 0]),
        (5, [1, 2, 3]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    ids, vectors = zip(*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 10))
    embeddings_df = embeddings(spark, ids, vectors)
    result = nearest_neighbours(
        build_index(embeddings_df), embeddings_df.where("vec_id = 1 or vec_id > 4")
    )
    assert sorted(result.collect()) == [(1, 1, 4, 0.0), (1, 2, 2, 3.0), (1, 3, 3, 3.0)]
    assert (
        nearest_neighbours(
            build_index(embeddings(spark, [], [])), embeddings_df
        ).count()
        == 0
    )


def test_query_recall_on_sample(spark, large_extract):
    vectors = np.array(
        [row["embedding"] for row in stored(large_extract, "embeddings")]
    )
    rows = records(queries.similar_vectors(spark, large_extract), "query_id", "rank")
    assert recall(rows, vectors, range(0, len(vectors), 100)) >= 0.95
