"""Approximate nearest neighbour search by Euclidean distance, with one small-world graph per shard.

Rows are hash-partitioned by id and vector, so clusters and duplicate vectors do not skew shards.
Every block of queries searches every shard, and the top results from each shard are merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from claimtide.llm.batches import lengths_to_offsets, concat_ranges, run_start_mask
from claimtide.llm.small_world import NO_NODE, Graph
from claimtide.operators.versions import top_n_per_group
from claimtide.session import materialize_as_table

_INDEX_SCHEMA = (
    "dimensions int, shard int, degree int, vectors binary, neighbours array<int>,"
    " copies array<int>, ids array<long>"
)


def build_index(
    df: DataFrame,
    vector: str = "embedding",
    vec_id: str = "vec_id",
    shard_rows: int = 8192,
    degree: int = 16,
    beam_width: int = 64,
) -> DataFrame:
    """Materialize an index for `nearest_neighbours`, with one graph of about `shard_rows` per row.

    All valid rows are indexed. A row is invalid if its id is null, or if its vector is null, empty,
    all zero or has a null or non-finite component. Identical vectors in a shard share one node, and
    `copies` holds the number of `ids` per node. Vectors of different lengths get separate graphs.
    """
    valid_vectors = _select_valid_vectors(df, vector, vec_id)
    n_shards = max(1, math.ceil(df.count() / shard_rows))

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        # Sorting first makes the graph independent of input row order.
        unique_vectors, nodes = np.unique(
            _to_matrix(shard), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        nodes = np.argsort(order)[nodes.ravel()]
        ids = shard["id"].to_numpy()
        graph = Graph.build(unique_vectors[order], degree, beam_width)
        index_row = {
            "dimensions": shard["dimensions"][:1],
            "shard": shard["shard"][:1],
            "degree": pa.array([degree], pa.int32()),
            "vectors": [graph.vectors.tobytes()],
            "neighbours": [graph.neighbours],
            "copies": [np.bincount(nodes).astype(np.int32)],
            "ids": [ids[np.lexsort((ids, nodes))]],
        }
        return pa.table(index_row)

    sharded = valid_vectors.withColumn("shard", _hash_partition_id(n_shards))
    graphs = _spread(sharded, n_shards, "dimensions", "shard").applyInArrow(
        build_shard_graph, _INDEX_SCHEMA
    )
    return materialize_as_table(graphs, "neighbour-index")


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    vector: str = "embedding",
    vec_id: str = "vec_id",
    beam_width: int = 160,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each valid query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

    The score is the exact distance in double precision. Ties go to the smaller id, and a query
    never matches its own id. Duplicate query or candidate ids are merged, keeping the minimum
    distance. Other input columns are ignored, and the result is empty if either input is empty.
    A larger `beam_width` improves recall but takes longer.
    """
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = max(1, math.ceil(queries.count() / block_rows))

    def search(graphs: pa.Table, query_block: pa.Table) -> pa.Table:
        search_width = max(beam_width, k + 1)
        results = (
            _search_shard(graphs, query_block, k, search_width)
            if graphs and query_block
            else [[]] * 3
        )
        column_types = {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
        }
        return pa.table(list(results), pa.schema(column_types))

    replicated_queries = _select_valid_vectors(queries, vector, vec_id).select(
        "*",
        _hash_partition_id(n_blocks).alias("block"),
        _explode_partition_ids(n_shards).alias("shard"),
    )
    n_groups = n_shards * n_blocks
    group_keys = ("dimensions", "shard", "block")
    candidates = (
        _spread(
            index.withColumn("block", _explode_partition_ids(n_blocks)),
            n_groups,
            *group_keys
        )
        .cogroup(_spread(replicated_queries, n_groups, *group_keys))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    top_k = top_n_per_group(deduplicated, ["query_id"], ["score", "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame, vector: str, vec_id: str) -> DataFrame:
    vectors = df.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return vectors.where(is_valid).distinct().withColumn("dimensions", F.size("vector"))


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _spread(df: DataFrame, n_groups: int, *keys: str) -> GroupedData:
    """Repartition before grouping so small, compute-heavy groups aren't coalesced into one task."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(4 * min(n_groups, 16 * parallelism), *keys).groupBy(*keys)


def _to_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)


def _search_shard(
    graphs: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> tuple[np.ndarray, ...]:
    """Return query ids, neighbour ids and distances for each query's top `k` in one shard."""
    queries = _to_matrix(query_block)
    neighbours, id_counts, ids = (
        graphs[name][0].values.to_numpy() for name in ("neighbours", "copies", "ids")
    )
    vectors = np.frombuffer(graphs["vectors"][0].as_py()).reshape(len(id_counts), -1)
    candidates = Graph(vectors, neighbours, graphs["degree"][0].as_py()).search(
        queries, beam_width
    )
    query_ids = np.nonzero(candidates != NO_NODE)[0]
    nodes = candidates[candidates != NO_NODE]
    squared_distances = np.zeros(len(nodes))
    for dim in range(queries.shape[1]):
        squared_distances += (queries[query_ids, dim] - vectors[nodes, dim]) ** 2

    # Only a node's k smallest ids can rank in the top k. Take one extra in case of a self-match.
    capped_counts = np.minimum(id_counts[nodes], k + 1)
    candidate_ids = ids[
        concat_ranges(lengths_to_offsets(id_counts)[nodes], capped_counts)
    ]
    query_ids = np.repeat(query_block["id"].to_numpy()[query_ids], capped_counts)
    scores = np.repeat(np.sqrt(squared_distances), capped_counts)
    order = np.lexsort((scores, candidate_ids, query_ids))
    is_new_pair = run_start_mask(query_ids[order]) | run_start_mask(
        candidate_ids[order]
    )
    order = order[is_new_pair & (query_ids != candidate_ids)[order]]
    order = order[np.lexsort((scores[order], query_ids[order]))]
    starts = np.flatnonzero(run_start_mask(query_ids[order]))
    top_k = order[
        concat_ranges(starts, np.minimum(np.diff(starts, append=len(order)), k))
    ]
    return query_ids[top_k], candidate_ids[top_k], scores[top_k]
