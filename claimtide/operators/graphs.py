"""Iterative graph algorithms built on joins and aggregations, checkpointed to shared storage."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.operators.skew import HotKeys, find_hot_keys, salted_lookup_join
from claimtide.session import materialize

_STEPS_PER_CHECKPOINT = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Map linked nodes of the undirected edges (`source`, `target`) to (`node`, `component`) rows.

    A component's ID is its smallest node. Large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) reshape every component into a star
    rooted at that node, so a chain of n nodes takes about log n iterations instead of n.
    """
    links = materialize(
        edges.where(F.col("source") != F.col("target")).select(
            F.greatest("source", "target").alias("node"),
            F.least("source", "target").alias("neighbour"),
        )
    )
    while not _is_star_forest(links):
        hot_keys = find_hot_keys(_symmetrize_edges(links), ["node"])
        links = materialize(_small_star(_large_star(links, hot_keys), hot_keys))
    return links.withColumnRenamed("neighbour", "component")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from the edges (`source`, `target`, `weight`).

    Scores sum to 1, and dangling nodes distribute their score uniformly over all nodes.
    The relative error of each score is at most `tolerance`.

    The scores are proportional to the solution of mass = 1 + damping * inflow. The convergence
    check relies on this bound: once an iteration changes no mass by more than e, each is within a
    factor 1 +- e of that solution.
    """
    hash_node = _find_collision_free_hash(nodes)
    edges = edges.withColumns(
        {endpoint: hash_node(endpoint) for endpoint in ("source", "target")}
    )
    nodes = nodes.select("node", hash_node("node").alias("source"))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    hot_keys = find_hot_keys(edges, ["source"])
    normalized_edges = salted_lookup_join(
        edges, out_weights, ["source"], "inner", hot_keys
    ).select("source", "target", (F.col("weight") / F.col("outgoing")).alias("share"))
    # Zero-weight self-loops retain nodes with no incoming edges and carry each previous mass.
    transitions = materialize(
        normalized_edges.union(nodes.select("source", "source", F.lit(0.0)))
    )

    def propagate(masses: DataFrame) -> DataFrame:
        contributions = salted_lookup_join(
            transitions, masses.select("source", "mass"), ["source"], "inner", hot_keys
        )
        return contributions.groupBy(F.col("target").alias("source")).agg(
            (1 + damping * F.sum(F.col("share") * F.col("mass"))).alias("mass"),
            F.max(F.when(F.col("source") == F.col("target"), F.col("mass"))).alias(
                "before"
            ),
        )

    masses = nodes.withColumn("mass", F.lit(1 / (1 - damping)))
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            masses = propagate(masses)
        masses = materialize(masses)
        delta = F.col("mass") - F.col("before")
        max_delta, mean_delta, total = masses.agg(
            F.max(F.abs(delta)), F.avg(delta), F.sum("mass")
        ).first()
        if total is None or max_delta <= tolerance / (2 + tolerance):
            return nodes.join(masses, "source").select(
                "node", (masses.mass / total).alias("score")
            )
        # The total mass converges slowest, so rescale it to the point where the deltas sum to zero.
        masses = masses.withColumn("mass", F.col("mass") / (1 - mean_delta))


def _find_collision_free_hash(nodes: DataFrame) -> Callable[[str], Column]:
    """Return a hash with no collisions on `nodes`. Numeric keys join far faster than strings."""
    seed, node_ids = 0, nodes.select("node").distinct()
    while (
        not node_ids.groupBy(F.xxhash64(F.lit(seed), "node"))
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        seed += 1
    return lambda column: F.xxhash64(F.lit(seed), column)


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.union(links.select("neighbour", "node"))


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.least(F.min("neighbour"), "node").alias("least"))


def _large_star(links: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    reversed_links = links.select(
        F.col("neighbour").alias("node"), F.col("node").alias("greater")
    )
    joined = salted_lookup_join(
        reversed_links,
        _find_min_neighbours(_symmetrize_edges(links)),
        ["node"],
        "inner",
        hot_keys,
    )
    return joined.select("greater", "least").toDF("node", "neighbour").distinct()


def _small_star(links: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = salted_lookup_join(
        links, _find_min_neighbours(links), ["node"], "inner", hot_keys
    )
    neighbour = F.col("neighbour")
    child_node = F.when(neighbour == F.col("least"), F.col("node")).otherwise(neighbour)
    return joined.select(
        child_node.alias("node"), F.col("least").alias("neighbour")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("neighbour") < F.col("node")).alias("leaf"),
        )
    )
    return degrees.where(F.col("leaf") & (F.col("degree") > 1)).isEmpty()
