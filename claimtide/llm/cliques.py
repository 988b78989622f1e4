"""Link large clusters of near-duplicates without pairwise comparisons.

Jaccard distance obeys the triangle inequality, so all sets within half the distance threshold of a
centre are pairwise similar. One comparison per set therefore establishes every link among them. If
only connected components are needed, not link counts, sets similar to one hub also act as a clique.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.operators.skew import HotKeys, find_hot_keys, salted_lookup_join


def near_the_centre(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the candidate `sets` in each `clique` that are guaranteed to be pairwise similar."""
    return _filter_near_centre(
        _with_centres(sets, find_hot_keys(sets, ["clique"])), (1 + threshold) / 2
    )


def near_the_hub(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the candidate `sets` in each `clique` that are similar to its most central `node`.

    They are guaranteed to be in the same connected component, but may not be pairwise similar.
    """
    hot_keys = find_hot_keys(sets, ["clique"])
    hub = F.max_by("shingles", F.struct(_intersection_size() / _sum_of_sizes(), "node"))
    hubs = _with_centres(sets, hot_keys).groupBy("clique").agg(hub.alias("centre"))
    return _filter_near_centre(
        salted_lookup_join(sets, hubs, ["clique"], "inner", hot_keys), threshold
    )


def build_clique_links(cliques: DataFrame) -> DataFrame:
    """Build one link from each member's `name` to the minimum name in its `clique`.

    `n_links` is the number of documents the other members represent (the sum of their `copies`).
    """
    totals = cliques.groupBy("clique").agg(
        F.min("name").alias("target"), F.sum("copies").alias("documents")
    )
    n_links = F.col("documents") - F.col("copies")
    return salted_lookup_join(cliques, totals, ["clique"], "inner").select(
        F.col("name").alias("source"), "target", n_links.alias("n_links")
    )


def _with_centres(sets: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add each clique's `centre`: the `shingles` that appear in a majority of its sets.

    A centre is therefore less than twice the average set size, regardless of the number of sets.
    """
    clique_sizes = sets.groupBy("clique").agg(F.count("*").alias("voters"))
    shingles = sets.select("clique", F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("clique", "shingle").agg(F.count("*").alias("votes"))
    centres = (
        salted_lookup_join(
            counts.where(F.col("votes") > 1),
            clique_sizes,
            ["clique"],
            "inner",
            hot_keys,
        )
        .where(2 * F.col("votes") > F.col("voters"))
        .groupBy("clique")
        .agg(F.collect_list("shingle").alias("centre"))
    )
    return salted_lookup_join(sets, centres, ["clique"], "inner", hot_keys)


def _filter_near_centre(sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    numer, denom = min_similarity.as_integer_ratio()
    return sets.where(
        (numer + denom) * _intersection_size() >= numer * _sum_of_sizes()
    ).drop("centre")


def _intersection_size() -> Column:
    return F.size(F.array_intersect("shingles", "centre")).cast("long")


def _sum_of_sizes() -> Column:
    return F.size("shingles").cast("long") + F.size("centre")
