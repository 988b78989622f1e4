"""Tests comparing graph algorithms and frequent itemset mining with brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from claimtide.analytics.queries import provider_referral_rank
from claimtide.operators.graphs import connected_components, page_rank
from claimtide.operators.itemsets import find_frequent_itemsets
from claimtide.sources import extracts
from tests.builders import table
from tests.comparison import rows_of


def exact_page_rank(nodes: list[str], weights: Counter) -> dict[str, float]:
    """Compute exact PageRank scores by solving the linear system directly."""
    adjacency = np.array(
        [[weights[source, target] for source in nodes] for target in nodes], float
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, scores, strict=True))


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    nodes = [f"n{n}" for n in range(300)]
    random.Random(0).shuffle(nodes)
    chain = nodes[:200]
    star = nodes[200:290]
    ring = nodes[290:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise(ring + ring),
    ]
    components_df = connected_components(
        table(spark, "source string, target string", *edges)
    )
    expected = [
        (n, min(component))
        for component in (chain, star, ring)
        for n in component
        if n != min(component)
    ]
    assert rows_of(components_df) == sorted(expected)


def test_page_rank_handles_sinks_self_loops_isolated_nodes_and_cycles(spark):
    nodes = list("abcdefghij")
    weights = Counter(map(tuple, "ab ba ca cd cd ee ea fg gh hf if".split()))
    edges = [(*endpoints, weight) for endpoints, weight in weights.items()]
    scores_df = page_rank(
        table(spark, "node string", *((node,) for node in nodes)),
        table(spark, "source string, target string, weight int", *edges),
    )
    assert dict(rows_of(scores_df)) == pytest.approx(
        exact_page_rank(nodes, weights), rel=1e-3
    )


@pytest.mark.usefixtures("tiny_hot_keys")
def test_referral_rank_matches_exact_page_rank(spark, awkward_extract):
    claims_df = extracts.silver(spark, awkward_extract).where(
        "provider_npi IS NOT NULL"
    )
    visits = rows_of(claims_df, "member_id", "service_date", "claim_id", "provider_npi")
    referrals = Counter(
        (a[3], b[3]) for a, b in pairwise(visits) if a[0] == b[0] and a[3] != b[3]
    )
    providers = sorted({visit[3] for visit in visits})
    outbound, inbound = (
        Counter(endpoints) for endpoints in zip(*referrals.elements(), strict=True)
    )
    exact_scores = exact_page_rank(providers, referrals)
    assert rows_of(provider_referral_rank(spark, awkward_extract)) == [
        (npi, inbound[npi], outbound[npi], pytest.approx(exact_scores[npi], rel=1e-3))
        for npi in providers
    ]


@pytest.mark.parametrize("baskets_per_block", [2, 70, 1_000])
def test_frequent_itemsets_match_brute_force_counts(spark, baskets_per_block):
    rng = random.Random(0)
    items = ["A", "B", "a", "é", "水", "Ａ", "\U0001f600", *"uvwxyz"]
    baskets = [rng.sample(items, rng.choice([1, 2, 5, 7])) for _ in range(150)]
    baskets += [items, ["rare"]]
    support_counts = Counter(
        s for b in baskets for n in (1, 2, 3) for s in combinations(sorted(b), n)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = table(spark, "basket int, item string", *rows)
    itemsets_df = find_frequent_itemsets(
        basket_items_df, len(baskets), 9, 3, baskets_per_block
    )
    expected = sorted(
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 9
    )
    assert sorted(rows_of(itemsets_df)) == expected
