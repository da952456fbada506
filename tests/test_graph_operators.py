"""Tests for graph and set operators on worst-case inputs: hubs, long chains and ties."""

import random
from collections import Counter
from itertools import combinations

import pytest
from starmart.operators.components import find_connected_components
from starmart.operators.itemsets import find_frequent_itemsets, build_weighted_baskets
from tests import brute_force
from tests.support import to_multiset


def create_pairs_df(spark, pairs):
    return spark.createDataFrame(sorted(pairs), "a BIGINT, b BIGINT")


def generate_memberships(num_members: int, num_hubs: int) -> set[tuple[int, int]]:
    """Generate (member, group) pairs with dense clusters and high-degree hubs.

    Each cluster of ten members shares most of its eight groups, and each hub contains most members.
    """
    rng = random.Random(num_members)
    cluster_pairs = {
        (m, 100 + m // 10 * 8 + g)
        for m in range(num_members)
        for g in range(8)
        if rng.random() < 0.7
    }
    return cluster_pairs | {
        (m, hub)
        for m in range(num_members)
        for hub in range(num_hubs)
        if rng.random() < 0.8
    }


def test_frequent_itemsets_respect_max_size(spark):
    pairs = generate_memberships(60, 4) | {
        (member, 1000 + item) for member in range(90, 99) for item in range(24)
    }
    baskets, num_transactions = build_weighted_baskets(create_pairs_df(spark, pairs))
    assert num_transactions == 69
    for size, itemsets_df in enumerate(
        find_frequent_itemsets(baskets, max_size=3, min_holders=7), start=1
    ):
        transactions = brute_force.group_by_key(pairs).values()
        support_counts = Counter(
            items
            for basket in transactions
            for items in combinations(sorted(basket), size)
        )
        expected = {items: n for items, n in support_counts.items() if n >= 7}
        assert {tuple(items): n for items, n in itemsets_df.collect()} == expected


def test_connected_components_handle_long_chain_star_and_isolated_node(spark):
    chain = [(member, member + step) for member in range(500) for step in (0, 1)]
    star = [(member, -1) for member in range(1000, 1500)]
    members_df = spark.createDataFrame(
        [(m,) for m in [*range(500), *range(1000, 1500), -5]], "id BIGINT"
    )
    assert to_multiset(
        find_connected_components(members_df, create_pairs_df(spark, chain + star))
    ) == Counter(
        [(m, 0, 500) for m in range(500)]
        + [(m, 1000, 500) for m in range(1000, 1500)]
        + [(-5, -5, 1)]
    )
