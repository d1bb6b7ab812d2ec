"""Test pair counts, itemset counts and connected components against brute-force enumeration."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from larder.operators.components import find_component_roots
from larder.operators.cooccurrence import (
    find_frequent_pairs,
    frequent_sets,
    count_baskets_per_item,
)
from tests import shop
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def baskets():
    """Generate mostly small baskets, plus some with nearly all items and some with duplicates."""
    rng = Random(2)
    sizes = [*rng.choices([1, 2, 3, 4], k=50), 7, 8, 9, 10, 11, 12, 12, 13]
    random_baskets = [rng.sample(range(-2, 11), size) for size in sizes]
    return [*random_baskets, [1, 1, 2], [3, 4, 5, 6, 7, 8, 3], [99]]


@pytest.fixture
def lines(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return shop.create_df(spark, rows, "basket long, item long")


def count_itemsets(baskets, sizes):
    itemset_groups = (
        combinations(sorted(set(items)), size) for items in baskets for size in sizes
    )
    return Counter(itemset for itemsets in itemset_groups for itemset in itemsets)


@pytest.mark.parametrize(
    ("min_shared", "tile_size"), [(7, 512), (1, 4), (7, 4), (9, 1)]
)
def test_pair_counts_are_exact_for_any_tile_size(lines, baskets, min_shared, tile_size):
    counts = count_itemsets(baskets, [1, 2])
    assert_rows_equal(
        find_frequent_pairs(
            lines, count_baskets_per_item(lines), min_shared, tile_size
        ),
        [
            (*items, support_count, counts[items[:1]], counts[items[1:]])
            for items, support_count in counts.items()
            if len(items) == 2 and support_count >= min_shared
        ],
    )


def test_large_basket_is_counted_without_pair_explosion(spark):
    # Expanding this basket would produce two billion pairs.
    large_basket_df = spark.range(65_000).selectExpr("0L AS basket", "id AS item")
    small_basket_rows = [
        (1, 5),
        (1, 64_999),
        (2, 5),
        (2, 64_999),
        (2, 7),
        (3, 7),
        (3, 8),
    ]
    lines_df = large_basket_df.union(
        shop.create_df(spark, small_basket_rows, "basket long, item long")
    )
    assert_rows_equal(
        find_frequent_pairs(lines_df, count_baskets_per_item(lines_df), 3),
        [(5, 64_999, 3, 3, 3)],
    )


@pytest.mark.parametrize("min_shared", [6, 1000])
def test_frequent_itemset_counts_are_exact_for_all_sizes(lines, baskets, min_shared):
    counts = count_itemsets(baskets, range(1, 14))
    assert_rows_equal(
        frequent_sets(lines, count_baskets_per_item(lines), min_shared),
        [
            (list(items), support_count)
            for items, support_count in counts.items()
            if support_count >= min_shared
        ],
    )


def test_connected_components_handle_long_chains(spark):
    chain = Random(3).sample(range(100, 400), 300)
    star = [(50, leaf) for leaf in range(40, 60)]
    cycle = [(1, 2), (2, 3), (3, 1), (2, 1), (1, 2)]
    edges_df = shop.create_df(
        spark, [*pairwise(chain), *star, *cycle, (9, 9)], "here long, there long"
    )
    assert_rows_equal(
        find_component_roots(edges_df, "here", "there"),
        [
            (node, members[0])
            for members in (range(100, 400), range(40, 60), range(1, 4))
            for node in members[1:]
        ],
    )
