"""Skew tests: order IDs shared by 30,000 users and 30,000 items. A naive join gives 900M rows per ID."""

import pytest

from larder.jobs.reconciliation import user_recompute_diff
from larder.quality import findings, impact, staleness
from tests import shop
from tests.comparing import assert_rows_equal

NUM_ROWS = 30_000
NUMBERS = range(1, NUM_ROWS + 1)


@pytest.fixture(scope="module")
def contested(spark):
    return shop.delivery(
        spark,
        orders=[(7, user_id, "prior", 1, 0, 0, None) for user_id in NUMBERS],
        order_products_prior=[(7, product_id, 1, 0) for product_id in NUMBERS],
        order_products_train=[],
    )


def test_measures_join_fanout_without_materializing_it(contested):
    impact_df = impact.measure_join_impact(contested).filter(
        "dataset = 'order_products_prior'"
    )
    assert_rows_equal(
        impact_df.select("source_rows", "target_rows"), [(NUM_ROWS, NUM_ROWS**2)]
    )
    violations_df = impact.count_domain_violations(
        contested.orders, contested.order_items
    )
    assert_rows_equal(
        violations_df.filter("check_name = 'item_domain'"),
        [("item_domain", NUM_ROWS**2, 0)],
    )


def test_duplicate_parent_keys_do_not_duplicate_findings(contested):
    assert findings.find_invalid_orders(contested.orders).count() == NUM_ROWS
    assert findings.find_invalid_items(
        contested.order_items, contested.orders
    ).isEmpty()


def test_counts_full_basket_for_each_user_sharing_an_order_id(spark, contested):
    published = shop.delivery(
        spark, orders=[(-n, n, "test", 1, 0, 0, None) for n in NUMBERS]
    )
    changed_df = staleness.find_changed_users(published, contested).filter(
        "eval_set = 'prior'"
    )
    assert_rows_equal(
        changed_df.groupBy("recomputed_items", "recomputed_products").count(),
        [(NUM_ROWS,) * 3],
    )


def test_aggregates_baskets_once_for_users_sharing_the_same_hot_keys(spark):
    def make_basket(order_id, product_ids):
        return [(order_id, product_id, 1, 0) for product_id in product_ids]

    # All users share orders 7 and 8, even user IDs also share order 9, and each pair shares a small order.
    order_users = [
        (order_id, user_id)
        for user_id in NUMBERS
        for order_id in (7, 8, 100 + user_id // 2)
    ]
    order_users += [(9, user_id) for user_id in NUMBERS[1::2]]
    items = (
        make_basket(7, NUMBERS)
        + make_basket(8, range(11, NUM_ROWS + 11))
        + make_basket(9, range(-4, NUM_ROWS - 4))
    )
    items += [
        item
        for pair in range(NUM_ROWS // 2 + 1)
        for item in make_basket(100 + pair, [0, 1, None])
    ]
    incoming = shop.delivery(
        spark,
        orders=[(*order_user, "prior", 1, 0, 0, None) for order_user in order_users],
        order_products_prior=items,
    )
    published = shop.delivery(
        spark, orders=[(-n, n, "test", 1, 0, 0, None) for n in NUMBERS]
    )
    changed_df = staleness.find_changed_users(published, incoming).filter(
        "eval_set = 'prior'"
    )
    assert_rows_equal(
        changed_df.groupBy(
            "recomputed_orders", "recomputed_items", "recomputed_products"
        ).count(),
        [
            (3, 2 * NUM_ROWS + 3, NUM_ROWS + 11, NUM_ROWS // 2),
            (4, 3 * NUM_ROWS + 3, NUM_ROWS + 15, NUM_ROWS // 2),
        ],
    )


def test_hot_key_threshold_does_not_change_results(spark, messy_folder, monkeypatch):
    expected = user_recompute_diff(spark, messy_folder).collect()
    monkeypatch.setattr(staleness, "CROWD", 1)
    assert_rows_equal(user_recompute_diff(spark, messy_folder), expected)
