import pytest

from larder.datasets import ORDERS, PRODUCTS
from larder.plans import merge
from larder.plans.quarantine import REJECTION_CAUSE
from larder.runtime import Run
from tests import shop
from tests.comparing import assert_rows_equal


@pytest.fixture
def merge_rows(spark, lake):
    """Merge rows, optionally ending in an ingestion hour, into ``current_df`` or the sample data."""

    def run_merge(dataset, rows, current_df=None, **options):
        current_df = (
            shop.create_bronze_df(spark, dataset) if current_df is None else current_df
        )
        updates_df = shop.create_bronze_df(spark, dataset, rows)
        target = lake.silver.table(dataset.name)
        return merge.merge_rows(
            current_df, updates_df, dataset, target, lake.quarantine, Run(), **options
        )

    return run_merge


@pytest.fixture
def merge_items(spark, lake):
    def run_merge(prior, train, current_df=None):
        current_df = (
            shop.delivery(spark).order_items if current_df is None else current_df
        )
        updates = shop.delivery(
            spark, order_products_prior=prior, order_products_train=train
        )
        target = lake.silver.table("items")
        return merge.merge_items(current_df, updates, target, lake.quarantine, Run())

    return run_merge


def test_merge_applies_latest_valid_record_unless_its_batch_conflicts(lake, merge_rows):
    product_updates = [
        (101, "Rye", 1, 7, 1),
        (101, "rye loaf", 1, 7, 2),
        (101, " ", 1, 7, 3),
        (102, "Bagel", 1, 7, 1),
        (102, "Bagel", 2, 7, 2),
        (102, "Bagel", 3, 7, 2),
        (103, "Sencha", None, 8, 1),
        (105, "Chai", 2, 8, -9),
        (105, "Chai", 2, 8, -9),
    ]
    merged = merge_rows(PRODUCTS, product_updates, delete_absent=True)
    assert_rows_equal(
        merged.with_actions(),
        [
            (101, "rye loaf", 1, 7, "UPDATED"),
            (102, 'Bagel, 4" wide', 1, 7, "UNCHANGED"),
            (103, "Sencha", 2, 8, "UNCHANGED"),
            (104, "Rooibos", 3, 8, "DELETED"),
            (105, "Chai", 2, 8, "INSERTED"),
        ],
    )
    assert_rows_equal(
        lake.quarantine.read("products").select(
            "product_id", "aisle_id", REJECTION_CAUSE
        ),
        [
            (101, 1, "INVALID"),
            (102, 2, "CONFLICT"),
            (102, 3, "CONFLICT"),
            (103, None, "INVALID"),
        ],
    )

    rerun = merge_rows(PRODUCTS, product_updates, merged.stored, delete_absent=True)
    assert rerun.changes.isEmpty()
    assert_rows_equal(rerun.stored, merged.stored)


def test_basket_is_replaced_atomically(lake, merge_items):
    moved = [(14, 104, 1, 0)]
    duplicates = [(11, 102, 1, 0)] * 2
    partly_invalid = [(12, 1, 1, 0), (12, 2, 0, 0)]
    prior = [*moved, *duplicates, *partly_invalid, (13, 1, 1, 0)]
    train = [(13, 2, 2, 0)]
    merged = merge_items(prior, train)

    expected = [("prior", *row) for row in [*shop.ROWS["order_products_prior"], *moved]]
    assert_rows_equal(merged.stored, expected)
    assert_rows_equal(
        lake.quarantine.read("order_products_prior").select(
            "order_id", REJECTION_CAUSE
        ),
        [
            (12, "INVALID"),
            *((order_id, "REJECTED_BASKET") for order_id in (11, 11, 12, 13)),
        ],
    )
    assert_rows_equal(merge_items(prior, train, merged.stored).stored, expected)


def test_recomputes_only_users_affected_by_merge(spark, lake, merge_rows, merge_items):
    before = shop.delivery(
        spark, **shop.with_extra_rows(orders=[(31, 3, "test", 1, 0, 0, None)])
    )
    table = lake.gold.table("users")
    measures_df = merge.compute_user_measures(before.orders, before.order_items)
    # Negate the stored counts to distinguish recomputed rows from untouched ones.
    table.replace(
        measures_df.withColumn("orders_observed", -measures_df.orders_observed)
    )

    merged_orders = merge_rows(
        ORDERS, [(21, 4, "prior", 1, 5, 12, None)], before.orders
    )
    merged_items = merge_items([(12, 104, 1, 0), (12, 101, 2, 1)], [])
    updated_df = merge.update_user_measures(table, merged_orders, merged_items)

    assert_rows_equal(
        updated_df.select("user_id", "eval_set", "orders_observed", "total_items"),
        [
            (1, "prior", 3, 7),
            (1, "train", 1, 2),
            (2, "test", 1, None),
            (3, "test", -1, None),
            (4, "prior", 1, 1),
        ],
    )
