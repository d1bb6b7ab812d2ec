from larder.plans.gold import publish_gold
from larder.plans.increment import refresh_incrementally
from larder.plans.quarantine import REJECTION_CAUSE
from larder.plans.silver import GatedDelivery
from larder.runtime import Run
from tests import shop
from tests.comparing import assert_rows_equal

# Order 14 moves to the prior set, order 15 is new, and order 16's only item is rejected. Products 102
# and 104 are absent, but order items still reference 102. Product 106 references an unknown aisle.
INCOMING = {
    "orders": [
        (14, 1, "prior", 4, 2, 0, 30.0, 5),
        (15, 1, "train", 5, 0, 0, 1.0, 5),
        (16, 3, "prior", 1, 0, 0, None, 5),
    ],
    "products": [
        (101, "Rye Bread", 1, 7, 5),
        (103, "Sencha", 2, 8, 5),
        (105, "Chai", 2, 8, 5),
        (106, "Lost", 9, 8, 5),
    ],
    "order_products_prior": [
        (14, 103, 1, 1, 5),
        (14, 102, 2, 1, 5),
        (16, 106, 1, 0, 5),
    ],
    "order_products_train": [(15, 105, 1, 0, 5)],
}


def test_incremental_refresh_propagates_to_gold_and_is_idempotent(spark, lake):
    GatedDelivery.of(shop.delivery(spark), Run()).publish(lake.silver)
    publish_gold(lake.silver.delivery(), lake.gold)
    incoming = shop.delivery(spark, **INCOMING)

    assert_rows_equal(
        refresh_incrementally(lake, incoming, Run()).drop("layer"),
        [
            ("orders", 1, 0, 1, 5),
            ("products", 1, 1, 1, 2),
            ("aisles", 0, 0, 0, 3),
            ("departments", 0, 0, 0, 2),
            ("order_products_prior", 2, 0, 0, 7),
            ("order_products_train", 1, 2, 0, 0),
            ("gold_dim_product", 1, 1, 1, 2),
            ("gold_fact_order_items", 1, 0, 2, 7),
            ("gold_fact_orders", 1, 0, 1, 5),
            ("gold_user_behavior", 0, 0, 2, 2),
        ],
    )
    assert_rows_equal(
        lake.silver.table("products").read().select("product_id", "_batch_id"),
        [(101, "load-5"), (102, "load-0"), (103, "load-0"), (105, "load-5")],
    )
    quarantined = {name: df.first() for name, df in lake.quarantine.contents().items()}
    assert {
        name: (row[REJECTION_CAUSE], row["_dq_failed_rules"])
        for name, row in quarantined.items()
    } == {
        "orders": ("UNLINKED", []),
        "products": ("INVALID", ["aisle_exists"]),
        "order_products_prior": ("UNLINKED", []),
    }

    rerun_counts = refresh_incrementally(lake, incoming, Run()).collect()
    assert {row[2:5] for row in rerun_counts} == {(0, 0, 0)}
