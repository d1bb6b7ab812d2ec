from larder.datasets import DATASETS
from larder.plans.quarantine import REJECTION_CAUSE
from larder.plans.salvage import salvage
from larder.runtime import Run
from tests import shop
from tests.comparing import assert_rows_equal


def test_rejections_cascade_and_remaining_rows_pass_quality_gate(spark, lake):
    # Rejecting the duplicate aisle cascades to its product, that product's only item, and its order.
    rows = shop.with_extra_rows(
        aisles=[(4, "jam"), (4, "jam")],
        products=[(105, "Quince", 4, 7), (101, None, 1, 7)],
        order_products_prior=[(15, 105, 1, 0)],
        orders=[(15, 3, "prior", 1, 0, 0, None)],
    )
    result = salvage(shop.delivery(spark, **rows), lake.bronze, lake.quarantine, Run())

    assert all(decision.approved for decision in result.decisions.values())
    for name, valid_df in lake.bronze.read(DATASETS).items():
        assert_rows_equal(valid_df, shop.create_bronze_df(spark, DATASETS[name]))
    expected_rejections = {
        "aisles": [(4, "REPEATED_KEY"), (4, "REPEATED_KEY")],
        "products": [(101, "INVALID"), (105, "UNLINKED")],
        "order_products_prior": [(15, "UNLINKED")],
        "orders": [(15, "UNLINKED")],
    }
    assert {name for name in DATASETS if lake.quarantine.attempts(name)} == set(
        expected_rejections
    )
    for name, causes in expected_rejections.items():
        assert_rows_equal(
            lake.quarantine.read(name).select(DATASETS[name].key[0], REJECTION_CAUSE),
            causes,
        )
