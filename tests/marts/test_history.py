from larder.datasets import AISLES, PRODUCTS
from larder.jobs.incremental import catalog_history
from larder.marts.history import build_scd2_history
from tests import shop
from tests.comparing import assert_rows_equal


def test_scd2_opens_new_version_only_for_non_conflicting_changes(spark):
    bronze_rows = [
        (1, "tea", 0),
        (1, "tea", 1),
        (1, "teas", 2),
        (1, "teas", 2),
        (1, "herbs", 3),
        (1, "spices", 3),
        (1, "tea", 4),
        (1, "Tea", 4.001),
        (2, "jam", 5),
    ]
    assert_rows_equal(
        build_scd2_history(shop.create_bronze_df(spark, AISLES, bronze_rows), AISLES),
        [
            (1, "tea", shop.hour(0), shop.hour(2)),
            (1, "teas", shop.hour(2), shop.hour(4)),
            (1, "tea", shop.hour(4), shop.hour(4.001)),
            (1, "Tea", shop.hour(4.001), None),
            (2, "jam", shop.hour(5), None),
        ],
    )


def test_closes_deleted_product_but_keeps_product_with_invalid_update_open(
    spark, tmp_path
):
    rows_by_table = {
        "products": [(1, "kept", 1, 1), (2, "removed", 1, 1), (3, "spoilt", 1, 1)],
        "incoming_products": [
            (1, "kept", 1, 1, 5),
            (3, " ", 1, 1, 6),
            (None, "no id", 1, 1, 9),
        ],
    }
    bronze_tables = {
        name: shop.bronze_arrow_table(PRODUCTS, rows)
        for name, rows in rows_by_table.items()
    }
    history_df = catalog_history(spark, shop.write_inputs(tmp_path, bronze_tables))
    assert_rows_equal(
        history_df.select("product_id", "valid_to"),
        [(1, None), (2, shop.hour(9)), (3, None)],
    )
