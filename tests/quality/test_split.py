from larder.datasets import PRIOR
from larder.jobs.quality import split_valid_items
from larder.sources.tables import Table
from tests import shop
from tests.comparing import assert_rows_equal


def test_writes_invalid_items_with_failed_rules_and_preserves_duplicates(
    spark, tmp_path
):
    rows = {
        "incoming_prior": [(1, 2, 1, 0), (1, 3, 0, 0), (1, 3, 0, 0)],
        "incoming_train": [(None, 2, 1, 2)],
    }
    tables = {
        name: shop.bronze_arrow_table(PRIOR, items) for name, items in rows.items()
    }
    valid_df = split_valid_items(
        spark, shop.write_inputs(tmp_path, tables), str(tmp_path / "out")
    )

    assert_rows_equal(
        valid_df.select("item_set", *PRIOR.columns), [("prior", 1, 2, 1, 0)]
    )
    invalid_df = Table(spark, str(tmp_path / "out/invalid_items")).read()
    assert_rows_equal(
        invalid_df.select("item_set", "product_id", "_dq_failed_rules"),
        [
            *[("prior", 3, ["add_to_cart_order_min"])] * 2,
            (
                "train",
                2,
                ["order_id_not_null", "order_id_positive", "reordered_allowed"],
            ),
        ],
    )
