"""Tests that compare deliberately corrupted Gold tables with a rebuild from their sources."""

import pytest
from pyspark.sql.functions import lit

from larder.errors import ChecksFailedError
from larder.jobs.evidence import gold_rebuild_diff
from larder.marts.model import (
    DIM_PRODUCT,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    USER_BEHAVIOR,
    stage_gold_tables,
    get_staged_dataframes,
)
from larder.operators.compare import count_changes
from larder.operators.tally import union_all, union_with_label
from tests import shop
from tests.comparing import assert_rows_equal


def write_branch_inputs(path, source, gold_dfs) -> str:
    unexpected_items_df = source.train.withColumn("item_set", lit("test"))
    tables = {
        "branch_orders": source.orders,
        "branch_products": source.products,
        "aisles": source.aisles,
        "departments": source.departments,
        "branch_items": union_all([source.order_items, unexpected_items_df]),
        "branch_gold": union_with_label("table_name", gold_dfs),
    }
    return shop.write_inputs(path, {name: df.toArrow() for name, df in tables.items()})


def test_diff_reports_each_mismatch_type_by_key(spark, tmp_path):
    source = shop.delivery(spark)
    products, items, orders, users = get_staged_dataframes(
        stage_gold_tables(source)
    ).values()
    sencha = products.filter("product_id = 103")
    keyless_orders = orders.limit(2).drop("order_id")
    corrupted_dfs = {
        DIM_PRODUCT: union_all(
            [products, sencha, sencha.replace({"tea": "Tea", "Sencha": None})]
        ),
        FACT_ORDER_ITEMS: union_all(
            [items.filter("order_id != 12"), items.filter("order_id = 21")]
        ),
        FACT_ORDERS: union_all([orders, keyless_orders]),
        USER_BEHAVIOR: users.fillna(0, ["reorder_rate", "total_items"]),
        "another_table": users,
    }
    assert_rows_equal(
        gold_rebuild_diff(spark, write_branch_inputs(tmp_path, source, corrupted_dfs)),
        [
            (
                DIM_PRODUCT,
                None,
                103,
                None,
                None,
                "REPEATED",
                3,
                ["product_name", "aisle"],
            ),
            (FACT_ORDER_ITEMS, 12, 101, None, None, "MISSING", 0, []),
            (FACT_ORDER_ITEMS, 21, 103, None, None, "REPEATED", 2, []),
            (FACT_ORDERS, None, None, None, None, "UNEXPECTED", 2, []),
            (
                USER_BEHAVIOR,
                None,
                None,
                2,
                "test",
                "CHANGED",
                1,
                ["total_items", "reorder_rate"],
            ),
        ],
    )


def test_invalid_delivery_is_not_rebuilt(spark, tmp_path):
    source = shop.delivery(spark, order_products_train=[])
    with pytest.raises(ChecksFailedError, match="order_basket"):
        gold_rebuild_diff(
            spark, write_branch_inputs(tmp_path, source, {FACT_ORDERS: source.orders})
        )


def test_float_tolerance_applies_only_to_approximate_columns(spark):
    pairs = [
        (1.0, 1 + 1e-12),
        (1.0, 1 + 1e-6),
        (1.0, float("inf")),
        (1.0, float("nan")),
    ]
    pairs += [(None, 0.0), (None, None), (float("nan"),) * 2, (float("inf"),) * 2]
    before, after = (
        shop.create_df(spark, enumerate(values), "id int, x double")
        for values in zip(*pairs)
    )
    assert_rows_equal(count_changes(before, after, ["id"]), [(0, 0, 5, 3)])
    assert_rows_equal(count_changes(before, after, ["id"], ["x"]), [(0, 0, 4, 4)])
