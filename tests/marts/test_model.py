import pytest

from larder.errors import ChecksFailedError, SchemaError
from larder.marts import model
from tests import shop
from tests.comparing import assert_rows_equal


def dimension(data):
    return model.build_checked_dim_product(data.products, data.aisles, data.departments)


def item_facts(data):
    return model.build_checked_fact_order_items(data.orders, data.order_items)


def order_facts(data):
    return model.build_checked_fact_orders(data.orders, data.order_items)


def users(data):
    return model.build_checked_user_behavior(data.orders, data.order_items)


def test_dim_product_includes_unsold_products(spark):
    assert_rows_equal(
        dimension(shop.delivery(spark)),
        [
            (101, "Rye Loaf", 1, "bakery", 7, "fresh"),
            (102, 'Bagel, 4" wide', 1, "bakery", 7, "fresh"),
            (103, "Sencha", 2, "tea", 8, "drinks"),
            (104, "Rooibos", 3, "tea", 8, "drinks"),
        ],
    )


def test_fact_order_items_includes_order_columns(spark):
    orders_by_id = {row[0]: row for row in shop.ROWS["orders"]}
    items = [*shop.ROWS["order_products_prior"], *shop.ROWS["order_products_train"]]
    assert_rows_equal(
        item_facts(shop.delivery(spark)),
        [(*orders_by_id[order_id], *item, 1) for order_id, *item in items],
    )


def test_basket_metrics_are_null_for_unknown_basket(spark):
    basket_metrics = [
        (2, 0, False, True),
        (1, 1, True, True),
        (3, 2, True, True),
        (2, 2, True, True),
        (1, 0, False, True),
        (None, None, None, False),
    ]
    assert_rows_equal(
        order_facts(shop.delivery(spark)),
        [
            (*order, *metrics)
            for order, metrics in zip(shop.ROWS["orders"], basket_metrics, strict=True)
        ],
    )


def test_user_metrics_include_zero_intervals_and_exclude_nulls(spark):
    assert_rows_equal(
        users(shop.delivery(spark)),
        [
            (1, "prior", 3, 3, 6, 3, 9.0, 2, 3, 0.5, 2.0, 4.5),
            (1, "train", 1, 1, 2, 2, 30.0, 1, 2, 1.0, 2.0, 30.0),
            (2, "prior", 1, 1, 1, 0, None, 0, 1, 0.0, 1.0, None),
            (2, "test", 1, 0, None, None, 6.0, 1, None, None, None, 6.0),
        ],
    )


@pytest.mark.parametrize(
    ("build", "extra_rows", "failed_checks"),
    [
        (
            dimension,
            {
                "products": [(None, "Chai", 9, 8), (101, "Rye", 1, None)],
                "aisles": [(3, "tea")],
            },
            {
                "products_key": 3,
                "aisles_key": 2,
                "product_aisle": 1,
                "product_department": 1,
            },
        ),
        (
            item_facts,
            {
                "order_products_train": [
                    (11, 101, 1, 0),
                    (22, 101, 1, None),
                    (14, None, 3, 2),
                ]
            },
            {"items_key": 3, "item_reordered": 2, "item_order": 2},
        ),
        (
            order_facts,
            {
                "orders": [
                    (11, None, "prior", 1, 0, 7, None),
                    (15, 1, "Test", 5, 0, 7, None),
                ]
            },
            {"orders_key": 2, "order_fields": 2},
        ),
        (users, {"orders": [(15, 3, "train", 1, 0, 7, None)]}, {"order_basket": 1}),
    ],
)
def test_build_fails_when_rows_would_be_dropped_or_duplicated(
    spark, build, extra_rows, failed_checks
):
    with pytest.raises(ChecksFailedError) as exc_info:
        build(shop.delivery(spark, **shop.with_extra_rows(**extra_rows)))
    assert exc_info.value.details["failed_checks"] == failed_checks


@pytest.mark.parametrize("columns", [["* EXCEPT (user_id)"], ["*", "order_dow"]])
def test_rejects_missing_or_duplicate_columns(spark, columns):
    data = shop.delivery(spark)
    with pytest.raises(SchemaError):
        item_facts(data.replacing(orders=data.orders.selectExpr(*columns)))
