import math

import pytest

from larder.datasets import DATASETS
from larder.errors import SchemaError
from larder.operators.checks import run_checks
from larder.quality.standards import (
    CHECKS,
    RULES,
    annotate_standard,
    get_applicable_checks,
)
from tests import shop
from tests.comparing import assert_rows_equal


def id_cases(column):
    return [
        (column, 1, []),
        (column, 0, [f"{column}_positive"]),
        (column, None, [f"{column}_not_null", f"{column}_positive"]),
    ]


def name_cases(column):
    return [
        (column, "\t", []),
        (column, " ", []),
        (column, "", [f"{column}_not_blank"]),
        (column, "   ", [f"{column}_not_blank"]),
        (column, None, [f"{column}_not_null", f"{column}_not_blank"]),
    ]


def range_cases(column, rule, valid, invalid):
    return [
        (column, value, [rule] if value in invalid else [])
        for value in [*valid, *invalid]
    ]


ITEM_CASES = [
    *id_cases("order_id"),
    *id_cases("product_id"),
    *range_cases("add_to_cart_order", "add_to_cart_order_min", [1, 900], [0, None]),
    *range_cases("reordered", "reordered_allowed", [0, 1], [-1, 2, None]),
]

# Test cases per dataset: (column, value to set in an otherwise valid row, expected failed rules).
CASES = {
    "orders": [
        *id_cases("order_id"),
        *id_cases("user_id"),
        *range_cases(
            "eval_set", "eval_set_allowed", ["train", "test"], ["Test", "test ", None]
        ),
        *range_cases("order_number", "order_number_min", [1], [0, None]),
        *range_cases("order_dow", "order_dow_range", [0, 6], [-1, 7, None]),
        *range_cases("order_hour_of_day", "order_hour_range", [0, 23], [-1, 24, None]),
        *range_cases(
            "days_since_prior_order",
            "days_since_prior_order_nonnegative",
            [None, 0.0, 400.5, math.nan],
            [-0.1, -math.inf],
        ),
    ],
    "products": [
        *id_cases("product_id"),
        *name_cases("product_name"),
        *range_cases("aisle_id", "aisle_id_positive", [999], [0, None]),
        *range_cases("department_id", "department_id_positive", [999], [0, None]),
    ],
    "aisles": [*id_cases("aisle_id"), *name_cases("aisle")],
    "departments": [*id_cases("department_id"), *name_cases("department")],
    "order_products_prior": ITEM_CASES,
    "order_products_train": ITEM_CASES,
}


@pytest.mark.parametrize("name", DATASETS)
def test_each_rule_fails_only_for_invalid_values(spark, name):
    dataset = DATASETS[name]
    valid_row = dict(zip(dataset.columns, shop.ROWS[name][0]))
    rows = [
        tuple((valid_row | {column: value}).values())
        for column, value, _ in CASES[name]
    ]
    failures = [failed_rules for *_, failed_rules in CASES[name]]

    annotated_df = annotate_standard(shop.create_bronze_df(spark, dataset, rows), name)

    expected = [(*row, failed_rules) for row, failed_rules in zip(rows, failures)]
    assert_rows_equal(
        annotated_df.select(*dataset.columns, "_dq_failed_rules"), expected
    )
    assert {rule for failed_rules in failures for rule in failed_rules} == {
        rule.name for rule in RULES[name]
    }


def test_unknown_dataset_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="no dataset stores"):
        annotate_standard(spark.range(1), "stores")


def test_each_check_counts_its_failed_rows(spark):
    rows_with_violations = shop.with_extra_rows(
        orders=[(22, 9, "test", 1, 0, 0, None)],
        products=[(104, "Mate", 9, 8), (104, "Chai", None, 9)],
        aisles=[(None, "a"), (None, "b")],
        departments=[(7, "fresh")] * 3,
        order_products_prior=[(99, 101, 1, 0), (14, 999, 1, 0), (11, 101, 7, 1)],
        order_products_train=[(22, 101, 1, 0), (None, None, 1, 0), (None, None, 2, 0)],
    )
    results_df = run_checks(shop.delivery(spark, **rows_with_violations), CHECKS)
    assert_rows_equal(
        results_df.select("dataset", "check_name", "failed_rows"),
        [
            ("products", "aisle_exists", 2),
            ("products", "department_exists", 1),
            ("order_products_prior", "product_exists", 1),
            ("order_products_prior", "order_exists", 1),
            ("order_products_prior", "order_eval_set_matches", 2),
            ("order_products_train", "product_exists", 2),
            ("order_products_train", "order_exists", 2),
            ("order_products_train", "order_eval_set_matches", 3),
            ("orders", "primary_key_unique", 2),
            ("products", "primary_key_unique", 3),
            ("aisles", "primary_key_unique", 2),
            ("departments", "primary_key_unique", 4),
            ("order_products_prior", "primary_key_unique", 2),
            ("order_products_train", "primary_key_unique", 2),
        ],
    )


def test_checks_are_filtered_to_available_datasets():
    assert [
        (check.dataset, check.name)
        for check in get_applicable_checks("products", "aisles")
    ] == [
        ("products", "aisle_exists"),
        ("products", "primary_key_unique"),
        ("aisles", "primary_key_unique"),
    ]
