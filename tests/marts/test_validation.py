"""Tests that each gold validation passes on valid tables and detects an injected defect."""

import pytest
from pyspark.sql.functions import col, expr, when

from larder.jobs.gold import gold_validation
from larder.marts.model import (
    DIM_PRODUCT,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    USER_BEHAVIOR,
    stage_gold_tables,
    get_staged_dataframes,
)
from larder.marts.validation import VALIDATIONS, build_validation_tables
from larder.operators.checks import run_checks
from larder.runtime import map_concurrently
from tests import shop

USER_FILTER = "user_id = 1 AND eval_set = 'prior'"

# Validation name -> (table, row filter, column, invalid value to inject).
DEFECTS = {
    "gold_dim_product_key": (DIM_PRODUCT, "product_id = 104", "product_id", 103),
    "gold_fact_order_items_key": (FACT_ORDER_ITEMS, "order_id = 11", "product_id", 101),
    "gold_fact_orders_key": (FACT_ORDERS, "order_id = 22", "order_id", None),
    "gold_user_behavior_key": (USER_BEHAVIOR, USER_FILTER, "user_id", 2),
    "product_coverage": (FACT_ORDER_ITEMS, "order_id = 12", "product_id", 999),
    "catalogue_preserved": (DIM_PRODUCT, "product_id = 103", "product_name", "sencha"),
    "orders_preserved": (FACT_ORDERS, "order_id = 11", "days_since_prior_order", 0.0),
    "items_preserved": (FACT_ORDER_ITEMS, "order_id = 12", "add_to_cart_order", 2),
    "aisle_labels": (DIM_PRODUCT, "product_id = 101", "aisle", "tea"),
    "department_labels": (DIM_PRODUCT, "product_id = 101", "department", "drinks"),
    "item_order_columns": (
        FACT_ORDER_ITEMS,
        "order_id = 12",
        "days_since_prior_order",
        None,
    ),
    "order_coverage": (FACT_ORDER_ITEMS, "order_id = 12", "order_id", 99),
    "labels_present": (DIM_PRODUCT, "product_id = 104", "aisle", None),
    "item_sets": (FACT_ORDER_ITEMS, "order_id = 12", "eval_set", "test"),
    "item_units": (FACT_ORDER_ITEMS, "order_id = 12", "item_count", 2),
    "item_flags": (FACT_ORDER_ITEMS, "order_id = 12", "reordered", None),
    "item_cart_places": (FACT_ORDER_ITEMS, "order_id = 12", "add_to_cart_order", 0),
    "basket_availability": (FACT_ORDERS, "order_id = 22", "items_available", True),
    "basket_flags": (FACT_ORDERS, "order_id = 22", "has_reordered_item", False),
    "known_baskets": (FACT_ORDERS, "order_id = 12", "reordered_item_count", 2),
    "unknown_baskets": (FACT_ORDERS, "order_id = 22", "item_count", 0),
    "user_order_counts": (USER_BEHAVIOR, USER_FILTER, "orders_with_items", 2),
    "known_user_items": (USER_BEHAVIOR, USER_FILTER, "distinct_products", 7),
    "unknown_user_items": (USER_BEHAVIOR, "eval_set = 'test'", "total_items", 0),
    "reorder_rate_formula": (USER_BEHAVIOR, "eval_set = 'test'", "reorder_rate", 0.0),
    "avg_items_per_eligible_order_formula": (
        USER_BEHAVIOR,
        USER_FILTER,
        "total_items",
        7,
    ),
    "avg_days_since_prior_order_formula": (
        USER_BEHAVIOR,
        USER_FILTER,
        "avg_days_since_prior_order",
        3.0,
    ),
    "baskets_recomputed": (FACT_ORDERS, "order_id = 13", "item_count", 4),
    "users_recomputed": (USER_BEHAVIOR, USER_FILTER, "distinct_products", 4),
    "user_intervals_recomputed": (
        USER_BEHAVIOR,
        USER_FILTER,
        "days_since_prior_sum",
        9.001,
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    """Return each validation's status after injecting its corresponding defect."""
    source = shop.delivery(spark)
    gold = get_staged_dataframes(stage_gold_tables(source))
    checks = {check.name: check for check in VALIDATIONS}

    def run_with_defect(name):
        table, row_filter, column, value = DEFECTS[name]
        corrupted_col = when(expr(row_filter), value).otherwise(col(column))
        corrupted_gold = gold | {table: gold[table].withColumn(column, corrupted_col)}
        return (
            run_checks(build_validation_tables(corrupted_gold, source), [checks[name]])
            .first()
            .status
        )

    return map_concurrently(spark, run_with_defect, checks)


@pytest.mark.parametrize("name", [check.name for check in VALIDATIONS])
def test_validation_detects_injected_defect(verdicts, name):
    assert verdicts[name] == "FAIL"


def test_valid_tables_pass_all_validations_with_nonzero_row_counts(spark, messy_folder):
    results = gold_validation(spark, messy_folder).collect()
    assert sorted(row.check_name for row in results) == sorted(DEFECTS)
    assert all(
        row.status == "PASS" and row.total_rows > row.failed_rows == 0
        for row in results
    )


def test_items_preserved_counts_each_missing_row(spark):
    source = shop.delivery(spark)
    gold = get_staged_dataframes(stage_gold_tables(source))
    gold[FACT_ORDER_ITEMS] = gold[FACT_ORDER_ITEMS].filter("order_id != 13")
    checks = [check for check in VALIDATIONS if check.name == "items_preserved"]
    result = run_checks(build_validation_tables(gold, source), checks).first()
    assert (result.failed_rows, result.total_rows) == (3, 6)
