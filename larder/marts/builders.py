"""Transformations that build the four Gold tables.

The builders are lazy and assume valid inputs. ``larder.marts.model`` pairs them with the checks
that validate those inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.datasets import AISLES, DEPARTMENTS, ITEM_COLUMNS, ORDERS, PRODUCTS
from larder.functions.expressions import safe_divide
from larder.operators.schema import project
from larder.operators.tally import with_unit_count, sum_by_key

USER_KEY = ("user_id", "eval_set")
_ORDER_JOIN_KEY = ["order_id", "eval_set"]

# Maps each ratio to its (numerator, denominator). Both are published alongside the ratio so that
# consumers can roll up groups by summing before dividing.
USER_RATIOS = {
    "reorder_rate": ("reordered_items", "total_items"),
    "avg_items_per_eligible_order": ("total_items", "orders_with_items"),
    "avg_days_since_prior_order": ("days_since_prior_sum", "days_since_prior_count"),
}


def build_dim_product(
    products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return all products, including unsold ones, with their aisle and department names."""
    dim_product = project(products, PRODUCTS.columns)
    for lookup_df, dataset in ((aisles, AISLES), (departments, DEPARTMENTS)):
        dim_product = dim_product.join(
            project(lookup_df, dataset.columns), list(dataset.key), "left"
        )
    return dim_product.select(
        "product_id", "product_name", *AISLES.columns, *DEPARTMENTS.columns
    )


def fact_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per item, joined to its order within the same ``item_set``.

    An item is one product in one order, not a quantity, so ``item_count`` is always 1.
    """
    facts = _with_eval_set(items).join(project(orders, ORDERS.columns), _ORDER_JOIN_KEY)
    return facts.selectExpr(*ORDERS.columns, *ITEM_COLUMNS[1:], "1L AS item_count")


def build_fact_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per order with basket measures, which are null if the basket is unknown."""
    baskets = (
        _with_eval_set(items)
        .groupBy(*_ORDER_JOIN_KEY)
        .agg(
            expr("count(*) AS item_count"),
            expr("count_if(reordered = 1) AS reordered_item_count"),
        )
    )
    # With one row per order on both sides, the join can reuse the aggregation's shuffle.
    facts = project(orders, ORDERS.columns).join(baskets, _ORDER_JOIN_KEY, "left")
    return facts.selectExpr(
        *ORDERS.columns,
        "item_count",
        "reordered_item_count",
        "reordered_item_count > 0 AS has_reordered_item",
        "item_count IS NOT NULL AS items_available",
    )


def build_user_behavior(order_facts: DataFrame, item_facts: DataFrame) -> DataFrame:
    """Aggregate order, item, distinct product, reorder and interval measures by user and eval set.

    Both fact tables must come from the same snapshot. Item measures stay null when no basket is
    known. A first order's null interval is excluded from the mean rather than treated as 0.
    """
    order_measures = order_facts.selectExpr(
        *USER_KEY,
        "1 AS orders_observed",
        "int(items_available) AS orders_with_items",
        "item_count AS total_items",
        "reordered_item_count AS reordered_items",
        "days_since_prior_order AS days_since_prior_sum",
        "int(days_since_prior_order IS NOT NULL) AS days_since_prior_count",
    )
    user_products = item_facts.select(*USER_KEY, "product_id").distinct()
    user_totals = sum_by_key(
        USER_KEY,
        order_measures,
        with_unit_count(user_products, USER_KEY, "distinct_products"),
    )
    return user_totals.withColumns(
        {name: safe_divide(*operands) for name, operands in USER_RATIOS.items()}
    )


def _with_eval_set(items: DataFrame) -> DataFrame:
    return project(items, ["item_set", *ITEM_COLUMNS]).withColumnRenamed(
        "item_set", "eval_set"
    )
