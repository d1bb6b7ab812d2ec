"""Build the Gold tables with precondition checks that guard against dropped or duplicated rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from larder.datasets import ITEM_KEY, ITEM_SETS, Delivery
from larder.marts import builders
from larder.operators.checks import (
    Check,
    Keys,
    ReferentialCheck,
    RowCheck,
    UniquenessCheck,
    enforce_checks,
)
from larder.quality.standards import link
from larder.runtime import map_concurrently
from larder.sources.scratch import StagedResult
from larder.sources.tables import Layer

DIM_PRODUCT = "gold_dim_product"
FACT_ORDER_ITEMS = "gold_fact_order_items"
FACT_ORDERS = "gold_fact_orders"
USER_BEHAVIOR = "gold_user_behavior"

# Primary key of each table, listed in publish order.
GOLD_KEYS = {
    DIM_PRODUCT: ("product_id",),
    FACT_ORDER_ITEMS: ITEM_KEY,
    FACT_ORDERS: ("order_id",),
    USER_BEHAVIOR: builders.USER_KEY,
}

# The delivery includes the baskets of eligible orders. The baskets of test orders are unknown.
IS_ELIGIBLE = "eval_set IN ('prior', 'train')"
IS_TEST = "eval_set = 'test'"

# Table name that the preconditions use for the union of both item datasets.
ITEMS = "order_items"


def primary_key_check(name: str, table: str, *columns: str) -> UniquenessCheck:
    """Return a check that ``columns`` form a unique, non-null key."""
    return UniquenessCheck(name, Keys(table, columns), nulls_fail=True)


def _item_order_check(item_set: str) -> ReferentialCheck:
    # Check each set on order_id alone to share an aggregation with the other checks on that key.
    items = Keys(ITEMS, ["order_id"], f"item_set = '{item_set}'")
    orders = Keys("orders", ["order_id"], f"eval_set = '{item_set}'")
    return ReferentialCheck("item_order", items, orders)


CATALOGUE_PRECONDITIONS: tuple[Check, ...] = (
    primary_key_check("products_key", "products", "product_id"),
    primary_key_check("aisles_key", "aisles", "aisle_id"),
    primary_key_check("departments_key", "departments", "department_id"),
    link("product_aisle", "products", "aisle_id", "aisles"),
    link("product_department", "products", "department_id", "departments"),
)
ITEM_PRECONDITIONS: tuple[Check, ...] = (
    primary_key_check("orders_key", "orders", "order_id"),
    primary_key_check("items_key", ITEMS, *ITEM_KEY),
    RowCheck(
        "order_fields",
        "orders",
        f"user_id IS NOT NULL AND ({IS_ELIGIBLE} OR {IS_TEST})",
    ),
    RowCheck("item_reordered", ITEMS, "reordered IN (0, 1)"),
    *map(_item_order_check, ITEM_SETS),
)
BASKET_PRECONDITIONS: tuple[Check, ...] = (
    *ITEM_PRECONDITIONS,
    ReferentialCheck(
        "order_basket",
        Keys("orders", ["order_id"], IS_ELIGIBLE),
        Keys(ITEMS, ["order_id"]),
    ),
)
PRECONDITIONS: tuple[Check, ...] = (
    *CATALOGUE_PRECONDITIONS,
    *BASKET_PRECONDITIONS,
    link("item_product", ITEMS, "product_id", "products"),
)

# Violations of these checks cannot cause join fan-out, and the output key checks and reconciliation
# also catch them. Deferring them means a successful run shuffles the items only in the builders.
_COVERED_BY_OUTPUT_CHECKS = ("items_key", "item_product", "item_order", "order_basket")
BUILD_PRECONDITIONS = tuple(
    check for check in PRECONDITIONS if check.name not in _COVERED_BY_OUTPUT_CHECKS
)


def get_source_tables(delivery: Delivery) -> dict[str, DataFrame]:
    """Return a delivery's tables with business columns only, keyed by the names used in checks."""
    source = delivery.business()
    return {**source, ITEMS: source.order_items}


def build_checked_dim_product(
    products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Build the product dimension. Raise ``ChecksFailedError`` on a bad key or unknown category."""
    catalogue = {"products": products, "aisles": aisles, "departments": departments}
    dim_product = builders.build_dim_product(**catalogue)
    enforce_checks(catalogue, CATALOGUE_PRECONDITIONS)
    return dim_product


def build_checked_fact_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build the item fact table.

    Raises ``ChecksFailedError`` unless every item matches exactly one order in its set.
    """
    facts = builders.fact_order_items(orders, items)
    enforce_checks({"orders": orders, ITEMS: items}, ITEM_PRECONDITIONS)
    return facts


def build_checked_fact_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build the order fact table.

    Enforces the item preconditions and also requires every prior or train order to have items.
    """
    facts = builders.build_fact_orders(orders, items)
    enforce_checks({"orders": orders, ITEMS: items}, BASKET_PRECONDITIONS)
    return facts


def build_checked_user_behavior(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build the user aggregate from the two fact tables. The order fact checks cover both."""
    order_facts = build_checked_fact_orders(orders, items)
    return builders.build_user_behavior(
        order_facts, builders.fact_order_items(orders, items)
    )


def stage_gold_tables(
    source: Delivery, gold: Layer | None = None
) -> dict[str, StagedResult]:
    """Stage all four tables, without validation, for the ``gold`` layer or in scratch storage.

    Each table is materialized once, so validation and publishing see exactly the same rows.
    """

    def stage_table(name: str) -> StagedResult:
        return (
            gold.table(name).draft(tables[name])
            if gold
            else StagedResult.of(tables[name], name)
        )

    tables = {
        DIM_PRODUCT: builders.build_dim_product(
            source.products, source.aisles, source.departments
        ),
        FACT_ORDER_ITEMS: builders.fact_order_items(source.orders, source.order_items),
        FACT_ORDERS: builders.build_fact_orders(source.orders, source.order_items),
    }
    staged = map_concurrently(source.spark, stage_table, tables)
    staged_dfs = get_staged_dataframes(staged)
    tables[USER_BEHAVIOR] = builders.build_user_behavior(
        staged_dfs[FACT_ORDERS], staged_dfs[FACT_ORDER_ITEMS]
    )
    return {**staged, USER_BEHAVIOR: stage_table(USER_BEHAVIOR)}


def get_staged_dataframes(staged: Mapping[str, StagedResult]) -> dict[str, DataFrame]:
    return {name: result.rows for name, result in staged.items()}
