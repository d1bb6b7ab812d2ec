"""Validate the Gold tables and reconcile them with each other and with their sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from larder.datasets import (
    AISLES,
    DEPARTMENTS,
    ITEM_COLUMNS,
    ORDERS,
    PRODUCTS,
    Delivery,
)
from larder.errors import ChecksFailedError
from larder.marts.builders import USER_KEY, USER_RATIOS
from larder.marts.model import (
    DIM_PRODUCT,
    IS_ELIGIBLE,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    GOLD_KEYS,
    ITEMS,
    IS_TEST,
    USER_BEHAVIOR,
    primary_key_check,
    get_source_tables,
)
from larder.operators.checks import (
    Check,
    EqualityCheck,
    Keys,
    ReferentialCheck,
    RowCheck,
    enforce_checks,
)
from larder.operators.tally import sum_by_key
from larder.quality.standards import link
from larder.runtime import run_concurrently

# Control totals for each Gold table and for the sources they must match.
GOLD_TOTALS = {
    DIM_PRODUCT: {"product_rows": "count(*)"},
    FACT_ORDER_ITEMS: {
        "item_rows": "count(*)",
        "reordered_items": "count_if(reordered = 1)",
    },
    FACT_ORDERS: {
        "order_rows": "count(*)",
        "eligible_orders": f"count_if({IS_ELIGIBLE})",
        "basket_item_sum": "sum(item_count)",
        "basket_reordered_sum": "sum(reordered_item_count)",
    },
    USER_BEHAVIOR: {
        "user_rows": "count(*)",
        "user_order_sum": "sum(orders_observed)",
        "user_basket_sum": "sum(orders_with_items)",
        "user_item_sum": "sum(total_items)",
        "user_reordered_sum": "sum(reordered_items)",
    },
    "products": {"source_products": "count(*)"},
    ITEMS: {"source_items": "count(*)"},
    "orders": {"source_orders": "count(*)"},
}

# The totals in each group measure the same quantity in different tables and must be equal.
RECONCILIATION_GROUPS = {
    "products": ("source_products", "product_rows"),
    "items": ("source_items", "item_rows", "basket_item_sum", "user_item_sum"),
    "reorders": ("reordered_items", "basket_reordered_sum", "user_reordered_sum"),
    "orders": ("source_orders", "order_rows", "user_order_sum"),
    "baskets": ("eligible_orders", "user_basket_sum"),
}

# These run before every publish. An audit runs all ``VALIDATIONS``.
OUTPUT_CHECKS: tuple[Check, ...] = (
    *(primary_key_check(f"{name}_key", name, *key) for name, key in GOLD_KEYS.items()),
    link("product_coverage", FACT_ORDER_ITEMS, "product_id", DIM_PRODUCT),
)

_BASKET_COLUMNS = ("order_id", "item_count", "reordered_item_count")
_USER_COUNT_COLUMNS = (
    "orders_observed",
    "orders_with_items",
    "total_items",
    "reordered_items",
    "days_since_prior_count",
    "distinct_products",
)


def _equality_check(
    name: str, table: str, source: str, columns: tuple[str, ...]
) -> EqualityCheck:
    return EqualityCheck(name, Keys(table, columns), Keys(source, columns))


def _subset_check(
    name: str, table: str, source: str, columns: tuple[str, ...]
) -> ReferentialCheck:
    return ReferentialCheck(
        name, Keys(table, columns), Keys(source, columns), nulls_match=True
    )


VALIDATIONS: tuple[Check, ...] = (
    *OUTPUT_CHECKS,
    _equality_check("catalogue_preserved", DIM_PRODUCT, "products", PRODUCTS.columns),
    _equality_check("orders_preserved", FACT_ORDERS, "orders", ORDERS.columns),
    EqualityCheck(
        "items_preserved",
        Keys(FACT_ORDER_ITEMS, ["eval_set", *ITEM_COLUMNS]),
        Keys(ITEMS, ["item_set", *ITEM_COLUMNS]),
    ),
    _subset_check("aisle_labels", DIM_PRODUCT, "aisles", AISLES.columns),
    _subset_check("department_labels", DIM_PRODUCT, "departments", DEPARTMENTS.columns),
    _subset_check("item_order_columns", FACT_ORDER_ITEMS, "orders", ORDERS.columns),
    link("order_coverage", FACT_ORDER_ITEMS, "order_id", FACT_ORDERS),
    RowCheck("labels_present", DIM_PRODUCT, "concat(aisle, department) IS NOT NULL"),
    RowCheck("item_sets", FACT_ORDER_ITEMS, IS_ELIGIBLE),
    RowCheck("item_units", FACT_ORDER_ITEMS, "item_count = 1"),
    RowCheck("item_flags", FACT_ORDER_ITEMS, "reordered IN (0, 1)"),
    RowCheck("item_cart_places", FACT_ORDER_ITEMS, "add_to_cart_order >= 1"),
    RowCheck("basket_availability", FACT_ORDERS, f"items_available = ({IS_ELIGIBLE})"),
    RowCheck(
        "basket_flags", FACT_ORDERS, "has_reordered_item <=> (reordered_item_count > 0)"
    ),
    RowCheck(
        "known_baskets",
        FACT_ORDERS,
        "item_count > 0 AND reordered_item_count BETWEEN 0 AND item_count",
        where=IS_ELIGIBLE,
    ),
    RowCheck(
        "unknown_baskets",
        FACT_ORDERS,
        "coalesce(item_count, reordered_item_count) IS NULL",
        where=IS_TEST,
    ),
    RowCheck(
        "user_order_counts",
        USER_BEHAVIOR,
        f"""orders_observed > 0
            AND orders_with_items = if({IS_ELIGIBLE}, orders_observed, 0)
            AND days_since_prior_count BETWEEN 0 AND orders_observed""",
    ),
    RowCheck(
        "known_user_items",
        USER_BEHAVIOR,
        "reordered_items BETWEEN 0 AND total_items AND distinct_products BETWEEN 1 AND total_items",
        where=IS_ELIGIBLE,
    ),
    RowCheck(
        "unknown_user_items",
        USER_BEHAVIOR,
        "coalesce(total_items, reordered_items, distinct_products) IS NULL",
        where=IS_TEST,
    ),
    *(
        RowCheck(
            f"{name}_formula",
            USER_BEHAVIOR,
            f"{name} <=> {numerator} / nullif({denominator}, 0)",
        )
        for name, (numerator, denominator) in USER_RATIOS.items()
    ),
    EqualityCheck(
        "baskets_recomputed",
        Keys(FACT_ORDERS, _BASKET_COLUMNS, IS_ELIGIBLE),
        Keys("recounted_baskets", _BASKET_COLUMNS),
    ),
    RowCheck(
        "users_recomputed",
        "recounted_users",
        " AND ".join(f"{name} <=> recounted_{name}" for name in _USER_COUNT_COLUMNS),
    ),
    # Allow a tolerance because floating-point sums vary slightly with summation order.
    RowCheck(
        "user_intervals_recomputed",
        "recounted_users",
        "days_since_prior_sum <=> recounted_days"
        " OR abs(days_since_prior_sum - recounted_days) <= 1e-9 * greatest(abs(recounted_days), 1)",
    ),
)


def validate(
    gold: Mapping[str, DataFrame],
    source: Delivery,
    checks: Sequence[Check] = VALIDATIONS,
) -> dict[str, int]:
    """Enforce the checks, ``reconcile`` the tables and return their ``totals``."""
    _, control_totals = run_concurrently(
        source.spark,
        lambda: enforce_checks(build_validation_tables(gold, source), checks),
        lambda: reconcile(gold, source),
    )
    return control_totals


def build_validation_tables(
    gold: Mapping[str, DataFrame], source: Delivery
) -> dict[str, DataFrame]:
    """Return the inputs to ``VALIDATIONS``: Gold tables, their sources and recomputed measures.

    The measures are recomputed independently from the item fact table, whereas the builders derive
    them from the source items and the order fact table.
    """
    items = gold[FACT_ORDER_ITEMS]
    baskets = items.groupBy(*USER_KEY, "order_id").agg(
        F.sum("item_count").alias("item_count"),
        F.sum("reordered").alias("reordered_item_count"),
    )
    users = sum_by_key(
        USER_KEY,
        gold[USER_BEHAVIOR].select(
            *USER_KEY, *_USER_COUNT_COLUMNS, "days_since_prior_sum"
        ),
        source.orders.selectExpr(
            *USER_KEY,
            "1 AS recounted_orders_observed",
            "nvl2(days_since_prior_order, 1, 0) AS recounted_days_since_prior_count",
            "days_since_prior_order AS recounted_days",
        ),
        baskets.selectExpr(
            *USER_KEY,
            "1 AS recounted_orders_with_items",
            "item_count AS recounted_total_items",
            "reordered_item_count AS recounted_reordered_items",
        ),
        items.groupBy(*USER_KEY).agg(
            count_distinct("product_id").alias("recounted_distinct_products")
        ),
    ).fillna(0, "recounted_orders_with_items")
    return {
        **get_source_tables(source),
        **gold,
        "recounted_baskets": baskets,
        "recounted_users": users,
    }


def totals(gold: Mapping[str, DataFrame], source: Delivery) -> DataFrame:
    """Compute all ``GOLD_TOTALS`` as a single row."""
    tables = {**get_source_tables(source), **gold}
    return sum_by_key(
        [],
        *(
            tables[table].selectExpr(
                *(f"{sql} AS {name}" for name, sql in aggregations.items())
            )
            for table, aggregations in GOLD_TOTALS.items()
        ),
    ).fillna(0)


def get_gold_row_counts(control_totals: Mapping[str, int]) -> dict[str, int]:
    """Extract each Gold table's row count from the control totals."""
    row_counts = (
        control_totals[name]
        for name in ("product_rows", "item_rows", "order_rows", "user_rows")
    )
    return dict(zip(GOLD_KEYS, row_counts))


def reconcile(gold: Mapping[str, DataFrame], source: Delivery) -> dict[str, int]:
    """Return the ``totals``, or raise ``ChecksFailedError`` on an empty table or a mismatch."""
    control_totals = totals(gold, source).first().asDict()
    empty_tables = [
        name
        for name, row_count in get_gold_row_counts(control_totals).items()
        if row_count == 0
    ]
    mismatches = {
        group: {name: control_totals[name] for name in names}
        for group, names in RECONCILIATION_GROUPS.items()
        if len({control_totals[name] for name in names}) > 1
    }
    if empty_tables or mismatches:
        raise ChecksFailedError(
            f"Gold does not reconcile. Empty tables: {empty_tables}. Open balances: {mismatches}",
            empty_tables=empty_tables,
            open_balances=mismatches,
        )
    return control_totals
