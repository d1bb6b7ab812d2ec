"""Data quality requirements for publishing a delivery: 35 row rules and 14 table checks."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from larder.datasets import DATASETS, ITEM_SETS, Dataset, Delivery
from larder.operators.checks import Check, Keys, ReferentialCheck, UniquenessCheck
from larder.operators.rules import Rule, annotate
from larder.operators.schema import require_tables
from larder.runtime import utc_now

# Row rules for each dataset as (name, SQL condition, description), in the order that failures are
# reported. All of them have error severity.
_ORDER_RULES = [
    ("order_id_not_null", "order_id IS NOT NULL", "The order has an id"),
    ("order_id_positive", "order_id > 0", "Order ids start at 1"),
    ("user_id_not_null", "user_id IS NOT NULL", "The order belongs to a user"),
    ("user_id_positive", "user_id > 0", "User ids start at 1"),
    (
        "eval_set_allowed",
        "eval_set IN ('prior', 'train', 'test')",
        "The set is a known one",
    ),
    ("order_number_min", "order_number >= 1", "A user's orders are numbered from 1"),
    (
        "order_dow_range",
        "order_dow BETWEEN 0 AND 6",
        "The weekday is one of seven codes",
    ),
    (
        "order_hour_range",
        "order_hour_of_day BETWEEN 0 AND 23",
        "The hour is on a 24-hour clock",
    ),
    (
        "days_since_prior_order_nonnegative",
        "days_since_prior_order IS NULL OR days_since_prior_order >= 0",
        "No order is earlier than the one before it; a first order has no interval",
    ),
]
_PRODUCT_RULES = [
    ("product_id_not_null", "product_id IS NOT NULL", "The product has an id"),
    ("product_id_positive", "product_id > 0", "Product ids start at 1"),
    ("product_name_not_null", "product_name IS NOT NULL", "The product has a name"),
    (
        "product_name_not_blank",
        "trim(product_name) != ''",
        "The name is more than spaces",
    ),
    ("aisle_id_positive", "aisle_id > 0", "The product names an aisle"),
    ("department_id_positive", "department_id > 0", "The product names a department"),
]
_AISLE_RULES = [
    ("aisle_id_not_null", "aisle_id IS NOT NULL", "The aisle has an id"),
    ("aisle_id_positive", "aisle_id > 0", "Aisle ids start at 1"),
    ("aisle_not_null", "aisle IS NOT NULL", "The aisle has a name"),
    ("aisle_not_blank", "trim(aisle) != ''", "The name is more than spaces"),
]
_DEPARTMENT_RULES = [
    ("department_id_not_null", "department_id IS NOT NULL", "The department has an id"),
    ("department_id_positive", "department_id > 0", "Department ids start at 1"),
    ("department_not_null", "department IS NOT NULL", "The department has a name"),
    ("department_not_blank", "trim(department) != ''", "The name is more than spaces"),
]
_ITEM_RULES = [
    ("order_id_not_null", "order_id IS NOT NULL", "The item belongs to an order"),
    ("order_id_positive", "order_id > 0", "Order ids start at 1"),
    ("product_id_not_null", "product_id IS NOT NULL", "The item names a product"),
    ("product_id_positive", "product_id > 0", "Product ids start at 1"),
    (
        "add_to_cart_order_min",
        "add_to_cart_order >= 1",
        "Places in the cart start at 1",
    ),
    (
        "reordered_allowed",
        "reordered IN (0, 1)",
        "The item is a first or a repeat purchase",
    ),
]

RULES: dict[str, tuple[Rule, ...]] = {
    dataset: tuple(
        Rule(name, dataset, description, condition)
        for name, condition, description in rules
    )
    for dataset, rules in [
        ("orders", _ORDER_RULES),
        ("products", _PRODUCT_RULES),
        ("aisles", _AISLE_RULES),
        ("departments", _DEPARTMENT_RULES),
        ("order_products_prior", _ITEM_RULES),
        ("order_products_train", _ITEM_RULES),
    ]
}


def link(
    name: str, child: str, column: str, parent: str, parent_filter: str = "true"
) -> ReferentialCheck:
    """Build a foreign key check on a shared ``column``, against rows matching ``parent_filter``."""
    return ReferentialCheck(
        name, Keys(child, [column]), Keys(parent, [column], parent_filter)
    )


def _item_foreign_key_checks(item_set: str) -> list[ReferentialCheck]:
    dataset = ITEM_SETS[item_set].name
    return [
        link("product_exists", dataset, "product_id", "products"),
        link("order_exists", dataset, "order_id", "orders"),
        link(
            "order_eval_set_matches",
            dataset,
            "order_id",
            "orders",
            f"eval_set = '{item_set}'",
        ),
    ]


def _unique_key_check(dataset: Dataset) -> UniquenessCheck:
    return UniquenessCheck("primary_key_unique", Keys(dataset.name, dataset.key))


# The quality gate reports a dataset's failed checks in this order.
CHECKS: tuple[Check, ...] = (
    link("aisle_exists", "products", "aisle_id", "aisles"),
    link("department_exists", "products", "department_id", "departments"),
    *_item_foreign_key_checks("prior"),
    *_item_foreign_key_checks("train"),
    *map(_unique_key_check, DATASETS.values()),
)


def annotate_standard(
    df: DataFrame, dataset: str, checked_at: datetime | None = None
) -> DataFrame:
    """Annotate the rows of one dataset with the results of its standard rules."""
    require_tables(RULES, [dataset])
    return annotate(df, dataset, RULES[dataset], checked_at)


def annotate_all(
    tables: Mapping[str, DataFrame], checked_at: datetime | None = None
) -> dict[str, DataFrame]:
    """Annotate several datasets using the same ``checked_at`` timestamp."""
    checked_at = checked_at or utc_now()
    return {
        name: annotate_standard(df, name, checked_at) for name, df in tables.items()
    }


def annotate_items(
    delivery: Delivery, checked_at: datetime | None = None
) -> dict[str, DataFrame]:
    """Annotate both item datasets and return them keyed by item set."""
    checked_at = checked_at or utc_now()
    return {
        item_set: annotate_standard(delivery[dataset.name], dataset.name, checked_at)
        for item_set, dataset in ITEM_SETS.items()
    }


def get_applicable_checks(*datasets: str) -> list[Check]:
    """The standard checks that need no other datasets than these."""
    return [
        check
        for check in CHECKS
        if all(side.dataset in datasets for side in check.sides)
    ]
