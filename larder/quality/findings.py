"""Find the rows and keys that fail quality checks, so the data producer can fix them.

Inputs are unvalidated: any value may be null and any row may be duplicated. Parent tables are
reduced to one row per join key before joining, so their duplicates never fan out the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from larder.datasets import (
    EVAL_SETS,
    ITEM_COLUMNS,
    ITEM_KEY,
    ITEM_SETS,
    ORDERS,
    PRODUCTS,
    Dataset,
    Delivery,
)
from larder.functions.expressions import any_of, is_true
from larder.operators.joins import flag_matches, lookup_join, anti_join
from larder.operators.schema import project
from larder.operators.tally import with_unit_count, union_with_label, sum_by_key


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key values that occur more than once."""
    return df.groupBy(*key).count().filter("count > 1").drop("count")


def find_invalid_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with total and distinct row counts."""
    has_null_key = any_of(col(name).isNull() for name in key)
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(*key)
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        .filter(has_null_key | (col("row_count") > 1))
        .withColumn("problem", when(has_null_key, "NULL_KEY").otherwise("REPEATED_KEY"))
    )


def find_invalid_delivery_keys(delivery: Delivery) -> DataFrame:
    """Run ``find_invalid_keys`` on orders, products and the union of both item datasets."""
    invalid_keys = {
        "orders": find_invalid_keys(
            project(delivery.orders, ORDERS.columns), ORDERS.key
        ),
        "products": find_invalid_keys(
            project(delivery.products, PRODUCTS.columns), PRODUCTS.key
        ),
        "order_items": find_invalid_keys(
            project(delivery.order_items, ITEM_COLUMNS), ITEM_KEY
        ),
    }
    return union_with_label("entity", invalid_keys).select(
        "entity", *ITEM_KEY, "problem", "row_count", "version_count"
    )


def flag_missing_categories(
    products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Add ``missing_aisle`` and ``missing_department`` to every product."""
    flagged_df = flag_matches(products, aisles, ["aisle_id"], "_has_aisle")
    return flag_matches(
        flagged_df, departments, ["department_id"], "_has_department"
    ).select(
        *products.columns,
        expr("NOT _has_aisle AS missing_aisle"),
        expr("NOT _has_department AS missing_department"),
    )


def find_orphan_products(
    products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return products whose aisle or department does not exist."""
    flagged_df = flag_missing_categories(
        project(products, PRODUCTS.columns), aisles, departments
    )
    return flagged_df.filter("missing_aisle OR missing_department")


def find_invalid_orders(orders: DataFrame) -> DataFrame:
    """Return order rows that cannot be used in fact tables, with one flag per reason."""
    orders = project(orders, ORDERS.columns)
    flags = {
        "null_key": col("order_id").isNull(),
        "repeated_key": col("_repeated"),
        "null_user": col("user_id").isNull(),
        "bad_eval_set": ~is_true(col("eval_set").isin(*EVAL_SETS)),
    }
    return (
        flag_matches(orders, repeated_keys(orders, ORDERS.key), ORDERS.key, "_repeated")
        .withColumns(flags)
        .filter(" OR ".join(flags))
        .select(*ORDERS.columns, *flags)
    )


def find_invalid_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return items with a missing order, a mismatched eval set or an invalid reorder flag."""
    eval_set_flags = orders.groupBy("order_id").agg(
        *(expr(f"bool_or(eval_set <=> '{name}') AS in_{name}") for name in ITEM_SETS)
    )
    matches_eval_set = "if(item_set = 'prior', in_prior, in_train)"
    return (
        lookup_join(items, eval_set_flags, ["order_id"])
        .selectExpr(
            "item_set",
            *ITEM_COLUMNS,
            f"""CASE {matches_eval_set} WHEN true THEN 'OK' WHEN false THEN 'WRONG_SET'
                ELSE 'NO_ORDER' END AS order_state""",
            "(reordered IN (0, 1)) IS NOT TRUE AS bad_reordered",
        )
        .filter("order_state != 'OK' OR bad_reordered")
    )


def find_orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return prior and train orders that have no items."""
    return anti_join(
        orders.filter(col("eval_set").isin(*ITEM_SETS)), items, ["order_id"]
    )


def find_incomplete_baskets(items: DataFrame) -> DataFrame:
    """Return baskets whose cart positions are not contiguous from 1 with one product each.

    A gap means that line items were lost upstream, which row-level rules cannot detect.
    """
    return (
        items.filter("order_id >= 1 AND add_to_cart_order >= 1")
        .groupBy("item_set", "order_id", "add_to_cart_order")
        .agg(expr("min(product_id) < max(product_id) AS contested"))
        .groupBy("item_set", "order_id")
        .agg(
            expr("max(add_to_cart_order) AS last_place"),
            expr("max(add_to_cart_order) - count(*) AS missing_places"),
            expr("count_if(contested) AS contested_places"),
        )
        .filter("missing_places + contested_places > 0")
    )


def find_missing_parent_keys(incoming: Delivery, published: Delivery) -> DataFrame:
    """Return product and order ids referenced by incoming items but missing from the delivery.

    ``in_standing`` distinguishes an already published id from one that was never published.
    """

    def find_missing_keys(parent: Dataset) -> DataFrame:
        (key,) = parent.key
        return (
            sum_by_key(
                [key],
                with_unit_count(incoming.prior, [key], "prior_items"),
                with_unit_count(incoming.train, [key], "train_items"),
                with_unit_count(
                    incoming[parent.name].dropna(subset=key), [key], "delivered"
                ),
                with_unit_count(
                    published[parent.name].dropna(subset=key), [key], "published"
                ),
            )
            .filter(
                "delivered IS NULL AND coalesce(prior_items, train_items) IS NOT NULL"
            )
            .selectExpr(
                f"{key} AS missing_id",
                "zeroifnull(prior_items) AS prior_items",
                "zeroifnull(train_items) AS train_items",
                "published IS NOT NULL AS in_standing",
            )
        )

    return union_with_label(
        "parent",
        {parent.name: find_missing_keys(parent) for parent in (PRODUCTS, ORDERS)},
    )
