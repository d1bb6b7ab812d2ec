"""Reconcile published measures and labels against a newer delivery or a rebuild."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from larder.datasets import EVAL_SETS, ITEM_KEY, ORDERS, Delivery
from larder.functions.expressions import explode_records
from larder.marts.builders import USER_KEY, build_dim_product
from larder.marts.model import GOLD_KEYS
from larder.operators.compare import compare_by_key
from larder.operators.joins import flag_matches, lookup_join, anti_join
from larder.operators.tally import (
    with_unit_count,
    union_all,
    union_with_label,
    sum_by_key,
)
from larder.sources.scratch import materialize

SIDES = ("published", "recomputed")

# Skew threshold: a basket whose user and item counts both exceed this is not expanded per user.
# The value does not affect results; it only bounds the join fan-out of the other baskets.
CROWD = 16

_USER_GROUP_KEY = ["side", "user_id", "eval_set"]
_BASKET_KEY = ["side", "eval_set", "order_id"]
_POOL_KEY = ["side", "eval_set", "pool"]


def find_stale_order_columns(
    standing: Delivery, incoming_orders: DataFrame
) -> DataFrame:
    """Count, per order and column, the incoming rows that differ from the published item facts."""
    published_orders = standing.orders.selectExpr(
        "order_id", *(f"{name} AS published_{name}" for name in ORDERS.attributes)
    )
    diff_exprs = [
        f"int(NOT {name} <=> published_{name}) AS {name}" for name in ORDERS.attributes
    ]
    mismatches = (
        lookup_join(incoming_orders, published_orders, ["order_id"], "inner")
        .selectExpr("order_id", *diff_exprs)
        .filter(" + ".join(ORDERS.attributes) + " > 0")
    )
    items = with_unit_count(standing.order_items, ["order_id"], "affected_items")
    return (
        sum_by_key(["order_id"], mismatches, items)
        .filter("affected_items > 0")
        .unpivot(
            ["order_id", "affected_items"],
            ORDERS.attributes,
            "column_name",
            "differing_rows",
        )
        .filter("differing_rows > 0")
        .select("order_id", "column_name", "differing_rows", "affected_items")
    )


def find_stale_labels(standing: Delivery, incoming: Delivery) -> DataFrame:
    """Return incoming product, aisle and department names that differ from the published ones.

    Labels are compared rather than ids, so a move between aisles with the same name is ignored.
    """
    label_columns = ("product_name", "aisle", "department")

    def get_product_labels(delivery: Delivery, side: str) -> DataFrame:
        dim_product = build_dim_product(
            delivery.products, delivery.aisles, delivery.departments
        )
        return dim_product.select("product_id", struct(*label_columns).alias(side))

    joined_df = lookup_join(
        get_product_labels(incoming, "expected"),
        get_product_labels(standing, "published"),
        ["product_id"],
        "inner",
    )
    label_pairs = (
        {
            "attribute": column,
            "published_label": col(f"published.{column}"),
            "expected_label": col(f"expected.{column}"),
        }
        for column in label_columns
    )
    return (
        joined_df.select("product_id", explode_records(label_pairs))
        .filter("published_label IS DISTINCT FROM expected_label")
        .distinct()
    )


def find_changed_baskets(standing: Delivery, incoming: Delivery) -> DataFrame:
    """Return redelivered orders whose item or reorder count differs from the published one.

    The recomputed counts are null if the order was redelivered without any items.
    """

    def select_item_measures(delivery: Delivery, side: str) -> DataFrame:
        return delivery.order_items.selectExpr(
            "order_id",
            f"1 AS {side}_items",
            f"int(reordered <=> 1) AS {side}_reordered",
        )

    return (
        sum_by_key(
            ["order_id"],
            select_item_measures(standing, "published"),
            select_item_measures(incoming, "recomputed"),
            with_unit_count(incoming.orders, ["order_id"], "redelivered"),
        )
        .filter("order_id IS NOT NULL AND published_items > 0 AND redelivered > 0")
        .filter(_any_differs_sql("items", "reordered"))
        .drop("redelivered")
    )


def find_rebuild_mismatches(
    rebuilt_tables: Mapping[str, DataFrame], stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return Gold table keys that are not stored exactly once or that differ from the rebuild.

    ``problem`` is MISSING, UNEXPECTED, REPEATED or CHANGED.
    """
    problem_sql = """CASE WHEN actual_rows = 0 THEN 'MISSING' WHEN expected_rows = 0 THEN 'UNEXPECTED'
        WHEN actual_rows > 1 THEN 'REPEATED' WHEN size(changed_columns) > 0 THEN 'CHANGED' END"""
    comparisons = {
        name: compare_by_key(rebuilt_tables[name], stored_tables[name], key)
        for name, key in GOLD_KEYS.items()
    }
    return (
        union_with_label("table_name", comparisons)
        .selectExpr(
            "table_name",
            *ITEM_KEY,
            *USER_KEY,
            f"{problem_sql} AS problem",
            "actual_rows AS stored_rows",
            "changed_columns",
        )
        .filter("problem IS NOT NULL")
    )


def find_changed_users(standing: Delivery, incoming: Delivery) -> DataFrame:
    """For users in both deliveries, return eval sets whose order, item or product count changed."""
    deliveries = dict(zip(SIDES, (standing, incoming)))
    orders = union_with_label(
        "side", {side: delivery.orders for side, delivery in deliveries.items()}
    )
    items = union_with_label(
        "side", {side: delivery.order_items for side, delivery in deliveries.items()}
    )
    common_users = sum_by_key(
        ["user_id"],
        *(
            with_unit_count(delivery.orders, ["user_id"], side)
            for side, delivery in deliveries.items()
        ),
    ).dropna()
    orders = lookup_join(
        orders.filter(col("eval_set").isin(*EVAL_SETS)),
        common_users,
        ["user_id"],
        "semi",
    )

    measures = ("orders", "items", "products")
    return (
        _compute_partial_user_measures(
            orders, items.withColumnRenamed("item_set", "eval_set")
        )
        .groupBy("user_id", "eval_set")
        .agg(
            *(
                expr(f"sum(if(side = '{side}', {name}, NULL)) AS {side}_{name}")
                for side in SIDES
                for name in measures
            )
        )
        .filter(_any_differs_sql(*measures))
    )


def _compute_partial_user_measures(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return partial ``orders``, ``items`` and ``products`` counts to sum per side and user group.

    In unvalidated data, many users can share one order id with a huge basket, so a direct join
    would fan out to users times items. Groups that share the same set of these skewed baskets
    therefore form a pool, whose distinct products are computed once. Only non-skewed baskets are
    expanded per group, and their products are looked up in the pool to avoid double counting.
    """
    user_order_key = [*_USER_GROUP_KEY, "order_id"]
    user_orders = materialize(
        sum_by_key(user_order_key, with_unit_count(orders, user_order_key, "orders")),
        "claimed-orders",
    )
    line_items = items.select(*_BASKET_KEY, "product_id")
    basket_counts = sum_by_key(
        _BASKET_KEY,
        with_unit_count(user_orders, _BASKET_KEY, "claimants"),
        with_unit_count(line_items, _BASKET_KEY, "items"),
    )
    skewed_baskets = materialize(
        basket_counts.filter(f"claimants > {CROWD} AND items > {CROWD}"), "crowded"
    )
    pool_members, pool_products = _build_product_pools(
        lookup_join(user_orders, skewed_baskets, _BASKET_KEY, "inner"), line_items
    )

    non_skewed_products = (
        line_items.join(
            anti_join(user_orders, skewed_baskets, _BASKET_KEY), _BASKET_KEY
        )
        .groupBy(*_USER_GROUP_KEY, "product_id")
        .agg(count("*").alias("items"))
    )
    products_with_pool = lookup_join(
        non_skewed_products,
        pool_members.select(*_USER_GROUP_KEY, "pool"),
        _USER_GROUP_KEY,
    )
    non_skewed_counts = flag_matches(
        products_with_pool, pool_products, [*_POOL_KEY, "product_id"], "counted"
    ).selectExpr(
        *_USER_GROUP_KEY,
        "items",
        "int(product_id IS NOT NULL AND NOT counted) AS products",
    )
    pool_product_counts = pool_products.groupBy(*_POOL_KEY).agg(
        count("product_id").alias("products")
    )
    return union_all(
        [
            user_orders,
            lookup_join(pool_members, pool_product_counts, _POOL_KEY),
            non_skewed_counts,
        ]
    )


def _build_product_pools(
    skewed_user_orders: DataFrame, line_items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each group's ``pool`` and pooled item count, and each pool's distinct products."""
    order_set_key = ["side", "eval_set", "order_ids"]
    user_groups = skewed_user_orders.groupBy(*_USER_GROUP_KEY).agg(
        expr("sort_array(collect_list(order_id)) AS order_ids"),
        F.sum("items").alias("items"),
    )
    pool_ids = user_groups.groupBy(*order_set_key).agg(F.min("user_id").alias("pool"))
    pool_members = materialize(
        lookup_join(user_groups, pool_ids, order_set_key, "inner"), "pool-members"
    )
    pool_baskets = pool_members.filter("user_id = pool").selectExpr(
        *_POOL_KEY, "explode(order_ids) AS order_id"
    )
    pool_products = (
        line_items.join(pool_baskets, _BASKET_KEY)
        .select(*_POOL_KEY, "product_id")
        .distinct()
    )
    return pool_members, materialize(pool_products, "pooled-products")


def _any_differs_sql(*measures: str) -> str:
    return " OR ".join(
        f"published_{name} IS DISTINCT FROM recomputed_{name}" for name in measures
    )
