"""Market basket analysis. Every basket is counted in full, regardless of size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, size

from larder.functions.expressions import safe_divide
from larder.operators.components import find_component_roots
from larder.operators.cooccurrence import (
    PAIR_COLUMNS,
    find_frequent_pairs,
    frequent_sets,
    count_baskets_per_item,
)
from larder.operators.joins import lookup_join
from larder.runtime import run_concurrently
from larder.sources.scratch import materialize


def compute_pair_rules(items: DataFrame, min_orders: int = 20) -> DataFrame:
    """Compute support, both confidences and lift for pairs in at least ``min_orders`` baskets."""
    basket_items = _lines(items)
    item_counts, basket_count = _count_items_and_baskets(basket_items)
    total_baskets = lit(basket_count)
    return find_frequent_pairs(basket_items, item_counts, min_orders).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("pair_orders"),
        safe_divide("shared", total_baskets).alias("support"),
        safe_divide("shared", "baskets_a").alias("confidence_a_to_b"),
        safe_divide("shared", "baskets_b").alias("confidence_b_to_a"),
        safe_divide(
            expr("double(shared)") * total_baskets, "double(baskets_a) * baskets_b"
        ).alias("lift"),
    )


def find_frequent_itemsets(
    items: DataFrame, min_orders: int = 20, inverse_support: int = 500
) -> DataFrame:
    """Find itemsets in at least ``min_orders`` baskets with support >= ``1 / inverse_support``."""
    basket_items = _lines(items)
    item_counts, basket_count = _count_items_and_baskets(basket_items)
    min_support_count = max(
        min_orders, (basket_count + inverse_support - 1) // inverse_support
    )
    return frequent_sets(basket_items, item_counts, min_support_count).select(
        col("items").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("orders"),
        safe_divide("baskets", lit(basket_count)).alias("support"),
    )


def find_affinity_groups(
    items: DataFrame, min_orders: int = 5, inverse_jaccard: int = 10
) -> DataFrame:
    """Assign each sold product to its connected component in the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_orders`` baskets and their Jaccard
    similarity is at least ``1 / inverse_jaccard``. A group's id is its lowest product id.
    """
    basket_items = _lines(items)
    item_counts = materialize(count_baskets_per_item(basket_items), "product-counts")
    edges = find_frequent_pairs(basket_items, item_counts, min_orders).filter(
        f"shared * {inverse_jaccard} >= baskets_a + baskets_b - shared"
    )
    roots = find_component_roots(edges, *PAIR_COLUMNS)
    members = lookup_join(
        item_counts.selectExpr("item AS node"), roots, ["node"]
    ).selectExpr("node AS product_id", "coalesce(root, node) AS group_id")
    group_sizes = roots.groupBy(col("root").alias("group_id")).agg(
        expr("count(*) + 1 AS group_size")
    )
    return lookup_join(members, group_sizes, ["group_id"]).fillna(1, "group_size")


def _lines(items: DataFrame) -> DataFrame:
    return items.selectExpr("order_id AS basket", "product_id AS item")


def _count_items_and_baskets(basket_items: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized ``count_baskets_per_item`` result and the total basket count."""
    item_counts, basket_count = run_concurrently(
        basket_items.sparkSession,
        lambda: materialize(count_baskets_per_item(basket_items), "product-counts"),
        lambda: basket_items.select("basket").distinct().count(),
    )
    return item_counts, basket_count
