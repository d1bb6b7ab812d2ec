"""Sales metrics by product, aisle and department.

Where the metric allows, items are pre-aggregated by product before joining to the catalog, so
best sellers do not skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    row_number,
)

from larder.functions.expressions import explode_records
from larder.functions.measures import (
    REORDER_COUNT_COLUMNS,
    reorder_count_aggs,
    reorder_rate,
    reorder_rollup_aggs,
)
from larder.operators.joins import flag_matches, lookup_join
from larder.operators.tally import union_with_label


def get_top_products(
    items: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by distinct order count, breaking ties by lowest id."""
    counts = items.groupBy("product_id").agg(count_distinct("order_id").alias("orders"))
    named_counts = products.select("product_id", "product_name").join(
        counts, "product_id"
    )
    return _rank_top_n(named_counts, "orders", "product_id", top_n)


def get_top_departments(
    items: DataFrame, products: DataFrame, departments: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top departments by items sold, breaking ties by lowest id."""
    counts = (
        _get_product_sales(items, products.select("product_id", "department_id"))
        .groupBy("department_id")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    named_counts = departments.select("department_id", "department").join(
        counts, "department_id"
    )
    return _rank_top_n(named_counts, "occurrences", "department_id", top_n)


def get_top_products_by_aisle(
    items: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each aisle's best sellers and their share of its items, breaking ties by lowest id."""
    sales = _get_product_sales(
        items, products.select("product_id", "product_name", "aisle_id")
    )
    # Filtering directly on the rank lets each task keep only its local top N before the shuffle.
    window = Window.partitionBy("aisle_id").orderBy(desc("occurrences"), "product_id")
    top_products = sales.withColumn("place", row_number().over(window)).filter(
        col("place") <= top_n
    )
    aisle_totals = sales.groupBy("aisle_id").agg(
        F.sum("occurrences").alias("aisle_items")
    )
    return top_products.join(aisle_totals, "aisle_id").selectExpr(
        "aisle_id",
        "place",
        "product_id",
        "product_name",
        "occurrences",
        "occurrences / aisle_items AS aisle_share",
    )


def compute_catalog_coverage(
    items: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Count listed products and products sold at least once, per department and aisle."""
    return (
        flag_matches(products, items, ["product_id"], "sold")
        .groupBy("department_id", "aisle_id")
        .agg(
            count("*").alias("listed_products"), count_if("sold").alias("sold_products")
        )
        .join(
            departments.select("department_id", "department"), "department_id", "left"
        )
        .join(aisles.select("aisle_id", "aisle"), "aisle_id", "left")
        .selectExpr(
            "department_id",
            "aisle_id",
            "department",
            "aisle",
            "listed_products",
            "sold_products",
            "sold_products / listed_products AS sold_share",
        )
    )


def compute_reach_by_product(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute item count, distinct orders and buyers, and reorder rate per product, sold or not."""
    count_columns = [
        "occurrences",
        "distinct_orders",
        "distinct_buyers",
        "reordered_items",
    ]
    return (
        products.select("product_id")
        .join(
            _aggregate_reach(_with_user_id(items, orders), ["product_id"]),
            "product_id",
            "left",
        )
        .fillna(0, count_columns)
        .select("product_id", *count_columns, reorder_rate())
    )


def compute_reach_by_category(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    aisles: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Compute the ``compute_reach_by_product`` metrics per aisle, per department and overall.

    Distinct counts are not additive, so they are recomputed at each level.
    """
    purchases = lookup_join(
        _with_user_id(items, orders),
        products.select("product_id", "aisle_id", "department_id"),
        ["product_id"],
        "inner",
    )
    levels = {
        "aisle": col("aisle_id"),
        "department": col("department_id"),
        "all": expr("0L"),
    }
    categories = explode_records(
        {"level": level, "category_id": key} for level, key in levels.items()
    )
    category_names = {
        level: table.selectExpr(f"{level}_id AS category_id", f"{level} AS category")
        for level, table in (("aisle", aisles), ("department", departments))
    }
    group_keys = ["level", "category_id"]
    distinct_counts = ["distinct_orders", "distinct_buyers"]
    return (
        _aggregate_reach(
            purchases.select("order_id", "user_id", "reordered", categories), group_keys
        )
        .join(union_with_label("level", category_names), group_keys, "left")
        .select(
            *group_keys,
            "category",
            *REORDER_COUNT_COLUMNS,
            reorder_rate(),
            *distinct_counts,
        )
    )


def _get_product_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    counts = items.groupBy("product_id").agg(count("*").alias("occurrences"))
    return products.join(counts, "product_id")


def _rank_top_n(df: DataFrame, measure: str, tie_breaker: str, top_n: int) -> DataFrame:
    sort_order = [desc(measure), asc(tie_breaker)]
    rank = row_number().over(Window.orderBy(*sort_order))
    return df.orderBy(*sort_order).limit(top_n).select(rank.alias("place"), "*")


def _with_user_id(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join items to orders to add ``user_id``, which is null for unmatched items."""
    line_items = items.select("order_id", "product_id", "reordered")
    return line_items.join(orders.select("order_id", "user_id"), "order_id", "left")


def _aggregate_reach(purchases: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate item counts, distinct orders and distinct buyers per group.

    Each order has one buyer, so aggregating by order and then by buyer gives exact distinct counts
    while shrinking the data at each step. Two ``count_distinct`` calls in one aggregation would
    triple the rows first.
    """
    return (
        purchases.groupBy(*group_keys, "user_id", "order_id")
        .agg(*reorder_count_aggs())
        .groupBy(*group_keys, "user_id")
        .agg(*reorder_rollup_aggs(), count("order_id").alias("orders"))
        .groupBy(*group_keys)
        .agg(
            *reorder_rollup_aggs(),
            F.sum("orders").alias("distinct_orders"),
            count("user_id").alias("distinct_buyers"),
        )
    )
