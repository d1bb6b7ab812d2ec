"""Top-level order and basket KPIs.

Rates are always a ratio of sums, never a mean of rates, and an unknown basket is never counted
as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from larder.functions.expressions import explode_records, safe_divide
from larder.functions.measures import (
    reorder_count_aggs,
    reorder_rate,
    reorder_rollup_aggs,
)
from larder.marts.model import IS_ELIGIBLE
from larder.operators.tally import sum_by_key

REORDER_FACTORS = ("add_to_cart_order", "order_number", "days_since_prior_order")


def compute_global_kpis(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row with exact counts, the overall reorder rate and the mean basket size."""
    return sum_by_key(
        [],
        orders.selectExpr(
            "count(*) AS orders",
            "count(DISTINCT user_id) AS users",
            f"count_if({IS_ELIGIBLE}) AS eligible_orders",
        ),
        items.selectExpr(
            "count(*) AS items", "count_if(reordered = 1) AS reordered_items"
        ),
        products.selectExpr("count(*) AS products"),
    ).select(
        "orders",
        "items",
        "users",
        "products",
        "reordered_items",
        "eligible_orders",
        safe_divide("reordered_items", "items").alias("global_reorder_rate"),
        safe_divide("items", "eligible_orders").alias("avg_items_per_eligible_order"),
    )


def compute_basket_kpis_by_set(order_facts: DataFrame) -> DataFrame:
    """Compute order count, mean basket size and share of baskets with a reorder per eval set."""
    return (
        order_facts.groupBy("eval_set")
        .agg(
            expr("count(*) AS orders"),
            expr("count(item_count) AS orders_with_items"),
            expr("sum(item_count) AS total_items"),
            expr("sum(int(has_reordered_item)) AS orders_with_reorder"),
        )
        .withColumns(
            {
                "avg_items_per_eligible_order": safe_divide(
                    "total_items", "orders_with_items"
                ),
                "share_with_reorder": safe_divide(
                    "orders_with_reorder", "orders_with_items"
                ),
            }
        )
    )


def compute_order_time_distribution(orders: DataFrame) -> DataFrame:
    """Compute order counts and shares by day-of-week code, by hour and by both."""
    day, hour = "order_dow", "order_hour_of_day"
    grain = f"""CASE WHEN grouping({hour}) = 1 THEN 'day'
                     WHEN grouping({day}) = 1 THEN 'hour' ELSE 'day_hour' END"""
    return (
        orders.groupBy(day, hour)
        .count()
        .groupingSets([[day], [hour], [day, hour]], day, hour)
        .agg(expr(grain).alias("grain"), F.sum("count").alias("orders"))
        .selectExpr(
            "grain",
            day,
            hour,
            "orders",
            "orders / sum(orders) OVER (PARTITION BY grain) AS share",
        )
    )


def compute_basket_size_distribution(items: DataFrame) -> DataFrame:
    """Compute a histogram of basket sizes with each size's share and cumulative share."""
    histogram = (
        items.groupBy("order_id")
        .agg(count("*").alias("item_count"))
        .groupBy("item_count")
        .agg(count("*").alias("orders"))
    )
    # Unpartitioned windows are safe: one row per size, and n items give fewer than sqrt(2n) sizes.
    cumulative_window = Window.orderBy("item_count")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_baskets = F.sum("orders").over(full_window)
    return histogram.withColumns(
        {
            "share": col("orders") / total_baskets,
            "cumulative_share": F.sum("orders").over(cumulative_window) / total_baskets,
        }
    )


def compute_reorder_curves(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the reorder rate by cart position, order number and days since the prior order.

    First orders have no prior order and form a separate group with a null ``factor_value``.
    """
    order_items = items.select("order_id", "add_to_cart_order", "reordered").join(
        orders.select("order_id", "order_number", "days_since_prior_order"), "order_id"
    )
    factor_values = explode_records(
        {"factor": name, "factor_value": col(name).cast("double")}
        for name in REORDER_FACTORS
    )
    return (
        order_items.groupBy(*REORDER_FACTORS)
        .agg(*reorder_count_aggs())
        .select(factor_values, "occurrences", "reordered_items")
        .groupBy("factor", "factor_value")
        .agg(*reorder_rollup_aggs())
        .select("*", reorder_rate())
    )
