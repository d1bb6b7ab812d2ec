"""User purchase behavior: distributions, weighted rollups and per-product histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from larder.functions.expressions import explode_records, safe_divide, total
from larder.functions.measures import reorder_count_aggs
from larder.operators.joins import lookup_join
from larder.operators.sequences import number_rows, summarize_streaks
from larder.operators.tally import with_unit_count, sum_by_key

SCOPE_FILTERS = {
    "prior": "item_set = 'prior'",
    "train": "item_set = 'train'",
    "all": "true",
}


def join_items_to_orders(
    items: DataFrame, orders: DataFrame, *extra_columns: str
) -> DataFrame:
    """Inner join items to orders, adding the order's ``user_id`` and any ``extra_columns``."""
    columns = ["user_id", *extra_columns]
    return lookup_join(
        items.drop(*columns), orders.select("order_id", *columns), ["order_id"], "inner"
    )


def compute_user_distributions(orders: DataFrame, prior_items: DataFrame) -> DataFrame:
    """Compute user distributions by prior order count, distinct products and reorder rate."""
    prior_orders = orders.filter("eval_set = 'prior'")
    purchases = join_items_to_orders(prior_items, prior_orders)
    user_product_counts = purchases.groupBy("user_id", "product_id").agg(
        *reorder_count_aggs()
    )
    user_totals = sum_by_key(
        ["user_id"],
        with_unit_count(prior_orders, ["user_id"], "orders_observed"),
        user_product_counts.selectExpr(
            "* EXCEPT (product_id)", "1 AS distinct_products"
        ),
    )
    return (
        user_totals.selectExpr(
            "orders_observed",
            "distinct_products",
            "10 * reordered_items DIV occurrences AS reorder_rate_tenths",
        )
        .unpivot([], None, "measure", "measure_value")
        .dropna()
        .groupBy("measure", "measure_value")
        .agg(count("*").alias("users"))
        .selectExpr("*", "users / sum(users) OVER (PARTITION BY measure) AS share")
    )


def compute_reorder_rates_by_scope(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute item-weighted and mean per-user reorder rates for prior, train and all items.

    The two answer different questions: users who reordered 1 of 4 and 1 of 1 items give a weighted
    rate of 0.4 and a mean rate of 0.625.
    """
    # Each row aggregates either a user or a product; the other key is null.
    grouped_counts = (
        join_items_to_orders(items, orders)
        .groupingSets([["user_id"], ["product_id"]], "user_id", "product_id")
        .agg(
            *(
                expr(f"count_if({predicate}) AS {scope}_items")
                for scope, predicate in SCOPE_FILTERS.items()
            ),
            *(
                expr(f"count_if({predicate} AND reordered = 1) AS {scope}_reorders")
                for scope, predicate in SCOPE_FILTERS.items()
            ),
        )
    )

    def build_scope_metrics(scope: str) -> dict:
        item_count, reorder_count = (
            f"nvl2(user_id, {scope}_{name}, 0)" for name in ("items", "reorders")
        )
        return {
            "scope": scope,
            "users": expr(f"count(if({scope}_items > 0, user_id, NULL))"),
            "distinct_products": expr(
                f"count(if({scope}_items > 0, product_id, NULL))"
            ),
            "total_items": total(item_count),
            "reordered_items": total(reorder_count),
            "weighted_rate": safe_divide(total(reorder_count), total(item_count)),
            "mean_user_rate": avg(safe_divide(reorder_count, item_count)),
        }

    return grouped_counts.select(
        explode_records(map(build_scope_metrics, SCOPE_FILTERS))
    )


def build_user_product_history(orders: DataFrame, prior_items: DataFrame) -> DataFrame:
    """Compute purchase frequency, recency and longest streak per user and product.

    Each user's prior orders are renumbered to handle gaps and ties in ``order_number``. No step
    sends all of a user's orders to one task, since a wholesale account can heavily skew the table.
    """
    prior_orders = orders.filter("eval_set = 'prior'").select(
        "user_id", "order_number", "order_id"
    )
    numbered_orders = number_rows(
        prior_orders, ["user_id"], ["order_number", "order_id"], "visit"
    )
    purchase_stats = summarize_streaks(
        join_items_to_orders(prior_items, numbered_orders, "visit"),
        ["user_id", "product_id"],
        "visit",
        sums=["add_to_cart_order"],
    )
    order_counts = prior_orders.groupBy("user_id").agg(count("*").alias("visits"))
    return lookup_join(purchase_stats, order_counts, ["user_id"], "inner").selectExpr(
        "user_id",
        "product_id",
        "rows AS times_bought",
        "first AS first_order",
        "last AS last_order",
        "visits - last AS orders_since_last",
        "rows / visits AS order_share",
        "longest_streak",
        "add_to_cart_order / rows AS avg_cart_position",
    )
