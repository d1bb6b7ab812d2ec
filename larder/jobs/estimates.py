"""Jobs that compute approximate metrics from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import estimates
from larder.operators.tally import union_with_label
from larder.plans.lake import open_lake
from larder.runtime import map_concurrently
from larder.sources.inputs import incoming, standing


def approx_distinct_buyers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per product, per department and overall.

    Unlike exact distinct counts, sketches can be merged. One per product and eval set is written
    to ``buyer_sketches``, so other groupings can be computed without rescanning the items.
    """
    delivery = standing(spark, folder)
    sketch_table = open_lake(spark, output).gold.table("buyer_sketches")
    sketch_table.replace(
        estimates.buyer_sketches(delivery.order_items, delivery.orders)
    )
    return estimates.distinct_buyers(sketch_table.read(), delivery.products)


def approx_behavior_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate five percentiles each of basket size, days between orders and orders per user.

    Wholesale accounts skew the means upward, so percentiles better describe a typical customer.
    """
    delivery = standing(spark, folder)
    return estimates.compute_behavior_quantiles(delivery.orders, delivery.order_items)


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find products with at least 1% of incoming prior items and users with at least 1% of orders.

    A new hot key is often a default value that the producer populated by mistake.
    """
    delivery = incoming(spark, folder)
    dfs_by_key = {"product_id": delivery.prior, "user_id": delivery.orders}
    hot_keys = map_concurrently(
        spark,
        lambda key: estimates.find_heavy_hitters(dfs_by_key[key], key),
        dfs_by_key,
    )
    return union_with_label("key_column", hot_keys)
