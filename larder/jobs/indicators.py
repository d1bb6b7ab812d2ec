"""Business reports over the standing delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import baskets, catalogue, overview, users
from larder.marts.builders import build_fact_orders
from larder.sources.inputs import standing


def global_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row of overall totals, reorder rate and mean basket size."""
    delivery = standing(spark, folder)
    return overview.compute_global_kpis(
        delivery.orders, delivery.order_items, delivery.products
    )


def basket_kpis_by_set(spark: SparkSession, folder: str) -> DataFrame:
    """Compute order count, mean basket size and share of baskets with a reorder per eval set."""
    delivery = standing(spark, folder)
    return overview.compute_basket_kpis_by_set(
        build_fact_orders(delivery.orders, delivery.order_items)
    )


def orders_by_day_and_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of orders by day-of-week code, by hour and by both."""
    return overview.compute_order_time_distribution(standing(spark, folder).orders)


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count known baskets by size, with each size's share and cumulative share."""
    return overview.compute_basket_size_distribution(
        standing(spark, folder).order_items
    )


def reorder_rate_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the reorder rate by cart position, by order number and by days since prior order."""
    delivery = standing(spark, folder)
    return overview.compute_reorder_curves(delivery.order_items, delivery.orders)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten products by order count."""
    delivery = standing(spark, folder)
    return catalogue.get_top_products(delivery.order_items, delivery.products)


def top_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten departments by items sold."""
    delivery = standing(spark, folder)
    return catalogue.get_top_departments(
        delivery.order_items, delivery.products, delivery.departments
    )


def top_products_per_aisle(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the three best sellers in each aisle, with their share of the aisle's sales."""
    delivery = standing(spark, folder)
    return catalogue.get_top_products_by_aisle(delivery.order_items, delivery.products)


def product_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Compute item, order and buyer counts and the reorder rate for each product."""
    delivery = standing(spark, folder)
    return catalogue.compute_reach_by_product(
        delivery.order_items, delivery.orders, delivery.products
    )


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up items, reorder rate, orders and buyers by aisle, by department and overall."""
    delivery = standing(spark, folder)
    return catalogue.compute_reach_by_category(
        delivery.order_items,
        delivery.orders,
        delivery.products,
        delivery.aisles,
        delivery.departments,
    )


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of products purchased at least once in each department and aisle."""
    delivery = standing(spark, folder)
    return catalogue.compute_catalog_coverage(
        delivery.order_items, delivery.products, delivery.aisles, delivery.departments
    )


def user_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of prior orders, product variety and reorder rate across users."""
    delivery = standing(spark, folder)
    return users.compute_user_distributions(delivery.orders, delivery.prior)


def weighted_reorder_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the item-weighted reorder rate with the unweighted mean of per-user rates."""
    delivery = standing(spark, folder)
    return users.compute_reorder_rates_by_scope(delivery.order_items, delivery.orders)


def user_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute purchase frequency, recency and longest streak for each user-product pair."""
    delivery = standing(spark, folder)
    return users.build_user_product_history(delivery.orders, delivery.prior)


def product_pair_rules(spark: SparkSession, folder: str) -> DataFrame:
    """List the product pairs in at least 20 baskets with their support, confidences and lift."""
    return baskets.compute_pair_rules(standing(spark, folder).order_items)


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """List itemsets of any size that appear in at least 20 baskets with at least 0.2% support."""
    return baskets.find_frequent_itemsets(standing(spark, folder).order_items)


def product_affinity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster sold products into groups connected by strong co-purchase links."""
    return baskets.find_affinity_groups(standing(spark, folder).order_items)
