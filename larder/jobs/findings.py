"""Jobs that list individual data quality violations in the incoming delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.quality import findings, history
from larder.sources.inputs import incoming, standing


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List null and duplicate keys, distinguishing exact duplicates from conflicting versions."""
    return findings.find_invalid_delivery_keys(incoming(spark, folder))


def catalog_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """List incoming products that reference a missing aisle or department."""
    delivery = incoming(spark, folder)
    return findings.find_orphan_products(
        delivery.products, delivery.aisles, delivery.departments
    )


def order_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List orders that would block Gold: null or duplicate ID, null user or unknown eval set."""
    return findings.find_invalid_orders(incoming(spark, folder).orders)


def item_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List items that would block Gold: no order in their eval set, or a flag other than 0 or 1."""
    delivery = incoming(spark, folder)
    return findings.find_invalid_items(delivery.order_items, delivery.orders)


def orders_missing_basket(spark: SparkSession, folder: str) -> DataFrame:
    """List prior and train orders with no items, so they are not mistaken for empty baskets."""
    delivery = incoming(spark, folder)
    return findings.find_orders_without_items(
        delivery.orders, delivery.order_items
    ).select("order_id", "user_id", "eval_set", "order_number")


def cart_position_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List baskets with gaps or duplicates in their cart positions.

    These baskets pass the quality gate, but their size in Gold would be wrong.
    """
    return findings.find_incomplete_baskets(incoming(spark, folder).order_items)


def uncovered_item_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List items' unmatched product and order keys, and whether the standing delivery has them."""
    return findings.find_missing_parent_keys(
        incoming(spark, folder), standing(spark, folder)
    )


def order_sequence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List users whose order numbers have gaps, have duplicates or were loaded out of order."""
    return history.find_sequence_anomalies(incoming(spark, folder).orders)


def reorder_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List first purchases flagged as reorders and repeat purchases missing the flag."""
    delivery = incoming(spark, folder)
    return history.find_inconsistent_reorder_flags(
        delivery.order_items, delivery.orders
    )


def quarantine_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and when a later load corrected each invalid order row."""
    return history.get_correction_status(incoming(spark, folder).orders)
