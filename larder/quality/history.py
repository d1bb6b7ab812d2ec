"""Cross-row audits of user and order history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, unix_micros

from larder.datasets import ORDERS
from larder.operators.joins import lookup_join, semi_join
from larder.operators.rules import IS_VALID, split
from larder.operators.sequences import MINUTE_IN_MICROSECONDS, with_min_following
from larder.quality.standards import annotate_standard


def find_sequence_anomalies(orders: DataFrame) -> DataFrame:
    """Return users whose order numbers have gaps, are shared by several orders or arrived late.

    An order number is late if it was first ingested after a higher one for the same user.
    """
    order_numbers = (
        orders.filter("order_id >= 1 AND user_id >= 1 AND order_number >= 1")
        .groupBy("user_id", "order_number")
        .agg(
            expr("min(order_id) < max(order_id) AS contested"),
            expr("min(_ingested_at) AS arrival"),
        )
    )
    return (
        with_min_following(
            order_numbers, ["user_id"], "order_number", "arrival", "overtaken_at"
        )
        .groupBy("user_id")
        .agg(
            expr("max(order_number) AS last_number"),
            expr("max(order_number) - count(*) AS missing_numbers"),
            expr("count_if(contested) AS contested_numbers"),
            expr("count_if(arrival > overtaken_at) AS late_numbers"),
        )
        .filter("missing_numbers + contested_numbers + late_numbers > 0")
    )


def find_inconsistent_reorder_flags(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return items whose ``reordered`` flag contradicts the user's purchase history.

    Only orders whose rows agree on a single user and order number can be sequenced and checked.
    """
    consistent_orders = (
        orders.groupBy("order_id")
        .agg(_single_value_or_null("user_id"), _single_value_or_null("order_number"))
        .dropna()
    )
    items_with_product = items.select("order_id", "product_id", "reordered").dropna(
        subset="product_id"
    )
    purchases = lookup_join(
        items_with_product, consistent_orders, ["order_id"], "inner"
    )
    # Three aggregates identify the few histories with a wrong flag, so only those are joined back.
    inconsistent_histories = (
        purchases.groupBy("user_id", "product_id")
        .agg(
            expr("min(order_number) AS first_number"),
            expr("min(if(reordered = 1, order_number, NULL)) AS first_flagged"),
            expr("max(if(reordered = 0, order_number, NULL)) AS last_unflagged"),
        )
        .filter("first_flagged = first_number OR last_unflagged > first_number")
    )
    return (
        lookup_join(
            purchases, inconsistent_histories, ["user_id", "product_id"], "inner"
        )
        .withColumn("expected_reordered", expr("int(order_number > first_number)"))
        .filter("reordered = 1 - expected_reordered")
        .select(
            "order_id", "product_id", "user_id", "order_number", "expected_reordered"
        )
        .distinct()
    )


def get_correction_status(orders: DataFrame) -> DataFrame:
    """Report, for each invalid order row, whether a later load has a valid row for that order.

    ``outcome`` is CORRECTED (with the timestamp of the first such load), OPEN, or NO_KEY if the
    row has no valid order id.
    """
    annotated_df = annotate_standard(orders, ORDERS.name)
    invalid_df = split(annotated_df).invalid.select(
        "order_id", "_batch_id", "_ingested_at"
    )
    load_history = (
        semi_join(annotated_df.filter("order_id >= 1"), invalid_df, ["order_id"])
        .groupBy("order_id", "_ingested_at")
        .agg(expr(f"min(if({IS_VALID}, _ingested_at, NULL)) AS valid_at"))
        .withColumn("moment", unix_micros("_ingested_at"))
    )
    corrections = with_min_following(
        load_history,
        ["order_id"],
        "moment",
        "valid_at",
        "corrected_at",
        MINUTE_IN_MICROSECONDS,
    )
    return lookup_join(
        invalid_df, corrections, ["order_id", "_ingested_at"]
    ).selectExpr(
        *invalid_df.columns,
        """CASE WHEN corrected_at IS NOT NULL THEN 'CORRECTED'
                WHEN order_id >= 1 THEN 'OPEN'
                ELSE 'NO_KEY' END AS outcome""",
        "corrected_at",
    )


def _single_value_or_null(name: str) -> Column:
    """Aggregate a column to the value shared by every row in the group, or null otherwise."""
    has_single_value = f"count({name}) = count(*) AND min({name}) = max({name})"
    return expr(f"if({has_single_value}, min({name}), NULL) AS {name}")
