"""Measure the impact of building Gold from an unvalidated delivery.

Joining duplicate items to duplicate orders would produce a Cartesian product per key. These
reports multiply per-key counts instead, which measures the fan-out without running that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.datasets import ITEM_SETS, PRODUCTS, Delivery
from larder.functions.expressions import explode_records, total, pass_fail_status
from larder.marts.model import IS_ELIGIBLE, IS_TEST
from larder.operators.joins import lookup_join
from larder.operators.tally import with_unit_count, union_with_label, sum_by_key
from larder.quality.findings import flag_missing_categories


def measure_join_impact(delivery: Delivery) -> DataFrame:
    """Count the product and item rows that inner joins to their parents would drop or duplicate.

    Dropped and duplicated rows are reported separately, as they can cancel out in the row count.
    """
    products = flag_missing_categories(
        delivery.products, delivery.aisles, delivery.departments
    )
    matches_sql = "if(missing_aisle OR missing_department, 0, 1) AS matches"
    summaries = {
        PRODUCTS.name: _summarize_join_cardinality(
            products.selectExpr("1 AS rows", matches_sql)
        )
    }
    for item_set, dataset in ITEM_SETS.items():
        orders = delivery.orders.filter(
            f"eval_set = '{item_set}' AND order_id IS NOT NULL"
        )
        items = delivery[dataset.name]
        counts_by_order = sum_by_key(
            ["order_id"],
            items.selectExpr("order_id", "1 AS rows", "int(reordered = 1) AS reorders"),
            with_unit_count(orders, ["order_id"], "matches"),
        ).fillna(0, "matches")
        summaries[dataset.name] = _summarize_join_cardinality(
            counts_by_order,
            source_reordered="reorders",
            target_reordered="reorders * matches",
        )
    return union_with_label("dataset", summaries).withColumn(
        "status", pass_fail_status("lost_records = 0 AND multiplied_records = 0")
    )


def count_domain_violations(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count the item, order and user facts that would fail the range checks on the Gold outputs."""
    basket_counts = items.groupBy("order_id").agg(
        F.expr("count(*) AS items"),
        F.expr("sum(reordered) AS reorders"),
        F.expr(
            "count_if(reordered IN (0, 1) AND add_to_cart_order >= 1) AS sound_items"
        ),
    )
    has_valid_counts = f"if({IS_TEST}, items IS NULL, reorders BETWEEN 0 AND items)"
    user_counts = (
        lookup_join(orders, basket_counts, ["order_id"])
        .groupBy("user_id", "eval_set")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr(f"count_if({has_valid_counts}) AS sound_orders"),
            *(F.sum(name).alias(name) for name in ("items", "reorders", "sound_items")),
        )
    )
    # SQL evaluated per user fact: (whether the check applies, rows checked, rows passed).
    checks = {
        "item_domain": ("true", "items", f"if({IS_ELIGIBLE}, sound_items, 0)"),
        "eligible_basket": (IS_ELIGIBLE, "orders", "sound_orders"),
        "eligible_user": (IS_ELIGIBLE, "1", f"if({has_valid_counts}, 1, 0)"),
        "test_basket": (IS_TEST, "orders", "sound_orders"),
        "test_user": (IS_TEST, "1", f"if({has_valid_counts}, 1, 0)"),
    }
    return user_counts.select(
        explode_records(
            {
                "check_name": name,
                "checked_rows": total(f"if({condition}, {checked_count}, 0)"),
                "failed_rows": total(
                    f"if({condition}, {checked_count} - {passed_count}, 0)"
                ),
            }
            for name, (condition, checked_count, passed_count) in checks.items()
        )
    )


def _summarize_join_cardinality(
    counts_df: DataFrame, **extra_metrics: str
) -> DataFrame:
    """Sum join metrics over groups of ``rows`` source rows that each have ``matches`` parents."""
    metrics = {
        "source_rows": "rows",
        "target_rows": "rows * matches",
        "lost_records": "if(matches = 0, rows, 0)",
        "multiplied_records": "rows * greatest(matches - 1, 0)",
        **extra_metrics,
    }
    return counts_df.agg(*(total(expr).alias(name) for name, expr in metrics.items()))
