"""Aggregations based on bounded-size sketches, for when exact queries would shuffle too much."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from larder.analytics.users import join_items_to_orders
from larder.functions.expressions import explode_records, quoted
from larder.operators.tally import union_with_label

# 2^13 registers: at most 8 KB per sketch, for a standard error of about 1.2%.
SKETCH_BITS = 13

PERCENTILES = (25, 50, 75, 90, 99)

# The maximum rank error is the value count divided by this accuracy.
QUANTILE_ACCURACY = 10_000

HASH_BUCKETS = 4096


def buyer_sketches(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per product and ``item_set``."""
    return (
        join_items_to_orders(items, orders)
        .groupBy("product_id", "item_set")
        .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("buyers"))
    )


def distinct_buyers(sketches: DataFrame, products: DataFrame) -> DataFrame:
    """Merge ``buyer_sketches`` to estimate distinct buyers by product, department and overall."""
    levels = {"product": "product_id", "department": "department_id", "all": "0L"}
    groups = explode_records(
        {"level": level, "group_id": expr(key)} for level, key in levels.items()
    )
    return (
        sketches.join(products.select("product_id", "department_id"), "product_id")
        .select(groups, "buyers")
        .groupBy("level", "group_id")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"))
    )


def compute_quantiles(
    df: DataFrame, column: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate a column's percentiles, returning one row per percentile.

    Nulls and NaNs are ignored. The result is empty if no values remain.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        df.selectExpr(f"double({quoted(column)}) AS value")
        .dropna()
        .agg(
            F.count("*").alias("value_count"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("percentile", lit(list(percentiles)))
        .select("value_count", inline(arrays_zip("percentile", "estimate")))
        .select("percentile", "value_count", "estimate")
    )


def compute_behavior_quantiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Apply ``compute_quantiles`` to basket size, days between orders and orders per user."""
    measures = {
        "basket_size": compute_quantiles(items.groupBy("order_id").count(), "count"),
        "order_interval": compute_quantiles(orders, "days_since_prior_order"),
        "user_orders": compute_quantiles(orders.groupBy("user_id").count(), "count"),
    }
    return union_with_label("measure", measures)


def find_heavy_hitters(
    df: DataFrame, column: str, inverse_support: int = 100
) -> DataFrame:
    """Find values that make up at least ``1 / inverse_support`` of a column's non-null rows.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter must fall in a
    heavy bucket, so the second pass counts only values in those buckets and most keys are never
    shuffled (Fang et al., "Computing Iceberg Queries Efficiently", 1998).
    """
    values = df.selectExpr(f"{quoted(column)} AS key_value").filter(
        "key_value IS NOT NULL"
    )
    bucket = pmod(xxhash64("key_value"), lit(HASH_BUCKETS))
    bucket_counts = dict(values.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    heavy_buckets = [
        index
        for index, count in bucket_counts.items()
        if count * inverse_support >= total_rows
    ]
    return (
        values.filter(bucket.isin(heavy_buckets))
        .groupBy("key_value")
        .agg(F.count("*").alias("approx_rows"))
        .filter(col("approx_rows") * inverse_support >= total_rows)
    )
