"""Exact frequent pair and frequent itemset mining over baskets.

The input has one row per ``basket`` and ``item``; duplicate rows are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    row_number,
)

from larder.operators.joins import lookup_join, semi_join, anti_join
from larder.operators.tally import with_unit_count, union_all, sum_by_key
from larder.sources.scratch import IterationCheckpointer, materialize

PAIR_COLUMNS = ["item_a", "item_b"]

# Maximum basket size for direct pair generation. Larger baskets are split into tiles.
TILE_SIZE = 512


def count_baskets_per_item(basket_items: DataFrame) -> DataFrame:
    """Count the distinct ``baskets`` that contain each ``item``."""
    return basket_items.groupBy("item").agg(count_distinct("basket").alias("baskets"))


def find_frequent_pairs(
    basket_items: DataFrame,
    item_counts: DataFrame,
    min_support: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return all pairs ``item_a < item_b`` that co-occur in at least ``min_support`` baskets.

    The result includes the co-occurrence count ``shared``, plus ``baskets_a`` and ``baskets_b``
    from ``item_counts``, the output of ``count_baskets_per_item``. Infrequent items are dropped
    first. Baskets of up to ``tile_size`` items are counted directly, at a bounded cost per item.
    Larger baskets are also counted exactly, but are mostly probed for candidate pairs instead of
    being exploded; see ``_count_pairs_with_prefix_filter``.
    """
    if min_support < 1:
        raise ValueError("min_shared must be at least 1")
    frequent_items = item_counts.filter(col("baskets") >= min_support)
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = basket_sizes.filter(col("size") > tile_size)
    basket_items = semi_join(basket_items, frequent_items, ["item"])
    if large_baskets.isEmpty():
        pair_counts = sum_by_key(PAIR_COLUMNS, _generate_pairs(basket_items))
    else:
        pair_counts = _count_pairs_with_prefix_filter(
            basket_items, large_baskets, min_support, tile_size
        )

    pairs = pair_counts.filter(col("shared") >= min_support)
    for side in "ab":
        side_counts = frequent_items.selectExpr(
            f"item AS item_{side}", f"baskets AS baskets_{side}"
        )
        pairs = lookup_join(pairs, side_counts, [f"item_{side}"], "inner")
    return pairs


def frequent_sets(
    basket_items: DataFrame, item_counts: DataFrame, min_support: int
) -> DataFrame:
    """Return all itemsets (sorted ``items`` arrays) found in at least ``min_support`` ``baskets``.

    Itemsets grow by one item per iteration, with no size limit. For each frequent itemset it
    contains, a basket is projected onto the later items known to extend that itemset's parent, so
    candidates are only generated from frequent subsets (Agarwal et al., "A Tree Projection
    Algorithm for Generation of Frequent Item Sets", 2001). If the threshold is proportional to the
    number of baskets, the number of frequent items, and therefore every array length, does not grow
    with the data. ``item_counts`` is the output of ``count_baskets_per_item``.
    """
    frequent = item_counts.filter(col("baskets") >= min_support)
    itemsets = [frequent.selectExpr("array(item) AS items", "baskets")]
    projected = (
        semi_join(basket_items, frequent, ["item"])
        .groupBy("basket")
        .agg(expr("sort_array(collect_set(item)) AS rest"))
        .selectExpr("slice(rest, 1, 0) AS prefix", "rest", "1L AS weight")
    )
    checkpointer = IterationCheckpointer("tails")
    while True:
        # Shuffle and checkpoint only the rows that survive pruning, aggregating identical rows.
        checkpoint = checkpointer.advance(
            sum_by_key(["prefix", "rest"], projected.filter("size(rest) > 1"))
        )
        extended = checkpoint.selectExpr(
            "*", "posexplode(rest) AS (place, item)"
        ).selectExpr(
            "concat(prefix, array(item)) AS prefix",
            "slice(rest, place + 2, size(rest)) AS rest",
            "weight",
        )
        candidates = extended.selectExpr(
            "prefix", "explode(rest) AS item", "weight AS baskets"
        )
        frequent = materialize(
            sum_by_key(["prefix", "item"], candidates).filter(
                col("baskets") >= min_support
            ),
            "sets",
        )
        if frequent.isEmpty():
            return union_all(itemsets)
        itemsets.append(
            frequent.selectExpr("concat(prefix, array(item)) AS items", "baskets")
        )
        projected = _prune_infrequent_items(extended, frequent)


def _prune_infrequent_items(projected: DataFrame, frequent: DataFrame) -> DataFrame:
    """Filter each ``rest`` array to the items that are ``frequent`` extensions of its ``prefix``.

    At least two such items are needed to form a larger itemset.
    """
    extensions = (
        frequent.groupBy("prefix")
        .agg(expr("sort_array(collect_list(item)) AS extensions"))
        .filter("size(extensions) > 1")
    )
    return lookup_join(
        projected.filter("size(rest) > 1"), extensions, ["prefix"], "inner"
    ).selectExpr("prefix", "array_intersect(extensions, rest) AS rest", "weight")


def _generate_pairs(basket_items: DataFrame) -> DataFrame:
    """Emit each basket's item pairs with ``shared`` set to 1. Baskets must fit in one tile."""
    return (
        basket_items.groupBy("basket")
        .agg(expr("sort_array(collect_set(item)) AS items"))
        .selectExpr("items", "posexplode(items) AS (place, item_a)")
        .selectExpr("item_a", "explode(slice(items, place + 2, size(items))) AS item_b")
        .withColumn("shared", lit(1))
    )


def _count_pairs_with_prefix_filter(
    basket_items: DataFrame, large_baskets: DataFrame, min_support: int, tile_size: int
) -> DataFrame:
    """Compute exact ``shared`` counts for pairs that can reach ``min_support``, by prefix filtering.

    Each item's ``min_support - 1`` largest baskets are held out of candidate generation. A frequent
    pair shares more baskets than that, so it still co-occurs in one that is held out for neither
    item. Only these candidates are looked up in the held-out baskets (Chaudhuri et al., "A
    Primitive Operator for Similarity Joins in Data Cleaning", 2006). A few very large baskets
    therefore generate no pairs at all.
    """
    join_keys = ["basket", "item"]
    large_rows = materialize(
        lookup_join(basket_items, large_baskets, ["basket"], "inner").distinct(),
        "large-baskets",
    )
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    held_out = large_rows.withColumn("rank", row_number().over(largest_first)).filter(
        col("rank") < min_support
    )
    candidates = sum_by_key(
        PAIR_COLUMNS,
        _generate_pairs(anti_join(basket_items, large_rows, ["basket"])),
        _generate_tiled_pairs(anti_join(large_rows, held_out, join_keys), tile_size),
    )
    for side in "ab":
        held_out_by_item = held_out.groupBy(col("item").alias(f"item_{side}")).agg(
            collect_list("basket").alias(f"held_{side}")
        )
        candidates = lookup_join(candidates, held_out_by_item, [f"item_{side}"])
    max_extra = "least(zeroifnull(array_size(held_a)), zeroifnull(array_size(held_b)))"
    candidates = materialize(
        candidates.filter(f"shared + {max_extra} >= {min_support}"), "candidates"
    )

    probes = candidates.selectExpr(
        *PAIR_COLUMNS, "explode(array_union(held_a, held_b)) AS basket"
    )
    for item_col in PAIR_COLUMNS:
        probes = semi_join(
            probes, large_rows.withColumnRenamed("item", item_col), ["basket", item_col]
        )
    return sum_by_key(
        PAIR_COLUMNS,
        candidates.select(*PAIR_COLUMNS, "shared"),
        with_unit_count(probes, PAIR_COLUMNS, "shared"),
    )


def _generate_tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate pairs like ``_generate_pairs``, tiling large baskets to spread them across tasks."""
    buckets = (
        basket_items.withColumn("strips", expr(f"ceil(size / {tile_size})"))
        .groupBy("basket", "strips", expr("pmod(xxhash64(item), strips) AS strip"))
        .agg(collect_list("item").alias("items"))
    )
    left = buckets.selectExpr(
        "basket",
        "strip AS i",
        "explode(sequence(strip, strips - 1)) AS j",
        "items AS these",
    )
    right = buckets.selectExpr(
        "basket", "explode(sequence(0, strip)) AS i", "strip AS j", "items AS those"
    )
    tile_keys = ["basket", "i", "j"]
    return (
        left.join(right.hint("merge"), tile_keys)
        .selectExpr("i = j AS same", "those", "explode(these) AS this")
        .selectExpr("same", "this", "explode(those) AS that")
        .filter("NOT same OR this < that")
        .selectExpr(
            "least(this, that) AS item_a",
            "greatest(this, that) AS item_b",
            "1 AS shared",
        )
    )
