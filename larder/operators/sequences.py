"""Ordered computations within groups that may be too large for a single task.

A window function sends an entire group to one task. These operators split each group into
contiguous blocks of bounded size, process the blocks in parallel, and run the group-level window
over just one summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    last,
    least,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from larder.operators.joins import lookup_join
from larder.sources.scratch import materialize

BLOCK_WIDTH = 1 << 16

# Block width for positions that are microsecond timestamps.
MINUTE_IN_MICROSECONDS = 60_000_000


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order_by``. Without keys, number globally.

    Keys must not be null. The blocks are range partitions, so they are balanced regardless of the
    value distribution.
    """
    # Range boundaries are sampled, so materialize the partitioned rows before reading them twice.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_piece": spark_partition_id(), "_slot": monotonically_increasing_id()}
        ),
        "numbered",
    )
    running_count = F.sum("rows").over(Window.partitionBy(*keys).orderBy("_piece"))
    offsets = (
        partitioned.groupBy(*keys, "_piece")
        .agg(count("*").alias("rows"), F.max("_slot").alias("last_slot"))
        .select(*keys, "_piece", (running_count - col("last_slot")).alias("_shift"))
    )
    return lookup_join(partitioned, offsets, [*keys, "_piece"], "inner").select(
        *df.columns, expr("_slot + _shift").alias(output_col)
    )


def with_min_following(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Add ``output_col``: the minimum ``value_col`` at any later position in the group, or null.

    Keys must not be null. Positions must be integers that are unique within a group, so a block
    has at most ``block_width`` rows.
    """
    block_keys = [*keys, "_block"]
    blocks = df.withColumn("_block", _block_start(position_col, block_width))

    def min_following(partition_by: Sequence[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(desc(order_by))
        return F.min(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    later_block_mins = (
        blocks.groupBy(*block_keys)
        .agg(F.min(value_col).alias(value_col))
        .select(*block_keys, min_following(keys, "_block").alias("_beyond"))
        .filter("_beyond IS NOT NULL")
    )
    within_block_mins = blocks.withColumn(
        "_within", min_following(block_keys, position_col)
    )
    return within_block_mins.join(later_block_mins, block_keys, "left").select(
        *df.columns, least("_within", "_beyond").alias(output_col)
    )


def summarize_streaks(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    sums: Sequence[str] = (),
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Compute ``rows``, ``first`` and ``last`` position, ``longest_streak`` and ``sums`` per group.

    Positions must be integers that are unique within a group; a streak is a run of consecutive
    positions. Position minus rank is constant within a run and identifies it (gaps and islands).
    """
    block_keys = [*keys, "_block"]
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    rank = row_number().over(Window.partitionBy(*block_keys).orderBy(position_col))
    runs = (
        df.withColumn("_block", _block_start(position_col, block_width))
        .withColumn("_run", col(position_col).cast("long") - rank)
        .groupBy(*block_keys, "_run")
        .agg(
            F.min(position_col).alias("_from"),
            F.max(position_col).alias("_to"),
            *sum_exprs,
        )
    )
    blocks = runs.groupBy(*block_keys).agg(
        expr("sum(_to - _from + 1) AS rows"),
        expr("max(_to - _from + 1) AS longest"),
        expr("min(_from) AS first"),
        expr("min(_to) AS head_end"),
        expr("max(_from) AS tail_start"),
        expr("max(_to) AS last"),
        *sum_exprs,
    )

    # A block's first run continues the previous block's last run if they are adjacent. The merged
    # run starts in the nearest preceding block that is not itself just a continuation.
    block_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    new_run_start = expr("if(continues AND tail_start = first, NULL, tail_start)")
    return (
        blocks.withColumn(
            "continues", col("first") == lag("last").over(block_window) + 1
        )
        .withColumn(
            "began", last(new_run_start, ignorenulls=True).over(preceding_blocks)
        )
        .withColumn("carried", expr("if(continues, head_end - began + 1, 0)"))
        .groupBy(*keys)
        .agg(
            expr("sum(rows) AS rows"),
            expr("min(first) AS first"),
            expr("max(last) AS last"),
            expr("max(greatest(longest, carried)) AS longest_streak"),
            *sum_exprs,
        )
    )


def _block_start(position_col: str, width: int) -> Column:
    return expr(f"bigint({position_col}) - pmod({position_col}, {width})")
