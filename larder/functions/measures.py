"""Reorder measures shared across reports.

Groups are rolled up by summing both counts before dividing. Averaging rates would give a user
with one item the same weight as a user with a thousand.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from larder.functions.expressions import safe_divide

REORDER_COUNT_COLUMNS = ("occurrences", "reordered_items")


def reorder_count_aggs() -> list[Column]:
    """Return aggregate expressions that count all items and reordered items."""
    return [
        expr("count(*) AS occurrences"),
        expr("count_if(reordered = 1) AS reordered_items"),
    ]


def reorder_rollup_aggs() -> list[Column]:
    """Return aggregate expressions that roll up ``reorder_count_aggs`` to a coarser grain."""
    return [F.sum(name).alias(name) for name in REORDER_COUNT_COLUMNS]


def reorder_rate() -> Column:
    return safe_divide("reordered_items", "occurrences").alias("reorder_rate")
