"""Skew-resistant many-to-one joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.functions.expressions import quoted
from larder.operators.schema import unique_column_name


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has at most one row per join key.

    Spark broadcasts the lookup table if it is below the session's broadcast threshold. Otherwise,
    adaptive query execution (AQE) splits skewed partitions across tasks, but only if no other
    operator shares the join's shuffles. An adjacent aggregation or join on the same key does share
    them, which sends all rows of a hot key to one task. ``greatest(key, key)`` and
    ``least(key, key)`` both equal the key, but the optimizer does not know that. Joining on the
    former and outputting the latter gives the join its own partitioning, so AQE can always split it.

    The trade-off is that filters on the key are not pushed down to the scans. Prefer a plain join
    when no adjacent operator uses the same key.
    """
    key_aliases = {
        key: unique_column_name(df, f"_key_{index}") for index, key in enumerate(keys)
    }
    join_condition = " AND ".join(
        f"greatest({left_key}, {left_key}) = greatest({right_key}, {right_key})"
        for left_key, right_key in zip(map(quoted, keys), key_aliases.values())
    )
    joined = df.join(lookup.withColumnsRenamed(key_aliases), expr(join_condition), how)
    first_key = quoted(keys[0])
    return joined.drop(*key_aliases.values()).withColumn(
        keys[0], expr(f"least({first_key}, {first_key})")
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``other``, which may have duplicates. Null keys never match."""
    return lookup_join(df, _distinct_keys(other, keys), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with no matching key in ``other``, the complement of ``semi_join``."""
    return lookup_join(df, _distinct_keys(other, keys), keys, "left_anti")


def flag_matches(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for rows with a matching key in ``other``."""
    quoted_flag = quoted(flag_col)
    joined = lookup_join(
        df, _distinct_keys(other, keys).selectExpr("*", f"true AS {quoted_flag}"), keys
    )
    return joined.selectExpr(
        f"* EXCEPT ({quoted_flag})", f"{quoted_flag} IS NOT NULL AS {quoted_flag}"
    )


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.selectExpr(*map(quoted, keys)).distinct()
