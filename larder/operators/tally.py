"""Helpers that combine tables with unions and aggregations instead of joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.functions.expressions import literal, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` with the name of each row's source."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {quoted(label_col)}", "*")
        for name, df in dfs.items()
    )


def with_unit_count(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Select the keys and a ``count_col`` of 1, which ``sum_by_key`` aggregates into a row count."""
    return df.selectExpr(*map(quoted, keys), f"1 AS {quoted(count_col)}")


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every non-key column, returning one row per key.

    A sum is null if no input has a value for it, and null keys form their own group. This replaces
    a full outer join of per-key aggregates with a single shuffle. Each task emits at most one row
    per key, so hot or duplicate keys cause neither skew nor fan-out.
    """
    combined = union_all(dfs)
    measures = [quoted(name) for name in combined.columns if name not in keys]
    return combined.groupBy(*map(quoted, keys)).agg(
        *(expr(f"sum({name}) AS {name}") for name in measures)
    )


def row_counts(
    tables: Mapping[str, DataFrame], label_col: str = "dataset"
) -> DataFrame:
    """Return each table's name in ``label_col`` and its ``row_count``, including empty tables."""
    counts = {
        name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()
    }
    return union_with_label(label_col, counts)


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Collect the row count of every table in a single query."""
    return dict(row_counts(tables).collect()) if tables else {}
