"""Compare tables exactly, or by key, fingerprint, row count or value distribution."""

from __future__ import annotations

import sys
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    grouping,
    lit,
    map_from_arrays,
    when,
)

from larder.functions.expressions import (
    literal,
    quoted,
    safe_divide,
    total,
    pass_fail_status,
)
from larder.operators.schema import require_columns, require_tables
from larder.operators.tally import (
    count_rows,
    with_unit_count,
    row_counts,
    union_all,
    union_with_label,
    sum_by_key,
)
from larder.runtime import map_concurrently
from larder.sources.scratch import materialize

RELATIVE_TOLERANCE = 1e-9


def difference(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare two tables as multisets over the columns of ``expected`` and return one summary row.

    ``missing_rows`` and ``unexpected_rows`` count the extra rows on each side, including
    duplicates. The comparison is null-safe and computes both directions in a single shuffle.
    """
    columns = expected.columns
    require_columns(actual, columns)
    counts = sum_by_key(
        columns,
        with_unit_count(expected, columns, "_expected"),
        with_unit_count(actual, columns, "_actual"),
    )
    count_diff = "zeroifnull(_expected) - zeroifnull(_actual)"
    return counts.agg(
        total("least(zeroifnull(_expected), zeroifnull(_actual))").alias("common_rows"),
        total(f"greatest({count_diff}, 0)").alias("missing_rows"),
        total(f"greatest(-({count_diff}), 0)").alias("unexpected_rows"),
    ).selectExpr("*", "missing_rows + unexpected_rows = 0 AS identical")


def diff_tables(
    expected: Mapping[str, DataFrame], actual: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``difference`` between the expected and actual table for each ``dataset``."""
    require_tables(actual, expected)
    return union_with_label(
        "dataset", {name: difference(df, actual[name]) for name, df in expected.items()}
    )


def compare_by_key(
    expected: DataFrame,
    actual: DataFrame,
    key: Sequence[str],
    approx_columns: Collection[str] = (),
) -> DataFrame:
    """Return ``expected_rows``, ``actual_rows`` and ``changed_columns`` per key in either table.

    For keys on both sides, ``changed_columns`` lists the columns of ``expected`` whose values
    differ across the key's rows. Keys and values use null-safe equality, and ``approx_columns`` may
    differ within ``RELATIVE_TOLERANCE``. Changes are detected from each column's min and max, so
    rows with duplicate keys are never compared pairwise.
    """
    require_columns(actual, expected.columns)

    def build_change_expr(name: str) -> str:
        column = quoted(name)
        values_differ = f"min({column}) != max({column})"
        if name in approx_columns:
            scale = f"least(max(abs({column})), {sys.float_info.max}D)"
            values_differ += (
                f" AND max({column}) - min({column}) > {RELATIVE_TOLERANCE} * {scale}"
            )
        return f"if({values_differ} OR count({column}) NOT IN (0, count(*)), {literal(name)}, NULL)"

    change_exprs = (
        build_change_expr(name) for name in expected.columns if name not in key
    )
    changed_columns = (
        f"CAST(array_compact(array({', '.join(change_exprs)})) AS array<string>)"
    )
    sides = {
        "expected": expected,
        "actual": actual.select(*map(quoted, expected.columns)),
    }
    return (
        union_with_label("_side", sides)
        .groupBy(*map(quoted, key))
        .agg(
            *(expr(f"count_if(_side = '{side}') AS {side}_rows") for side in sides),
            expr(f"{changed_columns} AS changed_columns"),
        )
        .withColumn(
            "changed_columns",
            expr("if(least(expected_rows, actual_rows) > 0, changed_columns, array())"),
        )
    )


def count_changes(
    before: DataFrame,
    after: DataFrame,
    key: Sequence[str],
    approx_columns: Collection[str] = (),
) -> DataFrame:
    """Return one row with the counts of inserted, deleted, updated and unchanged keys."""
    is_updated = "size(changed_columns) > 0"
    return compare_by_key(before, after, key, approx_columns).selectExpr(
        "count_if(expected_rows = 0) AS inserted_rows",
        "count_if(actual_rows = 0) AS deleted_rows",
        f"count_if({is_updated}) AS updated_rows",
        f"count_if(least(expected_rows, actual_rows) > 0 AND NOT {is_updated}) AS unchanged_rows",
    )


def fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and a content ``fingerprint``, computed in a single scan.

    Row hashes are summed, so the result ignores row order and partitioning but reflects duplicates.
    Spark's hash skips nulls, so each value is preceded by a null indicator. The fingerprint detects
    accidental changes but does not protect against deliberate tampering.
    """
    hash_inputs = ", ".join(
        f"{name} IS NULL, {name}" for name in map(quoted, df.columns)
    )
    hash_sum = f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28, 0)))"
    return df.selectExpr(
        "count(*) AS row_count",
        f"sha2(concat_ws(':', string(count(*)), string({hash_sum})), 256) AS fingerprint",
    )


def fingerprints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``fingerprint`` of each table, labelled by ``dataset``."""
    return union_with_label(
        "dataset", {name: fingerprint(df) for name, df in tables.items()}
    )


def verify_fingerprints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``fingerprints`` with ``copy_matches``, true if a stored, reordered copy matches."""

    def materialize_reordered_copy(name: str) -> DataFrame:
        sort_key = F.hash(*map(quoted, tables[name].columns))
        return materialize(tables[name].sortWithinPartitions(sort_key), "copy")

    spark = next(iter(tables.values())).sparkSession
    copy_fingerprints = fingerprints(
        map_concurrently(spark, materialize_reordered_copy, tables)
    )
    return (
        fingerprints(tables)
        .join(
            copy_fingerprints.selectExpr("dataset", "fingerprint AS of_copy"), "dataset"
        )
        .selectExpr("* EXCEPT (of_copy)", "fingerprint = of_copy AS copy_matches")
    )


def compare_counts(
    tables: Mapping[str, DataFrame], expected: Mapping[str, int]
) -> DataFrame:
    """Return expected and actual row counts with their difference and a PASS or FAIL status."""
    require_tables(tables, expected)
    baseline = map_from_arrays(lit(list(expected)), lit(list(expected.values())))
    return (
        row_counts({name: tables[name] for name in expected})
        .select(
            "dataset",
            baseline[col("dataset")].cast("long").alias("expected_rows"),
            col("row_count").alias("actual_rows"),
        )
        .withColumn("difference", expr("actual_rows - expected_rows"))
        .withColumn("status", pass_fail_status("difference = 0"))
    )


def measure_drift(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Measure distribution drift in ``actual`` for each column of ``expected``.

    ``distance`` is the total variation distance: the fraction of rows that would have to change for
    the distributions to match, or null if either table is empty. ``new_values`` counts the distinct
    values found only in ``actual``, and ``new_share`` is the fraction of its rows that hold them.
    Null is treated as a regular value.
    """
    columns = expected.columns
    require_columns(actual, columns)
    sides = {"_expected": expected, "_actual": actual}
    side_counts = count_rows(sides)
    quoted_columns = [quoted(name) for name in columns]
    grouping_column = coalesce(
        *(when(grouping(quoted(name)) == 0, name) for name in columns)
    )
    frequencies = (
        union_all(with_unit_count(df, columns, side) for side, df in sides.items())
        .groupingSets([[name] for name in quoted_columns], *quoted_columns)
        .agg(
            grouping_column.alias("_column"),
            *(
                safe_divide(total(side), lit(side_counts[side])).alias(side)
                for side in sides
            ),
            expr("count(_expected) = 0 AS _new"),
        )
    )
    return frequencies.groupBy(col("_column").alias("column_name")).agg(
        expr("sum(abs(_expected - _actual)) / 2 AS distance"),
        expr("count_if(_new) AS new_values"),
        total("if(_new, _actual, 0)").alias("new_share"),
    )
