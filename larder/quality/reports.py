"""Data quality reports for a delivery, aggregated by dataset, rule, batch and column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import NumericType, StringType, StructField

from larder.functions.expressions import (
    explode_records,
    quoted,
    compute_failure_rate,
    safe_divide,
    total,
)
from larder.operators.checks import RowCheck, run_checks
from larder.operators.gate import MAX_ERROR_RATE
from larder.operators.rules import IS_INVALID, summarize
from larder.operators.tally import union_with_label, sum_by_key
from larder.quality.standards import RULES, annotate_all, annotate_standard


def summarize_datasets(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return valid, invalid and warning counts and the error rate per dataset, even if empty."""
    annotated_tables = annotate_all(tables)
    return union_with_label(
        "dataset", {name: summarize(df) for name, df in annotated_tables.items()}
    )


def count_rule_failures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that fail each standard rule, using one scan per dataset."""
    checks = [RowCheck.of(rule) for name in tables for rule in RULES[name]]
    return run_checks(tables, checks).selectExpr(
        "dataset", "check_name AS rule_name", "failed_rows", "failure_rate"
    )


def compute_error_rate_trend(
    tables: Mapping[str, DataFrame], max_error_rate: float = MAX_ERROR_RATE
) -> DataFrame:
    """Compute the per-batch and cumulative error rates of each dataset."""
    batch_summaries = {
        name: summarize(df, "_batch_id", loaded_at=F.min("_ingested_at"))
        for name, df in annotate_all(tables).items()
    }
    running_window = Window.partitionBy("dataset").orderBy("loaded_at")
    running_error_rate = compute_failure_rate(
        F.sum("invalid_rows").over(running_window),
        F.sum("total_rows").over(running_window),
    )
    return union_with_label("dataset", batch_summaries).select(
        "dataset",
        "_batch_id",
        "loaded_at",
        "total_rows",
        "invalid_rows",
        "error_rate",
        (col("error_rate") > max_error_rate).alias("over_limit"),
        running_error_rate.alias("running_error_rate"),
    )


def estimate_error_rates(
    tables: Mapping[str, DataFrame], fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Return each dataset's exact row count and its error rate in a random sample.

    Sampling is applied directly to the scan, so a retried task samples the same rows.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The sampling fraction must be above 0 and at most 1, got {fraction}"
        )

    def estimate_dataset(name: str) -> DataFrame:
        sample_df = annotate_standard(tables[name].sample(float(fraction), seed), name)
        counts_df = sum_by_key(
            [],
            tables[name].selectExpr("count(*) AS total_rows"),
            sample_df.selectExpr(
                "count(*) AS sampled_rows", f"count_if({IS_INVALID}) AS invalid"
            ),
        )
        error_rate = safe_divide("invalid", "sampled_rows")
        return counts_df.select(
            "total_rows", "sampled_rows", error_rate.alias("estimated_error_rate")
        )

    return union_with_label(
        "dataset", {name: estimate_dataset(name) for name in tables}
    )


def profile(df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, min and max of every column in one scan.

    Min and max use the length for string columns and ignore NaN for numeric columns.
    """
    quoted_names = [quoted(name) for name in df.columns]
    value_counts = df.groupingSets(
        [[name] for name in quoted_names], *quoted_names
    ).agg(count("*").alias("_rows"))
    # Every row is counted once per column, and a column is non-null only in its own grouping set.
    row_count = (total("_rows") / len(quoted_names)).cast("long")
    return value_counts.select(
        explode_records(
            {
                "column_name": field.name,
                "total_rows": row_count,
                "null_rows": row_count - total(f"nvl2({name}, _rows, 0)"),
                "distinct_values": count(name),
                "min_value": F.min(_magnitude(field)),
                "max_value": F.max(_magnitude(field)),
            }
            for name, field in zip(quoted_names, df.schema)
        )
    )


def profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``profile`` of every table, labelled by ``dataset``."""
    return union_with_label(
        "dataset", {name: profile(df) for name, df in tables.items()}
    )


def _magnitude(field: StructField) -> Column:
    name = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return expr(f"double(length({name}))")
    if isinstance(field.dataType, NumericType):
        return expr(f"nanvl(double({name}), NULL)")
    return expr("double(NULL)")
