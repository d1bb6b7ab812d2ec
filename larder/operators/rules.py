"""Row-level data quality rules: SQL conditions that every row of a dataset is expected to meet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from larder.functions.expressions import literal, compute_failure_rate
from larder.operators.schema import require_columns
from larder.runtime import utc_now

QUALITY_COLUMNS = (
    "_dq_failed_rules",
    "_dq_error_count",
    "_dq_warning_count",
    "_dq_checked_at",
)

# Predicates on annotated rows. A row with only warnings is still valid.
IS_VALID = "_dq_error_count = 0"
IS_INVALID = "_dq_error_count > 0"


class Severity(StrEnum):
    ERROR = "ERROR"
    WARNING = "WARNING"


@dataclass(frozen=True)
class Rule:
    """A row-level Spark SQL ``condition``. A row fails if it evaluates to false or null."""

    name: str
    dataset: str
    description: str
    condition: str
    severity: Severity = Severity.ERROR

    def __post_init__(self) -> None:
        blank_fields = [
            name for name, value in vars(self).items() if not (value and value.strip())
        ]
        if blank_fields:
            raise ValueError(f"A rule cannot have a blank {' or '.join(blank_fields)}")
        Severity(self.severity)


class ValidationSplit(NamedTuple):
    valid: DataFrame
    invalid: DataFrame


def annotate(
    df: DataFrame,
    dataset: str,
    rules: Sequence[Rule],
    checked_at: datetime | None = None,
) -> DataFrame:
    """Append the four data quality columns, preserving all input rows and columns.

    ``_dq_failed_rules`` lists the failed rules in the order given, and two columns count them by
    severity. This is a plain projection, so it also works on streaming DataFrames.
    """
    _validate_rule_set(dataset, rules)
    require_columns(df, reserved=QUALITY_COLUMNS)
    results_sql = ", ".join(
        f"if({rule.condition}\n, '', {literal(rule.name)})" for rule in rules
    )
    return df.selectExpr(
        "*",
        # Unlike filter and array_compact, array_remove supports whole-stage codegen.
        f"array_remove(array({results_sql}), '') AS _dq_failed_rules",
        f"{_failure_count_sql(rules, Severity.ERROR)} AS _dq_error_count",
        f"{_failure_count_sql(rules, Severity.WARNING)} AS _dq_warning_count",
    ).withColumn("_dq_checked_at", lit(checked_at or utc_now()))


def split(annotated: DataFrame) -> ValidationSplit:
    """Split annotated rows into valid (no errors) and invalid. Each row is in exactly one output."""
    require_columns(annotated, QUALITY_COLUMNS)
    return ValidationSplit(annotated.filter(IS_VALID), annotated.filter(IS_INVALID))


def summarize(
    annotated: DataFrame, *group_by: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Count total, valid, invalid and warning rows per group, or overall if ungrouped.

    ``error_rate`` is the fraction of invalid rows, regardless of how many rules each fails.
    ``checked_at`` is the latest check timestamp, or the current time if there is none.
    ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    invalid_rows = f"count_if({IS_INVALID})"
    return annotated.groupBy(*group_by).agg(
        expr("count(*) AS total_rows"),
        expr(f"count(*) - {invalid_rows} AS valid_rows"),
        expr(f"{invalid_rows} AS invalid_rows"),
        compute_failure_rate(invalid_rows, "count(*)").alias("error_rate"),
        expr("count_if(_dq_warning_count > 0) AS warning_rows"),
        coalesce(F.max("_dq_checked_at"), lit(utc_now())).alias("checked_at"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def _failure_count_sql(rules: Sequence[Rule], severity: Severity) -> str:
    # The newline terminates any trailing SQL comment in the condition.
    terms = [
        f"if({rule.condition}\n, 0, 1)" for rule in rules if rule.severity == severity
    ]
    return " + ".join(terms) or "0"


def _validate_rule_set(dataset: str, rules: Sequence[Rule]) -> None:
    if not rules:
        raise ValueError(f"{dataset} has no rules, so every row would pass unchecked")
    seen = set()
    for rule in rules:
        if rule.dataset != dataset:
            raise ValueError(
                f"Rule {rule.name} is meant for {rule.dataset}, not {dataset}"
            )
        if rule.name in seen:
            raise ValueError(f"Rule name {rule.name} is repeated")
        seen.add(rule.name)
