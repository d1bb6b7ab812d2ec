"""Quality gate that turns a dataset's quality metrics into a publication decision and reason.

Metrics are rows with ``dataset``, the counts and error rate from ``summarize``, and ``checks``, an
ordered array of check results. The policy is a projection over those rows, so it applies equally to
the six datasets of a delivery and to millions of metric rows submitted by other producers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import datetime
from enum import StrEnum
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    exists,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from larder.functions.expressions import (
    FAIL,
    PASS,
    any_of,
    is_true,
    compute_failure_rate,
)
from larder.operators.checks import Check, CheckType, RowCheck, run_checks
from larder.operators.rules import IS_VALID, Severity
from larder.runtime import utc_now

MAX_ERROR_RATE = 0.01
RATE_TOLERANCE = 1e-9
NO_FAILURES = "no_failures"

COUNT_COLUMNS = ("total_rows", "valid_rows", "invalid_rows", "warning_rows")
SUBMITTED_CHECK_TYPES = (
    CheckType.ROW_RULE,
    CheckType.REFERENTIAL_INTEGRITY,
    CheckType.UNIQUENESS,
)


class GateStatus(StrEnum):
    APPROVED = "APPROVED"
    NEEDS_REVIEW = "NEEDS_REVIEW"
    BLOCKED = "BLOCKED"


@dataclass(frozen=True)
class GateDecision:
    """The gate decision for one dataset, with its supporting metrics and check results.

    The metrics were computed at ``measured_at``, and the decision was made at ``checked_at``.
    """

    dataset: str
    status: str
    reason: str
    total_rows: int = 0
    valid_rows: int = 0
    invalid_rows: int = 0
    error_rate: float = 0.0
    warning_rows: int = 0
    failed_error_checks: int = 0
    failed_warning_checks: int = 0
    checks: list[dict[str, Any]] = field(default_factory=list)
    measured_at: datetime | None = None
    checked_at: datetime = field(default_factory=utc_now)

    @property
    def approved(self) -> bool:
        return GateStatus(self.status) == GateStatus.APPROVED


_DETAIL_FIELDS = ("checks", "measured_at", "checked_at")
DECISION_COLUMNS = tuple(
    f.name for f in fields(GateDecision) if f.name not in _DETAIL_FIELDS
)


def measure(annotated: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Compute quality metrics for each annotated table: its row summary and check results.

    Rows are counted in the same pass as the table's first check to avoid an extra scan.
    """
    first_check_keys = {
        check.dataset: check.sides[0].columns for check in reversed(checks)
    }
    count_checks = [
        RowCheck(name, dataset, condition, by=first_check_keys.get(dataset, ()))
        for dataset in annotated
        for name, condition in (
            ("invalid", IS_VALID),
            ("warned", "_dq_warning_count = 0"),
        )
    ]
    is_requested = f"check_number < {len(checks)}"

    def sum_for_check(column: str, name: str) -> Column:
        return expr(
            f"sum({column}) FILTER (WHERE NOT {is_requested} AND check_name = '{name}')"
        )

    result_sql = """struct(check_number, dataset, check_name, check_type, status, severity,
        failed_rows, total_rows, failure_rate)"""
    total = sum_for_check("total_rows", "invalid")
    invalid = sum_for_check("failed_rows", "invalid")
    return (
        run_checks(annotated, [*checks, *count_checks])
        .groupBy("dataset")
        .agg(
            total.alias("total_rows"),
            (total - invalid).alias("valid_rows"),
            invalid.alias("invalid_rows"),
            compute_failure_rate(invalid, total).alias("error_rate"),
            sum_for_check("failed_rows", "warned").alias("warning_rows"),
            expr(
                f"sort_array(collect_list({result_sql}) FILTER (WHERE {is_requested})) AS checks"
            ),
        )
    )


def with_empty_checks(summaries: DataFrame) -> DataFrame:
    """Add a null ``checks`` column so row summaries, e.g. per time window, can be used as metrics."""
    checks_type = "array<struct<check_name: string, check_type: string, status: string, severity: string>>"
    return summaries.withColumn("checks", lit(None).cast(checks_type))


def evaluate_gate(
    metrics: DataFrame, max_error_rate: float = MAX_ERROR_RATE
) -> DataFrame:
    """Add ``status``, ``reason`` and failed check counts to trusted metrics.

    A dataset is BLOCKED if its error rate is strictly above the threshold or a table-level ERROR
    check fails. Any less severe finding, or an empty dataset, results in NEEDS_REVIEW. Only a
    dataset with no invalid rows can be APPROVED, regardless of the threshold.
    """
    return sweep_thresholds(metrics, [max_error_rate]).drop(
        "max_error_rate", "rate_exceeded"
    )


def validate_thresholds(thresholds: Sequence[float]) -> None:
    if not thresholds or not all(0 <= threshold <= 1 for threshold in thresholds):
        raise ValueError(
            f"Error-rate limits must lie from 0 to 1, got {list(thresholds)}"
        )


def sweep_thresholds(metrics: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Evaluate the gate once per threshold, also adding ``max_error_rate`` and ``rate_exceeded``."""
    validate_thresholds(thresholds)
    per_threshold = metrics.withColumn(
        "checks", expr("coalesce(checks, array())")
    ).select(
        "*",
        explode(lit([float(threshold) for threshold in thresholds])).alias(
            "max_error_rate"
        ),
        expr(f"filter(checks, c -> c.status = '{FAIL}') AS _failed"),
    )
    rate_exceeded = compute_failure_rate("invalid_rows", "total_rows") > col(
        "max_error_rate"
    )
    findings_sql = """concat_ws('; ',
        transform(_failed, c -> concat(c.severity, ': ', coalesce(c.check_name, ''))),
        CASE WHEN rate_exceeded THEN 'error_rate_exceeded'
             WHEN invalid_rows > 0 THEN 'invalid_rows_within_limit' END,
        CASE WHEN warning_rows > 0 THEN 'warning_rows' END,
        CASE WHEN total_rows = 0 THEN 'empty_dataset' END)"""
    errors_sql = f"filter(_failed, c -> c.severity = '{Severity.ERROR}')"
    status_sql = f"""CASE
        WHEN rate_exceeded OR exists(_errors, c -> c.check_type != '{CheckType.ROW_RULE}')
            THEN '{GateStatus.BLOCKED}'
        WHEN _findings != '' THEN '{GateStatus.NEEDS_REVIEW}'
        ELSE '{GateStatus.APPROVED}' END"""
    return (
        per_threshold.withColumn("rate_exceeded", rate_exceeded)
        .selectExpr("*", f"{findings_sql} AS _findings", f"{errors_sql} AS _errors")
        .selectExpr(
            "* EXCEPT (_failed, _findings, _errors)",
            f"{status_sql} AS status",
            f"if(_findings = '', '{NO_FAILURES}', _findings) AS reason",
            "size(_errors) AS failed_error_checks",
            "size(_failed) - size(_errors) AS failed_warning_checks",
        )
    )


def run_quality_gate(
    annotated: Mapping[str, DataFrame],
    checks: Sequence[Check],
    max_error_rate: float = MAX_ERROR_RATE,
) -> dict[str, GateDecision]:
    """Eagerly compute metrics and evaluate the gate for all tables in a single query."""
    started_at = utc_now()
    evaluated = evaluate_gate(measure(annotated, checks), max_error_rate)
    rows = {
        row.dataset: row
        for row in evaluated.selectExpr(*DECISION_COLUMNS, "checks").collect()
    }

    def to_decision(row: Row) -> GateDecision:
        *values, check_results = row
        timestamped = [
            result.asDict() | {"checked_at": started_at} for result in check_results
        ]
        return GateDecision(*values, checks=timestamped, measured_at=started_at)

    return {name: to_decision(rows[name]) for name in annotated}


def first_validation_error() -> Column:
    """Return the first validation error for a row of submitted metrics, or null if it is valid."""
    reported = col("error_rate")
    actual = compute_failure_rate("invalid_rows", "total_rows")
    tolerance = RATE_TOLERANCE * greatest(F.abs(reported), actual)
    check_keys = expr("transform(checks, c -> struct(c.check_type, c.check_name))")

    def is_valid_check(check: Column) -> Column:
        return is_true(
            check["check_type"].isin(*map(str, SUBMITTED_CHECK_TYPES))
            & check["severity"].isin(*map(str, Severity))
            & check["status"].isin(PASS, FAIL)
        )

    error_conditions = {
        "blank_dataset": ~is_true(col("dataset").rlike(r"(?U)[^\s\p{javaWhitespace}]")),
        "bad_count": any_of(~is_true(f"{name} >= 0") for name in COUNT_COLUMNS),
        "inconsistent_counts": ~is_true(
            "total_rows = try_add(valid_rows, invalid_rows) AND warning_rows <= total_rows"
        ),
        # NaN sorts above infinity in Spark, so the first comparison rules out both.
        "wrong_rate": ~is_true(
            (F.abs(reported) < float("inf")) & (F.abs(reported - actual) <= tolerance)
        ),
        "foreign_check": expr("exists(checks, c -> NOT c.dataset <=> dataset)"),
        "repeated_check": array_size(array_distinct(check_keys)) < array_size("checks"),
        "bad_check": exists("checks", lambda check: ~is_valid_check(check)),
    }
    return coalesce(
        *(when(condition, error) for error, condition in error_conditions.items())
    )


def find_invalid_submissions(submissions: DataFrame) -> DataFrame:
    """Return the submitted metrics that fail validation, with the first error in ``fault``."""
    return submissions.withColumn("fault", first_validation_error()).filter(
        "fault IS NOT NULL"
    )


def evaluate_submissions(
    submissions: DataFrame, max_error_rate: float = MAX_ERROR_RATE
) -> DataFrame:
    """Run ``evaluate_gate`` on externally computed metrics, dropping invalid submissions."""
    return evaluate_gate(
        submissions.filter(first_validation_error().isNull()), max_error_rate
    )
