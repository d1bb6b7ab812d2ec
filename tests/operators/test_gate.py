import math

import pytest

from larder.operators import gate
from larder.operators.checks import Keys, UniquenessCheck
from larder.operators.rules import Rule, Severity, annotate
from tests import shop
from tests.comparing import assert_rows_equal

METRICS_SCHEMA = """label string, dataset string, total_rows long, valid_rows long, invalid_rows long,
    error_rate double, warning_rows long, checks array<struct<
        dataset string, check_name string, check_type string, status string, severity string>>"""


def make_check_result(
    name, check_type="UNIQUENESS", status="FAIL", severity="ERROR", dataset="feed"
):
    return (dataset, name, check_type, status, severity)


def make_metrics(total=200, invalid=0, **overrides):
    defaults = {
        "dataset": "feed",
        "total_rows": total,
        "valid_rows": total - invalid,
        "invalid_rows": invalid,
        "error_rate": invalid / max(total, 1),
        "warning_rows": 0,
        "checks": [],
    }
    return tuple((defaults | overrides).values())


def create_metrics_df(spark, cases):
    return shop.create_df(
        spark, [(label, *row) for label, (row, *_) in cases.items()], METRICS_SCHEMA
    )


DECISION_CASES = {
    "clean": (
        make_metrics(checks=[make_check_result("key", status="PASS")]),
        "APPROVED",
        "no_failures",
        0,
        0,
    ),
    "no list": (make_metrics(checks=None), "APPROVED", "no_failures", 0, 0),
    "at the limit": (
        make_metrics(invalid=2),
        "NEEDS_REVIEW",
        "invalid_rows_within_limit",
        0,
        0,
    ),
    "over the limit": (make_metrics(invalid=3), "BLOCKED", "error_rate_exceeded", 0, 0),
    "warnings": (make_metrics(warning_rows=1), "NEEDS_REVIEW", "warning_rows", 0, 0),
    "empty": (make_metrics(total=0), "NEEDS_REVIEW", "empty_dataset", 0, 0),
    "repeated key": (
        make_metrics(checks=[make_check_result("key")]),
        "BLOCKED",
        "ERROR: key",
        1,
        0,
    ),
    "row check": (
        make_metrics(checks=[make_check_result("r", "ROW_RULE")]),
        "NEEDS_REVIEW",
        "ERROR: r",
        1,
        0,
    ),
    "nameless": (
        make_metrics(checks=[make_check_result(None)]),
        "BLOCKED",
        "ERROR: ",
        1,
        0,
    ),
    "empty and failed": (
        make_metrics(
            total=0, checks=[make_check_result("link", "REFERENTIAL_INTEGRITY")]
        ),
        *("BLOCKED", "ERROR: link; empty_dataset", 1, 0),
    ),
    "mild findings": (
        make_metrics(
            invalid=1,
            warning_rows=5,
            checks=[make_check_result("key", severity="WARNING")],
        ),
        *(
            "NEEDS_REVIEW",
            "WARNING: key; invalid_rows_within_limit; warning_rows",
            0,
            1,
        ),
    ),
    "in list order": (
        make_metrics(
            invalid=9,
            checks=[make_check_result("z", severity="WARNING"), make_check_result("a")],
        ),
        *("BLOCKED", "WARNING: z; ERROR: a; error_rate_exceeded", 1, 1),
    ),
}

INVALID_METRICS_CASES = {
    "tab for a name": (make_metrics(dataset="\t", total_rows=-1), "blank_dataset"),
    "null count": (make_metrics(warning_rows=None), "bad_count"),
    "negative count": (make_metrics(invalid=-1), "bad_count"),
    "sum is off": (make_metrics(valid_rows=199), "inconsistent_counts"),
    "sum overflows": (
        make_metrics(valid_rows=2**63 - 1, invalid_rows=1),
        "inconsistent_counts",
    ),
    "too many warnings": (make_metrics(warning_rows=201), "inconsistent_counts"),
    "flattering rate": (make_metrics(invalid=9, error_rate=0.0), "wrong_rate"),
    "no number": (make_metrics(error_rate=math.nan), "wrong_rate"),
    "infinite": (make_metrics(error_rate=math.inf), "wrong_rate"),
    "other dataset": (
        make_metrics(checks=[make_check_result("key", dataset="Feed")]),
        "foreign_check",
    ),
    "null check": (make_metrics(checks=[None]), "foreign_check"),
    "twice": (
        make_metrics(
            checks=[make_check_result(None), make_check_result(None, status="PASS")]
        ),
        "repeated_check",
    ),
    "unfinished": (
        make_metrics(checks=[make_check_result("key", status=None)]),
        "bad_check",
    ),
}


def test_submissions_get_expected_status_and_reason(spark):
    decisions_df = gate.evaluate_submissions(create_metrics_df(spark, DECISION_CASES))
    assert_rows_equal(
        decisions_df.select(
            "label", "status", "reason", "failed_error_checks", "failed_warning_checks"
        ),
        [(label, *expected) for label, (_, *expected) in DECISION_CASES.items()],
    )


def test_invalid_submissions_report_first_validation_error(spark):
    invalid_df = gate.find_invalid_submissions(
        create_metrics_df(spark, INVALID_METRICS_CASES | DECISION_CASES)
    )
    expected = [
        (label, error_code) for label, (_, error_code) in INVALID_METRICS_CASES.items()
    ]
    assert_rows_equal(invalid_df.select("label", "fault"), expected)


def test_invalid_submissions_are_excluded_from_decisions(spark):
    assert gate.evaluate_submissions(
        create_metrics_df(spark, INVALID_METRICS_CASES)
    ).isEmpty()


def test_invalid_rows_prevent_approval_at_any_threshold(spark):
    sweep_df = gate.sweep_thresholds(
        create_metrics_df(spark, {"2%": [make_metrics(invalid=4)]}), [0, 0.019, 0.02, 1]
    )
    assert_rows_equal(
        sweep_df.select("max_error_rate", "status"),
        [
            (0.0, "BLOCKED"),
            (0.019, "BLOCKED"),
            (0.02, "NEEDS_REVIEW"),
            (1.0, "NEEDS_REVIEW"),
        ],
    )


@pytest.mark.parametrize("limit", [-0.01, 1.01, math.nan, math.inf])
def test_rejects_out_of_range_thresholds(spark, limit):
    with pytest.raises(ValueError, match="from 0 to 1"):
        gate.evaluate_gate(create_metrics_df(spark, DECISION_CASES), limit)


@pytest.fixture
def own_tables(spark):
    df = shop.create_df(spark, [(1,), (1,), (70,)], "size int")
    return {
        name: annotate(
            df, name, [Rule("small", name, "Fits", condition, Severity.WARNING)]
        )
        for name, condition in {"bags": "size < 10", "boxes": "size < 100"}.items()
    }


def test_quality_gate_supports_custom_tables_rules_and_checks(own_tables):
    decisions = gate.run_quality_gate(
        own_tables, [UniquenessCheck("key", Keys("bags", ["size"]))]
    )
    assert decisions["bags"].reason == "ERROR: key; warning_rows"
    assert [check["failed_rows"] for check in decisions["bags"].checks] == [2]
    assert decisions["boxes"].approved and decisions["boxes"].checks == []


def test_quality_gate_runs_with_only_row_rules(own_tables):
    decisions = gate.run_quality_gate(own_tables, [])
    assert [decision.status for decision in decisions.values()] == [
        "NEEDS_REVIEW",
        "APPROVED",
    ]
