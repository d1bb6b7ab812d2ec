from datetime import datetime

import pytest

from larder.jobs import get_expected_sql
from larder.jobs.evidence import gate_audit_log
from larder.operators.gate import GateDecision
from larder.plans.gate_log import GateLog
from larder.runtime import Run
from tests.comparing import assert_rows_equal, connect_duckdb


def test_logs_full_results_and_timestamps_for_both_runs(spark, messy_folder):
    started_at = datetime.now()
    log_df = gate_audit_log(spark, messy_folder)
    entries = log_df.collect()
    conn = connect_duckdb(messy_folder)

    def assert_log_matches(job, expected_columns, condition, log_columns):
        expected = conn.sql(get_expected_sql(job)).select(
            f"dataset, total_rows, {expected_columns}"
        )
        actual_df = log_df.filter(f"run_id = 'incoming' AND {condition}")
        assert_rows_equal(
            actual_df.select("dataset", "total_rows", *log_columns.split()),
            expected.fetchall(),
        )

    assert len(entries) == len({entry[:3] for entry in entries}) == 52
    metric_columns, log_columns = (
        "invalid_rows, error_rate, warning_rows",
        "failed_rows failure_rate warning_rows",
    )
    log_columns += " status reason severity"
    assert_log_matches(
        "quality_summary",
        f"{metric_columns}, NULL, NULL, NULL",
        "entry_type = 'SUMMARY'",
        log_columns,
    )
    assert_log_matches(
        "gate_decisions",
        f"{metric_columns}, status, reason, NULL",
        "entry = 'decision'",
        log_columns,
    )
    check_columns = "failed_rows, failure_rate, NULL, status, NULL, severity, check_name, check_type"
    assert_log_matches(
        "dataset_checks",
        check_columns,
        "severity IS NOT NULL",
        f"{log_columns} entry entry_type",
    )

    timestamps = {entry[:3]: entry.checked_at for entry in entries}
    for (run_id, dataset, _), checked_at in timestamps.items():
        assert (
            started_at
            <= checked_at
            <= timestamps[run_id, dataset, "decision"]
            <= datetime.now()
        )
        assert (run_id == "standing") == (
            checked_at < timestamps["incoming", "orders", "summary"]
        )


def test_logged_run_cannot_be_overwritten(spark, tmp_path):
    log = GateLog(spark, str(tmp_path))
    assert log.read().isEmpty()
    log.record(Run("first"), {"aisles": GateDecision("aisles", "BLOCKED", "why")})
    with pytest.raises(FileExistsError):
        log.record(
            Run("first"), {"aisles": GateDecision("aisles", "APPROVED", "no_failures")}
        )
    assert_rows_equal(
        log.read().select("entry", "status"),
        [("summary", None), ("decision", "BLOCKED")],
    )
