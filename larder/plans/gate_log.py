"""Persistent log of quality gate runs: timestamped summaries, full check results and decisions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.operators.gate import GateDecision
from larder.runtime import Run
from larder.sources.reports import create_report_dataframe
from larder.sources.tables import Layer

ENTRY_COLUMNS = """run_id string, dataset string, entry string, entry_type string, status string,
    severity string, reason string, total_rows bigint, failed_rows bigint, failure_rate double,
    warning_rows bigint, checked_at timestamp"""


@dataclass(frozen=True)
class GateLog:
    """A quality gate log stored under ``folder``, with one write-once table per run."""

    spark: SparkSession
    folder: str

    def record(self, run: Run, decisions: Mapping[str, GateDecision]) -> None:
        """Write a run's results atomically, whether or not the quality gate passed."""
        table = self._runs().table(run.id)
        if table.exists():
            raise FileExistsError(f"Run {run.id} is already in the log at {table.path}")
        schema = StructType.fromDDL(ENTRY_COLUMNS)
        entries = (
            {"run_id": run.id, "dataset": dataset, **entry}
            for dataset, decision in decisions.items()
            for entry in _to_log_entries(decision)
        )
        rows = [[entry.get(name) for name in schema.names] for entry in entries]
        table.replace(create_report_dataframe(self.spark, rows, schema))

    def read(self) -> DataFrame:
        """Read the log entries for all runs."""
        runs = self._runs()
        paths = [runs.table(run_id).location() for run_id in runs.names()]
        return self.spark.read.load(paths, runs.file_format, ENTRY_COLUMNS)

    def _runs(self) -> Layer:
        return Layer(self.spark, "gate log", self.folder)


def _to_log_entries(decision: GateDecision) -> Iterator[dict[str, Any]]:
    metrics = {
        "total_rows": decision.total_rows,
        "failed_rows": decision.invalid_rows,
        "failure_rate": decision.error_rate,
        "warning_rows": decision.warning_rows,
    }
    outcome = {"status": decision.status, "reason": decision.reason}
    yield dict(
        metrics, entry="summary", entry_type="SUMMARY", checked_at=decision.measured_at
    )
    for result in decision.checks:
        yield dict(result, entry=result["check_name"], entry_type=result["check_type"])
    yield dict(
        metrics | outcome,
        entry="decision",
        entry_type="DECISION",
        checked_at=decision.checked_at,
    )
