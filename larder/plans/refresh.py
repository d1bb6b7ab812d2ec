"""A refresh from CSV files to Gold, as a whole or one stage at a time."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import Any

from larder.errors import LarderError
from larder.operators.gate import MAX_ERROR_RATE, validate_thresholds
from larder.operators.tally import count_rows
from larder.plans.bronze import load_bronze
from larder.plans.gold import publish_gold
from larder.plans.lake import Lake
from larder.plans.silver import GatedDelivery
from larder.runtime import Run

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold")

# What can be asked for, and the stages that it runs.
STAGE_SELECTIONS = {"full": STAGES, **{stage: (stage,) for stage in STAGES}}

SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"


@dataclass(frozen=True)
class StageReport:
    """``rows`` are those written per table; ``details`` hold gate decisions or what went wrong."""

    status: str
    rows: dict[str, int] = field(default_factory=dict)
    details: dict[str, Any] = field(default_factory=dict)

    @property
    def rows_written(self) -> int | None:
        return sum(self.rows.values()) if self.status == SUCCESS else None


@dataclass(frozen=True)
class RunReport:
    run_id: str
    status: str
    failed_stage: str | None
    stages: dict[str, StageReport]


class RefreshFailed(LarderError):
    """A stage failed. ``report`` says how far the run got; the cause is the stage's own error."""

    def __init__(self, report: RunReport) -> None:
        super().__init__(
            f"Run {report.run_id} failed in the {report.failed_stage} stage"
        )
        self.report = report


def refresh(
    lake: Lake, stage: str = "full", max_error_rate: float = MAX_ERROR_RATE
) -> RunReport:
    """Run one stage from the stored layer before it, or with ``full`` all three in turn.

    The first failure raises ``RefreshFailed`` and skips the rest, so Gold is never built from the
    Silver that a refusal left in place. Running again replaces tables and never adds to them.
    The session belongs to the caller and stays open.
    """
    if stage not in STAGE_SELECTIONS:
        raise ValueError(
            f"There is no stage {stage!r}; choose from {', '.join(STAGE_SELECTIONS)}"
        )
    validate_thresholds([max_error_rate])
    run = Run()
    steps = {
        "bronze": lambda: _run_bronze_stage(lake, run),
        "silver": lambda: _run_silver_stage(lake, run, max_error_rate),
        "gold": lambda: _gold(lake),
    }
    reports = dict.fromkeys(STAGE_SELECTIONS[stage], StageReport(SKIPPED))
    for name in STAGE_SELECTIONS[stage]:
        log.info("Run %s starts the %s stage", run.id, name)
        try:
            reports[name] = steps[name]()
        except Exception as error:
            reports[name] = _build_failure_report(error)
            raise RefreshFailed(RunReport(run.id, FAILED, name, reports)) from error
    return RunReport(run.id, SUCCESS, None, reports)


def _run_bronze_stage(lake: Lake, run: Run) -> StageReport:
    return StageReport(SUCCESS, count_rows(load_bronze(lake.raw, lake.bronze, run)))


def _run_silver_stage(lake: Lake, run: Run, max_error_rate: float) -> StageReport:
    gated = GatedDelivery.of(lake.bronze.delivery(), run, max_error_rate)
    gated.publish(lake.silver, lake.quarantine)
    rows = {name: decision.total_rows for name, decision in gated.decisions.items()}
    return StageReport(SUCCESS, rows, {"gates": gated.verdicts()})


def _gold(lake: Lake) -> StageReport:
    return StageReport(SUCCESS, publish_gold(lake.silver.delivery(), lake.gold))


def _build_failure_report(error: Exception) -> StageReport:
    if isinstance(error, LarderError):
        return StageReport(FAILED, details=error.describe())
    return StageReport(
        FAILED, details={"error": type(error).__name__, "message": str(error)}
    )
