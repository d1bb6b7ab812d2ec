"""Silver stage: publish a delivery only if all of its datasets pass the quality gate."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from larder.datasets import INGESTION_METADATA_COLUMNS, Delivery
from larder.errors import QualityGateError
from larder.operators.gate import MAX_ERROR_RATE, GateDecision, run_quality_gate
from larder.operators.rules import QUALITY_COLUMNS, split
from larder.operators.schema import require_columns
from larder.plans.quarantine import Quarantine
from larder.quality.standards import CHECKS, annotate_all
from larder.runtime import Run, map_concurrently
from larder.sources.tables import Layer

PUBLICATION_COLUMNS = ("_published_at", "_publication_status", "_publication_reason")


@dataclass(frozen=True)
class PublicationResult:
    """The outcome of an attempt to publish one dataset."""

    dataset: str
    path: str
    status: str
    reason: str
    row_count: int = 0
    written: bool = False


@dataclass(frozen=True)
class GatedDelivery:
    """An annotated delivery and its six gate decisions, computed before any write."""

    annotated: Mapping[str, DataFrame]
    decisions: Mapping[str, GateDecision]
    run: Run

    @classmethod
    def of(
        cls, bronze: Delivery, run: Run, max_error_rate: float = MAX_ERROR_RATE
    ) -> GatedDelivery:
        """Apply the standard rules and checks to all six datasets, in one query."""
        annotated_tables = annotate_all(bronze, run.started_at)
        return cls(
            annotated_tables,
            run_quality_gate(annotated_tables, CHECKS, max_error_rate),
            run,
        )

    def verdicts(self) -> dict[str, dict[str, str]]:
        return {
            name: {"status": decision.status, "reason": decision.reason}
            for name, decision in self.decisions.items()
        }

    def as_published(self) -> dict[str, DataFrame]:
        """Return each dataset with the publication columns stored in Silver."""
        return {
            name: with_publication_columns(df, self.decisions[name], self.run)
            for name, df in self.annotated.items()
        }

    def quarantine_invalid_rows(self, quarantine: Quarantine) -> dict[str, dict]:
        """Quarantine rows that fail a rule. A failed table check alone quarantines nothing."""

        def quarantine_dataset(name: str) -> dict:
            path = quarantine.store(split(self.annotated[name]).invalid, name, self.run)
            return {"path": path, "rows": self.decisions[name].invalid_rows}

        affected_datasets = [
            name for name, decision in self.decisions.items() if decision.invalid_rows
        ]
        return map_concurrently(quarantine.spark, quarantine_dataset, affected_datasets)

    def publish(self, silver: Layer, quarantine: Quarantine | None = None) -> None:
        """Overwrite all six Silver tables with ``approved_tables``, or leave them all unchanged."""
        silver.publish(self.approved_tables(quarantine))

    def approved_tables(
        self, quarantine: Quarantine | None = None
    ) -> dict[str, DataFrame]:
        """Return ``as_published()``, or raise ``QualityGateError`` if any dataset is not approved.

        Invalid rows are written to ``quarantine`` first, so they can be inspected after a failure.
        """
        quarantine_summary = (
            self.quarantine_invalid_rows(quarantine) if quarantine else {}
        )
        rejected_datasets = [
            name for name, decision in self.decisions.items() if not decision.approved
        ]
        if rejected_datasets:
            raise QualityGateError(
                f"The gate did not approve {', '.join(rejected_datasets)}",
                gates=self.verdicts(),
                quarantine=quarantine_summary,
            )
        return self.as_published()


def with_publication_columns(
    annotated_df: DataFrame, decision: GateDecision, run: Run
) -> DataFrame:
    """Append the publication columns. The input must have the ingestion and quality columns."""
    require_columns(
        annotated_df,
        [*INGESTION_METADATA_COLUMNS, *QUALITY_COLUMNS],
        reserved=PUBLICATION_COLUMNS,
    )
    values = map(lit, (run.started_at, str(decision.status), decision.reason))
    return annotated_df.withColumns(dict(zip(PUBLICATION_COLUMNS, values)))


def publish_dataset(
    annotated_df: DataFrame,
    dataset: str,
    decision: GateDecision,
    silver: Layer,
    run: Run,
) -> PublicationResult:
    """Overwrite one Silver table based on an existing gate decision.

    No Spark job runs unless the dataset is approved. An approved but empty input is also skipped,
    so neither case can wipe out a table that consumers rely on.
    """
    if decision.dataset != dataset:
        raise ValueError(f"The decision is about {decision.dataset}, not {dataset}")
    path = silver.table(dataset).path
    if not decision.approved:
        return PublicationResult(dataset, path, decision.status, decision.reason)
    output_df = with_publication_columns(annotated_df, decision, run)
    row_count = output_df.count()
    if row_count == 0:
        return PublicationResult(dataset, path, decision.status, "empty_dataset")
    silver.publish({dataset: output_df})
    return PublicationResult(
        dataset, path, decision.status, decision.reason, row_count, written=True
    )
