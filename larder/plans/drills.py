"""Recovery drills: inject a write failure, run the recovery procedure and report what readers see.

The stages run unchanged; faults are injected only into the target layer. A drill verifies that the
procedure works on a given storage system before it is needed in a real outage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from larder.datasets import TRAIN, Delivery
from larder.errors import ChecksFailedError, PartialPublishError
from larder.marts.model import FACT_ORDER_ITEMS, FACT_ORDERS, GOLD_KEYS
from larder.operators.tally import row_counts, union_all, union_with_label
from larder.plans.audit import publish_with_change_detection
from larder.plans.gold import publish_gold, build_reconciled_gold
from larder.plans.lake import Lake
from larder.plans.releases import ReleaseRegistry
from larder.plans.silver import GatedDelivery
from larder.runtime import Run
from larder.sources.reports import create_report_dataframe
from larder.sources.scratch import StagedResult
from larder.sources.tables import TableContent, Layer, Version


class InjectedWriteError(OSError):
    """A write failure injected by a recovery drill."""


@dataclass(frozen=True, kw_only=True)
class FaultInjectingLayer(Layer):
    """A layer that fails writes to one table, either before or after its rows are stored."""

    failing_table: str
    after_storing: bool = False

    @classmethod
    def over(
        cls, layer: Layer, failing_table: str, after_storing: bool = False
    ) -> FaultInjectingLayer:
        return cls(
            **vars(layer), failing_table=failing_table, after_storing=after_storing
        )

    def write(self, name: str, content: TableContent, **notes: Any) -> Version:
        if name != self.failing_table:
            return super().write(name, content, **notes)
        if self.after_storing:
            super().write(name, content, **notes)
        raise InjectedWriteError(f"The write of {name} was made to fail")


def simulate_silver_failure(
    bronze: Delivery, silver: Layer, gold: Layer, failing_table: str = "departments"
) -> DataFrame:
    """Fail partway through the Silver stage, then rerun the whole stage and rebuild Gold."""
    faulty_layer = FaultInjectingLayer.over(silver, failing_table)
    states = _run_until_failure(
        lambda: GatedDelivery.of(bronze, Run()).publish(faulty_layer), bronze
    )
    failure_report = _report_table_states(silver, 1, states)

    GatedDelivery.of(bronze, Run()).publish(silver)
    retry_report = _report_table_states(silver, 2, _completed_states(bronze))
    gold_report = _report_table_states(
        gold, 2, _completed_states(publish_gold(silver.delivery(), gold))
    )
    return union_all([failure_report, retry_report, gold_report])


def simulate_gold_failure(
    silver: Delivery, gold: Layer, failing_table: str = FACT_ORDER_ITEMS
) -> DataFrame:
    """Fail a Gold write after its data is stored, then rerun only the Gold stage."""
    faulty_layer = FaultInjectingLayer.over(gold, failing_table, after_storing=True)
    failure_report = _report_table_states(
        gold,
        1,
        _run_until_failure(lambda: publish_gold(silver, faulty_layer), GOLD_KEYS),
    )
    return union_all(
        [
            failure_report,
            _report_table_states(
                gold, 2, _completed_states(publish_gold(silver, gold))
            ),
        ]
    )


def simulate_release_failure(
    first: Delivery, second: Delivery, gold: Layer, failing_table: str = FACT_ORDERS
) -> DataFrame:
    """Release ``first``, fail partway through releasing ``second``, then retry that release.

    Returns the release number and row counts visible to readers after the failure and the retry.
    """
    registry = ReleaseRegistry(gold)

    def summarize_current_release() -> DataFrame:
        release = registry.get()
        return row_counts(registry.read(release), "table_name").select(
            "table_name", lit(release.number).alias("release_number"), "row_count"
        )

    registry.publish(first, Run())
    faulty_registry = ReleaseRegistry(FaultInjectingLayer.over(gold, failing_table))
    _run_until_failure(lambda: faulty_registry.publish(second, Run()), GOLD_KEYS)
    after_failure_df = summarize_current_release()
    registry.publish(second, Run())
    return union_with_label(
        "moment",
        {"after_stop": after_failure_df, "after_retry": summarize_current_release()},
    )


def simulate_concurrent_write(lake: Lake, late_items: DataFrame) -> DataFrame:
    """Publish Silver and Gold with change detection, then rerun Gold with a concurrent writer.

    After Gold is validated, the writer appends ``late_items`` to the Bronze train items and flips
    ``reordered`` in the Silver train items. Returns the audit result per run and monitored layer.
    """

    def build_silver() -> dict[str, DataFrame]:
        return GatedDelivery.of(lake.bronze.delivery(), Run()).approved_tables()

    def build_gold() -> dict[str, StagedResult]:
        return build_reconciled_gold(lake.silver.delivery(), gold=lake.gold).tables

    def build_gold_with_concurrent_write() -> dict[str, StagedResult]:
        tables = build_gold()
        bronze_train, silver_train = (
            layer.table(TRAIN.name) for layer in (lake.bronze, lake.silver)
        )
        bronze_train.replace(bronze_train.read().unionByName(late_items))
        silver_train.replace(
            silver_train.read().withColumn("reordered", 1 - col("reordered"))
        )
        return tables

    upstream = ("raw", "bronze", "quarantine")
    runs = [
        (build_silver, lake.silver, lake.watched(*upstream)),
        (build_gold, lake.gold, lake.watched(*upstream, "silver")),
        (
            build_gold_with_concurrent_write,
            lake.gold,
            lake.watched(*upstream, "silver"),
        ),
    ]
    rows = []
    for run_number, publish_args in enumerate(runs, start=1):
        try:
            audit_record = publish_with_change_detection(*publish_args, Run())
        except ChecksFailedError as error:
            if not (audit_record := error.details.get("audit")):
                raise
        for layer, layer_audit in audit_record["layers"].items():
            counts = layer_audit["rows_before"], layer_audit["rows_after"]
            rows.append(
                (
                    run_number,
                    layer,
                    *counts,
                    not layer_audit["changed_tables"],
                    audit_record["status"],
                )
            )
    schema = """run_number int, layer string, rows_before bigint, rows_after bigint,
        unchanged boolean, status string"""
    return create_report_dataframe(lake.gold.spark, rows, schema)


def _run_until_failure(
    stage: Callable[[], object], table_names: Iterable[str]
) -> dict[str, str]:
    """Run a stage until the injected fault and return each table's state from the error details."""
    try:
        stage()
    except PartialPublishError as error:
        if not isinstance(error.__cause__, InjectedWriteError):
            raise
        details = error.details
        return {
            **dict.fromkeys(table_names, "NOT_STARTED"),
            **_completed_states(details["completed_tables"]),
            details["failed_table"]: details["failed_table_state"],
        }
    raise ValueError("The stage does not write the table that was to fail")


def _completed_states(table_names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(table_names, "COMPLETED")


def _report_table_states(
    layer: Layer, attempt: int, states: Mapping[str, str]
) -> DataFrame:
    """Return each table's state and current row count (null if the table does not exist)."""
    existing_tables = layer.read(name for name in states if layer.table(name).exists())
    report_df = create_report_dataframe(
        layer.spark,
        [(attempt, layer.name, name, state) for name, state in states.items()],
        "attempt int, layer string, table_name string, state string",
    )
    if not existing_tables:
        return report_df.withColumn("row_count", lit(None).cast("long"))
    joined_df = report_df.join(
        row_counts(existing_tables, "table_name"), "table_name", "left"
    )
    return joined_df.select(*report_df.columns, "row_count")
