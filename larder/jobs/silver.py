"""Jobs that publish to Silver or to the quarantine."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from larder.datasets import ITEM_SETS, ORDERS, PRODUCTS
from larder.errors import QualityGateError
from larder.operators.gate import run_quality_gate
from larder.operators.rules import split
from larder.operators.tally import count_rows, union_all, union_with_label
from larder.plans.audit import audit_silver
from larder.plans.drills import simulate_silver_failure
from larder.plans.lake import Lake, open_lake
from larder.plans.quarantine import with_quarantine_columns
from larder.plans.silver import GatedDelivery, publish_dataset, with_publication_columns
from larder.quality.standards import annotate_standard, get_applicable_checks
from larder.runtime import Run, map_concurrently, run_concurrently
from larder.sources.inputs import incoming, standing
from larder.sources.reports import create_report_dataframe

log = logging.getLogger(__name__)

AUDIT_METRICS = {
    "bronze_rows": "bigint",
    "silver_rows": "bigint",
    "bronze_column_count": "int",
    "silver_column_count": "int",
    "missing_rows": "bigint",
    "unexpected_rows": "bigint",
    "bad_metadata_rows": "bigint",
    "source_unchanged": "boolean",
}


def silver_publish(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the Silver stage on the current delivery and report gate decisions and row counts.

    The datasets reference each other, so either all six are approved and published or none is.
    """
    lake = open_lake(spark, output)
    gated_delivery = GatedDelivery.of(standing(spark, folder), Run())
    published_counts = (
        count_rows(lake.silver.delivery()) if _try_publish(gated_delivery, lake) else {}
    )
    return _build_stage_report(
        spark, gated_delivery, "published_rows", published_counts
    )


def silver_refusal(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate publishing the incoming delivery to a Silver layer that holds the current one.

    Unless every dataset is approved, invalid rows are quarantined and Silver is left unchanged.
    ``silver_rows`` is the row count in Silver after the attempt.
    """
    lake = open_lake(spark)
    baseline, gated_delivery = run_concurrently(
        spark,
        lambda: GatedDelivery.of(standing(spark, folder), Run()).as_published(),
        lambda: GatedDelivery.of(incoming(spark, folder), Run()),
    )
    map_concurrently(
        spark, lambda name: lake.silver.write(name, baseline[name]), baseline
    )
    _try_publish(gated_delivery, lake)
    return _build_stage_report(
        spark, gated_delivery, "silver_rows", count_rows(lake.silver.delivery())
    )


def silver_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the current delivery and verify that each stored dataset matches its source rows.

    Raises on a quality gate failure or any mismatch. A JSON audit record is saved with the tables.
    """
    audit_record = audit_silver(
        standing(spark, folder), open_lake(spark, output).silver, Run()
    )
    return create_report_dataframe(
        spark,
        [
            (name, *map(metrics.get, AUDIT_METRICS))
            for name, metrics in audit_record["datasets"].items()
        ],
        ", ".join(
            [
                "dataset string",
                *(f"{name} {dtype}" for name, dtype in AUDIT_METRICS.items()),
            ]
        ),
    )


def silver_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a write failure partway through Silver, followed by recovery through to Gold.

    Returns each table's state and row count after the failed attempt and after the full rerun.
    """
    lake = open_lake(spark)
    return simulate_silver_failure(standing(spark, folder), lake.silver, lake.gold)


def publish_silver_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the quality gate on the current orders only, publish them and return the stored rows.

    If the gate rejects them, nothing is written and the result is empty.
    """
    run = Run()
    silver = open_lake(spark, output).silver
    orders = annotate_standard(
        standing(spark, folder).orders, ORDERS.name, run.started_at
    )
    decision = run_quality_gate(
        {ORDERS.name: orders}, get_applicable_checks(ORDERS.name)
    )[ORDERS.name]
    outcome = publish_dataset(orders, ORDERS.name, decision, silver, run)
    log.info("%s", outcome)
    if outcome.written:
        return silver.table(ORDERS.name).read()
    return create_report_dataframe(
        spark, [], with_publication_columns(orders, decision, run).schema
    )


def quarantine_items(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate two attempts to quarantine invalid incoming items and return the quarantined rows.

    Each attempt writes to its own folder, so a rerun never overwrites an earlier run's rows.
    """
    delivery = incoming(spark, folder)
    quarantine = open_lake(spark).quarantine
    attempts = [Run("attempt_1"), Run("attempt_2")]

    def quarantine_invalid_rows(name: str) -> DataFrame:
        invalid_df = split(annotate_standard(delivery[name], name)).invalid
        write_results = [
            quarantine.store(invalid_df, name, attempt) for attempt in attempts
        ]
        return (
            quarantine.read(name)
            if any(write_results)
            else with_quarantine_columns(invalid_df, name, attempts[0])
        )

    quarantined = map_concurrently(
        spark, quarantine_invalid_rows, [dataset.name for dataset in ITEM_SETS.values()]
    )
    return union_all(quarantined.values()).drop("_dq_checked_at", "_quarantined_at")


def snapshot_read(spark: SparkSession, folder: str) -> DataFrame:
    """Demonstrate snapshot isolation by replacing the catalogue after a reader pins a version.

    Returns the rows of the pinned and latest versions; neither read sees the other's rows.
    """
    table = open_lake(spark).silver.table(PRODUCTS.name)
    table.replace(standing(spark, folder).business().products)
    pinned_version = table.version()
    table.replace(incoming(spark, folder).business().products)
    return union_with_label(
        "reader", {"pinned": table.read(pinned_version), "latest": table.read()}
    )


def _try_publish(gated_delivery: GatedDelivery, lake: Lake) -> bool:
    try:
        gated_delivery.publish(lake.silver, lake.quarantine)
    except QualityGateError as error:
        log.warning("%s: %s", error, error.details)
        return False
    return True


def _build_stage_report(
    spark: SparkSession,
    gated_delivery: GatedDelivery,
    count_column: str,
    row_counts: Mapping[str, int],
) -> DataFrame:
    """Report each dataset's gate decision, with ``row_counts`` appended as ``count_column``."""
    return create_report_dataframe(
        spark,
        [
            (
                name,
                decision.status,
                decision.total_rows,
                decision.invalid_rows,
                row_counts.get(name, 0),
            )
            for name, decision in gated_delivery.decisions.items()
        ],
        f"dataset string, status string, total_rows long, quarantined_rows long, {count_column} long",
    )
