"""Audit, lineage and retention jobs for the published tables."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_micros

from larder.datasets import ORDERS
from larder.marts.lineage import (
    LINEAGE_TABLE,
    summarize_lineage_by_load,
    build_row_lineage,
)
from larder.marts.model import get_staged_dataframes
from larder.operators.rules import split
from larder.operators.tally import union_all, union_with_label
from larder.plans.drills import simulate_concurrent_write
from larder.plans.gate_log import GateLog
from larder.plans.gold import build_reconciled_gold
from larder.plans.lake import open_lake
from larder.plans.quarantine import Quarantine
from larder.plans.retention import apply_retention
from larder.plans.salvage import mark_rejected_rows, filter_retained_rows
from larder.plans.silver import GatedDelivery
from larder.quality.staleness import find_rebuild_mismatches
from larder.quality.standards import annotate_standard
from larder.runtime import Run, map_concurrently, run_concurrently
from larder.sources.files import child
from larder.sources.inputs import (
    read_archived_lines,
    read_branch_delivery,
    branch_gold,
    incoming,
    standing,
)
from larder.sources.reports import create_report_dataframe
from larder.sources.scratch import materialize, resolve_output_folder

RETENTION = timedelta(hours=168)


def gate_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate gating the standing delivery, then the incoming one, and return the audit log.

    Every summary, check result and decision is logged with a timestamp, so approvals and
    rejections can be explained later. Nothing is published.
    """
    gate_log = GateLog(spark, resolve_output_folder(spark))
    for name, read_delivery in (("standing", standing), ("incoming", incoming)):
        run = Run(name)
        gate_log.record(
            run, GatedDelivery.of(read_delivery(spark, folder), run).decisions
        )
    return gate_log.read()


def gold_lineage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish Gold with row lineage, and count the Gold rows that depend on each source load.

    This shows the downstream impact of a bad load. Gold is built from the consistent subset of the
    incoming delivery, and the lineage is written alongside it, tagged with the run ID.
    """
    gold = open_lake(spark, output).gold
    source = filter_retained_rows(mark_rejected_rows(incoming(spark, folder)))
    lineage_df = build_row_lineage(source).withColumn("run_id", lit(Run().id))
    gold.publish(
        {**build_reconciled_gold(source, gold=gold).tables, LINEAGE_TABLE: lineage_df}
    )
    return summarize_lineage_by_load(gold.table(LINEAGE_TABLE).read())


def gold_rebuild_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the branch's Gold from source and list the keys that differ from the stored tables.

    This catches errors that cancel out in aggregates. The result is empty if the tables match.
    Raises ``ChecksFailedError`` if the Gold stage would reject the delivery.
    """
    rebuilt_tables = get_staged_dataframes(
        build_reconciled_gold(read_branch_delivery(spark, folder)).tables
    )
    return find_rebuild_mismatches(
        rebuilt_tables, branch_gold(spark, folder, rebuilt_tables)
    )


def layer_preservation(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate publishing Silver and Gold, verifying that all other layers remain unchanged.

    In a third run a concurrent writer modifies Bronze and Silver, so it fails without publishing Gold.
    """
    lake = open_lake(spark)
    incoming_delivery = incoming(spark, folder)
    run = Run()
    run_concurrently(
        spark,
        lambda: read_archived_lines(spark, folder).write.json(child(lake.raw, "lines")),
        lambda: lake.bronze.publish(standing(spark, folder)),
        lambda: lake.quarantine.store(
            _get_invalid_rows(incoming_delivery.orders, ORDERS.name), ORDERS.name, run
        ),
    )
    return simulate_concurrent_write(lake, incoming_delivery.train)


def quarantine_retention(
    spark: SparkSession,
    folder: str,
    period: timedelta = RETENTION,
    now: datetime | None = None,
) -> DataFrame:
    """Simulate quarantining invalid incoming rows by batch and expiring the old batches.

    Returns each batch's latest ingestion time and its visible row counts before and after expiry.
    ``now`` defaults to the delivery's latest ingestion time.
    """
    tables = incoming(spark, folder).redelivered()
    quarantine = open_lake(spark).quarantine

    def quarantine_invalid_rows(name: str) -> None:
        quarantine.store_by_load(_get_invalid_rows(tables[name], name), name, Run())

    map_concurrently(spark, quarantine_invalid_rows, tables)
    before_df = materialize(_count_rows_by_batch(quarantine, "rows_before"), "attempts")
    apply_retention(
        quarantine,
        period,
        now or _get_latest_ingestion_time(union_all(tables.values())),
    )
    after_df = _count_rows_by_batch(quarantine, "rows_after").drop("newest_at")
    return before_df.join(after_df, ["dataset", "_batch_id"], "left").selectExpr(
        "dataset",
        "_batch_id",
        "newest_at",
        "if(rows_after IS NULL, 'EXPIRED', 'KEPT') AS action",
        "rows_before",
        "zeroifnull(rows_after) AS rows_after",
    )


def _get_invalid_rows(df: DataFrame, dataset: str) -> DataFrame:
    return split(annotate_standard(df, dataset)).invalid


def _get_latest_ingestion_time(df: DataFrame) -> datetime:
    epoch_micros = df.agg(F.max(unix_micros("_ingested_at"))).first()[0]
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=epoch_micros or 0)


def _count_rows_by_batch(quarantine: Quarantine, count_column: str) -> DataFrame:
    """Return ``newest_at`` and a row count (``count_column``) per quarantined dataset and batch."""
    empty_df = create_report_dataframe(
        quarantine.spark, [], "_batch_id string, _ingested_at timestamp"
    )
    quarantined_df = union_with_label(
        "dataset", quarantine.contents() or {"": empty_df}
    )
    return quarantined_df.groupBy("dataset", "_batch_id").agg(
        F.max("_ingested_at").alias("newest_at"), count("*").alias(count_column)
    )
