"""Jobs that stream the input tables, process all available data and return the stored result.

When rerun with the same ``output``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, count

from larder.datasets import ITEM_SETS, INGESTION_METADATA_COLUMNS, ORDERS, PRIOR
from larder.operators.tally import union_with_label
from larder.runtime import Run
from larder.sources.inputs import stream_archived_lines, stream_incoming, standing
from larder.sources.scratch import resolve_output_folder
from larder.streaming import monitors, routing
from larder.streaming.orphans import OrphanItems
from larder.streaming.sinks import Sink, process_available_input


def stream_csv_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest a stream of CSV item lines into Bronze and return the typed rows.

    Unlike in a strict batch load, malformed lines are stored separately and do not fail the job.
    """
    lines = stream_archived_lines(spark, folder)
    routes = routing.ingest_item_lines(
        lines, resolve_output_folder(spark, output), Run()
    )
    return _drain_and_read(*routes).drop(*INGESTION_METADATA_COLUMNS)


def stream_route_items(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Route incoming items to staging or quarantine, and count the rows in each by failed rules.

    Counts are read from the two stored tables, so they can confirm that no rows were lost.
    """
    routes = routing.route_items(
        _read_item_streams(spark, folder), resolve_output_folder(spark, output), Run()
    )
    process_available_input(*routes)
    output_tables = {
        "staging": routes.accepted.read(),
        "quarantine": routes.rejected.read(),
    }
    failed_rules = array_join("_dq_failed_rules", ",").alias("failed_rules")
    return (
        union_with_label("destination", output_tables)
        .groupBy("item_set", failed_rules, "destination")
        .agg(count("*").alias("row_count"))
    )


def stream_latest_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Keep the latest valid version of every order as re-sent and corrected rows arrive.

    Versions are ordered by load time, so a late-arriving old row never overwrites a correction.
    """
    orders = stream_incoming(spark, folder, ORDERS)
    return _drain_and_read(
        *routing.keep_latest_orders(orders, resolve_output_folder(spark, output), Run())
    )


def stream_quality_windows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Monitor the error rate and quality gate status of incoming orders in six-hour windows.

    Detects a bad load within hours, long before the full delivery reaches the quality gate.
    """
    orders = stream_incoming(spark, folder, ORDERS)
    return _drain_and_read(
        monitors.monitor_error_rate(
            orders, ORDERS, resolve_output_folder(spark, output)
        )
    )


def stream_repeated_keys(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect duplicate prior item keys across all loads.

    A single duplicate would block the delivery, and per-load checks miss those that span loads.
    """
    items = stream_incoming(spark, folder, PRIOR)
    return _drain_and_read(
        monitors.monitor_duplicate_keys(
            items, PRIOR, resolve_output_folder(spark, output)
        )
    )


def stream_orphan_items(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track the prior items whose order is missing or arrived more than a day after them.

    A finding is retracted or updated when the order arrives.
    """
    items, orders = (
        stream_incoming(spark, folder, dataset) for dataset in (PRIOR, ORDERS)
    )
    return _drain_and_read(
        OrphanItems(items, orders, "prior", resolve_output_folder(spark, output))
    )


def stream_department_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain running item counts and reorder rates per department as valid items arrive.

    Products missing from the current catalogue are counted under a null department.
    """
    items = _read_item_streams(spark, folder)
    products = standing(spark, folder).products
    return _drain_and_read(
        monitors.count_by_department(
            items, products, resolve_output_folder(spark, output)
        )
    )


def _read_item_streams(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        name: stream_incoming(spark, folder, dataset)
        for name, dataset in ITEM_SETS.items()
    }


def _drain_and_read(result_sink: Sink, *other_sinks: Sink) -> DataFrame:
    process_available_input(result_sink, *other_sinks)
    return result_sink.read()
