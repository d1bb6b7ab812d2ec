"""Streaming ingestion that quarantines invalid rows so they never block valid ones."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, current_timestamp, lit

from larder.datasets import ITEM_COLUMNS, ITEM_SCHEMA, ITEM_SETS, ORDERS
from larder.functions.csv_text import (
    build_header_pattern,
    is_blank,
    detect_line_error,
    parse_line,
)
from larder.functions.expressions import case_when
from larder.operators.rules import ValidationSplit, split
from larder.operators.tally import union_with_label
from larder.plans.quarantine import with_quarantine_columns
from larder.quality.standards import annotate_standard
from larder.runtime import Run
from larder.sources.files import child
from larder.streaming.sinks import AppendSink, Sink, UpsertSink


class RoutedSinks(NamedTuple):
    """Sinks for a stream's accepted and rejected rows, each with its own query and checkpoint."""

    accepted: Sink
    rejected: Sink


def ingest_item_lines(lines: DataFrame, folder: str, run: Run) -> RoutedSinks:
    """Parse archived item lines into Bronze, routing malformed lines to a separate table.

    Lines can arrive out of order, so headers are detected by content rather than position.
    """
    item_set_by_file = {dataset.file_name: name for name, dataset in ITEM_SETS.items()}
    is_record = ~is_blank("line_text") & ~col("line_text").rlike(
        build_header_pattern(ITEM_COLUMNS)
    )
    records = lines.filter(
        col("file_name").isin(*item_set_by_file) & is_record
    ).withColumns(
        {
            "item_set": case_when("file_name", item_set_by_file),
            "fault": detect_line_error("line_text", ITEM_SCHEMA),
            "item": parse_line("line_text", ITEM_SCHEMA),
        }
    )
    metadata_columns = [
        current_timestamp().alias("_ingested_at"),
        concat_ws("/", "drop_name", "file_name").alias("_source_file"),
        lit(run.id).alias("_batch_id"),
    ]
    bronze_df = records.filter("fault IS NULL").select(
        "line_id", "drop_name", "item_set", "item.*", *metadata_columns
    )
    malformed_df = records.filter("fault IS NOT NULL").select(
        *lines.columns, "fault.*", *metadata_columns
    )
    return RoutedSinks(
        accepted=AppendSink(bronze_df, child(folder, "bronze")),
        rejected=AppendSink(malformed_df, child(folder, "malformed")),
    )


def route_items(items: Mapping[str, DataFrame], folder: str, run: Run) -> RoutedSinks:
    """Route each item set's valid rows to staging and its invalid rows to quarantine."""
    splits = {
        name: _validate_stream(stream, ITEM_SETS[name].name, run)
        for name, stream in items.items()
    }
    valid_df = union_with_label(
        "item_set", {name: result.valid for name, result in splits.items()}
    )
    invalid_df = union_with_label(
        "item_set", {name: result.invalid for name, result in splits.items()}
    )
    return RoutedSinks(
        accepted=AppendSink(valid_df, child(folder, "staging")),
        rejected=AppendSink(invalid_df, child(folder, "quarantine")),
    )


def keep_latest_orders(orders: DataFrame, folder: str, run: Run) -> RoutedSinks:
    """Upsert each order's latest valid row by ingestion time, and quarantine invalid rows.

    Ties are broken by the highest attribute values. Taking the maximum is independent of arrival
    order, so the stream needs no state beyond the target table.
    """
    valid_df, invalid_df = _validate_stream(orders, ORDERS.name, run)
    order_versions = valid_df.select(*ORDERS.columns, "_ingested_at")
    precedence = f"struct(_ingested_at, {', '.join(ORDERS.attributes)})"
    return RoutedSinks(
        accepted=UpsertSink(
            order_versions, child(folder, "orders"), ORDERS.key, precedence
        ),
        rejected=AppendSink(invalid_df, child(folder, "quarantine")),
    )


def _validate_stream(stream: DataFrame, dataset_name: str, run: Run) -> ValidationSplit:
    """Apply the standard rules, using the micro-batch timestamp instead of the run's start time."""
    now = current_timestamp()
    valid_df, invalid_df = split(
        annotate_standard(stream, dataset_name).withColumn("_dq_checked_at", now)
    )
    return ValidationSplit(
        valid_df,
        with_quarantine_columns(invalid_df, dataset_name, run).withColumn(
            "_quarantined_at", now
        ),
    )
