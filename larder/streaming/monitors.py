"""Streaming monitors that maintain tables of data quality findings and metrics.

No watermarks are set, because data can arrive days late and must still be counted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from larder.datasets import ITEM_SETS, Dataset
from larder.functions.measures import (
    REORDER_COUNT_COLUMNS,
    reorder_count_aggs,
    reorder_rate,
)
from larder.operators.gate import MAX_ERROR_RATE, evaluate_gate, with_empty_checks
from larder.operators.rules import split, summarize
from larder.operators.tally import union_all, sum_by_key
from larder.quality.standards import annotate_standard
from larder.streaming.sinks import FoldSink, Sink, UpsertSink


def monitor_error_rate(
    stream: DataFrame,
    dataset: Dataset,
    folder: str,
    window: str = "6 hours",
    max_error_rate: float = MAX_ERROR_RATE,
) -> Sink:
    """Track the quality summary and gate status per UTC-aligned ingestion time window."""
    summary_df = summarize(
        annotate_standard(stream, dataset.name), F.window("_ingested_at", window)
    )
    report_df = evaluate_gate(with_empty_checks(summary_df), max_error_rate).selectExpr(
        "window.start AS window_start",
        "total_rows",
        "invalid_rows",
        "error_rate",
        "status",
    )
    return UpsertSink(report_df, folder, ["window_start"])


def monitor_duplicate_keys(stream: DataFrame, dataset: Dataset, folder: str) -> Sink:
    """Track duplicate keys across the whole stream, with their first and last ingestion times."""
    key_counts = stream.groupBy(*dataset.key).agg(
        count("*").alias("row_count"),
        F.min("_ingested_at").alias("first_seen"),
        F.max("_ingested_at").alias("last_seen"),
    )
    return UpsertSink(key_counts.filter("row_count > 1"), folder, dataset.key)


def count_by_department(
    items: Mapping[str, DataFrame], products: DataFrame, folder: str
) -> Sink:
    """Maintain running counts and the reorder rate of valid items per department.

    ``items`` is keyed by item set. Unmatched products count under a null department. Each
    micro-batch is aggregated by product before joining ``products`` to avoid skew from best sellers.
    """
    annotated_df = union_all(
        annotate_standard(items[name], ITEM_SETS[name].name) for name in items
    )
    valid_df = split(annotated_df).valid.select("product_id", "reordered")
    columns = ["department_id", *REORDER_COUNT_COLUMNS]

    def update_totals(totals: DataFrame, batch_df: DataFrame) -> DataFrame:
        product_counts = batch_df.groupBy("product_id").agg(*reorder_count_aggs())
        enriched_df = product_counts.join(products, "product_id", "left")
        new_totals = sum_by_key(
            ["department_id"], totals.select(*columns), enriched_df.select(*columns)
        )
        return new_totals.select("*", reorder_rate())

    schema = "department_id bigint, occurrences bigint, reordered_items bigint, reorder_rate double"
    return FoldSink(valid_df, folder, schema, update_totals)
