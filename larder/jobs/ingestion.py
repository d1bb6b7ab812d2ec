"""Ingestion jobs for the ``csv_lines`` line archive. Each file drop is processed independently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import TypeVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from larder.datasets import DATASETS, ORDERS, PRODUCTS, Dataset
from larder.errors import DataQualityError
from larder.operators.tally import count_rows, union_all
from larder.plans.bronze import load_bronze
from larder.plans.lake import Lake
from larder.plans.refresh import RefreshFailed, refresh
from larder.runtime import Run, map_concurrently
from larder.sources import line_archive
from larder.sources.csv_files import (
    read_verified_csv,
    parse_records,
    resolve_source_path,
)
from larder.sources.files import child
from larder.sources.inputs import read_archived_lines
from larder.sources.reports import create_report_dataframe
from larder.sources.scratch import resolve_output_folder, new_scratch_path

log = logging.getLogger(__name__)

Outcome = TypeVar("Outcome")

# Each drop has its own folders and Spark jobs, so drops are processed in batches of this size.
DROPS_PER_BATCH = 1000


def source_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the file for each drop and dataset exists and has the expected header.

    ``drop_ready`` tells an operator whether the drop is ready to load.
    """
    return line_archive.check_source_files(read_archived_lines(spark, folder))


def malformed_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List all lines with the wrong field count or a numeric value invalid for its column type.

    A strict load fails on the first malformed line; this reports all of them to the producer.
    """
    return line_archive.find_malformed_lines(read_archived_lines(spark, folder))


def read_products_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the products CSV from every drop, preserving product names verbatim.

    Files with an invalid header or a malformed line are logged and skipped.
    """

    def validate_source(lake: Lake) -> str:
        read_verified_csv(spark, lake.raw, PRODUCTS)
        return resolve_source_path(spark, lake.raw, PRODUCTS)

    archive_df = read_archived_lines(spark, folder)
    text_schema = StructType.fromDDL("value string")
    return parse_records(
        _read_accepted(archive_df, PRODUCTS, validate_source, "text", text_schema),
        PRODUCTS,
    )


def ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a reload: load every drop's orders into Bronze twice and return the stored rows.

    The second load overwrites the first, so every line appears once, with the second batch ID.
    """

    def load_twice(lake: Lake) -> str:
        for _ in range(2):
            load_bronze(lake.raw, lake.bronze, Run(), [ORDERS])
        return lake.bronze.table(ORDERS.name).location()

    archive_df = read_archived_lines(spark, folder)
    return _read_accepted(
        archive_df, ORDERS, load_twice, "parquet", ORDERS.loaded_schema
    )


def bronze_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the Bronze stage for every drop and report each dataset's status and row count.

    A dataset is WRITTEN, FAILED on a malformed line, or NOT_STARTED because an earlier one failed
    or the drop did not pass the preflight check.
    """
    columns = "dataset string, status string, row_count bigint"
    return _build_drop_report(
        read_archived_lines(spark, folder), _try_load_bronze, columns, output
    )


def full_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process every drop from CSV through Bronze and the quality gate to Gold; report each stage.

    A stage that rejects its input is FAILED and downstream stages are SKIPPED. Any other error,
    such as a storage failure, is raised.
    """
    columns = "stage string, status string, rows_written bigint"
    return _build_drop_report(
        read_archived_lines(spark, folder), _try_refresh, columns, output
    )


def _try_load_bronze(lake: Lake) -> list[tuple[str, str, int | None]]:
    """Try to load all datasets and return each one's name, status and stored row count."""
    try:
        written_tables, failed_table = load_bronze(lake.raw, lake.bronze, Run()), None
    except DataQualityError as exc:
        log.warning("%s", exc)
        written_tables = lake.bronze.read(exc.details.get("completed_tables", []))
        failed_table = exc.details.get("failed_table")
    row_counts = count_rows(written_tables)
    statuses = {failed_table: "FAILED", **dict.fromkeys(row_counts, "WRITTEN")}
    return [
        (name, statuses.get(name, "NOT_STARTED"), row_counts.get(name))
        for name in DATASETS
    ]


def _try_refresh(lake: Lake) -> list[tuple[str, str, int | None]]:
    """Try to run all stages and return each one's name, status and number of rows written."""
    try:
        report = refresh(lake)
    except RefreshFailed as exc:
        if not isinstance(exc.__cause__, DataQualityError):
            raise
        log.warning("%s: %s", exc, exc.__cause__)
        report = exc.report
    return [
        (name, stage.status, stage.rows_written)
        for name, stage in report.stages.items()
    ]


def _for_each_drop(
    archive_df: DataFrame,
    datasets: Iterable[Dataset],
    process_fn: Callable[[Lake], Outcome],
    output: str | None = None,
) -> Iterator[dict[Row, Outcome]]:
    """Unpack the datasets' files, run ``process_fn`` per drop and yield one or more result batches.

    Each drop gets a lake whose raw folder holds its unpacked files, so Bronze can reference them.
    """
    spark = archive_df.sparkSession
    root = resolve_output_folder(spark, output)

    def process_drop(drop: Row) -> Outcome:
        return process_fn(Lake.at(spark, child(root, drop.drop_key), raw=drop.folder))

    drops_df = line_archive.unpack_archive(
        archive_df, datasets, new_scratch_path(spark, "raw", within=root)
    )
    drops = drops_df.toLocalIterator()
    while True:
        batch = list(islice(drops, DROPS_PER_BATCH))
        yield map_concurrently(spark, process_drop, batch)
        if len(batch) < DROPS_PER_BATCH:
            return


def _build_drop_report(
    archive_df: DataFrame,
    process_fn: Callable[[Lake], list[tuple]],
    columns: str,
    output: str | None,
) -> DataFrame:
    """Union the rows ``process_fn`` returns per drop, as ``drop_name`` followed by ``columns``."""
    return union_all(
        create_report_dataframe(
            archive_df.sparkSession,
            [(drop.drop_name, *row) for drop, rows in batch.items() for row in rows],
            f"drop_name string, {columns}",
        )
        for batch in _for_each_drop(archive_df, DATASETS.values(), process_fn, output)
    )


def _read_accepted(
    archive_df: DataFrame,
    dataset: Dataset,
    resolve_path: Callable[[Lake], str],
    file_format: str,
    schema: StructType,
) -> DataFrame:
    """Read each path returned by ``resolve_path`` and add ``drop_name``, skipping rejected drops."""
    spark = archive_df.sparkSession

    def try_resolve_path(lake: Lake) -> str | None:
        try:
            return resolve_path(lake)
        except DataQualityError as exc:
            log.warning("Rejected %s: %s", dataset.file_name, exc)
            return None

    def read_batch(batch: dict[Row, str | None]) -> DataFrame:
        lookup_rows = [(drop.drop_key, drop.drop_name) for drop in batch]
        lookup_df = broadcast(
            create_report_dataframe(
                spark, lookup_rows, "drop_key string, drop_name string"
            )
        )
        df = spark.read.load(
            [path for path in batch.values() if path], file_format, schema
        )
        keyed_df = df.withColumn(
            "drop_key", line_archive.extract_drop_key("_metadata.file_path")
        )
        return keyed_df.join(lookup_df, "drop_key").select("drop_name", *schema.names)

    return union_all(
        map(read_batch, _for_each_drop(archive_df, [dataset], try_resolve_path))
    )
