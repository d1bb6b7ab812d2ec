"""Synthetic shop data small enough to verify by hand, and helpers for building test inputs."""

from __future__ import annotations

import csv
import io
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.datasets import DATASETS, Dataset, Delivery

Rows = Iterable[Sequence]

# User 1's last order is a train order and user 2's is a test order. Product 104 is never ordered.
ROWS = {
    "orders": [
        (11, 1, "prior", 1, 0, 7, None),
        (12, 1, "prior", 2, 3, 18, 0.0),
        (13, 1, "prior", 3, 6, 23, 9.0),
        (14, 1, "train", 4, 2, 0, 30.0),
        (21, 2, "prior", 1, 5, 12, None),
        (22, 2, "test", 2, 1, 9, 6.0),
    ],
    "products": [
        (101, "Rye Loaf", 1, 7),
        (102, 'Bagel, 4" wide', 1, 7),
        (103, "Sencha", 2, 8),
        (104, "Rooibos", 3, 8),
    ],
    "aisles": [(1, "bakery"), (2, "tea"), (3, "tea")],
    "departments": [(7, "fresh"), (8, "drinks")],
    "order_products_prior": [
        (11, 101, 1, 0),
        (11, 103, 2, 0),
        (12, 101, 1, 1),
        (13, 102, 1, 0),
        (13, 101, 2, 1),
        (13, 103, 3, 1),
        (21, 103, 1, 0),
    ],
    "order_products_train": [(14, 103, 1, 1), (14, 102, 2, 1)],
}
ROW_COUNTS = {name: len(rows) for name, rows in ROWS.items()}
GOLD_ROW_COUNTS = {
    "gold_dim_product": 4,
    "gold_fact_order_items": 9,
    "gold_fact_orders": 6,
    "gold_user_behavior": 4,
}


def hour(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after the first load."""
    return datetime(2026, 3, 7, tzinfo=UTC) + timedelta(hours=offset)


def with_extra_rows(**extra: Rows) -> dict[str, list]:
    """Return the default rows of each named dataset with the extra rows appended."""
    return {name: [*ROWS[name], *rows] for name, rows in extra.items()}


def arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def bronze_arrow_table(dataset: Dataset, rows: Rows) -> pa.Table:
    """Build an Arrow table with ingestion metadata columns.

    An optional value after a row's business columns sets its ingestion ``hour``.
    """
    num_columns = len(dataset.columns)

    def add_metadata(row: Sequence) -> tuple:
        (load_hour,) = row[num_columns:] or [0]
        return (
            *row[:num_columns],
            hour(load_hour),
            dataset.file_name,
            f"load-{int(load_hour)}",
        )

    return arrow_table(map(add_metadata, rows), dataset.loaded_schema)


def create_df(spark: SparkSession, rows: Rows, schema_ddl: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, StructType.fromDDL(schema_ddl)))


def create_bronze_df(
    spark: SparkSession, dataset: Dataset, rows: Rows | None = None
) -> DataFrame:
    """Create a Bronze DataFrame from ``rows``, defaulting to the dataset's entry in ``ROWS``."""
    rows = ROWS[dataset.name] if rows is None else rows
    return spark.createDataFrame(bronze_arrow_table(dataset, rows))


def delivery(spark: SparkSession, **overrides: Rows) -> Delivery:
    """Build a delivery of the six Bronze tables, with optional row overrides per dataset."""
    return Delivery(
        lambda name: create_bronze_df(spark, DATASETS[name], overrides.get(name))
    )


def csv_lines(dataset: Dataset, rows: Rows) -> list[str]:
    """Return a CSV header and one line per row. String rows are passed through unchanged."""

    def format_row(row: Sequence) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(row)
        return buffer.getvalue()

    return [
        row if isinstance(row, str) else format_row(row)
        for row in [dataset.columns, *rows]
    ]


def write_source_csvs(folder: Path | str, **overrides: Rows) -> str:
    """Write the six source CSV files, with optional row overrides per dataset."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in (ROWS | overrides).items():
        lines = csv_lines(DATASETS[name], rows)
        Path(folder, DATASETS[name].file_name).write_text(
            "\n".join(lines) + "\n", "utf-8"
        )
    return str(folder)


def write_inputs(
    folder: Path, tables: Mapping[str, pa.Table], days_old: int = 0
) -> str:
    """Append one Parquet part file to each of the given tables in a job input folder."""
    mtime = (datetime.now(UTC) - timedelta(days=days_old)).timestamp()
    for name, table in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(table, part_file)
        os.utime(part_file, (mtime, mtime))
    return str(folder)


def snapshot(folder: Path | str) -> dict[Path, bytes]:
    """Return the contents of every file under ``folder``, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }
