"""Readers for the job input folder, which has one ``<table>.parquet`` file or folder per table.

The *standing* delivery has passed the quality gate; the *incoming* delivery is loaded but not yet
validated. Both share the aisles and departments tables with the *branch*, another store whose
validated delivery is in the same folder, along with the Gold tables published from it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructType

from larder.datasets import DATASETS, ITEM_SETS, Dataset, Delivery, build_schema
from larder.sources import files

STANDING_TABLES = {
    "orders": "basket_orders",
    "products": "products",
    "aisles": "aisles",
    "departments": "departments",
    "order_products_prior": "order_products_prior",
    "order_products_train": "order_products_train",
}
INCOMING_TABLES = {
    "orders": "incoming_orders",
    "products": "incoming_products",
    "aisles": "aisles",
    "departments": "departments",
    "order_products_prior": "incoming_prior",
    "order_products_train": "incoming_train",
}
LINES_TABLE = "csv_lines"
LINES_SCHEMA = build_schema(
    line_id=LongType(),
    drop_name=StringType(),
    file_name=StringType(),
    line_text=StringType(),
)

FILES_PER_BATCH = 1000

# By default Spark ignores files a week older than the newest it has seen. Late-arriving files keep
# their modification time when moved into place, so the limit is effectively disabled.
_MAX_FILE_AGE = "36500d"


def read_table(
    spark: SparkSession, folder: str, table: str, schema: StructType | None = None
) -> DataFrame:
    """Read an input table. Passing ``schema`` avoids a schema inference job."""
    return spark.read.load(_path(folder, table), "parquet", schema)


def stream_table(
    spark: SparkSession, folder: str, table: str, schema: StructType
) -> DataFrame:
    """Read an input table as a stream that also picks up files added later."""
    # File streams accept only folders and globs; the braces form a glob that also matches a file.
    pattern = _path(folder, f"{{{table}}}")
    reader = spark.readStream.options(
        maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(pattern)


def standing(spark: SparkSession, folder: str) -> Delivery:
    return _read_delivery(spark, folder, STANDING_TABLES)


def incoming(spark: SparkSession, folder: str) -> Delivery:
    return _read_delivery(spark, folder, INCOMING_TABLES)


def read_branch_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Read the branch's delivery, splitting its combined items table by ``item_set``."""
    items = read_table(spark, folder, "branch_items")
    items_by_dataset = {
        dataset.name: items.filter(items.item_set == item_set).drop("item_set")
        for item_set, dataset in ITEM_SETS.items()
    }
    branch_tables = {"orders": "branch_orders", "products": "branch_products"}
    tables = (
        STANDING_TABLES
        | branch_tables
        | dict.fromkeys(items_by_dataset, "branch_items")
    )
    return _read_delivery(spark, folder, tables).replacing(**items_by_dataset)


def branch_gold(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the branch's Gold tables. They are stored as one table and share its combined schema."""
    gold_df = read_table(spark, folder, "branch_gold")
    return {name: gold_df.filter(gold_df.table_name == name) for name in names}


def stream_incoming(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    return stream_table(
        spark, folder, INCOMING_TABLES[dataset.name], dataset.loaded_schema
    )


def read_archived_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES_TABLE, LINES_SCHEMA)


def stream_archived_lines(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, LINES_TABLE, LINES_SCHEMA)


def _read_delivery(
    spark: SparkSession, folder: str, tables: Mapping[str, str]
) -> Delivery:
    def read_dataset(name: str) -> DataFrame:
        return read_table(spark, folder, tables[name], DATASETS[name].loaded_schema)

    def get_version(name: str) -> str:
        path = _path(folder, tables[name])
        return f"{path}@{files.get_modification_time(spark, path)}"

    return Delivery(read_dataset, get_version)


def _path(folder: str, table: str) -> str:
    return files.child(folder, f"{table}.parquet")
