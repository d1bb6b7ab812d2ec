"""Row-level lineage from each Gold row to its source datasets and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.datasets import (
    AISLES,
    DEPARTMENTS,
    ORDERS,
    PRIOR,
    PRODUCTS,
    TRAIN,
    Dataset,
    Delivery,
)
from larder.marts.builders import USER_KEY
from larder.marts.model import (
    DIM_PRODUCT,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    GOLD_KEYS,
    USER_BEHAVIOR,
)
from larder.operators.tally import (
    with_unit_count,
    union_all,
    union_with_label,
    sum_by_key,
)

LINEAGE_TABLE = "gold_lineage"

_ORIGIN_COLUMNS = ("dataset", "_batch_id", "_source_file")


def build_row_lineage(source: Delivery) -> DataFrame:
    """Return one row per Gold row and contributing batch and file. Assumes a valid delivery.

    Each row has the ``table_name``, that table's key, the origin columns and the number of
    ``source_rows`` from that origin. ``shared_id`` identifies a source row that feeds many Gold
    rows, such as an aisle.
    """

    def union_sources(*datasets: Dataset) -> DataFrame:
        return union_with_label(
            "dataset", {dataset.name: source[dataset.name] for dataset in datasets}
        )

    def build_direct_lineage(table: str, source_df: DataFrame) -> DataFrame:
        return with_unit_count(
            source_df, [*GOLD_KEYS[table], *_ORIGIN_COLUMNS], "source_rows"
        )

    def build_aggregate_lineage(table: str, source_df: DataFrame) -> DataFrame:
        return sum_by_key(
            [*GOLD_KEYS[table], *_ORIGIN_COLUMNS],
            build_direct_lineage(table, source_df),
        )

    def build_parent_lineage(
        table: str, child_df: DataFrame, parent: Dataset
    ) -> DataFrame:
        [join_key] = parent.key
        joined = child_df.drop(*_ORIGIN_COLUMNS).join(
            union_sources(parent).select(join_key, *_ORIGIN_COLUMNS), join_key
        )
        return joined.selectExpr(
            *GOLD_KEYS[table],
            *_ORIGIN_COLUMNS,
            "1 AS source_rows",
            f"{join_key} AS shared_id",
        )

    products = union_sources(PRODUCTS)
    orders = union_sources(ORDERS)
    items = union_sources(PRIOR, TRAIN)
    user_items = items.join(orders.select("order_id", *USER_KEY), "order_id")
    lineage_by_table = {
        DIM_PRODUCT: [
            build_direct_lineage(DIM_PRODUCT, products),
            build_parent_lineage(DIM_PRODUCT, products, AISLES),
            build_parent_lineage(DIM_PRODUCT, products, DEPARTMENTS),
        ],
        FACT_ORDER_ITEMS: [
            build_direct_lineage(FACT_ORDER_ITEMS, items),
            build_parent_lineage(FACT_ORDER_ITEMS, items, ORDERS),
        ],
        FACT_ORDERS: [
            build_direct_lineage(FACT_ORDERS, orders),
            build_aggregate_lineage(FACT_ORDERS, items),
        ],
        USER_BEHAVIOR: [
            build_aggregate_lineage(USER_BEHAVIOR, orders),
            build_aggregate_lineage(USER_BEHAVIOR, user_items),
        ],
    }
    return union_with_label(
        "table_name", {table: union_all(dfs) for table, dfs in lineage_by_table.items()}
    )


def summarize_lineage_by_load(lineage: DataFrame) -> DataFrame:
    """Count ``source_rows`` and dependent ``gold_rows`` per table, dataset and batch.

    Each row is counted once, regardless of how many other rows it is linked to.
    """
    group_columns = ["table_name", "dataset", "_batch_id"]
    gold_key_columns = sorted(set().union(*GOLD_KEYS.values()))
    shared_rows = (
        lineage.filter("shared_id IS NOT NULL")
        .select(*group_columns, "shared_id")
        .distinct()
    )
    return sum_by_key(
        group_columns,
        lineage.filter("shared_id IS NULL").select(*group_columns, "source_rows"),
        with_unit_count(shared_rows, group_columns, "source_rows"),
        with_unit_count(
            lineage.select(*group_columns, *gold_key_columns).distinct(),
            group_columns,
            "gold_rows",
        ),
    )
