"""Salvage the valid, referentially consistent subset of a rejected delivery.

The subset is a candidate for manual review. It is stored separately from Silver and goes through
the same quality gate as any delivery. Every rejected row is quarantined with its rejection cause.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from larder.datasets import DATASETS, ITEM_SETS, PRIOR, TRAIN, Delivery
from larder.marts.model import IS_ELIGIBLE
from larder.operators.gate import GateDecision
from larder.operators.joins import flag_matches
from larder.operators.rules import IS_INVALID, IS_VALID
from larder.operators.tally import union_all, union_with_label
from larder.plans.quarantine import REJECTION_CAUSE, INVALID, Quarantine
from larder.plans.silver import GatedDelivery
from larder.quality.findings import repeated_keys
from larder.quality.standards import annotate_standard
from larder.runtime import Run, map_concurrently
from larder.sources.scratch import materialize
from larder.sources.tables import Layer

REPEATED = "REPEATED_KEY"
UNLINKED = "UNLINKED"
IS_RETAINED = f"{REJECTION_CAUSE} IS NULL"


class SalvageResult(NamedTuple):
    """Per-dataset row counts by outcome (``accounts``) and gate ``decisions`` on retained rows."""

    accounts: DataFrame
    decisions: dict[str, GateDecision]


def salvage(
    delivery: Delivery, candidates: Layer, quarantine: Quarantine, run: Run
) -> SalvageResult:
    """Write the consistent subset to ``candidates`` and all other rows to ``quarantine``."""
    marked_tables = mark_rejected_rows(delivery)
    retained_tables = filter_retained_rows(marked_tables)

    def write_dataset(name: str) -> None:
        rejected_df = marked_tables[name].filter(f"NOT {IS_RETAINED}")
        quarantine.store(
            annotate_standard(rejected_df, name, run.started_at), name, run
        )
        candidates.write(name, retained_tables[name])

    map_concurrently(candidates.spark, write_dataset, marked_tables)
    row_counts = {
        name: df.selectExpr(
            "count(*) AS total_rows",
            f"count_if({REJECTION_CAUSE} = '{INVALID}') AS invalid_rows",
            f"count_if({REJECTION_CAUSE} = '{REPEATED}') AS repeated_rows",
            f"count_if({REJECTION_CAUSE} = '{UNLINKED}') AS unlinked_rows",
            f"count_if({IS_RETAINED}) AS kept_rows",
        )
        for name, df in marked_tables.items()
    }
    decisions = GatedDelivery.of(candidates.delivery(), run).decisions
    return SalvageResult(union_with_label("dataset", row_counts), dict(decisions))


def filter_retained_rows(marked_tables: Mapping[str, DataFrame]) -> Delivery:
    """Return the rows that ``mark_rejected_rows`` did not reject."""
    return Delivery.of(
        {
            name: df.filter(IS_RETAINED).drop(REJECTION_CAUSE)
            for name, df in marked_tables.items()
        }
    )


def mark_rejected_rows(delivery: Delivery) -> dict[str, DataFrame]:
    """Add a rejection cause to every row, or null if the row is retained.

    Invalid rows are rejected first, then all rows with duplicate keys, then orphans: products
    without a category, items without a product or order, and orders without items. The last step
    creates no new orphans, so one pass is enough.
    """
    spark = delivery.spark
    marked_tables = map_concurrently(
        spark,
        lambda name: _mark_invalid_and_duplicate_rows(delivery[name], name),
        delivery,
    )

    def get_retained_rows(name: str) -> DataFrame:
        return marked_tables[name].filter(IS_RETAINED)

    def materialize_tables(*names: str) -> None:
        marked_tables.update(
            map_concurrently(
                spark, lambda name: materialize(marked_tables[name], name), names
            )
        )

    products = mark_orphans(
        marked_tables["products"], get_retained_rows("aisles"), "aisle_id"
    )
    marked_tables["products"] = mark_orphans(
        products, get_retained_rows("departments"), "department_id"
    )
    materialize_tables("orders", "products", "aisles", "departments")

    for item_set, dataset in ITEM_SETS.items():
        orders = get_retained_rows("orders").filter(col("eval_set") == item_set)
        items = mark_orphans(
            marked_tables[dataset.name], get_retained_rows("products"), "product_id"
        )
        marked_tables[dataset.name] = mark_orphans(items, orders, "order_id")
    materialize_tables(PRIOR.name, TRAIN.name)

    items = union_all([get_retained_rows(PRIOR.name), get_retained_rows(TRAIN.name)])
    marked_tables["orders"] = mark_orphans(
        marked_tables["orders"], items, "order_id", applies=IS_ELIGIBLE
    )
    materialize_tables("orders")
    return marked_tables


def _mark_invalid_and_duplicate_rows(df: DataFrame, dataset: str) -> DataFrame:
    key = DATASETS[dataset].key
    annotated_df = annotate_standard(df, dataset)
    # Materialize the duplicate keys so Spark can broadcast a small set instead of shuffling rows.
    duplicate_keys = materialize(
        repeated_keys(annotated_df.filter(IS_VALID), key), "repeated-keys"
    )
    cause_sql = (
        f"CASE WHEN {IS_INVALID} THEN '{INVALID}' WHEN _repeated THEN '{REPEATED}' END"
    )
    flagged_df = flag_matches(annotated_df, duplicate_keys, key, "_repeated")
    return flagged_df.select(*df.columns, expr(cause_sql).alias(REJECTION_CAUSE))


def mark_orphans(
    df: DataFrame, reference_df: DataFrame, join_key: str, applies: str = "true"
) -> DataFrame:
    """Mark retained rows with no match in ``reference_df``, where the ``applies`` SQL is true."""
    cause_sql = f"coalesce({REJECTION_CAUSE}, if({applies} AND NOT _linked, '{UNLINKED}', NULL))"
    flagged_df = flag_matches(df, reference_df, [join_key], "_linked")
    return flagged_df.withColumn(REJECTION_CAUSE, expr(cause_sql)).drop("_linked")
