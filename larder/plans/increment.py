"""Incremental refresh: merge a delivery into the published Silver tables and rebuild Gold."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from larder.datasets import DATASETS, ITEM_SETS, ORDERS, PRODUCTS, Delivery
from larder.marts.builders import USER_RATIOS
from larder.marts.model import IS_ELIGIBLE, GOLD_KEYS
from larder.operators.compare import count_changes
from larder.operators.joins import flag_matches, anti_join
from larder.operators.rules import Rule, annotate
from larder.operators.tally import union_all, union_with_label
from larder.plans.gold import build_reconciled_gold
from larder.plans.lake import Lake
from larder.plans.merge import BasketChanges, RowChanges
from larder.plans.quarantine import REJECTION_CAUSE
from larder.plans.salvage import IS_RETAINED, mark_orphans
from larder.plans.silver import GatedDelivery
from larder.quality.standards import RULES, annotate_standard
from larder.runtime import Run, map_concurrently, run_concurrently
from larder.sources.scratch import materialize

CATEGORY_RULES = (
    Rule("aisle_exists", PRODUCTS.name, "The aisle is published", "_known_aisle"),
    Rule(
        "department_exists",
        PRODUCTS.name,
        "The department is published",
        "_known_department",
    ),
)

# Floating-point sums, and ratios derived from them, vary slightly with summation order.
_APPROXIMATE_COLUMNS = ("days_since_prior_sum", *USER_RATIOS)


class IncrementalMergeResult(NamedTuple):
    """The six merged datasets and, in ``set_aside``, annotated rejected rows with their cause."""

    merged: Delivery
    set_aside: dict[str, DataFrame]


def refresh_incrementally(lake: Lake, incoming: Delivery, run: Run) -> DataFrame:
    """Merge a delivery into Silver, rebuild Gold and return change counts per table.

    Neither layer is written until the merged tables pass the quality gate and the rebuilt Gold
    tables reconcile; otherwise ``QualityGateError`` or ``ChecksFailedError`` is raised. The merge
    is idempotent.
    """
    before = _read_stored_tables(lake)
    merged, rejected = merge_delivery(lake.silver.delivery(), incoming, run)
    map_concurrently(
        merged.spark,
        lambda name: lake.quarantine.store(rejected[name], name, run),
        rejected,
    )
    gated_delivery = GatedDelivery.of(merged, run)
    silver_tables = gated_delivery.approved_tables()
    reconciled_gold = build_reconciled_gold(merged, gold=lake.gold)
    lake.silver.publish(silver_tables)
    lake.gold.publish(reconciled_gold.tables)

    after = _read_stored_tables(lake)
    return union_with_label(
        "layer",
        {name: _count_table_changes(before[name], after[name]) for name in after},
    )


def merge_delivery(
    published: Delivery, incoming: Delivery, run: Run
) -> IncrementalMergeResult:
    """Merge orders, baskets and products, then enforce referential integrity.

    Removes, in order: items with no matching product or no order in the same set, prior and train
    orders with no items, and products that are missing from the incoming catalogue and no longer
    referenced by any item. Each row keeps the ingestion metadata of the batch its values came from.
    """
    current_tables = {
        name: published[name].select(DATASETS[name].loaded_schema.names)
        for name in DATASETS
    }
    annotated_orders = annotate_standard(incoming.orders, ORDERS.name, run.started_at)
    annotated_products = _annotate_products(incoming.products, published, run)
    order_changes, product_changes, basket_changes = run_concurrently(
        published.spark,
        lambda: RowChanges.of(published.orders, annotated_orders, ORDERS),
        lambda: RowChanges.of(published.products, annotated_products, PRODUCTS),
        lambda: BasketChanges.of(incoming, run),
    )
    orders = order_changes.applied_to(current_tables[ORDERS.name])
    products = product_changes.applied_to(current_tables[PRODUCTS.name])
    items = basket_changes.applied_to(Delivery.of(current_tables).order_items)

    def mark_orphan_items(item_set: str) -> DataFrame:
        items_in_set = items.filter(col("item_set") == item_set).drop("item_set")
        marked_items = mark_orphans(
            _with_null_rejection_cause(items_in_set), products, "product_id"
        )
        orders_in_set = orders.filter(col("eval_set") == item_set)
        return materialize(
            mark_orphans(marked_items, orders_in_set, "order_id"), "merged-items"
        )

    items_by_set = map_concurrently(published.spark, mark_orphan_items, ITEM_SETS)
    marked_tables = {
        ITEM_SETS[item_set].name: df for item_set, df in items_by_set.items()
    }
    retained_items = union_all(marked_tables.values()).filter(IS_RETAINED)
    marked_orders = mark_orphans(
        _with_null_rejection_cause(orders),
        retained_items,
        "order_id",
        applies=IS_ELIGIBLE,
    )
    delisted_products = anti_join(published.products, incoming.products, PRODUCTS.key)
    retained_products = anti_join(
        products,
        anti_join(delisted_products, retained_items, PRODUCTS.key),
        PRODUCTS.key,
    )
    marked_tables[ORDERS.name], merged_products = run_concurrently(
        published.spark,
        lambda: materialize(marked_orders, "merged-orders"),
        lambda: materialize(retained_products, "merged-products"),
    )

    rejected = {ORDERS.name: order_changes.rejected, **basket_changes.rejected}
    for name, df in marked_tables.items():
        orphans_df = annotate_standard(
            df.filter(f"NOT {IS_RETAINED}"), name, run.started_at
        )
        rejected[name] = union_all([rejected[name], orphans_df])
    retained = {
        name: df.filter(IS_RETAINED).drop(REJECTION_CAUSE)
        for name, df in marked_tables.items()
    }
    return IncrementalMergeResult(
        merged=Delivery.of(
            current_tables | retained | {PRODUCTS.name: merged_products}
        ),
        set_aside=rejected | {PRODUCTS.name: product_changes.rejected},
    )


def _annotate_products(products: DataFrame, published: Delivery, run: Run) -> DataFrame:
    """Annotate incoming products with the standard rules and the ``CATEGORY_RULES``."""
    flagged_df = flag_matches(products, published.aisles, ["aisle_id"], "_known_aisle")
    flagged_df = flag_matches(
        flagged_df, published.departments, ["department_id"], "_known_department"
    )
    rules = [*RULES[PRODUCTS.name], *CATEGORY_RULES]
    annotated_df = annotate(flagged_df, PRODUCTS.name, rules, run.started_at)
    return annotated_df.drop("_known_aisle", "_known_department")


def _with_null_rejection_cause(df: DataFrame) -> DataFrame:
    return df.withColumn(REJECTION_CAUSE, lit(None).cast("string"))


def _read_stored_tables(lake: Lake) -> dict[str, dict[str, DataFrame]]:
    return {"silver": lake.silver.read(DATASETS), "gold": lake.gold.read(GOLD_KEYS)}


def _count_table_changes(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``count_changes`` results by ``table_name``, ignoring metadata columns."""

    def count_changes_for_table(name: str) -> DataFrame:
        if name in GOLD_KEYS:
            return count_changes(
                before[name], after[name], GOLD_KEYS[name], _APPROXIMATE_COLUMNS
            )
        dataset = DATASETS[name]
        return count_changes(
            before[name].select(*dataset.columns), after[name], dataset.key
        )

    return union_with_label(
        "table_name", {name: count_changes_for_table(name) for name in after}
    )
