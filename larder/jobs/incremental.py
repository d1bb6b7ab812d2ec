"""Jobs that process the valid subset of the incoming delivery instead of rejecting all of it.

Merges start from their previous result in ``output`` if present, otherwise the standing delivery.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from larder.datasets import ORDERS, PRODUCTS, Dataset
from larder.marts.builders import USER_KEY
from larder.marts.history import expire_missing_keys, build_scd2_history
from larder.marts.model import ITEMS, USER_BEHAVIOR
from larder.operators.rules import split
from larder.operators.tally import union_all
from larder.plans import merge
from larder.plans.gold import publish_gold
from larder.plans.increment import refresh_incrementally
from larder.plans.lake import open_lake
from larder.plans.quarantine import Quarantine
from larder.plans.salvage import salvage
from larder.plans.silver import GatedDelivery
from larder.quality.standards import annotate_standard
from larder.runtime import Run, run_concurrently
from larder.sources.files import child
from larder.sources.inputs import incoming, standing
from larder.sources.scratch import resolve_output_folder
from larder.sources.tables import Layer

log = logging.getLogger(__name__)


def merge_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert each order's latest valid version and return all orders with their merge action.

    Invalid rows and conflicting versions are quarantined. Orders are never deleted.
    """
    return _merge_rows(spark, folder, output, ORDERS).with_actions()


def merge_catalog(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge a full catalog snapshot and return all products with their merge action.

    Products absent from the snapshot are deleted; those with invalid incoming rows are retained.
    """
    return _merge_rows(
        spark, folder, output, PRODUCTS, delete_absent=True
    ).with_actions()


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 product history across both deliveries, with validity periods.

    A merge keeps only the latest version; this shows when a product was renamed, moved or removed.
    """
    incoming_df = incoming(spark, folder).products
    annotated_df = annotate_standard(
        union_all([standing(spark, folder).products, incoming_df]), PRODUCTS.name
    )
    return expire_missing_keys(
        build_scd2_history(split(annotated_df).valid, PRODUCTS), incoming_df, PRODUCTS
    )


def merge_baskets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert each fully valid incoming basket as a unit, and return all baskets with their origin.

    An item-level merge would combine two versions into a basket that was never ordered.
    """
    return _merge_items(spark, folder, output).summary()


def refresh_user_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate writing the user aggregate, merging orders and baskets, and then refreshing it.

    Only users affected by the merges are recomputed.
    """
    baseline = standing(spark, folder)
    root = resolve_output_folder(spark)
    table = Layer(spark, "merged", child(root, "merged")).table(USER_BEHAVIOR)
    _, merged_orders, merged_items = run_concurrently(
        spark,
        lambda: table.replace(
            merge.compute_user_measures(baseline.orders, baseline.order_items)
        ),
        lambda: _merge_rows(spark, folder, root, ORDERS),
        lambda: _merge_items(spark, folder, root),
    )
    return merge.update_user_measures(table, merged_orders, merged_items).select(
        *USER_KEY,
        "orders_observed",
        "orders_with_items",
        "total_items",
        "reordered_items",
        "distinct_products",
        "reorder_rate",
    )


def incremental_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the incoming delivery into Silver, rebuild Gold, and count the changes per table.

    Invalid and orphaned rows are quarantined, and the remaining rows must pass the quality gate.
    If ``output`` has no Gold tables yet, it is first bootstrapped from the standing delivery.
    """
    lake = open_lake(spark, output)
    if not lake.gold.table(USER_BEHAVIOR).exists():
        GatedDelivery.of(standing(spark, folder), Run()).publish(lake.silver)
        publish_gold(lake.silver.delivery(), lake.gold)
    return refresh_incrementally(lake, incoming(spark, folder), Run())


def salvage_delivery(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the consistent subset of the incoming delivery and account for every excluded row.

    The subset shows what could be published if the producer cannot send a correction in time.
    """
    result = salvage(
        incoming(spark, folder),
        *_open_target_and_quarantine(spark, output, "candidates"),
        Run(),
    )
    for name, decision in result.decisions.items():
        log.info(
            "The remainder of %s is %s: %s", name, decision.status, decision.reason
        )
    return result.accounts


def _open_target_and_quarantine(
    spark: SparkSession, output: str | None, layer_name: str
) -> tuple[Layer, Quarantine]:
    root = resolve_output_folder(spark, output)
    return Layer(spark, layer_name, child(root, layer_name)), Quarantine(
        spark, child(root, "quarantine")
    )


def _merge_rows(
    spark: SparkSession,
    folder: str,
    output: str | None,
    dataset: Dataset,
    delete_absent: bool = False,
) -> merge.MergedRows:
    merged_layer, quarantine = _open_target_and_quarantine(spark, output, "merged")
    target = merged_layer.table(dataset.name)
    current_df = (
        target.read() if target.exists() else standing(spark, folder)[dataset.name]
    )
    updates_df = incoming(spark, folder)[dataset.name]
    return merge.merge_rows(
        current_df, updates_df, dataset, target, quarantine, Run(), delete_absent
    )


def _merge_items(
    spark: SparkSession, folder: str, output: str | None
) -> merge.MergedBaskets:
    merged_layer, quarantine = _open_target_and_quarantine(spark, output, "merged")
    target = merged_layer.table(ITEMS)
    current_df = (
        target.read() if target.exists() else standing(spark, folder).order_items
    )
    return merge.merge_items(
        current_df, incoming(spark, folder), target, quarantine, Run()
    )
