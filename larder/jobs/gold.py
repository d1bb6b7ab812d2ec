"""Jobs that build and publish the Gold tables. Invalid input is rejected, never repaired."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from larder.datasets import Delivery
from larder.errors import ChecksFailedError
from larder.marts import model
from larder.marts.validation import VALIDATIONS, build_validation_tables
from larder.operators.checks import enforce_checks, run_checks
from larder.operators.tally import count_rows
from larder.plans.audit import audit_gold
from larder.plans.drills import simulate_gold_failure, simulate_release_failure
from larder.plans.gold import publish_gold
from larder.plans.lake import open_lake
from larder.runtime import Run
from larder.sources.inputs import incoming, standing
from larder.sources.reports import create_report_dataframe

log = logging.getLogger(__name__)

AUDIT_METRICS = (
    "product_rows",
    "item_rows",
    "order_rows",
    "user_rows",
    "eligible_orders",
    "reordered_items",
    "basket_item_sum",
    "basket_reordered_sum",
    "user_order_sum",
)


def gold_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension: the full catalog with aisle and department names.

    This is the single source of product labels for all reports. An invalid key or an unknown
    category raises ``ChecksFailedError``.
    """
    delivery = standing(spark, folder)
    return model.build_checked_dim_product(
        delivery.products, delivery.aisles, delivery.departments
    )


def gold_fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order item fact table: every prior and train item joined to its order.

    This precomputes the largest join for consumers. Raises ``ChecksFailedError`` if the join would
    drop or duplicate an item.
    """
    delivery = standing(spark, folder)
    return model.build_checked_fact_order_items(delivery.orders, delivery.order_items)


def gold_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order fact table: every order with its basket size and reorder metrics.

    The metrics are null for test orders, whose baskets are unknown; zeros would bias averages down.
    """
    delivery = standing(spark, folder)
    return model.build_checked_fact_orders(delivery.orders, delivery.order_items)


def gold_user_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Build the user aggregate: purchase volume, variety and frequency per user and eval set.

    Every ratio includes its numerator and denominator so it can be re-aggregated across users.
    """
    delivery = standing(spark, folder)
    return model.build_checked_user_behavior(delivery.orders, delivery.order_items)


def gold_publish(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the Gold stage on the standing delivery and report each table's row count.

    The four tables must be consistent with each other, so all are PUBLISHED or all are REFUSED.
    """
    gold = open_lake(spark, output).gold
    try:
        status, row_counts = "PUBLISHED", publish_gold(standing(spark, folder), gold)
    except ChecksFailedError as exc:
        log.warning("%s", exc)
        status, row_counts = "REFUSED", {}
    return create_report_dataframe(
        spark,
        [(name, status, row_counts.get(name)) for name in model.GOLD_KEYS],
        "table_name string, status string, row_count bigint",
    )


def gold_refusal(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the Gold stage on the ungated incoming delivery and count failed rows per precondition.

    Gold does not rely on the quality gate: it publishes only if its own twelve checks pass.
    """
    source = incoming(spark, folder)
    try:
        enforce_checks(model.get_source_tables(source), model.PRECONDITIONS)
        publish_gold(source, open_lake(spark, output).gold)
        is_rejected, failed_checks = False, {}
    except ChecksFailedError as exc:
        log.warning("%s", exc)
        is_rejected, failed_checks = True, exc.details.get("failed_checks", {})
    check_names = dict.fromkeys(check.name for check in model.PRECONDITIONS)
    return create_report_dataframe(
        spark,
        [(name, failed_checks.get(name, 0), is_rejected) for name in check_names],
        "check_name string, failed_rows bigint, refused boolean",
    )


def gold_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Build Gold without publishing it and report every output validation with its row counts.

    This is a dry run of the audit: failed validations are reported instead of stopping the job.
    Raises ``ChecksFailedError`` if the source data could cause join fan-out.
    """
    source = standing(spark, folder)
    enforce_checks(model.get_source_tables(source), model.BUILD_PRECONDITIONS)
    gold_tables = model.get_staged_dataframes(model.stage_gold_tables(source))
    return run_checks(build_validation_tables(gold_tables, source), VALIDATIONS).select(
        "check_name", "status", "failed_rows", "total_rows"
    )


def gold_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish Gold with full validation and return its totals before and after the write.

    The tables are read back and compared row by row, and a JSON audit record is written alongside
    them. Source row counts are expected to match those taken at the start of the job.
    """
    source = standing(spark, folder)
    record = audit_gold(
        source, open_lake(spark, output).gold, Run(), count_rows(source)
    )
    return create_report_dataframe(
        spark,
        [
            (phase, *map(totals.get, AUDIT_METRICS))
            for phase, totals in record["phases"].items()
        ],
        ", ".join(["phase string", *(f"{name} bigint" for name in AUDIT_METRICS)]),
    )


def gold_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a Gold write that is committed but reported as failed, followed by a retry.

    Returns each table's state and visible row count after each attempt; the retry is idempotent.
    """
    return simulate_gold_failure(standing(spark, folder), open_lake(spark).gold).drop(
        "layer"
    )


def release_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a release that fails midway, showing that readers still see the previous release.

    The first release covers the prior history and the second the full standing delivery.
    """
    full_delivery = standing(spark, folder)
    return simulate_release_failure(
        _filter_to_prior(full_delivery), full_delivery, open_lake(spark).gold
    )


def _filter_to_prior(delivery: Delivery) -> Delivery:
    return delivery.replacing(
        orders=delivery.orders.filter("eval_set = 'prior'"),
        order_products_train=delivery.train.filter("false"),
    )
