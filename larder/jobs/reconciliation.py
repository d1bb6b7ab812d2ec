"""Jobs that reconcile the incoming delivery against the current one or against its own totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators import compare
from larder.operators.tally import count_rows, union_with_label
from larder.quality import impact, staleness
from larder.runtime import map_concurrently
from larder.sources.inputs import incoming, standing

# Columns whose value distribution is expected to be stable across deliveries.
DRIFT_COLUMNS = {
    "orders": ["eval_set", "order_dow", "order_hour_of_day", "days_since_prior_order"],
    "products": ["aisle_id", "department_id"],
    "order_products_prior": ["product_id", "add_to_cart_order", "reordered"],
    "order_products_train": ["product_id", "add_to_cart_order", "reordered"],
}


def baseline_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each incoming dataset's row count with its baseline in the current delivery."""
    return compare.compare_counts(
        incoming(spark, folder), count_rows(standing(spark, folder))
    )


def delivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Count the business rows found in both deliveries or in only one, including duplicates."""
    return compare.diff_tables(
        standing(spark, folder).business().redelivered(), incoming(spark, folder)
    )


def distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distribution drift in codes, categories and products since the last delivery.

    Catches upstream changes that pass validation, such as a new time zone or an inverted flag.
    """
    baseline = standing(spark, folder)
    delivery = incoming(spark, folder)

    def measure_dataset_drift(name: str) -> DataFrame:
        return compare.measure_drift(
            baseline[name].select(DRIFT_COLUMNS[name]), delivery[name]
        )

    return union_with_label(
        "dataset", map_concurrently(spark, measure_dataset_drift, DRIFT_COLUMNS)
    )


def table_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint the datasets of both deliveries for cheap change detection.

    Each dataset is also written in a different row order; ``copy_matches`` indicates whether that
    copy has the same fingerprint.
    """
    deliveries = {
        "standing": standing(spark, folder),
        "incoming": incoming(spark, folder),
    }
    fingerprints = map_concurrently(
        spark,
        lambda name: compare.verify_fingerprints(
            deliveries[name].business().redelivered()
        ),
        deliveries,
    )
    dataset_window = Window.partitionBy("dataset")
    is_unchanged = F.min("fingerprint").over(dataset_window) == F.max(
        "fingerprint"
    ).over(dataset_window)
    return union_with_label("delivery", fingerprints).withColumn(
        "same_in_both", is_unchanged
    )


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the incoming rows and reorders that unvalidated Gold joins would drop or duplicate."""
    return impact.measure_join_impact(incoming(spark, folder))


def fact_domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the facts that would be out of range if Gold were built from the incoming delivery."""
    delivery = incoming(spark, folder)
    return impact.count_domain_violations(delivery.orders, delivery.order_items)


def stale_order_context(spark: SparkSession, folder: str) -> DataFrame:
    """List the order columns that a re-delivery makes stale, with counts of affected item facts."""
    return staleness.find_stale_order_columns(
        standing(spark, folder), incoming(spark, folder).orders
    )


def stale_product_labels(spark: SparkSession, folder: str) -> DataFrame:
    """List the published product names and category labels that differ from the new catalogue."""
    return staleness.find_stale_labels(standing(spark, folder), incoming(spark, folder))


def basket_recompute_diff(spark: SparkSession, folder: str) -> DataFrame:
    """List the re-delivered orders whose recomputed basket counts differ from those published."""
    return staleness.find_changed_baskets(
        standing(spark, folder), incoming(spark, folder)
    )


def user_recompute_diff(spark: SparkSession, folder: str) -> DataFrame:
    """List the re-delivered users and sets whose order, item or product counts have changed."""
    return staleness.find_changed_users(
        standing(spark, folder), incoming(spark, folder)
    )
