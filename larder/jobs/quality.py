"""Jobs that apply row-level rules, dataset checks and the quality gate to the incoming delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.datasets import ITEM_SETS, ORDERS, PRODUCTS
from larder.operators import gate
from larder.operators.checks import Keys, ReferentialCheck, UniquenessCheck, run_checks
from larder.operators.rules import (
    IS_VALID,
    QUALITY_COLUMNS,
    Rule,
    Severity,
    annotate,
    split,
)
from larder.operators.tally import union_with_label
from larder.quality import reports
from larder.quality.standards import (
    CHECKS,
    annotate_all,
    annotate_items,
    annotate_standard,
)
from larder.runtime import map_concurrently
from larder.sources.inputs import incoming, read_table
from larder.sources.scratch import resolve_output_folder
from larder.sources.tables import Layer

ERROR_RATE_THRESHOLDS = (0.0, 0.001, 0.01, 0.02, 1.0)

INTERVAL_RULES = (
    Rule("order_id_positive", "orders", "Order ids start at 1", "order_id > 0"),
    Rule(
        "interval_within_cap",
        "orders",
        "The source caps intervals at 30 days",
        "days_since_prior_order IS NULL OR days_since_prior_order <= 30",
        Severity.WARNING,
    ),
    Rule(
        "interval_matches_number",
        "orders",
        "First orders, and only they, have no interval",
        "(days_since_prior_order IS NULL) = (order_number = 1)",
        Severity.WARNING,
    ),
    Rule(
        "order_hour_range",
        "orders",
        "A day has 24 hours",
        "order_hour_of_day BETWEEN 0 AND 23",
    ),
)

TRADE_CHECKS = (
    ReferentialCheck(
        "order_exists", Keys("lineitem", ["l_orderkey"]), Keys("orders", ["o_orderkey"])
    ),
    ReferentialCheck(
        "status_matches",
        Keys("lineitem", ["l_orderkey", "l_linestatus"]),
        Keys("orders", ["o_orderkey", "o_orderstatus"]),
        Severity.WARNING,
    ),
    ReferentialCheck(
        "customer_in_credit",
        Keys("orders", ["o_custkey"]),
        Keys("customer", ["c_custkey"], where="c_acctbal >= 0"),
        Severity.WARNING,
    ),
    UniquenessCheck(
        "primary_key_unique", Keys("lineitem", ["l_orderkey", "l_linenumber"])
    ),
)


def annotate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return every incoming order with the standard rules it fails; no row is dropped."""
    return annotate_standard(incoming(spark, folder).orders, ORDERS.name).drop(
        "_dq_checked_at"
    )


def annotate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return every incoming product with the standard rules it fails; no row is dropped."""
    return annotate_standard(incoming(spark, folder).products, PRODUCTS.name).drop(
        "_dq_checked_at"
    )


def annotate_custom_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Validate incoming orders against a custom rule set that warns on anomalous intervals.

    Warnings are listed and counted, but only errors make ``is_valid`` false.
    """
    annotated_df = annotate(
        incoming(spark, folder).business().orders, ORDERS.name, INTERVAL_RULES
    )
    return annotated_df.selectExpr(
        "* EXCEPT (_dq_checked_at)", f"{IS_VALID} AS is_valid"
    )


def split_valid_items(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write incoming items to separate valid and invalid tables, and return the valid rows.

    Only row-level rules apply, so duplicates and orphaned items count as valid here.
    """
    valid_df, invalid_df = split(
        union_with_label("item_set", annotate_items(incoming(spark, folder)))
    )
    tables = {"valid_items": valid_df, "invalid_items": invalid_df}
    layer = Layer(spark, "items", resolve_output_folder(spark, output))
    map_concurrently(spark, lambda name: layer.write(name, tables[name]), tables)
    return layer.table("valid_items").read().drop(*QUALITY_COLUMNS)


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute valid, invalid and warning row counts and the error rate per incoming dataset."""
    return reports.summarize_datasets(incoming(spark, folder)).drop("checked_at")


def rule_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that fail each of the 35 rules, to help prioritize fixes."""
    return reports.count_rule_failures(incoming(spark, folder))


def load_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report invalid rows per load and the cumulative error rate over time."""
    return reports.compute_error_rate_trend(incoming(spark, folder).redelivered())


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the null count, distinct count and range of every incoming business column."""
    return reports.profiles(incoming(spark, folder).business())


def sampled_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the error rate of the orders and items from a 10% random sample."""
    delivery = incoming(spark, folder)
    large_datasets = [ORDERS, *ITEM_SETS.values()]
    return reports.estimate_error_rates(
        {dataset.name: delivery[dataset.name] for dataset in large_datasets}
    )


def dataset_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check incoming key uniqueness and the referential integrity of products and items."""
    return run_checks(incoming(spark, folder), CHECKS).drop(
        "checked_at", "check_number"
    )


def custom_dataset_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run uniqueness and referential checks on TPC-H ``lineitem``, ``orders`` and ``customer``.

    The checks use composite keys, differently named join keys and a filtered parent table.
    """
    tables = {
        name: read_table(spark, folder, name)
        for name in ("lineitem", "orders", "customer")
    }
    return run_checks(tables, TRADE_CHECKS).drop("checked_at", "check_number")


def gate_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quality gate decision for each incoming dataset, with all rejection reasons."""
    return gate.evaluate_gate(_compute_quality_metrics(spark, folder)).select(
        *gate.DECISION_COLUMNS
    )


def gate_policy_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare gate decisions across several error-rate thresholds, computing the metrics once."""
    return gate.sweep_thresholds(
        _compute_quality_metrics(spark, folder), ERROR_RATE_THRESHOLDS
    ).select("dataset", "max_error_rate", "error_rate", "rate_exceeded", "status")


def gate_request_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List gate requests whose quality metrics are incomplete or inconsistent."""
    requests_df = read_table(spark, folder, "gate_requests")
    return gate.find_invalid_submissions(requests_df).select("request_id", "fault")


def gate_request_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality gate to well-formed metrics submitted by other producers."""
    return gate.evaluate_submissions(read_table(spark, folder, "gate_requests")).select(
        "request_id",
        "dataset",
        "status",
        "reason",
        "failed_error_checks",
        "failed_warning_checks",
    )


def _compute_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return gate.measure(annotate_all(incoming(spark, folder)), CHECKS)
