"""Audited versions of the pipeline stages, which verify the stored data after publishing.

An audit raises ``ChecksFailedError`` on any finding. Once tables have been built, it writes its
JSON record before raising, so both failed and passed audits are recorded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from larder.analytics import catalogue, overview
from larder.datasets import Delivery
from larder.errors import ChecksFailedError
from larder.functions.expressions import FAIL, PASS, is_true
from larder.marts.model import (
    DIM_PRODUCT,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    get_staged_dataframes,
)
from larder.marts.validation import VALIDATIONS, validate
from larder.operators.compare import diff_tables
from larder.operators.gate import GateDecision, GateStatus
from larder.operators.schema import require_tables
from larder.operators.tally import union_with_label
from larder.plans.gold import build_reconciled_gold
from larder.plans.silver import GatedDelivery
from larder.plans.watch import TableLoader, ChangeDetector
from larder.runtime import Run, run_concurrently
from larder.sources.files import child
from larder.sources.tables import TableContent, Journal, Layer

# JSON-serializable audit details, keyed by table name.
FactsByName = dict[str, dict[str, Any]]

# The key under which an audit registers its own input for change detection.
SOURCE = "source"


def get_audit_journal(layer: Layer) -> Journal:
    """Return the journal of a layer's JSON audit records, stored alongside its tables."""
    return Journal(layer.spark, child(layer.folder, "_audits"))


def audit_silver(
    bronze: Delivery,
    silver: Layer,
    run: Run,
    others: Mapping[str, TableLoader] | None = None,
) -> dict[str, Any]:
    """Publish a fully approved delivery, verify it by reading it back and return the audit record.

    Nothing is quarantined: unless all six datasets are approved, ``QualityGateError`` is raised
    before any write. ``others`` are additional layers that, like the source, must not change during
    the audit.
    """
    detector = ChangeDetector({SOURCE: bronze.reopened, **(others or {})})
    sources = _describe_sources(bronze, detector)
    gated = GatedDelivery.of(bronze, run)
    gated.publish(silver)

    stored = silver.read(bronze)
    schema_checks, row_diffs, metadata_checks, layer_changes = run_concurrently(
        silver.spark,
        lambda: _check_stored_schemas(gated.as_published(), silver),
        lambda: _collect_by_dataset(diff_tables(gated.annotated, stored)),
        lambda: _check_publication_metadata(stored, gated.decisions),
        detector.compare,
    )
    datasets = {
        name: {
            "gate": asdict(decision),
            "bronze_rows": sources[name]["row_count"],
            "bronze_column_count": len(bronze[name].columns),
            "silver_column_count": schema_checks[name]["columns"],
            "source_unchanged": name not in layer_changes[SOURCE]["changed_tables"],
            **row_diffs[name],
            **metadata_checks[name],
        }
        for name, decision in gated.decisions.items()
    }
    findings = _storage_findings(schema_checks, row_diffs) + _change_findings(
        layer_changes
    )
    findings += [
        f"{name}: publication columns are wrong"
        for name, result in metadata_checks.items()
        if result["bad_metadata_rows"]
    ]
    return _finalize_audit(
        run, silver, findings, sources=sources, layers=layer_changes, datasets=datasets
    )


def audit_gold(
    silver: Delivery,
    gold: Layer,
    run: Run,
    expected_rows: Mapping[str, int],
    others: Mapping[str, TableLoader] | None = None,
) -> dict[str, Any]:
    """Fully validate and publish Gold, revalidate the stored tables and return the audit record.

    The source row counts must match ``expected_rows`` for the build to start. If the source or any
    of the ``others`` changes before the write, Gold is left unchanged.
    """
    detector = ChangeDetector({SOURCE: silver.reopened, **(others or {})})
    sources = _describe_sources(silver, detector)
    _require_row_counts(sources, expected_rows)
    staged, prewrite = build_reconciled_gold(silver, VALIDATIONS)
    staged_dfs = get_staged_dataframes(staged)
    _abort_if_changed(detector, gold, run)

    # Copy the staged tables instead of moving them, so they remain available for comparison.
    gold.publish(staged_dfs)
    stored = gold.read(staged_dfs)
    schema_checks, row_diffs, postwrite, highlights, layer_changes = run_concurrently(
        gold.spark,
        lambda: _check_stored_schemas(staged_dfs, gold),
        lambda: _collect_by_dataset(diff_tables(staged_dfs, stored)),
        lambda: _revalidate(stored, silver),
        lambda: _summarize_gold(staged_dfs),
        detector.compare,
    )
    findings = _storage_findings(schema_checks, row_diffs) + _change_findings(
        layer_changes
    )
    if postwrite != prewrite:
        findings.append("the stored tables do not validate as the built ones did")
    phases = {"PREWRITE": prewrite, "POSTWRITE": postwrite}
    details = {"tables": row_diffs, "phases": phases, "highlights": highlights}
    return _finalize_audit(
        run, gold, findings, sources=sources, layers=layer_changes, **details
    )


def publish_with_change_detection(
    build_tables: Callable[[], Mapping[str, TableContent]],
    layer: Layer,
    others: Mapping[str, TableLoader],
    run: Run,
) -> dict[str, Any]:
    """Publish the output of ``build_tables`` and record that the ``others`` did not change.

    This is an audit without read-back verification. If a change is detected after the tables are
    built but before the write, none of them is published.
    """
    detector = ChangeDetector(others)
    tables = build_tables()
    _abort_if_changed(detector, layer, run)
    layer.publish(tables)
    layer_changes = detector.compare()
    return _finalize_audit(
        run, layer, _change_findings(layer_changes), layers=layer_changes
    )


def _abort_if_changed(detector: ChangeDetector, layer: Layer, run: Run) -> None:
    layer_changes = detector.compare()
    if findings := _change_findings(layer_changes):
        _finalize_audit(run, layer, findings, layers=layer_changes, withheld=True)


def _require_row_counts(sources: FactsByName, expected_rows: Mapping[str, int]) -> None:
    require_tables(sources, expected_rows)
    mismatches = {
        name: {"expected": expected, "actual": sources[name]["row_count"]}
        for name, expected in expected_rows.items()
        if sources[name]["row_count"] != expected
    }
    if mismatches:
        raise ChecksFailedError(
            f"Sources do not have their expected sizes: {mismatches}", sizes=mismatches
        )


def _revalidate(stored: Mapping[str, DataFrame], source: Delivery) -> dict[str, Any]:
    """Validate the stored Gold tables and return their totals, or the error details on failure."""
    try:
        return validate(stored, source, VALIDATIONS)
    except ChecksFailedError as exc:
        return exc.details


def _summarize_gold(gold: Mapping[str, DataFrame]) -> dict[str, list[dict[str, Any]]]:
    """Collect KPIs and the top products and departments for a sanity check."""
    products = gold[DIM_PRODUCT]
    items = gold[FACT_ORDER_ITEMS]
    orders = gold[FACT_ORDERS]
    departments = products.select("department_id", "department").distinct()
    reports = {
        "indicators": overview.compute_global_kpis(orders, items, products),
        "sets": overview.compute_basket_kpis_by_set(orders),
        "top_products": catalogue.get_top_products(items, products),
        "top_departments": catalogue.get_top_departments(items, products, departments),
    }
    return {
        name: [row.asDict() for row in report.collect()]
        for name, report in reports.items()
    }


def _check_publication_metadata(
    stored: Mapping[str, DataFrame], decisions: Mapping[str, GateDecision]
) -> FactsByName:
    """Count each Silver table's rows, and those whose metadata does not match the gate approval."""

    def summarize_table(name: str) -> DataFrame:
        is_valid = (
            col("_published_at").isNotNull()
            & (col("_publication_status") == str(GateStatus.APPROVED))
            & (col("_publication_reason") == decisions[name].reason)
        )
        return stored[name].agg(
            count("*").alias("silver_rows"),
            count_if(~is_true(is_valid)).alias("bad_metadata_rows"),
        )

    return _collect_by_dataset(
        union_with_label("dataset", {name: summarize_table(name) for name in stored})
    )


def _check_stored_schemas(
    expected: Mapping[str, DataFrame], layer: Layer
) -> FactsByName:
    """Compare stored column names, order and types with ``expected``. Nullability is not stored."""
    actual = {name: layer.table(name).stored_types() for name in expected}
    return {
        name: {"columns": len(dtypes), "identical": dtypes == expected[name].dtypes}
        for name, dtypes in actual.items()
    }


def _describe_sources(source: Delivery, detector: ChangeDetector) -> FactsByName:
    """Return each source's version, row count and content fingerprint at the start of the audit."""
    versions = source.versions()
    return {
        name: {
            "version": versions[name],
            "row_count": row_count,
            "fingerprint": fingerprint,
        }
        for name, (row_count, fingerprint) in detector.before[SOURCE].items()
    }


def _storage_findings(schema_checks: FactsByName, row_diffs: FactsByName) -> list[str]:
    return [
        f"{name}: {finding}"
        for finding, results in (
            ("stored schema differs", schema_checks),
            ("stored rows differ", row_diffs),
        )
        for name, result in results.items()
        if not result["identical"]
    ]


def _change_findings(layer_changes: FactsByName) -> list[str]:
    return [
        f"{table}: {layer} changed"
        for layer, result in layer_changes.items()
        for table in result["changed_tables"]
    ]


def _collect_by_dataset(report: DataFrame) -> FactsByName:
    """Collect a report with one row per dataset into a dict keyed by dataset name."""
    rows = [row.asDict() for row in report.collect()]
    return {row.pop("dataset"): row for row in rows}


def _finalize_audit(
    run: Run, layer: Layer, findings: list[str], **details: Any
) -> dict[str, Any]:
    record = get_audit_journal(layer).append(
        layer=layer.name,
        run_id=run.id,
        started_at=run.started_at.isoformat(),
        status=FAIL if findings else PASS,
        findings=findings,
        **details,
    )
    if findings:
        raise ChecksFailedError(
            f"The {layer.name} audit found: {'; '.join(findings)}", audit=record
        )
    return record
