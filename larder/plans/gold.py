"""Gold stage: build, validate and reconcile all four tables before publishing any of them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from larder.datasets import Delivery
from larder.errors import ChecksFailedError
from larder.marts.model import (
    BUILD_PRECONDITIONS,
    PRECONDITIONS,
    stage_gold_tables,
    get_staged_dataframes,
    get_source_tables,
)
from larder.marts.validation import OUTPUT_CHECKS, get_gold_row_counts, validate
from larder.operators.checks import Check, enforce_checks
from larder.sources.scratch import StagedResult
from larder.sources.tables import Layer


class ReconciledGold(NamedTuple):
    tables: dict[str, StagedResult]
    totals: dict[str, int]

    @property
    def rows(self) -> dict[str, int]:
        return get_gold_row_counts(self.totals)


def build_reconciled_gold(
    silver: Delivery, checks: Sequence[Check] = OUTPUT_CHECKS, gold: Layer | None = None
) -> ReconciledGold:
    """Stage and validate the tables for ``gold``, or raise ``ChecksFailedError`` with all failures.

    Invalid input is never repaired, dropped or deduplicated. Preconditions run first because
    duplicate join keys could cause a row explosion. ``checks`` run on the output tables.
    """
    source_tables = get_source_tables(silver)
    try:
        enforce_checks(source_tables, BUILD_PRECONDITIONS)
        staged_tables = stage_gold_tables(silver, gold)
        return ReconciledGold(
            staged_tables,
            validate(get_staged_dataframes(staged_tables), silver, checks),
        )
    except ChecksFailedError:
        # If the source data is the root cause, report all its failures instead of the first error.
        enforce_checks(source_tables, PRECONDITIONS)
        raise


def publish_gold(silver: Delivery, gold: Layer) -> dict[str, int]:
    """Overwrite the four Gold tables and return their row counts."""
    reconciled_gold = build_reconciled_gold(silver, gold=gold)
    gold.publish(reconciled_gold.tables)
    return reconciled_gold.rows
