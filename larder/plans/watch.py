"""Verify that a run does not modify layers it should treat as read-only."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame

from larder.operators.compare import fingerprints
from larder.operators.tally import union_with_label

# Lists storage on every call and returns the layer's current tables.
TableLoader = Callable[[], Mapping[str, DataFrame]]

# Maps each table in a layer to its row count and fingerprint.
LayerSnapshot = dict[str, tuple[int, str]]


class ChangeDetector:
    """Takes a baseline snapshot of the given layers to detect later content changes.

    Each snapshot lists storage again and scans every table once, so added, removed and rewritten
    tables and files are detected automatically.
    """

    def __init__(self, layers: Mapping[str, TableLoader]) -> None:
        self._layers = dict(layers)
        self.before = self._measure()

    def compare(self) -> dict[str, dict[str, Any]]:
        """Return ``rows_before``, ``rows_after`` and ``changed_tables`` for each layer."""
        return {
            name: _compare_snapshots(self.before[name], snapshot)
            for name, snapshot in self._measure().items()
        }

    def _measure(self) -> dict[str, LayerSnapshot]:
        layer_tables = {
            name: load_tables() for name, load_tables in self._layers.items()
        }
        layer_fingerprints = {
            name: fingerprints(tables)
            for name, tables in layer_tables.items()
            if tables
        }
        snapshots: dict[str, LayerSnapshot] = {name: {} for name in layer_tables}
        for row in (
            union_with_label("layer", layer_fingerprints).collect()
            if layer_fingerprints
            else ()
        ):
            snapshots[row.layer][row.dataset] = (row.row_count, row.fingerprint)
        return snapshots


def _compare_snapshots(before: LayerSnapshot, after: LayerSnapshot) -> dict[str, Any]:
    return {
        "rows_before": sum(row_count for row_count, _ in before.values()),
        "rows_after": sum(row_count for row_count, _ in after.values()),
        "changed_tables": sorted(
            {table for table, _ in before.items() ^ after.items()}
        ),
    }
