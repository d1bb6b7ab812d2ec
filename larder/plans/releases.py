"""Numbered Gold releases for consumers that need a consistent snapshot across tables.

Tables are overwritten independently, so their current versions are inconsistent during a publish.
A release record pins one version of each table and is committed after all four are written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from larder import __version__
from larder.datasets import Delivery
from larder.plans.gold import build_reconciled_gold
from larder.runtime import Run
from larder.sources.files import child
from larder.sources.tables import Journal, Layer


@dataclass(frozen=True)
class Release:
    number: int
    created_at: str
    run_id: str
    code_version: str
    source_versions: dict[str, str]
    table_versions: dict[str, int]
    rows: dict[str, int]


class ReleaseRegistry:
    """Publishes and reads the releases of a Gold layer."""

    def __init__(self, gold: Layer) -> None:
        self._gold = gold
        self._journal = Journal(gold.spark, child(gold.folder, "_releases"))

    def publish(
        self, silver: Delivery, run: Run, code_version: str = __version__
    ) -> Release:
        """Build, validate and write the four tables, then make them the current release."""
        source_versions = silver.versions()
        reconciled_gold = build_reconciled_gold(silver, gold=self._gold)
        published_versions = self._gold.publish(reconciled_gold.tables)
        record = self._journal.append(
            run_id=run.id,
            code_version=code_version,
            source_versions=source_versions,
            table_versions={
                name: version.number for name, version in published_versions.items()
            },
            rows=reconciled_gold.rows,
        )
        return Release(**record)

    def get(self, number: int | None = None) -> Release:
        """Return the release with the given number, defaulting to the current release."""
        return Release(**self._journal.get(number))

    def read(self, release: Release) -> dict[str, DataFrame]:
        """Read the four tables at the versions pinned by ``release``."""
        tables = {name: self._gold.table(name) for name in release.table_versions}
        return {
            name: table.read(table.version(release.table_versions[name]))
            for name, table in tables.items()
        }
