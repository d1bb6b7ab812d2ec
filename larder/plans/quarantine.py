"""Quarantine storage for auditing rejected rows, with one folder per dataset and attempt."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from larder.datasets import INGESTION_METADATA_COLUMNS
from larder.errors import MissingTable
from larder.functions.expressions import safe_folder_name
from larder.operators.rules import QUALITY_COLUMNS
from larder.operators.schema import require_columns
from larder.runtime import Run, map_concurrently
from larder.sources import files
from larder.sources.scratch import STAGING_FORMAT, StagedResult, create_temporary_folder
from larder.sources.tables import Journal, Table

QUARANTINE_COLUMNS = ("_quarantined_at", "_quarantine_dataset", "_quarantine_batch_id")

# Holds the rejection cause in steps that also reject rows for reasons other than rule failures.
REJECTION_CAUSE = "_rejection_cause"
INVALID = "INVALID"


@dataclass(frozen=True)
class Quarantine:
    """A store of rejected rows under ``folder``, laid out as ``<dataset>/<attempt id>``."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    # Data folders created by this instance, keyed by dataset and attempt ID.
    _made_here: dict[tuple[str, str], str] = field(
        default_factory=dict, init=False, compare=False
    )

    def store(self, df: DataFrame, dataset: str, attempt: Run) -> str | None:
        """Quarantine annotated rows and return the table path, or None if ``df`` is empty.

        Each attempt is written once and never overwritten.
        """
        self._require_new(dataset, attempt.id)
        staged = StagedResult.of(
            with_quarantine_columns(df, dataset, attempt), "evidence"
        )
        return (
            None if staged.rows.isEmpty() else self._keep(staged, dataset, attempt.id)
        )

    def store_by_load(self, df: DataFrame, dataset: str, run: Run) -> None:
        """Quarantine annotated rows in a single pass, with one attempt per ingestion batch."""
        attempt_col = concat(lit("load-"), safe_folder_name("_batch_id"))
        quarantine_df = with_quarantine_columns(df, dataset, run).withColumn(
            "_quarantine_batch_id", attempt_col
        )
        staging_path = create_temporary_folder(self.spark, "evidence")
        rebalanced_df = quarantine_df.withColumn("attempt", attempt_col).hint(
            "rebalance", "attempt"
        )
        rebalanced_df.write.save(
            staging_path, STAGING_FORMAT, "append", partitionBy="attempt"
        )

        def store_partition(attempt_id: str) -> None:
            partition_path = files.child(staging_path, f"attempt={attempt_id}")
            partition_df = self.spark.read.load(
                partition_path, STAGING_FORMAT, quarantine_df.schema
            )
            self._keep(StagedResult(partition_df, partition_path), dataset, attempt_id)

        attempt_ids = [
            name.removeprefix("attempt=")
            for name in files.names(self.spark, staging_path)
        ]
        for attempt_id in attempt_ids:
            self._require_new(dataset, attempt_id)
        map_concurrently(self.spark, store_partition, attempt_ids)

    def expire(self, attempts: Sequence[Mapping[str, Any]], **metadata: Any) -> None:
        """Expire the given attempts, each identified by its ``dataset`` and ``attempt`` keys.

        A single record in ``expiries`` expires them atomically for all readers. Data folders
        created by this instance are then deleted. Folders from earlier runs are never deleted
        here; the record lists them for storage-level cleanup.
        """
        keys = [(attempt["dataset"], attempt["attempt"]) for attempt in attempts]
        entries = [
            {**attempt, "folder": self._table(*key).location()}
            for attempt, key in zip(attempts, keys)
        ]
        self.expiries().append(attempts=entries, **metadata)
        for key in self._made_here.keys() & keys:
            fs, data_path = files.locate(self.spark, self._made_here.pop(key))
            fs.delete(data_path, True)

    def expiries(self) -> Journal:
        """Return the journal of expired attempts."""
        return Journal(self.spark, files.child(self.folder, "_expiries"))

    def attempts(self, dataset: str) -> list[str]:
        """Return the IDs of the dataset's fully written, unexpired attempts."""
        journal = self.expiries()
        expired = {
            (entry["dataset"], entry["attempt"])
            for index in range(journal.last_number())
            for entry in journal.get(index + 1)["attempts"]
        }
        return [
            attempt_id
            for attempt_id in files.names(self.spark, files.child(self.folder, dataset))
            if (dataset, attempt_id) not in expired
            and self._table(dataset, attempt_id).exists()
        ]

    def read(self, dataset: str) -> DataFrame:
        """Read the dataset's quarantined rows from all unexpired attempts."""
        paths = [
            self._table(dataset, attempt_id).location()
            for attempt_id in self.attempts(dataset)
        ]
        if not paths:
            raise MissingTable(
                f"Nothing of {dataset} is in quarantine", folder=self.folder
            )
        return self.spark.read.load(paths, self.file_format, mergeSchema=True)

    def contents(self) -> dict[str, DataFrame]:
        """Return quarantined rows by dataset, omitting datasets that have none."""
        datasets = files.names(self.spark, self.folder)
        return {
            dataset: self.read(dataset)
            for dataset in datasets
            if self.attempts(dataset)
        }

    def _require_new(self, dataset: str, attempt_id: str) -> None:
        if (table := self._table(dataset, attempt_id)).exists():
            raise FileExistsError(
                f"Attempt {attempt_id} is already in quarantine at {table.path}"
            )

    def _keep(self, staged: StagedResult, dataset: str, attempt_id: str) -> str:
        table = self._table(dataset, attempt_id)
        self._made_here[dataset, attempt_id] = table.location(table.replace(staged))
        return table.path

    def _table(self, dataset: str, attempt_id: str) -> Table:
        path = files.child(files.child(self.folder, dataset), attempt_id)
        return Table(self.spark, path, self.file_format)


def with_quarantine_columns(df: DataFrame, dataset: str, attempt: Run) -> DataFrame:
    """Add the quarantine columns, leaving ingestion metadata and quality columns unchanged."""
    require_columns(
        df, [*INGESTION_METADATA_COLUMNS, *QUALITY_COLUMNS], reserved=QUARANTINE_COLUMNS
    )
    values = map(lit, (attempt.started_at, dataset, attempt.id))
    return df.withColumns(dict(zip(QUARANTINE_COLUMNS, values)))
