"""Data lake layout: the folders that pipeline stages read and write."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession

from larder.plans.quarantine import Quarantine
from larder.plans.watch import TableLoader
from larder.sources import files
from larder.sources.scratch import resolve_output_folder
from larder.sources.tables import Layer

FOLDERS = ("raw", "bronze", "silver", "gold", "quarantine")


@dataclass(frozen=True)
class Lake:
    """The CSV landing zone (``raw``), the Bronze, Silver and Gold layers, and the quarantine."""

    raw: str
    bronze: Layer
    silver: Layer
    gold: Layer
    quarantine: Quarantine

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str | None = None,
        file_format: str = "parquet",
        **folders: str,
    ) -> Lake:
        """Create a lake from the five ``FOLDERS``, each defaulting to a subfolder of ``root``.

        No folder may contain another.
        """
        if root:
            folders = {name: files.child(root, name) for name in FOLDERS} | folders
        if set(folders) != set(FOLDERS):
            raise ValueError(
                f"Give a root, or exactly these folders: {', '.join(FOLDERS)}"
            )
        _require_disjoint_folders(
            {name: files.qualify_path(spark, path) for name, path in folders.items()}
        )
        return cls(
            raw=folders["raw"],
            bronze=Layer(spark, "bronze", folders["bronze"], file_format),
            silver=Layer(spark, "silver", folders["silver"], file_format),
            gold=Layer(spark, "gold", folders["gold"], file_format),
            quarantine=Quarantine(spark, folders["quarantine"], file_format),
        )

    def watched(self, *names: str) -> dict[str, TableLoader]:
        """Return table loaders for the named ``FOLDERS``, for use with a ``ChangeDetector``."""
        return {
            name: self._raw_contents if name == "raw" else getattr(self, name).contents
            for name in names
        }

    def _raw_contents(self) -> dict[str, DataFrame]:
        """Read all files under ``raw`` recursively into one table of file paths and text lines."""
        spark = self.bronze.spark
        if not files.exists(spark, self.raw):
            return {}
        lines_df = spark.read.text(self.raw, recursiveFileLookup=True)
        return {"files": lines_df.select("_metadata.file_path", "value")}


def open_lake(spark: SparkSession, root: str | None = None) -> Lake:
    """Open the lake at ``root``, or a new empty lake in the shared scratch space if omitted."""
    return Lake.at(spark, resolve_output_folder(spark, root))


def _require_disjoint_folders(folders: dict[str, str]) -> None:
    prefixes = {name: path.rstrip("/") + "/" for name, path in folders.items()}
    for inner, outer in permutations(prefixes, 2):
        if prefixes[inner].startswith(prefixes[outer]):
            raise ValueError(f"The {inner} folder lies within the {outer} folder")
