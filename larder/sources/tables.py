"""Versioned tables that are replaced without overwriting any files.

Overwriting a Parquet folder loses the old table if the write fails. Instead, each write goes to a
new folder and, once complete, is committed as the current version by a numbered journal record:

    orders/data-3f9c.../part-*.parquet
    orders/_versions/0000000002.json

Readers stay on the version they started with. Old versions are never deleted, and each table
supports only one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.datasets import DATASETS, Delivery
from larder.errors import MissingTable, PartialPublishError
from larder.runtime import utc_now
from larder.sources import files
from larder.sources.scratch import STAGING_FORMAT, StagedResult, get_shared_root

log = logging.getLogger(__name__)

# Input types accepted by ``Table.replace``.
TableContent = DataFrame | StagedResult


@dataclass(frozen=True)
class Journal:
    """An append-only log stored as a folder of JSON records numbered from 1."""

    spark: SparkSession
    folder: str

    def last_number(self) -> int:
        """Return the latest record number, or 0 if the journal is empty."""
        latest_file = files.find_last_glob_match(
            self.spark, files.child(self.folder, "[0-9]*.json")
        )
        return int(latest_file.removesuffix(".json")) if latest_file else 0

    def get(self, number: int | None = None) -> dict[str, Any]:
        """Return the record with the given number, or the latest by default."""
        path = self._path(self.last_number() if number is None else number)
        if not files.exists(self.spark, path):
            prefix = "Nothing" if number is None else f"No version {number}"
            raise MissingTable(
                f"{prefix} is recorded in {self.folder}", folder=self.folder
            )
        return files.read_json(self.spark, path)

    def append(self, **fields: Any) -> dict[str, Any]:
        record = {
            "number": self.last_number() + 1,
            "created_at": utc_now().isoformat(),
            **fields,
        }
        files.create_json(self.spark, self._path(record["number"]), record)
        return record

    def _path(self, number: int) -> str:
        return files.child(self.folder, f"{number:010d}.json")


@dataclass(frozen=True)
class Version:
    """A committed table version. ``notes`` holds arbitrary metadata supplied by the writer."""

    number: int
    created_at: str
    data_folder: str
    file_format: str
    schema: dict[str, Any]
    notes: dict[str, Any]


class Table:
    """A versioned table at ``path`` whose earlier versions remain readable."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._journal = Journal(spark, files.child(path, "_versions"))

    def exists(self) -> bool:
        return self._journal.last_number() > 0

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, by default the current one."""
        return Version(**self._journal.get(number))

    def location(self, version: Version | None = None) -> str:
        """Return the data folder path of a version, by default the current one."""
        return files.child(self.path, (version or self.version()).data_folder)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one. Later writes do not affect the result."""
        version = version or self.version()
        schema = StructType.fromJson(version.schema)
        return self.spark.read.load(self.location(version), version.file_format, schema)

    def stored_types(self) -> list[tuple[str, str]]:
        """Return the column names and types inferred from the current data files."""
        version = self.version()
        return self.spark.read.load(self.location(version), version.file_format).dtypes

    def draft(self, df: DataFrame) -> StagedResult:
        """Stage the DataFrame so that ``replace`` can commit it without rewriting the data.

        Uses scratch storage if a metadata-only rename from there is possible. Otherwise, as on an
        object store, writes to a new data folder in the table that readers ignore until committed.
        """
        can_rename = files.renames_at_once(
            self.spark, get_shared_root(self.spark), self.path
        )
        return StagedResult.of(df, "data", within=None if can_rename else self.path)

    def replace(self, content: TableContent, **notes: Any) -> Version:
        """Commit ``content`` as the current version. It may be derived from the table itself.

        Do not reuse a ``StagedResult`` afterwards: where possible, its files are moved, not copied.
        """
        df = content.rows if isinstance(content, StagedResult) else content
        data_folder = self._adopt(content)
        if not data_folder:
            data_folder = _new_data_folder()
            df.write.save(files.child(self.path, data_folder), self.file_format)
        record = self._journal.append(
            data_folder=data_folder,
            file_format=self.file_format,
            schema=df.schema.jsonValue(),
            notes=notes,
        )
        return Version(**record)

    def _adopt(self, content: TableContent) -> str | None:
        """Promote staged files to a data folder. Return its name, or None if a write is needed."""
        if not isinstance(content, StagedResult) or self.file_format != STAGING_FORMAT:
            return None
        name = content.folder.rpartition("/")[2]
        if content.folder == files.child(self.path, name):
            content.keep()
            return name
        if not files.renames_at_once(self.spark, content.folder, self.path):
            return None
        name = _new_data_folder()
        files.rename(self.spark, content.folder, files.child(self.path, name))
        return name


@dataclass(frozen=True)
class Layer:
    """A folder of tables, such as Bronze, Silver or Gold."""

    spark: SparkSession
    name: str
    folder: str
    file_format: str = "parquet"

    def table(self, name: str) -> Table:
        return Table(self.spark, files.child(self.folder, name), self.file_format)

    def read(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self.table(name).read() for name in names}

    def delivery(self) -> Delivery:
        """Return the six datasets, each pinned to its current version."""
        pinned_versions = {name: self.table(name).version() for name in DATASETS}
        return Delivery(
            lambda name: self.table(name).read(pinned_versions[name]),
            lambda name: f"{self.table(name).path}@v{pinned_versions[name].number}",
            lambda name: self.table(name).read(),
        )

    def names(self) -> list[str]:
        """List the tables published in this layer."""
        return [
            name
            for name in files.names(self.spark, self.folder)
            if self.table(name).exists()
        ]

    def contents(self) -> dict[str, DataFrame]:
        """Read the current version of every table."""
        return self.read(self.names())

    def describe(self) -> dict[str, dict[str, Any]]:
        """Return the number, creation time, location and notes of each table's current version."""
        tables = {name: self.table(name) for name in self.names()}
        current_versions = {name: table.version() for name, table in tables.items()}
        return {
            name: {
                "version": version.number,
                "created_at": version.created_at,
                "location": tables[name].location(version),
                **version.notes,
            }
            for name, version in current_versions.items()
        }

    def write(self, name: str, content: TableContent, **notes: Any) -> Version:
        return self.table(name).replace(content, **notes)

    def publish(
        self, contents: Mapping[str, TableContent | Callable[[Table], TableContent]]
    ) -> dict[str, Version]:
        """Replace the tables sequentially, stopping at the first failed write.

        Content may be a callable that takes the target table and runs just before it is written.
        Completed tables are not rolled back. The failed table's state is reported as UNKNOWN,
        because an error can also occur after its data was written. All versions from one call share
        a ``publication`` ID in their notes, which identifies the tables published together.
        """
        publication_id = uuid4().hex
        versions: dict[str, Version] = {}
        for name, content in contents.items():
            try:
                resolved_content = (
                    content(self.table(name)) if callable(content) else content
                )
                versions[name] = self.write(
                    name, resolved_content, publication=publication_id
                )
            except Exception as error:
                raise PartialPublishError(
                    f"Writing {name} to {self.name} failed; run the whole stage again",
                    layer=self.name,
                    completed_tables=list(versions),
                    failed_table=name,
                    failed_table_state="UNKNOWN",
                    recovery_required=True,
                ) from error
            log.info(
                "Published version %d of %s in %s",
                versions[name].number,
                name,
                self.name,
            )
        return versions


def _new_data_folder() -> str:
    return f"data-{uuid4().hex}"
