"""Streaming sinks that maintain tables with exactly-once semantics across restarts.

Each sink stores its table and checkpoint in one folder. Recreating the sink with the same folder
resumes from the checkpoint.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from larder.operators.tally import union_all
from larder.runtime import defaults
from larder.sources.files import child
from larder.sources.reports import create_report_dataframe
from larder.sources.tables import Table

# Per-key state never expires, so store it on disk with RocksDB rather than on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts without a full rewrite.

    Changes are stored incrementally and deduplicated on read, keeping the row with the highest
    ``precedence``. If it is unset, the last write wins and keys must be unique within each write.
    The table is compacted once ``compact_after`` writes accumulate. Upserts are idempotent.
    A key is deleted when its winning row does not satisfy the SQL predicate ``keep``.
    """

    def __init__(
        self,
        table: Table,
        key: Sequence[str],
        precedence: str | None = None,
        compact_after: int = 16,
        keep: str = "true",
    ) -> None:
        self._table = table
        self._key = list(key)
        self._precedence = precedence
        self._compact_after = compact_after
        self._keep = keep

    def upsert(self, changes_df: DataFrame) -> None:
        live_versions = self._live_versions()
        if len(live_versions) < self._compact_after:
            deduplicated_df = (
                self._resolve([changes_df]) if self._precedence else changes_df
            )
            self._table.replace(deduplicated_df, since=live_versions.start)
        else:
            compacted_df = self._resolve([*self._writes(live_versions), changes_df])
            self._table.replace(
                compacted_df.filter(self._keep), since=live_versions.stop
            )

    def read(self) -> DataFrame:
        versions = self._live_versions()
        df = (
            self._resolve(self._writes(versions))
            if len(versions) > 1
            else self._table.read()
        )
        return df.filter(self._keep)

    def _live_versions(self) -> range:
        if not self._table.exists():
            return range(1, 1)
        latest = self._table.version()
        return range(latest.notes["since"], latest.number + 1)

    def _writes(self, versions: range) -> list[DataFrame]:
        return [self._table.read(self._table.version(version)) for version in versions]

    def _resolve(self, writes: Sequence[DataFrame]) -> DataFrame:
        columns = writes[0].columns
        values = struct(*(name for name in columns if name not in self._key))
        return (
            union_all(
                df.withColumn("_write", lit(index)) for index, df in enumerate(writes)
            )
            .groupBy(*self._key)
            .agg(max_by(values, expr(self._precedence or "_write")).alias("_values"))
            .select(*self._key, "_values.*")
            .select(*columns)
        )


class Sink(ABC):
    """Base class for sinks that write ``stream`` to a table in ``folder``."""

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder
        self.table = Table(self.spark, child(folder, "table"))

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the query, for example with ``processingTime="1 minute"``."""
        writer = self._writer().option(
            "checkpointLocation", child(self.folder, "checkpoint")
        )
        with defaults(self.spark, STATE_DEFAULTS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...


class AppendSink(Sink):
    """Appends every row of the stream using Spark's built-in file sink and its commit log."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.stream.schema).parquet(self.table.path)

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option("path", self.table.path)


class UpsertSink(Sink):
    """Upserts a stream's rows, or its updated aggregates, into a ``KeyedTable``."""

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        key: Sequence[str],
        precedence: str | None = None,
    ) -> None:
        super().__init__(stream, folder)
        self._rows = KeyedTable(self.table, key, precedence)

    def read(self) -> DataFrame:
        if not self.table.exists():
            return create_report_dataframe(self.spark, [], self.stream.schema)
        return self._rows.read()

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.outputMode("update")
        return writer.foreachBatch(lambda batch_df, _: self._rows.upsert(batch_df))


class FoldSink(Sink):
    """Replaces the table with ``merge_fn(table, batch)``, for results far smaller than the input.

    The micro-batch ID is committed with the table, so a replayed batch is not applied twice.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        schema: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        super().__init__(stream, folder)
        self._schema = schema
        self._step = merge_fn

    def read(self) -> DataFrame:
        if not self.table.exists():
            return create_report_dataframe(self.spark, [], self._schema)
        return self.table.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.exists() or self.table.version().notes["batch_id"] < batch_id:
            self.table.replace(self._step(self.read(), batch_df), batch_id=batch_id)

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self.apply)


def process_available_input(*sinks: Sink) -> None:
    """Run the sinks concurrently until all available input is processed, then stop them."""
    with ExitStack() as stack:
        queries = []
        for sink in sinks:
            queries.append(sink.start(availableNow=True))
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
