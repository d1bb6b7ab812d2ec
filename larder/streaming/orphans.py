"""Streaming detection of orphan items whose parent order is missing or arrived too late."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from larder.operators.joins import lookup_join, semi_join
from larder.operators.tally import union_all, union_with_label
from larder.sources.files import child
from larder.sources.reports import create_report_dataframe
from larder.sources.tables import Table
from larder.streaming.sinks import KeyedTable, Sink

ORDER_GRACE_PERIOD = timedelta(hours=24)

_PAGE_SIZE = 4096
_ITEM_COLUMNS = ["order_id", "product_id", "_ingested_at"]
_FINDINGS_SCHEMA = """order_id bigint, product_id bigint, _ingested_at timestamp,
    finding string, order_ingested_at timestamp"""


class OrphanItems(Sink):
    """Tracks items whose order in ``item_set`` is missing (NO_ORDER) or too late (LATE_ORDER).

    A state table stores each order's earliest ingestion time. That time can only decrease, so a
    resolved item never becomes an orphan again. Each micro-batch therefore upserts only its own
    orphans and the earlier findings for orders it contains. The findings key includes the ID of
    the originating micro-batch, which makes replays idempotent.
    """

    def __init__(
        self,
        items: DataFrame,
        orders: DataFrame,
        item_set: str,
        folder: str,
        grace_period: timedelta = ORDER_GRACE_PERIOD,
    ) -> None:
        parent_orders = orders.filter(col("eval_set") == item_set).select(
            "order_id", "_ingested_at"
        )
        events = union_with_label(
            "kind", {"item": items.select(*_ITEM_COLUMNS), "order": parent_orders}
        )
        super().__init__(events, folder)
        # Compare in microseconds, because adding a day to a timestamp is affected by DST.
        self._uncovered = f"""order_ingested_at IS NULL OR unix_micros(order_ingested_at)
            > unix_micros(_ingested_at) + {grace_period // timedelta(microseconds=1)}"""
        self._findings = KeyedTable(
            self.table, [*_ITEM_COLUMNS, "raised_in"], keep=self._uncovered
        )
        self._arrivals = KeyedTable(
            Table(self.spark, child(folder, "arrivals")),
            ["order_id"],
            precedence="-unix_micros(order_ingested_at)",
        )

    def read(self) -> DataFrame:
        if not self.table.exists():
            return create_report_dataframe(self.spark, [], _FINDINGS_SCHEMA)
        finding_expr = (
            "if(order_ingested_at IS NULL, 'NO_ORDER', 'LATE_ORDER') AS finding"
        )
        # Duplicates are stored as one row with a count. Explode in pages to bound the array size.
        return (
            self._findings.read()
            .selectExpr("*", f"explode(sequence(1, count, {_PAGE_SIZE})) AS page")
            .selectExpr(
                "*", f"explode(sequence(page, least(page + {_PAGE_SIZE - 1}, count)))"
            )
            .selectExpr(*_ITEM_COLUMNS, finding_expr, "order_ingested_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = batch_df.filter("kind = 'order'")
        self._arrivals.upsert(
            orders.selectExpr("order_id", "_ingested_at AS order_ingested_at")
        )

        items = batch_df.filter("kind = 'item'").groupBy(*_ITEM_COLUMNS).count()
        candidates = items.withColumn("raised_in", lit(batch_id).cast("long"))
        if self.table.exists():
            previous_findings = self._findings.read().filter(
                col("raised_in") < batch_id
            )
            affected_findings = semi_join(previous_findings, orders, ["order_id"]).drop(
                "order_ingested_at"
            )
            candidates = union_all([candidates, affected_findings])
        # Semi-join first so that a small batch does not shuffle the entire arrivals table.
        matched_orders = semi_join(self._arrivals.read(), candidates, ["order_id"])
        joined_df = lookup_join(candidates, matched_orders, ["order_id"])
        self._findings.upsert(
            joined_df.filter(f"raised_in < {batch_id} OR {self._uncovered}")
        )

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self.apply)
