"""Merge a delivery into published tables instead of fully reloading them.

Every merge is idempotent. The incoming changes are computed and materialized first, so when they
are small, the published table is scanned but not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, unix_micros

from larder.datasets import (
    ITEM_COLUMNS,
    ITEM_KEY,
    ITEM_SETS,
    INGESTION_METADATA_COLUMNS,
    Dataset,
    Delivery,
)
from larder.marts import builders
from larder.operators.joins import flag_matches, lookup_join, semi_join, anti_join
from larder.operators.rules import IS_INVALID, IS_VALID, split
from larder.operators.schema import project
from larder.operators.tally import union_all, union_with_label
from larder.plans.quarantine import REJECTION_CAUSE, INVALID, Quarantine
from larder.quality.standards import annotate_items, annotate_standard
from larder.runtime import Run, run_concurrently
from larder.sources.scratch import materialize
from larder.sources.tables import Table


class MergedRows(NamedTuple):
    """Result of a row merge. ``stored`` is the target table, read back after the write.

    ``changes`` has one row per changed key, with the key, the ``action`` and the business columns
    in ``before`` and ``after`` structs. ``before`` is null for inserts and ``after`` for deletes.
    """

    dataset: Dataset
    stored: DataFrame
    changes: DataFrame

    def with_actions(self) -> DataFrame:
        """Return the stored and deleted rows, each with its merge action."""
        key = self.dataset.key
        retained_df = lookup_join(self.stored, self.changes.select(*key, "action"), key)
        deleted_df = self.changes.filter("action = 'DELETED'").select(
            *key, "before.*", "action"
        )
        return retained_df.fillna("UNCHANGED", "action").unionByName(deleted_df)


class MergedBaskets(NamedTuple):
    """Result of a basket merge.

    ``stored`` is the item table, read back after the write. ``accepted`` holds the order IDs of
    the replaced baskets.
    """

    stored: DataFrame
    accepted: DataFrame

    def summary(self) -> DataFrame:
        """Return each stored basket's item counts and whether it came from this merge."""
        baskets = self.stored.groupBy("order_id", "item_set").agg(
            expr("count(*) AS item_count"),
            expr("count_if(reordered = 1) AS reordered_item_count"),
        )
        return flag_matches(
            baskets, self.accepted, ["order_id"], "replaced"
        ).selectExpr(*baskets.columns, "if(replaced, 'incoming', 'standing') AS origin")


class RowChanges(NamedTuple):
    """A merge plan for one table: the ``changes`` per key and the ``rejected`` incoming rows."""

    dataset: Dataset
    changes: DataFrame
    rejected: DataFrame

    @classmethod
    def of(
        cls,
        current_df: DataFrame,
        annotated_df: DataFrame,
        dataset: Dataset,
        delete_absent: bool = False,
    ) -> RowChanges:
        """Compare ``current_df`` with the latest valid row per key in ``annotated_df``.

        Conflicting versions in a key's latest batch cannot be resolved, so they are rejected along
        with the invalid rows and the key is left unchanged. Use ``delete_absent`` for full
        snapshots: it deletes keys that do not appear in any incoming row, valid or invalid.
        """
        key = dataset.key
        valid_df, invalid_df = split(annotated_df)
        latest_df = materialize(_latest_versions(valid_df, dataset), "latest-versions")
        target_df = project(current_df, dataset.columns).select(
            *key, _values(dataset).alias("before")
        )
        changes_df = _find_upserts(
            target_df, latest_df.filter("NOT conflict").drop("conflict"), key
        )
        if delete_absent:
            deletes_df = anti_join(target_df, annotated_df, key).withColumn(
                "action", lit("DELETED")
            )
            changes_df = union_all([changes_df, deletes_df])
        conflicts_df = semi_join(
            valid_df, latest_df.filter("conflict"), [*key, "_ingested_at"]
        )
        rejected_df = union_with_label(
            REJECTION_CAUSE, {INVALID: invalid_df, "CONFLICT": conflicts_df}
        )
        return cls(dataset, materialize(changes_df, "changes"), rejected_df)

    def applied_to(self, current_df: DataFrame) -> DataFrame:
        """Apply the changes to a table with business columns and optional ingestion metadata."""
        key = self.dataset.key
        upserts_df = self.changes.filter("action != 'DELETED'").select(
            *key, "after.*", *INGESTION_METADATA_COLUMNS
        )
        return anti_join(current_df, self.changes, key).unionByName(
            upserts_df.select(*current_df.columns)
        )


class BasketChanges(NamedTuple):
    """A merge plan for baskets: incoming ``items``, ``accepted`` order IDs and ``rejected`` rows."""

    items: DataFrame
    accepted: DataFrame
    rejected: dict[str, DataFrame]

    @classmethod
    def of(cls, incoming: Delivery, run: Run) -> BasketChanges:
        """Accept baskets whose items are all valid, unique and in the same item set."""
        annotated_by_set = annotate_items(incoming, run.started_at)
        items = union_with_label("item_set", annotated_by_set)
        accepted_order_ids = materialize(
            items.groupBy(*ITEM_KEY)
            .agg(
                expr(f"count(*) = 1 AND every({IS_VALID}) AS sound"),
                expr("every(item_set = 'prior') AS prior"),
            )
            .groupBy("order_id")
            .agg(expr("every(sound) AND min(prior) = max(prior) AS accepted"))
            .filter("accepted")
            .select("order_id"),
            "baskets",
        )

        def get_rejected_items(df: DataFrame) -> DataFrame:
            cause = expr(f"if({IS_INVALID}, '{INVALID}', 'REJECTED_BASKET')")
            return anti_join(df, accepted_order_ids, ["order_id"]).withColumn(
                REJECTION_CAUSE, cause
            )

        rejected = {
            ITEM_SETS[name].name: get_rejected_items(df)
            for name, df in annotated_by_set.items()
        }
        return cls(items, accepted_order_ids, rejected)

    def applied_to(self, current_df: DataFrame) -> DataFrame:
        """Upsert the accepted baskets and return the items of both sets.

        A basket replaces its order's items in either set, because a train order becomes a prior
        order once the user orders again.
        """
        accepted_items = semi_join(
            self.items.select(*current_df.columns), self.accepted, ["order_id"]
        )
        return anti_join(current_df, self.accepted, ["order_id"]).unionByName(
            accepted_items
        )


def merge_rows(
    current_df: DataFrame,
    incoming: DataFrame,
    dataset: Dataset,
    target: Table,
    quarantine: Quarantine,
    run: Run,
    delete_absent: bool = False,
) -> MergedRows:
    """Apply ``RowChanges`` to ``current_df``, write to ``target`` and quarantine rejected rows."""
    annotated_df = annotate_standard(incoming, dataset.name, run.started_at)
    plan = RowChanges.of(current_df, annotated_df, dataset, delete_absent)
    run_concurrently(
        target.spark,
        lambda: quarantine.store(plan.rejected, dataset.name, run),
        lambda: target.replace(
            plan.applied_to(project(current_df, dataset.columns)), run_id=run.id
        ),
    )
    return MergedRows(dataset, target.read(), plan.changes)


def merge_items(
    current_df: DataFrame,
    incoming: Delivery,
    target: Table,
    quarantine: Quarantine,
    run: Run,
) -> MergedBaskets:
    """Apply ``BasketChanges`` to ``current_df``, write to ``target`` and quarantine rejected rows."""
    plan = BasketChanges.of(incoming, run)
    merged_df = plan.applied_to(project(current_df, ["item_set", *ITEM_COLUMNS]))
    run_concurrently(
        target.spark,
        *(
            partial(quarantine.store, df, name, run)
            for name, df in plan.rejected.items()
        ),
        lambda: target.replace(merged_df, run_id=run.id),
    )
    return MergedBaskets(target.read(), plan.accepted)


def compute_user_measures(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute user aggregates from merged tables, where some orders may not have items yet."""
    return builders.build_user_behavior(
        builders.build_fact_orders(orders, items),
        builders.fact_order_items(orders, items),
    )


def update_user_measures(
    target: Table, orders: MergedRows, items: MergedBaskets
) -> DataFrame:
    """Recompute aggregates only for users affected by the two merges and return the updated table.

    This covers the old and new user of each changed order and the user of each replaced basket.
    Their existing aggregates are dropped first, so groups with no remaining orders are removed.
    """
    user_id_dfs = [
        orders.changes.selectExpr(
            "explode(array(before.user_id, after.user_id)) AS user_id"
        ),
        semi_join(orders.stored, items.accepted, ["order_id"]).select("user_id"),
    ]
    affected_users = materialize(
        union_all(user_id_dfs).dropna().distinct(), "affected-users"
    )
    recomputed_df = compute_user_measures(
        semi_join(orders.stored, affected_users, ["user_id"]), items.stored
    )
    target.replace(
        anti_join(target.read(), affected_users, ["user_id"]).unionByName(recomputed_df)
    )
    return target.read()


def _values(dataset: Dataset) -> Column:
    return struct(*dataset.attributes)


def _latest_versions(valid_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each key's latest ingestion metadata, values (``after``) and ``conflict`` flag.

    A single aggregation takes the maximum and minimum versions in the key's latest batch. They
    differ if and only if that batch contains conflicting versions.
    """
    after = _values(dataset).alias("after")
    negated_timestamp = -unix_micros("_ingested_at")
    return (
        valid_df.groupBy(*dataset.key)
        .agg(
            F.max(struct("_ingested_at", after, "_source_file", "_batch_id")).alias(
                "greatest"
            ),
            F.min(struct(negated_timestamp, after)).alias("least"),
        )
        .selectExpr(
            *dataset.key, "greatest.*", "greatest.after != least.after AS conflict"
        )
    )


def _find_upserts(
    target_df: DataFrame, source_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return source rows that are new or differ from the target, with their merge ``action``."""
    return (
        source_df.join(
            semi_join(target_df, source_df, join_keys), list(join_keys), "left"
        )
        .filter("before IS DISTINCT FROM after")
        .withColumn("action", expr("if(before IS NULL, 'INSERTED', 'UPDATED')"))
    )
