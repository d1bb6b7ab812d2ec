"""Slowly changing dimensions (SCD Type 2) for point-in-time joins with fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, struct, when

from larder.datasets import Dataset
from larder.operators.joins import flag_matches
from larder.operators.sequences import MINUTE_IN_MICROSECONDS, with_min_following
from larder.sources.scratch import materialize


def build_scd2_history(valid_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Build an SCD Type 2 history of each key from valid ingested rows.

    A version is effective from ``valid_from`` until ``valid_to``, which is null for the current
    version. A load creates no new version if its attributes match the previous version or if it
    contains conflicting rows for the key.
    """
    key = dataset.key
    attributes = struct(*dataset.attributes)
    loads = (
        valid_df.groupBy(*key, col("_ingested_at").alias("valid_from"))
        .agg(F.min(attributes).alias("version"), F.max(attributes).alias("rival"))
        .filter("version = rival")
        .selectExpr(*key, "valid_from", "version", "-unix_micros(valid_from) AS age")
        .withColumn("load", struct("age", "version"))
    )
    # The previous load is the one with the minimum age among all older loads.
    changes = materialize(
        with_min_following(
            loads, key, "age", "load", "previous", MINUTE_IN_MICROSECONDS
        )
        .filter("version IS DISTINCT FROM previous.version")
        .selectExpr(*key, "version.*", "valid_from", "-age AS moment"),
        "versions",
    )
    history = with_min_following(
        changes, key, "moment", "valid_from", "valid_to", MINUTE_IN_MICROSECONDS
    )
    return history.drop("moment")


def expire_missing_keys(
    history: DataFrame, full_snapshot: DataFrame, dataset: Dataset
) -> DataFrame:
    """Expire the current version of each key that is missing from a full snapshot.

    ``valid_to`` is set to the snapshot's last ingestion time, when the absence was confirmed, but
    never earlier than ``valid_from``. A key that appears only in invalid rows stays current.
    """
    last_ingested_at = full_snapshot.select(F.max("_ingested_at")).scalar()
    expired_at = when(~col("_mentioned"), greatest("valid_from", last_ingested_at))
    flagged = flag_matches(history, full_snapshot, dataset.key, "_mentioned")
    return flagged.withColumn("valid_to", coalesce("valid_to", expired_at)).drop(
        "_mentioned"
    )
