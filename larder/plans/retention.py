"""Quarantine retention policy: expire old attempts in full and record them in the journal."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from larder.operators.tally import union_with_label
from larder.plans.quarantine import Quarantine


def apply_retention(
    quarantine: Quarantine, period: timedelta, now: datetime
) -> list[dict]:
    """Expire each attempt whose latest row was ingested more than ``period`` before ``now``.

    Returns the ``dataset``, ``attempt`` and ``rows`` of each expired attempt, as recorded in the
    journal. Reapplying the same policy is a no-op.
    """
    if period < timedelta(0) or now.utcoffset() is None:
        raise ValueError(
            "The period cannot be negative, and the present needs a time zone"
        )
    if not (quarantine_tables := quarantine.contents()):
        return []
    # Convert to UTC before subtracting so daylight saving time does not shift the cutoff.
    cutoff = now.astimezone(UTC) - period
    expired_df = (
        union_with_label("dataset", quarantine_tables)
        .groupBy("dataset", col("_quarantine_batch_id").alias("attempt"))
        .agg(count("*").alias("rows"), F.max("_ingested_at").alias("newest_at"))
        .filter(col("newest_at") < lit(cutoff))
        .drop("newest_at")
    )
    expired_attempts = [row.asDict() for row in sorted(expired_df.collect())]
    if expired_attempts:
        quarantine.expire(expired_attempts, loaded_before=cutoff.isoformat())
    return expired_attempts
