"""Spark session management, run metadata and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

STARTUP_SETTINGS = {
    # One refresh generates several times the default of 100 classes, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Faster to write than the legacy INT96, and lets filters on ingestion time skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoid a sort by using a shuffled hash join when every build-side partition is under this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def utc_now() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class Run:
    """The ID and start time recorded on all output of a single run."""

    id: str = field(default_factory=lambda: str(uuid4()))
    started_at: datetime = field(default_factory=utc_now)

    def __post_init__(self) -> None:
        if not self.id.strip():
            raise ValueError("A run needs a non-blank id")


@contextmanager
def session(
    name: str, settings: Mapping[str, str] | None = None
) -> Iterator[SparkSession]:
    """Yield the active session as is, or create one. Only a new session is stopped on exit.

    A new session uses ``settings``, plus any ``SQL_DEFAULTS`` that are not already configured.
    """
    if active := SparkSession.getActiveSession():
        yield active
        return
    builder = SparkSession.builder.appName(name).config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    with builder.getOrCreate() as spark, defaults(spark, SQL_DEFAULTS):
        yield spark


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in unset_keys:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def map_concurrently(
    spark: SparkSession, func: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Call ``func`` for each key in a thread pool so that its Spark jobs run concurrently.

    The jobs inherit the caller's job group and tags, and can be cancelled through either.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(func), key)
            for key in keys
        }
        return {key: future.result() for key, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in order."""
    return list(map_concurrently(spark, lambda step: step(), steps).values())
