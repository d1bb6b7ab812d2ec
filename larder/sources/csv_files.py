"""Strict CSV reader for a drop, the landing folder of a delivery.

A source is a single file or, for large datasets, a folder of part files that each start with the
header and may be compressed. The folder is named after the file, either directly or in Spark's
partition format, ``file_name=<file>``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from enum import StrEnum
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    raise_error,
    size,
    when,
    xxhash64,
)

from larder.datasets import Dataset
from larder.errors import MalformedSourceError, SourcesNotReady
from larder.functions.csv_text import (
    build_header_pattern,
    is_blank,
    detect_line_error,
    parse_line,
)
from larder.sources import files

Result = TypeVar("Result")

# Read limit for the header check, far above the length of any valid header.
_HEADER_BYTES = 64 * 1024

# Prefix of the task error for a malformed line, followed by the code from ``detect_line_error``.
_LINE_ERROR = "MALFORMED_CSV_LINE"
_LINE_ERROR_PATTERN = re.compile(rf"{_LINE_ERROR}:(\w+)")


class SourceStatus(StrEnum):
    OK = "OK"
    MISSING = "MISSING"
    BAD_HEADER = "BAD_HEADER"


def resolve_source_path(spark: SparkSession, drop_path: str, dataset: Dataset) -> str:
    partition = files.child(drop_path, f"file_name={dataset.file_name}")
    return (
        partition
        if files.exists(spark, partition)
        else files.child(drop_path, dataset.file_name)
    )


def get_source_status(
    spark: SparkSession, drop_path: str, dataset: Dataset
) -> SourceStatus:
    """Check that the dataset's file exists and has a valid header, without running a Spark job."""
    path = files.find_first_file(spark, resolve_source_path(spark, drop_path, dataset))
    if path is None:
        return SourceStatus.MISSING
    first_line = files.read_bytes(spark, path, _HEADER_BYTES).splitlines()[0]
    matches = re.match(
        build_header_pattern(dataset.columns), first_line.decode("utf-8-sig", "replace")
    )
    return SourceStatus.OK if matches else SourceStatus.BAD_HEADER


def require_sources(
    spark: SparkSession, drop_path: str, datasets: Iterable[Dataset]
) -> None:
    """Raise ``SourcesNotReady`` listing any files that are missing or have an invalid header."""
    statuses = {
        dataset.file_name: get_source_status(spark, drop_path, dataset)
        for dataset in datasets
    }
    failures = {
        name: str(status)
        for name, status in statuses.items()
        if status != SourceStatus.OK
    }
    if failures:
        raise SourcesNotReady(f"{drop_path} is not ready: {failures}", sources=failures)


def parse_records(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the CSV lines in ``value`` into the dataset's columns, placed after any other columns.

    Headers and blank lines are skipped. A malformed line fails the job that reads it.
    """
    error_code = detect_line_error("value", dataset.schema)["problem"]
    is_record = (
        when(is_blank("value"), False)
        .when(error_code.isNull(), True)
        .when(_is_header(dataset), False)
        .otherwise(raise_error(concat_ws(":", lit(_LINE_ERROR), error_code)))
    )
    parsed_df = lines.filter(is_record).withColumn(
        "value", parse_line("value", dataset.schema)
    )
    return parsed_df.selectExpr("* EXCEPT (value)", "value.*")


def scan_csv(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    consume: Callable[[DataFrame], Result],
) -> Result:
    """Pass a source's records to ``consume``, which must read all of them in a single action.

    The source is validated in the same pass. Raises ``MalformedSourceError`` if a line is malformed
    or a part file does not contain the header exactly once.
    """
    observation = Observation()
    lines = (
        spark.read.text(path)
        .withColumn("part", xxhash64("_metadata.file_path"))
        # Observed expressions run without codegen, so detect headers before ``observe``.
        .withColumn("header_of", when(_is_header(dataset), col("part")))
        .observe(
            observation,
            size(collect_set("part")).alias("parts"),
            size(collect_set("header_of")).alias("parts_with_header"),
            count("header_of").alias("headers"),
        )
    )
    try:
        result = consume(parse_records(lines.select("value"), dataset))
    except Exception as error:
        if match := _LINE_ERROR_PATTERN.search(str(error)):
            raise MalformedSourceError(
                f"{path} has a malformed line", problem=match[1]
            ) from error
        raise
    if len(set(observation.get.values())) > 1:
        raise MalformedSourceError(
            f"{path} lacks or repeats a header", problem="HEADER", **observation.get
        )
    return result


def read_verified_csv(
    spark: SparkSession, drop_path: str, dataset: Dataset
) -> DataFrame:
    """Validate the header and every line in a full scan, then return the dataset's records."""
    require_sources(spark, drop_path, [dataset])
    path = resolve_source_path(spark, drop_path, dataset)
    scan_csv(
        spark, path, dataset, lambda df: df.select().write.save(None, "noop", "append")
    )
    return parse_records(spark.read.text(path).select("value"), dataset)


def _is_header(dataset: Dataset) -> Column:
    line = col("value")
    # Skip the regex for lines starting with a digit: nearly all records do, and headers never do.
    return ~F.ascii(line).between(ord("0"), ord("9")) & line.rlike(
        build_header_pattern(dataset.columns)
    )
