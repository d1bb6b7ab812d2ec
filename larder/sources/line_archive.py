"""Source files archived as one row per line: ``line_id``, ``drop_name``, ``file_name``, ``line_text``.

The line with the lowest ``line_id`` in a file is its header. An archive can be validated in place,
for any number of drops at once, or unpacked into folders of CSV files for loading.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    forall,
    lit,
    min_by,
    regexp_extract,
    when,
)

from larder.datasets import DATASETS, Dataset
from larder.functions.csv_text import build_header_pattern, is_blank, detect_line_error
from larder.functions.expressions import explode_records, case_when, safe_folder_name
from larder.operators.joins import lookup_join
from larder.sources import files
from larder.sources.csv_files import SourceStatus
from larder.sources.scratch import materialize

FILE_KEY = ["drop_name", "file_name"]
LINES_PER_PART = 1_000_000


def check_source_files(lines: DataFrame) -> DataFrame:
    """Return the file status (OK, MISSING or BAD_HEADER) for each drop and dataset."""
    is_header = _value_by_file(
        lambda dataset: col("line_text").rlike(build_header_pattern(dataset.columns))
    )
    drops = (
        lines.groupBy(*FILE_KEY)
        .agg(min_by(is_header, "line_id").alias("has_header"))
        .groupBy("drop_name")
        .agg(
            *(
                _aggregate_file_status(dataset).alias(name)
                for name, dataset in DATASETS.items()
            )
        )
    )
    statuses = (
        {"dataset": name, "file_name": dataset.file_name, "status": col(name)}
        for name, dataset in DATASETS.items()
    )
    is_ready = forall(array(*DATASETS), lambda status: status == str(SourceStatus.OK))
    return drops.select(
        "drop_name", explode_records(statuses), is_ready.alias("drop_ready")
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-header lines in the six known files that would fail a strict load."""
    malformed_df = (
        lines.filter(~is_blank("line_text"))
        .withColumn(
            "fault",
            _value_by_file(
                lambda dataset: detect_line_error("line_text", dataset.schema)
            ),
        )
        .filter("fault IS NOT NULL")
    )
    header_ids = lines.groupBy(*FILE_KEY).agg(F.min("line_id").alias("header_id"))
    records = lookup_join(malformed_df, header_ids, FILE_KEY).filter(
        "line_id > header_id"
    )
    return records.select("line_id", *FILE_KEY, "fault.*")


def unpack_archive(
    lines: DataFrame,
    datasets: Iterable[Dataset],
    root: str,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Write the datasets' files under the new folder ``root``. They are not cleaned up afterwards.

    Each file becomes a folder of part files that repeat its header, so a drop of any size can be
    written and read in parallel. Returns one row per drop with its ``drop_name``, a path-safe
    ``drop_key`` and its ``folder``.
    """
    is_requested = col("file_name").isin([dataset.file_name for dataset in datasets])
    file_stats = materialize(
        lines.groupBy(
            "drop_name", when(is_requested, col("file_name")).alias("file_name")
        )
        .agg(F.min("line_id").alias("header_id"), count("*").alias("size"))
        .withColumn("drop_key", concat(lit("drop-"), safe_folder_name("drop_name"))),
        "file-outlines",
    )
    _write_parts(
        lines.filter(is_requested).join(file_stats, FILE_KEY), root, lines_per_part
    )
    folder = concat(lit(files.child(root, "drop_key=")), "drop_key").alias("folder")
    return file_stats.select("drop_name", "drop_key", folder).distinct()


def extract_drop_key(path: Column | str) -> Column:
    """Extract the innermost ``drop_key`` from a path."""
    return regexp_extract(path, r".*[/=](drop-[A-Za-z0-9-]+)/", 1)


def _write_parts(lines: DataFrame, path: str, lines_per_part: int) -> None:
    """Hash-partition each file into part files by line count, copying the header into each."""
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part_ids_expr = "if(line_id = header_id, sequence(0, parts - 1), array(pmod(hash(line_id), parts)))"
    (
        lines.withColumn(
            "parts", expr(f"least(ceil(size / {lines_per_part}), {num_partitions})")
        )
        .withColumn("part", explode(expr(part_ids_expr)))
        .repartitionById(
            num_partitions,
            expr(f"int(pmod(hash(drop_name, file_name) + part, {num_partitions}))"),
        )
        .sortWithinPartitions("drop_key", "file_name", "line_id")
        .select("drop_key", "file_name", "line_text")
        .write.partitionBy("drop_key", "file_name")
        .option("maxRecordsPerFile", 0)
        .text(path, compression="none")
    )


def _value_by_file(build_expr: Callable[[Dataset], Column]) -> Column:
    """Apply ``build_expr`` to the dataset matching each ``file_name``; null for unknown files."""
    return case_when(
        "file_name",
        {dataset.file_name: build_expr(dataset) for dataset in DATASETS.values()},
    )


def _aggregate_file_status(dataset: Dataset) -> Column:
    """Aggregate a drop's files into the status of the dataset's file."""
    has_header = F.max(when(col("file_name") == dataset.file_name, col("has_header")))
    return (
        when(has_header.isNull(), str(SourceStatus.MISSING))
        .when(has_header, str(SourceStatus.OK))
        .otherwise(str(SourceStatus.BAD_HEADER))
    )
