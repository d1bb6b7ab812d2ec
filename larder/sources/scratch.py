"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
from dataclasses import dataclass
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from larder.sources import files

STAGING_FORMAT = "parquet"


@dataclass(frozen=True)
class StagedResult:
    """A DataFrame materialized to a scratch ``folder`` and read back as ``rows``.

    Unlike a cache, it survives executor loss and gives the optimizer accurate size statistics.
    """

    rows: DataFrame
    folder: str

    @classmethod
    def of(cls, df: DataFrame, label: str, within: str | None = None) -> StagedResult:
        """Eagerly write the DataFrame to a temporary folder."""
        spark = df.sparkSession
        folder = create_temporary_folder(spark, label, within)
        df.write.save(folder, STAGING_FORMAT, mode="append")
        return cls(spark.read.load(folder, STAGING_FORMAT, df.schema), folder)

    def keep(self) -> None:
        """Prevent the folder from being deleted on application exit."""
        fs, hadoop_path = files.locate(self.rows.sparkSession, self.folder)
        fs.cancelDeleteOnExit(hadoop_path)


class IterationCheckpointer:
    """Checkpoints each iteration of a loop and deletes the previous checkpoint."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._latest: StagedResult | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint the DataFrame and read it back. This invalidates the previous call's result."""
        previous, self._latest = self._latest, StagedResult.of(df, self._label)
        if previous:
            fs, hadoop_path = files.locate(df.sparkSession, previous.folder)
            fs.delete(hadoop_path, True)
        return self._latest.rows


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Stage the DataFrame and read it back, to allow reuse or truncate its lineage."""
    return StagedResult.of(df, label).rows


def resolve_output_folder(spark: SparkSession, output_folder: str | None = None) -> str:
    """Return ``output_folder`` if provided, otherwise a new scratch path."""
    return output_folder or new_scratch_path(spark, "output")


def create_temporary_folder(
    spark: SparkSession, label: str, within: str | None = None
) -> str:
    """Create an empty scratch folder that is deleted on application exit."""
    folder = new_scratch_path(spark, label, within)
    fs, hadoop_path = files.locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def new_scratch_path(spark: SparkSession, label: str, within: str | None = None) -> str:
    """Return a unique path under ``within``, which defaults to the shared root."""
    return files.child(within or get_shared_root(spark), f"{label}-{uuid4().hex}")


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return root or _local_temp_root()


@cache
def _local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="larder-")
