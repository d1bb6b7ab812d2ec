"""Bronze stage: ingest landed CSV files into typed tables, including rows that fail quality rules."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from larder.datasets import DATASETS, INGESTION_METADATA_COLUMNS, Dataset
from larder.errors import MalformedSourceError, PartialPublishError
from larder.operators.schema import require_columns
from larder.runtime import Run
from larder.sources.csv_files import require_sources, scan_csv, resolve_source_path
from larder.sources.scratch import StagedResult
from larder.sources.tables import Layer, Table


def with_load_columns(df: DataFrame, source_file: str, run: Run) -> DataFrame:
    """Append the ingestion metadata columns: load timestamp, source file and run ID."""
    require_columns(df, reserved=INGESTION_METADATA_COLUMNS)
    values = map(lit, (run.started_at, source_file, run.id))
    return df.withColumns(dict(zip(INGESTION_METADATA_COLUMNS, values)))


def load_bronze(
    landing_dir: str,
    bronze: Layer,
    run: Run,
    datasets: Iterable[Dataset] = DATASETS.values(),
) -> dict[str, DataFrame]:
    """Overwrite the datasets' Bronze tables from ``landing_dir`` and return the stored tables.

    A missing file or incorrect header raises an error before anything is written. A malformed line
    raises ``MalformedSourceError``: earlier tables are overwritten, while the affected table and
    all later ones are left unchanged.
    """
    spark = bronze.spark
    datasets = list(datasets)
    require_sources(spark, landing_dir, datasets)

    def stage_dataset(dataset: Dataset, table: Table) -> StagedResult:
        path = resolve_source_path(spark, landing_dir, dataset)
        return scan_csv(
            spark,
            path,
            dataset,
            lambda df: table.draft(with_load_columns(df, path, run)),
        )

    try:
        written = bronze.publish(
            {dataset.name: partial(stage_dataset, dataset) for dataset in datasets}
        )
    except PartialPublishError as exc:
        if isinstance(cause := exc.__cause__, MalformedSourceError):
            raise MalformedSourceError(
                str(cause), **cause.details, **exc.details
            ) from exc
        raise
    return bronze.read(written)
