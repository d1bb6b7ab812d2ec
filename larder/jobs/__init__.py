"""Runnable jobs. Each takes a SparkSession and an input folder and returns a DataFrame.

See ``larder.sources.inputs`` for the folder layout. Jobs that write tables use their optional
``output`` folder, defaulting to a new folder under ``spark.checkpoint.dir``. Simulation jobs, which
set up a scenario to demonstrate how it is handled, always run in a new folder.

Where a job's result can be expressed in SQL, ``sql/<job>.sql`` holds the equivalent DuckDB query.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public functions defined in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def takes_output(job: Job) -> bool:
    return "output" in inspect.signature(job).parameters


def get_expected_sql(job_name: str) -> str | None:
    """Return DuckDB SQL that computes the job's result from the input tables, or None if absent."""
    sql_dir = resources.files(__name__) / "sql"
    sql_file = sql_dir / f"{job_name}.sql"
    if not sql_file.is_file():
        return None
    views_sql = (sql_dir / "shared_views.sql").read_text("utf-8")
    return f"{views_sql}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
