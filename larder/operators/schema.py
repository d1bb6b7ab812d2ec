"""Table and column name validation. These helpers only inspect schemas and trigger no Spark job."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from larder.errors import SchemaError
from larder.functions.expressions import quoted


def require_tables(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any required table is missing."""
    missing = sorted(set(required).difference(available))
    if missing:
        raise SchemaError(
            f"There is no dataset {', '.join(missing)}", missing_datasets=missing
        )


def require_columns(
    df: DataFrame, required: Iterable[str] = (), reserved: Iterable[str] = ()
) -> None:
    """Raise ``SchemaError`` if ``df`` has duplicate or reserved columns, or lacks required ones.

    Names are compared case-insensitively, as Spark resolves them. All problems are reported at once.
    """
    name_counts = Counter(name.lower() for name in df.columns)
    violations = {
        "repeated": [name for name, count in name_counts.items() if count > 1],
        "missing": [name for name in required if name.lower() not in name_counts],
        "reserved": [name for name in reserved if name.lower() in name_counts],
    }
    messages = [
        f"{kind} columns: {', '.join(names)}"
        for kind, names in violations.items()
        if names
    ]
    if messages:
        raise SchemaError("The input has " + "; ".join(messages), columns=violations)


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly the given columns, in order."""
    require_columns(df, columns)
    return df.selectExpr(*map(quoted, columns))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return an unused temporary column name by appending underscores to a lowercase ``candidate``."""
    existing = {name.lower() for name in df.columns}
    while candidate in existing:
        candidate += "_"
    return candidate
