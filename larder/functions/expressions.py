"""Null-safe predicates and ratios, and a helper to unpivot a wide row into multiple rows."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    inline,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring,
    try_divide,
    when,
    zeroifnull,
)

PASS = "PASS"
FAIL = "FAIL"


def _to_column(value: Column | str) -> Column:
    return expr(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape text as a SQL string literal, preventing Spark's ``${variable}`` substitution."""
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", text) + "'"


def is_true(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return _to_column(condition).eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def case_when(column: str, cases: Mapping[Any, Any]) -> Column:
    """Look up the column's value in ``cases``, or return null. Results are columns or literals."""
    return coalesce(
        *(when(col(column) == value, result) for value, result in cases.items())
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return try_divide(_to_column(numerator), greatest(_to_column(denominator), lit(0)))


def compute_failure_rate(
    failure_count: Column | str, total_count: Column | str
) -> Column:
    """Compute the failure rate, returning 0.0 rather than null when the total is zero."""
    return zeroifnull(safe_divide(failure_count, total_count))


def total(amount: Column | str) -> Column:
    """Sum the values, returning 0 rather than null when there are none."""
    return zeroifnull(F.sum(_to_column(amount)))


def pass_fail_status(passed: Column | str) -> Column:
    return when(_to_column(passed), PASS).otherwise(FAIL)


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator column that emits one row per record. Values are columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def safe_folder_name(text: Column | str) -> Column:
    """Build a filesystem-safe slug from the text, with a hash suffix to avoid collisions."""
    slug = substring(regexp_replace(_to_column(text), "[^A-Za-z0-9]", "-"), 1, 100)
    return concat_ws("-", slug, substring(sha2(_to_column(text), 256), 1, 16))
