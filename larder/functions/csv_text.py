"""The source CSV dialect, and expressions to validate and parse individual lines.

Fields are comma-separated and optionally double-quoted, with embedded quotes escaped by doubling.
Backslashes are literal, empty fields are null, and multiline records are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_csv, trim
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from larder.functions.expressions import literal, quoted

DIALECT = {"sep": ",", "quote": '"', "escape": '"'}

INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# The possessive quantifiers keep matching linear on long fields.
_QUOTED = r'(?:"[^"]*+")++'
_COMMA_AND_FIELD = rf",({_QUOTED}(?=,|\z)|[^,]*+)"

# Fast-path patterns per type: matching fields need no further validation.
_PLAIN_FIELDS = {
    "bigint": r"[0-9]{0,18}+",
    "int": r"[0-9]{0,9}+",
    "double": r"(?:[0-9]++(?:\.[0-9]++)?)?",
    "string": rf'(?:{_QUOTED}|[^,"]*+)',
}


def build_header_pattern(columns: Iterable[str]) -> str:
    """Build a case-insensitive header regex for ``columns``, valid in both Python and Spark."""
    escaped_names = (re.escape(name) for name in columns)
    return (
        r"(?is)\A"
        + ",".join(f'(?:{name}|"{name}")' for name in escaped_names)
        + "(?!.)"
    )


def is_blank(line: Column | str) -> Column:
    """Check whether the line is empty or only spaces. Tabs and no-break spaces are not blank."""
    return trim(line) == ""


def detect_line_error(line: str, schema: StructType) -> Column:
    """Validate a line against ``schema``, returning an error struct, or null if it is valid.

    The struct holds ``problem``, ``field_count`` and ``column_name``. The problem is FIELD_COUNT,
    or BAD_NUMBER with the name of the first invalid numeric column. Nearly all lines pass a single
    fast-path regex; only the rest are split into fields.
    """
    fast_pattern = ",".join(
        _PLAIN_FIELDS.get(field.dataType.simpleString(), "") for field in schema
    )
    invalid_column = _first_invalid_number_sql(schema)
    # Passing the fields through transform splits the line once, not once per field reference.
    error_sql = f"""CASE WHEN {quoted(line)} NOT RLIKE {_anchored_pattern_sql(fast_pattern)} THEN transform(
        array(regexp_extract_all(',' || {quoted(line)}, {literal(_COMMA_AND_FIELD)}, 1)),
        cells -> CASE
            WHEN size(cells) != {len(schema)} THEN struct('FIELD_COUNT', size(cells), NULL)
            WHEN {invalid_column} IS NOT NULL THEN struct('BAD_NUMBER', size(cells), {invalid_column})
        END)[0] END"""
    return expr(error_sql).cast(
        "struct<problem: string, field_count: int, column_name: string>"
    )


def parse_line(line: str, schema: StructType) -> Column:
    """Parse a line that passed ``detect_line_error`` into a typed struct."""
    return from_csv(line, schema.toDDL(), DIALECT)


def _first_invalid_number_sql(schema: StructType) -> str:
    """Build SQL for the name of the first numeric column with an invalid value in ``cells``."""
    checks = (
        f"if({_is_valid_number_sql(f'cells[{index}]', field.dataType)}, NULL, {literal(field.name)})"
        for index, field in enumerate(schema)
        if isinstance(field.dataType, NumericType)
    )
    return f"coalesce({', '.join([*checks, 'NULL'])})"


def _is_valid_number_sql(field: str, data_type: DataType) -> str:
    number_pattern = INTEGER if isinstance(data_type, IntegralType) else DECIMAL
    pattern_sql = _anchored_pattern_sql(rf'("?)({number_pattern})\1')
    cast_sql = f"try_cast(regexp_extract({field}, {pattern_sql}, 2) AS {data_type.simpleString()})"
    return f"""{field} IN ('', '""') OR {cast_sql} IS NOT NULL"""


def _anchored_pattern_sql(pattern: str) -> str:
    """Return the pattern as a SQL literal, anchored at both ends."""
    return literal(rf"\A{pattern}\z")
