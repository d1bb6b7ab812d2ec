"""Test CSV error detection against Python's CSV reader on synthetic, often malformed lines."""

import csv
import re
from random import Random

from larder.datasets import PRIOR, PRODUCTS
from larder.functions.csv_text import detect_line_error, parse_line
from tests import shop
from tests.comparing import assert_rows_equal

NUMERIC_SAMPLES = [
    "",
    '""',
    "7",
    "007",
    '"-7"',
    "+7",
    *map(str, [2**31 - 1, -(2**31), 2**31, 2**63 - 1]),
]
TEXT_SAMPLES = [
    "x",
    '"a,b"',
    '"say ""a"",b"',
    '""""',
    "1.0",
    "-",
    "1e3",
    str(2**63),
    "\\",
]
BIT_WIDTHS = {"int": 32, "bigint": 64}


def fits(field, dtype):
    if dtype not in BIT_WIDTHS or not field:
        return True
    limit = 2 ** (BIT_WIDTHS[dtype] - 1)
    return bool(re.fullmatch("[+-]?[0-9]+", field)) and -limit <= int(field) < limit


def expected_parse_error(fields, schema):
    if len(fields) != len(schema):
        return "FIELD_COUNT", len(fields), None
    for field, column in zip(fields, schema):
        if not fits(field, column.dataType.simpleString()):
            return "BAD_NUMBER", len(fields), column.name
    return None, None, None


def random_csv_lines():
    rng = Random(7)
    field_counts = rng.choices([2, 3, 4, 5], [1, 1, 20, 1], k=2000)
    lines = [
        ",".join(rng.choices(NUMERIC_SAMPLES * 4 + TEXT_SAMPLES, k=n))
        for n in field_counts
    ]
    return dict(zip(lines, csv.reader(lines)))


def test_reports_first_error_per_line(spark):
    lines = random_csv_lines()
    df = shop.create_df(spark, [(line,) for line in lines], "line string")
    for schema in (PRIOR.schema, PRODUCTS.schema):
        assert_rows_equal(
            df.withColumn("fault", detect_line_error("line", schema)).select(
                "line", "fault.*"
            ),
            [
                (line, *expected_parse_error(fields, schema))
                for line, fields in lines.items()
            ],
        )


def test_parses_all_fields_of_valid_lines(spark):
    valid_lines = {
        line: [int(field) if field else None for field in fields]
        for line, fields in random_csv_lines().items()
        if not any(expected_parse_error(fields, PRIOR.schema))
    }
    df = shop.create_df(spark, [(line,) for line in valid_lines], "line string")
    assert_rows_equal(
        df.withColumn("item", parse_line("line", PRIOR.schema)).select(
            "line", "item.*"
        ),
        [(line, *values) for line, values in valid_lines.items()],
    )


def test_detects_error_after_very_long_quoted_field(spark):
    name = '"' + 'a,""b"" ' * 50_000 + '"'
    df = shop.create_df(spark, [(f"1,{name},2,3",), (f"1,{name},2,x",)], "line string")
    errors_df = df.select(detect_line_error("line", PRODUCTS.schema)["column_name"])
    assert_rows_equal(errors_df, [(None,), ("department_id",)])
