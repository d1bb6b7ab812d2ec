import math

import pytest

from larder.datasets import DATASETS
from larder.errors import SchemaError
from larder.jobs.reconciliation import table_fingerprints
from larder.operators import compare
from larder.sources.inputs import INCOMING_TABLES, STANDING_TABLES
from tests import shop
from tests.comparing import assert_rows_equal

COLUMNS = "a string, b string, c double"
BASE_ROWS = [("x", None, 1.0), ("y", "z", math.nan), ("y", "z", math.nan)]

CHANGES = {
    "nothing left": [],
    "a row lost": BASE_ROWS[:2],
    "a row added": [*BASE_ROWS, ("n", "n", 0.0)],
    "a row added twice": [*BASE_ROWS, ("n", "n", 0.0), ("n", "n", 0.0)],
    "another row doubled": [BASE_ROWS[0], BASE_ROWS[0], BASE_ROWS[1]],
    "a pair swapped for another": [BASE_ROWS[0], ("q", "z", 2.0), ("q", "z", 2.0)],
    "a value changed": [("X", None, 1.0), *BASE_ROWS[1:]],
    "null turned empty": [("x", "", 1.0), *BASE_ROWS[1:]],
    "value and null swapped": [(None, "x", 1.0), *BASE_ROWS[1:]],
    "text moved over": [BASE_ROWS[0], BASE_ROWS[1], ("yz", "", math.nan)],
    "values swapped between rows": [
        ("y", None, 1.0),
        ("x", "z", math.nan),
        BASE_ROWS[1],
    ],
}


def test_difference_counts_duplicates_and_treats_nulls_as_equal(spark):
    expected_df = shop.create_df(spark, BASE_ROWS, COLUMNS)
    actual_df = shop.create_df(
        spark, [BASE_ROWS[0], BASE_ROWS[0], BASE_ROWS[0], BASE_ROWS[1]], COLUMNS
    )
    assert_rows_equal(compare.difference(expected_df, actual_df), [(2, 1, 2, False)])


def test_difference_resolves_expected_columns_by_name(spark):
    expected_df = shop.create_df(spark, BASE_ROWS, COLUMNS)
    extra_column_df = expected_df.selectExpr("c", "1 AS extra", "b", "a")
    assert_rows_equal(
        compare.difference(expected_df, extra_column_df), [(3, 0, 0, True)]
    )
    with pytest.raises(SchemaError, match="missing columns: extra"):
        compare.difference(extra_column_df, expected_df)


def test_fingerprint_detects_content_changes(spark):
    versions = {"base": BASE_ROWS, **CHANGES}
    tables = {
        name: shop.create_df(spark, rows, COLUMNS) for name, rows in versions.items()
    }
    fingerprints = {row.fingerprint for row in compare.fingerprints(tables).collect()}
    assert len(fingerprints) == len(versions) and None not in fingerprints


def test_fingerprint_ignores_row_order_and_partitioning(spark):
    repartitioned_df = shop.create_df(spark, BASE_ROWS[::-1], COLUMNS).repartition(3)
    single_partition_df = shop.create_df(spark, BASE_ROWS, COLUMNS).coalesce(1)
    assert_rows_equal(
        compare.fingerprint(repartitioned_df), compare.fingerprint(single_partition_df)
    )


def test_table_fingerprints_compare_only_business_columns(spark, tmp_path):
    reloaded = {
        name: [(*row, 6) for row in rows[::-1]] for name, rows in shop.ROWS.items()
    }
    changed = shop.with_extra_rows(
        products=[(None, None, None, None)], order_products_train=[(14, 103, 1, 1)]
    )
    deliveries = [(STANDING_TABLES, shop.ROWS), (INCOMING_TABLES, reloaded | changed)]
    tables = {
        table_names[name]: shop.bronze_arrow_table(DATASETS[name], rows[name])
        for table_names, rows in deliveries
        for name in DATASETS
    }
    assert_rows_equal(
        table_fingerprints(spark, shop.write_inputs(tmp_path, tables)).drop(
            "fingerprint"
        ),
        [
            ("standing", "orders", 6, True, True),
            ("incoming", "orders", 6, True, True),
            ("standing", "products", 4, True, False),
            ("incoming", "products", 5, True, False),
            ("standing", "order_products_prior", 7, True, True),
            ("incoming", "order_products_prior", 7, True, True),
            ("standing", "order_products_train", 2, True, False),
            ("incoming", "order_products_train", 3, True, False),
        ],
    )


def test_compare_counts_supports_large_baseline_counts(spark):
    tables = {"some": spark.range(3), "none": spark.range(0)}
    assert_rows_equal(
        compare.compare_counts(tables, {"some": 3, "none": 2**40}),
        [("some", 3, 3, 0, "PASS"), ("none", 2**40, 0, -(2**40), "FAIL")],
    )


def test_drift_measures_distribution_shift_regardless_of_row_count(spark):
    schema = "`hour.utc` int, shop string"
    before_df = shop.create_df(spark, [(8, "a"), (9, None)], schema)
    after_df = shop.create_df(
        spark, [(9, "a"), (10, "a"), (10, None), (None, None)], schema
    )
    assert_rows_equal(
        compare.measure_drift(before_df, after_df),
        [("hour.utc", 0.75, 2, 0.75), ("shop", 0.0, 0, 0.0)],
    )
    assert_rows_equal(
        compare.measure_drift(before_df.limit(0), after_df).select("distance"),
        [(None,), (None,)],
    )
