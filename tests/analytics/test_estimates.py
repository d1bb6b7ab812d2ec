"""Test approximate aggregations against exact results computed in Python."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import pytest

from larder.analytics import estimates
from larder.jobs.estimates import (
    approx_behavior_quantiles,
    approx_distinct_buyers,
    approx_hot_keys,
)
from tests import shop
from tests.comparing import assert_rows_equal, connect_duckdb


def test_sketches_roll_up_without_double_counting_buyers(spark):
    rng = Random(5)
    user_by_order = {order: rng.randrange(30_000) for order in range(60_000)}
    departments = {1: 7, 2: 7, 3: 8, 4: 8}
    items = [
        (
            rng.choice(["prior", "train"]),
            order,
            rng.choices([1, 2, 3, 9], [90, 30, 1, 9])[0],
        )
        for order in range(-50, 60_000)
    ]
    exact = defaultdict(set)
    for _, order, product in items:
        if order in user_by_order and product in departments:
            for group in [
                ("product", product),
                ("department", departments[product]),
                ("all", 0),
            ]:
                exact[group].add(user_by_order[order])

    sketches = estimates.buyer_sketches(
        shop.create_df(spark, items, "item_set string, order_id long, product_id long"),
        shop.create_df(spark, user_by_order.items(), "order_id long, user_id long"),
    )
    products = shop.create_df(
        spark, departments.items(), "product_id long, department_id long"
    )
    actual = {
        row[:2]: row[2]
        for row in estimates.distinct_buyers(sketches, products).collect()
    }

    assert actual == pytest.approx(
        {group: len(users) for group, users in exact.items()}, rel=0.05
    )
    assert sketches.selectExpr("max(length(buyers))").first()[0] < 9000


def test_stored_sketches_reproduce_estimates(spark, messy_folder, lake):
    expected_df = approx_distinct_buyers(
        spark, messy_folder, lake.gold.folder.rpartition("/")[0]
    )
    sketches = lake.gold.table("buyer_sketches").read()
    products = spark.read.parquet(f"{messy_folder}/products.parquet")
    assert not expected_df.isEmpty()
    assert_rows_equal(estimates.distinct_buyers(sketches, products), expected_df)


def test_quantiles_are_within_rank_tolerance(spark):
    rng = Random(6)
    values = sorted(0.0 if i % 3 == 0 else rng.expovariate(1) for i in range(120_000))
    rows = [
        (value,) for value in rng.sample([*values, None, math.nan], len(values) + 2)
    ]

    actual = estimates.compute_quantiles(
        shop.create_df(spark, rows, "days double"), "days"
    ).collect()

    assert [row.percentile for row in actual] == [25, 50, 75, 90, 99]
    for percentile, count, estimate in actual:
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = count / 1000 + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_behavior_quantiles_are_computed_per_measure(spark):
    data = shop.delivery(spark)
    assert_rows_equal(
        estimates.compute_behavior_quantiles(data.orders, data.order_items).filter(
            "percentile = 50"
        ),
        [
            ("basket_size", 50, 5, 2.0),
            ("order_interval", 50, 4, 6.0),
            ("user_orders", 50, 2, 2.0),
        ],
    )


def test_finds_heavy_hitters_when_key_cardinality_exceeds_bucket_count(spark):
    keys = [
        *range(1000, 20_401),
        *[None] * 9000,
        *[1] * 10_000,
        *[-2] * 300,
        *[3] * 299,
    ]
    df = shop.create_df(spark, [(key,) for key in keys], "key long")
    assert_rows_equal(estimates.find_heavy_hitters(df, "key"), [(1, 10_000), (-2, 300)])


def test_hot_key_counts_include_invalid_and_duplicate_rows(spark, messy_folder):
    expected = []
    for column, table in {
        "product_id": "incoming_prior",
        "user_id": "incoming_orders",
    }.items():
        keys = (
            connect_duckdb(messy_folder)
            .execute(f"SELECT {column} FROM {table}")
            .fetchall()
        )
        counts = Counter(key for (key,) in keys if key is not None)
        expected += [
            (column, key, n) for key, n in counts.items() if 100 * n >= counts.total()
        ]
    assert_rows_equal(approx_hot_keys(spark, messy_folder), expected)


@pytest.mark.parametrize(
    "job", [approx_distinct_buyers, approx_behavior_quantiles, approx_hot_keys]
)
def test_empty_input_returns_no_estimates(spark, empty_folder, job):
    assert job(spark, empty_folder).isEmpty()
