"""Test the partitioned sequence operators against per-group reference implementations."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import desc

from larder.operators.sequences import (
    with_min_following,
    number_rows,
    summarize_streaks,
)
from tests import shop
from tests.comparing import assert_rows_equal

COLUMNS = "owner int, position int, amount int"


@pytest.fixture(scope="module")
def histories():
    """Generate a position-to-amount mapping per owner, ranging from sparse to contiguous."""
    rng = Random(5)
    random_histories = {
        owner: {
            position: rng.choice([None, *range(40)])
            for position in range(-12, 45)
            if rng.random() < density
        }
        for owner, density in enumerate([0.15, 0.5, 0.7, 0.85, 0.9, 0.95, 1])
    }
    return {
        **random_histories,
        7: {3: None},
        8: {-(2**31): 1, 2**31 - 2: 2, 2**31 - 1: 3},
    }


@pytest.fixture
def rows(spark, histories):
    records = [
        (owner, *entry)
        for owner, amounts in histories.items()
        for entry in amounts.items()
    ]
    return shop.create_df(spark, Random(6).sample(records, len(records)), COLUMNS)


def test_rows_are_numbered_within_groups_that_span_partitions(
    rows, histories, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "17",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_rows_equal(
        number_rows(rows, ["owner"], [desc("position")], "number"),
        [
            (owner, position, amounts[position], row_number)
            for owner, amounts in histories.items()
            for row_number, position in enumerate(reversed(amounts), start=1)
        ],
    )


def test_rows_are_numbered_globally_without_group_keys(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows(spark.range(0, 100, 2), [], ["id"], "number")
    assert_rows_equal(numbered_df, [(2 * index, index + 1) for index in range(50)])


@pytest.mark.parametrize("block_width", [1, 4, 1000])
def test_min_following_spans_block_boundaries(rows, histories, block_width):
    def get_min_following(amounts, position):
        following_amounts = (
            amount
            for other_position, amount in amounts.items()
            if other_position > position
        )
        return min(
            (amount for amount in following_amounts if amount is not None), default=None
        )

    assert_rows_equal(
        with_min_following(rows, ["owner"], "position", "amount", "least", block_width),
        [
            (owner, position, amount, get_min_following(amounts, position))
            for owner, amounts in histories.items()
            for position, amount in amounts.items()
        ],
    )


@pytest.mark.parametrize("block_width", [1, 2, 5, 1000])
def test_streaks_span_block_boundaries(rows, histories, block_width):
    def compute_expected_summary(amounts):
        streaks = groupby(enumerate(amounts), key=lambda entry: entry[1] - entry[0])
        longest_streak = max(len(list(streak)) for _, streak in streaks)
        non_null = [amount for amount in amounts.values() if amount is not None]
        return (
            len(amounts),
            min(amounts),
            max(amounts),
            longest_streak,
            sum(non_null) if non_null else None,
        )

    assert_rows_equal(
        summarize_streaks(rows, ["owner"], "position", ["amount"], block_width),
        [
            (owner, *compute_expected_summary(amounts))
            for owner, amounts in histories.items()
        ],
    )
