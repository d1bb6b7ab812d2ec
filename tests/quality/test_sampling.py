import math

import pytest

from larder.jobs.quality import sampled_error_rate
from larder.quality.reports import estimate_error_rates
from tests.comparing import assert_rows_equal

NUM_ROWS = 90_000


@pytest.fixture
def aisles(spark):
    """Aisles where a third of the rows are duplicates of one invalid row."""
    return spark.range(NUM_ROWS).selectExpr(
        "if(id % 3 = 0, NULL, id) AS aisle_id", "'tea' AS aisle"
    )


def test_duplicates_are_sampled_independently_and_estimate_is_within_tolerance(aisles):
    (row,) = estimate_error_rates({"aisles": aisles}).collect()
    assert row.total_rows == NUM_ROWS
    assert row.sampled_rows == pytest.approx(
        NUM_ROWS / 10, abs=1.5 * math.sqrt(NUM_ROWS)
    )
    standard_error = math.sqrt(1 / 3 * 2 / 3 / row.sampled_rows)
    assert row.estimated_error_rate == pytest.approx(1 / 3, abs=5 * standard_error)


def test_full_sample_returns_exact_error_rate(aisles):
    assert_rows_equal(
        estimate_error_rates({"aisles": aisles}, 1.0),
        [("aisles", NUM_ROWS, NUM_ROWS, 1 / 3)],
    )


def test_empty_sample_returns_null_estimate(spark, empty_folder):
    assert_rows_equal(
        sampled_error_rate(spark, empty_folder).drop("dataset"), [(0, 0, None)] * 3
    )


@pytest.mark.parametrize("fraction", [0, 1.5, math.nan])
def test_rejects_invalid_sample_fraction(aisles, fraction):
    with pytest.raises(ValueError, match="fraction"):
        estimate_error_rates({"aisles": aisles}, fraction)
