from statistics import mean

import pytest

from larder.datasets import PRODUCTS
from larder.jobs.predictions import department_suggestion
from larder.learning.departments import find_products_to_classify, suggest_departments
from larder.sources.inputs import standing
from tests import shop
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.35), ("sf0.1", 0.75)])
def test_department_suggestions_meet_accuracy_threshold(
    spark, sample_data, scale, accuracy
):
    folder = str(sample_data / scale)
    known_ids = {
        row.department_id for row in standing(spark, folder).departments.collect()
    }
    pairs = [row[2:] for row in department_suggestion(spark, folder).collect()]
    assert (
        mean(label == predicted for label, predicted in pairs if label in known_ids)
        >= accuracy
    )


def test_selects_only_named_products_that_are_new_or_lack_valid_department(spark):
    expected = [(101, "Rye", None), (101, "Rye", 99), (105, "\t", 7), (-1, "Chai", 8)]
    excluded = [(101, "Rye", 8), (None, "Chai", 8), (106, "  ", 8), (106, None, 8)]
    rows = [
        (product, name, 1, department)
        for product, name, department in expected * 2 + excluded
    ]
    data = shop.delivery(spark)
    actual_df = find_products_to_classify(
        shop.create_bronze_df(spark, PRODUCTS, rows), data.products, data.departments
    )
    assert_rows_equal(actual_df, expected)


def test_uses_full_name_case_insensitively_and_falls_back_to_largest_department(spark):
    expected = {
        "RYE roll": 7,
        "filler " * 3000 + "rye": 7,
        "sencha": 8,
        "xyz": 8,
        "\t": 8,
    }
    products = shop.delivery(
        spark, **shop.with_extra_rows(products=[(105, "Chai", 2, 8)])
    ).products
    names = shop.create_df(spark, [(name,) for name in expected], "product_name string")
    assert_rows_equal(suggest_departments(names, products), expected.items())
