from larder.functions.expressions import (
    is_true,
    literal,
    quoted,
    compute_failure_rate,
    safe_divide,
)
from tests import shop
from tests.comparing import assert_rows_equal


def test_literal_round_trips_special_characters(spark):
    texts = [
        "",
        "it's",
        "a\\",
        "\\'",
        "\\n\n",
        "\\u0041",
        "5\\%",
        '"`',
        "-- /*",
        "${spark.master}",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_quoted_identifiers_support_special_characters_and_keywords(spark):
    names = ["a.b", "a b", "a`b", "select"]
    assert (
        spark.range(1).selectExpr(*(f"id AS {quoted(name)}" for name in names)).columns
        == names
    )


def test_invalid_denominator_returns_null_ratio_and_zero_failure_rate(spark):
    df = shop.create_df(
        spark, [(1, 4), (1, 0), (0, 0), (1, -2), (1, None)], "n int, d int"
    )
    assert_rows_equal(
        df.select(safe_divide("n", "d"), compute_failure_rate("n", "d")),
        [(0.25, 0.25), *[(None, 0.0)] * 4],
    )


def test_is_true_treats_null_as_false(spark):
    df = shop.create_df(spark, [(1,), (0,), (None,)], "n int")
    assert_rows_equal(
        df.select("n", is_true("n > 0")), [(1, True), (0, False), (None, False)]
    )
