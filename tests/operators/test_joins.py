import pytest

from larder.datasets import ITEM_COLUMNS, ORDERS
from larder.marts.builders import fact_order_items
from larder.operators.joins import flag_matches, lookup_join, semi_join, anti_join
from larder.operators.tally import with_unit_count, sum_by_key
from tests import shop
from tests.comparing import assert_rows_equal


@pytest.fixture
def rows(spark):
    return shop.create_df(
        spark, [("a", 1), ("b", 1), ("c", 2), ("d", None)], "label string, id long"
    )


@pytest.fixture
def others(spark):
    return shop.create_df(spark, [(1,), (1,), (3,), (None,)], "id long")


def test_duplicate_keys_do_not_fan_out_and_null_keys_do_not_match(rows, others):
    assert_rows_equal(semi_join(rows, others, ["id"]), [("a", 1), ("b", 1)])
    assert_rows_equal(anti_join(rows, others, ["id"]), [("c", 2), ("d", None)])
    assert_rows_equal(
        flag_matches(rows, others, ["id"], "known"),
        [("a", 1, True), ("b", 1, True), ("c", 2, False), ("d", None, False)],
    )


@pytest.mark.parametrize("key_type", ["int", "long", "decimal(10, 2)", "double"])
def test_join_keys_match_across_numeric_types(spark, rows, key_type):
    lookup_df = spark.sql(f"SELECT CAST(2 AS {key_type}) AS id, 'two' AS word")
    assert_rows_equal(lookup_join(rows, lookup_df, ["id"], "inner"), [("c", 2, "two")])


def test_sum_by_key_keeps_keys_from_both_sides_and_groups_nulls(rows, others):
    assert_rows_equal(
        sum_by_key(
            ["id"],
            with_unit_count(rows, ["id"], "here"),
            with_unit_count(others, ["id"], "there"),
        ),
        [(1, 2, 2), (2, 1, None), (3, None, 1), (None, 1, 1)],
    )


@pytest.fixture(
    params=[("SortMergeJoin", "0"), ("ShuffledHashJoin", "64m")], ids=["merge", "hash"]
)
def split_joins(request, configure, capsys):
    """Return a function that counts joins where AQE split a skewed partition in an executed query."""
    join_strategy, hash_join_threshold = request.param
    configure(
        {
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": hash_join_threshold,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )

    def count_skew_joins(df):
        df.explain()
        return capsys.readouterr().out.count(f"{join_strategy}(skew=true)")

    return count_skew_joins


@pytest.fixture
def facts(spark):
    return spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS amount"
    )


def test_skew_join_applies_between_aggregations_on_join_key(facts, split_joins):
    max_amount_df = facts.groupBy("key").max("amount").toDF("key", "highest")
    flagged_df = lookup_join(facts, max_amount_df, ["key"]).selectExpr(
        "key", "int(amount < highest) AS below"
    )
    result_df = flagged_df.groupBy("key").sum("below").filter("`sum(below)` > 0")

    assert_rows_equal(result_df, [(0, 19_999)])
    assert split_joins(result_df) == 1


def test_skew_join_applies_to_each_chained_lookup_on_same_key(
    spark, facts, split_joins
):
    keys_df = spark.range(60_000).toDF("key")
    low_keys_df = semi_join(keys_df, keys_df.filter("key < 3"), ["key"])
    joined_df = lookup_join(
        semi_join(facts, keys_df, ["key"]), low_keys_df, ["key"], "inner"
    )
    result_df = joined_df.selectExpr("count(DISTINCT amount)")

    assert_rows_equal(result_df, [(20_002,)])
    assert split_joins(result_df) == 2


def test_fact_order_items_uses_skew_join_for_large_basket(spark, facts, split_joins):
    orders_df = spark.range(60_000).selectExpr(
        "id", "id", "'prior'", "1", "0", "0", "0D"
    )
    items_df = facts.selectExpr("'prior'", "key", "amount", "1", "0").toDF(
        "item_set", *ITEM_COLUMNS
    )
    fact_df = fact_order_items(orders_df.toDF(*ORDERS.columns), items_df)
    result_df = fact_df.selectExpr("count(DISTINCT product_id)")

    assert_rows_equal(result_df, [(60_000,)])
    assert split_joins(result_df) == 1
