"""Tests for physical plan properties that do not affect results but matter at scale."""

import re

import pytest

from larder.jobs import discover_jobs
from larder.operators.joins import semi_join
from larder.sources.scratch import materialize
from larder.sources.tables import Table
from larder.streaming.sinks import KeyedTable


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def plan(spark, sample_folder, explain):
    return lambda job: explain(discover_jobs()[job](spark, sample_folder))


def test_item_scans_prune_unused_columns(plan):
    assert plan("top_departments").count("ReadSchema: struct<product_id:bigint>") == 2


def test_eval_set_filter_is_pushed_down(plan):
    assert re.search(
        r"PushedFilters: .*EqualTo\(eval_set,prior\)", plan("user_distributions")
    )


@pytest.mark.parametrize("job", ["annotate_orders", "gate_request_decisions"])
def test_row_validation_needs_no_shuffle(plan, job):
    assert "Exchange" not in plan(job)


@pytest.mark.parametrize("job", ["dataset_checks", "delivery_diff", "source_preflight"])
def test_checks_and_comparisons_need_no_join(plan, job):
    assert "Join" not in plan(job)


def test_top_n_applies_partial_limit_before_ranking(plan):
    assert re.search(r"row_number\(\), 3, Partial", plan("top_products_per_aisle"))
    assert "TakeOrderedAndProject" in plan("top_products")


def test_semi_join_filters_keyed_table_before_shuffle(spark, tmp_path, explain):
    keyed_table = KeyedTable(Table(spark, str(tmp_path)), ["id"])
    for i in range(2):
        keyed_table.upsert(spark.range(100).selectExpr("id", f"{i} AS write"))
    plan_text = explain(
        semi_join(keyed_table.read(), materialize(spark.range(3), "keys"), ["id"])
    )
    assert plan_text.index("Exchange") < plan_text.index("BroadcastHashJoin")


def test_item_fact_filter_is_pushed_down_to_all_three_scans(
    spark, sample_folder, explain
):
    fact_df = discover_jobs()["gold_fact_order_items"](spark, sample_folder).filter(
        "order_id = 5"
    )
    assert (
        len(re.findall(r"PushedFilters: .*EqualTo\(order_id,5\)", explain(fact_df)))
        == 3
    )


def test_quality_gate_scans_prior_items_once_per_key(
    spark, sample_folder, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    discover_jobs()["gate_decisions"](spark, sample_folder).explain()
    assert capsys.readouterr().out.count("incoming_prior.parquet") == 3
