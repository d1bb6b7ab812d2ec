from pathlib import Path

import pytest

from larder import __version__
from larder.datasets import DATASETS
from larder.errors import ChecksFailedError, MissingTable
from larder.marts import builders
from larder.operators.tally import count_rows
from larder.plans.gold import publish_gold
from larder.plans.releases import ReleaseRegistry
from larder.runtime import Run
from tests import shop


def get_error_details(lake, delivery):
    with pytest.raises(ChecksFailedError) as exc_info:
        publish_gold(delivery, lake.gold)
    assert not Path(lake.gold.folder).exists()
    return exc_info.value.details


def test_reports_all_failed_preconditions_and_writes_nothing(spark, lake):
    rows = shop.with_extra_rows(
        order_products_train=[(14, 999, 3, 2)], departments=[(7, "fresh")]
    )
    assert get_error_details(lake, shop.delivery(spark, **rows))["failed_checks"] == {
        "departments_key": 2,
        "item_reordered": 1,
        "item_product": 1,
    }


def test_post_build_failures_are_attributed_to_source_checks(spark, lake):
    rows = shop.with_extra_rows(order_products_train=[(14, 999, 3, 0), (14, 103, 1, 1)])
    failed_checks = get_error_details(lake, shop.delivery(spark, **rows))[
        "failed_checks"
    ]
    assert failed_checks == {"items_key": 2, "item_product": 1}


def test_delivery_with_only_test_orders_is_not_published(spark, lake):
    rows = {"order_products_prior": [], "order_products_train": []}
    delivery = shop.delivery(spark, orders=shop.ROWS["orders"][-1:], **rows)
    assert get_error_details(lake, delivery)["empty_tables"] == [
        "gold_fact_order_items"
    ]


def test_reconciliation_fails_when_build_drops_rows(spark, lake, monkeypatch):
    original_builder = builders.fact_order_items
    monkeypatch.setattr(
        builders,
        "fact_order_items",
        lambda *dfs: original_builder(*dfs).filter("order_id != 12"),
    )
    assert set(get_error_details(lake, shop.delivery(spark))["open_balances"]) == {
        "items",
        "reorders",
    }


def test_release_records_lineage_and_stays_readable_after_next_release(spark, lake):
    registry = ReleaseRegistry(lake.gold)
    with pytest.raises(MissingTable):
        registry.get()
    lake.silver.publish(shop.delivery(spark))
    first = registry.publish(lake.silver.delivery(), Run("monday"))
    updated_delivery = shop.delivery(
        spark, **shop.with_extra_rows(products=[(105, "Chai", 2, 8)])
    )
    lake.silver.write("products", updated_delivery.products)
    second = registry.publish(lake.silver.delivery(), Run("tuesday"))

    assert (registry.get(1), registry.get()) == (first, second)
    assert (second.number, second.run_id, second.code_version) == (
        2,
        "tuesday",
        __version__,
    )
    assert second.source_versions == {
        name: f"{lake.silver.folder}/{name}@v{2 if name == 'products' else 1}"
        for name in DATASETS
    }
    assert count_rows(registry.read(first)) == first.rows == shop.GOLD_ROW_COUNTS
    assert count_rows(registry.read(second)) == shop.GOLD_ROW_COUNTS | {
        "gold_dim_product": 5
    }
