from pathlib import Path

import pytest

from larder.datasets import AISLES, DATASETS, ORDERS
from larder.errors import QualityGateError, SchemaError
from larder.jobs.silver import publish_silver_orders
from larder.operators.gate import GateDecision
from larder.plans.quarantine import Quarantine
from larder.plans.silver import GatedDelivery, publish_dataset
from larder.quality.standards import annotate_standard
from larder.runtime import Run
from tests import shop
from tests.comparing import assert_rows_equal

RUN = Run("attempt", shop.hour(9))
APPROVAL = GateDecision("aisles", "APPROVED", "no_failures")
PUBLISHED = ([], 0, 0, shop.hour(9), shop.hour(9), "APPROVED", "no_failures")


@pytest.fixture(scope="module")
def faulty(spark):
    """A gated delivery with one invalid order and one otherwise valid duplicate aisle."""
    rows = shop.with_extra_rows(
        orders=[(31, 3, "test", 1, 7, 0, None)], aisles=[(1, "bakery")]
    )
    return GatedDelivery.of(shop.delivery(spark, **rows), RUN)


@pytest.fixture
def aisles(spark):
    return annotate_standard(
        shop.create_bronze_df(spark, AISLES), "aisles", RUN.started_at
    )


def test_approved_delivery_is_published_with_all_columns(spark, lake):
    bronze = shop.delivery(spark)
    GatedDelivery.of(bronze, RUN).publish(lake.silver, lake.quarantine)
    for name, silver_df in lake.silver.read(DATASETS).items():
        assert_rows_equal(
            silver_df, [(*row, *PUBLISHED) for row in bronze[name].collect()]
        )
    assert not Path(lake.quarantine.folder).exists()


def test_gate_failure_quarantines_invalid_rows_and_leaves_silver_unchanged(
    spark, lake, faulty
):
    lake.silver.write("products", spark.range(1))
    before = shop.snapshot(lake.silver.folder)
    with pytest.raises(QualityGateError) as exc_info:
        faulty.publish(lake.silver, lake.quarantine)

    report = exc_info.value.details
    assert list(report["gates"]) == list(DATASETS)
    assert report["gates"]["orders"] == {
        "status": "BLOCKED",
        "reason": "error_rate_exceeded",
    }
    assert report["gates"]["aisles"] == {
        "status": "BLOCKED",
        "reason": "ERROR: primary_key_unique",
    }
    assert report["gates"]["products"] == {
        "status": "APPROVED",
        "reason": "no_failures",
    }
    assert report["quarantine"] == {
        "orders": {"path": f"{lake.quarantine.folder}/orders/attempt", "rows": 1}
    }
    quarantined_df = lake.quarantine.read("orders").select(
        "order_id", "_dq_failed_rules"
    )
    assert_rows_equal(quarantined_df, [(31, ["order_dow_range"])])
    assert shop.snapshot(lake.silver.folder) == before


def test_quarantine_write_failure_aborts_stage(spark, lake, faulty):
    class DiskFullQuarantine(Quarantine):
        def store(self, df, dataset, attempt):
            raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        faulty.publish(lake.silver, DiskFullQuarantine(spark, lake.quarantine.folder))
    assert not Path(lake.silver.folder).exists()


def test_dataset_is_written_only_if_approved_and_not_empty(lake, aisles):
    def publish(df, decision):
        result = publish_dataset(df, "aisles", decision, lake.silver, RUN)
        return result.status, result.reason, result.row_count, result.written

    assert publish(aisles, APPROVAL) == ("APPROVED", "no_failures", 3, True)
    before = shop.snapshot(lake.silver.folder)

    unreadable_df = aisles.filter("raise_error('must not be read') IS NULL")
    for status in ("BLOCKED", "NEEDS_REVIEW"):
        assert publish(unreadable_df, GateDecision("aisles", status, "why")) == (
            status,
            "why",
            0,
            False,
        )
    assert publish(aisles.limit(0), APPROVAL) == ("APPROVED", "empty_dataset", 0, False)
    assert shop.snapshot(lake.silver.folder) == before


def test_publish_rejects_decision_for_different_dataset(lake, aisles):
    with pytest.raises(ValueError, match="about aisles, not departments"):
        publish_dataset(aisles, "departments", APPROVAL, lake.silver, RUN)


@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        (["* EXCEPT (_batch_id)"], "missing"),
        (["* EXCEPT (_dq_error_count)"], "missing"),
        (["*", "1 AS _published_at"], "reserved"),
        (["*", "aisle"], "repeated"),
    ],
)
def test_publish_rejects_missing_reserved_or_duplicate_columns(
    lake, aisles, columns, problem
):
    with pytest.raises(SchemaError, match=problem):
        publish_dataset(
            aisles.selectExpr(*columns), "aisles", APPROVAL, lake.silver, RUN
        )


@pytest.mark.parametrize("copies", [1, 2])
def test_standalone_orders_are_published_only_if_gate_passes(spark, tmp_path, copies):
    orders = shop.bronze_arrow_table(ORDERS, shop.ROWS["orders"] * copies)
    silver_df = publish_silver_orders(
        spark, shop.write_inputs(tmp_path, {"basket_orders": orders})
    )

    timestamp_columns = ["_dq_checked_at", "_published_at"]
    expected = orders.to_pylist() if copies == 1 else []
    assert_rows_equal(
        silver_df.drop(*timestamp_columns),
        [(*row.values(), [], 0, 0, "APPROVED", "no_failures") for row in expected],
    )
    assert silver_df.select(*timestamp_columns).dropna().distinct().count() == bool(
        expected
    )
