"""Audit tests that inject storage faults. Passing audits are covered by the job tests."""

import shutil
from dataclasses import dataclass
from pathlib import Path

import pytest

from larder.datasets import DATASETS
from larder.errors import ChecksFailedError, QualityGateError
from larder.plans.audit import audit_gold, get_audit_journal, audit_silver
from larder.runtime import Run
from larder.sources.inputs import STANDING_TABLES, standing
from larder.sources.tables import Layer
from tests import shop


@dataclass(frozen=True, kw_only=True)
class CorruptingLayer(Layer):
    """Layer that silently corrupts tables on write, using the per-table transforms in ``damage``."""

    damage: dict

    def write(self, name, df, **notes):
        return super().write(name, self.damage.get(name, lambda x: x)(df), **notes)


def duplicate_file_corruption(directory):
    """Return an identity transform that duplicates a data file under ``directory`` as a side effect."""

    def duplicate_largest_file(df):
        largest = max(
            Path(directory).rglob("part-*.parquet"),
            key=lambda part: part.stat().st_size,
        )
        shutil.copy(largest, largest.with_name("part-added.parquet"))
        return df

    return duplicate_largest_file


def findings(audit, layer):
    with pytest.raises(ChecksFailedError) as exc_info:
        audit(layer)
    record = get_audit_journal(layer).get()
    assert record["status"] == "FAIL"
    assert record["findings"] == exc_info.value.details["audit"]["findings"]
    return set(record["findings"])


def test_silver_audit_detects_and_records_each_corruption_type(spark, lake):
    corruptions = {
        "orders": lambda df: df.fillna(0, "days_since_prior_order"),
        "products": lambda df: df.union(df.limit(1)),
        "aisles": lambda df: df.select(*reversed(df.columns)),
        "departments": lambda df: df.replace("APPROVED", "BLOCKED"),
    }
    lake.bronze.publish(shop.delivery(spark))
    bronze = lake.bronze.delivery()
    corruptions["order_products_train"] = duplicate_file_corruption(
        lake.bronze.table("order_products_train").path
    )
    silver = CorruptingLayer(**vars(lake.silver), damage=corruptions)
    assert findings(lambda layer: audit_silver(bronze, layer, Run()), silver) == {
        "orders: stored rows differ",
        "products: stored rows differ",
        "aisles: stored schema differs",
        "departments: publication columns are wrong",
        "order_products_train: source changed",
    }


def test_silver_audit_writes_nothing_unless_all_datasets_are_approved(spark, lake):
    with pytest.raises(QualityGateError):
        audit_silver(
            shop.delivery(spark, **shop.with_extra_rows(aisles=[(4, " ")])),
            lake.silver,
            Run(),
        )
    assert not Path(lake.silver.folder).parent.exists()


def test_gold_audit_detects_value_corrupted_on_write(spark, lake):
    corruptions = {"gold_dim_product": lambda df: df.replace("tea", "Tea")}
    gold = CorruptingLayer(**vars(lake.gold), damage=corruptions)
    assert findings(
        lambda layer: audit_gold(shop.delivery(spark), layer, Run(), {}), gold
    ) == {
        "gold_dim_product: stored rows differ",
        "the stored tables do not validate as the built ones did",
    }


def test_gold_audit_fails_fast_on_source_row_count_mismatch(spark, lake):
    with pytest.raises(ChecksFailedError) as exc_info:
        audit_gold(
            shop.delivery(spark), lake.gold, Run(), shop.ROW_COUNTS | {"orders": 7}
        )
    assert exc_info.value.details["sizes"] == {"orders": {"expected": 7, "actual": 6}}
    assert not Path(lake.gold.folder).exists()


def test_gold_audit_detects_changes_to_source_and_other_layers(spark, lake):
    shop.write_source_csvs(lake.raw)
    lake.silver.publish(shop.delivery(spark))

    def simulate_concurrent_writes(df):
        Path(lake.raw, "aisles.csv").rename(Path(lake.raw, "shelves.csv"))
        lake.bronze.write("stray", spark.range(0))
        return duplicate_file_corruption(lake.silver.table("aisles").path)(df)

    gold = CorruptingLayer(
        **vars(lake.gold), damage={"gold_fact_orders": simulate_concurrent_writes}
    )
    source = lake.silver.delivery()
    watched_layers = lake.watched("raw", "bronze", "quarantine")
    assert findings(
        lambda layer: audit_gold(source, layer, Run(), {}, watched_layers), gold
    ) == {
        "aisles: source changed",
        "files: raw changed",
        "stray: bronze changed",
    }


@pytest.mark.parametrize(
    "audit, arguments, table",
    [(audit_silver, [], "orders"), (audit_gold, [{}], "gold_fact_orders")],
)
def test_audit_detects_file_added_to_partition(
    spark, lake, tmp_path, audit, arguments, table
):
    for name, rows in shop.ROWS.items():
        shop.write_inputs(
            tmp_path, {"part": shop.bronze_arrow_table(DATASETS[name], rows)}
        )
        shutil.move(
            tmp_path / "part.parquet",
            tmp_path / f"{STANDING_TABLES[name]}.parquet/day=1",
        )
    source = standing(spark, str(tmp_path))
    corruptions = {table: duplicate_file_corruption(tmp_path / "aisles.parquet")}
    target = CorruptingLayer(**vars(lake.gold), damage=corruptions)
    actual = findings(lambda layer: audit(source, layer, Run(), *arguments), target)
    assert actual == {"aisles: source changed"}


def test_silver_audit_records_check_metrics_and_timestamps(spark, lake):
    audit_silver(shop.delivery(spark), lake.silver, Run())
    record = get_audit_journal(lake.silver).get()
    gate = record["datasets"]["aisles"]["gate"]
    [check] = gate["checks"]
    assert (check["total_rows"], check["failure_rate"]) == (3, 0)
    assert check["checked_at"] == gate["measured_at"] < gate["checked_at"]
