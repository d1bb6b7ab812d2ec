from pathlib import Path

import pytest

from larder.datasets import DATASETS, INGESTION_METADATA_COLUMNS, ORDERS
from larder.errors import MalformedSourceError, SourcesNotReady
from larder.jobs.ingestion import ingest_orders
from larder.plans.bronze import load_bronze
from larder.runtime import Run
from tests import shop
from tests.comparing import assert_rows_equal


def test_loads_all_rows_with_metadata_without_modifying_source_files(lake):
    rows = shop.ROWS | shop.with_extra_rows(
        orders=[(None, -1, " Prior", 0, 9, 24, -1.5)] * 2
    )
    before = shop.snapshot(shop.write_source_csvs(lake.raw, **rows))

    bronze_dfs = load_bronze(lake.raw, lake.bronze, Run("load-1", shop.hour(2)))

    for name, dataset in DATASETS.items():
        metadata = (shop.hour(2), f"{lake.raw}/{dataset.file_name}", "load-1")
        assert bronze_dfs[name].schema == dataset.loaded_schema
        assert_rows_equal(bronze_dfs[name], [(*row, *metadata) for row in rows[name]])
    assert shop.snapshot(lake.raw) == before


def test_invalid_header_in_last_file_fails_before_any_write(lake):
    shop.write_source_csvs(lake.raw)
    Path(lake.raw, "order_products__train.csv").write_text("product_id,order_id\n")
    with pytest.raises(SourcesNotReady):
        load_bronze(lake.raw, lake.bronze, Run())
    assert not Path(lake.bronze.folder).exists()


def test_malformed_row_keeps_earlier_tables_and_skips_later_ones(lake):
    shop.write_source_csvs(lake.raw, **shop.with_extra_rows(aisles=["four,jam"]))
    with pytest.raises(MalformedSourceError) as exc_info:
        load_bronze(lake.raw, lake.bronze, Run())
    assert exc_info.value.details["failed_table"] == "aisles"
    assert [name for name in DATASETS if lake.bronze.table(name).exists()] == [
        "orders",
        "products",
    ]


def test_reload_is_idempotent_with_one_batch_per_drop(spark, messy_folder):
    extra_rows_by_drop = {
        "sound": [(23, 2, "test", 3, 0, 0, None)],
        "empty basket": [(15, 3, "prior", 1, 0, 0, None)],
        "a/b=c": [(11, 0, "Prior ", 1, 9, 0, -2.5)],
        "no train items": [],
        "..": [],
        "bad train item": [],
    }
    orders_df = ingest_orders(spark, messy_folder)

    assert orders_df.columns == [
        "drop_name",
        *ORDERS.columns,
        *INGESTION_METADATA_COLUMNS,
    ]
    assert_rows_equal(
        orders_df.drop(*INGESTION_METADATA_COLUMNS),
        [
            (drop, *row)
            for drop, rows in extra_rows_by_drop.items()
            for row in [*shop.ROWS["orders"], *rows]
        ],
    )
    batches = (
        orders_df.select(*INGESTION_METADATA_COLUMNS).dropna().distinct().collect()
    )
    assert len(batches) == len(extra_rows_by_drop)
    for column in ("_batch_id", "_source_file"):
        assert len({batch[column] for batch in batches}) == len(extra_rows_by_drop)
