"""Check that every ingestion job rejects the drops flagged by ``malformed_csv_lines``.

The test lines are synthetic and deliberately malformed.
"""

import pytest

from larder.datasets import DATASETS, ORDERS, PRODUCTS
from larder.jobs import ingestion
from larder.sources.inputs import LINES_SCHEMA
from tests import shop
from tests.comparing import assert_rows_equal

# Drop name -> (line appended to orders, line appended to products).
MALFORMED_LINES = {
    "tab": ("\t", "\t"),
    "control character": ("\x1a", "\x1a"),
    "foreign digit": ("٣,3,test,1,0,0,", "٣,Tea,1,7"),
    "odd number": ("15,3,test,1,0,0,7d", "105,Tea,1,NaN"),
    "second header": (",".join(ORDERS.columns), ",".join(PRODUCTS.columns)),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    extra_lines = MALFORMED_LINES | {"sound": ("  ", "")}
    lines = [
        (drop_name, DATASETS[name].file_name, text)
        for drop_name, (order, product) in extra_lines.items()
        for name, rows in (
            shop.ROWS | shop.with_extra_rows(orders=[order], products=[product])
        ).items()
        for text in shop.csv_lines(DATASETS[name], rows)
    ]
    archive = shop.arrow_table(
        [(i, *line) for i, line in enumerate(lines)], LINES_SCHEMA
    )
    return shop.write_inputs(tmp_path_factory.mktemp("strict"), {"csv_lines": archive})


def test_reports_every_malformed_line(spark, folder):
    counts_df = (
        ingestion.malformed_csv_lines(spark, folder).groupBy("drop_name").count()
    )
    assert_rows_equal(counts_df, [(drop_name, 2) for drop_name in MALFORMED_LINES])


@pytest.mark.parametrize(
    "job, accepted",
    [
        (ingestion.read_products_csv, "true"),
        (ingestion.ingest_orders, "true"),
        (ingestion.bronze_ingest, "dataset = 'orders' AND status != 'FAILED'"),
        (ingestion.full_refresh, "stage = 'bronze' AND status != 'FAILED'"),
    ],
)
def test_loads_only_valid_drop(spark, folder, job, accepted):
    assert_rows_equal(
        job(spark, folder).filter(accepted).select("drop_name").distinct(), [("sound",)]
    )
