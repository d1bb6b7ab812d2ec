from datetime import timedelta
from pathlib import Path

import pytest

from larder.datasets import AISLES
from larder.plans.quarantine import Quarantine
from larder.plans.retention import apply_retention
from larder.quality.standards import annotate_standard
from larder.runtime import Run
from tests import shop
from tests.comparing import assert_rows_equal

PERIOD, NOW = timedelta(hours=10), shop.hour(12.5)


@pytest.fixture
def quarantine(spark, lake):
    """Batch 1 has expired. Batch 2 also has an old row, but its latest is exactly at the cutoff."""
    rows = [
        (0, "old", 1),
        (0, "old", 1),
        (0, "edge", 2),
        (0, "edge", 2.5),
        (0, "new", 9),
    ]
    bronze_df = shop.create_bronze_df(spark, AISLES, rows).replace("load-9", "../a:b")
    lake.quarantine.store_by_load(
        annotate_standard(bronze_df, "aisles"), "aisles", Run()
    )
    return lake.quarantine


def test_retention_logs_and_deletes_expired_attempt_idempotently(quarantine):
    retained_rows = quarantine.read("aisles").filter("aisle != 'old'").collect()
    assert [
        attempt["rows"] for attempt in apply_retention(quarantine, PERIOD, NOW)
    ] == [2]

    [expired_attempt] = quarantine.expiries().get()["attempts"]
    assert expired_attempt["rows"] == 2 and not Path(expired_attempt["folder"]).exists()
    assert_rows_equal(quarantine.read("aisles"), retained_rows)
    before = shop.snapshot(quarantine.folder)
    assert apply_retention(quarantine, PERIOD, NOW) == []
    assert shop.snapshot(quarantine.folder) == before


def test_retention_logs_and_soft_deletes_files_from_earlier_run(spark, quarantine):
    before = shop.snapshot(quarantine.folder)
    apply_retention(Quarantine(spark, quarantine.folder), PERIOD, NOW)

    assert quarantine.read("aisles").count() == 3
    assert Path(quarantine.expiries().get()["attempts"][0]["folder"]).is_dir()
    assert before.items() <= shop.snapshot(quarantine.folder).items()
