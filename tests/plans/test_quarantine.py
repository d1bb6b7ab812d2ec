from pathlib import Path

import pytest

from larder.datasets import AISLES
from larder.errors import MissingTable, SchemaError
from larder.quality.standards import annotate_standard
from larder.runtime import Run
from tests import shop
from tests.comparing import assert_rows_equal


@pytest.fixture
def invalid(spark):
    return annotate_standard(
        shop.create_bronze_df(spark, AISLES, [(0, "tea"), (0, "tea")]), "aisles"
    )


def test_attempts_are_stored_separately_and_cannot_be_overwritten(lake, invalid):
    attempts = [Run("first", shop.hour(1)), Run("second", shop.hour(2))]
    for attempt in attempts:
        lake.quarantine.store(invalid, "aisles", attempt)
    with pytest.raises(FileExistsError):
        lake.quarantine.store(invalid.limit(1), "aisles", Run("first"))

    assert lake.quarantine.attempts("aisles") == ["first", "second"]
    assert_rows_equal(
        lake.quarantine.read("aisles"),
        [
            (*row, run.started_at, "aisles", run.id)
            for row in invalid.collect()
            for run in attempts
        ],
    )


def test_empty_input_writes_nothing(lake, invalid):
    assert lake.quarantine.store(invalid.limit(0), "aisles", Run()) is None
    assert not Path(lake.quarantine.folder).exists()
    with pytest.raises(MissingTable):
        lake.quarantine.read("aisles")


@pytest.mark.parametrize(
    "columns",
    [["* EXCEPT (_dq_failed_rules)"], ["*", "1 AS _quarantined_at"], ["*", "aisle"]],
)
def test_store_rejects_missing_reserved_or_duplicate_columns(lake, invalid, columns):
    with pytest.raises(SchemaError):
        lake.quarantine.store(invalid.selectExpr(*columns), "aisles", Run())
