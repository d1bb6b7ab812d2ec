from pathlib import Path

import pytest

from larder.errors import MissingTable, PartialPublishError
from larder.sources import files
from larder.sources.scratch import StagedResult
from larder.sources.tables import Table
from tests import shop
from tests.comparing import assert_rows_equal


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


@pytest.fixture
def unwritable(spark):
    return spark.range(4).selectExpr("if(id < 3, id, raise_error('no luck')) AS id")


def test_readers_keep_snapshot_when_table_is_overwritten_from_itself(spark, table):
    table.replace(spark.range(2), reason="first")
    snapshot_df = table.read()
    table.replace(table.read().selectExpr("string(id + 10) AS label"))

    assert_rows_equal(snapshot_df, [(0,), (1,)])
    assert_rows_equal(table.read(), [("10",), ("11",)])
    assert_rows_equal(table.read(table.version(1)), [(0,), (1,)])
    assert table.version(1).notes == {"reason": "first"}


def test_unpublished_table_or_version_raises_missing_table(spark, table):
    with pytest.raises(MissingTable):
        table.read()
    table.replace(spark.range(0))
    assert table.read().isEmpty()
    with pytest.raises(MissingTable, match="No version 2"):
        table.version(2)


@pytest.mark.parametrize(("file_format", "moved"), [("parquet", True), ("orc", False)])
def test_staged_result_is_moved_only_if_format_matches(
    spark, tmp_path, file_format, moved
):
    table = Table(spark, str(tmp_path), file_format)
    staged = StagedResult.of(spark.range(2), "numbers")
    table.replace(staged)
    assert Path(staged.folder).exists() != moved
    assert list(Path(table.location()).glob(f"*.{file_format}"))
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_failed_write_aborts_publish_and_keeps_previous_version(
    spark, lake, unwritable
):
    lake.gold.write("b", spark.range(1))
    with pytest.raises(PartialPublishError) as exc_info:
        lake.gold.publish({"a": spark.range(2), "b": unwritable, "c": spark.range(2)})

    assert exc_info.value.details == {
        "layer": "gold",
        "completed_tables": ["a"],
        "failed_table": "b",
        "failed_table_state": "UNKNOWN",
        "recovery_required": True,
    }
    assert_rows_equal(lake.gold.table("a").read(), [(0,), (1,)])
    assert_rows_equal(lake.gold.table("b").read(), [(0,)])
    assert not lake.gold.table("c").exists()


def test_delivery_pins_versions_on_open_before_first_read(spark, lake):
    lake.bronze.publish(shop.delivery(spark))
    pinned = lake.bronze.delivery()
    lake.bronze.write("aisles", spark.range(1))
    assert_rows_equal(pinned.business().aisles, shop.ROWS["aisles"])
    assert pinned.versions()["aisles"].endswith("@v1")


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "record.json")
    files.create_json(spark, path, {"name": "Crème"})
    with pytest.raises(FileExistsError):
        files.create_json(spark, path, {})
    assert files.read_json(spark, path) == {"name": "Crème"}


@pytest.mark.parametrize("name", ["", " ", ".", "..", "a/b", "a\\b", "c:"])
def test_table_name_validation_prevents_path_traversal(lake, name):
    with pytest.raises(ValueError, match="not a plain"):
        lake.silver.table(name)


def test_staged_result_is_written_once_in_place_without_atomic_rename(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "renames_at_once", lambda *args: False)
    table = Table(spark, str(tmp_path / "table"))
    staged = table.draft(spark.range(3))
    assert not table.exists()
    table.replace(staged)
    assert table.location() == staged.folder and table.read().count() == 3
    assert len(list((tmp_path / "table").glob("data-*"))) == 1
