from pathlib import Path

from larder.datasets import AISLES, DEPARTMENTS
from larder.functions.expressions import safe_folder_name
from larder.jobs import ingestion
from larder.sources.csv_files import read_verified_csv, get_source_status
from larder.sources.inputs import LINES_SCHEMA
from larder.sources.line_archive import unpack_archive
from tests import shop
from tests.comparing import assert_rows_equal


def test_splits_large_file_without_losing_or_duplicating_lines(spark, tmp_path):
    rows_by_drop = {"long": [(i % 40, "tea") for i in range(50)], "../header only": []}
    lines = [
        (drop_name, AISLES.file_name, text)
        for drop_name, rows in rows_by_drop.items()
        for text in shop.csv_lines(AISLES, rows)
    ]
    numbered_lines = [(i, *line) for i, line in enumerate(lines)]
    archive_df = spark.createDataFrame(
        shop.arrow_table(numbered_lines[::-1], LINES_SCHEMA)
    )

    unpacked_df = unpack_archive(
        archive_df, [AISLES, DEPARTMENTS], str(tmp_path / "raw"), lines_per_part=10
    )

    drop_dirs = dict(unpacked_df.select("drop_name", "folder").collect())
    assert len(list(Path(drop_dirs["long"]).glob("*/part-*"))) > 1
    for name, rows in rows_by_drop.items():
        assert_rows_equal(read_verified_csv(spark, drop_dirs[name], AISLES), rows)
        assert get_source_status(spark, drop_dirs[name], DEPARTMENTS) == "MISSING"


def test_drop_folder_names_are_sanitized_and_unique(spark):
    names = ["a/b", "a_b", "A_B", "..", "", "*", "x" * 500, "x" * 501]
    folders_df = shop.create_df(spark, zip(names), "name string").select(
        safe_folder_name("name")
    )
    folders = {folder.lower() for [folder] in folders_df.collect()}
    assert len(folders) == len(names)
    assert all(len(folder) < 255 and not set(folder) & set("/.*") for folder in folders)


def test_processes_drops_in_batches_without_renaming_files(
    spark, messy_folder, monkeypatch
):
    expected_rows = ingestion.read_products_csv(spark, messy_folder).collect()
    monkeypatch.setattr(ingestion, "DROPS_PER_BATCH", 3)
    monkeypatch.delattr("larder.sources.files.rename")
    assert_rows_equal(ingestion.read_products_csv(spark, messy_folder), expected_rows)


def test_bronze_references_source_files_retained_in_output_dir(
    spark, messy_folder, tmp_path
):
    ingestion.bronze_ingest(spark, messy_folder, str(tmp_path))
    bronze_df = spark.read.parquet(
        *map(str, tmp_path.glob("drop-sound-*/bronze/aisles/data-*"))
    )
    source_dir = Path(bronze_df.first()["_source_file"])
    assert source_dir.is_relative_to(tmp_path)
    assert "1,bakery" in "".join(part.read_text() for part in source_dir.glob("part-*"))
