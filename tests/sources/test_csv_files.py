"""Tests for CSV sources. The lines are synthetic, and some are deliberately malformed."""

import gzip
from pathlib import Path

import pytest

from larder.datasets import AISLES, DATASETS, PRIOR, PRODUCTS
from larder.errors import MalformedSourceError, SourcesNotReady
from larder.sources.csv_files import (
    read_verified_csv,
    require_sources,
    scan_csv,
    get_source_status,
)
from tests import shop
from tests.comparing import assert_rows_equal

NAMES = {
    '"Nuts, salted"': "Nuts, salted",
    '"The ""Big"" One"': 'The "Big" One',
    r'"Tray 9\"" by 13\"", deep"': r"Tray 9\" by 13\", deep",
    "Salt\\": "Salt\\",
    "  padded  ": "  padded  ",
    "#1 Crème 🍮": "#1 Crème 🍮",
    "null": "null",
    '""': None,
    "": None,
}


def test_reads_product_names_verbatim(spark, tmp_path):
    lines = [f"{product_id},{field},1," for product_id, field in enumerate(NAMES)]
    drop_dir = shop.write_source_csvs(tmp_path / "a drop", products=["", *lines, "   "])
    assert_rows_equal(
        read_verified_csv(spark, drop_dir, PRODUCTS),
        [(product_id, name, 1, None) for product_id, name in enumerate(NAMES.values())],
    )


@pytest.mark.parametrize(
    "line", ["1,2,3", "1,2,3,0,", "x,2,3,0", "1,2.5,3,0", "1,2,2147483648,0"]
)
def test_rejects_file_with_one_malformed_line(spark, tmp_path, line):
    drop_dir = shop.write_source_csvs(
        tmp_path, **shop.with_extra_rows(order_products_prior=[line])
    )
    with pytest.raises(MalformedSourceError):
        read_verified_csv(spark, drop_dir, PRIOR)


@pytest.mark.parametrize(
    ("content", "status"),
    [
        (b"aisle_id,aisle", "OK"),
        (b'\xef\xbb\xbf"AISLE_ID",Aisle\r\n1,tea\r\n', "OK"),
        (b"aisle,aisle_id\n", "BAD_HEADER"),
        (b"aisle_id, aisle\n", "BAD_HEADER"),
        (b"aisle_id,aisle,\n", "BAD_HEADER"),
        (b"\naisle_id,aisle\n", "BAD_HEADER"),
        (b"", "MISSING"),
    ],
)
def test_header_must_match_schema(spark, tmp_path, content, status):
    (tmp_path / AISLES.file_name).write_bytes(content)
    assert get_source_status(spark, str(tmp_path), AISLES) == status


def test_reports_all_missing_and_invalid_sources_in_one_error(spark, tmp_path):
    (tmp_path / "aisles.csv").write_text("aisle_id,aisle\n")
    (tmp_path / "products.csv").write_text("id,name\n")
    with pytest.raises(SourcesNotReady) as exc_info:
        require_sources(spark, str(tmp_path), [AISLES, PRODUCTS, DATASETS["orders"]])
    assert exc_info.value.details["sources"] == {
        "products.csv": "BAD_HEADER",
        "orders.csv": "MISSING",
    }


def test_reads_directory_source_only_if_every_part_has_header(spark, tmp_path):
    source_dir = Path(tmp_path, AISLES.file_name)
    source_dir.mkdir()
    (source_dir / "a.gz").write_bytes(gzip.compress(b"aisle_id,aisle\n1,tea\n"))
    assert get_source_status(spark, str(tmp_path), AISLES) == "OK"
    (source_dir / "b").write_text("AISLE_ID,AISLE\n2,rice\n")
    (source_dir / "_SUCCESS").write_text("not data")
    assert_rows_equal(
        read_verified_csv(spark, str(tmp_path), AISLES), [(1, "tea"), (2, "rice")]
    )

    (source_dir / "c").write_text("3,jam\n4,oil\n")
    with pytest.raises((SourcesNotReady, MalformedSourceError)):
        read_verified_csv(spark, str(tmp_path), AISLES)


def test_non_parsing_errors_propagate_unchanged(spark, tmp_path):
    def raise_disk_full(df):
        raise OSError("disk full")

    path = f"{shop.write_source_csvs(tmp_path)}/{AISLES.file_name}"
    with pytest.raises(OSError, match="disk full"):
        scan_csv(spark, path, AISLES, raise_disk_full)
