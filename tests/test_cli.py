import json

import pytest

from larder.cli import main
from larder.jobs import discover_jobs
from tests import shop


@pytest.fixture
def larder(spark, capsys):
    """Provide a CLI runner that uses the test session and returns (exit code, parsed report)."""

    def run(*args):
        exit_code = main(list(map(str, args)))
        return exit_code, json.loads(capsys.readouterr().out)

    return run


def test_builds_and_audits_lake_stage_by_stage(larder, tmp_path):
    lake_args = [
        "--root",
        tmp_path / "lake",
        "--raw",
        shop.write_source_csvs(tmp_path / "drop"),
    ]

    exit_code, report = larder(
        "refresh", "--stage", "bronze", "--format", "orc", *lake_args
    )
    assert (exit_code, report["stages"]["bronze"]["rows"]) == (0, shop.ROW_COUNTS)

    exit_code, report = larder("audit-silver", *lake_args)
    assert (exit_code, report["status"]) == (0, "PASS")
    assert (
        sum(len(dataset["gate"]["checks"]) for dataset in report["datasets"].values())
        == 14
    )

    exit_code, report = larder("audit-gold", "--expect", "orders=6", *lake_args)
    assert (exit_code, report["status"]) == (0, "PASS")
    assert report["highlights"]["top_products"][0]["product_name"] == "Sencha"
    assert (
        json.loads(next(tmp_path.glob("lake/gold/_audits/*.json")).read_text())
        == report
    )


def test_status_shows_tables_replaced_by_failed_load(larder, tmp_path):
    for rows in (shop.ROWS, shop.with_extra_rows(products=["not a product"])):
        shop.write_source_csvs(tmp_path / "raw", **rows)
        larder("refresh", "--stage", "bronze", "--root", tmp_path)

    _, report = larder("status", "--root", tmp_path)

    orders = report["bronze"].pop("orders")
    (others,) = {
        (table["version"], table["publication"]) for table in report["bronze"].values()
    }
    assert (orders["version"], others[0]) == (2, 1) and orders["publication"] != others[
        1
    ]
    assert report["silver"] == report["gold"] == {} and not any(
        report["quarantine"].values()
    )


def test_exit_code_distinguishes_rejected_data_from_other_failures(larder, tmp_path):
    exit_code, report = larder("refresh", "--root", tmp_path)
    assert (exit_code, report["stages"]["bronze"]["details"]["error"]) == (
        3,
        "SourcesNotReady",
    )
    exit_code, report = larder("release", "--root", tmp_path)
    assert (exit_code, report["error"]) == (1, "MissingTable")


def test_run_previews_rows_or_writes_full_result(
    spark, larder, sample_folder, tmp_path
):
    job_args = ["run", "annotate_products", "--input", sample_folder]
    assert len(larder(*job_args)[1]["first_rows"]) == 20
    assert larder(*job_args, "--result", tmp_path / "all")[0] == 0
    products_df = spark.read.parquet(f"{sample_folder}/incoming_products.parquet")
    assert spark.read.parquet(str(tmp_path / "all")).count() == products_df.count()


def test_all_jobs_are_listed(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )


@pytest.mark.parametrize(
    "command",
    [
        "refresh --raw somewhere",
        "refresh --root lake --stage platinum",
        "audit-gold --root lake --expect orders",
        "run top_products --input tables --output kept",
    ],
)
def test_invalid_arguments_exit_with_usage_error(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2 and "error:" in capsys.readouterr().err
