import pytest

from larder.errors import QualityGateError
from larder.operators.tally import count_rows
from larder.plans.lake import Lake
from larder.plans.refresh import RefreshFailed, refresh
from tests import shop


def stage_statuses(report):
    return {name: stage.status for name, stage in report.stages.items()}


def test_rejected_delivery_leaves_published_tables_unchanged(lake):
    shop.write_source_csvs(lake.raw)
    report = refresh(lake)
    assert (report.status, report.failed_stage) == ("SUCCESS", None)
    assert [stage.rows for stage in report.stages.values()] == [
        shop.ROW_COUNTS,
        shop.ROW_COUNTS,
        shop.GOLD_ROW_COUNTS,
    ]
    assert count_rows(lake.gold.read(shop.GOLD_ROW_COUNTS)) == shop.GOLD_ROW_COUNTS
    before = shop.snapshot(lake.silver.folder), shop.snapshot(lake.gold.folder)

    shop.write_source_csvs(
        lake.raw, **shop.with_extra_rows(products=[(105, " ", 1, 7)])
    )
    with pytest.raises(RefreshFailed) as exc_info:
        refresh(lake, max_error_rate=0.5)

    report = exc_info.value.report
    assert isinstance(exc_info.value.__cause__, QualityGateError)
    assert (report.status, report.failed_stage) == ("FAILED", "silver")
    assert stage_statuses(report) == {
        "bronze": "SUCCESS",
        "silver": "FAILED",
        "gold": "SKIPPED",
    }
    assert report.stages["bronze"].rows == shop.ROW_COUNTS | {"products": 5}
    assert (
        report.stages["silver"].details["gates"]["products"]["status"] == "NEEDS_REVIEW"
    )
    assert report.stages["silver"].details["quarantine"]["products"]["rows"] == 1
    assert (
        shop.snapshot(lake.silver.folder),
        shop.snapshot(lake.gold.folder),
    ) == before


@pytest.mark.parametrize("stage", ["silver", "gold"])
def test_single_stage_refresh_requires_upstream_layer(lake, stage):
    shop.write_source_csvs(lake.raw)
    with pytest.raises(RefreshFailed) as exc_info:
        refresh(lake, stage)
    assert stage_statuses(exc_info.value.report) == {stage: "FAILED"}
    assert exc_info.value.report.stages[stage].details["error"] == "MissingTable"


@pytest.mark.parametrize("arguments", [{"stage": "platinum"}, {"max_error_rate": 2}])
def test_rejects_invalid_arguments_before_any_stage_runs(lake, arguments):
    shop.write_source_csvs(lake.raw)
    with pytest.raises(ValueError):
        refresh(lake, **arguments)
    assert not lake.bronze.table("orders").exists()


@pytest.mark.parametrize("gold", ["silver", "silver/marts", "x/../raw", "."])
def test_lake_rejects_overlapping_layer_paths(spark, tmp_path, gold):
    with pytest.raises(ValueError, match="lies within"):
        Lake.at(spark, str(tmp_path), gold=f"file:{tmp_path}/{gold}")


def test_lake_allows_sibling_paths_with_common_prefix(spark, tmp_path):
    assert Lake.at(
        spark, str(tmp_path), gold=f"{tmp_path}/silver2"
    ).gold.folder.endswith("silver2")
