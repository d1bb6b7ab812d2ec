"""Check that streaming results do not depend on arrival order or how rows are split across runs."""

from pathlib import Path
from random import Random

import pytest

from larder.jobs import discover_jobs, get_expected_sql
from larder.runtime import map_concurrently
from tests import messy, shop
from tests.comparing import assert_matches_sql, assert_rows_equal, connect_duckdb

JOBS = discover_jobs()
STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
STREAMED_TABLES = ["incoming_orders", "incoming_prior", "incoming_train", "csv_lines"]
NUM_RUNS = 3


def remove_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash right after a batch is written."""
    for commits_dir in output_dir.rglob("checkpoint/commits"):
        last_batch = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            *commits_dir.glob(f"{last_batch}*"),
            *commits_dir.glob(f".{last_batch}.*"),
        ]:
            path.unlink()


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, outputs):
    input_dir = tmp_path_factory.mktemp("arrivals")
    tables = messy.tables(seed=1)
    rng = Random(4)
    shop.write_inputs(input_dir, {"products": tables["products"]})
    row_counts = {name: len(tables[name]) for name in STREAMED_TABLES}
    arrival_order = {
        name: rng.sample(range(count), count) for name, count in row_counts.items()
    }

    def resume_stream(name):
        return JOBS[name](spark.newSession(), str(input_dir), str(outputs / name))

    for run in range(NUM_RUNS):
        remove_last_commits(outputs)
        batch = {
            name: tables[name].take(indices[run::NUM_RUNS])
            for name, indices in arrival_order.items()
        }
        shop.write_inputs(input_dir, batch, days_old=30 * run)
        latest_results = map_concurrently(spark, resume_stream, STREAMING_JOBS)
    return latest_results


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_unaffected_by_replays_late_rows_and_old_files(
    results, messy_folder, name
):
    result_df = results[name]
    with connect_duckdb(messy_folder) as database:
        assert_matches_sql(
            result_df.dtypes, result_df.collect(), database, get_expected_sql(name)
        )


@pytest.mark.usefixtures("results")
def test_malformed_lines_are_quarantined_once(spark, outputs):
    malformed_df = spark.read.parquet(
        str(outputs / "stream_csv_ingest/malformed/table")
    )
    assert_rows_equal(
        malformed_df.select("line_text", "problem", "column_name"),
        [
            ("1,2,3", "FIELD_COUNT", None),
            ("1,2,3,4,", "FIELD_COUNT", None),
            ("1,2,2147483648,0", "BAD_NUMBER", "add_to_cart_order"),
            (f"{2**63},1,1,1", "BAD_NUMBER", "order_id"),
            ("14,101,3,yes", "BAD_NUMBER", "reordered"),
        ],
    )


@pytest.mark.usefixtures("results")
def test_invalid_orders_are_quarantined_once(spark, outputs, messy_folder):
    invalid_df = JOBS["annotate_orders"](spark, messy_folder).filter(
        "_dq_error_count > 0"
    )
    quarantined_df = spark.read.parquet(
        str(outputs / "stream_latest_orders/quarantine/table")
    )
    assert_rows_equal(quarantined_df.select(*invalid_df.columns), invalid_df)
