"""Compare each job that has reference SQL against the result of running that SQL in DuckDB."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from larder.errors import DataQualityError
from larder.jobs import discover_jobs, get_expected_sql
from tests.comparing import assert_matches_sql, connect_duckdb

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if get_expected_sql(name)]

# These jobs require a valid baseline delivery and report little beyond its row counts.
STRICT_JOBS = [
    "silver_audit",
    "silver_recovery",
    "gold_audit",
    "gold_recovery",
    "release_promotion",
    "layer_preservation",
]
# These jobs publish the valid rows of the incoming delivery and fail if there are none.
SALVAGING_JOBS = ["gold_lineage", "incremental_refresh"]
TOLERANT_JOBS = [
    name for name in JOBS_WITH_SQL if name not in STRICT_JOBS + SALVAGING_JOBS
]

GUARDED_JOBS = [
    "gold_dim_product",
    "gold_fact_order_items",
    "gold_fact_orders",
    "gold_user_behavior",
]

# Modules whose jobs read the baseline delivery.
BASELINE_MODULE_SUFFIXES = (
    ".findings",
    ".gold",
    ".incremental",
    ".indicators",
    ".reconciliation",
    ".silver",
)
UNGUARDED_JOBS = [
    name
    for name in TOLERANT_JOBS
    if JOBS[name].__module__.endswith(BASELINE_MODULE_SUFFIXES)
    and name not in GUARDED_JOBS
]

UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|ExistingRDD"
)

# Use a time zone where the loads span a DST transition, and force every join to shuffle.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="class")
def folder(request):
    return request.getfixturevalue(request.cls.tables)


@pytest.fixture(scope="class")
def database(folder):
    with connect_duckdb(folder) as connection:
        yield connection


@pytest.fixture(scope="class")
def results(request, spark, folder):
    """Run the jobs for the class's selected tests concurrently, each in its own SparkSession.

    On tables this small, query planning dominates the runtime and would otherwise use one core.
    """

    def run_job(name):
        session = spark.newSession()
        for key, value in request.cls.settings.items():
            session.conf.set(key, value)
        df = JOBS[name](session, folder)
        return df, df.collect()

    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    job_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


def check_job_result(results, database, name):
    df, rows = results[name].result()
    assert_matches_sql(df.dtypes, rows, database, get_expected_sql(name))
    return df, rows


class TestOnSampleTables:
    tables, settings = "sample_folder", {}

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_result_and_plan(self, results, database, capsys, name):
        df, _ = check_job_result(results, database, name)
        df.explain()
        assert not UNSCALABLE_PLAN_PATTERN.search(capsys.readouterr().out)


class TestOnMessyTables:
    tables, settings = "messy_folder", NON_DEFAULT_SPARK_CONF

    @pytest.mark.parametrize("name", SALVAGING_JOBS + TOLERANT_JOBS)
    def test_result(self, results, database, name):
        _, rows = check_job_result(results, database, name)
        assert rows, "the messy tables do not exercise this job"


class TestOnAnUnsoundStandingDelivery:
    tables, settings = "unsound_folder", {}

    @pytest.mark.parametrize("name", UNGUARDED_JOBS)
    def test_result(self, results, database, name):
        check_job_result(results, database, name)

    @pytest.mark.parametrize(
        "name", [*GUARDED_JOBS, *STRICT_JOBS, "incremental_refresh"]
    )
    def test_jobs_requiring_valid_baseline_raise_data_quality_error(
        self, results, name
    ):
        with pytest.raises(DataQualityError):
            results[name].result()


class TestOnEmptyTables:
    tables, settings = "empty_folder", {}

    @pytest.mark.parametrize("name", TOLERANT_JOBS)
    def test_result(self, results, database, name):
        check_job_result(results, database, name)

    @pytest.mark.parametrize("name", STRICT_JOBS + SALVAGING_JOBS)
    def test_strict_jobs_raise_data_quality_error(self, results, name):
        with pytest.raises(DataQualityError):
            results[name].result()


def test_every_job_has_docstring():
    assert [name for name, job in JOBS.items() if not inspect.getdoc(job)] == []


def test_every_sql_file_belongs_to_a_job():
    sql_files = {
        path.name for path in (resources.files("larder.jobs") / "sql").iterdir()
    }
    assert sql_files == {"shared_views.sql", *(f"{name}.sql" for name in JOBS_WITH_SQL)}
