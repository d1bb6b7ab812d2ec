from pathlib import Path
from types import SimpleNamespace

import pytest

from larder.sources.scratch import (
    StagedResult,
    IterationCheckpointer,
    materialize,
    new_scratch_path,
)
from tests.comparing import assert_rows_equal


def stub_cluster_session(conf, master="yarn"):
    """Return a SparkSession stub with only the attributes needed to resolve scratch paths."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_staged_result_is_written_under_checkpoint_dir(spark):
    assert StagedResult.of(spark.range(1), "one").folder.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_materialized_rows_are_computed_once(spark):
    df = materialize(spark.range(3).selectExpr("now() AS moment"), "moments")
    assert_rows_equal(df.filter("true"), df.filter("moment IS NOT NULL"))


def test_scratch_paths_are_unique():
    session = stub_cluster_session({"spark.checkpoint.dir": "hdfs://store/shared/"})
    first = new_scratch_path(session, "step")
    second = new_scratch_path(session, "step")
    assert first != second and first.startswith("hdfs://store/shared/step-")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(stub_cluster_session({}), "step")


def test_local_session_gets_scratch_dir_without_modifying_conf():
    conf = {}
    assert Path(
        new_scratch_path(stub_cluster_session(conf, "local[2]"), "step")
    ).parent.is_dir()
    assert not conf


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer("doubling")
    df = spark.range(3)
    for _ in range(3):
        df = checkpointer.advance(df.selectExpr("2 * id AS id"))
    assert_rows_equal(df, [(0,), (8,), (16,)])
    assert (
        len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("doubling-*"))) == 1
    )
