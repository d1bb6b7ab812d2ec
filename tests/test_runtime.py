import pytest

from larder.runtime import Run, map_concurrently, defaults, session, run_concurrently


def test_existing_session_is_not_modified_or_stopped(spark):
    with session("guest", {"larder.guest": "yes"}) as active_session:
        assert active_session.sparkContext is spark.sparkContext
        assert active_session.conf.get("larder.guest", None) is None
    assert spark.range(3).count() == 3


def test_defaults_preserve_explicit_conf_and_are_unset_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    original_value = spark.conf.get(explicit_key)
    with defaults(spark, {explicit_key: "77", unset_key: "77"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
            original_value,
            "77",
        )
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


def test_map_concurrently_inherits_caller_job_group(spark):
    context = spark.sparkContext
    job_group_key = "spark.jobGroup.id"
    context.setLocalProperty(job_group_key, "nightly")
    try:
        group_ids = map_concurrently(
            spark, lambda _: context.getLocalProperty(job_group_key), "ba"
        )
    finally:
        context.setLocalProperty(job_group_key, None)
    assert list(group_ids.items()) == [("b", "nightly"), ("a", "nightly")]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_run_ids_are_unique_and_non_blank():
    assert Run().id != Run().id
    with pytest.raises(ValueError, match="non-blank"):
        Run(" ")
