from collections import Counter
from random import Random

import pytest

from larder.errors import ChecksFailedError, SchemaError
from larder.operators.checks import (
    EqualityCheck,
    Keys,
    ReferentialCheck,
    RowCheck,
    UniquenessCheck,
    enforce_checks,
    run_checks,
)
from larder.operators.rules import Severity
from larder.quality.standards import CHECKS
from larder.sources.inputs import incoming
from tests import shop
from tests.comparing import assert_rows_equal

CRATES = Keys("crates", ["site", "bay"])
BAYS = Keys("bays", ["site.id", "code"])


@pytest.fixture
def tables(spark):
    crates = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "a"), (3, None), (3, None)]
    bays = [
        (1, "a", True),
        (1, "a", True),
        (1, "b", None),
        (2, "A", True),
        (3, None, True),
    ]
    return {
        "crates": shop.create_df(spark, crates, "site int, bay string"),
        "bays": shop.create_df(
            spark, bays, "`site.id` bigint, code string, open boolean"
        ),
    }


def failed_rows(tables, *checks):
    results_df = run_checks(tables, checks).orderBy("check_number")
    return [row.failed_rows for row in results_df.collect()]


def test_result_row_includes_check_metadata_and_metrics(tables):
    check = ReferentialCheck("bay_exists", CRATES, BAYS, Severity.WARNING)
    metadata = ("crates", "bay_exists", "REFERENTIAL_INTEGRITY")
    assert_rows_equal(
        run_checks(tables, [check], shop.hour(1)),
        [(*metadata, "FAIL", 4, 7, 4 / 7, "WARNING", shop.hour(1), 0)],
    )


def test_null_keys_match_only_when_nulls_match_is_enabled(tables):
    strict = ReferentialCheck("strict", CRATES, BAYS)
    lenient = ReferentialCheck("lenient", CRATES, BAYS, nulls_match=True)
    assert failed_rows(tables, strict, lenient) == [4, 2]


def test_parent_row_is_excluded_when_filter_evaluates_to_null(tables):
    open_bays = Keys("bays", BAYS.columns, where="open")
    assert failed_rows(tables, ReferentialCheck("bay_open", CRATES, open_bays)) == [5]


def test_uniqueness_check_fails_all_duplicates_and_treats_nulls_as_equal(tables):
    unique_check = UniquenessCheck("unique", CRATES)
    primary_key_check = UniquenessCheck("identifying", CRATES, nulls_fail=True)
    assert failed_rows(tables, unique_check, primary_key_check) == [4, 5]


def test_null_condition_fails_row_check_unless_row_is_filtered_out(tables):
    unfiltered_check = RowCheck("named", "crates", "bay = 'a'")
    filtered_check = RowCheck("named", "crates", "bay = 'a'", where="site = 1")
    assert failed_rows(tables, unfiltered_check, filtered_check) == [3, 1]


def test_empty_child_table_passes_and_empty_parent_table_fails_all_rows(tables):
    checks = [ReferentialCheck("bay_exists", CRATES, BAYS)]
    result_columns = ["status", "failed_rows", "total_rows", "failure_rate"]
    empty_child = tables | {"crates": tables["crates"].limit(0)}
    empty_parent = tables | {"bays": tables["bays"].limit(0)}
    assert_rows_equal(
        run_checks(empty_child, checks).select(result_columns), [("PASS", 0, 0, 0.0)]
    )
    assert_rows_equal(
        run_checks(empty_parent, checks).select(result_columns), [("FAIL", 7, 7, 1.0)]
    )


@pytest.mark.parametrize("seed", range(3))
def test_batched_checks_match_reference_counts(spark, seed):
    rng, values = Random(seed), [None, *range(25)]
    staff = [(rng.choice(values), rng.choice(values)) for _ in range(40)]
    id_counts = Counter(staff_id for staff_id, _ in staff)
    boss_counts = Counter(boss_id for _, boss_id in staff)
    id_keys = Keys("staff", ["id"])
    boss_keys = Keys("staff", ["boss"])

    actual = failed_rows(
        {"staff": shop.create_df(spark, staff, "id int, boss int")},
        ReferentialCheck("boss_exists", boss_keys, id_keys),
        UniquenessCheck("id_unique", id_keys),
        EqualityCheck("everyone_leads_one", boss_keys, id_keys),
    )

    assert actual == [
        sum(
            count
            for value, count in boss_counts.items()
            if value is None or value not in id_counts
        ),
        sum(count for count in id_counts.values() if count > 1),
        (id_counts - boss_counts).total() + (boss_counts - id_counts).total(),
    ]


def test_standard_checks_use_no_joins_and_one_shuffle_per_key_type(
    spark, messy_folder, capsys
):
    run_checks(incoming(spark, messy_folder), CHECKS).explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 5
    assert "_source_file" not in plan


def test_enforce_checks_reports_all_errors_and_ignores_warnings(tables):
    checks = [
        RowCheck("named", "crates", "bay IS NOT NULL"),
        RowCheck("named", "bays", "code IS NOT NULL"),
        UniquenessCheck("unique", CRATES),
        UniquenessCheck("preferably_unique", BAYS, Severity.WARNING),
        RowCheck("anything", "bays", "true"),
    ]
    with pytest.raises(ChecksFailedError) as exc_info:
        enforce_checks(tables, checks)
    assert exc_info.value.details == {"failed_checks": {"named": 3, "unique": 4}}
    enforce_checks(tables, checks[3:])


@pytest.mark.parametrize(
    ("define", "message"),
    [
        (lambda: UniquenessCheck("key", Keys("crates", [])), "no key columns"),
        (lambda: UniquenessCheck("key", Keys("crates", ["bay", "BAY"])), "repeated"),
        (lambda: UniquenessCheck(" ", CRATES), "blank name"),
        (lambda: UniquenessCheck("key", CRATES, "FATAL"), "FATAL"),
        (
            lambda: ReferentialCheck("link", CRATES, Keys("bays", ["code"])),
            "differ in length",
        ),
    ],
)
def test_rejects_invalid_check_definitions(define, message):
    with pytest.raises(ValueError, match=message):
        define()


@pytest.mark.parametrize("keys", [Keys("pallets", ["site"]), Keys("crates", ["shelf"])])
def test_missing_table_or_column_raises_schema_error(tables, keys):
    with pytest.raises(SchemaError):
        run_checks(tables, [UniquenessCheck("key", keys)])
