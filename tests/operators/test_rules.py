import pytest

from larder.errors import SchemaError
from larder.operators.rules import (
    QUALITY_COLUMNS,
    Rule,
    Severity,
    annotate,
    split,
    summarize,
)
from tests import shop
from tests.comparing import assert_rows_equal

IN_STOCK = Rule("in_stock", "shelves", "Something is on the shelf", "units > 0")
LABELLED = Rule(
    "labelled", "shelves", "The shelf has a label", "label != ''", Severity.WARNING
)
FITS = Rule("fits", "shelves", "Nothing falls off", "units <= 50 -- by weight")
RULES = [IN_STOCK, LABELLED, FITS]


@pytest.fixture
def shelves(spark):
    rows = [(1, 5, "jam"), (2, 0, "jam"), (3, 5, ""), (4, None, None), (4, None, None)]
    return shop.create_df(spark, rows, "shelf int, units int, label string")


def test_failed_rules_are_listed_in_order_and_counted_by_severity(shelves):
    all_rule_names = ["in_stock", "labelled", "fits"]
    assert_rows_equal(
        annotate(shelves, "shelves", RULES, shop.hour(3)),
        [
            (1, 5, "jam", [], 0, 0, shop.hour(3)),
            (2, 0, "jam", ["in_stock"], 1, 0, shop.hour(3)),
            (3, 5, "", ["labelled"], 0, 1, shop.hour(3)),
            (4, None, None, all_rule_names, 2, 1, shop.hour(3)),
            (4, None, None, all_rule_names, 2, 1, shop.hour(3)),
        ],
    )


def test_check_timestamp_is_stable_across_actions(shelves):
    timestamps_df = annotate(shelves, "shelves", RULES).select("_dq_checked_at")
    assert len({*timestamps_df.collect(), *timestamps_df.filter("true").collect()}) == 1


def test_split_separates_invalid_rows_and_treats_warnings_as_valid(shelves):
    valid_df, invalid_df = split(annotate(shelves, "shelves", RULES))
    assert (
        valid_df.columns == invalid_df.columns == [*shelves.columns, *QUALITY_COLUMNS]
    )
    assert_rows_equal(valid_df.select("shelf"), [(1,), (3,)])
    assert_rows_equal(invalid_df.select("shelf"), [(2,), (4,), (4,)])


def test_split_requires_quality_columns(shelves):
    with pytest.raises(SchemaError, match="missing columns"):
        split(shelves)


def test_summary_counts_rows_once_and_includes_warnings_on_invalid_rows(shelves):
    summary_df = summarize(annotate(shelves, "shelves", RULES, shop.hour(1)))
    assert_rows_equal(summary_df, [(5, 2, 3, 0.6, 3, shop.hour(1))])


def test_summary_metrics_are_zero_for_empty_input(shelves):
    [(*metrics, checked_at)] = summarize(
        annotate(shelves.limit(0), "shelves", RULES)
    ).collect()
    assert metrics == [0, 0, 0, 0.0, 0] and checked_at


@pytest.mark.parametrize(
    ("dataset", "rules", "message"),
    [
        ("shelves", [], "no rules"),
        ("shelves", [IN_STOCK, LABELLED, IN_STOCK], "repeated"),
        ("bins", [IN_STOCK], "meant for shelves"),
    ],
)
def test_rejects_invalid_rule_lists(shelves, dataset, rules, message):
    with pytest.raises(ValueError, match=message):
        annotate(shelves, dataset, rules)


@pytest.mark.parametrize(
    "field", ["name", "dataset", "description", "condition", "severity"]
)
def test_rule_rejects_blank_fields(field):
    with pytest.raises(ValueError, match=f"blank {field}"):
        Rule(**{**vars(IN_STOCK), field: " "})


def test_rule_rejects_unknown_severity():
    with pytest.raises(ValueError, match="FATAL"):
        Rule(**{**vars(IN_STOCK), "severity": "FATAL"})


@pytest.mark.parametrize(
    ("extra", "message"),
    [("1 AS UNITS", "repeated"), ("0 AS _DQ_error_count", "reserved")],
)
def test_rejects_duplicate_and_reserved_columns_case_insensitively(
    shelves, extra, message
):
    with pytest.raises(SchemaError, match=message):
        annotate(shelves.selectExpr("*", extra), "shelves", RULES)
