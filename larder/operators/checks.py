"""Table-level data quality checks: referential integrity, uniqueness, equality and row rules.

Each check is evaluated from per-key row counts on one or two sides, so none needs a join. Checks on
the same key share one aggregation. For example, a single shuffle of partial counts by ``order_id``
verifies that orders are unique and that every item has a matching order in the correct set.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from larder.errors import ChecksFailedError
from larder.functions.expressions import (
    literal,
    quoted,
    compute_failure_rate,
    pass_fail_status,
)
from larder.operators.rules import Rule, Severity
from larder.operators.schema import require_columns, require_tables
from larder.operators.tally import union_all, sum_by_key
from larder.runtime import utc_now


class CheckType(StrEnum):
    ROW_RULE = "ROW_RULE"
    REFERENTIAL_INTEGRITY = "REFERENTIAL_INTEGRITY"
    UNIQUENESS = "UNIQUENESS"
    EQUALITY = "EQUALITY"


@dataclass(frozen=True)
class Keys:
    """The key ``columns`` of ``dataset``, filtered by the SQL predicate ``where``."""

    dataset: str
    columns: Sequence[str]
    where: str = "true"

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", tuple(self.columns))
        if len({name.lower() for name in self.columns}) < len(self.columns):
            raise ValueError(
                f"A key column of {self.dataset} is repeated: {self.columns}"
            )


class Check:
    """Base class for checks. The first entry in ``sides`` selects the rows to validate."""

    check_type: ClassVar[CheckType]
    name: str
    severity: Severity

    def __post_init__(self) -> None:
        Severity(self.severity)
        if not self.name.strip():
            raise ValueError("A check cannot have a blank name")
        key_lengths = {len(side.columns) for side in self.sides}
        if len(key_lengths) > 1:
            raise ValueError(f"The key lists of {self.name} differ in length")
        if key_lengths == {0} and self.check_type != CheckType.ROW_RULE:
            raise ValueError(f"{self.name} has no key columns")

    @property
    def sides(self) -> tuple[Keys, ...]:
        raise NotImplementedError

    @property
    def dataset(self) -> str:
        return self.sides[0].dataset

    def failures(self, counts: Sequence[str], has_null: str) -> str:
        """Return a SQL expression for a key's failed row count, given its count on each side."""
        raise NotImplementedError


@dataclass(frozen=True)
class ReferentialCheck(Check):
    """Check that every child row has a parent. Keys with a null fail unless ``nulls_match``."""

    check_type = CheckType.REFERENTIAL_INTEGRITY
    name: str
    child: Keys
    parent: Keys
    severity: Severity = Severity.ERROR
    nulls_match: bool = False

    @property
    def sides(self) -> tuple[Keys, ...]:
        return self.child, self.parent

    def failures(self, counts: Sequence[str], has_null: str) -> str:
        child_count, parent_count = counts
        null_violation = "false" if self.nulls_match else has_null
        return f"if({parent_count} = 0 OR {null_violation}, {child_count}, 0)"


@dataclass(frozen=True)
class UniquenessCheck(Check):
    """Check that keys are unique, treating nulls as equal. All rows with a duplicate key fail.

    If ``nulls_fail`` is set, a key containing a null fails even when it is unique.
    """

    check_type = CheckType.UNIQUENESS
    name: str
    keys: Keys
    severity: Severity = Severity.ERROR
    nulls_fail: bool = False

    @property
    def sides(self) -> tuple[Keys, ...]:
        return (self.keys,)

    def failures(self, counts: Sequence[str], has_null: str) -> str:
        (row_count,) = counts
        null_violation = has_null if self.nulls_fail else "false"
        return f"if({row_count} > 1 OR {null_violation}, {row_count}, 0)"


@dataclass(frozen=True)
class EqualityCheck(Check):
    """Check that both sides are equal as multisets. Extra rows on either side fail."""

    check_type = CheckType.EQUALITY
    name: str
    actual: Keys
    expected: Keys
    severity: Severity = Severity.ERROR

    @property
    def sides(self) -> tuple[Keys, ...]:
        return self.actual, self.expected

    def failures(self, counts: Sequence[str], has_null: str) -> str:
        actual_count, expected_count = counts
        return f"abs({actual_count} - {expected_count})"


@dataclass(frozen=True)
class RowCheck(Check):
    """Check that rows of ``table`` matching ``where`` satisfy ``condition``. A null result fails.

    Set ``by`` to the key columns of another check on the same table to share its scan.
    """

    check_type = CheckType.ROW_RULE
    name: str
    table: str
    condition: str
    severity: Severity = Severity.ERROR
    where: str = "true"
    by: Sequence[str] = ()

    @classmethod
    def of(cls, rule: Rule) -> RowCheck:
        return cls(rule.name, rule.dataset, rule.condition, rule.severity)

    @property
    def sides(self) -> tuple[Keys, ...]:
        pass_condition = f"({self.where}\n) AND ({self.condition}\n)"
        return Keys(self.table, self.by, self.where), Keys(
            self.table, self.by, pass_condition
        )

    def failures(self, counts: Sequence[str], has_null: str) -> str:
        checked_count, passed_count = counts
        return f"{checked_count} - {passed_count}"


def run_checks(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    checked_at: datetime | None = None,
) -> DataFrame:
    """Lazily compute one result row per check. ``check_number`` is its index in ``checks``.

    A check on zero rows passes. A missing table or column raises an error.
    """

    def get_attribute_column(attribute: str) -> Column:
        literals = ", ".join(literal(getattr(check, attribute)) for check in checks)
        return expr(f"array({literals})[check_number]")

    return _compute_check_metrics(tables, checks).select(
        get_attribute_column("dataset").alias("dataset"),
        get_attribute_column("name").alias("check_name"),
        get_attribute_column("check_type").alias("check_type"),
        pass_fail_status("failed_rows = 0").alias("status"),
        "failed_rows",
        "total_rows",
        compute_failure_rate("failed_rows", "total_rows").alias("failure_rate"),
        get_attribute_column("severity").alias("severity"),
        lit(checked_at or utc_now()).alias("checked_at"),
        "check_number",
    )


def enforce_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> None:
    """Run the checks eagerly and raise ``ChecksFailedError`` listing any ERROR-severity failures.

    Checks with the same name are reported together, with their failed row counts summed.
    """
    failure_counts: Counter[str] = Counter()
    for check_number, failed_rows, _ in sorted(
        _compute_check_metrics(tables, checks).collect()
    ):
        if failed_rows and checks[check_number].severity == Severity.ERROR:
            failure_counts[checks[check_number].name] += failed_rows
    if failure_counts:
        summary = ", ".join(
            f"{name} ({row_count} rows)" for name, row_count in failure_counts.items()
        )
        raise ChecksFailedError(
            f"Failed checks: {summary}", failed_checks=dict(failure_counts)
        )


def _compute_check_metrics(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return ``check_number``, ``failed_rows`` and ``total_rows`` for each check."""
    if not checks:
        raise ValueError("There are no checks to run")
    sides = {side for check in checks for side in check.sides}
    require_tables(tables, (side.dataset for side in sides))
    for side in sides:
        require_columns(tables[side.dataset], side.columns)

    check_groups: dict[Hashable, dict[int, Check]] = defaultdict(dict)
    for check_number, check in enumerate(checks):
        check_groups[_check_group_key(tables, check)][check_number] = check
    return union_all(
        _compute_group_metrics(tables, group) for group in check_groups.values()
    )


def _check_group_key(tables: Mapping[str, DataFrame], check: Check) -> Hashable:
    """Return the grouping key for a shared aggregation: the key schema, or the table if keyless."""
    target = check.sides[-1]
    dtypes = {name.lower(): dtype for name, dtype in tables[target.dataset].dtypes}
    return (
        tuple((name, dtypes[name.lower()]) for name in target.columns) or target.dataset
    )


def _compute_group_metrics(
    tables: Mapping[str, DataFrame], group: Mapping[int, Check]
) -> DataFrame:
    """Count rows per key and side as ``rows_<side>``, then aggregate each check's metrics."""
    sides = list(
        dict.fromkeys(side for check in group.values() for side in check.sides)
    )
    keys = [f"key_{index}" for index in range(len(sides[0].columns))]

    scans = defaultdict(list)
    for index, side in enumerate(sides):
        scans[side.dataset, side.columns].append(
            f"if({side.where}\n, 1, 0) AS rows_{index}"
        )
    indicator_dfs = [
        tables[dataset].selectExpr(
            *(f"{quoted(name)} AS {key}" for name, key in zip(columns, keys)),
            *indicator_exprs,
        )
        for (dataset, columns), indicator_exprs in scans.items()
    ]
    key_counts = sum_by_key(keys, *indicator_dfs) if keys else union_all(indicator_dfs)

    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    metric_exprs = []
    for check_number, check in group.items():
        counts = [f"coalesce(rows_{sides.index(side)}, 0)" for side in check.sides]
        metric_exprs.append(f"""struct({check_number} AS check_number,
                coalesce(sum({check.failures(counts, has_null)}), 0) AS failed_rows,
                coalesce(sum({counts[0]}), 0) AS total_rows)""")
    return key_counts.selectExpr(f"inline(array({', '.join(metric_exprs)}))")
