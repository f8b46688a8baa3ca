"""Declarative data-quality rules. Rules report violations and never drop rows.

Nulls never violate a rule. A value rule succeeds if there are no non-null values, or if the fraction
of them that pass is at least ``mostly``.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from toolscape.functions.numeric import percent_of
from toolscape.operators.columns import nan_as_null, union_all, drop_null_rows
from toolscape.operators.grouping import find_duplicate_keys, summarise
from toolscape.operators.joins import lookup_join
from toolscape.operators.ranking import top_per_group

log = logging.getLogger(__name__)

COUNT_COLUMNS = ("element_count", "missing_count", "unexpected_count")


@dataclass(frozen=True)
class Exists:
    """Expect the column to exist in the table."""

    expectation: ClassVar[str] = "exists"
    column: str


@dataclass(frozen=True)
class Unique:
    """Expect values to be unique. Every occurrence of a duplicated value is unexpected, including the first."""

    expectation: ClassVar[str] = "unique"
    column: str
    mostly: float = 1.0


@dataclass(frozen=True)
class Between:
    """Expect values to be within the inclusive bounds. ``None`` leaves that side unbounded."""

    expectation: ClassVar[str] = "between"
    column: str
    low: float | None = None
    high: float | None = None
    mostly: float = 1.0

    def problem(self) -> Column:
        value = col(self.column)
        return when(value < lit(self.low), "too_low").when(
            value > lit(self.high), "too_high"
        )


@dataclass(frozen=True)
class InSet:
    """Expect each value to exactly match one of the allowed values."""

    expectation: ClassVar[str] = "in_set"
    column: str
    allowed: Sequence
    mostly: float = 1.0

    def problem(self) -> Column:
        value = col(self.column)
        members = [member for member in self.allowed if member is not None]
        return when(value.isNotNull() & ~value.isin(members), "not_in_set")


ValueRule = Unique | Between | InSet
Rule = Exists | ValueRule


@dataclass(frozen=True)
class SuiteResult:
    """The outcome of a suite: how many rules passed, and the report rows of those that failed."""

    passed: int
    failures: Sequence[Row]

    @property
    def failed(self) -> int:
        return len(self.failures)

    @property
    def success(self) -> bool:
        return not self.failures


def check_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    by: Sequence[str] = (),
    unique_per_group: bool = False,
) -> DataFrame:
    """Evaluate the rules and return one report row per rule, or per rule and ``by`` group.

    A rule on a missing column fails. All rules share one aggregation, so streaming DataFrames are supported
    unless there is a ``Unique`` rule. Uniqueness is checked across the whole table, or within each group
    if ``unique_per_group`` is set.
    """
    cleaned = nan_as_null(df)
    count_structs = array(
        *(
            _rule_counts(rule_index, rule, df.columns)
            for rule_index, rule in enumerate(rules)
        )
    )
    counts = summarise(cleaned, by, _tallies=count_structs).select(
        *by, inline("_tallies")
    )
    adjustments = [
        _unique_count_adjustment(cleaned, rule.column, by, unique_per_group).withColumn(
            "_rule", lit(rule_index)
        )
        for rule_index, rule in enumerate(rules)
        if isinstance(rule, Unique) and rule.column in df.columns
    ]
    if adjustments:
        totals = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
        counts = union_all([counts, *adjustments]).groupBy(*by, "_rule").agg(*totals)

    def lookup_by_rule(values: list) -> Column:
        return lit(values)[col("_rule")]

    non_null_count = col("element_count") - col("missing_count")
    unexpected_count = col("unexpected_count")
    column_exists = lookup_by_rule([rule.column in df.columns for rule in rules])
    mostly = lookup_by_rule([float(getattr(rule, "mostly", 1)) for rule in rules])
    return counts.select(
        *by,
        lookup_by_rule([rule.expectation for rule in rules]).alias("expectation"),
        lookup_by_rule([rule.column for rule in rules]).alias("column_name"),
        coalesce(
            within_tolerance(non_null_count, unexpected_count, mostly), column_exists
        ).alias("success"),
        *COUNT_COLUMNS,
        percent_of(unexpected_count, non_null_count).alias("unexpected_percent"),
    )


def within_tolerance(
    non_null_count: Column, unexpected_count: Column, mostly: Column
) -> Column:
    """Check that the pass rate of the non-null values is at least ``mostly``. True if there are none."""
    return when(non_null_count == 0, True).otherwise(
        (non_null_count - unexpected_count) / non_null_count >= mostly
    )


def log_suite_result(report: DataFrame) -> SuiteResult:
    """Summarise an ungrouped report (one row per rule) and log a warning for each failure."""
    results = report.collect()
    failures = [result for result in results if not result.success]
    for failure in failures:
        log.warning(
            "Rule %s failed on %s with %s unexpected values",
            failure.expectation,
            failure.column_name,
            failure.unexpected_count,
        )
    summary = SuiteResult(len(results) - len(failures), failures)
    log.info(
        "Rules: %d passed, %d failed, overall success %s",
        summary.passed,
        summary.failed,
        summary.success,
    )
    return summary


def find_violations(
    df: DataFrame, rules: Sequence[ValueRule], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and violated rule, with ``keep_cols``, ``column_name`` and ``problem``."""
    cleaned = nan_as_null(df)
    violations = []
    row_checks = [
        _rule_result_struct(rule, problem=rule.problem())
        for rule in rules
        if not isinstance(rule, Unique)
    ]
    if row_checks:
        violations.append(
            drop_null_rows(
                cleaned.select(*keep_cols, inline(array(*row_checks))), "problem"
            )
        )
    for rule in rules:
        if isinstance(rule, Unique):
            duplicate_keys = find_duplicate_keys(cleaned, [rule.column]).select(
                rule.column
            )
            projected = cleaned.select(*dict.fromkeys([*keep_cols, rule.column]))
            duplicates = lookup_join(projected, duplicate_keys, [rule.column], "semi")
            violations.append(
                duplicates.select(
                    *keep_cols,
                    inline(array(_rule_result_struct(rule, problem=lit("repeated")))),
                )
            )
    return union_all(violations)


def top_unexpected_values(
    df: DataFrame, rules: Sequence[ValueRule], k: int
) -> DataFrame:
    """Return the ``k`` most frequent unexpected values per checked column, as ``text_value`` or ``number_value``."""
    cleaned = nan_as_null(df)
    counts_per_rule = []
    for rule in rules:
        if isinstance(rule, Unique):
            counts = find_duplicate_keys(cleaned, [rule.column])
        else:
            counts = summarise(
                cleaned.filter(rule.problem().isNotNull()),
                [rule.column],
                occurrences=F.count("*"),
            )
        value, null = col(rule.column), lit(None)
        text, number = (null, value) if isinstance(rule, Between) else (value, null)
        result_struct = _rule_result_struct(
            rule, text_value=text.cast("string"), number_value=number.cast("double")
        )
        counts_per_rule.append(
            counts.select(inline(array(result_struct)), "occurrences")
        )
    order_by = [desc("occurrences"), "number_value", "text_value"]
    return top_per_group(union_all(counts_per_rule), ["column_name"], order_by, k)


def _rule_counts(rule_index: int, rule: Rule, columns: Sequence[str]) -> Column:
    """Build a rule's count aggregates. ``Unique`` counts every non-null value as unexpected and is adjusted later."""
    if isinstance(rule, Exists) or rule.column not in columns:
        counts = [lit(None).cast("bigint")] * len(COUNT_COLUMNS)
    else:
        unexpected = rule.column if isinstance(rule, Unique) else rule.problem()
        counts = [F.count("*"), count_if(isnull(rule.column)), F.count(unexpected)]
    return struct(
        lit(rule_index).alias("_rule"),
        *(count.alias(name) for count, name in zip(counts, COUNT_COLUMNS)),
    )


def _unique_count_adjustment(
    df: DataFrame, column: str, by: Sequence[str], per_group: bool
) -> DataFrame:
    """Return the negated count of values that occur exactly once, per group.

    Each such value belongs to a single row and group, which avoids joining duplicates back to their rows.
    """
    group_keys, group_aggs = (
        (by, []) if per_group else ([], [F.max(key).alias(key) for key in by])
    )
    grouped = drop_null_rows(df, column).groupBy(
        *group_keys, col(column).alias("_value")
    )
    unique_values = grouped.agg(F.count("*").alias("_rows"), *group_aggs).filter(
        col("_rows") == 1
    )
    return summarise(unique_values, by, unexpected_count=-F.count("*"))


def _rule_result_struct(rule: ValueRule, **fields: Column) -> Column:
    return struct(
        lit(rule.column).alias("column_name"),
        *(expr.alias(name) for name, expr in fields.items()),
    )
