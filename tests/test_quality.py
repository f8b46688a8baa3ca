import pytest

from tests.support import make_listing, sorted_rows, table
from toolscape.operators.expectations import Between, Exists, InSet, Unique, check_rules
from toolscape.plans.quality import validate


@pytest.mark.parametrize(("bad", "success"), [(1, True), (2, False)])
def test_rule_tolerance_is_inclusive(spark, bad, success):
    ratings = [9.0] * bad + [5.0] * (20 - bad) + [None, float("nan")]
    df = table(
        spark,
        "listings",
        (make_listing(n, "A", rating=rating) for n, rating in enumerate(ratings)),
    )
    report = check_rules(df, [Between("rating", 0, 5, mostly=0.95)])
    assert sorted_rows(report) == [
        ("between", "rating", success, 22, 2, bad, 5.0 * bad)
    ]


def test_rules_on_missing_column_fail_with_null_counts(spark):
    report = check_rules(
        spark.range(3), [Exists("x"), Unique("x"), InSet("x", [1]), Exists("id")]
    )
    results = sorted_rows(report.select("column_name", "success", "element_count"))
    assert results == [("id", True, None)] + [("x", False, None)] * 3


@pytest.mark.parametrize(
    ("per_group", "unexpected"),
    [(False, [("a", 3), ("b", 0)]), (True, [("a", 2), ("b", 0)])],
)
def test_uniqueness_is_global_unless_per_group_is_set(spark, per_group, unexpected):
    tools = [
        ("X", "a"),
        ("X", "a"),
        ("Y", "a"),
        ("Y", None),
        ("Z", "b"),
        (None, "b"),
        (None, "b"),
    ]
    df = table(
        spark,
        "listings",
        (
            make_listing(n, name, category=group)
            for n, (name, group) in enumerate(tools)
        ),
    )
    report = check_rules(df, [Unique("tool_name")], ["category"], per_group)
    assert sorted_rows(report.select("category", "unexpected_count")) == unexpected


def test_failed_rules_warn_and_missing_columns_raise(spark, caplog):
    df = table(
        spark, "listings", [make_listing(1, "A"), make_listing(2, "A", vertical="ai")]
    )
    result = validate(df)
    assert (result.passed, result.failed, result.success) == (15, 2, False)
    assert "Rule unique failed on tool_name" in caplog.text
    assert "Rule in_set failed on vertical" in caplog.text
    assert validate(df.limit(1)).success
    with pytest.raises(ValueError, match="Missing columns: rating"):
        validate(df.drop("rating"))
