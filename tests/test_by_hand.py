"""Test report boundary cases on small inputs against hand-calculated expected values."""

import math
from datetime import date

import pytest

from tests.support import make_listing, sorted_rows, update, write_tables
from toolscape.plans import cleaning, golden, quality, reports, updates


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given tables and rounds floats in the result to six places."""

    def run_query(query, listings=(), **tables) -> list[tuple]:
        rows = sorted_rows(
            query(spark, write_tables(tmp_path, listings=listings, **tables))
        )
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def tools(**columns: list) -> list[dict]:
    """Build listings from per-column value lists, with IDs starting at 0 and names t0, t1 and so on."""
    rows = zip(*columns.values(), strict=True)
    return [
        make_listing(index, f"t{index}", **dict(zip(columns, values)))
        for index, values in enumerate(rows)
    ]


def test_describe_imputes_nulls_and_interpolates_quartiles(run):
    stats = run(
        reports.describe_numeric,
        tools(plans=[1, 2, 9, None], highest=[-1.0, -5.0, -1.0, 0.0]),
    )
    assert ("plan_count", 4, 3.0, 4.08, 0.0, 0.75, 1.5, 3.75, 9.0) in stats
    assert ("log_highest_price", 1, 0.0, None, 0.0, 0.0, 0.0, 0.0, 0.0) in stats


def test_histogram_last_bin_includes_upper_bound(run):
    assert run(
        reports.starting_price_histogram,
        tools(starting=[-0.01, None, 4.99, 5.0, 195.0, 200.0, 200.01]),
    ) == [
        ("Business", 0, None, 0.0, 1),
        ("Business", 1, 0.0, 5.0, 2),
        ("Business", 2, 5.0, 10.0, 1),
        ("Business", 40, 195.0, 200.0, 2),
    ]


def test_rating_on_iqr_fence_is_not_an_outlier(run):
    box_stats = run(reports.rating_box_stats, tools(rating=[3.4, 4.0, 4.2, 4.4, 5.01]))
    assert box_stats == [("Business", 5, 4.0, 4.2, 4.4, 3.4, 4.4, 1)]


def test_rating_trend_is_null_for_constant_feature_count(run):
    verticals = ["AI"] * 3 + ["Business"] * 2 + ["Crypto"] * 2
    listings = tools(
        vertical=verticals,
        features=[1, 2, 3, 5, 5, 1, 2],
        rating=[1.0, 3.0, 2.0, 1.0, 2.0, 4.0, 4.0],
    )
    assert run(reports.rating_trend, listings) == [
        ("AI", 3, 0.5, 1.0, 0.25),
        ("Business", 2, None, None, None),
        ("Crypto", 2, 0.0, 4.0, None),
    ]


def test_heatmap_rounds_half_to_even_and_omits_unknown_vertical_columns(run):
    verticals = ["AI", "AI", "Crypto", "Crypto", "ai", None]
    listings = tools(
        category=[*"aaaabc"], vertical=verticals, highest=[2.0, 3.0, 3.0, 4.0, 9.0, 9.0]
    )
    assert run(reports.price_heatmap, listings) == [
        ("a", 2.0, 0.0, 4.0),
        ("b", 0.0, 0.0, 0.0),
    ]


def test_drift_uses_latest_observation_per_product_and_week(run):
    feed = [
        update(1, "A", "01-06", rating=1.0),
        update(2, "A", "01-12 23:59", rating=3.0),
        update(3, "B", "01-07", rating=5.0),
        update(4, "C", "01-13", rating=None),
    ]
    drift = run(
        updates.update_drift, tools(rating=[1.0, 2.0, 3.0, 4.0]), listing_updates=feed
    )
    assert [row for row in drift if row[1] == "rating"] == [
        (date(2025, 1, 6), "rating", 2, 0, 0.5),
        (date(2025, 1, 13), "rating", 0, 1, None),
    ]


def test_configured_rules_pass_exactly_at_their_tolerance(run):
    def make_rule(
        rule_id: int, suite: str, expectation: str, column: str, **options
    ) -> dict:
        return {
            "rule_id": rule_id,
            "suite": suite,
            "expectation": expectation,
            "column_name": column,
        } | options

    rules = [
        make_rule(1, "lenient", "between", "rating", max_value=5.0, mostly=0.5),
        make_rule(2, "lenient", "exists", "website"),
        make_rule(3, "strict", "between", "rating", min_value=5.0, max_value=5.0),
        make_rule(4, "strict", "in_set", "free_plan", value_set=["true", None]),
        make_rule(5, "strict", "unique", "category"),
        make_rule(6, "strict", "between", "tool_name"),
    ]
    assert run(
        quality.configured_rule_check,
        tools(rating=[5.0, 5.1, math.nan]),
        quality_rules=rules,
    ) == [
        (1, "lenient", True, 1, 1, True),
        (2, "lenient", True, None, None, True),
        (3, "strict", False, 1, 1, False),
        (4, "strict", True, 0, 0, False),
        (5, "strict", False, 0, 3, False),
        (6, "strict", False, None, None, False),
    ]


def test_profile_counts_code_points_and_treats_signed_zeros_as_equal(run):
    profile = run(
        quality.column_profile,
        tools(starting=[0.0, -0.0, math.nan, 7.0], category=["", "🚀🚀", "", None]),
    )
    assert ("starting_price_usd", 4, 1, 2, 2, 0.0, 7.0, None) in profile
    assert ("category", 4, 1, 2, 2, None, None, 2) in profile
    assert ("website", 4, 4, 0, 0, None, None, None) in profile


def test_rules_allow_boundary_values_and_flag_all_duplicates(run):
    listings = [
        make_listing(
            1, "A", rating=5.0, starting=0.0, highest=10_000.0, plans=1, vertical=None
        ),
        make_listing(2, "A", rating=-0.1, highest=10_000.01, vertical="ai"),
    ]
    assert run(quality.rule_violations, listings) == [
        (1, "tool_name", "repeated", "A"),
        (2, "highest_plan_price_usd", "too_high", "A"),
        (2, "rating", "too_low", "A"),
        (2, "tool_name", "repeated", "A"),
        (2, "vertical", "not_in_set", "A"),
    ]


def test_audit_ignores_values_in_dropped_duplicates(run):
    listings = tools(
        category=["a", "a", "b", None],
        highest=[9.0, None, None, None],
        rating=[None, 1.0, 1.0, 1.0],
    )
    duplicate = make_listing(9, "t2", category="b", starting=None)
    assert run(cleaning.cleaning_audit, [*listings, duplicate]) == [
        (5, 4, 1, 0, 3, 1, 1, 2, 0)
    ]


def test_missing_value_is_recoverable_from_first_non_null_duplicate(run):
    duplicates = [
        make_listing(7, "t0", rating=None),
        make_listing(8, "t0", rating=2.0),
        make_listing(9, "t0", rating=3.0),
    ]
    assert run(cleaning.recoverable_gaps, tools(rating=[None, 4.0]) + duplicates) == [
        (0, "t0", "rating", 4.0, 8, 2.0)
    ]


TOOLS_WITH_WEBSITES = tools(
    website=[
        " HTTPS://www.A.example/x",
        "a.example:80",
        "http://a.example?q",
        "b.example",
        "nodot",
        None,
    ]
)


def test_delay_of_exactly_two_days_is_not_late(run):
    feed = [update(1, "A", "01-01", "01-03")] * 2
    feed += [update(2, "A", "01-01", "01-03 01:00"), update(3, "A", None, "01-03")]
    assert run(updates.feed_delays, listing_updates=feed) == [
        (date(2025, 1, 3), 3, 1, 1, 1, 48.5, 49.0)
    ]


def test_stale_fields_counts_changed_populated_and_nulled_values(run):
    feed = [
        update(index, f"t{index}", "01-01", rating=rating)
        for index, rating in enumerate([2.0, 2.0, None, 1.0])
    ]
    listings = tools(rating=[1.0, None, 1.0, 1.0, 1.0])
    assert ("rating", 4, 1, 1, 1) in run(
        updates.stale_fields, listings, listing_updates=feed
    )


def test_doubling_and_halving_cancel_in_the_price_index(run):
    observations = [
        ("t0", "01-01", 99.0),
        ("t0", "01-31", 20.0),
        ("t1", "01-05", 5.0),
        ("new", "01-05", 1.0),
    ]
    observations += [("t0", "02-01", 30.0), ("t1", "02-01", 0.0)]
    feed = [
        update(index, name, day, starting=price)
        for index, (name, day, price) in enumerate(observations)
    ]
    assert run(
        updates.monthly_price_changes,
        tools(starting=[10.0, 10.0]),
        listing_updates=feed,
    ) == [
        (date(2025, 1, 1), "Business", 2, 1, 1, 1.0),
        (date(2025, 2, 1), "Business", 1, 1, 0, 1.5),
    ]


def test_golden_record_prefers_valid_price_and_falls_back_to_out_of_range_price(run):
    listings = [
        make_listing(1, "Lone", starting=12_000.0, highest=12_000.0),
        make_listing(2, "Dear", highest=12_000.0, website="dear.example"),
        make_listing(3, "Dear", highest=None, website="dear.example"),
        make_listing(4, "Mistyped", highest=120.0, website="mistyped.example"),
        make_listing(5, "Mistyped", highest=12_000.0, website="mistyped.example"),
    ]
    prices = [
        (row[1], *row[5:7]) for row in run(golden.golden_product_records, listings)
    ]
    assert prices == [
        ("Lone", 12_000.0, 12_000.0),
        ("Dear", 10.0, 12_000.0),
        ("Mistyped", 10.0, 120.0),
    ]
