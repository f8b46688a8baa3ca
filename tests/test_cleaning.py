"""Test cleaning and marts on small inputs against hand-calculated expected values."""

import pytest

from tests.support import make_listing, sorted_rows, table, write_tables
from toolscape.catalog import COLUMNS, HIGHEST_PRICE
from toolscape.plans.cleaning import (
    FEATURES,
    FrozenCleaning,
    clean_catalog,
    clean_listings,
    fill_missing_values,
    order_total_tiers,
    tiers_within_category,
)
from toolscape.plans.marts import category_mart, features_mart, pricing_mart

THREE_TOOLS = [
    make_listing(1, "A", starting=0.0, highest=18.0, rating=4.7, features=32),
    make_listing(2, "B", starting=5.0, highest=None, rating=float("nan"), features=20),
    make_listing(
        3, "C", free=False, starting=10.0, highest=25.0, rating=4.4, features=31
    ),
]


def test_deduplicates_before_computing_medians(spark):
    clean_df = clean_listings(
        table(
            spark,
            "listings",
            [make_listing(9, "A", highest=900.0, rating=1.0), *THREE_TOOLS],
        )
    )
    assert clean_df.columns == ["listing_id", *COLUMNS, *FEATURES]
    assert sorted_rows(
        clean_df.select("tool_name", HIGHEST_PRICE, "rating", *FEATURES[:-1])
    ) == [
        ("A", 18.0, 4.7, 18.0, 0.0, False, "High", "High"),
        ("B", 21.5, pytest.approx(4.55), 16.5, 0.25, True, "Mid", "Low"),
        ("C", 25.0, 4.4, 15.0, 0.3226, False, "Low", "Mid"),
    ]


def test_prices_fall_back_from_category_to_overall_median(spark):
    prices = [
        ("a", 10.0),
        ("a", None),
        ("b", None),
        (None, 90.0),
        (None, None),
        ("c", 20.0),
    ]
    rows = [
        make_listing(n, str(n), category=category, highest=price)
        for n, (category, price) in enumerate(prices)
    ]
    imputed_df = fill_missing_values(table(spark, "listings", rows)).select(
        "listing_id", HIGHEST_PRICE
    )
    assert [price for _, price in sorted_rows(imputed_df)] == [
        10.0,
        10.0,
        20.0,
        90.0,
        20.0,
        20.0,
    ]


def test_frozen_statistics_clean_new_rows_independently(spark, tmp_path):
    FrozenCleaning.save(table(spark, "listings", THREE_TOOLS), tmp_path / "frozen")
    new_rows = [
        make_listing(7, "X", category="new", highest=None, rating=None, features=999),
        make_listing(8, "X", rating=0.5),
    ]
    clean_df = FrozenCleaning.load(spark, tmp_path / "frozen").clean(
        table(spark, "listings", new_rows)
    )
    assert sorted_rows(
        clean_df.select(
            "listing_id", HIGHEST_PRICE, "rating", "rating_tier", "features_tier"
        )
    ) == [
        (7, 21.5, pytest.approx(4.55), "Mid", "High"),
        (8, 50.0, 0.5, "Low", "Low"),
    ]


@pytest.fixture(scope="module")
def five_tools(spark):
    rows = [
        ("A", "pm", "Business", True, 0.0, 18.0, 4, 4.7, 32),
        ("B", "pm", "Business", True, 5.0, 12.0, 4, 4.7, 47),
        ("C", "payments", "Business", False, 0.0, 99.0, 3, 4.5, 15),
        ("D", "payments", "Business", False, 50.0, 200.0, 2, 4.2, 12),
        ("E", "chat", "AI", False, 20.0, 120.0, 2, 4.8, 20),
    ]
    listings = (dict(zip(COLUMNS, row), listing_id=n) for n, row in enumerate(rows))
    return clean_listings(table(spark, "listings", listings))


def test_category_mart(five_tools):
    assert sorted_rows(category_mart(five_tools)) == [
        ("chat", 1, 0.0, 4.8, 20.0, 120.0, 20.0, 2.0, 0.0, "AI", 3),
        ("payments", 2, 0.0, 4.35, 25.0, 149.5, 13.5, 2.5, 0.0, "Business", 1),
        ("pm", 2, 100.0, 4.7, 2.5, 15.0, 39.5, 4.0, 50.0, "Business", 2),
    ]


def test_pricing_mart(five_tools):
    assert sorted_rows(pricing_mart(five_tools)) == [
        ("AI", "Budget", 1, 4.8, 20.0, 20.0, 100.0, 1),
        ("Business", "Budget", 1, 4.7, 47.0, 5.0, 25.0, 3),
        ("Business", "Free", 2, 4.6, 23.5, 0.0, 50.0, 2),
        ("Business", "Mid-Market", 1, 4.2, 12.0, 50.0, 25.0, 4),
    ]


def test_features_mart(five_tools):
    assert sorted_rows(features_mart(five_tools)) == [
        ("chat", 1, 20.0, 20.0, 20, 4.8, None, None, 2),
        ("payments", 2, 13.5, 13.5, 15, 4.35, 0.212, None, 3),
        ("pm", 2, 39.5, 39.5, 47, 4.7, 0.0, None, 1),
    ]


def test_features_mart_computes_correlation_for_three_or_more_tools(spark):
    rows = [
        make_listing(n, str(n), features=n, rating=rating)
        for n, rating in [(1, 1.0), (2, 3.0), (3, 2.0)]
    ]
    assert sorted_rows(features_mart(table(spark, "listings", rows))) == [
        ("crm", 3, 2.0, 2.0, 3, 2.0, 1.0, 0.5, 1)
    ]


@pytest.mark.parametrize("size", [1501, 2901, 3001])
def test_equal_percentile_cutoffs_at_integer_rank_put_all_rows_in_mid_tier(
    spark, tmp_path, size
):
    n_tied = (size - 1) * 67 // 100
    values = [1.0] + [4.0] * n_tied + [5.0] * (size - 1 - n_tied)
    listings = [make_listing(n, str(n), rating=value) for n, value in enumerate(values)]
    orders = [
        {"o_orderkey": n, "o_totalprice": value} for n, value in enumerate(values)
    ]
    data_dir = write_tables(tmp_path, listings=listings, orders=orders)
    tier_columns = {
        clean_catalog: "rating_tier",
        tiers_within_category: "rating_tier",
        order_total_tiers: "total_tier",
    }
    for query, tier_column in tier_columns.items():
        assert sorted_rows(query(spark, data_dir).groupBy(tier_column).count()) == [
            ("Mid", size)
        ]
