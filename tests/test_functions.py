from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests import brute_force
from tests.support import at
from toolscape.functions import binning, dates, numeric, text
from toolscape.functions.aggregates import correlation
from toolscape.plans.marts import pricing_tier
from toolscape.sources.tables import create_small_table


def evaluate(spark, dtype, values, expr_fn) -> list:
    df = create_small_table(spark, [(value,) for value in values], f"x {dtype}")
    return [row[0] for row in df.select(expr_fn(col("x"))).collect()]


def assert_maps(spark, dtype, expr_fn, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, dtype, cases, expr_fn))) == cases


def test_rounding_matches_numpy_on_ties(spark):
    values = 3.5 + np.arange(3000) * 0.0005
    rounded = evaluate(
        spark, "double", values.tolist(), lambda x: numeric.round_half_even(x, 3)
    )
    assert rounded == np.round(values, 3).tolist()


def test_round_statistic_ignores_floating_point_error_on_ties(spark):
    near_ties = [4.3125 - 1e-14, 4.3125, 4.3125 + 1e-14, 4.31251]
    assert evaluate(
        spark, "double", near_ties, lambda x: numeric.round_statistic(x, 3)
    ) == [4.312, 4.312, 4.312, 4.313]


def test_pricing_tier_upper_bounds_are_inclusive(spark):
    tiers = {
        None: "Free",
        -5.0: "Free",
        0.0: "Free",
        20.0: "Budget",
        20.01: "Mid-Market",
        100.0: "Mid-Market",
    }
    assert_maps(spark, "double", pricing_tier, tiers | {100.01: "Premium"})


@pytest.mark.parametrize(
    ("edges", "tiers"),
    [
        ((1, 2, 3, 4), ["Low", "Low", "Mid", "High", None]),
        ((1, 1, 3, 4), ["Mid"] * 5),
        ((1, 2, 2, 4), ["Mid"] * 5),
        ((1, 2, 4, 4), ["Mid"] * 5),
    ],
)
def test_quantile_tiers_fall_back_on_duplicate_edges(spark, edges, tiers):
    def assign_tier(value):
        return binning.quantile_tier(
            value, [lit(edge) for edge in edges], ("Low", "Mid", "High")
        )

    assert evaluate(spark, "bigint", [0, 2, 3, 9, None], assign_tier) == tiers


def test_equal_width_bins_are_right_open_except_last(spark):
    bins = {
        -0.01: 0,
        0.0: 1,
        4.999999: 1,
        5.0: 2,
        195.0: 40,
        200.0: 40,
        200.01: None,
        None: None,
    }
    assert_maps(spark, "double", lambda x: binning.equal_width_bin(x, 0, 200, 40), bins)


def test_price_features_handle_edge_cases(spark):
    assert_maps(
        spark,
        "double",
        lambda x: numeric.clipped_spread(x, lit(10.0)),
        {25.0: 15.0, 5.0: 0.0, None: None},
    )
    ratios = {31: 0.3226, 0: 0.0, -1: 0.0, None: 0.0}
    assert_maps(spark, "bigint", lambda x: numeric.safe_ratio(lit(10.0), x, 4), ratios)
    assert_maps(spark, "double", numeric.log_price, {0.0: 0.0, -1.0: None, -20.0: None})
    assert_maps(
        spark,
        "boolean",
        lambda x: numeric.freemium_flag(x, lit(5)),
        {True: True, False: False, None: False},
    )


def test_magnitude_is_non_decreasing(spark):
    values = [-1e308, -5.0, -1e-300, 0.0, 1e-300, 4.4, 4.41, 1e308]
    buckets = evaluate(spark, "double", values, lambda x: numeric.magnitude(x, 700))
    assert buckets == sorted(buckets)
    assert buckets[-1] - buckets[0] < 1_000_000


def test_correlation_is_null_for_constant_or_small_groups(spark):
    groups = {
        "constant": [(1, 0.1), (2, 0.1), (3, 0.1), (None, 7.0)],
        "linear": [(1, 2.0), (2, 4.0), (3, 6.0), (9, None)],
        "two": [(1, 1.0), (2, 5.0), (3, None)],
    }
    df = create_small_table(
        spark,
        [(name, *pair) for name in groups for pair in groups[name]],
        "g string, x int, y double",
    )
    actual = dict(df.groupBy("g").agg(correlation("x", "y")).collect())
    assert actual == {"constant": None, "linear": pytest.approx(1), "two": None}


def test_periods_use_utc_regardless_of_session_timezone(distributed):
    timestamps = [at("03-31 23:59"), at("04-01 00:00"), None]
    assert evaluate(distributed, "timestamp", timestamps, dates.utc_month) == [
        date(2025, 3, 1),
        date(2025, 4, 1),
        None,
    ]
    assert evaluate(distributed, "timestamp", [at("03-31 00:00")], dates.utc_week) == [
        date(2025, 3, 31)
    ]


def test_name_keys_match_python_reference(spark):
    names = [
        None,
        "",
        " \t",
        "A\u00a0 b ",
        "Ｗｉｄｅ™",
        "Cafe\u0301",
        "\u0130leri",
        "STRAẞE",
        "ΟΔΟΣ",
        "a\u2028b",
        "🚀",
    ]
    assert_maps(
        spark,
        "string",
        text.name_key,
        {name: brute_force.name_key(name) for name in names},
    )


def test_website_keys_and_hosts(spark):
    hosts = dict.fromkeys([None, "junk", "x/y.z", "https://?.x", "www.local"]) | {
        " HTTPS://WWW.A.example/x//?q#f ": "a.example",
        "www.www.a.test": "www.a.test",
        "http://a.test:80/": "a.test",
    }
    assert_maps(spark, "string", text.website_host, hosts)
    assert_maps(
        spark,
        "string",
        text.website_key,
        {url: brute_force.website_key(url) for url in hosts},
    )
