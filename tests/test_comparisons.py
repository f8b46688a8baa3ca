"""Test statistical comparisons against pandas, least squares and hand-calculated values."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.support import sorted_rows, update, write_tables
from toolscape.operators.comparisons import (
    credibility_weighted_means,
    rank_correlation,
    stratified_mean_difference,
    survival_curve,
)
from toolscape.plans.updates import price_lifetimes
from toolscape.sources.tables import create_small_table


def test_rank_correlation_matches_pandas(either):
    rng = random.Random(0)
    points = [(x, float(x + rng.randrange(9))) for x in rng.choices(range(6), k=80)] + [
        (10**9, -1.0),
        (None, 2.0),
    ]
    rows = (
        [("tied", *point) for point in points]
        + [("flat", x, 4.1) for x in range(5)]
        + [("lone", 1, 1.0)]
    )
    actual = rank_correlation(
        create_small_table(
            either, [*rows, (None, 1, 1.0)], "g string, x int, y double"
        ),
        ["g"],
        "x",
        "y",
    )
    expected = pd.DataFrame(points).dropna().rank().corr().iloc[0, 1]
    assert sorted_rows(actual) == [
        ("flat", 5, None),
        ("lone", 1, None),
        ("tied", 81, pytest.approx(expected)),
    ]


def test_stratification_reverses_confounded_mean_difference(spark):
    values_by_group = {
        ("loved", True): [4.7, 4.8, 4.9, 4.8],
        ("loved", False): [5.0],
        ("dull", True): [3.0],
        ("dull", False): [3.1, 3.2, 3.0],
        ("one-sided", True): [4.0],
    }
    rows = [
        (stratum, flag, value)
        for (stratum, flag), values in values_by_group.items()
        for value in values
    ]
    df = create_small_table(
        spark,
        [*rows, ("dull", None, 1.0), ("dull", True, None)],
        "s string, f boolean, v double",
    )
    actual = stratified_mean_difference(df, [], "s", "f", "v").first()
    design_matrix = [
        [flag, stratum == "loved", stratum == "dull", 1] for stratum, flag, _ in rows
    ]
    expected_effect = np.linalg.lstsq(
        np.array(design_matrix, float), [value for *_, value in rows]
    )[0][0]
    assert (actual.row_count, actual.strata_compared) == (10, 2)
    assert actual.like_for_like_gap == pytest.approx(expected_effect)
    assert actual.like_for_like_gap < 0 < actual.raw_gap
    assert actual.standard_error == pytest.approx(np.sqrt(0.04 / 5 / (0.8 + 0.75)))


def test_credibility_weighting_reduces_mean_squared_error(spark):
    rng = random.Random(0)
    true_means = [rng.gauss(4, 0.2) for _ in range(200)]
    rows = [
        (group, rng.gauss(mean, 0.5))
        for group, mean in enumerate(true_means)
        for _ in range(rng.choice([1, 2, 30]))
    ]
    actual = (
        credibility_weighted_means(
            create_small_table(spark, rows, "g int, v double"), ["g"], "v"
        )
        .toPandas()
        .sort_values("g")
    )
    assert np.mean((actual.credible_mean - true_means) ** 2) < 0.5 * np.mean(
        (actual.mean_value - true_means) ** 2
    )
    assert actual.sort_values("value_count").credibility.is_monotonic_increasing


def test_identical_groups_shrink_to_global_mean(spark):
    df = create_small_table(spark, [(n % 3, 4.1) for n in range(20)], "g int, v double")
    actual = credibility_weighted_means(df, ["g"], "v").select(
        "credibility", "credible_mean"
    )
    assert sorted_rows(actual) == [(0.0, pytest.approx(4.1))] * 3


def test_survival_curve_handles_right_censoring(spark):
    durations_df = create_small_table(
        spark,
        [(1, True), (1, False), (2, False), (3, True), (5, True)],
        "age int, ended boolean",
    )
    expected = [(1, 5, 1, 80), (2, 3, 0, 80), (3, 2, 1, 40), (5, 1, 1, 0)]
    assert sorted_rows(survival_curve(durations_df, [], "age", "ended")) == [
        pytest.approx(step) for step in expected
    ]


def test_price_lifetimes_exclude_prices_observed_once(spark, tmp_path):
    updates = [
        update(1, "Repriced", "01-01"),
        update(2, "Repriced", "01-02", starting=None),
        update(3, "Repriced", "01-04", starting=15.0),
        update(4, "Steady", "01-01"),
        update(5, "Steady", "01-11"),
        update(6, "Seen once", "01-01"),
    ]
    curve_df = price_lifetimes(spark, write_tables(tmp_path, listing_updates=updates))
    assert sorted_rows(curve_df) == [
        ("Budget", 3, 2, 1, pytest.approx(50)),
        ("Budget", 10, 1, 0, pytest.approx(50)),
    ]
