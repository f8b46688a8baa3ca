"""Test models against single-machine reference solutions or by their accuracy on held-out tools."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force, odd_tables
from tests.support import (
    assert_same_rows,
    make_listing,
    sorted_rows,
    sample_dir,
    write_tables,
)
from toolscape.catalog import HIGHEST_PRICE, STARTING_PRICE, VERTICALS
from toolscape.models.category_fill import learned_category_fill
from toolscape.models.free_plan import free_plan_probability
from toolscape.models.number_fill import learned_price_fill, learned_rating_fill
from toolscape.models.segments import market_segments
from toolscape.models.trends import price_drivers, robust_rating_trend
from toolscape.plans.steps import filled_tools

IMPUTATION_TARGETS = {
    learned_price_fill: HIGHEST_PRICE,
    learned_rating_fill: "rating",
    learned_category_fill: "category",
}


def to_pandas_by_listing(df) -> pd.DataFrame:
    return df.toPandas().set_index("listing_id", verify_integrity=True).sort_index()


def test_robust_regression_minimizes_huber_loss(spark, data_dir):
    tools = brute_force.tools(data_dir).dropna(subset=["rating", "features_count"])
    fits = robust_rating_trend(spark, data_dir).collect()
    assert {fit.vertical for fit in fits} == set(VERTICALS)
    for fit in fits:
        rows = tools[tools.vertical == fit.vertical]
        residual = rows.rating - fit.intercept - fit.slope * rows.features_count
        clipped_residual = residual.clip(-0.25, 0.25)
        assert (fit.tool_count, fit.mean_loss) == (
            len(rows),
            pytest.approx(
                (clipped_residual * (residual - clipped_residual / 2)).mean()
            ),
        )
        # Huber loss is convex, so a zero gradient implies a global minimum.
        assert [
            clipped_residual.mean(),
            (clipped_residual * rows.features_count).mean(),
        ] == pytest.approx([0, 0], abs=1e-7)


def test_robust_regression_handles_small_groups(spark, tmp_path):
    points = [("AI", 7, y) for y in (1.0, 4.0, 9.0)] + [
        ("Business", 0, 1.0),
        ("Business", 2, 9.0),
        ("Crypto", 3, 4.0),
    ]
    rows = [
        make_listing(n, str(n), vertical=vertical, features=x, rating=y)
        for n, (vertical, x, y) in enumerate(points)
    ]
    assert [
        row[2:]
        for row in sorted_rows(
            robust_rating_trend(spark, write_tables(tmp_path, listings=rows))
        )
    ] == [
        pytest.approx((0, 4, 0.25 * 7.75 / 3)),
        pytest.approx((4, 1, 0)),
        pytest.approx((0, 4, 0)),
    ]


def test_price_drivers_match_numpy(spark, data_dir):
    feature_columns = ["plan_count", "features_count", "rating", "free_plan"]
    tools = brute_force.tools(data_dir).dropna(subset=feature_columns)
    tools = tools[tools[HIGHEST_PRICE].between(0, 10_000) & tools.rating.between(0, 5)]
    fits = price_drivers(spark, data_dir).collect()
    assert len(fits) == 3
    for vertical, tool_count, *fit_stats in fits:
        rows = tools[tools.vertical == vertical]
        design_matrix = np.c_[np.ones(len(rows)), rows[feature_columns].to_numpy(float)]
        target = np.log1p(rows[HIGHEST_PRICE])
        coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, target)
        r_squared = 1 - np.var(target - design_matrix @ coefficients) / np.var(target)
        assert tool_count == len(rows)
        assert fit_stats == (
            pytest.approx([*coefficients, r_squared], rel=1e-8)
            if rank == design_matrix.shape[1]
            else [None] * 6
        )


def test_price_drivers_handle_degenerate_inputs(spark, tmp_path):
    degenerate_cases = {
        "AI": lambda n: {"features": 2 * n + 1},
        "Business": lambda n: {"free": True},
        "Crypto": lambda n: {"highest": 0.0},
    }
    rows = [
        make_listing(
            10 * case_index + n,
            f"{vertical}{n}",
            vertical=vertical,
            **base_attrs | make_overrides(n),
        )
        for case_index, (vertical, make_overrides) in enumerate(
            degenerate_cases.items()
        )
        for n in range(9)
        for base_attrs in [
            {
                "plans": n,
                "features": n * n,
                "rating": n % 4,
                "free": n % 3 == 0,
                "highest": 7.0 * n,
            }
        ]
    ]
    assert [
        row[2:]
        for row in sorted_rows(
            price_drivers(spark, write_tables(tmp_path, listings=rows))
        )
    ] == [
        (None,) * 6,
        (None,) * 6,
        (0, 0, 0, 0, 0, None),
    ]


def test_free_plan_probabilities_match_newtons_method(spark, data_dir, tmp_path):
    tools = brute_force.tools(data_dir)
    counts = tools[["plan_count", "features_count"]].fillna(0)
    vertical_dummies = [tools.vertical == "AI", tools.vertical == "Crypto"]
    features = np.column_stack(
        [
            np.ones(len(tools)),
            counts.plan_count,
            np.log1p(counts.features_count.clip(0)),
            *vertical_dummies,
        ]
    )
    train_features = features[tools.free_plan.notna()]
    labels = tools.free_plan.dropna().to_numpy(float)
    l2_penalty = np.diag([0.0, 1, 1, 1, 1])
    weights = np.zeros(5)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-train_features @ weights))
        hessian = (
            train_features.T * probabilities * (1 - probabilities) @ train_features
            + l2_penalty
        )
        weights -= np.linalg.solve(
            hessian, train_features.T @ (probabilities - labels) + l2_penalty @ weights
        )
    actual = to_pandas_by_listing(free_plan_probability(spark, data_dir, tmp_path))
    np.testing.assert_allclose(
        actual.probability, 1 / (1 + np.exp(-features @ weights)), rtol=1e-8
    )
    np.testing.assert_allclose(
        pd.read_parquet(tmp_path / "free_plan_weights.parquet").weight,
        weights,
        atol=1e-8,
    )


def test_segments_are_compact_and_stable(spark, data_dir, tmp_path):
    tools = to_pandas_by_listing(filled_tools(spark, data_dir))
    log_features = np.log1p(
        tools[[STARTING_PRICE, HIGHEST_PRICE, "features_count"]].clip(lower=0)
    )
    points = pd.concat(
        [tools.plan_count, tools.rating.clip(0, 5), log_features], axis=1
    )
    points = (points - points.mean()) / points.std(ddof=0)
    actual = to_pandas_by_listing(market_segments(spark, data_dir, tmp_path))
    centroids = points.groupby(actual.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        actual.distance,
        distances[np.arange(len(actual)), actual.segment - 1],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) + 1 == actual.segment).mean() >= 0.98
    assert (actual.distance**2).sum() <= 0.6 * (points.to_numpy() ** 2).sum()
    published = pd.read_parquet(tmp_path / "segments.parquet").set_index("segment")
    np.testing.assert_allclose(
        published, np.c_[actual.groupby("segment").size(), centroids], atol=1e-9
    )


@pytest.mark.parametrize("distinct", [1, 4, 7])
def test_segment_count_equals_distinct_point_count_up_to_k(spark, tmp_path, distinct):
    rows = [make_listing(n, str(n), plans=n if n < distinct else 0) for n in range(300)]
    actual = to_pandas_by_listing(
        market_segments(spark, write_tables(tmp_path, listings=rows))
    )
    assert (len(actual), set(actual.segment)) == (
        300,
        set(range(1, min(distinct, 6) + 1)),
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_price_imputation_beats_category_median_baseline(spark, scale):
    tools = brute_force.tools(sample_dir(scale))
    predictions = to_pandas_by_listing(learned_price_fill(spark, sample_dir(scale)))
    train = tools[predictions.split == "train"]
    test = tools[predictions.split == "test"]
    baseline = test.category.map(
        train.groupby("category")[HIGHEST_PRICE].median()
    ).fillna(train[HIGHEST_PRICE].median())
    true_log_prices = np.log1p(test[HIGHEST_PRICE])
    model_mae, baseline_mae = (
        (np.log1p(prices) - true_log_prices).abs().mean()
        for prices in (predictions.predicted_price, baseline)
    )
    assert model_mae <= 0.9 * baseline_mae
    assert predictions.predicted_price.between(0, 10_000).all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_rating_imputation_beats_median_baseline(spark, scale):
    tools = brute_force.tools(sample_dir(scale))
    predictions = to_pandas_by_listing(learned_rating_fill(spark, sample_dir(scale)))
    train = tools.rating[predictions.split == "train"]
    test = tools.rating[predictions.split == "test"]
    assert (predictions.predicted_rating - test).abs().mean() <= 0.92 * (
        train.median() - test
    ).abs().mean()
    assert predictions.predicted_rating.between(0, 5).all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_category_imputation_meets_accuracy_threshold(spark, scale):
    tools = brute_force.tools(sample_dir(scale))
    predictions = to_pandas_by_listing(learned_category_fill(spark, sample_dir(scale)))
    assert (predictions.predicted_category == tools.category)[
        predictions.split == "test"
    ].mean() >= 0.25
    assert predictions.predicted_category.isin(
        tools.category[predictions.split == "train"]
    ).all()


@pytest.mark.parametrize(("query", "column"), IMPUTATION_TARGETS.items())
def test_imputation_preserves_known_values_without_label_leakage(
    spark, odd_dir, tmp_path, query, column
):
    result_df = query(spark, odd_dir)
    predictions = to_pandas_by_listing(result_df).set_axis(
        ["split", "predicted", "filled"], axis=1
    )
    assert predictions.predicted.notna().all()
    assert list(predictions.filled) == list(
        brute_force.tools(odd_dir)[column].fillna(predictions.predicted)
    )
    held_out_ids = set(predictions.index[predictions.split == "test"])
    assert {listing_id % 5 for listing_id in held_out_ids} == {0}
    label_override = {column: "other" if column == "category" else 1.0}
    relabelled = [
        row | label_override if row["listing_id"] in held_out_ids else row
        for row in odd_tables.listings()
    ]
    rerun_df = query(spark, write_tables(tmp_path, listings=relabelled))
    assert_same_rows(
        rerun_df.select(result_df.columns[:3]), result_df.select(result_df.columns[:3])
    )


@pytest.mark.parametrize("query", [*IMPUTATION_TARGETS, free_plan_probability])
def test_prediction_is_null_without_training_data(spark, tmp_path, query):
    (row,) = query(
        spark, write_tables(tmp_path, listings=[make_listing(5, "Held out")])
    ).collect()
    assert row[2] is None


@pytest.mark.parametrize(
    ("query", "value"), list(zip(IMPUTATION_TARGETS, (50, 4.5, "crm")))
)
def test_imputation_handles_single_training_row(spark, tmp_path, query, value):
    (row,) = query(
        spark, write_tables(tmp_path, listings=[make_listing(1, None)])
    ).collect()
    assert row[2] == pytest.approx(value)


@pytest.mark.parametrize(
    "query",
    [
        *IMPUTATION_TARGETS,
        free_plan_probability,
        market_segments,
        price_drivers,
        robust_rating_trend,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [robust_rating_trend, free_plan_probability, market_segments]
)
def test_non_convergence_raises(spark, monkeypatch, query):
    monkeypatch.setattr("toolscape.operators.regression._MAX_PASSES", 1)
    monkeypatch.setattr("toolscape.operators.clustering._MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        query(spark, sample_dir("sf0.001"))
