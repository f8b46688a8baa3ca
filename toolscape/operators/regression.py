"""Regressions that MLlib lacks, or does not solve to full precision or for several groups at once.

Spark reduces the rows to a few aggregates, and only those are collected and solved on the driver. For
grouped fits the caller lists the groups, which bounds the amount of data collected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    covar_pop,
    expr,
    lit,
    signum,
    when,
)

from toolscape.functions.aggregates import varies
from toolscape.operators.columns import drop_null_rows
from toolscape.operators.grouping import summarise
from toolscape.sources.scratch import materialize
from toolscape.sources.tables import create_small_table

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11

# Multipliers for the outliers' weight in the Hessian: 1 is iteratively reweighted least squares, which always
# reduces the loss, and 0 is Newton's method, which converges in one step near the optimum.
_DAMPING_FACTORS = (1, 0.5, 0.25, 0.1, 0.01, 1e-3, 1e-5, 0)
_LOSS_TOLERANCE = 1e-13
_STEP_TOLERANCE = 1e-7
_MAX_PASSES = 200


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit. Everything but ``row_count`` is ``None`` if the solution is not unique."""

    row_count: int
    intercept: float | None
    coefficients: Sequence[float | None]
    r_squared: float | None


@dataclass(frozen=True)
class HuberFit:
    """A linear fit that minimises the mean Huber loss."""

    row_count: int
    slope: float
    intercept: float
    mean_loss: float


def fit_least_squares(
    df: DataFrame, by: str, groups: Sequence[str], features: Sequence[str], target: str
) -> dict[str, LinearFit]:
    """Regress ``target`` on ``features`` and an intercept per group in a single pass, skipping rows with nulls."""
    columns = [col(name).cast("double") for name in (*features, target)]
    moments_df = summarise(
        drop_null_rows(df, *features, target).filter(col(by).isin(*groups)),
        [by],
        row_count=F.count("*"),
        varying=array(*map(varies, columns)),
        means=array(*map(avg, columns)),
        covariances=array(
            *(covar_pop(x, y) for x, y in combinations_with_replacement(columns, 2))
        ),
    )
    return {row[by]: _solve_normal_equations(row) for row in moments_df.collect()}


def _solve_normal_equations(moments: Row) -> LinearFit:
    size = len(moments.means)
    degenerate_fit = LinearFit(moments.row_count, None, [None] * (size - 1), None)
    if not all(moments.varying[:-1]):
        return degenerate_fit
    covariance = _to_symmetric_matrix(moments.covariances, size)
    scale = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return degenerate_fit
    coefficients = np.linalg.solve(correlation, covariance[:-1, -1] / scale) / scale
    intercept = moments.means[-1] - coefficients @ moments.means[:-1]
    r_squared = (
        float(coefficients @ covariance[:-1, -1] / covariance[-1, -1])
        if moments.varying[-1]
        else None
    )
    return LinearFit(
        moments.row_count, float(intercept), coefficients.tolist(), r_squared
    )


def _to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: str, l2_penalty: float
) -> list[float]:
    """Return the intercept and weights that minimise total log loss plus ``l2_penalty`` / 2 times the squared weights.

    Rows are pre-aggregated into label counts per feature vector, and Newton's method takes about six passes
    over those counts. The result is empty unless both classes are present.
    """
    counts_df = summarise(df, features, yes=count_if(label), no=count_if(~col(label)))
    counts_df = materialize(
        counts_df.select("yes", "no", array(lit(1.0), *features).alias("x"))
    )
    if not all(counts_df.agg(F.sum("yes"), F.sum("no")).first()):
        return []
    ridge = np.diag([0.0] + [l2_penalty] * len(features))
    weights = np.zeros(len(ridge))
    step = np.zeros(len(ridge))
    best_loss = np.inf
    for _ in range(_MAX_PASSES):
        candidate = weights + step
        loss, neg_gradient, hessian = _log_loss_and_derivatives(counts_df, candidate)
        loss += candidate @ ridge @ candidate / 2
        if loss <= best_loss * (1 + _LOSS_TOLERANCE):
            weights, best_loss = candidate, loss
            step = np.linalg.solve(
                _to_symmetric_matrix(hessian, len(ridge)) + ridge,
                neg_gradient - ridge @ weights,
            )
        else:
            step /= 2
        if np.abs(step).max() < _STEP_TOLERANCE:
            break
    else:
        raise RuntimeError(
            f"The logistic fit did not settle within {_MAX_PASSES} passes"
        )
    return (weights + step).tolist()


def _log_loss_and_derivatives(counts_df: DataFrame, weights: np.ndarray) -> Row:
    """Compute the log loss at ``weights``, its negative gradient, and the upper triangle of its Hessian."""
    indices = range(len(weights))
    logit_sql = " + ".join(f"x[{i}] * w[{i}]" for i in indices)
    neg_gradient = (f"sum((yes - n * chance) * x[{i}])" for i in indices)
    index_pairs = combinations_with_replacement(indices, 2)
    hessian = (
        f"sum(n * chance * (1 - chance) * x[{i}] * x[{j}])" for i, j in index_pairs
    )
    return (
        counts_df.withColumn("w", lit(weights))
        .selectExpr("*", "yes + no AS n", f"{logit_sql} AS score")
        .selectExpr("*", "1 / (1 + exp(-score)) AS chance")
        .selectExpr(
            "sum(n * log1p(exp(-abs(score))) + IF(score > 0, no, yes) * abs(score))",
            f"array({', '.join(neg_gradient)})",
            f"array({', '.join(hessian)})",
        )
        .first()
    )


def fit_huber_regression(
    df: DataFrame, by: str, groups: Sequence[str], x: str, y: str, threshold: float
) -> dict[str, HuberFit]:
    """Regress ``y`` on ``x`` per group using Huber loss, which switches from quadratic to linear at ``threshold``.

    Duplicate points are pre-aggregated into counts. Each pass then evaluates several damped Newton steps at once
    and keeps the best, converging in about five passes. The slope is 0 where ``x`` is constant.
    """
    input_df = df.filter(col(by).isin(*groups)).selectExpr(
        f"{by} AS name", f"double({x}) AS x", f"double({y}) AS y"
    )
    points_df = materialize(summarise(input_df, ["name", "x", "y"], n=F.count("*")))
    initial_fits_df = summarise(
        points_df,
        ["name"],
        centre=when(varies("x"), expr("sum(n * x) / sum(n)")).otherwise(F.min("x")),
        level=expr("sum(n * y) / sum(n)"),
        slope=lit(0.0),
    )
    best_fits: dict[str, Row] = {}
    candidates = initial_fits_df.collect()
    for _ in range(_MAX_PASSES):
        if not candidates:
            break
        best_candidates = _select_best_candidates(points_df, candidates, threshold)
        candidates = []
        for fit in best_candidates:
            previous_loss = (
                best_fits[fit.name].loss if fit.name in best_fits else np.inf
            )
            if fit.loss <= previous_loss * (1 + _LOSS_TOLERANCE):
                best_fits[fit.name] = fit
            if fit.loss < previous_loss * (1 - _LOSS_TOLERANCE):
                candidates += _generate_candidates(fit)
    if candidates:
        raise RuntimeError(f"The robust fit did not settle within {_MAX_PASSES} passes")
    return {
        name: HuberFit(
            fit.row_count, fit.slope, fit.level - fit.slope * fit.centre, fit.loss
        )
        for name, fit in best_fits.items()
    }


def _select_best_candidates(
    points_df: DataFrame, candidates: Sequence[tuple], threshold: float
) -> list[Row]:
    """Return each group's lowest-loss candidate, with the gradient and Hessian sums needed for the next step."""
    candidates_df = create_small_table(
        points_df.sparkSession,
        candidates,
        "name string, centre double, level double, slope double",
    )
    centred_x = col("x") - col("centre")
    residual = col("residual")
    count = col("n")
    is_inlier = F.abs(residual) <= threshold
    loss = when(is_inlier, residual * residual / 2).otherwise(
        threshold * (F.abs(residual) - threshold / 2)
    )
    clipped_residual = when(is_inlier, residual).otherwise(signum(residual) * threshold)

    def weighted_power_sums(weight, max_power: int):
        return array(
            *(
                F.sum(count * weight * centred_x**power)
                for power in range(max_power + 1)
            )
        )

    scored_df = (
        points_df.join(broadcast(candidates_df), "name")
        .withColumn("residual", col("y") - col("level") - col("slope") * centred_x)
        .groupBy(*candidates_df.columns)
        .agg(
            F.sum(count).alias("row_count"),
            (F.sum(count * loss) / F.sum(count)).alias("loss"),
            weighted_power_sums(clipped_residual, 1).alias("pull"),
            weighted_power_sums(is_inlier.cast("double"), 2).alias("inliers"),
            weighted_power_sums(
                when(is_inlier, 0.0).otherwise(threshold / F.abs(residual)), 2
            ).alias("outliers"),
        )
    )
    fits_by_loss_desc = sorted(scored_df.collect(), key=lambda fit: -fit.loss)
    return list({fit.name: fit for fit in fits_by_loss_desc}.values())


def _generate_candidates(fit: Row) -> set[tuple]:
    candidates = set()
    for damping in _DAMPING_FACTORS:
        sum_w, sum_wx, sum_wxx = np.add(fit.inliers, damping * np.array(fit.outliers))
        step = np.linalg.lstsq([[sum_w, sum_wx], [sum_wx, sum_wxx]], fit.pull)[0]
        candidates.add((fit.name, fit.centre, fit.level + step[0], fit.slope + step[1]))
    return candidates
