"""Mahalanobis distances from minimum covariance determinant (MCD) estimates (Rousseeuw and Van Driessen, 1999).

The MCD estimate is the mean and covariance of the most concentrated subset of a cohort's points. It is found
with concentration steps (C-steps): compute every point's distance, then refit on the closest points.
Each step runs as a distributed aggregation over all cohorts at once, so no cohort is ever collected.
Covariances are regularised by adding the identity matrix (Boudt et al., 2020), since a mostly constant feature
would otherwise make the determinant zero. Each feature therefore has a minimum standard deviation of one unit.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, least, lit, log1p, xxhash64

from toolscape.operators.joins import lookup_join
from toolscape.operators.ranking import top_per_group
from toolscape.sources.scratch import Stored, materialize, store

# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349
# Points are ordered using log-scale distance buckets (shells). These are the bucket counts per factor of e.
_ROUGH_SHELLS, _FINE_SHELLS = 6, 64
_SUBSET_STARTS = 12
_LOG_DET_TOLERANCE = 0.001
_REWEIGHTED_FRACTION = 0.975
_MODEL_KEYS = ["cohort", "start", "size"]


def fit_robust_estimates(
    points_df: DataFrame, dimension: int, support_fraction: float = 0.75
) -> Stored:
    """Fit an MCD estimate of ``x`` per ``cohort``, robust to an outlier fraction of up to ``1 - support_fraction``.

    Two coarse C-steps are run from the medians and from several small subsets, some of which are likely to be
    outlier-free. The best two candidates are iterated until the determinant stops decreasing, which is
    guaranteed because it is bounded below by 1. The one with the lower determinant is refitted on its inliers.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError("The support must be at least 0.5 and below 1")

    def run_c_step(models: Stored, shells_per_log: int) -> DataFrame:
        return _concentration_step(
            with_distance(points_df, models, dimension, "inner"),
            dimension,
            support_fraction,
            shells_per_log,
        )

    candidates_df = run_c_step(
        store(
            run_c_step(store(_initial_estimates(points_df, dimension)), _ROUGH_SHELLS)
        ),
        _ROUGH_SHELLS,
    )
    models = store(
        _select_best_models(candidates_df, 2).withColumn("settled", lit(False))
    )
    while not (unconverged_df := models.rows.filter("NOT settled")).isEmpty():
        models = store(
            models.rows.filter("settled").unionByName(
                run_c_step(models.narrowed(unconverged_df), _FINE_SHELLS)
            )
        )
    best_models = models.narrowed(_select_best_models(models.rows, 1))
    is_inlier = col("distance") <= chi_square_quantile(_REWEIGHTED_FRACTION, dimension)
    sums_df = (
        with_distance(points_df, best_models, dimension, "inner")
        .filter(is_inlier)
        .groupBy(*_MODEL_KEYS)
        .agg(*_moment_sums(dimension))
    )
    return store(
        _estimate_from_sums(
            sums_df, dimension, _consistency_factor(_REWEIGHTED_FRACTION, dimension)
        )
    )


def with_distance(
    points_df: DataFrame, estimates: Stored, dimension: int, how: str = "left"
) -> DataFrame:
    """Join points to their cohort's estimates and add the squared Mahalanobis ``distance``."""
    residuals: list[str] = []
    for row in range(dimension):
        substitution_sql = "".join(
            f" - factor[{row}][{column}] * {residual}"
            for column, residual in enumerate(residuals)
        )
        residuals.append(f"(x[{row}] - centre[{row}]{substitution_sql})")
    distance_sql = " + ".join(
        f"pow({residual}, 2) / factor[{row}][{row}]"
        for row, residual in enumerate(residuals)
    )
    return lookup_join(points_df, estimates, ["cohort"], how).withColumn(
        "distance", expr(distance_sql)
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF from the series for the regularised lower incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in range(500)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _consistency_factor(fraction: float, dimension: int) -> float:
    """Return the correction factor for a covariance estimated from the central ``fraction`` of a Gaussian."""
    return fraction / chi_square_cdf(
        chi_square_quantile(fraction, dimension), dimension + 2
    )


def _initial_estimates(points_df: DataFrame, dimension: int) -> DataFrame:
    """Initialise start 0 from each cohort's medians and IQRs, and the rest from ``dimension + 1`` hash-sampled points."""
    axes = range(dimension)
    quartiles = (
        expr(f"percentile_approx(x[{axis}], array(0.25, 0.5, 0.75), 1000) AS q{axis}")
        for axis in axes
    )
    subsets_sql = _array_sql(
        _array_sql(
            f"min_by(x, xxhash64(drawn, {start_idx}, {sample_idx}))"
            for sample_idx in range(dimension + 1)
        )
        for start_idx in range(_SUBSET_STARTS)
    )
    by_cohort = points_df.withColumn("drawn", xxhash64("x")).groupBy("cohort")
    cohorts_df = materialize(
        by_cohort.agg(
            count("*").alias("size"), expr(subsets_sql).alias("subsets"), *quartiles
        )
    )
    robust_moments = {f"m{axis}": f"q{axis}[1]" for axis in axes} | {
        f"c{row}_{column}": (
            f"1 + pow((q{row}[2] - q{row}[0]) / {_NORMAL_IQR}, 2)"
            if row == column
            else "0D"
        )
        for row, column in _lower_triangle(dimension)
    }
    robust_df = cohorts_df.selectExpr(
        "cohort",
        "0 AS start",
        "size",
        *(f"{sql} AS {name}" for name, sql in robust_moments.items()),
    )
    samples_df = cohorts_df.selectExpr(
        "cohort", "size", "posexplode(subsets) AS (place, subset)"
    ).selectExpr("cohort", "size", "place + 1 AS start", "explode(subset) AS x")
    subset_estimates_df = _estimate_from_sums(
        samples_df.groupBy(*_MODEL_KEYS).agg(*_moment_sums(dimension)), dimension, 1.0
    )
    return _factorise(robust_df, dimension).unionByName(subset_estimates_df)


def _select_best_models(models_df: DataFrame, top_n: int) -> DataFrame:
    return top_per_group(models_df, ["cohort"], ["log_det", "start"], top_n).drop(
        "sort_no"
    )


def _concentration_step(
    distances_df: DataFrame,
    dimension: int,
    support_fraction: float,
    shells_per_log: int,
) -> DataFrame:
    """Run a single-pass C-step: sum moments per shell, then refit on the nearest shells, partially weighting the last."""
    shell = floor(log1p("distance") * shells_per_log).alias("shell")
    shells_df = distances_df.groupBy(
        *_MODEL_KEYS, col("log_det").alias("previous"), shell
    ).agg(*_moment_sums(dimension))
    preceding_count = F.sum("n").over(
        Window.partitionBy("cohort", "start").orderBy("shell")
    ) - col("n")
    weighted_df = shells_df.withColumn(
        "taken",
        least(lit(1.0), (support_fraction * col("size") - preceding_count) / col("n")),
    )
    weighted_sums = (
        expr(f"sum(taken * {name}) AS {name}") for name in _moment_terms(dimension)
    )
    sums_df = (
        weighted_df.filter("taken > 0")
        .groupBy(*_MODEL_KEYS, "previous")
        .agg(*weighted_sums)
    )
    updated_df = _estimate_from_sums(
        sums_df, dimension, _consistency_factor(support_fraction, dimension)
    )
    return updated_df.withColumn(
        "settled", col("previous") - col("log_det") < _LOG_DET_TOLERANCE
    ).drop("previous")


def _lower_triangle(dimension: int) -> list[tuple[int, int]]:
    return [(row, column) for row in range(dimension) for column in range(row + 1)]


def _moment_terms(dimension: int) -> dict[str, str]:
    products = {
        f"s{row}_{column}": f"x[{row}] * x[{column}]"
        for row, column in _lower_triangle(dimension)
    }
    return (
        {"n": "1"} | {f"s{axis}": f"x[{axis}]" for axis in range(dimension)} | products
    )


def _moment_sums(dimension: int) -> list[Column]:
    return [
        expr(f"sum({term}) AS {name}")
        for name, term in _moment_terms(dimension).items()
    ]


def _moments(dimension: int, scale: float) -> dict[str, str]:
    """Return SQL that derives the means ``m<i>`` and regularised covariances ``c<i>_<j>`` from the moment sums."""
    return {f"m{axis}": f"s{axis} / n" for axis in range(dimension)} | {
        f"c{row}_{column}": f"{scale}D * (s{row}_{column} - s{row} * s{column} / n) / n + {int(row == column)}"
        for row, column in _lower_triangle(dimension)
    }


def _estimate_from_sums(sums_df: DataFrame, dimension: int, scale: float) -> DataFrame:
    moment_exprs = (
        f"{sql} AS {name}" for name, sql in _moments(dimension, scale).items()
    )
    return _factorise(
        sums_df.selectExpr("*", *moment_exprs).drop(*_moment_terms(dimension)),
        dimension,
    )


def _factorise(moments_df: DataFrame, dimension: int) -> DataFrame:
    """Replace the moments with ``centre``, ``log_det`` and the LDL' decomposition ``factor`` (L with D on its diagonal)."""
    axes = range(dimension)
    for pivot in range(dimension - 1):
        moments_df = moments_df.withColumns(
            {
                f"c{row}_{column}": expr(
                    f"c{row}_{column} - c{row}_{pivot} * c{column}_{pivot} / c{pivot}_{pivot}"
                )
                for row, column in _lower_triangle(dimension)
                if column > pivot
            }
        )
    factor_rows = (
        [
            *(f"c{row}_{column} / c{column}_{column}" for column in range(row)),
            f"c{row}_{row}",
        ]
        for row in axes
    )
    return moments_df.selectExpr(
        "*",
        _array_sql(f"m{axis}" for axis in axes) + " AS centre",
        _array_sql(map(_array_sql, factor_rows)) + " AS factor",
        " + ".join(f"ln(c{axis}_{axis})" for axis in axes) + " AS log_det",
    ).drop(*_moments(dimension, 1.0))


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"
