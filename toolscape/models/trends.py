"""Per-vertical regression models of ratings and prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from toolscape.catalog import HIGHEST_PRICE, MAX_PRICE, MAX_RATING, VERTICALS
from toolscape.operators.regression import fit_huber_regression, fit_least_squares
from toolscape.plans.cleaning import load_tools, with_price_features
from toolscape.sources.tables import create_small_table

# Residuals beyond this threshold get a linear loss, which bounds the influence of outlier ratings.
HUBER_THRESHOLD = 0.25

PRICE_INPUTS = {
    "per_plan": "plan_count",
    "per_feature": "features_count",
    "per_rating_point": "rating",
    "free_plan_effect": "free_plan",
}


def robust_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-vertical Huber regression of rating on feature count, robust to outliers on a ten-point scale."""
    tools = load_tools(spark, data_dir, ["vertical", "rating", "features_count"])
    fits = fit_huber_regression(
        tools, "vertical", VERTICALS, "features_count", "rating", HUBER_THRESHOLD
    )
    return create_small_table(
        spark,
        [
            (vertical, fit.row_count, fit.slope, fit.intercept, fit.mean_loss)
            for vertical, fit in fits.items()
        ],
        "vertical string, tool_count bigint, slope double, intercept double, mean_loss double",
    )


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log highest price on plan count, feature count, rating and the free plan flag for each vertical."""
    feature_cols = list(PRICE_INPUTS.values())
    is_valid = col(HIGHEST_PRICE).between(0, MAX_PRICE) & col("rating").between(
        0, MAX_RATING
    )
    tools = load_tools(
        spark, data_dir, ["vertical", HIGHEST_PRICE, *feature_cols]
    ).filter(is_valid)
    target_col = "log_highest_price"
    fits = fit_least_squares(
        with_price_features(tools, target_col),
        "vertical",
        VERTICALS,
        feature_cols,
        target_col,
    )
    coefficient_schema = ", ".join(f"{name} double" for name in PRICE_INPUTS)
    return create_small_table(
        spark,
        [
            (vertical, fit.row_count, fit.intercept, *fit.coefficients, fit.r_squared)
            for vertical, fit in fits.items()
        ],
        f"vertical string, tool_count bigint, intercept double, {coefficient_schema}, r_squared double",
    )
