"""Rating analyses that account for outliers, small categories and category mix.

The marts and charts use imputed ratings and simple means. These reports use only observed ratings,
as a robustness check on those results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from toolscape.catalog import MAX_RATING
from toolscape.operators.comparisons import (
    credibility_weighted_means,
    rank_correlation,
    stratified_mean_difference,
)
from toolscape.plans.cleaning import load_tools


def feature_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between feature count and rating per category.

    A single outlier, such as a rating on a ten-point scale or a huge feature count, can dominate the
    features mart's correlation but has limited effect on ranks.
    """
    tools = load_tools(spark, data_dir, ["category", "features_count", "rating"])
    return rank_correlation(tools, ["category"], "features_count", "rating")


def free_plan_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating gap between free-plan and paid-only tools per vertical, stratified by category.

    If the raw gap differs from the stratified one, free plans are just more common in high- or low-rated categories.
    """
    tools = _load_rated_tools(spark, data_dir, ["vertical", "category", "free_plan"])
    gaps = stratified_mean_difference(
        tools, ["vertical"], "category", "free_plan", "rating"
    )
    return gaps.withColumnsRenamed(
        {"row_count": "tool_count", "strata_compared": "categories_compared"}
    )


def credible_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credibility-weighted mean ratings, shrinking smaller categories towards the overall mean.

    This allows ranking all categories without dropping small ones or letting a single high rating dominate.
    """
    means = credibility_weighted_means(
        _load_rated_tools(spark, data_dir, ["category"]), ["category"], "rating"
    )
    return means.toDF(
        "category", "rated_count", "avg_rating", "credibility", "credible_rating"
    )


def _load_rated_tools(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return load_tools(spark, data_dir, [*columns, "rating"]).filter(
        col("rating").between(0, MAX_RATING)
    )
