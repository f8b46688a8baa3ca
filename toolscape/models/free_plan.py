"""Estimate the probability that a tool offers a free plan, as an alternative to treating a null flag as false."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, zeroifnull

from toolscape.functions.numeric import log_amount
from toolscape.models.linear import (
    Weights,
    linear_score,
    one_hot_encode_vertical,
    weights_to_df,
)
from toolscape.operators.regression import fit_logistic_regression
from toolscape.plans.cleaning import load_tools
from toolscape.sources.parquet import publish
from toolscape.sources.scratch import materialize, scratch_path

L2_PENALTY = 1.0


def _inputs() -> dict[str, Column]:
    return {
        "plans": zeroifnull("plan_count").cast("double"),
        "log_features": log_amount(zeroifnull("features_count")),
        **one_hot_encode_vertical(),
    }


def fit_free_plan_model(tools: DataFrame) -> Weights:
    """Fit an L2-regularised logistic regression on non-null flags. The weights are empty unless both classes occur."""
    features = _inputs()
    weights = fit_logistic_regression(
        tools.withColumns(features), list(features), "free_plan", L2_PENALTY
    )
    return dict(zip(["intercept", *features], weights))


def free_plan_probability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each tool's free plan probability from plan count, feature count and vertical. Publish the weights."""
    columns = ["listing_id", "vertical", "free_plan", "plan_count", "features_count"]
    tools = materialize(load_tools(spark, data_dir, columns))
    weights = fit_free_plan_model(tools)
    publish(
        weights_to_df(spark, weights),
        f"{output_dir or scratch_path(spark)}/free_plan_weights.parquet",
    )
    probability = 1 / (1 + exp(-linear_score(_inputs(), weights)))
    return tools.select("listing_id", "free_plan", probability.alias("probability"))
