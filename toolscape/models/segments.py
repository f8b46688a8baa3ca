"""Cluster tools into market segments by price, plan count, feature count and rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from toolscape.catalog import HIGHEST_PRICE, MAX_RATING, NUMERIC_COLUMNS, STARTING_PRICE
from toolscape.functions.numeric import clamp, log_amount
from toolscape.operators.clustering import k_means, standardise
from toolscape.plans.cleaning import load_filled_tools
from toolscape.sources.parquet import publish
from toolscape.sources.scratch import scratch_path

NUM_SEGMENTS = 6


def market_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each tool's segment and distance from the segment mean, and publish the segment means and sizes.

    Prices and feature counts are log-transformed, and all five clustering features are standardised.
    """
    features = {
        "plans": col("plan_count"),
        "rating": clamp(col("rating"), 0, MAX_RATING),
        "starting_price": log_amount(col(STARTING_PRICE)),
        "highest_price": log_amount(col(HIGHEST_PRICE)),
        "features": log_amount(col("features_count")),
    }
    feature_cols = list(features)
    tools = load_filled_tools(
        spark, data_dir, ["listing_id", "category", *NUMERIC_COLUMNS]
    )
    assignments, segments = k_means(
        standardise(tools.withColumns(features), feature_cols),
        feature_cols,
        NUM_SEGMENTS,
    )
    publish(
        segments.coalesce(1), f"{output_dir or scratch_path(spark)}/segments.parquet"
    )
    return assignments.select("listing_id", "segment", "distance")
