"""Linear models as plain weights, which are stored as a table and applied as a column expression."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from toolscape.catalog import VERTICALS
from toolscape.sources.tables import create_small_table

# One weight per feature, plus "intercept"; empty if there was no usable training data.
Weights = Mapping[str, float]


def one_hot_encode_vertical() -> dict[str, Column]:
    """One-hot encode ``vertical``, dropping the first level."""
    return {
        f"is_{name.lower()}": col("vertical").eqNullSafe(name).cast("double")
        for name in VERTICALS[1:]
    }


def linear_score(features: Mapping[str, Column], weights: Weights) -> Column:
    """Return the intercept plus the weighted sum of the features, or null if ``weights`` is empty."""
    if not weights:
        return lit(None).cast("double")
    return sum(
        (value * weights[name] for name, value in features.items()),
        lit(weights["intercept"]),
    )


def weights_to_df(spark: SparkSession, weights: Weights) -> DataFrame:
    """Convert the weights to a DataFrame with ``term`` and ``weight`` columns."""
    return create_small_table(
        spark, list(weights.items()), "term string, weight double"
    ).coalesce(1)
