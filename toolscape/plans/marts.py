"""Build the category, pricing and features marts from the clean table.

``tool_count`` counts tools with a non-null name, while the other metrics use all tools in the group. ``sort_no``
stores each mart's sort order, since a Parquet dataset does not preserve row order.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, stddev_samp

from toolscape.catalog import (
    COLUMNS,
    HIGHEST_PRICE,
    PRICING_TIER_LIMITS,
    PRICING_TIERS,
    STARTING_PRICE,
)
from toolscape.functions.aggregates import correlation, true_pct
from toolscape.functions.binning import fixed_bins, label_position
from toolscape.functions.numeric import round_half_even, round_statistic
from toolscape.operators.grouping import (
    Mode,
    Median,
    share_of_group,
    summarise_by_counts,
)
from toolscape.operators.ranking import with_row_number
from toolscape.plans.cleaning import load_tools_for_counting, with_price_features
from toolscape.session import run_concurrently

CATEGORY_INPUTS = tuple(name for name in COLUMNS if name != "website")
PRICING_INPUTS = ("tool_name", "vertical", STARTING_PRICE, "rating", "features_count")
FEATURE_INPUTS = ("tool_name", "category", "rating", "features_count")


def pricing_tier(starting_price: Column) -> Column:
    """Bin a starting price into a pricing tier. Null prices are treated as free."""
    return fixed_bins(
        starting_price, PRICING_TIER_LIMITS, PRICING_TIERS, null_label=PRICING_TIERS[0]
    )


def with_pricing_tier(tools: DataFrame) -> DataFrame:
    """Add the ``pricing_tier`` column."""
    return tools.withColumn("pricing_tier", pricing_tier(col(STARTING_PRICE)))


def mean_rating() -> Column:
    """Return the rounded mean rating aggregate shared by all marts and summaries."""
    return round_statistic(avg("rating"), 3)


def category_sort_order() -> list[Column | str]:
    """Return the sort keys for the category mart."""
    return [desc("tool_count"), "category"]


def category_mart(clean: DataFrame) -> DataFrame:
    """Aggregate tool count, free-plan share, rating, prices, features and dominant vertical by category."""
    metrics = summarise_by_counts(
        clean,
        ["category"],
        tool_count=count("tool_name"),
        free_plan_pct=round_half_even(true_pct("free_plan"), 1),
        avg_rating=mean_rating(),
        median_starting_price=Median(STARTING_PRICE),
        median_highest_price=Median(HIGHEST_PRICE),
        avg_features=round_half_even(avg("features_count"), 1),
        avg_plan_count=round_half_even(avg("plan_count"), 1),
        freemium_pct=round_half_even(true_pct("is_freemium"), 1),
        dominant_vertical=Mode("vertical"),
    )
    return with_row_number(metrics, category_sort_order())


def pricing_mart(clean: DataFrame) -> DataFrame:
    """Compute the distribution of tools across pricing tiers for each vertical."""
    metrics = summarise_by_counts(
        with_pricing_tier(clean),
        ["vertical", "pricing_tier"],
        tool_count=count("tool_name"),
        avg_rating=mean_rating(),
        avg_features=round_half_even(avg("features_count"), 1),
        median_price=Median(STARTING_PRICE),
    )
    with_shares = metrics.rows.withColumn(
        "share_pct", round_half_even(share_of_group("tool_count", ["vertical"]), 1)
    )
    return with_row_number(
        metrics.narrowed(with_shares),
        ["vertical", label_position(col("pricing_tier"), PRICING_TIERS)],
    )


def feature_measures() -> dict[str, Column | Median]:
    """Return the features mart's aggregates, keyed by output column name."""
    return {
        "tool_count": count("tool_name"),
        "avg_features": round_half_even(avg("features_count"), 2),
        "median_features": Median("features_count"),
        "max_features": F.max("features_count"),
        "avg_rating": mean_rating(),
        "std_rating": round_statistic(stddev_samp("rating"), 3),
        "corr_features_rating": round_statistic(
            correlation("features_count", "rating"), 3
        ),
    }


def features_mart(clean: DataFrame) -> DataFrame:
    """Compute per-category statistics for feature count and rating, including their correlation."""
    metrics = summarise_by_counts(clean, ["category"], **feature_measures())
    return with_row_number(metrics, [desc("avg_features"), "category"])


# Mart builders keyed by table name, in publish order.
MARTS = {
    "mart_category": category_mart,
    "mart_pricing": pricing_mart,
    "mart_features": features_mart,
}
MART_KEYS = {
    "mart_category": ["category"],
    "mart_pricing": ["vertical", "pricing_tier"],
    "mart_features": ["category"],
}


def build_all_marts(clean: DataFrame) -> dict[str, DataFrame]:
    """Build the three marts concurrently and return them keyed by table name."""
    return run_concurrently(
        clean.sparkSession,
        {name: partial(build, clean) for name, build in MARTS.items()},
    )


def mart_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category mart directly from raw listings."""
    tools = load_tools_for_counting(spark, data_dir, CATEGORY_INPUTS)
    return category_mart(with_price_features(tools, "is_freemium"))


def mart_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pricing mart directly from raw listings."""
    return pricing_mart(load_tools_for_counting(spark, data_dir, PRICING_INPUTS))


def mart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features mart directly from raw listings."""
    return features_mart(load_tools_for_counting(spark, data_dir, FEATURE_INPUTS))
