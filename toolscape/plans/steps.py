"""Individual refresh steps that can be run in isolation.

Use these to debug a published metric: each applies a single rule, imputation, feature or aggregation
to the whole catalogue, at a fraction of the cost of a full run.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from toolscape.catalog import (
    COLUMN_TYPES,
    COLUMNS,
    HIGHEST_PRICE,
    PRICING_TIERS,
    STARTING_PRICE,
)
from toolscape.functions.aggregates import true_pct
from toolscape.functions.binning import label_position, map_labels
from toolscape.functions.numeric import round_half_even
from toolscape.operators.columns import cast_types, fill_constants, require_columns
from toolscape.operators.expectations import Between, InSet, Unique, check_rules
from toolscape.operators.grouping import (
    Median,
    distinct_values,
    mode_per_group,
    share_of_group,
    summarise,
)
from toolscape.operators.imputation import impute
from toolscape.operators.joins import lookup_join
from toolscape.operators.ranking import top_rows, with_row_number
from toolscape.plans.cleaning import (
    CONSTANT_FILLS,
    FEATURES,
    PRICE_FILL,
    RATING_FILL,
    TIER_COLUMNS,
    TIERING,
    FrozenCleaning,
    fill_missing_values,
    load_filled_tools,
    load_tools,
    with_price_features,
)
from toolscape.plans.exploration import PREVIEW_ROWS
from toolscape.plans.marts import feature_measures, with_pricing_tier
from toolscape.plans.quality import STANDARD_SUITE
from toolscape.plans.reports import (
    HISTOGRAM_MAX_PRICE,
    MIN_CATEGORY_SUPPORT,
    SEGMENT_LABELS,
)
from toolscape.sources.parquet import publish
from toolscape.sources.scratch import materialize, scratch_path
from toolscape.sources.tables import load, load_raw_table


def stored_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw listings."""
    return load_raw_table(spark, data_dir, "listings")


def republished_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the raw listings as Parquet and read them back."""
    return publish(
        stored_listings(spark, data_dir),
        f"{output_dir or scratch_path(spark)}/listings.parquet",
    ).rows


def catalogue_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``listing_id`` and the ten catalogue columns in order, or raise an error naming the missing columns."""
    listings = load(spark, data_dir, "listings")
    require_columns(listings, COLUMNS)
    return listings.select("listing_id", *COLUMNS)


def uniqueness_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the standard uniqueness rule, the only rule that requires a shuffle."""
    return _check_rules_of_type(spark, data_dir, Unique)


def range_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the standard range rules."""
    return _check_rules_of_type(spark, data_dir, Between)


def membership_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the standard allowed-value rules."""
    return _check_rules_of_type(spark, data_dir, InSet)


def suite_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the standard suite's results in one row, listing the columns with failed rules."""
    return check_rules(stored_listings(spark, data_dir), STANDARD_SUITE).selectExpr(
        "count_if(success) AS passed",
        "count_if(NOT success) AS failed",
        "bool_and(success) AS overall_success",
        "listagg(IF(success, NULL, column_name), ',') WITHIN GROUP (ORDER BY column_name) AS failed_columns",
    )


def zero_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool's starting price, filling missing values with 0."""
    return fill_missing_values(
        load_tools(spark, data_dir, ["listing_id", STARTING_PRICE])
    )


def median_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing highest prices with the category median, recording the source of each value."""
    tools = materialize(
        load_tools(spark, data_dir, ["listing_id", "category", HIGHEST_PRICE])
    )
    return impute(tools, [PRICE_FILL], with_sources=True)


def median_filled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ratings with the overall median, recording the source of each value."""
    return impute(
        materialize(load_tools(spark, data_dir, ["listing_id", "rating"])),
        [RATING_FILL],
        with_sources=True,
    )


def filled_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tools after imputation, before any features are derived."""
    return load_filled_tools(spark, data_dir, ["listing_id", *COLUMNS])


def typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the listings to the catalogue schema, filling null flags and counts with their defaults."""
    fill_values = {
        name: CONSTANT_FILLS[name]
        for name in ("free_plan", "plan_count", "features_count")
    }
    return fill_constants(
        cast_types(catalogue_columns(spark, data_dir), COLUMN_TYPES), fill_values
    )


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range between each tool's starting and highest price."""
    return _load_price_feature(
        spark, data_dir, "price_range_usd", ["category", STARTING_PRICE, HIGHEST_PRICE]
    )


def prices_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's starting price per feature."""
    return _load_price_feature(
        spark, data_dir, "price_per_feature_usd", [STARTING_PRICE, "features_count"]
    )


def freemium_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tools that have both a free plan and a positive starting price."""
    return _load_price_feature(
        spark, data_dir, "is_freemium", ["free_plan", STARTING_PRICE]
    )


def log_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform each tool's highest price."""
    return _load_price_feature(
        spark, data_dir, "log_highest_price", ["category", HIGHEST_PRICE]
    )


def market_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool's rating and feature count with their market-wide tiers."""
    return TIERING.overall(
        load_filled_tools(spark, data_dir, ["listing_id", *TIER_COLUMNS.values()]),
        TIER_COLUMNS,
    )


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six derived features for each tool."""
    input_columns = [
        "listing_id",
        "category",
        "free_plan",
        STARTING_PRICE,
        HIGHEST_PRICE,
        *TIER_COLUMNS.values(),
    ]
    tools = materialize(load_tools(spark, data_dir, input_columns))
    return FrozenCleaning.fit(tools).clean(tools).select("listing_id", *FEATURES)


def pricing_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool's starting price before imputation, with its pricing tier."""
    return with_pricing_tier(
        load_tools(spark, data_dir, ["listing_id", STARTING_PRICE])
    )


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool's free-plan flag with the segment label used in reports."""
    tools = fill_missing_values(
        load_tools(spark, data_dir, ["listing_id", "free_plan"])
    )
    return tools.withColumn("segment", map_labels(col("free_plan"), SEGMENT_LABELS))


def rounded_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round starting prices to cents, highest prices to whole dollars and ratings to one decimal place."""
    scales = {STARTING_PRICE: 2, HIGHEST_PRICE: 0, "rating": 1}
    tools = load_tools(spark, data_dir, ["listing_id", *scales])
    return tools.withColumns(
        {name: round_half_even(col(name), scale) for name, scale in scales.items()}
    )


def charted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tools whose starting price does not exceed the histogram's upper bound."""
    return zero_filled_prices(spark, data_dir).filter(
        col(STARTING_PRICE) <= HISTOGRAM_MAX_PRICE
    )


def category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null tool names and total rows per category."""
    tools = load_tools(spark, data_dir, ["tool_name", "category"])
    return summarise(
        tools, ["category"], tool_count=count("tool_name"), row_count=count("*")
    )


def supported_category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of categories with enough tools to compare."""
    return category_sizes(spark, data_dir).filter(
        col("tool_count") >= MIN_CATEGORY_SUPPORT
    )


def categories_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by tool count, largest first."""
    return with_row_number(
        category_sizes(spark, data_dir), [desc("tool_count"), "category"]
    )


def category_free_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of tools with a free plan per category."""
    return _summarise_by_category(
        spark,
        data_dir,
        ["free_plan"],
        free_plan_pct=round_half_even(true_pct("free_plan"), 1),
    )


def category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean feature count and mean rating per category."""
    return _summarise_by_category(
        spark,
        data_dir,
        ["features_count", "rating"],
        **_select_mart_measures("avg_features", "avg_rating"),
    )


def category_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median starting and highest prices per category."""
    medians = {
        "median_starting_price": Median(STARTING_PRICE),
        "median_highest_price": Median(HIGHEST_PRICE),
    }
    return _summarise_by_category(
        spark, data_dir, [STARTING_PRICE, HIGHEST_PRICE], **medians
    )


def category_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum feature count per category."""
    return _summarise_by_category(
        spark, data_dir, ["features_count"], **_select_mart_measures("max_features")
    )


def category_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of ratings per category."""
    return _summarise_by_category(
        spark, data_dir, ["rating"], **_select_mart_measures("std_rating")
    )


def category_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between feature count and rating per category."""
    return _summarise_by_category(
        spark,
        data_dir,
        ["features_count", "rating"],
        **_select_mart_measures("corr_features_rating"),
    )


def dominant_verticals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's most frequent vertical and its share."""
    return mode_per_group(
        load_tools(spark, data_dir, ["category", "vertical"]), ["category"], "vertical"
    )


def tools_with_dominant_vertical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tool to its category's dominant vertical, or null if there is none."""
    tools = materialize(
        load_tools(spark, data_dir, ["listing_id", "category", "vertical"])
    )
    return lookup_join(
        tools,
        mode_per_group(tools, ["category"], "vertical").drop("dominant_pct"),
        ["category"],
    )


def verticals_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct verticals, numbered in first-seen order."""
    verticals = distinct_values(
        load_tools(spark, data_dir, ["listing_id", "vertical"]),
        "vertical",
        "listing_id",
    )
    return with_row_number(verticals, ["first_seen"])


def tier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pricing tier's share within its vertical, counting only tools with a non-null name."""
    tools = with_pricing_tier(
        load_tools(spark, data_dir, ["tool_name", "vertical", STARTING_PRICE])
    )
    counts = summarise(
        tools, ["vertical", "pricing_tier"], tool_count=count("tool_name")
    )
    return counts.withColumn(
        "share_pct", round_half_even(share_of_group("tool_count", ["vertical"]), 1)
    )


def tier_shares_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier shares, numbered by vertical and then from cheapest to most expensive tier."""
    order_by = ["vertical", label_position(col("pricing_tier"), PRICING_TIERS)]
    return with_row_number(tier_shares(spark, data_dir), order_by)


def first_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three tools in source order, before imputation."""
    return top_rows(
        load_tools(spark, data_dir, ["listing_id", *COLUMNS]),
        ["listing_id"],
        PREVIEW_ROWS,
    )


def _check_rules_of_type(
    spark: SparkSession, data_dir: str, rule_type: type
) -> DataFrame:
    return check_rules(
        stored_listings(spark, data_dir),
        [rule for rule in STANDARD_SUITE if isinstance(rule, rule_type)],
    )


def _load_price_feature(
    spark: SparkSession, data_dir: str, feature_name: str, input_columns: list[str]
) -> DataFrame:
    return with_price_features(
        load_filled_tools(spark, data_dir, ["listing_id", *input_columns]), feature_name
    )


def _summarise_by_category(
    spark: SparkSession,
    data_dir: str,
    input_columns: list[str],
    **measures: Column | Median,
) -> DataFrame:
    return summarise(
        load_filled_tools(spark, data_dir, ["category", *input_columns]),
        ["category"],
        **measures,
    )


def _select_mart_measures(*names: str) -> dict[str, Column | Median]:
    return {
        name: measure for name, measure in feature_measures().items() if name in names
    }
