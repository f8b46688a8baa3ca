"""Summary and exploratory reports.

Each report has two forms: a transformation of the clean table or a mart, and a standalone query that
loads the raw listings and cleans only the columns it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    grouping,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from toolscape.catalog import (
    HIGHEST_PRICE,
    NUMERIC_COLUMNS,
    PRICING_TIERS,
    STARTING_PRICE,
    VERTICALS,
)
from toolscape.functions.aggregates import true_pct
from toolscape.functions.binning import map_labels
from toolscape.functions.numeric import percent_of, round_half_even, round_statistic
from toolscape.operators.grouping import summarise
from toolscape.operators.ranking import top_rows
from toolscape.operators.statistics import (
    box_stats,
    describe,
    histogram,
    pivot_median,
    trend_line,
    value_counts,
)
from toolscape.plans.cleaning import (
    fill_missing_values,
    load_tools_for_counting,
    load_filled_tools,
    load_tools,
    with_price_features,
)
from toolscape.plans.marts import (
    FEATURE_INPUTS,
    feature_measures,
    category_sort_order,
    mean_rating,
    with_pricing_tier,
)

NUM_CHART_CATEGORIES = 15
NUM_SUMMARY_CATEGORIES = 5
HISTOGRAM_MAX_PRICE = 200
HISTOGRAM_BINS = 40
MIN_CATEGORY_SUPPORT = 5

NUMERIC_FEATURES = ("price_range_usd", "price_per_feature_usd", "log_highest_price")
SEGMENT_LABELS = {True: "Has free plan", False: "Paid only"}
SUPPORTED_CATEGORY_METRICS = (
    "tool_count",
    "avg_features",
    "avg_rating",
    "corr_features_rating",
)


def headline_figures(clean: DataFrame) -> DataFrame:
    """Return one row with the tool and category counts, verticals in first-seen order, and three overall means."""
    means = {
        "free_plan_pct": round_half_even(true_pct("free_plan"), 1),
        "avg_rating": mean_rating(),
        "avg_features": round_half_even(avg("features_count"), 1),
    }
    is_grand_total = (grouping("category") == 1) & (grouping("vertical") == 1)
    totals = (
        when(is_grand_total, metric).alias(name)
        for name, metric in {"tools": F.count("*"), **means}.items()
    )
    grouped = clean.groupingSets(
        [[], ["category"], ["vertical"]], "category", "vertical"
    )
    return grouped.agg(F.min("listing_id").alias("first_seen"), *totals).selectExpr(
        "zeroifnull(max(tools)) AS total_tools",
        "count(category) AS categories",
        "coalesce(listagg(vertical, ', ') WITHIN GROUP (ORDER BY first_seen), '') AS verticals",
        *(f"max({name}) AS {name}" for name in means),
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalogue's headline metrics."""
    columns = [
        "listing_id",
        "category",
        "vertical",
        "free_plan",
        "rating",
        "features_count",
    ]
    return headline_figures(load_filled_tools(spark, data_dir, columns))


def largest_categories(categories: DataFrame) -> DataFrame:
    """Return the top rows of the category mart, flagging those shown in the run summary."""
    top = top_rows(categories, category_sort_order(), NUM_CHART_CATEGORIES)
    in_summary = col("sort_no") <= NUM_SUMMARY_CATEGORIES
    return top.select(
        "category",
        "sort_no",
        "tool_count",
        "avg_rating",
        in_summary.alias("in_summary"),
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 largest categories with their mean ratings."""
    tools = load_tools_for_counting(
        spark, data_dir, ["tool_name", "category", "rating"]
    )
    category_stats = summarise(
        tools, ["category"], tool_count=F.count("tool_name"), avg_rating=mean_rating()
    )
    return largest_categories(category_stats)


def tier_totals(pricing_mart: DataFrame) -> DataFrame:
    """Aggregate the pricing mart across verticals. Always returns four rows, largest tier first."""
    total = F.sum("tool_count")
    tier_structs = []
    for tier in PRICING_TIERS:
        count = zeroifnull(F.sum(when(col("pricing_tier") == tier, col("tool_count"))))
        share = round_half_even(percent_of(count, total))
        tier_structs.append(
            struct(
                lit(tier).alias("pricing_tier"),
                count.alias("tool_count"),
                share.alias("share_pct"),
            )
        )
    tier_stats = summarise(pricing_mart, [], _tiers=array(*tier_structs)).select(
        inline("_tiers")
    )
    return top_rows(
        tier_stats, [desc("tool_count"), "pricing_tier"], len(PRICING_TIERS)
    )


def pricing_tier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of tools in each pricing tier across all verticals."""
    tools = with_pricing_tier(
        load_tools(spark, data_dir, ["tool_name", "vertical", STARTING_PRICE])
    )
    return tier_totals(
        summarise(tools, ["vertical", "pricing_tier"], tool_count=F.count("tool_name"))
    )


def numeric_summary(clean: DataFrame) -> DataFrame:
    """Return count, mean, stddev, min, max and quartiles of the eight numeric columns, to two decimal places."""
    stats = describe(clean, [*NUMERIC_COLUMNS, *NUMERIC_FEATURES])
    double_columns = [name for name, dtype in stats.dtypes if dtype == "double"]
    return stats.withColumns(
        {name: round_statistic(col(name), 2) for name in double_columns}
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the clean table's numeric columns."""
    tools = load_filled_tools(spark, data_dir, ["category", *NUMERIC_COLUMNS])
    return numeric_summary(with_price_features(tools, *NUMERIC_FEATURES))


def vertical_shares(clean: DataFrame) -> DataFrame:
    """Return the count and share of tools per vertical, largest first."""
    return value_counts(clean, "vertical").withColumnRenamed("row_count", "tool_count")


def vertical_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of tools across verticals."""
    return vertical_shares(load_tools(spark, data_dir, ["vertical"]))


def price_histogram(clean: DataFrame) -> DataFrame:
    """Bin starting prices per vertical, excluding high-priced outliers that would flatten the chart."""
    bins = histogram(
        clean, ["vertical"], STARTING_PRICE, 0, HISTOGRAM_MAX_PRICE, HISTOGRAM_BINS
    )
    return bins.withColumnRenamed("row_count", "tool_count")


def starting_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 40-bin histogram of starting prices up to $200 for each vertical."""
    return price_histogram(
        fill_missing_values(load_tools(spark, data_dir, ["vertical", STARTING_PRICE]))
    )


def rating_boxes(clean: DataFrame) -> DataFrame:
    """Compute rating quartiles, whiskers and outlier counts per vertical."""
    return box_stats(clean, ["vertical"], "rating").withColumnRenamed(
        "value_count", "tool_count"
    )


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for ratings by vertical."""
    return rating_boxes(load_filled_tools(spark, data_dir, ["vertical", "rating"]))


def rating_trend_lines(clean: DataFrame) -> DataFrame:
    """Fit a least-squares regression of rating on feature count for each vertical."""
    trend_lines = trend_line(clean, ["vertical"], "features_count", "rating")
    return trend_lines.withColumnRenamed("pair_count", "tool_count")


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear trend of rating against feature count by vertical."""
    return rating_trend_lines(
        load_filled_tools(spark, data_dir, ["vertical", "rating", "features_count"])
    )


def supported_categories(features_mart: DataFrame) -> DataFrame:
    """Filter the features mart to categories with enough tools to compare."""
    return features_mart.filter(col("tool_count") >= MIN_CATEGORY_SUPPORT).select(
        "category", *SUPPORTED_CATEGORY_METRICS
    )


def supported_category_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means and correlation of feature count and rating for categories with at least five tools."""
    measures = feature_measures()
    tools = load_tools_for_counting(spark, data_dir, FEATURE_INPUTS)
    return supported_categories(
        summarise(
            tools,
            ["category"],
            **{name: measures[name] for name in SUPPORTED_CATEGORY_METRICS},
        )
    )


def plan_segments(clean: DataFrame) -> DataFrame:
    """Compute the mean rating, feature count and plan count for tools with and without a free plan."""
    return summarise(
        clean.withColumn("segment", map_labels(col("free_plan"), SEGMENT_LABELS)),
        ["segment"],
        tool_count=F.count("tool_name"),
        avg_rating=avg("rating"),
        avg_features=avg("features_count"),
        avg_plan_count=avg("plan_count"),
    )


def free_vs_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tools that have a free plan with paid-only tools."""
    columns = ["tool_name", "free_plan", "plan_count", "rating", "features_count"]
    return plan_segments(load_tools_for_counting(spark, data_dir, columns))


def median_price_pivot(clean: DataFrame) -> DataFrame:
    """Pivot the median highest price by category and vertical, in whole dollars. Empty cells are 0."""
    pivot_columns = {vertical.lower(): vertical for vertical in sorted(VERTICALS)}
    pivoted = pivot_median(clean, "category", "vertical", pivot_columns, HIGHEST_PRICE)
    return pivoted.withColumns(
        {name: round_half_even(zeroifnull(name)) for name in pivot_columns}
    )


def price_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the heatmap of highest plan prices."""
    return median_price_pivot(
        load_filled_tools(spark, data_dir, ["category", "vertical", HIGHEST_PRICE])
    )
