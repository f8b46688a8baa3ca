"""Approximate aggregations with known error bounds, computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from toolscape.catalog import (
    HIGHEST_PRICE,
    NUMERIC_COLUMNS,
    STARTING_PRICE,
    TIER_QUANTILES,
    TIERS,
)
from toolscape.functions.binning import quantile_tier
from toolscape.functions.dates import utc_day
from toolscape.operators.columns import melt, drop_null_rows
from toolscape.operators.grouping import summarise
from toolscape.operators.joins import lookup_join
from toolscape.operators.sampling import frequent_values, sample_per_group
from toolscape.operators.statistics import QUARTILES
from toolscape.plans.cleaning import load_filled_tools, load_tools
from toolscape.sources.parquet import publish
from toolscape.sources.scratch import materialize, scratch_path
from toolscape.sources.tables import load, load_raw_table

# Greenwald-Khanna summaries: the rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 4000
# KLL sketches: this size gives a rank error of about 0.35%.
QUANTILE_SKETCH_SIZE = 800
# HyperLogLog sketches with 2^14 registers: a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

FREQUENT_NAME_THRESHOLD = 0.001
SCATTER_POINTS = 500


def approx_category_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's median prices and rating in a single pass, within a rank error of 0.1%."""
    source_columns = {
        "median_starting_price": STARTING_PRICE,
        "median_highest_price": HIGHEST_PRICE,
        "median_rating": "rating",
    }
    medians = {
        name: percentile_approx(column, 0.5, PERCENTILE_ACCURACY)
        for name, column in source_columns.items()
    }
    tools = load_tools(
        spark, data_dir, ["tool_name", "category", *source_columns.values()]
    )
    return summarise(tools, ["category"], tool_count=count("tool_name"), **medians)


def approx_quantile_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tier cut points within a rank error of 0.1% and return exact tool counts per tier."""
    columns = ["rating", "features_count", HIGHEST_PRICE]
    values = drop_null_rows(
        melt(materialize(load_tools(spark, data_dir, columns)), [], columns), "value"
    )
    cut_points = percentile_approx(
        "value", list(TIER_QUANTILES[1:-1]), PERCENTILE_ACCURACY
    )
    edges = {
        "lowest": F.min("value"),
        "low_cut": cut_points[0],
        "high_cut": cut_points[1],
        "highest": F.max("value"),
    }
    tier = quantile_tier(col("value"), [col(edge) for edge in edges], TIERS)
    tiered = lookup_join(
        values, summarise(values, ["column_name"], **edges), ["column_name"]
    ).withColumn("tier", tier)
    tier_counts = {
        f"{label.lower()}_count": count_if(col("tier") == label) for label in TIERS
    }
    cut_point_aggs = {name: F.max(name) for name in ("low_cut", "high_cut")}
    return summarise(
        tiered, ["column_name"], value_count=count("*"), **cut_point_aggs, **tier_counts
    )


def daily_value_sketches(updates: DataFrame) -> DataFrame:
    """Deduplicate updates and build a mergeable KLL sketch per received date and numeric column."""
    deduplicated = updates.select(
        "update_id", utc_day("received_at").alias("day"), *NUMERIC_COLUMNS
    ).distinct()
    return summarise(
        drop_null_rows(melt(deduplicated, ["day"], NUMERIC_COLUMNS), "value"),
        ["day", "column_name"],
        value_count=count("*"),
        min_value=F.min("value"),
        max_value=F.max("value"),
        sketch=kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE),
    )


def monthly_quartiles(sketches: DataFrame) -> DataFrame:
    """Roll up ``daily_value_sketches`` into monthly count, min, max and approximate quartiles."""
    merged_sketch = kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    quartiles = {
        name: kll_sketch_get_quantile_double(merged_sketch, lit(rank))
        for name, rank in QUARTILES.items()
    }
    return summarise(
        sketches.withColumn("month_start", trunc("day", "month")),
        ["month_start", "column_name"],
        value_count=F.sum("value_count"),
        min_value=F.min("min_value"),
        **quartiles,
        max_value=F.max("max_value"),
    )


def approx_monthly_quartiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily KLL sketches of the update feed and estimate monthly quartiles from them."""
    path = f"{output_dir or scratch_path(spark)}/daily_value_sketches.parquet"
    return monthly_quartiles(
        publish(
            daily_value_sketches(load(spark, data_dir, "listing_updates")), path
        ).rows
    )


def daily_name_sketches(updates: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of tool names per received date and vertical."""
    named_updates = drop_null_rows(updates, "tool_name").withColumn(
        "day", utc_day("received_at")
    )
    # Hash the names first: the sketch ignores empty strings, which are valid names here.
    return summarise(
        named_updates,
        ["vertical", "day"],
        sketch=hll_sketch_agg(xxhash64("tool_name"), DISTINCT_SKETCH_BITS),
    )


def distinct_tools_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tool names per vertical by day, month and overall from ``daily_name_sketches``."""
    period_expr = "stack(3, string(day), 'day', date_format(day, 'yyyy-MM'), 'month', 'all', 'all') AS (period, grain)"
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return summarise(
        sketches.selectExpr("*", period_expr),
        ["vertical", "period", "grain"],
        tool_estimate=estimate,
    )


def approx_distinct_tools(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily name sketches of the update feed and estimate distinct tool counts from them."""
    path = f"{output_dir or scratch_path(spark)}/daily_name_sketches.parquet"
    sketches = daily_name_sketches(load_raw_table(spark, data_dir, "listing_updates"))
    return distinct_tools_by_period(publish(sketches, path).rows)


def frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tool names that appear in more than 0.1% of listings with a non-null name."""
    heavy_hitters = frequent_values(
        load_raw_table(spark, data_dir, "listings"),
        "tool_name",
        FREQUENT_NAME_THRESHOLD,
    )
    return heavy_hitters.toDF("tool_name", "count_estimate", "named_rows")


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 500 tools per vertical for the features vs. rating scatter plot."""
    columns = [
        "listing_id",
        "tool_name",
        "vertical",
        "features_count",
        "rating",
        STARTING_PRICE,
    ]
    return sample_per_group(
        load_filled_tools(spark, data_dir, columns),
        "vertical",
        "listing_id",
        SCATTER_POINTS,
    )
