"""Build the report table for each exploratory chart from the clean table and the three marts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from toolscape.plans import reports
from toolscape.plans.cleaning import clean_catalog
from toolscape.plans.marts import MARTS
from toolscape.plans.refresh import clean_path, mart_path, rebuild_marts
from toolscape.session import run_concurrently
from toolscape.sources.parquet import Published, publish, read_table
from toolscape.sources.scratch import scratch_path, scratch_scope
from toolscape.sources.tables import create_small_table

PREVIEW_ROWS = 3


def explore(
    spark: SparkSession, marts_dir: str, report_dir: str
) -> dict[str, Published]:
    """Publish the twelve report tables from the refresh output in ``marts_dir``."""
    clean = read_table(spark, clean_path(spark, marts_dir))
    categories, pricing, features = (
        read_table(spark, mart_path(marts_dir, name)) for name in MARTS
    )
    builders = {
        "preview": lambda: clean.orderBy("listing_id").limit(PREVIEW_ROWS),
        "run_summary": lambda: reports.headline_figures(clean),
        "describe_numeric": lambda: reports.numeric_summary(clean),
        "vertical_distribution": lambda: reports.vertical_shares(clean),
        "top_categories": lambda: reports.largest_categories(categories),
        "starting_price_histogram": lambda: reports.price_histogram(clean),
        "tier_shares": lambda: pricing.select(
            "vertical", "pricing_tier", "share_pct", "sort_no"
        ),
        "rating_box_stats": lambda: reports.rating_boxes(clean),
        "rating_trend": lambda: reports.rating_trend_lines(clean),
        "supported_category_correlation": lambda: reports.supported_categories(
            features
        ),
        "free_vs_paid": lambda: reports.plan_segments(clean),
        "price_heatmap": lambda: reports.median_price_pivot(clean),
    }

    def publish_report(name: str) -> Published:
        return publish(builders[name](), f"{report_dir}/{name}.parquet")

    with scratch_scope(spark):
        return run_concurrently(
            spark, {name: partial(publish_report, name) for name in builders}
        )


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the clean table, the marts and all report tables, and return each report's row count."""
    output_root = output_dir or scratch_path(spark)
    clean_catalog(spark, data_dir, output_root)
    rebuild_marts(spark, f"{output_root}/marts")
    published_reports = explore(spark, f"{output_root}/marts", f"{output_root}/reports")
    row_counts = [(name, table.row_count) for name, table in published_reports.items()]
    return create_small_table(spark, row_counts, "report string, row_count bigint")
