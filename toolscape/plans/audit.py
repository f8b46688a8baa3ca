"""Consistency checks on the published tables, and a preview of how the update feed would change them.

The four tables are replaced sequentially. If a refresh is interrupted and not rerun, each table
is complete, but the later marts are stale. The audit detects this.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, struct, to_json

from toolscape.operators.columns import union_all, drop_null_rows
from toolscape.operators.differences import diff_tables
from toolscape.operators.grouping import share_of_group, summarise
from toolscape.operators.tiers import Edges
from toolscape.plans.cleaning import (
    TIER_COLUMNS,
    TIERING,
    fill_missing_values,
    load_tools,
    with_price_features,
)
from toolscape.plans.marts import (
    CATEGORY_INPUTS,
    MART_KEYS,
    build_all_marts,
    category_mart,
)
from toolscape.plans.refresh import clean_path, mart_path
from toolscape.plans.updates import load_updates, upsert_latest_updates
from toolscape.session import run_concurrently
from toolscape.sources.parquet import Published, publish, read_table
from toolscape.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


def audit_marts(spark: SparkSession, marts_dir: str, report_path: str) -> Published:
    """Publish a report of the mart rows that a rebuild from the published clean table would change."""
    published_marts = {
        name: read_table(spark, mart_path(marts_dir, name)) for name in MART_KEYS
    }
    with scratch_scope(spark):
        rebuilt_marts = build_all_marts(read_table(spark, clean_path(spark, marts_dir)))
        diff_df = union_all(
            diff_tables(published_marts[name], rebuilt_marts[name], keys).select(
                lit(name).alias("mart"),
                to_json(struct(*keys)).alias("row_key"),
                "change",
                "changed_columns",
            )
            for name, keys in MART_KEYS.items()
        )
        report = publish(diff_df, report_path)
    for mart, row_count in report.rows.groupBy("mart").count().collect():
        log.warning(
            "%s disagrees with the clean table in %d rows; rebuild the marts",
            mart,
            row_count,
        )
    return report


def category_mart_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category mart rows that would change after upserting each product's latest update."""
    tools_df = materialize(load_tools(spark, data_dir, CATEGORY_INPUTS))
    updates_df = load_updates(
        spark, data_dir, [name for name in CATEGORY_INPUTS if name != "tool_name"]
    )
    marts = run_concurrently(
        spark,
        {
            "before": lambda: _build_category_mart(tools_df),
            "after": lambda: _build_category_mart(
                materialize(upsert_latest_updates(tools_df, updates_df))
            ),
        },
    )
    return diff_tables(marts["before"], marts["after"], ["category"]).selectExpr(
        "category",
        "change",
        "changed_columns",
        "zeroifnull(after.tool_count) - zeroifnull(before.tool_count) AS tools_gained",
        "before.sort_no - after.sort_no AS places_gained",
    )


def frozen_tier_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current tools that would change tier under refitted bin edges, to show when a refit is due.

    Each non-null rating and feature count is binned twice: with the frozen edges of the original catalogue,
    and with edges refitted after applying the latest updates.
    """
    columns = list(TIER_COLUMNS.values())
    tools_df = materialize(load_tools(spark, data_dir, ["tool_name", *columns]))
    current_df = materialize(
        upsert_latest_updates(tools_df, load_updates(spark, data_dir, columns)).select(
            columns
        )
    )
    edge_sets = run_concurrently(
        spark,
        {
            "frozen_tier": partial(_fit_tier_edges, tools_df),
            "refitted_tier": partial(_fit_tier_edges, current_df),
        },
    )

    def assign_tiers(column: str) -> DataFrame:
        tiered_df = drop_null_rows(current_df, column)
        for name, edges in edge_sets.items():
            tiered_df = TIERING.by_edges(tiered_df, {name: column}, edges)
        return tiered_df.select(lit(column).alias("column_name"), *edge_sets)

    transitions_df = summarise(
        union_all(map(assign_tiers, columns)),
        ["column_name", *edge_sets],
        tool_count=count("*"),
    )
    return transitions_df.withColumn(
        "share_pct", share_of_group("tool_count", ["column_name"])
    )


def _fit_tier_edges(unfilled_tools: DataFrame) -> Edges:
    return TIERING.read_edges(
        TIERING.edge_table(fill_missing_values(unfilled_tools), TIER_COLUMNS)
    )


def _build_category_mart(unfilled_tools: DataFrame) -> DataFrame:
    return category_mart(
        with_price_features(fill_missing_values(unfilled_tools), "is_freemium")
    )
