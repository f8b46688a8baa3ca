"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import plan, sample_dir
from toolscape.catalog import COLUMN_TYPES
from toolscape.operators.grouping import Median, summarise
from toolscape.operators.imputation import MedianFill, median_table
from toolscape.operators.joins import lookup_join
from toolscape.operators.ranking import sum_before, top_per_group, with_running
from toolscape.plans.cleaning import clean_listings, load_tools
from toolscape.plans.marts import MARTS
from toolscape.plans.reports import headline_figures
from toolscape.plans.steps import range_results
from toolscape.plans.updates import split_by_arrival
from toolscape.sources.csv import parse_records, read_headers
from toolscape.sources.files import Folder
from toolscape.sources.scratch import materialize, store
from toolscape.sources.tables import load


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan(df), re.MULTILINE))


@pytest.fixture
def tables() -> str:
    return sample_dir("sf0.001")


def test_deduplication_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, tables
):
    tools = load_tools(spark, tables, ["rating"])
    assert (
        "ReadSchema: struct<listing_id:bigint,tool_name:string,rating:double>"
        in plan(tools)
    )
    assert "partial_min(struct(" in plan(tools)
    assert count_shuffles(tools) == 1


def test_imputation_and_features_add_no_shuffles_or_python_udfs(spark, tables):
    clean = clean_listings(load(spark, tables, "listings"))
    assert count_shuffles(clean) == 0
    assert not re.search("Python|NestedLoop|Cartesian", plan(clean))


def test_all_range_rules_share_one_scan(spark, tables):
    assert plan(range_results(spark, tables)).count("ReadSchema") == 1


def test_median_does_not_collect_group_values(either, tables):
    medians = summarise(
        load(either, tables, "listings"), ["category"], middle=Median("rating")
    )
    assert not re.search("percentile|collect_", plan(medians))


def median_plan_counts(clean: DataFrame) -> DataFrame:
    return median_table(clean, [MedianFill("plan_count", by="category")])


@pytest.mark.parametrize(
    "summary", [*MARTS.values(), headline_figures, median_plan_counts]
)
def test_each_summary_scans_clean_table_once(spark, tables, summary):
    clean = materialize(clean_listings(load(spark, tables, "listings")))
    scanned_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            scanned_rows.add(len(batch))
            yield batch

    summary(clean.mapInArrow(count_rows, clean.schema)).collect()
    assert scanned_rows.value == clean.count()


@pytest.mark.parametrize(
    "value", ["repeat('x', 1000000)", "array(struct(map(1, repeat('x', 1000000))))"]
)
def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, value):
    lookup = store(spark.range(70, numPartitions=1).selectExpr("id", f"{value} AS v"))
    assert (
        Folder(spark, lookup.rows.inputFiles()[0]).byte_count()
        < 5_000_000
        < 70_000_000
        < lookup.byte_count
    )
    assert "Broadcast" not in plan(lookup_join(spark.range(9999), lookup, ["id"]))


def test_only_small_lookups_are_broadcast(spark, distributed):
    assert "Broadcast" in plan(lookup_join(spark.range(9), spark.range(3), ["id"]))
    assert "Broadcast" not in plan(
        lookup_join(distributed.range(9), distributed.range(3), ["id"])
    )


def test_salted_lookup_join_preserves_column_pruning(distributed, tables):
    listings = load(distributed, tables, "listings")
    joined = lookup_join(listings, listings.groupBy("category").count(), ["category"])
    assert "ReadSchema: struct<category:string,rating:double>" in plan(
        joined.select("rating", "count")
    )


def test_read_headers_does_not_sort_lines(spark, tables):
    assert "Sort" not in plan(read_headers(load(spark, tables, "feed_lines")))


def test_running_totals_sort_slices_instead_of_whole_groups(distributed):
    df = distributed.range(100).withColumn("key", lit("hot"))
    physical_plan = plan(with_running(df, ["key"], ["id"], total=sum_before("id")))
    assert set(re.findall(r"windowspecdefinition\((\w+)#", physical_plan)) == {
        "_slice",
        "_group",
    }


def test_top_per_group_applies_limit_before_shuffle(spark, tables):
    top_df = top_per_group(
        load(spark, tables, "listings"), ["category"], ["listing_id"], 5
    )
    assert re.search(r"row_number\(\), 5, Partial", plan(top_df))


def test_feed_batch_filter_is_pushed_down(spark, tables):
    first_batch, _ = split_by_arrival(load(spark, tables, "listing_updates"), 2)
    assert re.search(r"PushedFilters: .*LessThan\(received_at", plan(first_batch))


def test_csv_parsing_codegen_stays_below_jit_method_size_limit(spark, tables):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    lines = load(session, tables, "feed_lines")
    code = plan(
        parse_records(lines, store(read_headers(lines)), COLUMN_TYPES), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_csv_parsing_casts_each_number_once(spark):
    lines = spark.range(3).selectExpr(
        "id AS line_id", "'a.csv' AS file_name", "IF(id = 0, 'n,x', '1,2') AS line_text"
    )
    records = parse_records(
        lines, store(read_headers(lines)), {"n": "bigint", "x": "double"}
    )
    assert sorted(re.findall(r"cast\(_text_(\w)#\d+ as double\)", plan(records))) == [
        "n",
        "x",
    ]
