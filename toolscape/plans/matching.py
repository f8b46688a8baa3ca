"""Fuzzy matching to find name variants, typos in names and categories, and rebranded products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    length,
    min_by,
    regexp_replace,
    struct,
)

from toolscape.functions.text import name_key, website_key
from toolscape.operators.columns import drop_null_rows
from toolscape.operators.components import cluster_by_shared_keys
from toolscape.operators.grouping import find_duplicate_keys, summarise
from toolscape.operators.joins import lookup_join, sparse_join
from toolscape.operators.typos import one_edit_pairs
from toolscape.plans.cleaning import load_tools
from toolscape.sources.scratch import materialize
from toolscape.sources.tables import load_raw_table

# Below this length, a single edit usually produces a different word rather than a typo.
MIN_TYPO_LENGTH = 5
VARIANT_SIZE_RATIO = 5


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of tool names that differ only in case, whitespace or Unicode form."""
    keyed_listings = materialize(
        load_raw_table(spark, data_dir, "listings").select(
            "listing_id",
            "tool_name",
            "category",
            name_key(col("tool_name")).alias("key"),
        )
    )
    groups = summarise(
        lookup_join(
            keyed_listings,
            find_duplicate_keys(keyed_listings, ["key"]),
            ["key"],
            "semi",
        ),
        ["key"],
        first_listing_id=F.min("listing_id"),
        first_name=min_by("tool_name", "listing_id"),
        spelling_count=count_distinct("tool_name"),
        listing_count=count("*"),
        category_count=count_distinct("category"),
    )
    return groups.filter(col("spelling_count") > 1).drop("key")


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of tools in the same category whose normalised names are one edit apart."""
    tools = drop_null_rows(
        load_tools(spark, data_dir, ["listing_id", "tool_name", "category"]), "category"
    )
    tool_struct = struct("listing_id", "tool_name").alias("tool")
    keyed_tools = materialize(
        tools.select("category", name_key(col("tool_name")).alias("key"), tool_struct),
        dense=True,
    )
    pairs = materialize(
        one_edit_pairs(
            keyed_tools.filter(length("key") >= MIN_TYPO_LENGTH), ["category"], "key"
        )
    )
    matched_keys = pairs.selectExpr(
        "category", "explode(array(text_a, text_b)) AS key"
    ).distinct()
    matched_tools = materialize(
        sparse_join(keyed_tools, matched_keys, ["category", "key"], "semi")
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            matched_tools.toDF("category", f"text_{side}", f"tool_{side}"),
            ["category", f"text_{side}"],
        )
    first = least("tool_a", "tool_b")
    second = greatest("tool_a", "tool_b")
    return pairs.select(
        first["listing_id"].alias("first_listing_id"),
        second["listing_id"].alias("second_listing_id"),
        "category",
        first["tool_name"].alias("first_name"),
        second["tool_name"].alias("second_name"),
    )


def category_spelling_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for likely misspellings, which split a category across several mart rows.

    A category is a variant if, ignoring case, whitespace and punctuation, it is within one edit of a
    category at least five times its size. The largest matching category is suggested.
    """
    sizes = summarise(
        load_tools(spark, data_dir, ["category"]), ["category"], tool_count=count("*")
    )
    match_key = regexp_replace(name_key(col("category")), r"[^\p{L}\p{N}]", "")
    categories = materialize(sizes.withColumn("key", match_key)).filter(
        col("key") != ""
    )
    sort_key = struct((-col("tool_count")).alias("rank"), "category", "tool_count")
    largest_per_key = summarise(categories, ["key"], leader=F.min(sort_key))
    typo_pairs = one_edit_pairs(
        categories.filter(length("key") >= MIN_TYPO_LENGTH), [], "key"
    )
    symmetric_pairs = typo_pairs.selectExpr(
        "stack(2, text_a, text_b, text_b, text_a) AS (misspelt, key)"
    )
    candidates = largest_per_key.union(
        symmetric_pairs.join(largest_per_key, "key").select("misspelt", "leader")
    )
    matched = categories.join(
        summarise(candidates, ["key"], best=F.min("leader")), "key"
    )
    return matched.filter(
        col("best.tool_count") >= VARIANT_SIZE_RATIO * col("tool_count")
    ).selectExpr(
        "category",
        "tool_count",
        "best.category AS suggested_category",
        "best.tool_count AS suggested_tool_count",
    )


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into connected components linked by a shared name or website."""
    match_keys = load_raw_table(spark, data_dir, "listings").select(
        "listing_id",
        name_key(col("tool_name")).alias("name"),
        website_key(col("website")).alias("page"),
    )
    clusters = materialize(
        cluster_by_shared_keys(materialize(match_keys), "listing_id", ["name", "page"])
    )
    non_root_members = clusters.filter("listing_id != cluster_id")
    sizes = summarise(non_root_members, ["cluster_id"], cluster_size=count("*") + 1)
    return lookup_join(clusters, sizes, ["cluster_id"]).fillna({"cluster_size": 1})
