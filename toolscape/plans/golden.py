"""Entity resolution: merge renamed, misspelt and relisted catalogue and feed entries into golden records.

Records with the same normalised name and web page form a *profile*. Two profiles match if they satisfy
a blocking rule, or *anchor* (same name, same page, or names one edit apart), and their other attributes
agree more than expected by chance. Distinct products that share only a name or a storefront URL
are therefore not merged, even if both are free and have three plans.

Most records have no match, and their measure columns are never shuffled. Most of the rest belong to a profile
with no matches and no conflicting text values, and are resolved in a single aggregation.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    substring_index,
    trim,
    when,
)

from toolscape.catalog import (
    COLUMNS,
    HIGHEST_PRICE,
    MAX_PRICE,
    MAX_RATING,
    NUMERIC_COLUMNS,
    STARTING_PRICE,
    VERTICALS,
)
from toolscape.functions.binning import map_labels
from toolscape.functions.text import name_key, website_key
from toolscape.operators.columns import nan_as_null, union_all, drop_null_rows
from toolscape.operators.components import connected_components, find_shared_keys
from toolscape.operators.joins import hot_key_condition, lookup_join, sparse_join
from toolscape.operators.linkage import build_match_edges
from toolscape.operators.sieve import KeySieve
from toolscape.operators.typos import one_edit_pairs
from toolscape.plans.matching import MIN_TYPO_LENGTH
from toolscape.session import run_concurrently
from toolscape.sources.parquet import publish
from toolscape.sources.scratch import materialize, scratch_path, scratch_scope, store
from toolscape.sources.tables import load_raw_table

# Additional match weight required for each anchor. Seven bits is a 1 in 128 probability of agreeing by chance.
MATCH_THRESHOLD_BITS = {"name": 7, "page": 7, "typo": 9}
COMPARED_COLUMNS = ("category", *NUMERIC_COLUMNS)

IDENTITY_KEYS = ("name", "page")
VOTED_COLUMNS = ("tool_name", "category", "vertical", "website")
MEASURE_COLUMNS = tuple(name for name in COLUMNS if name not in VOTED_COLUMNS)
GOLDEN_COLUMNS = (
    "product_id",
    *COLUMNS,
    "listing_count",
    "update_count",
    "last_observed_at",
)

_SMALL_GROUP_THRESHOLD = 100


def resolve_products(
    listings: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the golden records and a mapping from ``source`` and ``source_id`` to ``product_id``.

    A product's ID refers to its earliest record, e.g. ``catalog:17``. Each measure takes the latest valid
    value, falling back to the latest non-null value.
    """
    records = _assign_node_ids(_combine_sources(listings, updates))
    grouped = records.filter("grouped").drop("node")
    singletons = records.filter("NOT grouped")
    group_profiles = materialize(
        _build_group_profiles(records.filter("grouped")), dense=True
    )
    components = store(
        _link_profiles(
            union_all([group_profiles, _build_singleton_profiles(singletons)])
        )
    )

    group_profiles = sparse_join(group_profiles, components, ["node"])
    group_profiles = group_profiles.withColumn(
        "product", coalesce("product", when(col("disputed"), col("node")))
    )
    resolved = group_profiles.filter(isnull("product"))
    unresolved = drop_null_rows(group_profiles, "product")
    unresolved_records = sparse_join(
        grouped, unresolved.select(*IDENTITY_KEYS, "product"), IDENTITY_KEYS, "inner"
    )
    matched = materialize(
        union_all(
            [unresolved_records, sparse_join(singletons, components, ["node"], "inner")]
        ),
        dense=True,
    )
    merged = materialize(_merge_golden_records(matched))
    unmatched = _build_singleton_profiles(
        sparse_join(singletons, components, ["node"], "anti")
    )

    merged_members = lookup_join(
        matched, merged.select("product", "product_id"), ["product"]
    )
    resolved_members = lookup_join(
        grouped, resolved.select(*IDENTITY_KEYS, "product_id"), IDENTITY_KEYS, "inner"
    )
    members = union_all([merged_members, resolved_members, unmatched])
    measures = {name: coalesce(name, f"doubtful_{name}") for name in NUMERIC_COLUMNS}
    golden_records = union_all([merged, resolved, unmatched]).withColumns(measures)
    return golden_records.select(*GOLDEN_COLUMNS), members.select(
        "source", "source_id", "product_id"
    )


def golden_product_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the golden records and the record-to-product mapping, and return the golden records."""
    output_root = output_dir or scratch_path(spark)
    listings, updates = (
        load_raw_table(spark, data_dir, name)
        for name in ("listings", "listing_updates")
    )
    with scratch_scope(spark):
        golden_records, members = resolve_products(listings, updates)
        publish(members, f"{output_root}/product_members.parquet")
        return publish(golden_records, f"{output_root}/golden_products.parquet").rows


def _combine_sources(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Union listings with deduplicated updates, add match keys and move invalid numbers to ``doubtful_*`` columns."""
    catalog_records = listings.selectExpr(
        "'catalog' AS source", "listing_id AS source_id", *COLUMNS
    )
    feed_records = updates.selectExpr(
        "'update' AS source", "update_id AS source_id", "observed_at", *COLUMNS
    )
    validity_checks = {
        STARTING_PRICE: col(STARTING_PRICE) >= 0,
        HIGHEST_PRICE: col(HIGHEST_PRICE).between(0, MAX_PRICE),
        "plan_count": col("plan_count") > 0,
        "rating": col("rating").between(0, MAX_RATING),
        "features_count": col("features_count") >= 0,
        "tool_name": isnotnull("name"),
        "website": isnotnull("page"),
    }
    canonical_verticals = {vertical.lower(): vertical for vertical in VERTICALS}
    possible_duplicates, unique_updates = KeySieve.of_repeats(
        feed_records, ["source_id"]
    ).split(feed_records)
    return (
        nan_as_null(
            union_all(
                [
                    catalog_records,
                    unique_updates,
                    materialize(possible_duplicates.distinct()),
                ]
            )
        )
        .withColumns(
            {"name": name_key(col("tool_name")), "page": website_key(col("website"))}
        )
        .withColumns(
            {
                f"doubtful_{name}": when(~validity_checks[name], col(name))
                for name in NUMERIC_COLUMNS
            }
        )
        .withColumns(
            {
                name: when(condition, col(name))
                for name, condition in validity_checks.items()
            }
        )
        .withColumn(
            "vertical", map_labels(lower(trim("vertical")), canonical_verticals)
        )
    )


def _assign_node_ids(records: DataFrame) -> DataFrame:
    """Assign ``node`` IDs and materialize the records. Any record not flagged ``grouped`` is a guaranteed singleton."""
    duplicate_filter = KeySieve.of_repeats(records, IDENTITY_KEYS)
    is_grouped = F.expr("grouped AND name IS NOT NULL AND page IS NOT NULL")
    flagged = duplicate_filter.mark(records, "grouped").withColumns(
        {"grouped": is_grouped, "node": monotonically_increasing_id()}
    )
    # Most match keys can be derived from tool_name and website, so store only those that cannot.
    flagged = flagged.withColumns(
        {
            "page_start": F.expr("instr(lower(website), page)"),
            "page_size": length("page"),
        }
    )
    derived_keys = {
        "name": lower("tool_name"),
        "page": F.expr("substr(lower(website), page_start, page_size)"),
    }
    key_overrides = {
        key: when(~col(key).eqNullSafe(expr), col(key))
        for key, expr in derived_keys.items()
    }
    materialized = materialize(flagged.withColumns(key_overrides), dense=True)
    return materialized.withColumns(
        {key: coalesce(key, expr) for key, expr in derived_keys.items()}
    )


def _build_group_profiles(grouped: DataFrame) -> DataFrame:
    """Aggregate each profile's ``newest`` and ``oldest`` values and, unless its text is ``disputed``, its golden record.

    Both are needed because, after a rename, the new name's oldest values resemble the old name's newest.
    """
    snapshots = (
        struct(
            *(_pick_non_null_value(name, agg_func) for name in COMPARED_COLUMNS)
        ).alias(alias)
        for alias, agg_func in (("newest", max_by), ("oldest", min_by))
    )
    has_conflict = F.expr(
        " OR ".join(f"min({name}) < max({name})" for name in VOTED_COLUMNS)
    ).alias("disputed")
    text_aggs = (F.min(name).alias(name) for name in VOTED_COLUMNS)
    aggregates = [
        F.min("node").alias("node"),
        *snapshots,
        has_conflict,
        *text_aggs,
        *_product_aggregates(),
    ]
    # The aggregation buffers are larger than a few records, so only hot keys are pre-aggregated before the shuffle.
    is_hot_key = hot_key_condition(grouped, IDENTITY_KEYS, _SMALL_GROUP_THRESHOLD)
    splits = (
        grouped.filter(is_hot_key),
        grouped.filter(~is_hot_key).repartition(*IDENTITY_KEYS),
    )
    return union_all(split.groupBy(*IDENTITY_KEYS).agg(*aggregates) for split in splits)


def _build_singleton_profiles(singletons: DataFrame) -> DataFrame:
    """Build a profile from each singleton record without aggregating."""
    return singletons.withColumn("newest", struct(*COMPARED_COLUMNS)).selectExpr(
        "*",
        "source || ':' || source_id AS product_id",
        "bigint(source = 'catalog') AS listing_count",
        "bigint(source = 'update') AS update_count",
        "observed_at AS last_observed_at",
    )


def _link_profiles(profiles: DataFrame) -> DataFrame:
    """Map each matched profile's ``node`` to ``product``, its connected component ID. Omits unmatched profiles."""
    match_input = profiles.select(
        "node",
        *IDENTITY_KEYS,
        "newest",
        "oldest",
        substring_index("page", "/", 1).alias("host"),
    )
    blocking_tasks = {
        anchor: partial(_build_match_candidates, match_input, anchor)
        for anchor in MATCH_THRESHOLD_BITS
    }
    candidates = union_all(
        run_concurrently(profiles.sparkSession, blocking_tasks).values()
    )
    edges = build_match_edges(
        candidates, match_input.select("host", "newest.*"), ["host", *COMPARED_COLUMNS]
    )
    return connected_components(edges).withColumnRenamed("label", "product")


def _pick_non_null_value(column: str, agg_func: Callable) -> Column:
    """Return a group's latest non-null value with ``max_by``, or its earliest with ``min_by``."""
    recency = when(isnotnull(column), struct("observed_at", "source", "source_id"))
    return agg_func(column, recency).alias(column)


def _build_blocks(profiles: DataFrame, anchor: str) -> DataFrame:
    """Return the profiles that share the given anchor with another profile, labelled with a common ``block`` ID."""
    if anchor != "typo":
        keyed_profiles = drop_null_rows(profiles, anchor).select(
            "node", anchor, "newest", "oldest", "host"
        )
        possible_duplicates = materialize(
            KeySieve.of_repeats(keyed_profiles, [anchor]).caught(keyed_profiles)
        )
        shared_keys = find_shared_keys(
            possible_duplicates, [anchor], "node"
        ).withColumnRenamed("hub", "block")
        return lookup_join(possible_duplicates, shared_keys, [anchor], "inner")
    typo_pairs = one_edit_pairs(
        profiles.filter(length("name") >= MIN_TYPO_LENGTH), [], "name"
    )
    pair_blocks = typo_pairs.withColumn("block", monotonically_increasing_id())
    name_blocks = pair_blocks.selectExpr(
        "block", "explode(array(text_a, text_b)) AS name"
    )
    return sparse_join(profiles, name_blocks, ["name"], "inner")


def _build_match_candidates(profiles: DataFrame, anchor: str) -> DataFrame:
    """Build one anchor's candidates for ``build_match_edges``. Page blocks omit the host, which the page implies."""
    blocks = _build_blocks(profiles, anchor).withColumn(
        "figures", explode(array("newest", "oldest"))
    )
    return drop_null_rows(blocks, "figures").select(
        "node",
        struct(lit(anchor).alias("anchor"), "block").alias("block"),
        lit(MATCH_THRESHOLD_BITS[anchor]).alias("needed_bits"),
        "figures.*",
        *([] if anchor == "page" else ["host"]),
    )


def _merge_golden_records(matched: DataFrame) -> DataFrame:
    """Merge records per product. Measures change, so take the latest; text may be misspelt, so use a weighted vote."""
    return (
        matched.groupBy("product")
        .agg(*_product_aggregates())
        .join(_vote_on_text_columns(matched), "product", "left")
    )


def _product_aggregates() -> list[Column]:
    """Return the aggregate expressions for a product's ID, counts and measures."""
    earliest_record = F.min(struct("source", "source_id"))
    is_identifiable = (count("*") > 1) | earliest_record["source_id"].isNotNull()
    return [
        when(
            is_identifiable,
            concat_ws(":", earliest_record["source"], earliest_record["source_id"]),
        ).alias("product_id"),
        count_if(col("source") == "catalog").alias("listing_count"),
        count_if(col("source") == "update").alias("update_count"),
        F.max("observed_at").alias("last_observed_at"),
        *(_pick_non_null_value(name, max_by) for name in MEASURE_COLUMNS),
        *(_pick_non_null_value(f"doubtful_{name}", max_by) for name in NUMERIC_COLUMNS),
    ]


def _vote_on_text_columns(matched: DataFrame) -> DataFrame:
    """Select each product's most common text values. A record counts double if its page contains its name's first word."""
    page_contains_name = col("page").contains(substring_index("name", " ", 1))
    weighted_values = matched.withColumn(
        "votes", when(page_contains_name, 2).otherwise(1)
    ).unpivot(
        ["product", "votes", "observed_at", "source_id"],
        list(VOTED_COLUMNS),
        "column",
        "text",
    )
    sort_key = struct(
        F.sum("votes"), F.max("observed_at"), bitwise_not(F.min("source_id")), "text"
    )
    scored_values = (
        drop_null_rows(weighted_values, "text")
        .groupBy("product", "column", "text")
        .agg(sort_key.alias("standing"))
    )
    top_values = (
        F.max(when(col("column") == name, col("standing")))["text"].alias(name)
        for name in VOTED_COLUMNS
    )
    return scored_values.groupBy("product").agg(*top_values)
