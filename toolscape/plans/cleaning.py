"""Transform raw listings into the clean table.

A *tool* is the first listing for a ``tool_name``. Cleaning deduplicates listings, imputes nulls and derives
six features, in that order, so medians exclude duplicates and tier edges include the imputed values.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from toolscape.catalog import (
    COLUMN_TYPES,
    COLUMNS,
    HIGHEST_PRICE,
    NUMERIC_COLUMNS,
    STARTING_PRICE,
    TIER_QUANTILES,
    TIERS,
)
from toolscape.functions.binning import map_labels
from toolscape.functions.numeric import (
    clipped_spread,
    finite_or_null,
    freemium_flag,
    safe_ratio,
    log_price,
)
from toolscape.operators.columns import (
    cast_types,
    fill_constants,
    nan_as_null,
    drop_null_rows,
)
from toolscape.operators.dedup import first_per_key, deduplicate_wide_rows
from toolscape.operators.grouping import summarise
from toolscape.operators.imputation import (
    MedianFill,
    Medians,
    fill_medians,
    fit_medians,
    impute,
    median_table,
)
from toolscape.operators.tiers import Edges, QuantileBinner
from toolscape.sources.parquet import publish, read_table_with_size
from toolscape.sources.scratch import materialize, scratch_path, scratch_scope, store
from toolscape.sources.tables import load, load_raw_table

log = logging.getLogger(__name__)

CONSTANT_FILLS = {
    "free_plan": False,
    STARTING_PRICE: 0.0,
    "plan_count": 0,
    "features_count": 0,
}
PRICE_FILL = MedianFill(HIGHEST_PRICE, by="category", default=0.0)
RATING_FILL = MedianFill("rating")
MEDIAN_FILLS = (PRICE_FILL, RATING_FILL)

TIERING = QuantileBinner(TIER_QUANTILES, TIERS)
TIER_COLUMNS = {"rating_tier": "rating", "features_tier": "features_count"}
_FITTED_COLUMNS = ("category", HIGHEST_PRICE, *TIER_COLUMNS.values())

# The derived columns of the clean table, in order.
FEATURES = (
    "price_range_usd",
    "price_per_feature_usd",
    "is_freemium",
    "rating_tier",
    "features_tier",
    "log_highest_price",
)


def deduplicate(listings: DataFrame) -> DataFrame:
    """Keep the listing with the lowest ``listing_id`` for each tool name."""
    return first_per_key(listings, ["tool_name"], ["listing_id"])


def fill_missing_values(tools: DataFrame) -> DataFrame:
    """Impute nulls in the catalogue columns present, using the input's medians and constant defaults."""
    fills = [fill for fill in MEDIAN_FILLS if fill.column in tools.columns]
    return fill_constants(impute(tools, fills), CONSTANT_FILLS)


def with_price_features(tools: DataFrame, *feature_names: str) -> DataFrame:
    """Add the requested row-level price features, or all four by default."""
    starting_price = col(STARTING_PRICE)
    highest_price = col(HIGHEST_PRICE)
    features = {
        "price_range_usd": clipped_spread(highest_price, starting_price),
        "price_per_feature_usd": safe_ratio(starting_price, col("features_count"), 4),
        "is_freemium": freemium_flag(col("free_plan"), starting_price),
        "log_highest_price": log_price(highest_price),
    }
    return tools.withColumns(
        {name: features[name] for name in feature_names or features}
    )


@dataclass(frozen=True)
class CleaningCounts:
    """Metrics for a cleaning run: rows read, duplicates dropped and nulls found after deduplication."""

    raw_rows: int
    duplicates_dropped: int
    null_starting_price: int
    null_highest_price: int
    null_rating: int

    def log(self) -> None:
        log.info(
            "Read %d listings and dropped %d duplicates",
            self.raw_rows,
            self.duplicates_dropped,
        )
        null_counts = (
            self.null_starting_price,
            self.null_highest_price,
            self.null_rating,
        )
        log.info(
            "Filled %d starting prices, %d highest prices and %d ratings", *null_counts
        )


def clean_listings(listings: DataFrame) -> DataFrame:
    """Build the clean table from raw listings. Non-catalogue columns pass through regardless of their names."""
    return clean_and_count(listings)[0]


def clean_and_count(listings: DataFrame) -> tuple[DataFrame, CleaningCounts]:
    """Return the clean table and its cleaning metrics. Scans ``listings`` several times."""
    safe_names = (
        name if name in ("listing_id", *COLUMNS) else f"_extra_{i}"
        for i, name in enumerate(listings.columns)
    )
    typed = cast_types(nan_as_null(listings.toDF(*safe_names)), COLUMN_TYPES)
    metrics = {
        "raw_rows": F.sum("_listings"),
        "duplicates_dropped": F.sum("_listings") - count("*"),
        "null_starting_price": count_if(isnull(STARTING_PRICE)),
        "null_highest_price": count_if(isnull(HIGHEST_PRICE)),
        "null_rating": count_if(isnull("rating")),
    }
    observation = Observation()
    tools = deduplicate_wide_rows(
        typed, ["tool_name"], ["listing_id"], count_as="_listings"
    )
    observed = tools.select("_listings", STARTING_PRICE, *_FITTED_COLUMNS)
    observed = observed.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    fit_input = materialize(observed.select(*_FITTED_COLUMNS))
    counts = CleaningCounts(
        **{name: value or 0 for name, value in observation.get.items()}
    )
    counts.log()
    return (
        FrozenCleaning.fit(fit_input)
        .clean(tools.drop("_listings"))
        .toDF(*listings.columns, *FEATURES),
        counts,
    )


def load_tools(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Load deduplicated tools without imputation, reading and shuffling only the required columns."""
    required_columns = dict.fromkeys(["listing_id", "tool_name", *columns])
    return deduplicate(
        load(spark, data_dir, "listings").select(*required_columns)
    ).select(*columns)


def load_filled_tools(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Load the given tool columns and impute nulls. The tools are materialized, so rescans are cheap."""
    return fill_missing_values(materialize(load_tools(spark, data_dir, columns)))


def load_tools_for_counting(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Load imputed tools for aggregations that only count names. Blanking names cuts storage severalfold."""
    tools = load_tools(spark, data_dir, columns).withColumn(
        "tool_name", when(isnotnull("tool_name"), "")
    )
    return fill_missing_values(materialize(tools))


@dataclass(frozen=True)
class FrozenCleaning:
    """Medians and tier edges fitted on one batch, used for row-level cleaning of that batch or later data."""

    medians: Medians
    edges: Edges

    @classmethod
    def fit(cls, tools: DataFrame) -> "FrozenCleaning":
        """Fit medians and tier edges from unimputed tools. Scans ``tools`` several times."""
        medians = fit_medians(tools, MEDIAN_FILLS)
        return cls(medians, TIERING.read_edges(_build_tier_edge_table(tools, medians)))

    @staticmethod
    def save(tools: DataFrame, path: str) -> None:
        """Fit medians and tier edges from unimputed tools and publish them as a single table."""
        with scratch_scope(tools.sparkSession):
            tools = materialize(tools.select(*_FITTED_COLUMNS))
            medians = store(median_table(tools, MEDIAN_FILLS))
            edges = _build_tier_edge_table(tools, Medians.from_table(medians))
            publish(medians.rows.unionByName(edges, allowMissingColumns=True), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FrozenCleaning":
        saved = read_table_with_size(spark, path)
        medians = Medians.from_table(
            saved.narrowed(drop_null_rows(saved.rows, "median"))
        )
        return cls(medians, TIERING.read_edges(saved.rows.filter(isnull("median"))))

    def clean(self, listings: DataFrame) -> DataFrame:
        """Impute nulls and derive features for each row independently, without dropping any rows."""
        imputed = fill_constants(
            fill_medians(nan_as_null(listings), MEDIAN_FILLS, self.medians),
            CONSTANT_FILLS,
        )
        tiered = TIERING.by_edges(imputed, TIER_COLUMNS, self.edges)
        return with_price_features(tiered).select(*listings.columns, *FEATURES)


def _build_tier_edge_table(tools: DataFrame, medians: Medians) -> DataFrame:
    """Compute tier edges after imputation. Prices are not tiered, so the join to category medians is skipped."""
    imputed = fill_constants(
        fill_medians(tools, [RATING_FILL], medians), CONSTANT_FILLS
    )
    return TIERING.edge_table(imputed, TIER_COLUMNS)


def clean_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the clean table and return a DataFrame that reads the published output."""
    path = f"{output_dir or scratch_path(spark)}/catalog_clean.parquet"
    listings = load_raw_table(spark, data_dir, "listings").select(
        "listing_id", *COLUMNS
    )
    with scratch_scope(spark):
        return publish(clean_listings(listings), path).rows


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw listing for each tool name, with the number of duplicates dropped."""
    listings = load_raw_table(spark, data_dir, "listings").select(
        "listing_id", *COLUMNS
    )
    return first_per_key(
        listings, ["tool_name"], ["listing_id"], dropped_count=count("*") - 1
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row cleaning summary. Imputation sources are inferred from counts, without computing medians."""
    listings = load(spark, data_dir, "listings").select(
        "listing_id",
        "tool_name",
        "category",
        *(
            isnull(name).alias(name)
            for name in (STARTING_PRICE, HIGHEST_PRICE, "rating")
        ),
    )
    tools = first_per_key(listings, ["tool_name"], ["listing_id"], listings=count("*"))
    category_counts = tools.groupBy("category").agg(
        F.sum("listings").alias("listings"),
        count("*").alias("tools"),
        count_if(STARTING_PRICE).alias("no_starting"),
        count_if(HIGHEST_PRICE).alias("no_highest"),
        count_if("rating").alias("no_rating"),
    )

    def sum_or_zero(column: Column | str) -> Column:
        return zeroifnull(F.sum(column))

    category_fill_count = sum_or_zero(
        expr("IF(category IS NOT NULL AND no_highest < tools, no_highest, 0)")
    )
    fallback_fill_count = sum_or_zero("no_highest") - category_fill_count
    has_any_price = sum_or_zero("no_highest") < sum_or_zero("tools")
    return summarise(
        category_counts,
        [],
        raw_rows=sum_or_zero("listings"),
        clean_rows=sum_or_zero("tools"),
        duplicates_dropped=sum_or_zero("listings") - sum_or_zero("tools"),
        null_starting_price=sum_or_zero("no_starting"),
        null_highest_price=sum_or_zero("no_highest"),
        null_rating=sum_or_zero("no_rating"),
        filled_from_category=category_fill_count,
        filled_from_overall=when(has_any_price, fallback_fill_count).otherwise(0),
        filled_with_zero=when(has_any_price, 0).otherwise(fallback_fill_count),
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute prices and ratings for all listings, including duplicates, and record each value's source."""
    listings = load(spark, data_dir, "listings").select(
        "listing_id", "category", STARTING_PRICE, HIGHEST_PRICE, "rating"
    )
    source_labels = {
        "given": "given",
        "group": "category",
        "overall": "overall",
        "default": "zero",
    }
    return impute(listings, MEDIAN_FILLS, with_sources=True).select(
        "listing_id",
        coalesce(STARTING_PRICE, lit(CONSTANT_FILLS[STARTING_PRICE])).alias(
            STARTING_PRICE
        ),
        when(isnull(STARTING_PRICE), "zero")
        .otherwise("given")
        .alias("starting_source"),
        HIGHEST_PRICE,
        map_labels(col(f"{HIGHEST_PRICE}_source"), source_labels).alias(
            "highest_source"
        ),
        "rating",
        "rating_source",
    )


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's mean highest price and mean rating before and after imputation."""
    tools = materialize(
        load_tools(spark, data_dir, ["category", HIGHEST_PRICE, "rating"])
    )
    imputed = fill_missing_values(
        tools.withColumns(
            {"given_highest": col(HIGHEST_PRICE), "given_rating": col("rating")}
        )
    )
    return summarise(
        imputed,
        ["category"],
        tool_count=count("*"),
        missing_highest=count_if(isnull("given_highest")),
        missing_rating=count_if(isnull("given_rating")),
        avg_highest_before=avg("given_highest"),
        avg_highest_after=avg(HIGHEST_PRICE),
        avg_rating_before=avg("given_rating"),
        avg_rating_after=avg("rating"),
    )


def recoverable_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find imputed values that could be recovered from a dropped duplicate listing.

    Each row pairs the ``filled_value`` with ``later_value``, the first non-null value among the duplicates.
    """
    listings = load(spark, data_dir, "listings").select(
        "listing_id", "tool_name", "category", *NUMERIC_COLUMNS
    )

    def first_non_null(name: str) -> Column:
        candidate = expr(
            f"struct(listing_id AS later_listing_id, double({name}) AS later_value)"
        )
        return F.min(when(isnotnull(name), candidate))

    first_values = {f"first_{name}": first_non_null(name) for name in NUMERIC_COLUMNS}
    # Keep only values from later listings, so these columns are mostly null and take little disk space.
    later_values = {
        name: expr(f"IF({name}.later_listing_id > listing_id, {name}, NULL)")
        for name in first_values
    }
    tools = materialize(
        first_per_key(
            listings, ["tool_name"], ["listing_id"], **first_values
        ).withColumns(later_values)
    )
    stack_args = ", ".join(
        f"'{name}', double({name}), first_{name}" for name in NUMERIC_COLUMNS
    )
    unpivoted = fill_missing_values(tools).selectExpr(
        "listing_id",
        "tool_name",
        f"stack({len(first_values)}, {stack_args}) AS (column_name, filled_value, later)",
    )
    return (
        drop_null_rows(unpivoted, "tool_name", "later")
        .select("*", "later.*")
        .drop("later")
    )


def tiers_within_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tool a rating tier and a features tier within its category."""
    tools = load_filled_tools(
        spark, data_dir, ["listing_id", "category", *TIER_COLUMNS.values()]
    )
    tiered = TIERING.within(
        drop_null_rows(tools, "category"), TIER_COLUMNS, ["category"]
    )
    return tiered.select("listing_id", "category", *TIER_COLUMNS)


def order_total_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply median imputation and quantile binning to order totals, a high-cardinality column."""
    orders = load_raw_table(spark, data_dir, "orders").select(
        "o_orderkey",
        "o_orderpriority",
        finite_or_null(col("o_totalprice")).alias("order_total"),
    )
    # Medians of a high-cardinality column take several passes, so check for nulls first.
    if not orders.filter(isnull("order_total")).isEmpty():
        orders = impute(
            orders, [MedianFill("order_total", by="o_orderpriority", default=0.0)]
        )
    return TIERING.overall(orders, {"total_tier": "order_total"}).drop(
        "o_orderpriority"
    )
