"""Standard data quality rules for the catalogue, and reports for diagnosing failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    min_by,
    when,
)

from toolscape.catalog import (
    COLUMNS,
    HIGHEST_PRICE,
    MAX_PRICE,
    MAX_RATING,
    STARTING_PRICE,
    VERTICALS,
)
from toolscape.operators.columns import require_columns, union_all, drop_null_rows
from toolscape.operators.expectations import (
    COUNT_COLUMNS,
    Between,
    Exists,
    InSet,
    Unique,
    SuiteResult,
    check_rules,
    top_unexpected_values,
    log_suite_result,
    find_violations,
)
from toolscape.operators.grouping import find_duplicate_keys, summarise
from toolscape.operators.joins import lookup_join
from toolscape.operators.profiling import check_rule_table, profile_columns
from toolscape.plans.cleaning import load_filled_tools
from toolscape.sources.scratch import materialize
from toolscape.sources.tables import load, load_raw_table

# The standard suite: an existence check for each catalogue column, plus seven value rules.
COLUMN_RULES = tuple(Exists(name) for name in COLUMNS)
VALUE_RULES = (
    Unique("tool_name"),
    Between("rating", 0, MAX_RATING, mostly=0.95),
    Between(STARTING_PRICE, 0, mostly=0.99),
    Between(HIGHEST_PRICE, 0, MAX_PRICE, mostly=0.99),
    InSet("vertical", VERTICALS),
    InSet("free_plan", (True, False)),
    Between("plan_count", 1, mostly=0.99),
)
STANDARD_SUITE = COLUMN_RULES + VALUE_RULES

# Cross-column inconsistencies that single-column rules cannot detect.
CONTRADICTIONS = {
    "highest_below_starting": f"{HIGHEST_PRICE} < {STARTING_PRICE}",
    "one_plan_two_prices": f"plan_count = 1 AND {HIGHEST_PRICE} > {STARTING_PRICE}",
    "one_plan_free_and_paid": f"plan_count = 1 AND free_plan AND {STARTING_PRICE} > 0",
    "paid_only_without_price": f"NOT free_plan AND {HIGHEST_PRICE} = 0",
}

SCORECARD_COLUMNS = ("column_name", *COUNT_COLUMNS, "success")
MAX_UNEXPECTED_VALUES = 20


def validate(listings: DataFrame) -> SuiteResult:
    """Run the standard suite. A missing catalogue column raises; failed rules only log warnings."""
    require_columns(listings, COLUMNS)
    return log_suite_result(check_rules(listings, STANDARD_SUITE))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each standard rule on the raw listings, and log the overall result."""
    report = materialize(
        check_rules(load_raw_table(spark, data_dir, "listings"), STANDARD_SUITE)
    )
    log_suite_result(report)
    return report


def quality_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the value rules per category to find segments that fail even when the full table passes."""
    listings = load_raw_table(spark, data_dir, "listings")
    return check_rules(listings, VALUE_RULES, ["category"]).select(
        "category", *SCORECARD_COLUMNS
    )


def quality_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the value rules before and after cleaning to show what it fixes and what imputation breaks."""
    stages = {
        "raw": load_raw_table(spark, data_dir, "listings"),
        "clean": load_filled_tools(
            spark, data_dir, ["category", *(rule.column for rule in VALUE_RULES)]
        ),
    }
    return union_all(
        check_rules(df, VALUE_RULES).select(
            lit(stage).alias("stage"), *SCORECARD_COLUMNS
        )
        for stage, df in stages.items()
    )


def configured_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw listings against the manually maintained suites in the ``quality_rules`` table."""
    listings = load_raw_table(spark, data_dir, "listings")
    return check_rule_table(listings, load_raw_table(spark, data_dir, "quality_rules"))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw listings that violate a value rule, so they can be corrected at the source."""
    violations = find_violations(
        load_raw_table(spark, data_dir, "listings"),
        VALUE_RULES,
        ["listing_id", "tool_name"],
    )
    return violations.select("listing_id", "column_name", "problem", "tool_name")


def contradictory_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw listings whose prices, plan count and free-plan flag are inconsistent, one row per problem.

    Cleaning masks some of these: a highest price below the starting price just gives a price range of 0.
    """
    problems = array(
        *(when(expr(condition), name) for name, condition in CONTRADICTIONS.items())
    )
    exploded = load(spark, data_dir, "listings").select(
        "listing_id",
        explode(problems).alias("problem"),
        "tool_name",
        "free_plan",
        STARTING_PRICE,
        HIGHEST_PRICE,
        "plan_count",
    )
    return drop_null_rows(exploded, "problem")


def unexpected_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent unexpected values for each value rule."""
    top_values = top_unexpected_values(
        load_raw_table(spark, data_dir, "listings"), VALUE_RULES, MAX_UNEXPECTED_VALUES
    )
    return top_values.select(
        "column_name", "sort_no", "text_value", "number_value", "occurrences"
    )


def duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicated name, the listing that deduplication keeps, and whether the duplicates conflict."""
    listings = load(spark, data_dir, "listings")
    duplicates = lookup_join(
        listings, find_duplicate_keys(listings, ["tool_name"]), ["tool_name"], "semi"
    )
    variants = duplicates.groupBy(*COLUMNS).agg(
        count("*").alias("copies"), F.min("listing_id").alias("first_id")
    )
    return summarise(
        variants,
        ["tool_name"],
        listing_count=F.sum("copies"),
        kept_listing_id=F.min("first_id"),
        kept_category=min_by("category", "first_id"),
        category_count=count_distinct("category"),
        conflicting=count("*") > 1,
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's missing values, cardinality, concentration and range to help define rules."""
    return profile_columns(load_raw_table(spark, data_dir, "listings"), COLUMNS)
