"""Track product changes over time using the ``listing_updates`` feed.

The feed may redeliver rows. Every query here deduplicates by key, so duplicates do not distort the results.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    exp,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    log,
    unix_micros,
    when,
    zeroifnull,
)

from toolscape.catalog import COLUMNS, NUMERIC_COLUMNS, STARTING_PRICE
from toolscape.functions.dates import utc_day, utc_month, utc_week
from toolscape.operators.columns import (
    fill_constants,
    nan_as_null,
    union_all,
    drop_null_rows,
)
from toolscape.operators.comparisons import survival_curve
from toolscape.operators.dedup import last_per_key
from toolscape.operators.grouping import Median, share_of_group, summarise
from toolscape.operators.history import build_version_history
from toolscape.operators.joins import lookup_join
from toolscape.operators.quantiles import exact_quantiles
from toolscape.operators.statistics import ks_distance
from toolscape.plans.cleaning import CONSTANT_FILLS, load_tools
from toolscape.plans.marts import pricing_tier, with_pricing_tier
from toolscape.sources.parquet import publish, publish_partitions
from toolscape.sources.scratch import materialize, scratch_path, scratch_scope
from toolscape.sources.tables import load_raw_table

# Sort keys for ordering updates by event time and by ingestion time.
RECENCY_ORDER = ("observed_at", "update_id")
ARRIVAL_ORDER = ("received_at", "update_id")

# The monitors drop updates received more than this many hours after they were observed.
MAX_DELAY_HOURS = 48

SNAPSHOT_COLUMNS = (
    "month_start",
    "vertical",
    "pricing_tier",
    "tool_count",
    "share_pct",
    "median_price",
)

_MICROS_PER_DAY = 86_400_000_000


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Convert NaN to null and keep the updates that have both a tool name and an observation time."""
    return drop_null_rows(nan_as_null(updates), "tool_name", "observed_at")


def delay_hours() -> Column:
    """Return the hours from observation to receipt, which are negative if the sender's clock ran ahead."""
    return expr("(unix_micros(received_at) - unix_micros(observed_at)) / 3600e6")


def load_updates(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Load valid updates, selecting ``tool_name``, ``observed_at``, ``update_id`` and the given columns."""
    return filter_valid_updates(
        load_raw_table(spark, data_dir, "listing_updates")
    ).select("tool_name", *RECENCY_ORDER, *columns)


def upsert_latest_updates(tools: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest valid update for each tool name into ``tools``."""
    latest = materialize(
        last_per_key(updates, ["tool_name"], RECENCY_ORDER).select(tools.columns)
    )
    return lookup_join(
        tools, latest.select("tool_name"), ["tool_name"], "anti"
    ).unionByName(latest)


def split_by_arrival(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a stored feed into batches covering equal ``received_at`` intervals, in chronological order."""
    micros = unix_micros("received_at")
    min_ts, max_ts = updates.agg(
        zeroifnull(F.min(micros)), zeroifnull(F.max(micros))
    ).first()
    boundaries = (
        min_ts + (max_ts + 1 - min_ts) * i // num_batches
        for i in range(num_batches + 1)
    )
    return [
        updates.filter(
            f"received_at >= timestamp_micros({start}) AND received_at < timestamp_micros({end})"
        )
        for start, end in pairwise(boundaries)
    ]


def price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the SCD Type 2 history of each product's starting price and free plan."""
    path = f"{output_dir or scratch_path(spark)}/price_history.parquet"
    tracked_columns = [STARTING_PRICE, "free_plan"]
    updates = fill_constants(
        load_updates(spark, data_dir, tracked_columns), CONSTANT_FILLS
    )
    deduped = last_per_key(updates, ["tool_name", "observed_at"], ["update_id"])
    with scratch_scope(spark):
        return publish(
            build_version_history(deduped, "tool_name", "observed_at", tracked_columns),
            path,
        ).rows


def price_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a starting price survival curve per pricing tier, showing how quickly catalogue prices go stale.

    ``surviving_pct`` is the share of prices still unchanged after ``age_days``. A price with no observed
    change is right-censored at its last observation, so products that leave the feed do not appear stable.
    """
    updates = drop_null_rows(
        load_updates(spark, data_dir, [STARTING_PRICE]), STARTING_PRICE
    )
    deduped = materialize(
        last_per_key(updates, ["tool_name", "observed_at"], ["update_id"])
    )
    last_seen = summarise(deduped, ["tool_name"], last_seen=F.max("observed_at"))
    prices = lookup_join(
        build_version_history(deduped, "tool_name", "observed_at", [STARTING_PRICE]),
        last_seen,
        ["tool_name"],
    )
    duration_sql = (
        "unix_micros(coalesce(valid_to, last_seen)) - unix_micros(valid_from)"
    )
    durations = with_pricing_tier(prices.filter(f"{duration_sql} > 0")).selectExpr(
        "pricing_tier",
        f"({duration_sql}) DIV {_MICROS_PER_DAY} AS age_days",
        "valid_to IS NOT NULL AS ended",
    )
    return survival_curve(durations, ["pricing_tier"], "age_days", "ended")


def pricing_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pricing tier transitions between the catalogue and each product's latest update."""
    latest = last_per_key(
        load_updates(spark, data_dir, [STARTING_PRICE]), ["tool_name"], RECENCY_ORDER
    )
    tools = load_tools(spark, data_dir, ["tool_name", STARTING_PRICE])
    prices = latest.select("tool_name", zeroifnull(STARTING_PRICE).alias("new")).join(
        tools.select("tool_name", zeroifnull(STARTING_PRICE).alias("old")),
        "tool_name",
        "left",
    )
    old, new = col("old"), col("new")
    tiers = {
        "from_tier": when(old.isNull(), "New").otherwise(pricing_tier(old)),
        "to_tier": pricing_tier(new),
    }
    change_aggs = {
        "raised_count": count_if(new > old),
        "lowered_count": count_if(new < old),
    }
    counts = summarise(
        prices.withColumns(tiers), list(tiers), tool_count=count("*"), **change_aggs
    )
    return counts.select(
        *tiers,
        "tool_count",
        share_of_group("tool_count", ["from_tier"]).alias("share_pct"),
        *change_aggs,
    )


def pricing_snapshots(
    tools: DataFrame, updates: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute month-end pricing tier snapshots per vertical. ``months`` holds the first day of each month.

    To avoid rebuilding the catalogue for every month, each product version gets a validity range.
    Identical versions are pre-aggregated, and only the counts are exploded by month.
    """
    columns = ["tool_name", "vertical", STARTING_PRICE]
    monthly = last_per_key(
        updates.withColumn("since", utc_month("observed_at")),
        ["tool_name", "since"],
        RECENCY_ORDER,
    )
    versions = union_all(
        [
            drop_null_rows(tools, "tool_name").select(*columns),
            monthly.select(*columns, "since"),
        ]
    )
    # Window partitions stay small: a tool has at most one version per month, however often it was observed.
    intervals = versions.withColumn(
        "until", lead("since").over(Window.partitionBy("tool_name").orderBy("since"))
    )
    cleaned = drop_null_rows(fill_constants(intervals, CONSTANT_FILLS), "vertical")
    counts = materialize(
        cleaned.groupBy("since", "until", "vertical", STARTING_PRICE).agg(
            count("*").alias("tools")
        )
    )
    calendar = lit(list(map(str, months))).cast("array<date>")
    valid_months_sql = "filter(calendar, m -> (since IS NULL OR since <= m) AND (until IS NULL OR m < until))"
    by_month = counts.withColumn("calendar", calendar).withColumn(
        "month_start", explode(expr(valid_months_sql))
    )
    keys = ["month_start", "vertical", "pricing_tier"]
    tiers = exact_quantiles(
        with_pricing_tier(by_month),
        keys,
        [STARTING_PRICE],
        {"median_price": 0.5},
        "tools",
    )
    share = share_of_group("value_count", ["month_start", "vertical"])
    return tiers.withColumns(
        {"tool_count": col("value_count"), "share_pct": share}
    ).select(*SNAPSHOT_COLUMNS)


def monthly_pricing_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Publish a snapshot partition per month with updates, or rebuild only ``months``, and return the table."""
    path = f"{output_dir or scratch_path(spark)}/pricing_snapshots.parquet"
    updates = load_updates(spark, data_dir, ["vertical", STARTING_PRICE])
    if months is None:
        months = sorted(updates.agg(collect_set(utc_month("observed_at"))).first()[0])
    with scratch_scope(spark):
        snapshots = pricing_snapshots(
            load_tools(spark, data_dir, ["tool_name", "vertical", STARTING_PRICE]),
            updates,
            months,
        )
        publish_partitions(
            snapshots, path, "month_start", [str(month) for month in months]
        )
    return spark.read.schema(snapshots.schema).parquet(path).select(*SNAPSHOT_COLUMNS)


def monthly_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise like-for-like price changes of paid products by month and vertical.

    A product's last known starting price of the month is compared with its previous one, if both are
    positive. ``price_ratio`` is the geometric mean of those ratios (a Jevons index). Unlike a median
    price, it is unaffected by cheap or expensive products entering the market.
    """
    updates = drop_null_rows(
        load_updates(spark, data_dir, ["vertical", STARTING_PRICE]), STARTING_PRICE
    )
    with_month = updates.withColumn("month_start", utc_month("observed_at"))
    monthly = last_per_key(
        with_month, ["tool_name", "month_start"], RECENCY_ORDER
    ).drop(*RECENCY_ORDER)
    tools = drop_null_rows(
        load_tools(spark, data_dir, ["tool_name", STARTING_PRICE]), "tool_name"
    )
    price = col(STARTING_PRICE)
    prev_price = col("earlier")
    # Window partitions stay small: a tool has at most one price per month, however often it was observed.
    lagged_price = lag(price).over(
        Window.partitionBy("tool_name").orderBy("month_start")
    )
    prices = union_all([tools.filter(price > 0), monthly]).withColumn(
        "earlier", lagged_price
    )
    return summarise(
        prices.filter((price > 0) & (prev_price > 0)),
        ["month_start", "vertical"],
        tool_count=count("*"),
        raised_count=count_if(price > prev_price),
        lowered_count=count_if(price < prev_price),
        price_ratio=exp(avg(log(price) - log(prev_price))),
    )


def update_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift of numeric columns from the catalogue, using each product's latest update per week."""
    updates = load_updates(spark, data_dir, NUMERIC_COLUMNS).withColumn(
        "week_start", utc_week("observed_at")
    )
    weekly = last_per_key(updates, ["week_start", "tool_name"], RECENCY_ORDER)
    return ks_distance(
        weekly,
        ["week_start"],
        load_tools(spark, data_dir, NUMERIC_COLUMNS),
        NUMERIC_COLUMNS,
    )


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise feed latency by day received, including how many updates arrived too late for the monitors."""
    feed = load_raw_table(spark, data_dir, "listing_updates")
    messages = feed.groupBy(
        "update_id",
        utc_day("received_at").alias("received_day"),
        delay_hours().alias("delay"),
    ).agg(count("*").alias("copies"))
    return summarise(
        materialize(messages.drop("update_id")),
        ["received_day"],
        update_count=count("*"),
        redelivered_count=F.sum("copies") - count("*"),
        undated_count=count_if(isnull("delay")),
        too_late_count=count_if(col("delay") > MAX_DELAY_HOURS),
        median_delay_hours=Median("delay"),
        max_delay_hours=F.max("delay"),
    )


def stale_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the tools whose latest update changes, populates or nulls out the catalogue value."""
    fields = [name for name in COLUMNS if name != "tool_name"]
    latest = last_per_key(
        load_updates(spark, data_dir, fields), ["tool_name"], RECENCY_ORDER
    )
    joined = (
        load_tools(spark, data_dir, COLUMNS)
        .alias("old")
        .join(latest.alias("new"), "tool_name")
    )
    count_exprs = (
        f"struct('{name}' AS column_name, count(*) AS tool_count, count_if(old.{name} != new.{name}) AS changed_count,"
        f" count_if(old.{name} IS NULL AND new.{name} IS NOT NULL) AS supplied_count,"
        f" count_if(old.{name} IS NOT NULL AND new.{name} IS NULL) AS lost_count)"
        for name in fields
    )
    return joined.selectExpr(f"inline(array({', '.join(count_exprs)}))")
