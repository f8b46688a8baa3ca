"""Streaming jobs that monitor the feed's data quality and per-category activity by observation date."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    lag,
    least,
    lit,
    try_divide,
    unix_date,
)

from toolscape.functions.binning import map_labels
from toolscape.functions.dates import utc_day
from toolscape.functions.numeric import in_integers, percent_of
from toolscape.operators.columns import union_all, drop_null_rows
from toolscape.operators.expectations import (
    COUNT_COLUMNS,
    check_rules,
    within_tolerance,
)
from toolscape.operators.grouping import summarise
from toolscape.plans.quality import VALUE_RULES
from toolscape.sources.batches import DatePartitionedTable
from toolscape.sources.keyed import BucketedKeyedTable
from toolscape.sources.scratch import scratch_path, store
from toolscape.streaming.feed import (
    DeduplicatedStreamJob,
    replay_feed,
    filter_on_time_updates,
)

log = logging.getLogger(__name__)

# Tool names repeat in the feed by design and its flags are already typed, so those two rules do not apply.
FEED_RULES = tuple(
    rule for rule in VALUE_RULES if rule.column not in ("tool_name", "free_plan")
)

WINDOW_DAYS = 7


class DailyQualityJob(DeduplicatedStreamJob):
    """Maintains a data quality result per day and rule. Rule failures are logged and never stop the stream."""

    KEYS = ("observed_day", "column_name")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._days = BucketedKeyedTable(spark, f"{folder}/daily_quality", self.KEYS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        updates_df = filter_on_time_updates(
            stream_df, [rule.column for rule in FEED_RULES]
        )
        return updates_df.withColumn("observed_day", utc_day("observed_at")).drop(
            "observed_at"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._days.has(batch_id):
            return
        batch_counts = store(
            check_rules(batch_df, FEED_RULES, ["observed_day"]).select(
                *self.KEYS, *COUNT_COLUMNS
            )
        )
        count_dfs = (
            [batch_counts.rows, self._days.lookup(batch_counts)]
            if self._days.exists()
            else [batch_counts.rows]
        )
        totals_df = summarise(
            union_all(count_dfs),
            self.KEYS,
            **{column: F.sum(column) for column in COUNT_COLUMNS},
        )
        min_pass_rate = map_labels(
            col("column_name"), {rule.column: rule.mostly for rule in FEED_RULES}
        )
        success = within_tolerance(
            expr("element_count - missing_count"),
            col("unexpected_count"),
            min_pass_rate,
        )
        self._days.put(batch_id, totals_df.withColumn("success", success))
        failed_df = self._days.changes(batch_id).filter("NOT success")
        for rule in summarise(
            failed_df, ["column_name"], days=count("*"), last=F.max("observed_day")
        ).collect():
            log.warning(
                "Rule on %s fails on %d updated days, last on %s",
                rule.column_name,
                rule.days,
                rule.last,
            )

    def result(self) -> DataFrame:
        return self._days.read()


class RollingCategoryMetricsJob(DeduplicatedStreamJob):
    """Maintains per-category metrics over seven-day sliding windows, one starting on each date.

    Streaming aggregations do not support exact distinct counts. Instead, each batch is pre-aggregated by day and
    tool name and partitioned by day, and the affected windows are recomputed from only the days they cover.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._daily = DatePartitionedTable(spark, f"{folder}/daily_totals")
        self._windows = BucketedKeyedTable(
            spark, f"{folder}/rolling_categories", ["window_start", "category"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        updates_df = filter_on_time_updates(
            drop_null_rows(stream_df, "category"),
            ["category", "tool_name", "rating", "free_plan"],
        )
        return updates_df.withColumn("day", unix_date(utc_day("observed_at"))).drop(
            "observed_at"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_df = batch_df.groupBy("day", "category", "tool_name").agg(
            count("*").alias("updates"),
            count("rating").alias("rated"),
            F.sum("rating").alias("rating_sum"),
            count_if("free_plan").alias("free"),
        )
        window_starts = _expand_days_by_window(
            self._daily.append(batch_id, totals_df), -1
        )
        metrics_df = _aggregate_window_metrics(
            self._daily.read(_expand_days_by_window(window_starts, 1))
            if window_starts
            else totals_df
        )
        self._windows.put(
            batch_id,
            metrics_df.filter(in_integers("unix_date(window_start)", window_starts)),
        )

    def result(self) -> DataFrame:
        return self._windows.read()


def _expand_days_by_window(days: Iterable[int], direction: int) -> set[int]:
    """Return the given days plus the ``WINDOW_DAYS - 1`` days before (direction -1) or after (direction 1) each."""
    return {day + direction * offset for day in days for offset in range(WINDOW_DAYS)}


def _aggregate_window_metrics(totals_df: DataFrame) -> DataFrame:
    """Aggregate daily totals into sliding windows without exploding each tool name into seven rows.

    A name is counted only on its first day in a window, that is, in windows starting after its previous occurrence.
    """
    sum_exprs = {
        column: F.sum(column) for column in ("updates", "rated", "rating_sum", "free")
    }
    previous_day = lag("day").over(
        Window.partitionBy("category", "tool_name").orderBy("day")
    )
    gaps_df = totals_df.withColumn(
        "gap", least(col("day") - previous_day, lit(WINDOW_DAYS))
    )
    daily_df = summarise(
        gaps_df, ["category", "day", "gap"], names=count("tool_name"), **sum_exprs
    )
    exploded_df = daily_df.withColumn("age", explode(lit(list(range(WINDOW_DAYS)))))
    return summarise(
        exploded_df.withColumn(
            "window_start", date_from_unix_date(col("day") - col("age"))
        ),
        ["window_start", "category"],
        update_count=sum_exprs["updates"],
        tool_count=expr("sum(IF(age < gap, names, 0))"),
        avg_rating=try_divide(sum_exprs["rating_sum"], sum_exprs["rated"]),
        free_plan_pct=percent_of(sum_exprs["free"], sum_exprs["updates"]),
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored feed and return the daily data quality results."""
    return replay_feed(
        DailyQualityJob(spark, output_dir or scratch_path(spark)), data_dir
    )


def stream_rolling_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored feed and return rolling seven-day metrics for each category."""
    return replay_feed(
        RollingCategoryMetricsJob(spark, output_dir or scratch_path(spark)), data_dir
    )
