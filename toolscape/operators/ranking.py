"""Running aggregates, row numbers and top-k queries that avoid sorting a whole group in one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from toolscape.limits import max_task_rows
from toolscape.sources.scratch import Stored, materialize, store

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> RunningAggregate:
    """Return a running sum over all preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Return a running maximum over all preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.max, greatest)


def with_running(
    df: DataFrame, by: Sequence[str], order: Order, **folds: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate in ``folds``, computed over the preceding rows of each row's group.

    This is equivalent to a window over the preceding rows, but scales to groups of any size. The table is
    range-partitioned, the window runs within each partition, and a group that spans partitions carries its
    totals forward. ``order`` should uniquely identify the rows within a group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    window = _preceding_rows_window(["_slice", *by], order)
    running_columns = {
        name: agg.combine(
            agg.aggregate(agg.value).over(window), col(f"_carried_{name}")
        )
        for name, agg in folds.items()
    }
    return (
        _with_slice_offsets(partitioned_df, by, folds)
        .withColumns(running_columns)
        .select(*df.columns, *folds)
    )


def with_row_number(df: DataFrame | Stored, order: Order) -> DataFrame:
    """Add ``sort_no``, a global 1-based row number. Tables within the per-task row limit are sorted in one task."""
    stored = df if isinstance(df, Stored) else store(df)
    if stored.row_count <= max_task_rows(stored.rows.sparkSession):
        return stored.rows.coalesce(1).withColumn(
            "sort_no", F.row_number().over(Window.orderBy(*order)).cast("bigint")
        )
    numbered_df = with_running(stored.rows, [], order, sort_no=sum_before(lit(1)))
    return numbered_df.withColumn("sort_no", col("sort_no") + 1)


def top_rows(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, numbered in ``sort_no``. Only those rows go through the single-partition window."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).withColumn("sort_no", row_number.cast("bigint"))


def top_per_group(df: DataFrame, by: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered in ``sort_no``.

    For ``k`` up to 1,000 Spark applies the limit both before and after the shuffle, so even
    a very large group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_df = df.withColumn("sort_no", row_number).filter(col("sort_no") <= k)
    return top_df.withColumn("sort_no", col("sort_no").cast("bigint"))


def _preceding_rows_window(partition_by: Sequence[str], order: Order):
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_slice_offsets(
    partitioned_df: DataFrame, by: Sequence[str], folds: dict[str, RunningAggregate]
) -> DataFrame:
    """Add each aggregate's total over the preceding partitions of the row's group."""
    if len(partitioned_df.inputFiles()) <= 1:
        return partitioned_df.withColumns(
            {f"_carried_{name}": lit(None) for name in folds}
        )
    # A struct key makes the join null-safe, and also gives an ungrouped table a join key.
    keyed_df = partitioned_df.withColumn("_group", struct(lit(0), *by))
    totals_df = keyed_df.groupBy("_group", "_slice").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in folds.items())
    )
    window = _preceding_rows_window(["_group"], ["_slice"])
    offsets_df = totals_df.select(
        "_group",
        "_slice",
        count("*").over(window).alias("_earlier_slices"),
        *(
            agg.aggregate(name).over(window).alias(f"_carried_{name}")
            for name, agg in folds.items()
        ),
    )
    # Only a partition's first group can start in an earlier one, so this broadcasts at most one row per partition.
    return keyed_df.join(
        broadcast(offsets_df.filter(col("_earlier_slices") > 0)),
        ["_group", "_slice"],
        "left",
    )
