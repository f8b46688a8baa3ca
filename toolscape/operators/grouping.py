"""Grouped aggregations. As in pandas, rows with a null grouping key are excluded."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping_id,
    isnotnull,
    min_by,
    struct,
    when,
)

from toolscape.functions.numeric import percent_of
from toolscape.limits import single_partition_if_small
from toolscape.operators.columns import union_all, drop_null_rows
from toolscape.operators.quantiles import (
    exact_quantiles,
    group_medians,
    get_column_stat,
)
from toolscape.sources.scratch import Stored, store


@dataclass(frozen=True)
class Median:
    """A ``summarise`` measure for the exact median of a column."""

    column: str


@dataclass(frozen=True)
class Mode:
    """A ``summarise_by_counts`` measure for a column's most frequent value. Ties resolve to the lowest value."""

    column: str


def summarise(
    df: DataFrame, by: Sequence[str], **measures: Column | Median
) -> DataFrame:
    """Return one row per group, with the named aggregate expressions and medians in the order given."""
    filtered = drop_null_rows(df, *by)
    medians = {
        name: measure.column
        for name, measure in measures.items()
        if isinstance(measure, Median)
    }
    aggregates = [
        measure.alias(name) for name, measure in measures.items() if name not in medians
    ]
    summary = (
        filtered.groupBy(*by).agg(*aggregates)
        if aggregates
        else filtered.select(*by).distinct()
    )
    if medians:
        summary = summary.join(group_medians(filtered, by, medians), list(by), "left")
    return summary.select(*by, *measures)


def summarise_by_counts(
    df: DataFrame, by: Sequence[str], **measures: Column | Median | Mode
) -> Stored:
    """Aggregate like ``summarise`` in a single scan, for medians and modes of low-cardinality columns.

    Requires grouping keys and at least one median. One aggregation computes the group totals and value counts,
    and all measures are derived from that table. Its size is an upper bound on the size of the result.
    """
    freq_measures = {
        name: measure
        for name, measure in measures.items()
        if not isinstance(measure, Column)
    }
    medians = [
        name for name, measure in freq_measures.items() if isinstance(measure, Median)
    ]
    prepared = drop_null_rows(df, *by).withColumns(
        {name: col(measure.column) for name, measure in freq_measures.items()}
    )
    is_group_total = grouping_id() == 2 ** len(freq_measures) - 1
    totals = (
        when(is_group_total, measure).alias(name)
        for name, measure in measures.items()
        if name not in freq_measures
    )
    grouped = prepared.groupingSets(
        [list(by), *([*by, name] for name in freq_measures)], *by, *freq_measures
    )
    stored = store(grouped.agg(count("*").alias("_rows"), *totals))

    def build_aggregate(name: str) -> Column:
        if name in medians:
            return get_column_stat(name, "median")
        if name in freq_measures:
            return min_by(name, when(isnotnull(name), struct(-col("_rows"), name)))
        return F.max(name)

    counts = single_partition_if_small(stored.rows, stored.row_count)
    quantiles = exact_quantiles(counts, by, medians, {"median": 0.5}, "_rows")
    combined = single_partition_if_small(
        union_all([counts.where(coalesce(*medians).isNull()), quantiles]),
        stored.row_count,
    )
    return stored.narrowed(
        combined.groupBy(*by).agg(
            *(build_aggregate(name).alias(name) for name in measures)
        )
    )


def mode_per_group(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return each group's most frequent value as ``dominant_<column>`` and its percentage as ``dominant_pct``.

    Nulls are ignored, and ties resolve to the lowest value.
    """
    counts = summarise(df, [*by, column], _rows=count("*"))
    return counts.groupBy(*by).agg(
        min_by(column, struct(-col("_rows"), column)).alias(f"dominant_{column}"),
        percent_of(F.max("_rows"), F.sum("_rows")).alias("dominant_pct"),
    )


def distinct_values(df: DataFrame, column: str, order_col: str) -> DataFrame:
    """Return the distinct values of a column, each with its minimum ``order_col`` as ``first_seen``."""
    return summarise(df, [column], first_seen=F.min(order_col))


def find_duplicate_keys(
    df: DataFrame, by: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the keys that appear in more than one row, with their ``occurrences`` and any other aggregates."""
    return summarise(df, by, occurrences=count("*"), **measures).where(
        col("occurrences") > 1
    )


def share_of_group(count_col: str, by: Sequence[str]) -> Column:
    """Return a count as a percentage of its group's total. Intended for aggregated tables with few rows per group."""
    return percent_of(col(count_col), F.sum(count_col).over(Window.partitionBy(*by)))
