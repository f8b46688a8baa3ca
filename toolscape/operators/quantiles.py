"""Exact, linearly interpolated quantiles of groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task and computes ranks in floating
point. This module uses exact ranks at every size and counts values per bucket. Cumulative counts identify
the few buckets that contain a target rank, and only those are subdivided, until each holds one value. Each
pass shuffles bucket counts, never input rows. Ratings, counts and list prices resolve in one pass, and a
trillion distinct amounts in about three.
"""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, rint, signum, when

from toolscape.functions.numeric import clamp, magnitude, nan_to_null
from toolscape.limits import single_partition_if_small, max_task_rows
from toolscape.operators.columns import melt, union_all, drop_null_rows
from toolscape.operators.joins import lookup_join
from toolscape.sources.scratch import Stored, store
from toolscape.sources.tables import create_small_table

# These two constants cap the first pass at 1.6 million buckets per group, regardless of its values.
_FIRST_PASS_RESOLUTION = 700
_EXACT_CENTS_UP_TO = 2000.0
_BUCKETS_PER_RANGE = 4096
_BYTES_PER_RANGE = 256


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute column quantiles, returning ``by``, ``column_name``, ``value_count`` and one column per probability.

    Null and NaN values are ignored, and groups without values are omitted; a null key forms its own group.
    ``weight`` names an optional frequency weight column. ``df`` is read
    once per pass, so it should be cheap to scan.
    """
    if not all(0 <= probability <= 1 for probability in probabilities.values()):
        raise ValueError(f"Probabilities lie from 0 to 1: {probabilities}")
    numeric_df = df.select(
        *by,
        (col(weight) if weight else lit(1)).alias("_weight"),
        *(nan_to_null(col(name)).alias(name) for name in columns),
    )
    positions = {
        name: _quantile_rank_sql(probability)
        for name, probability in probabilities.items()
    }
    spans = _narrow_ranges(
        numeric_df, by, columns, _contains_any_rank(positions.values())
    )
    quantiles = (
        _interpolate(position).alias(name) for name, position in positions.items()
    )
    return spans.groupBy(*by, "column_name", "value_count").agg(*quantiles)


def group_medians(
    df: DataFrame,
    by: Sequence[str],
    medians: Mapping[str, str],
    weight: str | None = None,
) -> DataFrame:
    """Return one row of medians per group that has values. ``medians`` maps output columns to source columns."""
    medians_df = exact_quantiles(
        df, by, list(medians.values()), {"median": 0.5}, weight
    )
    return medians_df.groupBy(*by).agg(
        *(
            get_column_stat(source, "median").alias(name)
            for name, source in medians.items()
        )
    )


def get_column_stat(column: str, stat: str) -> Column:
    """Return an aggregate that extracts one column's statistic from a group's ``exact_quantiles`` rows."""
    return F.max(when(col("column_name") == column, col(stat)))


def _narrow_ranges(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], has_target_rank: Column
) -> DataFrame:
    """Narrow each value range that contains a target rank to a single value. Resolved columns are not rescanned."""
    group_keys = [*by, "column_name"]
    value = col("value")
    low = col("_low")
    high = col("_high")
    refined_bucket = when(
        col("_size") <= max_task_rows(df.sparkSession), value
    ).otherwise(rint((value - low) / (high - low) * _BUCKETS_PER_RANGE))

    def unpivot_values(names: Sequence[str]) -> DataFrame:
        return drop_null_rows(melt(df, [*by, "_weight"], names), "value")

    spans = _spans(unpivot_values(columns), group_keys, _initial_bucket(value))
    spans = spans.withColumn(
        "value_count", F.sum("_size").over(Window.partitionBy(*group_keys))
    )
    resolved, span_count = [], 0
    while True:
        observation = Observation()
        unresolved_counts = (
            count_if((low < high) & (col("column_name") == name)).alias(name)
            for name in columns
        )
        targets = (store if by else _materialise_ranges)(
            spans.filter(has_target_rank).observe(observation, *unresolved_counts)
        )
        resolved.append(targets.rows.filter(low == high))
        span_count += targets.row_count
        unresolved_columns = [name for name, count in observation.get.items() if count]
        if not unresolved_columns:
            return single_partition_if_small(union_all(resolved), span_count)
        unresolved = targets.narrowed(
            targets.rows.filter(low < high).withColumnRenamed("_before", "_offset")
        )
        joined_df = lookup_join(
            unpivot_values(unresolved_columns),
            unresolved,
            group_keys,
            "inner",
            match_nulls=True,
        )
        spans = _spans(
            joined_df.filter(value.between(low, high)),
            [*group_keys, "value_count", "_offset"],
            refined_bucket,
        )
        spans = spans.withColumn("_before", col("_before") + col("_offset")).drop(
            "_offset"
        )


def _materialise_ranges(spans: DataFrame) -> Stored:
    """Materialize ungrouped ranges in memory. There are at most two per column and quantile, too few for a file."""
    rows = spans.collect()
    return Stored(
        create_small_table(spans.sparkSession, rows, spans.schema.toDDL()),
        len(rows),
        _BYTES_PER_RANGE * len(rows),
    )


def _initial_bucket(value: Column) -> Column:
    """Assign a value to a log-scale bucket, giving each small whole-cent amount its own bucket."""
    amount = clamp(value, 0.0, _EXACT_CENTS_UP_TO)
    cents = rint(amount * 100)
    rounding_sign = signum(amount - cents / 100)
    return magnitude(value, _FIRST_PASS_RESOLUTION) + cents * 3 + rounding_sign


def _spans(values: DataFrame, parent: Sequence[str], cell: Column) -> DataFrame:
    """Return one value range per non-empty bucket: its min, max, size and the total size of preceding buckets."""
    buckets_df = values.groupBy(*parent, cell.alias("_cell")).agg(
        F.min("value").alias("_low"),
        F.max("value").alias("_high"),
        F.sum("_weight").alias("_size"),
    )
    window = (
        Window.partitionBy(*parent)
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return buckets_df.withColumn(
        "_before", F.sum("_size").over(window) - col("_size")
    ).drop("_cell")


def _quantile_rank_sql(probability: float) -> str:
    """Build the SQL for a quantile's zero-based rank. Multiplying before dividing keeps integer ranks exact."""
    ratio = Fraction(probability).limit_denominator(1_000_000)
    return f"((value_count - 1) * {ratio.numerator} / {ratio.denominator})"


def _contains_any_rank(positions: Iterable[str]) -> Column:
    """Return a condition that is true if a range contains the floor or ceiling of any of the given ranks."""
    return expr(
        " OR ".join(
            f"({rank} > _before - 1 AND {rank} < _before + _size)" for rank in positions
        )
    )


def _interpolate(position: str) -> Column:
    lower = f"max(IF(_before <= {position}, _low, NULL))"
    upper = f"max(IF(_before < {position} + 1, _low, NULL))"
    fraction = f"({position} % 1)"
    return expr(
        f"IF({lower} = {upper}, {lower}, (1 - {fraction}) * {lower} + {fraction} * {upper})"
    )
