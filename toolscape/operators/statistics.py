"""Statistics for common charts: summary statistics, histograms, box plots, trend lines and pivot tables."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expr,
    inline,
    isnull,
    lit,
    regr_count,
    regr_intercept,
    regr_slope,
    stddev_samp,
    struct,
    when,
)

from toolscape.functions.aggregates import correlation, varies
from toolscape.functions.binning import equal_width_bin
from toolscape.functions.numeric import percent_of
from toolscape.operators.columns import melt, union_all, drop_null_rows
from toolscape.operators.grouping import summarise
from toolscape.operators.joins import lookup_join
from toolscape.operators.quantiles import exact_quantiles, group_medians
from toolscape.operators.ranking import sum_before, with_row_number, with_running
from toolscape.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, max and exact quartiles."""
    moments = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("std_value"),
        )
        for name in columns
    )
    quantiles_df = exact_quantiles(
        df, [], columns, {"min_value": 0, **QUARTILES, "max_value": 1}
    )
    moments_df = df.agg(array(*moments).alias("_moments")).select(inline("_moments"))
    return moments_df.join(quantiles_df.drop("value_count"), "column_name", "left")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value's ``row_count`` and ``share_pct``, ranked by descending frequency."""
    counts_df = summarise(df, [column], row_count=count("*"))
    ranked_df = with_row_number(counts_df, [desc("row_count"), column])
    share_pct = percent_of(col("row_count"), ranked_df.agg(F.sum("row_count")).scalar())
    return ranked_df.select(
        column, "row_count", share_pct.alias("share_pct"), "sort_no"
    )


def histogram(
    df: DataFrame, by: Sequence[str], column: str, low: float, high: float, bins: int
) -> DataFrame:
    """Count rows per group and non-empty bin. Values above ``high`` are excluded; those below ``low`` go in bin 0."""
    width = (high - low) / bins
    bin_no = col("bin_no")
    filtered_df = df.filter(col(column) <= high)
    binned_df = filtered_df.withColumn(
        "bin_no", equal_width_bin(col(column), low, high, bins)
    )
    return summarise(
        binned_df,
        [*by, "bin_no"],
        bin_start=when(bin_no > 0, low + (bin_no - 1) * width),
        bin_end=low + bin_no * width,
        row_count=count("*"),
    )


def flag_iqr_outliers(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return the non-null rows with their group's ``value_count`` and quartiles, and the outlier flag ``side``.

    ``side`` is "low" or "high" for values more than 1.5 IQR below Q1 or above Q3, and null otherwise.
    """
    non_null_df = drop_null_rows(df, *by, column)
    value = col(column)
    margin = (col("q3") - col("q1")) * _IQR_MULTIPLIER + _FENCE_TOLERANCE
    side = when(value < col("q1") - margin, "low").when(
        value > col("q3") + margin, "high"
    )
    quartiles_df = exact_quantiles(non_null_df, by, [column], QUARTILES).drop(
        "column_name"
    )
    return lookup_join(non_null_df, quartiles_df, by, "inner").withColumn("side", side)


def box_stats(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute each group's quartiles, whiskers (min and max within the IQR fences) and outlier count."""
    inlier_value = when(isnull("side"), col(column))
    return summarise(
        flag_iqr_outliers(df, by, column),
        [*by, "value_count", *QUARTILES],
        lower_whisker=F.min(inlier_value),
        upper_whisker=F.max(inlier_value),
        outlier_count=count("side"),
    )


def trend_line(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` per group. The fit is null where ``x`` is constant."""
    return summarise(
        drop_null_rows(df, x, y),
        by,
        pair_count=count("*"),
        slope=when(varies(x), regr_slope(y, x)),
        intercept=when(varies(x), regr_intercept(y, x)),
        r_squared=correlation(x, y, min_pairs=2) ** 2,
    )


def correlations(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return one correlation per group and column pair, computed over the rows where both values are non-null."""
    pair_structs = (
        f"named_struct('column_a', '{col_a}', 'column_b', '{col_b}', 'a', double({col_a}), 'b', double({col_b}))"
        for col_a, col_b in combinations(sorted(columns), 2)
    )
    # Exploding to one row per pair keeps the aggregation narrow enough for whole-stage code generation.
    pairs_df = df.selectExpr(*by, f"inline(array({', '.join(pair_structs)}))")
    aggregates = {
        "pair_count": regr_count("a", "b"),
        "correlation": correlation("a", "b"),
    }
    return summarise(pairs_df, [*by, "column_a", "column_b"], **aggregates)


def pivot_median(
    df: DataFrame, index: str, pivot_column: str, columns: Mapping[str, str], value: str
) -> DataFrame:
    """Pivot medians into one row per ``index``. ``columns`` maps each output column to a ``pivot_column`` value."""
    medians_df = group_medians(
        drop_null_rows(df, index, pivot_column),
        [index, pivot_column],
        {"_median": value},
    )
    aggregates = (
        F.max(when(col(pivot_column) == label, col("_median"))).alias(name)
        for name, label in columns.items()
    )
    return medians_df.groupBy(index).agg(*aggregates)


def cumulative_counts(counts_df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Add ``rows_below`` and the group's ``total_rows`` to a frequency table of ``rows`` per distinct value."""
    running_df = with_running(counts_df, by, [value], rows_below=sum_before("rows"))
    return lookup_join(
        running_df, running_df.groupBy(*by).agg(F.sum("rows").alias("total_rows")), by
    )


def ks_distance(
    samples_df: DataFrame,
    by: Sequence[str],
    baseline_df: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` between each group's columns and those of a baseline.

    The difference between two empirical CDFs peaks at or just below a sample value. The baseline CDF is
    therefore computed once and joined on those values, instead of being replicated for each group.
    """
    group_keys = [*by, "column_name"]
    join_keys = ["column_name", "value"]
    counts_df = materialize(
        melt(samples_df, by, columns)
        .groupBy(*group_keys, "value")
        .agg(count("*").alias("rows"))
    )
    non_null_df = drop_null_rows(counts_df, "value")

    def compute_ecdf(
        frequencies_df: DataFrame, keys: Sequence[str], prefix: str
    ) -> DataFrame:
        return cumulative_counts(frequencies_df, keys, "value").selectExpr(
            *keys,
            "value",
            f"try_divide(rows_below, total_rows) AS {prefix}_below",
            f"try_divide(rows_below + rows, total_rows) AS {prefix}_up_to",
        )

    baseline_values_df = melt(baseline_df, [], columns).withColumn(
        "_counted", lit(True)
    )
    baseline_counts_df = summarise(
        union_all([baseline_values_df, non_null_df.select(*join_keys)]),
        join_keys,
        rows=count("_counted"),
    )
    joined_df = compute_ecdf(non_null_df, group_keys, "sample").join(
        compute_ecdf(baseline_counts_df, ["column_name"], "baseline"), join_keys
    )
    cdf_diff = expr(
        "greatest(abs(sample_below - baseline_below), abs(sample_up_to - baseline_up_to))"
    )
    sizes_df = summarise(
        counts_df,
        group_keys,
        value_count=expr("sum(IF(value IS NULL, 0, rows))"),
        missing_count=expr("sum(IF(value IS NULL, rows, 0))"),
    )
    return sizes_df.join(
        summarise(joined_df, group_keys, distance=F.max(cdf_diff)), group_keys, "left"
    )
