"""Statistical comparisons that are robust to outliers, small groups and imbalanced strata.

Each function aggregates to counts or moments first, so a large group costs no more than its share of the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    exp,
    expr,
    lit,
    log1p,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from toolscape.operators.columns import drop_null_rows
from toolscape.operators.grouping import summarise
from toolscape.operators.joins import lookup_join
from toolscape.operators.statistics import cumulative_counts
from toolscape.sources.scratch import materialize

# Between-group variance below this threshold is treated as floating-point noise.
_VARIANCE_EPSILON = 1e-12


def rank_correlation(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Compute ``pair_count`` and the Spearman ``rank_correlation`` for each group.

    The correlation is null if there are fewer than three pairs or either column is constant. Ties get
    their average rank. Only distinct values are ranked, so the input rows are never sorted.
    """
    pairs = materialize(summarise(df, [*by, x, y], _pairs=count("*")))
    # Twice the offset from the middle rank, which is always an integer and exactly 0 for a constant column.
    centred_rank = expr("double(2 * rows_below + rows - total_rows)")
    ranked = pairs
    for column, rank_col in ((x, "_x"), (y, "_y")):
        counts = cumulative_counts(
            summarise(pairs, [*by, column], rows=F.sum("_pairs")), by, column
        )
        ranked = lookup_join(
            ranked,
            counts.select(*by, column, centred_rank.alias(rank_col)),
            [*by, column],
        )
    coefficient = expr(
        "try_divide(sum(_pairs * _x * _y), sqrt(sum(_pairs * _x * _x) * sum(_pairs * _y * _y)))"
    )
    pair_count = F.sum("_pairs")
    return summarise(
        ranked,
        by,
        pair_count=pair_count,
        rank_correlation=when(pair_count > 2, coefficient),
    )


def stratified_mean_difference(
    df: DataFrame, by: Sequence[str], stratum_col: str, flag_col: str, value_col: str
) -> DataFrame:
    """Compute the mean of ``value_col`` for flagged rows minus that for unflagged rows, per group.

    ``raw_gap`` is the unadjusted difference. ``like_for_like_gap`` is the precision-weighted average of the
    differences within strata that have both flagged and unflagged rows; ``standard_error`` refers to this estimate.
    """
    moments = _moments(df, [*by, stratum_col, flag_col], value_col)
    strata = summarise(
        moments,
        [*by, stratum_col],
        flagged=expr(f"double(sum(IF({flag_col}, value_count, 0)))"),
        others=expr(f"double(sum(IF({flag_col}, 0, value_count)))"),
        flagged_mean=expr(f"max(IF({flag_col}, mean_value, NULL))"),
        others_mean=expr(f"max(IF({flag_col}, NULL, mean_value))"),
        squares=F.sum("squares"),
        freedom=F.sum(col("value_count") - 1),
    ).withColumn("weight", expr("flagged * others / (flagged + others)"))
    return summarise(
        strata,
        by,
        row_count=expr("bigint(sum(flagged + others))"),
        strata_compared=count_if(col("weight") > 0),
        raw_gap=_weighted_mean("flagged_mean", "flagged")
        - _weighted_mean("others_mean", "others"),
        like_for_like_gap=_weighted_mean("flagged_mean - others_mean", "weight"),
        standard_error=expr(
            "sqrt(try_divide(sum(squares), sum(freedom) * sum(weight)))"
        ),
    )


def credibility_weighted_means(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``value_count`` and ``mean_value``, and shrink the mean towards the overall mean.

    ``credibility`` (0 to 1) is the weight of the group's own mean in ``credible_mean``. It increases
    with group size and with the estimated between-group variance (Bühlmann and Straub, 1970).
    """
    moments = materialize(_moments(df, by, value_col))
    size = col("value_count")
    mean = col("mean_value")
    row_count, group_count = F.sum(size), count("*")
    grand_mean = _weighted_mean("mean_value", "value_count")
    within_var = try_divide(F.sum("squares"), row_count - group_count)
    between_ss = F.sum(size * mean**2) - row_count * grand_mean**2
    between_var = try_divide(
        between_ss - (group_count - 1) * within_var,
        row_count - F.sum(size**2) / row_count,
    )
    prior_mean, prior_weight = moments.agg(
        grand_mean, when(between_var > _VARIANCE_EPSILON, within_var / between_var)
    ).first()
    credibility = zeroifnull(size / (size + lit(prior_weight)))
    credible_mean = credibility * mean + (1 - credibility) * lit(prior_mean)
    return moments.drop("squares").withColumns(
        {"credibility": credibility, "credible_mean": credible_mean}
    )


def survival_curve(
    df: DataFrame, by: Sequence[str], duration_col: str, event_col: str
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the percentage surviving beyond each duration, per group.

    Rows where ``event_col`` is not true are right-censored: they count as ``at_risk`` only up to their duration.
    Each group's curve is computed in a single task, so durations must have bounded cardinality, such as whole days.
    """
    counts = summarise(
        df, [*by, duration_col], _spells=count("*"), ended_count=count_if(event_col)
    )
    window = Window.partitionBy(*by)
    at_risk = F.sum("_spells").over(window.orderBy(desc(duration_col)))
    hazard = col("ended_count") / col("at_risk")
    survival = when(
        hazard < 1, exp(F.sum(log1p(-hazard)).over(window.orderBy(duration_col)))
    ).otherwise(0.0)
    return counts.select(
        *by, duration_col, at_risk.alias("at_risk"), "ended_count"
    ).withColumn("surviving_pct", survival * 100)


def _moments(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute the count, mean and sum of squared deviations (``squares``) of each group's non-null values."""
    size = count("*")
    non_null = drop_null_rows(df, value_col)
    return summarise(
        non_null,
        by,
        value_count=size,
        mean_value=avg(value_col),
        squares=var_pop(value_col) * size,
    )


def _weighted_mean(value_expr: str, weight_col: str) -> Column:
    return expr(f"try_divide(sum(({value_expr}) * {weight_col}), sum({weight_col}))")
