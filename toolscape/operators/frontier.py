"""Exact three-objective Pareto frontier per group, computed without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, desc, explode, lit, when

from toolscape.operators.joins import lookup_join
from toolscape.operators.ranking import max_before, with_running
from toolscape.sources.scratch import materialize


def pareto_frontier(
    df: DataFrame, by: Sequence[str], cost_col: str, score_col: str, count_col: str
) -> DataFrame:
    """Return each group's non-dominated rows, minimising ``cost_col`` and maximising ``score_col`` and ``count_col``.

    With two objectives, a point is dominated if another point with no higher cost scores at least as well,
    which a running maximum detects. The integer ``count_col`` reduces to that case by recursively bisecting its
    range: any two distinct counts fall in opposite halves of exactly one subrange. ``df`` must have
    no nulls in these columns, and is read twice.
    """
    point_cols = [*by, count_col, score_col, cost_col]
    min_costs = df.groupBy(*by, count_col, score_col).agg(
        F.min(cost_col).alias(cost_col)
    )
    is_dominated = coalesce(col("_best") >= col(score_col), lit(False))
    best_at_same_count = with_running(
        min_costs,
        [*by, count_col],
        [cost_col, desc(score_col)],
        _best=max_before(score_col),
    )
    candidates = materialize(
        best_at_same_count.filter(~is_dominated).select(*point_cols)
    )

    min_count, max_count = candidates.agg(F.min(count_col), F.max(count_col)).first()
    if min_count == max_count:
        return lookup_join(df, candidates, point_cols, "semi")
    # Each level splits on one bit of the count. The last uses the sign bit, which is set in the lower half.
    sign_level = max(max_count, ~min_count).bit_length()
    half_expr = f"(shiftright({count_col}, _level) + int(_level = {sign_level}))"
    bisected = candidates.withColumn(
        "_level", explode(lit(list(range(sign_level + 1))))
    )
    bisected = bisected.selectExpr(
        "*", f"shiftright({half_expr}, 1) AS _range", f"({half_expr} & 1) = 1 AS _upper"
    )
    is_upper = col("_upper")
    best_in_upper_half = with_running(
        bisected,
        [*by, "_level", "_range"],
        [cost_col, desc(count_col)],
        _best=max_before(when(is_upper, col(score_col))),
    )
    dominance = best_in_upper_half.groupBy(*point_cols).agg(
        bool_or(~is_upper & is_dominated).alias("_beaten")
    )
    return lookup_join(df, dominance.filter(~col("_beaten")), point_cols, "semi")
