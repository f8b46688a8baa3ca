"""Aggregate expressions that Spark lacks, or whose built-in versions fail on constant groups in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    stddev_pop,
    try_divide,
    when,
)


def true_pct(flag_col: str) -> Column:
    """Return the percentage of non-null flags that are true."""
    return avg(col(flag_col).cast("int")) * 100


def varies(value: Column | str) -> Column:
    """Check whether a group has multiple distinct values. Unlike variance, this has no floating-point error."""
    return F.min(value) < F.max(value)


def correlation(x_col: str, y_col: str, min_pairs: int = 3) -> Column:
    """Return the Pearson correlation over non-null pairs, or null for too few pairs or a constant column."""
    x = when(col(y_col).isNotNull(), col(x_col))
    y = when(col(x_col).isNotNull(), col(y_col))
    is_defined = (count(x) >= min_pairs) & varies(x) & varies(y)
    return when(is_defined, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
