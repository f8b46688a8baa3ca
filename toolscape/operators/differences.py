"""Compare two versions of a table, row by row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

# Sums of doubles depend on the order of their rows, so a smaller relative difference is no change.
_FLOAT_NOISE = 1e-9


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys whose row differs between two tables that have one row per non-null key.

    ``change`` is added, removed or changed. ``changed_columns`` names, for the last of these, the
    columns that differ. The structs ``before`` and ``after`` hold the two rows, or null.
    """
    figures = {name: kind for name, kind in after.dtypes if name not in keys}
    old, new = col("before"), col("after")
    paired = before.select(*keys, struct(*figures).alias("before")).join(
        after.select(*keys, struct(*figures).alias("after")), list(keys), "full"
    )
    differing = concat_ws(
        ",",
        *(
            when(_differ(old[name], new[name], kind), name)
            for name, kind in figures.items()
        )
    )
    change = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(differing != "", "changed")
    )
    changed_columns = when(old.isNotNull() & new.isNotNull(), differing)
    return paired.select(
        *keys,
        change.alias("change"),
        changed_columns.alias("changed_columns"),
        old,
        new
    ).filter(isnotnull("change"))


def _differ(old: Column, new: Column, kind: str) -> Column:
    unequal = ~old.eqNullSafe(new)
    if kind != "double":
        return unequal
    return unequal & coalesce(
        F.abs(new - old) > _FLOAT_NOISE * least(F.abs(old), F.abs(new)), lit(True)
    )
