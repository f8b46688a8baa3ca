"""Deduplicate by key, keeping one complete row per key.

These functions use aggregations instead of windows, so each task shuffles one row per key regardless of
the number of duplicates. Null is treated as a regular key. Ties in the ordering are broken by the remaining columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from toolscape.operators.sieve import KeySieve
from toolscape.sources.scratch import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by``, plus any named aggregates over all of the key's rows."""
    return _select_row_per_key(df, keys, order_by, F.min, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order_by``, plus any named aggregates over all of the key's rows."""
    return _select_row_per_key(df, keys, order_by, F.max, aggregates)


def deduplicate_wide_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate like ``first_per_key``, optimised for wide rows with few duplicate keys.

    For rows with a unique key, only a hash is shuffled or stored. ``count_as`` names an optional column for each
    key's row count. ``df`` is read several times, so it should be deterministic and cheap to scan. The result
    is equally cheap to scan.
    """
    candidate_duplicates, unique_rows = KeySieve.of_repeats(df, keys).split(df)
    first_rows = materialize(
        first_per_key(candidate_duplicates, keys, order_by, _rows=count("*"))
    )
    deduplicated = unique_rows.withColumn("_rows", lit(1)).unionByName(first_rows)
    return (
        deduplicated.withColumnRenamed("_rows", count_as)
        if count_as
        else deduplicated.drop("_rows")
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable,
    aggregates: dict[str, Column],
) -> DataFrame:
    row = struct(
        *order_by, *(name for name in df.columns if name not in (*keys, *order_by))
    )
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    aggregated = df.groupBy(*keys).agg(agg_func(row).alias("_row"), *agg_exprs)
    return aggregated.select(*keys, "_row.*", *aggregates).select(
        *df.columns, *aggregates
    )
